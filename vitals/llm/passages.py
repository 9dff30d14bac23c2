"""Deduplicate passages across a corpus by hashing its lines or paragraphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower, regexp_replace, trim

from vitals.llm.stretches import find_repeated_word_runs
from vitals.llm.units import LINE, Units, find_first_occurrences
from vitals.session import Scratch


def normalised(unit: Column) -> Column:
    """Lowercase the text, collapse each run of punctuation and whitespace to one space, and trim."""
    return trim(regexp_replace(lower(unit), r"[\p{P}\p{Z}\s]+", " "))


def remove_repeated_passages(
    docs: DataFrame,
    separator: str = LINE,
    min_chars: int = 20,
    min_words: int = 0,
    rank: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    spans_column: str = "removed",
    window_words: int | None = None,
    keep_in: Scratch | None = None,
) -> DataFrame:
    """Keep only the first occurrence of each line, or of each paragraph with `separator=PARAGRAPH`.

    Units are compared ignoring case, punctuation and spacing. Occurrences are ordered by `rank`, then id, then
    position, with null ranks and ids last. Short repeats are retained: units under `min_chars` characters, and runs
    of duplicate units with fewer than `min_words` words in total.

    Hashing misses passages that start or end inside a unit, because the unit's digest differs. Setting `window_words`
    adds an exact pass that also removes every run of that many words that occurred earlier, ignoring case and ASCII
    punctuation. The two occurrences may overlap, so a phrase repeated back to back collapses to one copy.

    All rows are returned, with the text rewritten and a `spans_column` listing the `(start, end)` spans removed from
    the original text, as zero-based, end-exclusive character offsets. Null and empty texts are unchanged. Rows with
    the same id and text are treated as one document and get the same result.

    Only digests are aggregated. The texts are shuffled once to join them with their positions, and once more for the
    exact pass, whose results are materialized in `keep_in` if given, and permanently otherwise.
    """
    units = Units(separator, min_chars, id_column, text_column, min_words)
    repeated_runs = (
        find_repeated_word_runs(units.ranked(docs, rank), window_words, keep_in)
        if window_words
        else None
    )
    return units.keep_only(
        docs,
        find_first_occurrences(units.explode(docs, normalised, rank)),
        spans_column,
        repeated_runs,
    )
