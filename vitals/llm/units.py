"""Split documents into units (lines or paragraphs) and rebuild the text from the retained units."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    col,
    collect_list,
    count,
    lit,
    make_valid_utf8,
    posexplode,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from vitals.llm.arrays import text_slices
from vitals.llm.frames import (
    SLICE_BYTES,
    WHITESPACE,
    document_key,
    temp_column_name,
    text_of,
    with_derived_columns,
)

LINE = "\n"
PARAGRAPH = r"\n(?:[ \t\r\n]*\n)"

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_REWRITE_SCHEMA = "struct<text: string, spans: array<struct<start: int, end: int>>>"
_WORD = re.compile(f"[^{WHITESPACE}]+")
_LINE_BREAK = re.compile(f"[ \t\r]*\n[{WHITESPACE}]*")
_GAP_IN_LINE = re.compile(f"[ \t]+(?=[^{WHITESPACE}])")


def _trim(unit: Column) -> Column:
    """Trim surrounding whitespace. `btrim` scans the whole string, so skip it for the many units that have none."""
    needs_trim = reduce(
        or_, (unit.startswith(char) | unit.endswith(char) for char in WHITESPACE)
    )
    return when(needs_trim, btrim(unit, lit(WHITESPACE))).otherwise(unit)


def _has_min_words(text: str, min_words: int) -> bool:
    return len(text.split(maxsplit=min_words)) >= min_words


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _add_word_run_spans(
    text: str, spans: list[tuple[int, int]], word_runs: list[dict]
) -> list[tuple[int, int]]:
    """Add word runs to the spans, each with its leading whitespace, or its trailing whitespace if it starts a line."""
    word_spans = [word.span() for word in _WORD.finditer(text)] + [
        (len(text), len(text))
    ]
    merged_runs = _merge_spans((run["first"], run["end"]) for run in word_runs)
    run_spans = [
        (
            (word_spans[first - 1][1], word_spans[end - 1][1])
            if first
            else (0, word_spans[end][0])
        )
        for first, end in merged_runs
    ]
    adjusted_spans = []
    for start, end in _merge_spans(spans + run_spans):
        line_break = _LINE_BREAK.match(text, start, end)
        gap = _GAP_IN_LINE.match(text, end)
        adjusted_spans.append(
            (line_break.end(), gap.end())
            if start and line_break and gap
            else (start, end)
        )
    return adjusted_spans


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    return "".join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )


@dataclass(frozen=True)
class Units:
    """Splits text into units and removes them, subject to minimum length thresholds.

    Attributes:
        separator: Regex to split on. It must behave the same in Java and Python.
        min_chars: Units shorter than this are always retained.
        min_run_words: Consecutive units marked for removal are retained unless they total at least this many words.
    """

    separator: str
    min_chars: int
    id_column: str
    text_column: str
    min_run_words: int = 0

    @property
    def document(self) -> Column:
        return document_key(self.id_column, self.text_column)

    def trimmed(self, text_column: str) -> Column:
        """Split a text column into an array of whitespace-trimmed units."""
        return transform(split(text_of(text_column), self.separator), _trim)

    def ranked(self, docs: DataFrame, rank: Column | None = None) -> DataFrame:
        """Select the document sort columns, ending with the `document` key, followed by `text`."""
        sort_columns = {} if rank is None else {"unranked": rank.isNull(), "rank": rank}
        return docs.select(
            *sort_columns.values(), self.document, self.text_column
        ).toDF(*sort_columns, "document", "text")

    def explode(
        self,
        docs: DataFrame,
        normalise: Callable[[Column], Column] = lambda unit: unit,
        rank: Column | None = None,
    ) -> DataFrame:
        """Return one row per unit of at least `min_chars`, with its normalised text (`unit`) and sort key (`place`)."""
        eligible_units = transform(
            self.trimmed("text"),
            lambda unit: when(
                substring(unit, max(self.min_chars, 1), 1) != "", normalise(unit)
            ),
        )
        # Compute the key in a separate projection; next to the generator, it would rehash the full text for every unit.
        keyed_df = self.ranked(docs, rank)
        sort_columns = keyed_df.drop("text").columns
        units_df = keyed_df.select(
            *sort_columns, posexplode(eligible_units).alias("position", "unit")
        )
        return units_df.filter(col("unit").isNotNull()).select(
            "unit", struct(*sort_columns, "position").alias("place")
        )

    def keep_only(
        self,
        docs: DataFrame,
        retained_df: DataFrame,
        spans_column: str,
        word_runs_df: DataFrame | None = None,
    ) -> DataFrame:
        """Remove every unit that meets the length thresholds and whose `place` is not in `retained_df`.

        The text column is rewritten, and `spans_column` lists the removed spans as offsets into the original text.
        Word runs in `word_runs_df`, the output of `find_repeated_word_runs`, are also removed.
        """
        key_column = temp_column_name()
        positions_column = temp_column_name()
        runs_column = temp_column_name()
        positions_df = retained_df.groupBy(col("place.document").alias(key_column)).agg(
            collect_list("place.position").alias(positions_column)
        )

        def rewrite_batches(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for batch in batches:
                for row_slice in text_slices(batch[0], SLICE_BYTES):
                    texts, spans = zip(
                        *map(
                            self._cut,
                            *(column[row_slice].to_pylist() for column in batch),
                        ),
                        strict=True,
                    )
                    columns = [
                        pa.array(texts, pa.string()),
                        pa.array(spans, _SPANS_TYPE),
                    ]
                    yield pa.StructArray.from_arrays(columns, ["text", "spans"])

        text = make_valid_utf8(self.text_column)
        rewritten = arrow_udf(rewrite_batches, _REWRITE_SCHEMA).asNondeterministic()(
            text, positions_column, runs_column
        )
        joined_df = docs.withColumn(key_column, self.document).join(
            positions_df, key_column, "left"
        )
        if word_runs_df is None:
            joined_df = joined_df.withColumn(
                runs_column, lit(None).cast("array<struct<first: long, end: long>>")
            )
        else:
            joined_df = joined_df.join(
                word_runs_df.toDF(key_column, runs_column), key_column, "left"
            )
        result_df = with_derived_columns(
            joined_df,
            rewritten,
            lambda result: {
                self.text_column: result["text"],
                spans_column: result["spans"],
            },
        )
        return result_df.drop(key_column, positions_column, runs_column)

    def _going(self, units: list[str], retained_positions: set[int]) -> set[int]:
        """Return the positions of the units to remove."""
        eligible_positions = (
            i
            for i, unit in enumerate(units)
            if len(unit.strip(WHITESPACE)) >= max(self.min_chars, 1)
        )
        runs = (
            list(run)
            for is_retained, run in groupby(
                eligible_positions, key=retained_positions.__contains__
            )
            if not is_retained
        )
        long_runs = (
            run
            for run in runs
            if _has_min_words(" ".join(units[i] for i in run), self.min_run_words)
        )
        return {i for run in long_runs for i in run}

    def _cut(
        self,
        text: str | None,
        retained_positions: list[int] | None,
        word_runs: list[dict] | None,
    ) -> tuple[str | None, list[tuple[int, int]]]:
        """Remove units and word runs from a text, and return the remaining text and the removed spans.

        A unit is removed with its preceding separator, or with the following one if no unit has been retained yet.
        """
        if not text:
            return text, []
        parts = ["", *re.split(f"({self.separator})", text), ""]
        removed_positions = self._going(parts[1::2], set(retained_positions or ()))
        retained_parts, spans, end = [], [], 0
        for position in range(len(parts) // 2):
            sep_before, unit, sep_after = parts[2 * position : 2 * position + 3]
            start = end + len(sep_before)
            end = start + len(unit)
            if position not in removed_positions:
                retained_parts.append(sep_before + unit if retained_parts else unit)
                continue
            span_start, span_end = (
                (start - len(sep_before), end)
                if retained_parts
                else (start, end + len(sep_after))
            )
            if spans and spans[-1][1] == span_start:
                span_start = spans.pop()[0]
            spans.append((span_start, span_end))
        if not word_runs:
            return "".join(retained_parts), spans
        spans = _add_word_run_spans(text, spans, word_runs)
        return _remove_spans(text, spans), spans


def find_first_occurrences(units_df: DataFrame) -> DataFrame:
    """Return the earliest `place` and the number of `copies` of each distinct unit, identified by a 128-bit hash.

    `digest` and `check` hold the two halves of the hash. Partial aggregation limits skew: even a unit that makes up
    a third of the corpus is shuffled only once per task.
    """
    digests_df = units_df.select(
        xxhash64("unit").alias("digest"),
        xxhash64(lit(1), "unit").alias("check"),
        "place",
    )
    return digests_df.groupBy("digest", "check").agg(
        F.min("place").alias("place"), count("*").alias("copies")
    )
