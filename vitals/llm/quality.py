"""Document quality filtering with weak supervision: heuristic rules combined by an unsupervised label model.

Each rule checks one ratio and votes good, votes bad or abstains. Expectation-maximisation estimates each rule's
accuracy on good and on bad documents (Dawid and Skene, 1979). A document is kept if its posterior probability of
being good reaches a threshold, so a single bad vote is not an automatic rejection.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, exp, lit, try_divide, when

from vitals.llm.arrays import (
    Ragged,
    factorize,
    is_space,
    offsets_to_row_indices,
    row_sums,
    split_runs,
)
from vitals.llm.frames import (
    temp_column_name,
    make_text_udf,
    text_of,
    with_derived_columns,
)

MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS = (
    *BASE_COUNTS,
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_lettered_words",
    "n_distinct_words",
    "n_top_word",
    "n_stutters",
    "n_doubled_marks",
)
# Limits the number of distinct vote patterns to 3 ** 12, which bounds memory use during fitting.
MAX_RULES = 12
# Ratios are unreliable below this word count, so every rule abstains.
_MIN_VOTING_WORDS = 20
# Priors for the label model, weighted as a pseudo-count of `_PRIOR_DOCUMENTS` documents.
_PRIOR_GOOD = 0.85
_PRIOR_RIGHT_ON_GOOD = 0.99
_PRIOR_RIGHT_ON_BAD = 0.35
_PRIOR_DOCUMENTS = 20


@dataclass(frozen=True)
class Rule:
    """A labelling function on `count / per`: votes good within `good`, bad outside `tolerable`, else abstains."""

    name: str
    count: str
    per: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self, counts: Column) -> Column:
        """Return 1 for good, -1 for bad, or 0 to abstain."""
        ratio = try_divide(counts[self.count], counts[self.per])
        abstain_if_short = when(counts["n_words"] < _MIN_VOTING_WORDS, 0)
        return (
            abstain_if_short.when(ratio.between(*self.good), 1)
            .when(~ratio.between(*self.tolerable), -1)
            .otherwise(0)
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", good=(0, 0.02), tolerable=(0, 0.1)),
    Rule(
        "doubled_marks",
        "n_doubled_marks",
        "n_words",
        good=(0, 0.03),
        tolerable=(0, 0.2),
    ),
    Rule("letters", "n_letters", "word_chars", good=(0.88, 1), tolerable=(0.7, 1)),
    Rule(
        "lettered_words",
        "n_lettered_words",
        "n_words",
        good=(0.9, 1),
        tolerable=(0.75, 1),
    ),
    Rule("capitals", "n_capitals", "n_letters", good=(0, 0.15), tolerable=(0, 0.5)),
    Rule("word_length", "word_chars", "n_words", good=(4, 7), tolerable=(3, 10)),
    Rule(
        "repeated_phrases",
        "n_repeat_words",
        "n_words",
        good=(0, 0.2),
        tolerable=(0, 0.5),
    ),
    Rule("repeated_lines", "n_dup_lines", "n_lines", good=(0, 0.1), tolerable=(0, 0.4)),
    Rule("stutters", "n_stutters", "n_words", good=(0, 0.03), tolerable=(0, 0.15)),
    Rule("top_word", "n_top_word", "n_words", good=(0, 0.12), tolerable=(0, 0.25)),
    Rule(
        "vocabulary",
        "n_distinct_words",
        "n_words",
        good=(0.3, inf),
        tolerable=(0.08, inf),
    ),
)


def _count_word_repeats(
    words: Ragged, text_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute word repetition counts per text. Word ids are collision-free and never shared between texts."""
    text_indices = offsets_to_row_indices(text_offsets)
    base = len(words) + 1
    word_ids, unique_keys = factorize(text_indices * base + words.distinct()[0])
    bigram_ids, _ = factorize(word_ids[:-2] * base + word_ids[1:-1])
    trigram_ids, _ = factorize(bigram_ids * base + word_ids[2:])
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    in_repeated_trigram = np.zeros(len(words), bool)
    in_repeated_trigram[repeat_starts[:, None] + np.arange(3)] = True
    top_word_counts = np.zeros(len(text_offsets) - 1, np.int64)
    np.maximum.at(top_word_counts, unique_keys // base, np.bincount(word_ids))
    return {
        "n_repeat_words": row_sums(in_repeated_trigram, text_offsets),
        "n_distinct_words": np.bincount(
            unique_keys // base, minlength=len(top_word_counts)
        ),
        "n_top_word": top_word_counts,
        "n_stutters": np.bincount(
            text_indices[1:][word_ids[1:] == word_ids[:-1]],
            minlength=len(top_word_counts),
        ),
    }


def _count_line_repeats(text_bytes: Ragged) -> dict[str, np.ndarray]:
    lines, text_offsets = split_runs(text_bytes, text_bytes.values != ord("\n"))
    is_nonblank = row_sums(~is_space(lines.values), lines.offsets) > 0
    base = len(lines) + 1
    _, unique_keys = factorize(
        (offsets_to_row_indices(text_offsets) * base + lines.distinct()[0])[is_nonblank]
    )
    n_lines = row_sums(is_nonblank, text_offsets)
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(unique_keys // base, minlength=len(text_bytes)),
    }


def _count_characters(words: Ragged, text_offsets: np.ndarray) -> dict[str, np.ndarray]:
    data = words.values
    byte_offsets = words.offsets[text_offsets]
    # Non-ASCII characters count as letters unless their UTF-8 lead byte indicates punctuation, symbols or emoji.
    is_letter = ((data | 0x20) - ord("a") < 26) | (
        (data >= 0xC3) & (data < 0xF0) & (data != 0xE2)
    )
    is_repeated_punct = (
        (data < 0x80) & ~is_letter & (data - ord("0") > 9) & (data != ord("."))
    )
    is_repeated_punct[1:] &= data[1:] == data[:-1]
    is_repeated_punct[words.offsets[:-1]] = False
    return {
        "word_chars": row_sums((data & 0xC0) != 0x80, byte_offsets),
        "n_symbols": row_sums(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS]), byte_offsets
        ),
        "n_letters": row_sums(is_letter, byte_offsets),
        "n_capitals": row_sums(data - ord("A") < 26, byte_offsets),
        "n_lettered_words": row_sums(
            row_sums(is_letter, words.offsets) > 0, text_offsets
        ),
        "n_doubled_marks": row_sums(is_repeated_punct, byte_offsets),
    }


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    text_bytes = Ragged.from_binary(texts)
    words, text_offsets = split_runs(text_bytes, ~is_space(text_bytes.values))
    counts = {"n_words": np.diff(text_offsets), **_count_line_repeats(text_bytes)}
    counts |= _count_characters(words, text_offsets) | _count_word_repeats(
        words, text_offsets
    )
    return pa.StructArray.from_arrays([counts[name] for name in COUNTS], COUNTS)


def text_counts(text_column: str) -> Column:
    """Return a struct column with all `COUNTS` for each text."""
    return make_text_udf(
        _compute_text_counts, f"struct<{', '.join(f'{name}: long' for name in COUNTS)}>"
    )(text_of(text_column))


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and on bad documents."""

    rules: Sequence[Rule]
    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and the log-likelihood ratios of each rule's good and bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.right_on_good / (1 - self.right_on_bad)),
            np.log((1 - self.right_on_good) / self.right_on_bad),
        )

    def posterior(self, counts: Column) -> Column:
        """Return the posterior probability that a document with these counts is good."""
        prior, good_weights, bad_weights = self.log_odds()
        evidence = (
            lit([bad_weight, 0.0, good_weight])[rule.vote(counts) + 1]
            for rule, good_weight, bad_weight in zip(
                self.rules, good_weights.tolist(), bad_weights.tolist(), strict=True
            )
        )
        return 1 / (1 + exp(-sum(evidence, lit(prior))))


def estimate_accuracies(
    rules: Sequence[Rule],
    vote_patterns: np.ndarray,
    doc_counts: np.ndarray,
    iterations: int = 200,
) -> LabelModel:
    """Estimate rule accuracies by expectation-maximisation from vote patterns and their document counts."""
    good_votes = (vote_patterns > 0).astype(float)
    bad_votes = (vote_patterns < 0).astype(float)

    def smoothed_accuracy(
        weights: np.ndarray, hits: np.ndarray, misses: np.ndarray, prior: float
    ) -> np.ndarray:
        return (weights @ hits + _PRIOR_DOCUMENTS * prior) / (
            weights @ hits + weights @ misses + _PRIOR_DOCUMENTS
        )

    n_good = n_bad = np.zeros(len(vote_patterns))
    for _ in range(iterations):
        good_share = (n_good.sum() + _PRIOR_DOCUMENTS * _PRIOR_GOOD) / (
            n_good.sum() + n_bad.sum() + _PRIOR_DOCUMENTS
        )
        accuracy_on_good = smoothed_accuracy(
            n_good, good_votes, bad_votes, _PRIOR_RIGHT_ON_GOOD
        )
        # Clamp so that a rule can be uninformative, but its bad vote never raises the probability of being good.
        accuracy_on_bad = np.maximum(
            smoothed_accuracy(n_bad, bad_votes, good_votes, _PRIOR_RIGHT_ON_BAD),
            1 - accuracy_on_good,
        )
        model = LabelModel(rules, good_share, accuracy_on_good, accuracy_on_bad)
        prior, good_weights, bad_weights = model.log_odds()
        n_good = doc_counts / (
            1 + np.exp(-(prior + good_votes @ good_weights + bad_votes @ bad_weights))
        )
        n_bad = doc_counts - n_good
    return model


def _resolve_counts(text_column: str, counts_column: str | None) -> Column:
    return col(counts_column) if counts_column else text_counts(text_column)


def fit_label_model(
    docs_df: DataFrame,
    rules: Sequence[Rule] = RULES,
    text_column: str = "text",
    counts_column: str | None = None,
) -> LabelModel:
    """Fit the label model on the rules' votes for all documents, aggregated by vote pattern in Spark.

    To fit and score with one scan of the texts, materialize `text_counts` and pass it as `counts_column` to both steps.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give 1 to {MAX_RULES} rules, not {len(rules)}.")
    counts_df = docs_df.select(
        _resolve_counts(text_column, counts_column).alias("counts")
    )
    votes = [
        rule.vote(col("counts")).alias(f"vote_{index}")
        for index, rule in enumerate(rules)
    ]
    *vote_arrays, doc_counts = (
        column.to_numpy()
        for column in counts_df.groupBy(*votes).count().toArrow().columns
    )
    return estimate_accuracies(rules, np.column_stack(vote_arrays), doc_counts)


def _verdict_columns(
    counts: Column, model: LabelModel, min_probability: float, min_words: int
) -> dict[str, Column]:
    base_failed = (counts["n_words"] < min_words) | (
        2 * counts["n_repeat_words"] > counts["n_words"]
    )
    probability = model.posterior(counts)
    failed_rules = array(
        *(when(rule.vote(counts) < 0, rule.name) for rule in model.rules)
    )
    return {
        **{name: counts[name] for name in BASE_COUNTS},
        "base_failed": base_failed,
        "kept": ~base_failed & (probability >= min_probability),
        "quality_probability": probability,
        "objections": array_compact(failed_rules),
    }


def assess_quality(
    docs_df: DataFrame,
    model: LabelModel,
    min_probability: float = 0.5,
    min_words: int = MIN_WORDS,
    text_column: str = "text",
    counts_column: str | None = None,
) -> DataFrame:
    """Add text counts and quality columns to each row. Words are split on ASCII whitespace.

    - `n_words`, `word_chars` (characters in words) and `n_symbols` (characters in `SYMBOLS`).
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in a trigram that occurs at least twice.
    - `base_failed`: fewer than `min_words` words, or over half of them repeated. Null and empty texts fail this check.
    - `kept`: the base check passes and `quality_probability` is at least `min_probability`.
    - `objections`: the names of the rules that voted bad.

    Results depend only on the text, so ids may be null or duplicated, and identical texts get identical results.
    """
    build_columns = partial(
        _verdict_columns,
        model=model,
        min_probability=min_probability,
        min_words=min_words,
    )
    return with_derived_columns(
        docs_df, _resolve_counts(text_column, counts_column), build_columns
    )


def drop_low_quality(
    docs_df: DataFrame,
    model: LabelModel,
    min_probability: float = 0.5,
    min_words: int = MIN_WORDS,
    text_column: str = "text",
    counts_column: str | None = None,
) -> DataFrame:
    """Filter to the rows that `assess_quality` marks as `kept`, preserving the schema. Does not shuffle."""
    temp_column = temp_column_name()
    is_kept = _verdict_columns(col(temp_column), model, min_probability, min_words)[
        "kept"
    ]
    return (
        docs_df.withColumn(temp_column, _resolve_counts(text_column, counts_column))
        .filter(is_kept)
        .drop(temp_column)
    )
