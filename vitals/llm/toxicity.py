"""Score texts for toxicity after deobfuscating them.

A few words can make a text toxic regardless of its length, so the score is a logistic regression on the number of
distinct words in the deobfuscated text that match each cue. A cue is a whole-word or word-prefix feature with a
non-negative weight. Long texts match cues by chance, so counts are scaled by a factor between five (few distinct words)
and one (many). Padding a text with harmless prose can therefore only remove the short-text bonus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, xxhash64

from vitals.llm.arrays import (
    Ragged,
    factorize,
    sliding_uint64,
    find_sorted,
    offsets_to_row_indices,
    mix64,
    split_runs,
    text_slices,
)
from vitals.llm.deobfuscation import (
    CharacterModel,
    fit_character_model,
    deobfuscate_text,
)
from vitals.llm.frames import SLICE_BYTES, make_text_udf, text_of, with_derived_columns
from vitals.session import Scratch

_STEM_BYTES = range(3, 9)
_MIN_TOXIC_TEXTS = 2
_MIN_PRECISION = 0.5
_TRAINING_STEPS = 400
# The maximum short-text bonus for a cue, and the number of distinct words at which the bonus is halved.
_SHORT_TEXT_BONUS = 4
_HALF_BONUS_WORDS = 100


def _word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's row index and vocabulary id, and a zero-padded row of feature keys per vocabulary id."""
    text = Ragged.from_binary(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]", " ")
    )
    words, text_offsets = split_runs(
        text, (text.values - ord("a") < 26) | (text.values >= 0x80)
    )
    word_ids, vocab = words.distinct()
    starts = vocab.offsets[:-1]
    lengths = vocab.lengths
    positions = (np.arange(len(vocab.values)) - np.repeat(starts, lengths)).view(
        np.uint64
    )
    hash_sums = np.append(np.uint64(0), np.cumsum(mix64(positions << 8 | vocab.values)))
    prefixes = sliding_uint64(vocab.values)[starts]
    stems = [
        np.where(lengths > size, prefixes & np.uint64(256**size - 1), 0)
        for size in _STEM_BYTES
    ]
    return (
        offsets_to_row_indices(text_offsets),
        word_ids,
        np.column_stack([np.diff(hash_sums[vocab.offsets]), *stems]).view(np.int64),
    )


def _distinct_feature_columns(
    rows: np.ndarray, word_ids: np.ndarray, columns: np.ndarray, num_texts: int
) -> Ragged:
    """Return each text's distinct feature columns. `columns` maps word ids to feature columns, with -1 for none."""
    width = columns.max(initial=0) + 1
    has_feature = (columns >= 0).any(axis=1)[word_ids]
    word_columns = columns[word_ids[has_feature]]
    _, flat_indices = factorize(
        (rows[has_feature, None] * width + word_columns)[word_columns >= 0]
    )
    return Ragged(
        flat_indices % width,
        np.searchsorted(flat_indices // width, np.arange(num_texts + 1)),
    )


def _match_cues(clean_texts: pa.Array, cues: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return each deobfuscated text's cues, once per distinct matching word, and its short-text scale factor."""
    rows, word_ids, keys = _word_features(clean_texts)
    rows, word_ids = np.divmod(factorize(rows * len(keys) + word_ids)[1], len(keys))
    columns = find_sorted(cues, keys)
    has_cue = (columns >= 0).any(axis=1)[word_ids]
    word_columns = columns[word_ids[has_cue]]
    match_rows = np.repeat(rows[has_cue], (word_columns >= 0).sum(axis=1))
    matches = Ragged(
        word_columns[word_columns >= 0],
        np.searchsorted(match_rows, np.arange(len(clean_texts) + 1)),
    )
    distinct_word_counts = np.bincount(rows, minlength=len(clean_texts))
    return matches, 1 + _SHORT_TEXT_BONUS / (
        1 + distinct_word_counts / _HALF_BONUS_WORDS
    )


def _extract_cue_features(clean_texts: pa.Array, cues: np.ndarray) -> pa.Array:
    matches, scale = _match_cues(clean_texts, cues)
    return pa.StructArray.from_arrays([matches.to_lists(), scale], ["cues", "emphasis"])


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier: a character language model for deobfuscation, plus sorted cue keys and their weights."""

    characters: CharacterModel
    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        matches, scale = _match_cues(self.characters.restore(texts), self.cues)
        cue_sums = scale * np.bincount(
            offsets_to_row_indices(matches.offsets),
            self.weights[matches.values],
            len(texts),
        )
        return pa.array(1 / (1 + np.exp(-self.bias - cue_sums)))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], SLICE_BYTES)
    ):
        word_rows, word_ids, keys = _word_features(chunk["text"])
        codes, features = factorize(keys.ravel())
        columns = _distinct_feature_columns(
            word_rows,
            word_ids,
            np.where(keys != 0, codes.reshape(keys.shape), -1),
            len(chunk),
        )
        is_toxic = np.repeat(
            chunk["toxic"].to_numpy(zero_copy_only=False), columns.lengths
        )
        counts = [
            np.bincount(columns.values[mask], minlength=len(features))
            for mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch([features, *counts], ["feature", "toxic", "clean"])


def _select_cues(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features that occur mostly in toxic examples, with their smoothed log-odds as strengths."""
    partial_counts = examples.mapInArrow(
        _count_features, "feature long, toxic long, clean long"
    )
    totals = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    selected = totals.filter(
        (toxic >= _MIN_TOXIC_TEXTS) & (toxic > _MIN_PRECISION * (toxic + clean))
    )
    scored = selected.select(
        "feature", log((toxic + 1) / (clean + 1)).alias("strength")
    )
    cues = scored.toArrow().sort_by("feature")
    return cues["feature"].to_numpy(), cues["strength"].to_numpy()


def _fit_weights(
    matches: Ragged,
    scale: np.ndarray,
    labels: np.ndarray,
    strengths: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights by projected Adam. Stronger cues get a smaller L2 penalty."""
    rows = offsets_to_row_indices(matches.offsets)
    l2_penalties = np.append(penalty / strengths**2, 0.0)
    parameters, moment1, moment2 = np.zeros((3, len(l2_penalties)))
    for step in range(_TRAINING_STEPS):
        logits = parameters[-1] + scale * np.bincount(
            rows, parameters[matches.values], len(labels)
        )
        errors = 1 / (1 + np.exp(-logits)) - labels
        # Add one pseudo-example with no cues and a soft label of 0.1, so the bias stays finite for any labels.
        bias_gradient = errors.sum() + 1 / (1 + np.exp(-parameters[-1])) - 0.1
        cue_gradients = np.bincount(
            matches.values, (scale * errors)[rows], len(strengths)
        )
        gradient = np.append(cue_gradients, bias_gradient) + l2_penalties * parameters
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.95 * moment2 + 0.05 * gradient**2
        parameters -= (
            0.2 * (1 - step / _TRAINING_STEPS) * moment1 / (np.sqrt(moment2) + 1e-9)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    penalty: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit the character language model on all texts, and the cues on at most `max_examples` labelled texts.

    `labels` has the id and a label, where 1 means toxic. Examples are sampled by a hash of their id. Label rows with a
    null id or label are ignored, an id with several labels is toxic if any of them is, and duplicate texts count once.
    With no examples, every text scores 0.1.
    """
    char_model = fit_character_model(docs, text_column)
    labelled = labels.select(
        col(id_column).alias("id"), (col(label_column).cast("int") == 1).alias("toxic")
    ).dropna()
    sample = (
        labelled.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("id"))
        .limit(max_examples)
    )
    texts = docs.select(
        col(id_column).alias("id"), col(text_column).alias("text")
    ).join(broadcast(sample), "id")
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        examples = scratch.keep(
            texts.select(
                deobfuscate_text("text", char_model).alias("text"), "toxic"
            ).distinct()
        )
        cues, strengths = _select_cues(examples)
        cue_udf = make_text_udf(
            lambda batch: _extract_cue_features(batch, cues),
            "struct<cues: array<long>, emphasis: double>",
        )
        table = (
            examples.select(cue_udf("text").alias("seen"), "toxic")
            .limit(max_examples)
            .toArrow()
            .flatten()
        )
    matches = Ragged.from_lists(table["seen.cues"].combine_chunks())
    scale = table["seen.emphasis"].to_numpy()
    weights, bias = _fit_weights(
        matches, scale, table["toxic"].to_numpy(), strengths, penalty
    )
    return ToxicityModel(char_model, cues, weights, bias)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add a `score` column, from 0 to 1, and a `predicted` column, which is 1 if the score is at least `threshold`.

    The score depends only on the text, which is not truncated. Null and empty texts score the same as any text with no
    cues. No shuffle is required.
    """
    score = make_text_udf(model.scores, "double")(text_of(text_column))
    return with_derived_columns(
        docs,
        score,
        lambda value: {"score": value, "predicted": (value >= threshold).cast("int")},
    )
