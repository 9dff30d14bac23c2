"""Similarity digests built from a text's statistically improbable byte windows (after Roussev, 2010).

Each window of `WINDOW_SIZE` bytes is assigned an entropy class, and classes are ranked by their rarity in the corpus.
A window is selected as a feature if it is the rarest in enough sliding neighbourhoods. Features are inserted into a
sequence of small Bloom filters, and two digests are scored by how far their filters overlap beyond chance. Feature
selection depends only on nearby bytes, so shared passages yield the same features regardless of their position.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from vitals.llm.arrays import (
    Ragged,
    sliding_uint64,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    mix64,
    text_slices,
)
from vitals.llm.frames import make_text_udf, text_of, sum_batch_counts

WINDOW_SIZE = 32
FILTER_BYTES = 256
FEATURES_PER_FILTER = 160
_FILTER_BITS = 8 * FILTER_BYTES
_BITS_PER_FEATURE = 5
_NUM_ENTROPY_CLASSES = 1_001
_MIN_POPULARITY = WINDOW_SIZE // 4
_CHANCE_OVERLAP_STDDEVS = 4
# Small slices keep the data in the CPU cache across the many passes over it.
_SLICE_BYTES = 1 << 16
_NO_WINDOW_SENTINEL = np.int64(_NUM_ENTROPY_CLASSES) << 32

# A window's entropy decreases as the sum of c * log2(c) over its byte counts c grows. The sum is stored in fixed point.
_COUNTS = np.arange(WINDOW_SIZE + 1)
_ENTROPY_TERMS = np.rint(
    _COUNTS
    * np.log2(np.maximum(_COUNTS, 1))
    / (WINDOW_SIZE * np.log2(WINDOW_SIZE))
    * ((_NUM_ENTROPY_CLASSES - 1) << 16)
)
_ENTROPY_DELTAS = np.diff(_ENTROPY_TERMS).astype(np.int32)


def _pad_to_window(texts: pa.Array) -> Ragged:
    """Return the texts as bytes, zero-padding any shorter than a window so that each yields exactly one feature."""
    return Ragged.from_binary(texts).padded(WINDOW_SIZE, 0)


def entropy_classes(text_bytes: Ragged) -> np.ndarray:
    """Return the entropy class of the window starting at each byte, from 0 (all bytes equal) to 1000 (all distinct).

    Windows that extend past the end of their text get the sentinel class 1001.
    """
    data = text_bytes.values
    matches_ahead, matches_behind = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW_SIZE):
        is_match = (data[lag:] == data[:-lag]).view(np.uint8)
        matches_ahead[:-lag] += is_match
        matches_behind[lag:] += is_match
    deltas = _ENTROPY_DELTAS.take(matches_behind)
    deltas[WINDOW_SIZE:] -= _ENTROPY_DELTAS.take(matches_ahead[:-WINDOW_SIZE])
    classes = np.empty(len(data), np.int64)
    classes[: 1 - WINDOW_SIZE] = (
        _NUM_ENTROPY_CLASSES
        - 1
        - (np.cumsum(deltas, dtype=np.int32)[WINDOW_SIZE - 1 :] >> 16)
    )
    classes[text_bytes.offsets[1:, None] - np.arange(1, WINDOW_SIZE)] = (
        _NUM_ENTROPY_CLASSES
    )
    return classes


@dataclass(frozen=True)
class EntropyRanks:
    """The rank of each entropy class, rarest first. Digests are comparable only if built with the same ranks."""

    ranks: np.ndarray

    def features(self, text_bytes: Ragged) -> np.ndarray:
        """Return the start offsets of the windows selected as features.

        A window is selected if it is the rarest (leftmost on ties) in enough runs of `WINDOW_SIZE` consecutive windows.
        """
        window_ranks = np.append(
            self.ranks.astype(np.int64) << 32, _NO_WINDOW_SENTINEL
        )[entropy_classes(text_bytes)]
        minima = np.concatenate(
            [
                np.full(WINDOW_SIZE - 1, _NO_WINDOW_SENTINEL),
                window_ranks | np.arange(len(window_ranks)),
            ]
        )
        for level in range(WINDOW_SIZE.bit_length() - 1):
            minima = np.minimum(minima[: -(1 << level)], minima[1 << level :])
        run_bounds = run_offsets(minima)
        selected = minima[run_bounds[:-1][np.diff(run_bounds) >= _MIN_POPULARITY]]
        return selected[selected < _NO_WINDOW_SENTINEL] & 0xFFFFFFFF

    def digests(self, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                self._chains(_pad_to_window(texts[rows]))
                for rows in text_slices(texts, _SLICE_BYTES)
            ]
        )

    def _chains(self, text_bytes: Ragged) -> pa.Array:
        """Build each text's sequence of Bloom filters, deduplicating features within a text."""
        starts = self.features(text_bytes)
        words = sliding_uint64(text_bytes.values)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, WINDOW_SIZE, 8):
            hashes = mix64(hashes + words[starts + offset] + np.uint64(1))
        text_indices = np.searchsorted(text_bytes.offsets, starts, "right") - 1
        unique_indices = np.sort(
            np.unique(hashes + text_indices.view(np.uint64), return_index=True)[1]
        )
        feature_offsets = np.searchsorted(
            text_indices[unique_indices], np.arange(len(text_bytes) + 1)
        )
        filter_offsets = lengths_to_offsets(
            -(-np.diff(feature_offsets) // FEATURES_PER_FILTER)
        )
        text_indices = offsets_to_row_indices(feature_offsets)
        filter_indices = (
            filter_offsets[text_indices]
            + (np.arange(len(unique_indices)) - feature_offsets[text_indices])
            // FEATURES_PER_FILTER
        )
        bits = np.zeros((filter_offsets[-1], _FILTER_BITS), bool)
        for probe in range(_BITS_PER_FEATURE):
            bits[
                filter_indices,
                (hashes[unique_indices] >> np.uint64(11 * probe)) % _FILTER_BITS,
            ] = True
        return (
            Ragged(np.packbits(bits), filter_offsets * FILTER_BYTES)
            .to_binary()
            .cast(pa.binary())
        )


def fit_entropy_ranks(docs: DataFrame, text_column: str = "text") -> EntropyRanks:
    """Rank the entropy classes by their window count across the corpus.

    Very low-entropy classes rank last regardless of rarity, because padding and separator lines are not distinctive.
    """

    def count_classes(texts: pa.Array) -> np.ndarray:
        classes_by_slice = (
            entropy_classes(_pad_to_window(texts[rows]))
            for rows in text_slices(texts, _SLICE_BYTES)
        )
        return sum(
            np.bincount(classes, minlength=_NUM_ENTROPY_CLASSES)[:_NUM_ENTROPY_CLASSES]
            for classes in classes_by_slice
        )

    window_counts = sum_batch_counts(
        docs.select(text_of(text_column)), count_classes, _NUM_ENTROPY_CLASSES
    )
    return EntropyRanks(
        np.argsort(np.lexsort((window_counts, np.arange(_NUM_ENTROPY_CLASSES) <= 100)))
    )


def similarity_digest(text_column: str, entropy_ranks: EntropyRanks) -> Column:
    """Compute each text's similarity digest, which takes `FILTER_BYTES` bytes per roughly 4,000 bytes of text.

    For given ranks, the digest depends only on the text. It is never null: null texts are treated as empty strings.
    """
    return make_text_udf(entropy_ranks.digests, "binary")(text_of(text_column))


def chain_likeness(left: bytes, right: bytes) -> float:
    """Score the similarity of two digests from the overlap of their Bloom filters.

    Each filter of the digest with fewer set bits is scored against its best match in the other digest, and the scores
    are averaged, weighted by set bits. All filter pairs are compared, so the runtime grows with the product of the
    text lengths: about two seconds for two 16 MB texts.
    """
    filter_arrays = (
        np.frombuffer(digest, np.uint64).reshape(-1, FILTER_BYTES // 8)
        for digest in sorted((left, right))
    )
    with_popcounts = [
        (filters, np.bitwise_count(filters).sum(axis=1, dtype=np.float64))
        for filters in filter_arrays
    ]
    (small, small_bits), (large, large_bits) = sorted(
        with_popcounts, key=lambda pair: pair[1].sum()
    )
    density, total = large_bits / _FILTER_BITS, 0.0
    for bloom_filter, bits in zip(small, small_bits, strict=True):
        overlap = np.bitwise_count(large & bloom_filter).sum(axis=1)
        chance_cutoff = bits * density + _CHANCE_OVERLAP_STDDEVS * np.sqrt(
            bits * density * (1 - density)
        )
        max_excess = np.maximum(np.minimum(bits, large_bits) - chance_cutoff, 1e-9)
        total += bits * max(((overlap - chance_cutoff) / max_excess).max(), 0.0)
    return float(total / small_bits.sum())


def _digest_similarities(firsts: pa.Array, seconds: pa.Array) -> pa.Array:
    pairs = zip(firsts.to_pylist(), seconds.to_pylist(), strict=True)
    return pa.array(
        [chain_likeness(a, b) if a and b else None for a, b in pairs], pa.float64()
    )


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimate the containment (0 to 1) of the smaller digest's text in the other's; null if either digest is null."""
    return arrow_udf(_digest_similarities, "double")(left, right)


def compare_texts(
    text_column: str, other_columns: Sequence[str], entropy_ranks: EntropyRanks
) -> Column:
    """Compute and compare the digests of several text columns in a single UDF call.

    Returns a struct with one field per column, holding its `digest` and its similarity to `text_column` as `likeness`.
    """
    column_names = [text_column, *other_columns]

    def compare_columns(*columns: pa.Array) -> pa.Array:
        reference, *others = (entropy_ranks.digests(texts) for texts in columns)
        results = [
            (reference, pa.repeat(1.0, len(reference))),
            *((other, _digest_similarities(reference, other)) for other in others),
        ]
        fields = [
            pa.StructArray.from_arrays(pair, ["digest", "likeness"]) for pair in results
        ]
        return pa.StructArray.from_arrays(fields, column_names)

    fields_ddl = ", ".join(
        f"`{name}`: struct<digest: binary, likeness: double>" for name in column_names
    )
    return arrow_udf(compare_columns, f"struct<{fields_ddl}>").asNondeterministic()(
        *map(text_of, column_names)
    )
