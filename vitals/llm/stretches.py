"""Find repeated word sequences, including those that start or end in the middle of a line.

A window is a word n-gram of fixed size, and its anchor (minimizer) is its half-length n-gram with the smallest hash.
Consecutive windows with the same anchor form a segment, so segment boundaries are content-defined. Segments are grouped
by digest, as lines are, which resolves exact duplicates and the interior of long passages with about one row per dozen
words. Equal windows have equal anchors, so only distinct segments that share an anchor are compared window by window.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from vitals.llm.arrays import (
    Ragged,
    is_space,
    lengths_to_offsets,
    offsets_to_row_indices,
    mix64,
    split_runs,
)
from vitals.llm.frames import make_text_udf, text_of
from vitals.llm.joins import prefilter_by_keys, skew_inner_join, skew_lookup_join
from vitals.session import Scratch, materialize

_HASH_BASE = 0x9E3779B97F4A7C15
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_SEGMENTS_SCHEMA = (
    "array<struct<anchor: long, digest: long, position: long, windows: long>>"
)
_HASH_SLICE_BYTES = 1 << 18


class _Windows:
    """Sliding word windows over a batch of texts. `starts` holds the batch-wide index of each window's first word."""

    def __init__(self, texts: pa.Array, size: int) -> None:
        text = Ragged.from_binary(pc.utf8_lower(texts))
        words, self.first_words = split_runs(text, ~is_space(text.values))
        keep_mask = ~_IS_PUNCTUATION[words.values]
        chars = words.values[keep_mask]
        bounds = np.append(0, np.cumsum(keep_mask))[words.offsets]
        positions = (
            np.arange(len(chars)) - np.repeat(bounds[:-1], np.diff(bounds))
        ).view(np.uint64)
        hashes = mix64(
            np.diff(
                np.append(np.uint64(0), np.cumsum(mix64(positions << 8 | chars)))[
                    bounds
                ]
            )
            + 1
        )
        powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
        self._sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
        self._inverses = np.cumprod(
            np.full(len(hashes), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self.size, self.words = size, len(hashes)
        self.offsets = lengths_to_offsets(
            np.maximum(np.diff(self.first_words) - size + 1, 0)
        )
        self.starts = (
            np.arange(self.offsets[-1])
            + (self.first_words - self.offsets)[offsets_to_row_indices(self.offsets)]
        )

    def _digest(self, starts: np.ndarray, num_words: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + num_words] - self._sums[starts])
            * self._inverses[starts]
        ).view(np.int64)

    def _anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of each window's anchor. Ties go to the leftmost candidate."""
        anchor_size = (self.size + 1) // 2
        indices = np.arange(self.words - anchor_size + 1)
        minima, covered, num_candidates = (
            self._digest(indices, anchor_size),
            1,
            self.size - anchor_size + 1,
        )
        while step := min(covered, num_candidates - covered):
            take_right = minima[step:] < minima[:-step]
            minima, indices = (
                np.where(take_right, values[step:], values[:-step])
                for values in (minima, indices)
            )
            covered += step
        return minima[self.starts], indices[self.starts]

    def digests(self) -> pa.Array:
        return Ragged(self._digest(self.starts, self.size), self.offsets).to_lists()

    def segments(self) -> pa.Array:
        anchors, anchor_starts = self._anchors()
        first_windows = np.flatnonzero(np.diff(anchor_starts, prepend=-1))
        starts = self.starts[first_windows]
        num_windows = np.diff(first_windows, append=len(anchor_starts))
        text_offsets = np.searchsorted(first_windows, self.offsets)
        positions = starts - self.first_words[offsets_to_row_indices(text_offsets)]
        fields = [
            anchors[first_windows],
            self._digest(starts, num_windows + self.size - 1),
            positions,
            num_windows,
        ]
        segments = pa.StructArray.from_arrays(
            fields, ["anchor", "digest", "position", "windows"]
        )
        return pa.ListArray.from_arrays(pa.array(text_offsets, pa.int32()), segments)


def find_repeated_word_runs(
    ranked: DataFrame, size: int, keep_in: Scratch | None = None
) -> DataFrame:
    """Return each `document` that repeats an earlier window of `size` words, with the repeated spans as `stretches`.

    `ranked` has the schema of `Units.ranked`. Words are split on ASCII whitespace; case and ASCII punctuation are
    ignored. Each span `(first, end)` is a zero-based, end-exclusive word range. Spans are unordered and may overlap.
    """
    order_cols = ranked.drop("text").columns
    location = struct(*order_cols, "position").alias("place")
    segment_udf = make_text_udf(
        lambda texts: _Windows(texts, size).segments(),
        _SEGMENTS_SCHEMA,
        _HASH_SLICE_BYTES,
    )
    with Scratch(ranked.sparkSession, "stretches") as scratch:
        exploded = ranked.select(
            *order_cols, segment_udf(text_of("text")).alias("segments")
        ).select(*order_cols, inline("segments"))
        segments = scratch.keep(
            exploded.select("anchor", "digest", "windows", location)
        )
        flagged = scratch.keep(
            _flag_repeats(
                scratch.keep(_join_shared_anchors(segments, scratch)), scratch
            )
        )
        unresolved = _join_shared_anchors(flagged.filter("NOT repeated"), scratch)
        windows = _explode_windows(unresolved, ranked, size, scratch).select(
            "anchor", "digest", "windows", location
        )
        repeats = flagged.unionByName(
            _flag_repeats(scratch.keep(windows), scratch)
        ).filter("repeated")
        start = col("place.position")
        span = struct(
            start.alias("first"), (start + col("windows") + size - 1).alias("end")
        )
        by_document = repeats.groupBy("place.document").agg(
            collect_set(span).alias("stretches")
        )
        return materialize(by_document, "repeated-stretches", keep_in)


def _join_shared_anchors(segments: DataFrame, scratch: Scratch) -> DataFrame:
    shared = scratch.keep(
        segments.groupBy("anchor").agg(count("*").alias("uses")).filter("uses > 1")
    )
    return skew_inner_join(
        prefilter_by_keys(segments, shared, "anchor"),
        shared,
        "anchor",
        uses="uses",
        spread="place",
    )


def _flag_repeats(units: DataFrame, scratch: Scratch) -> DataFrame:
    """Flag each segment or window as `repeated` unless it is the first occurrence of its anchor and digest."""
    join_key = struct("anchor", "digest")
    groups = units.groupBy(join_key.alias("content")).agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    duplicates = scratch.keep(groups.filter("copies > 1"))
    joined = skew_lookup_join(
        units, join_key, col("place"), duplicates, "content", "copies", "met"
    )
    is_repeat = expr(
        "met.first.document != place.document OR met.first.position != place.position"
    )
    return joined.withColumn("repeated", coalesce(is_repeat, lit(False))).drop("met")


def _explode_windows(
    segments: DataFrame, ranked: DataFrame, size: int, scratch: Scratch
) -> DataFrame:
    """Explode segments into one row per window. Only the texts that contain one of the segments are rehashed."""
    order_cols = ranked.drop("text").columns
    segment_set = collect_set(struct("anchor", "place.position", "windows")).alias(
        "wanted"
    )
    doc_segments = scratch.keep(segments.groupBy("place.document").agg(segment_set))
    matched_docs = prefilter_by_keys(ranked, doc_segments, "document").join(
        doc_segments, "document"
    )
    digest_udf = make_text_udf(
        lambda texts: _Windows(texts, size).digests(), "array<long>", _HASH_SLICE_BYTES
    )
    hashed = matched_docs.select(
        *order_cols, "wanted", digest_udf(text_of("text")).alias("digests")
    )
    slice_sql = "transform(wanted, s -> struct(s.anchor, s.position, slice(digests, int(s.position) + 1, int(s.windows))))"
    sliced = hashed.select(
        *order_cols, inline(expr(slice_sql)).alias("anchor", "first", "digests")
    )
    windows = sliced.select(
        *order_cols, "anchor", "first", posexplode("digests").alias("step", "digest")
    )
    return windows.withColumns(
        {"position": col("first") + col("step"), "windows": lit(1).cast("long")}
    )
