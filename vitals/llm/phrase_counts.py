"""Count all frequent phrases exactly with a single external sort (based on Heafield et al., 2013).

A phrase's *key* is a group token followed by the phrase's words, each terminated by a space. In byte order, a key
immediately precedes all keys that it is a prefix of. Only the longest phrase at each text position, its *window*,
therefore needs sorting: the count of any shorter phrase is the sum over a contiguous range of windows.

Each task sorts its windows into runs, aggregates duplicates and splits the runs into compressed chunks. Spark
range-partitions the chunks and sorts them by first key, and each partition is merged as a stream. A partition boundary
can fall anywhere, even among the windows of one very common word, and every step uses bounded memory.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    octet_length,
    rand,
    spark_partition_id,
    substring,
)

from vitals.llm.arrays import (
    Ragged,
    bounded_slices,
    concat_ranges,
    is_space,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_spans,
    text_slices,
)
from vitals.llm.frames import SLICE_BYTES, release_memory
from vitals.session import Scratch

PHRASE_BREAKS = ".,;:!?\n\v\f\r"

# These limits bound task and driver memory; they do not affect the counts.
MAX_RANGES = 20_000
_SAMPLES_PER_RANGE = 100
_SPLITTER_BYTES = 64

_SPACE = ord(" ")
_CHUNK_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "first": pa.binary(),
        "size": pa.int32(),
        "packed": pa.binary(),
    }
)


@dataclass(frozen=True)
class SortSizes:
    """Target key bytes per sorted `run` and per `range` partition. These affect only performance."""

    run: int = 16 << 20
    range: int = 128 << 20

    def ranges_for(self, rows: DataFrame, key_bytes: int) -> int:
        min_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return min(max(key_bytes // self.range + 1, min_partitions), MAX_RANGES)


@dataclass(frozen=True)
class _Run:
    """A run of keys and their counts."""

    keys: pa.Array
    counts: np.ndarray

    def __getitem__(self, rows: slice) -> "_Run":
        return _Run(self.keys[rows], self.counts[rows])

    def position_of(self, key: bytes) -> int:
        return bisect_left(self.keys, key, key=lambda scalar: scalar.as_py())

    @classmethod
    def merged(cls, runs: list["_Run"]) -> "_Run":
        """Merge runs into one sorted run, summing the counts of duplicate keys."""
        keys = pa.concat_arrays([run.keys for run in runs])
        order = pc.sort_indices(keys).to_numpy()
        keys = keys.take(order)
        counts = np.concatenate([run.counts for run in runs])[order]
        group_starts = np.flatnonzero(_differs_from_previous(keys))
        return cls(
            keys.take(group_starts),
            np.add.reduceat(counts, group_starts, dtype=np.int64),
        )

    def packed(self, compressor: zstandard.ZstdCompressor) -> bytes:
        keys = Ragged.from_binary(self.keys)
        return compressor.compress(
            np.array([keys.lengths, self.counts], "<u4").tobytes()
            + keys.values.tobytes()
        )

    @classmethod
    def unpacked(cls, payload: bytes, num_keys: int) -> "_Run":
        buffer = np.frombuffer(zstandard.decompress(payload), np.uint8)
        lengths, counts = buffer[: 8 * num_keys].view("<u4").reshape(2, num_keys)
        return cls(
            Ragged(buffer[8 * num_keys :], lengths_to_offsets(lengths)).to_binary(),
            counts,
        )


def _differs_from_previous(values: pa.Array) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    return differs


def split_key_words(keys: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Split keys into words, keeping trailing spaces. Return the words and each key's offset into them."""
    key_bytes = Ragged.from_binary(keys)
    word_offsets = np.append(0, np.flatnonzero(key_bytes.values == _SPACE) + 1)
    return Ragged(key_bytes.values, word_offsets), np.searchsorted(
        word_offsets, key_bytes.offsets
    )


def _build_phrase_keys(docs: pa.RecordBatch, max_words: int, breaks: str) -> pa.Array:
    """Build the key of the longest phrase starting at each word."""
    text = Ragged.from_binary(pc.ascii_lower(docs["text"]))
    is_break = np.isin(np.arange(256), list(breaks.encode("ascii")))[text.values]
    in_word = ~is_break & ~is_space(text.values)
    starts, ends = run_spans(in_word, text.offsets)
    word_bytes = np.insert(text.values[in_word], np.cumsum(ends - starts), _SPACE)
    groups = Ragged.from_binary(docs["group"])
    word_indices = np.arange(len(starts))
    words = Ragged(
        np.append(word_bytes, groups.values),
        lengths_to_offsets(np.append(ends - starts + 1, groups.lengths)),
    )

    segment_offsets = np.searchsorted(
        starts, np.sort(np.append(np.flatnonzero(is_break), text.offsets))
    )
    lengths = (
        np.minimum(
            np.repeat(segment_offsets[1:], np.diff(segment_offsets)) - word_indices,
            max_words,
        )
        + 1
    )
    take_indices = concat_ranges(word_indices - 1, lengths)
    offsets = lengths_to_offsets(lengths)
    take_indices[offsets[:-1]] = len(starts) + offsets_to_row_indices(
        np.searchsorted(starts, text.offsets)
    )
    return words.take(take_indices).joined(offsets).to_binary()


def _iter_phrase_keys(
    batches: Iterable[pa.RecordBatch], max_words: int, breaks: str, max_bytes: int
) -> Iterator[pa.Array]:
    for batch in batches:
        for rows in text_slices(batch["text"], min(SLICE_BYTES // 4, max_bytes)):
            yield _build_phrase_keys(batch[rows], max_words, breaks)


def _iter_sorted_runs(
    key_batches: Iterable[pa.Array], run_bytes: int
) -> Iterator[_Run]:
    buffer, buffered_bytes = [], 0
    for keys in key_batches:
        buffer.append(_Run(keys, np.ones(len(keys), np.int32)))
        if (buffered_bytes := buffered_bytes + keys.total_values_length) >= run_bytes:
            yield _Run.merged(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield _Run.merged(buffer)


def _split_run_into_chunks(
    run: _Run, splitters: list[bytes], chunk_bytes: int
) -> pa.RecordBatch:
    compressor = zstandard.ZstdCompressor(level=1)
    chunks = []
    for range_id, (start, stop) in enumerate(
        pairwise([0, *map(run.position_of, splitters), len(run.keys)])
    ):
        range_run = run[start:stop]
        for chunk in (
            range_run[rows] for rows in text_slices(range_run.keys, chunk_bytes)
        ):
            first_key = chunk.keys[0].as_py()
            num_keys = len(chunk.keys)
            chunks.append(
                {
                    "range": range_id,
                    "first": first_key,
                    "size": num_keys,
                    "packed": chunk.packed(compressor),
                }
            )
    return pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)


def _merge_sorted_chunks(
    batches: Iterable[pa.RecordBatch], run_bytes: int
) -> Iterator[_Run]:
    """Merge a partition's chunks into a sorted stream of runs.

    Chunks arrive ordered by first key, so all keys before the next chunk's first key are final and can be emitted.
    """
    buffer, buffered_bytes = [], 0
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        if buffered_bytes >= run_bytes:
            merged = _Run.merged(buffer)
            split_index = merged.position_of(chunk["first"])
            buffer, buffered_bytes = [merged[split_index:]], 0
            yield merged[:split_index]
        buffer.append(_Run.unpacked(chunk["packed"], chunk["size"]))
        buffered_bytes += buffer[-1].keys.total_values_length
    if buffer:
        yield _Run.merged(buffer)


def _count_prefixes(run: _Run, min_count: int) -> Iterator[pa.RecordBatch]:
    """Yield the counts of the frequent prefixes in a sorted run.

    Prefixes at either end of the run are always emitted, because they may continue in an adjacent run.
    """
    words, key_offsets = split_key_words(run.keys)
    word_array = words.to_binary()
    cumulative_counts = lengths_to_offsets(run.counts)
    lengths = np.diff(key_offsets)
    is_new_prefix = np.zeros(len(lengths), bool)
    for depth in range(lengths.max()):
        is_new_prefix |= _differs_from_previous(
            word_array.take(key_offsets[:-1] + np.minimum(depth, lengths - 1))
        )
        is_new_prefix[1:] |= lengths[:-1] <= depth
        boundaries = np.append(np.flatnonzero(is_new_prefix), len(lengths))
        counts = np.diff(cumulative_counts[boundaries])
        emit_mask = counts >= min_count
        emit_mask[[0, -1]] = True
        emit_mask &= lengths[boundaries[:-1]] > depth
        prefix_lengths = np.full(emit_mask.sum(), depth + 1)
        prefixes = words.take(
            concat_ranges(key_offsets[boundaries[:-1][emit_mask]], prefix_lengths)
        ).joined(lengths_to_offsets(prefix_lengths))
        yield pa.record_batch(
            {"key": prefixes.to_binary().cast(pa.string()), "count": counts[emit_mask]}
        )


def choose_splitters(sample_df: DataFrame, num_ranges: int) -> list[bytes]:
    """Choose boundary keys for range partitions of roughly equal size from a random sample of keys."""
    prefixes_df = sample_df.select(
        substring(col("key").cast("binary"), 1, _SPLITTER_BYTES).alias("key")
    )
    sampled_keys = (
        prefixes_df.orderBy(rand(0))
        .limit(_SAMPLES_PER_RANGE * num_ranges)
        .toArrow()["key"]
        .sort()
        .to_pylist()
    )
    return sorted(
        {
            sampled_keys[len(sampled_keys) * i // num_ranges]
            for i in range(1, num_ranges)
        }
        if sampled_keys
        else ()
    )


def sample_fraction(rows: int, num_ranges: int) -> float:
    """Return the fraction of `rows` to sample for `choose_splitters`."""
    return min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(rows, 1))


def count_phrases(
    docs: DataFrame,
    text: Column,
    group: Column,
    scratch: Scratch,
    max_words: int,
    min_count: int,
    breaks: str = PHRASE_BREAKS,
    sizes: SortSizes = SortSizes(),
) -> DataFrame:
    """Return the `key` and `count` of each phrase of up to `max_words` words seen at least `min_count` times in its group.

    A-Z are lowercased, words are split on ASCII whitespace, and phrases never span an ASCII character in `breaks`.
    The group token is the hex-encoded group name, and the key consisting of only that token holds the group's total
    word count. Neither `text` nor `group` may be null.
    """
    texts_df = docs.select(
        concat(F.hex(group), lit(" ")).alias("group"), text.alias("text")
    )
    agg_exprs = count("*"), F.sum(octet_length("text")), F.max(col("task") + 1)
    num_rows, text_bytes, num_tasks = (
        texts_df.withColumn("task", spark_partition_id()).agg(*agg_exprs).first()
    )
    key_bytes = (text_bytes or 0) * (max_words + 1)
    num_ranges = sizes.ranges_for(docs, key_bytes)
    # A merge carries over at most one chunk per run, so chunks shrink as the corpus grows, down to a single key.
    chunk_bytes = max(sizes.run // (key_bytes // sizes.run + (num_tasks or 1)), 1)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in _iter_phrase_keys(batches, max_words, breaks, sizes.run):
            yield pa.record_batch({"key": keys[::_SAMPLES_PER_RANGE].cast(pa.binary())})

    sample_df = texts_df.sample(
        sample_fraction(num_rows, num_ranges), seed=0
    ).mapInArrow(sample_keys, "key binary")
    splitters = choose_splitters(sample_df, num_ranges)

    def sort_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _iter_sorted_runs(
            _iter_phrase_keys(batches, max_words, breaks, sizes.run), sizes.run
        ):
            yield _split_run_into_chunks(run, splitters, chunk_bytes)
            release_memory()

    def merge_and_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _merge_sorted_chunks(batches, sizes.run):
            for rows in bounded_slices(
                Ragged.from_binary(run.keys).lengths, SLICE_BYTES
            ):
                yield from _count_prefixes(run[rows], min_count)
            release_memory()

    chunks_df = texts_df.mapInArrow(
        sort_into_chunks, "range int, first binary, size int, packed binary"
    )
    sorted_df = chunks_df.repartitionById(
        len(splitters) + 1, "range"
    ).sortWithinPartitions("first")
    partial_counts_df = sorted_df.mapInArrow(merge_and_count, "key string, count long")
    return scratch.keep(
        partial_counts_df.groupBy("key")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )
