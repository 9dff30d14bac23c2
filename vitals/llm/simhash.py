"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    lpad,
    row_number,
    struct,
)

from vitals.llm.arrays import (
    Ragged,
    is_space,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_runs,
)
from vitals.llm.buckets import bucket_components
from vitals.llm.frames import document_key, temp_column_name, make_text_udf, text_of
from vitals.llm.joins import skew_inner_join
from vitals.llm.pigeonhole import plan_search, generate_probes
from vitals.session import Scratch, materialize

_SEED = 42
_VERIFY_BATCH_SIZE = 4_096
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _shingle_hashes(texts: pa.Array, shingle_words: int) -> Ragged:
    """Hash each text's space-joined word shingles with XXH64. A text shorter than one shingle is hashed whole."""
    text = Ragged.from_binary(pc.ascii_lower(texts))
    words, text_offsets = split_runs(text, ~is_space(text.values))
    joined = np.insert(words.values, words.offsets[1:], ord(" ")).tobytes()
    word_starts = words.offsets + np.arange(len(words) + 1)
    word_counts = np.diff(text_offsets)
    offsets = lengths_to_offsets(
        np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    )
    rows = offsets_to_row_indices(offsets)
    first_word = np.arange(offsets[-1]) + (text_offsets - offsets)[rows]
    starts = word_starts[first_word]
    ends = word_starts[first_word + np.minimum(word_counts, shingle_words)[rows]] - 1
    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(joined[start:end], _SEED)
        for start, end in zip(starts.data, ends.data, strict=True)
    )
    return Ragged(np.fromiter(hashes, "<u8", len(first_word)), offsets)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes = _shingle_hashes(texts, shingle_words)
    bin_offsets = offsets_to_row_indices(hashes.offsets) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_BITS
        for byte in hashes.values.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > hashes.lengths[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _find_close_pairs(
    members: pa.StructArray, tiles: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find pairs within `max_distance` bits, comparing each `resident` row with the later rows of its tile.

    The comparisons are vectorised across all tiles.
    """
    fingerprints = members.field("node").to_numpy()
    left = np.flatnonzero(members.field("resident").to_numpy(zero_copy_only=False))
    max_gaps = tiles[np.searchsorted(tiles, left, "right")] - left - 1
    order = np.argsort(max_gaps)
    left, max_gaps = left[order], max_gaps[order]
    pairs = [np.empty((2, 0), np.int64)]
    for gap in range(1, max_gaps.max(initial=0) + 1):
        active = left[np.searchsorted(max_gaps, gap) :]
        diff_bits = (fingerprints[active] ^ fingerprints[active + gap]).view(np.uint64)
        matches = active[np.bitwise_count(diff_bits) <= max_distance]
        pairs.append([matches, matches + gap])
    return tuple(np.concatenate(pairs, axis=1))


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    max_parts: int = 4,
    block_size: int = 1_024,
) -> DataFrame:
    """Return the exact connected components of distinct 64-bit values, linking those within `max_distance` bits.

    The result has the same schema as `connected_components`. `max_parts` and `block_size` only affect performance.
    Large groups of values that share buckets without matching are re-bucketed with their own search plan.
    """

    def assign_buckets(nodes: DataFrame) -> DataFrame:
        return generate_probes(
            nodes, plan_search(nodes, max_distance, max_parts)
        ).withColumn("weight", lit(1))

    verify = partial(_find_close_pairs, max_distance=max_distance)
    return bucket_components(
        assign_buckets(fingerprints),
        verify,
        scratch,
        block_size,
        _VERIFY_BATCH_SIZE,
        regroup=assign_buckets,
    )


def _group_by_fingerprint(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
    keep_in: Scratch | None,
) -> tuple[DataFrame, DataFrame]:
    """Fingerprint the documents and group near-duplicates, returning two DataFrames.

    The first has the `member` (key and id) and `fingerprint` of every row. The second has one row per fingerprint,
    with its row count (`copies`) and the smallest member of its group (`first`).
    """
    fingerprint = make_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    )(text_of(text_column))
    member = struct(
        document_key(id_column, text_column).alias("key"), col(id_column).alias("id")
    )
    hashed = materialize(
        docs.select(member.alias("member"), fingerprint.alias("fingerprint")),
        "simhashes",
        keep_in,
    )
    with Scratch(docs.sparkSession, "simhash-groups") as scratch:
        by_fingerprint = hashed.groupBy(col("fingerprint").alias("node"))
        distinct = scratch.keep(
            by_fingerprint.agg(
                F.min("member").alias("first"), count("*").alias("copies")
            )
        )
        components = hamming_components(distinct.select("node"), max_distance, scratch)
        labelled = distinct.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        labelled = scratch.keep(labelled)
        roots = labelled.groupBy("component").agg(
            F.min("first").alias("first"), count("*").alias("nodes")
        )
        groups = skew_inner_join(
            labelled.drop("first"),
            scratch.keep(roots),
            "component",
            uses="nodes",
            spread="node",
        )
        fingerprint_groups = groups.selectExpr("node AS fingerprint", "copies", "first")
        return hashed, materialize(fingerprint_groups, "simhash-groups", keep_in)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_in: Scratch | None = None,
) -> DataFrame:
    """Return each row's id, `fingerprint` (16 hex digits) and `component_id` (the smallest id in its component).

    A-Z are lower-cased and words are split on ASCII whitespace. A fingerprint bit is set if it is set in more than
    half of the XXH64 hashes (seed 42) of the text's shingles, including repeated shingles. Null, empty and blank texts
    have fingerprint zero and are matched like any other. Documents are linked if their fingerprints differ in at most
    `max_distance` bits. Duplicate rows are preserved, and a group whose ids are all null has a null `component_id`.

    Fingerprints are deduplicated before the search, and no text is shuffled. The result reads materialized
    fingerprints, which are stored in `keep_in` if given and permanently otherwise.
    """
    hashed, groups = _group_by_fingerprint(
        docs, shingle_words, max_distance, id_column, text_column, keep_in
    )
    return skew_inner_join(
        hashed, groups, "fingerprint", uses="copies", spread="member"
    ).select(
        col("member.id").alias(id_column),
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_in: Scratch | None = None,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group found by `near_duplicate_groups`.

    Ties between rows with the same id and text are broken arbitrarily. The texts are joined only to the keys that have
    rows to drop, so they are not shuffled as long as Spark finds those keys small enough to broadcast.
    """
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    with Scratch(docs.sparkSession, "simhashes") as scratch:
        hashed, groups = _group_by_fingerprint(
            docs, shingle_words, max_distance, id_column, text_column, scratch
        )
        members = skew_inner_join(
            hashed, groups, "fingerprint", uses="copies", spread="member"
        )
        counts = members.groupBy(
            col("member.key").alias(key_col), expr("member.key = first.key AS stays")
        ).count()
        duplicate_keys = materialize(
            counts.filter("NOT stays OR count > 1"), "near-duplicates", keep_in
        )
    keyed = docs.withColumn(key_col, document_key(id_column, text_column))
    deduplicated = keyed.join(duplicate_keys, key_col, "left_anti")
    if not duplicate_keys.filter("stays").isEmpty():
        ties = keyed.join(duplicate_keys.filter("stays"), key_col, "left_semi")
        numbered = ties.withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        deduplicated = deduplicated.union(
            numbered.filter(col(row_number_col) == 1).drop(row_number_col)
        )
    return deduplicated.drop(key_col)
