"""Corpus-wide fuzzy line deduplication using MinHash over character shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    length,
    lit,
    min_by,
    xxhash64,
)

from vitals.llm.arrays import bounded_slices, text_slices
from vitals.llm.buckets import bucket_components
from vitals.llm.frames import SLICE_BYTES, sum_batch_counts
from vitals.llm.minhash import Banding, rarest_shingles, shingle_sets, similar_lines
from vitals.llm.shared_keys import find_shared_keys
from vitals.llm.units import LINE, Units, find_first_occurrences
from vitals.session import Scratch, materialize

_SHINGLE_SLICE_BYTES = 1 << 18
_COUNTER_BITS = 20
# Minimum weight of a line, in characters, when sizing blocks and slices. This also caps the number of lines in each.
_MIN_LINE_WEIGHT = 1_000


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    banding: Banding = Banding(),
    min_chars: int = 1,
    block_chars: int = 250_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    spans_column: str = "removed",
    keep_in: Scratch | None = None,
) -> DataFrame:
    """Remove duplicate and near-duplicate lines, keeping the first of each cluster by document id, then position.

    Two trimmed lines match if they share a MinHash band and the exact Jaccard similarity of their character shingles
    meets the threshold. Clusters are the connected components of those matches. The default banding has 99.6% recall
    at similarity 0.8 and nearly 100% above 0.85; exact duplicates always match. Blank lines and lines shorter than
    `min_chars` are kept. `block_chars` sets the size of the comparison blocks and does not affect the result.

    Returns every input row with its text rewritten and a `spans_column` listing the `(start, end)` spans removed from
    the original text. Null and empty texts are unchanged, and null ids sort last. Rows with the same id and text are
    treated as one document and get the same result. The result reads from materialized tables, which are kept
    indefinitely unless `keep_in` is given to manage them.
    """
    units = Units(LINE, min_chars, id_column, text_column)
    lines = units.explode(docs)

    def verify_candidates(
        members: pa.StructArray, tiles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = members.field("line")
        components = members.field("component").to_numpy()
        return similar_lines(
            texts,
            _compute_band_keys(texts, banding),
            components,
            tiles,
            banding.shingle,
            threshold,
        )

    distinct_lines = find_first_occurrences(lines).selectExpr(
        "digest AS node", "place", "copies"
    )
    first_occurrences = materialize(distinct_lines, "first-lines", keep_in)
    line_count = first_occurrences.agg(F.sum("copies")).first()[0] or 0
    with Scratch(docs.sparkSession, "similar-lines") as scratch:
        candidates = scratch.keep(_find_shared_bands(lines, banding, line_count))
        locations = scratch.keep(
            first_occurrences.join(candidates, "node", "left_semi")
        )
        texts = scratch.keep(_fetch_line_texts(locations, docs, units))
        members = scratch.keep(candidates.join(texts.drop("line"), "node")).select(
            explode("buckets").alias("bucket"),
            "node",
            "weight",
            lit(True).alias("resident"),
        )

        def rebucket(nodes: DataFrame) -> DataFrame:
            return scratch.keep(
                _bucket_by_rare_shingles(
                    scratch.keep(texts.join(nodes, "node")), banding.shingle, threshold
                )
            )

        payloads = texts.drop("weight")
        components = bucket_components(
            members,
            verify_candidates,
            scratch,
            block_chars,
            _SHINGLE_SLICE_BYTES,
            payloads,
            rebucket,
        )
        duplicates = materialize(
            _find_duplicate_nodes(locations, components), "similar-lines", keep_in
        )
    return units.keep_only(
        docs, first_occurrences.join(duplicates, "node", "left_anti"), spans_column
    )


def _compute_band_keys(lines: pa.Array, banding: Banding) -> np.ndarray:
    weights = np.maximum(pc.binary_length(lines).to_numpy(), _MIN_LINE_WEIGHT)
    return np.concatenate(
        [banding.keys(lines[rows]) for rows in bounded_slices(weights, 4 * SLICE_BYTES)]
    )


def _find_shared_bands(
    lines: DataFrame, banding: Banding, line_count: int
) -> DataFrame:
    """Return each distinct line (`node`) that shares a band with another, with the shared band keys as `buckets`."""

    def emit_band_keys(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        nodes, first_indices = np.unique(batch["node"].to_numpy(), return_index=True)
        yield _compute_band_keys(
            batch["unit"].take(first_indices), banding
        ).ravel(), np.repeat(nodes, banding.bands)

    shared_bands = find_shared_keys(
        lines.select(xxhash64("unit").alias("node"), "unit"),
        emit_band_keys,
        line_count * banding.bands,
    )
    return (
        shared_bands.repartition("node")
        .groupBy("node")
        .agg(collect_set("key").alias("buckets"))
    )


def _fetch_line_texts(locations: DataFrame, docs: DataFrame, units: Units) -> DataFrame:
    """Fetch the text of each line in `locations` from the document where it first occurs."""
    positions = locations.groupBy("place.document").agg(
        collect_list("place.position").alias("positions")
    )
    keyed_docs = docs.select(
        units.document.alias("document"), col(units.text_column).alias("text")
    )
    split_docs = keyed_docs.join(positions, "document").select(
        units.trimmed("text").alias("lines"), "positions"
    )
    exploded = split_docs.select("lines", explode("positions").alias("position"))
    lines = exploded.select(col("lines")[col("position")].alias("line")).distinct()
    weight = greatest(length("line"), lit(_MIN_LINE_WEIGHT))
    return lines.select(xxhash64("line").alias("node"), "line", weight.alias("weight"))


def _bucket_by_rare_shingles(
    texts: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Bucket lines by their rarest shingles to separate templated lines, which share bands but not rare shingles."""

    def count_shingles(lines: pa.Array) -> np.ndarray:
        counts = np.zeros(1 << _COUNTER_BITS, np.int64)
        for rows in text_slices(lines, _SHINGLE_SLICE_BYTES):
            np.add.at(
                counts,
                shingle_sets(lines[rows], shingle_size).values >> (64 - _COUNTER_BITS),
                1,
            )
        return counts

    shingle_counts = sum_batch_counts(
        texts.select("line"), count_shingles, 1 << _COUNTER_BITS
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in text_slices(batch["line"], _SHINGLE_SLICE_BYTES)
        ):
            sets = shingle_sets(chunk["line"], shingle_size)
            rows, hashes, is_resident = rarest_shingles(
                sets, shingle_counts[sets.values >> (64 - _COUNTER_BITS)], threshold
            )
            columns = [
                hashes.view(np.int64),
                chunk["node"].take(rows),
                chunk["weight"].take(rows),
                is_resident,
            ]
            yield pa.record_batch(columns, ["bucket", "node", "weight", "resident"])

    return texts.mapInArrow(
        assign_buckets, "bucket long, node long, weight int, resident boolean"
    )


def _find_duplicate_nodes(locations: DataFrame, components: DataFrame) -> DataFrame:
    """Return all nodes except the earliest in each connected component."""
    labelled = locations.join(components, "node", "left")
    earliest = labelled.groupBy(coalesce("component", "node")).agg(
        min_by("node", "place").alias("node")
    )
    return locations.select("node").join(earliest.select("node"), "node", "left_anti")
