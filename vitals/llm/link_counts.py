"""Per-set match counts for an exact Jaccard self-join, computed without materializing the pairs.

Each set is encoded as its symmetric difference from the *pivot*, the most representative set in its component. The
overlap of two sets can be derived from their overlaps with the pivot and the few differences they share, so one shard
can hold thousands of near duplicates. The *core* consists of the sets within half the maximum distance of the pivot.
Jaccard distance satisfies the triangle inequality, so all core sets match each other and their counts are simply
summed. The remaining sets are partitioned into shards, which each set probes unless the size or position filters
prune their blocks.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    col,
    concat,
    count,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from vitals.llm.arrays import Ragged, concat_ranges, offsets_to_row_indices
from vitals.llm.joins import skew_inner_join
from vitals.llm.set_join import (
    SHARD_KEYS,
    group_batches_by_shard,
    prefix_postings,
    sort_tokens_by_frequency,
    meets_threshold,
    find_candidate_shards,
)
from vitals.llm.skip_index import min_overlap
from vitals.session import Scratch

_CORE_PART = -1


def link_counts(
    sets: DataFrame,
    components: DataFrame,
    threshold: Fraction,
    scratch: Scratch,
    shard_tokens: int = 200_000,
) -> DataFrame:
    """Return each `node` that matches other sets, with the sum of those sets' `copies` as `links`.

    `sets` must have a `copies` column in addition to the columns passed to `jaccard_components` to compute
    `components`. `shard_tokens` affects only performance. The cost for a cluster of near duplicates is its size times
    its number of non-core sets, distributed across the shards that hold those sets.
    """
    labels = components.union(
        components.selectExpr("component AS node", "component").distinct()
    )
    labelled = sets.join(labels, "node")
    sorted_sets = scratch.keep(
        sort_tokens_by_frequency(labelled, threshold, scratch).join(
            labelled.drop("tokens"), "node"
        )
    )
    sharded_sets = _assign_shards(
        scratch.keep(_compare_to_pivots(sorted_sets, threshold, scratch, shard_tokens)),
        scratch,
        shard_tokens,
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_batches in group_batches_by_shard(batches):
            yield from _count_in_shard(shard_batches, threshold)

    build_side = sharded_sets.filter(~col("core")).select(
        "node", *SHARD_KEYS, lit(0).alias("visitor")
    )
    members = build_side.unionByName(
        _find_probe_shards(sharded_sets, threshold, scratch).withColumn(
            "visitor", lit(1)
        )
    )
    payloads = sharded_sets.select(
        "node",
        "pivot",
        "size",
        "copies",
        "margin",
        "differences",
        col("part").alias("home"),
    )
    # A probe updates the counts on both sides, so for each pair of shards only the lower one probes the higher one.
    shard_rows = members.join(payloads, ["node", "pivot"]).filter("part >= home")
    shards = shard_rows.repartition(*SHARD_KEYS).sortWithinPartitions(
        *SHARD_KEYS, "visitor"
    )
    core_counts = sharded_sets.filter("core").selectExpr(
        "node", "core_copies - copies AS links"
    )
    partial_counts = shards.mapInArrow(count_partition, "node long, links long").union(
        core_counts
    )
    return partial_counts.groupBy("node").agg(F.sum("links").alias("links"))


def _compare_to_pivots(
    sorted_sets: DataFrame, threshold: Fraction, scratch: Scratch, tokens_per_salt: int
) -> DataFrame:
    """Add each set's `pivot`, its symmetric difference from the pivot (`differences`), a `core` flag and a `margin`.

    `margin` is the number of pivot tokens the set contains minus the number it lacks. The join to the pivot is salted
    by `lane` to avoid skew in large components.
    """
    component_stats = sorted_sets.groupBy("component").agg(
        count("*").alias("members"),
        F.max(struct("typical", "node"))["node"].alias("pivot"),
        least(count("*"), ceil(F.sum("size") / tokens_per_salt)).alias("lanes"),
    )
    component_stats = scratch.keep(component_stats)
    with_stats = skew_inner_join(
        sorted_sets.select("node", "component"),
        component_stats,
        "component",
        uses="members",
        spread="node",
    )
    salted_sets = sorted_sets.join(
        with_stats.select(
            "node", "pivot", pmod(xxhash64("node"), "lanes").alias("lane")
        ),
        "node",
    )
    pivots = component_stats.join(
        sorted_sets.selectExpr("node AS pivot", "tokens AS pivot_tokens"), "pivot"
    )
    replicated_pivots = pivots.selectExpr(
        "pivot", "pivot_tokens", "explode(sequence(0, lanes - 1)) AS lane"
    )
    differences = concat(
        array_except("tokens", "pivot_tokens"), array_except("pivot_tokens", "tokens")
    )
    pivot_diffs = salted_sets.join(
        replicated_pivots.hint("merge"), ["pivot", "lane"]
    ).withColumn("differences", differences)
    margin = F.size("tokens") - F.size("differences")
    overlap = (margin + F.size("pivot_tokens")) / 2
    is_core = meets_threshold(
        overlap, col("size") + F.size("pivot_tokens") - overlap, (1 + threshold) / 2
    )
    return pivot_diffs.withColumns({"margin": margin, "core": is_core}).drop(
        "pivot_tokens", "lane", "typical", "component"
    )


def _assign_shards(
    pivot_diffs: DataFrame, scratch: Scratch, shard_tokens: int
) -> DataFrame:
    """Add each set's shard number within its component (`part`) and the component's `core_copies`."""
    is_core = col("core")
    non_core_tokens = F.sum(when(~is_core, F.size("differences") + 1))
    component_stats = pivot_diffs.groupBy("pivot").agg(
        count("*").alias("members"),
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        ceil(non_core_tokens / shard_tokens).alias("parts"),
    )
    with_stats = skew_inner_join(
        pivot_diffs,
        scratch.keep(component_stats),
        "pivot",
        uses="members",
        spread="node",
    )
    return scratch.keep(
        with_stats.withColumn(
            "part", when(is_core, _CORE_PART).otherwise(pmod(xxhash64("node"), "parts"))
        )
    )


def _find_probe_shards(
    sharded_sets: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Pair each `node` with the other shards in its component that may hold a match; the last shard never probes."""
    postings = prefix_postings(sharded_sets.filter("parts > 0"), threshold).select(
        xxhash64("pivot", "token").alias("token"),
        "node",
        col("node").alias("component"),
        "size",
        "reach",
        struct(*SHARD_KEYS).alias("home"),
        (col("part") < col("parts") - 1).alias("looks"),
    )
    return find_candidate_shards(postings, threshold, scratch)


def _count_in_shard(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Count matches within a shard's build side and between its build and probe sides, emitting counts for both."""
    sides = groupby(batches, key=lambda batch: batch["visitor"][0])
    build_side = pa.concat_batches(list(next(sides)[1]))
    sizes, margins, copies = (
        build_side[name].to_numpy() for name in ("size", "margin", "copies")
    )
    build_differences = Ragged.from_lists(build_side["differences"])
    order = np.argsort(build_differences.values)
    tokens = build_differences.values[order]
    row_indices = offsets_to_row_indices(build_differences.offsets)[order]

    def iter_match_masks(probes: pa.RecordBatch) -> Iterator[np.ndarray]:
        differences = Ragged.from_lists(probes["differences"])
        for row, (size, margin) in enumerate(
            zip(probes["size"].tolist(), probes["margin"].tolist(), strict=True)
        ):
            starts, stops = (
                np.searchsorted(tokens, differences[row], side)
                for side in ("left", "right")
            )
            shared_counts = np.bincount(
                row_indices[concat_ranges(starts, stops - starts)], minlength=len(sizes)
            )
            yield (margin + margins) // 2 + shared_counts >= min_overlap(
                size + sizes, threshold
            )

    build_counts = np.array(
        [
            copies @ mask - copies[row] * mask[row]
            for row, mask in enumerate(iter_match_masks(build_side))
        ]
    )
    for batch in (batch for _, probe_batches in sides for batch in probe_batches):
        probe_counts = []
        for mask, probe_copies in zip(
            iter_match_masks(batch), batch["copies"].tolist(), strict=True
        ):
            probe_counts.append(copies @ mask)
            build_counts += probe_copies * mask
        yield pa.record_batch({"node": batch["node"], "links": probe_counts})
    yield pa.record_batch({"node": build_side["node"], "links": build_counts})
