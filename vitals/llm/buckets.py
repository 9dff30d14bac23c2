"""Connected components of verified edges within candidate buckets, without enumerating each bucket's pairs.

A bucket within the capacity is verified in a single tile. A larger one is hash-partitioned into blocks, with its
smallest node replicated to each, so a large cluster of near-duplicates is connected at linear cost. Outliers (members
still outside the bucket's main component) are then compared with every block. Many outliers mean that the bucket key
is not selective, so the members are first re-bucketed by an exact method applied only to them. None of these
strategies loses an edge.

Members with a payload, such as text, are expensive to replicate. Their unresolved buckets are first merged by main
component and split into larger blocks, so a cluster is compared once rather than once per bucket it appears in.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    nvl2,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from vitals.llm.arrays import bounded_slices, lengths_to_offsets
from vitals.llm.components import connected_components, union_find
from vitals.llm.joins import skew_inner_join
from vitals.session import Scratch

# Takes the members of consecutive tiles and the tile offsets, and returns the index pairs of matching members. Each
# tile lists its `resident` members first. Edges implied by other edges or by equal `component` values may be omitted.
Verifier = Callable[[pa.StructArray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_LINKS_SCHEMA = "node long, component long"
_MAX_GRID_ROWS = 3
# Re-bucketing replicates a member's payload dozens of times, whereas a grid does so at most twice per grid row.
_MAX_MERGED_GRID_ROWS = 8
_MERGED_BLOCK_CAPACITY_FACTOR = 8


def bucket_components(
    members: DataFrame,
    verify: Verifier,
    scratch: Scratch,
    capacity: int,
    batch_weight: int,
    payloads: DataFrame | None = None,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the components of all verified edges within buckets, in the format of `connected_components`.

    Args:
        members: Has `bucket`, `node`, `weight` and `resident`. A pair is a candidate if either member is `resident`.
        capacity: Target weight of a block. Blocks of merged buckets are eight times as large.
        batch_weight: Target total weight per `verify` call.
        payloads: Extra columns keyed by `node`, joined to the members just before verification. They are expensive
            to shuffle, so when given, small buckets with the same smallest node share tiles, up to the capacity.
        regroup: Assigns a DataFrame of nodes to new buckets, such that every matching pair shares a bucket.
    """

    def verify_edges(assignments: DataFrame) -> DataFrame:
        tiled = assignments.select(
            "bucket", "tile", "resident", "node", "component", "weight"
        )
        return _compute_verified_links(
            tiled if payloads is None else tiled.join(payloads, "node"),
            verify,
            batch_weight,
        )

    unique_buckets = _deduplicate_buckets(members, capacity)
    buckets = scratch.keep(
        (
            unique_buckets
            if payloads is None
            else _assign_pools(unique_buckets, capacity)
        ).drop("weight")
    )
    block_members = _assign_block_tiles(_join_buckets(members, buckets))
    components = connected_components(
        verify_edges(
            block_members if payloads is None else _merge_pooled_members(block_members)
        ),
        scratch,
    )
    oversized_buckets = buckets.filter("blocks > 1")
    if not oversized_buckets.count():
        return components

    labelled = _join_buckets(members, oversized_buckets.select("bucket", "size")).join(
        components, "node", "left"
    )
    labelled = scratch.keep(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    unresolved = scratch.keep(_find_unresolved_buckets(labelled, capacity))
    max_grid_rows = _MAX_GRID_ROWS
    if payloads is not None:
        labelled = scratch.keep(
            _merge_by_main_component(_join_buckets(labelled, unresolved))
        )
        max_grid_rows = _MAX_MERGED_GRID_ROWS
        unresolved = scratch.keep(
            _find_unresolved_buckets(labelled, capacity * _MERGED_BLOCK_CAPACITY_FACTOR)
        )
    needs_regroup = (col("grid_rows") > max_grid_rows) & lit(regroup is not None)
    extra_edges = scratch.keep(
        verify_edges(
            _assign_grid_tiles(
                _join_buckets(labelled, unresolved.filter(~needs_regroup))
            )
        )
    )
    if unresolved.filter(needs_regroup).count():
        nodes = scratch.keep(
            _join_buckets(labelled, unresolved.filter(needs_regroup))
            .select("node")
            .distinct()
        )
        extra_edges = extra_edges.union(
            bucket_components(
                regroup(nodes), verify, scratch, capacity, batch_weight, payloads
            )
        )
    return (
        connected_components(components.union(extra_edges), scratch)
        if extra_edges.count()
        else components
    )


def _join_buckets(members: DataFrame, buckets: DataFrame) -> DataFrame:
    return skew_inner_join(members, buckets, "bucket", uses="size", spread="node")


def _num_blocks(size: Column, weight: Column, capacity: int) -> Column:
    return least(size, ceil(weight / capacity))


def _node_block_id(num_blocks_column: str) -> Column:
    return pmod(xxhash64("node"), col(num_blocks_column))


def _all_block_ids(num_blocks_column: str) -> Column:
    return sequence(lit(0), col(num_blocks_column) - 1)


def _deduplicate_buckets(members: DataFrame, capacity: int) -> DataFrame:
    """Return buckets with a candidate pair, deduplicated by membership, as near-duplicates share many buckets."""
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("size"),
        F.sum("weight").alias("weight"),
        F.min("node").alias("leader"),
        bool_or("resident").alias("inhabited"),
        bit_xor(xxhash64("node", "resident")).alias("roster"),
    )
    num_blocks = _num_blocks(col("size"), col("weight"), capacity).alias("blocks")
    candidate_buckets = bucket_stats.filter("size > 1 AND inhabited")
    by_membership = candidate_buckets.groupBy(
        "roster", "leader", "size", "weight", num_blocks
    )
    return by_membership.agg(F.min("bucket").alias("bucket")).drop("roster")


def _assign_block_tiles(members: DataFrame) -> DataFrame:
    tiles = when(col("node") == col("leader"), _all_block_ids("blocks")).otherwise(
        array(_node_block_id("blocks"))
    )
    return members.withColumns({"component": col("node"), "tile": explode(tiles)})


def _assign_pools(buckets: DataFrame, capacity: int) -> DataFrame:
    """Assign small buckets with the same `leader` (smallest node) to shared pools.

    A cluster of near-duplicates produces many buckets with slightly different members, mostly with the same leader.
    Buckets of up to half the capacity are pooled, and a new pool starts at every half capacity of cumulative weight.
    """
    half_capacity = max(capacity // 2, 1)
    poolable_weight = when(col("weight") <= half_capacity, col("weight"))
    weight_offset = (
        F.sum(poolable_weight).over(Window.partitionBy("leader").orderBy("bucket"))
        - poolable_weight
    )
    return buckets.withColumn(
        "pool",
        nvl2(
            poolable_weight,
            xxhash64("leader", floor(weight_offset / half_capacity)),
            col("bucket"),
        ),
    )


def _merge_pooled_members(block_members: DataFrame) -> DataFrame:
    by_node = block_members.repartition("node").groupBy(
        col("pool").alias("bucket"), "tile", "node", "component", "weight"
    )
    return by_node.agg(bool_or("resident").alias("resident"))


def _merge_by_main_component(members: DataFrame) -> DataFrame:
    """Merge buckets with the same `main` component, preserving all of their candidate pairs."""
    by_node = members.groupBy(
        col("main").alias("bucket"), "node", "component", "weight"
    )
    return by_node.agg(bool_or("resident").alias("resident"))


def _find_unresolved_buckets(labelled: DataFrame, capacity: int) -> DataFrame:
    """Return the buckets that span multiple components, each with its heaviest component as `main`.

    Every unresolved pair includes an outlier (a member outside `main`) and a `resident` member, so it is enough to
    compare all members with either set. `grid_rows` is the number of blocks needed for the smaller set.
    """
    resident = col("resident").cast("long")
    weight = col("weight")
    metrics = {
        "size": lit(1),
        "weight": weight,
        "residents": resident,
        "resident_weight": resident * weight,
    }
    component_stats = labelled.groupBy("bucket", "component").agg(
        *(F.sum(value).alias(name) for name, value in metrics.items())
    )
    main = F.max(struct("weight", "size", "component"))
    outlier_blocks = _num_blocks(
        F.sum("size") - main["size"], F.sum("weight") - main["weight"], capacity
    )
    resident_blocks = _num_blocks(
        F.sum("residents"), F.sum("resident_weight"), capacity
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        main["component"].alias("main"),
        (outlier_blocks <= resident_blocks).alias("by_strays"),
        least(outlier_blocks, resident_blocks).alias("grid_rows"),
        _num_blocks(F.sum("size"), F.sum("weight"), capacity).alias("blocks"),
        F.sum("size").alias("size"),
    )
    return bucket_stats.filter("grid_rows > 0")


def _assign_grid_tiles(members: DataFrame) -> DataFrame:
    """Assign members to a tile grid: one column per bucket block, one row per probe block (outliers or residents)."""
    is_probe = when(col("by_strays"), col("component") != col("main")).otherwise(
        col("resident")
    )
    column_tiles = transform(
        _all_block_ids("grid_rows"),
        lambda row: row * col("blocks") + _node_block_id("blocks"),
    )
    row_tiles = transform(
        _all_block_ids("blocks"),
        lambda block: _node_block_id("grid_rows") * col("blocks") + block,
    )
    tiles = when(is_probe, array_union(column_tiles, row_tiles)).otherwise(column_tiles)
    in_own_row = floor(col("tile") / col("blocks")) == _node_block_id("grid_rows")
    return members.withColumn("tile", explode(tiles)).withColumn(
        "resident", is_probe & in_own_row
    )


def _compute_verified_links(
    tiled: DataFrame, verify: Verifier, batch_weight: int
) -> DataFrame:
    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch["weight"].to_numpy(), batch_weight):
                tiles = batch["members"][rows]
                members = tiles.flatten()
                left, right = verify(
                    members, lengths_to_offsets(tiles.value_lengths().to_numpy())
                )
                component = members.field("component").to_numpy()
                yield pa.record_batch(
                    list(union_find(component[left], component[right])),
                    ["node", "component"],
                )

    member = struct(*tiled.drop("bucket", "tile", "weight").columns)
    aggregations = [
        sort_array(collect_list(member), asc=False).alias("members"),
        F.sum("weight").alias("weight"),
    ]
    tiles = (
        tiled.repartition("bucket", "tile").groupBy("bucket", "tile").agg(*aggregations)
    )
    return tiles.select("members", "weight").mapInArrow(verify_tiles, _LINKS_SCHEMA)
