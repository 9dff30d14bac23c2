"""Connected components using a distributed union-find."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64

from vitals.llm.joins import skew_inner_join
from vitals.session import Scratch


def union_find(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = endpoints[: len(left)]
    dst = endpoints[len(left) :]
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def _union_find_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(union_find(*(column.to_numpy() for column in batch.columns))),
            ["node", "component"],
        )


def _union_find_shard(links: pa.Table) -> pa.Table:
    """Run union-find on one shard's edges, setting `moved` if any input node had more than one distinct parent."""
    children = links["node"].to_numpy()
    parents = links["component"].to_numpy()
    order = np.argsort(children)
    has_multiple_parents = np.any(
        (np.diff(children[order]) == 0) & (np.diff(parents[order]) != 0)
    )
    nodes, roots = union_find(children, parents)
    return pa.table(
        {
            "node": nodes,
            "component": roots,
            "moved": np.full(len(nodes), has_multiple_parents),
        }
    )


def _union_find_by_shard(forest: DataFrame, num_shards: int) -> DataFrame:
    sharded = forest.select(
        "node", "component", pmod(xxhash64("node"), lit(num_shards)).alias("shard")
    )
    return sharded.groupBy("shard").applyInArrow(
        _union_find_shard, "node long, component long, moved boolean"
    )


def _summarize_parents(forest: DataFrame) -> DataFrame:
    """Return each parent (`component`) with its number of `children` and its own parent (`above`, null for roots)."""
    grandparents = forest.select(
        col("node").alias("component"), col("component").alias("above")
    )
    return (
        forest.groupBy("component")
        .agg(count("*").alias("children"))
        .join(grandparents, "component", "left")
    )


def _compress_paths(forest: DataFrame, parents: DataFrame) -> DataFrame:
    joined = skew_inner_join(
        forest, parents, "component", uses="children", spread="node"
    )
    return joined.select("node", coalesce("above", "component").alias("component"))


def connected_components(
    links: DataFrame, scratch: Scratch, shard_links: int = 250_000
) -> DataFrame:
    """Label each `node` with the smallest node reachable from it, as `component`. Root nodes are omitted.

    `links` is an edge list with two non-null long columns. Each edge is directed from the larger node to the smaller
    and sharded by the larger, and each shard runs union-find on about `shard_links` edges. This repeats until no node
    has two parents, then pointer jumping compresses paths until every parent is a root. The edge count never grows,
    and a very large component stays distributed across all shards, even when path compression joins it to one parent.
    """
    forest = scratch.keep(
        links.mapInArrow(_union_find_batches, "node long, component long")
    )
    num_shards = forest.count() // shard_links + 1
    forest = scratch.keep(_union_find_by_shard(forest, num_shards))
    while forest.filter("moved").count():
        forest = scratch.keep(_union_find_by_shard(forest, num_shards))
    while (
        (parents := scratch.keep(_summarize_parents(forest)))
        .filter("above IS NOT NULL")
        .count()
    ):
        forest = scratch.keep(_compress_paths(forest, parents))
    return forest.select("node", "component")
