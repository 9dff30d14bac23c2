"""Connected components of an exact Jaccard similarity self-join, using an index sharded by set overlap.

Each set is assigned a *pivot*: the set with the highest `typical` score among those it shares a prefix token with.
Sets with the same pivot are partitioned into shards of bounded size. Each shard computes the pivot's result first and
derives the others from it (`skip_index`), which joins a large cluster of near duplicates in linear time.

A second pass finds the remaining edges across shards and components. Each token's posting list is summarised as one
block per shard, and a set probes only the shards whose block cannot be pruned by the size or position filters.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from vitals.llm.arrays import Ragged, run_offsets
from vitals.llm.components import connected_components
from vitals.llm.joins import skew_inner_join
from vitals.llm.skip_index import SkipIndex
from vitals.session import Scratch

_LINK_SCHEMA = pa.schema({"node": pa.int64(), "component": pa.int64()})
SHARD_KEYS = ("pivot", "part")
# The sets indexed in a shard are compared pairwise, so limit the set count as well as the token count.
_SHARD_SETS = 128


def meets_threshold(count: Column, total: Column, threshold: Fraction) -> Column:
    """Check `count >= total * threshold` using integer arithmetic to avoid rounding errors."""
    return (
        count.cast("long") * threshold.denominator
        >= total.cast("long") * threshold.numerator
    )


def jaccard_components(
    sets_df: DataFrame,
    threshold: Fraction,
    scratch: Scratch,
    shard_tokens: int = 200_000,
) -> DataFrame:
    """Cluster sets with Jaccard similarity of at least `threshold`, in the output format of `connected_components`.

    `sets_df` has a unique long `node` and an array of distinct long `tokens`. The result is exact: `shard_tokens`, the
    approximate token count per shard, affects only performance. The cost is quadratic, though distributed across tasks,
    only for large groups of sets that share their rarest tokens but fall just below the threshold.
    """
    sorted_df = scratch.keep(sort_tokens_by_frequency(sets_df, threshold, scratch))
    postings_df = prefix_postings(sorted_df, threshold)
    node_pivots_df = scratch.keep(_with_pivot(postings_df, scratch))
    required_shards = ceil(
        greatest(F.sum("size") / shard_tokens, F.count("*") / _SHARD_SETS)
    )
    num_shards = least(F.count("*"), required_shards).alias("parts")
    pivot_stats_df = scratch.keep(
        node_pivots_df.groupBy("pivot").agg(F.count("*").alias("followers"), num_shards)
    )
    joined_df = skew_inner_join(
        node_pivots_df, pivot_stats_df, "pivot", uses="followers", spread="node"
    )
    assignments_df = scratch.keep(
        joined_df.select("node", "pivot", pmod(xxhash64("node"), "parts").alias("part"))
    )

    pivot_probes_df = pivot_stats_df.selectExpr(
        "pivot AS node", "pivot", "explode(sequence(0, parts - 1)) AS part"
    )
    singletons_df = sorted_df.withColumn("component", col("node"))
    components_df = connected_components(
        _find_links(
            assignments_df,
            pivot_probes_df,
            singletons_df,
            threshold,
            among_residents=True,
        ),
        scratch,
    )

    labelled_df = assignments_df.join(components_df, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    sharded_df = scratch.keep(sorted_df.join(labelled_df, "node"))
    probes_df = scratch.keep(
        _find_probe_shards(prefix_postings(sharded_df, threshold), threshold, scratch)
    )
    probed_assignments_df = assignments_df.join(
        probes_df.select(*SHARD_KEYS).distinct(), list(SHARD_KEYS)
    )
    cross_edges_df = scratch.keep(
        _find_links(
            probed_assignments_df,
            probes_df,
            sharded_df.drop(*SHARD_KEYS),
            threshold,
            among_residents=False,
        )
    )
    return (
        connected_components(components_df.union(cross_edges_df), scratch)
        if cross_edges_df.count()
        else components_df
    )


def sort_tokens_by_frequency(
    sets_df: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Sort each set's shared tokens rarest first, dropping sets with too few of them to reach the threshold.

    Returns `node`, the original `size`, the sorted `tokens` and `typical`, a size-normalised sum of token frequencies.
    """
    tokens_df = sets_df.select(
        "node", size("tokens").cast("long").alias("size"), "tokens"
    )
    tokens_df = tokens_df.select("node", "size", explode("tokens").alias("token"))
    frequencies_df = scratch.keep(
        tokens_df.groupBy("token")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    shared_df = skew_inner_join(
        tokens_df,
        frequencies_df.withColumn("uses", col("holders")),
        "token",
        uses="uses",
        spread="node",
    )
    sorted_df = (
        shared_df.repartition("node")
        .groupBy("node", "size")
        .agg(
            sort_array(collect_list(struct("holders", "token")))["token"].alias(
                "tokens"
            ),
            (F.sum("holders") / sqrt("size")).alias("typical"),
        )
    )
    return sorted_df.filter(meets_threshold(size("tokens"), col("size"), threshold))


def prefix_postings(sorted_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each set into one row per prefix `token`, i.e. each token that could be its first match in a similar set.

    `reach` is the number of tokens from that position onwards, which is an upper bound on the overlap.
    """
    min_overlap = expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    )
    prefix = F.slice("tokens", 1, (size("tokens") - min_overlap + 1).cast("int"))
    prefixes_df = sorted_df.withColumns({"shared": size("tokens"), "tokens": prefix})
    postings_df = prefixes_df.select(
        *prefixes_df.drop("tokens").columns,
        posexplode("tokens").alias("position", "token"),
    )
    return postings_df.withColumn("reach", col("shared") - col("position"))


def _with_pivot(postings_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the `size` and `pivot` of each `node` that shares a prefix token. A node can be its own pivot."""
    most_typical = F.max(struct("typical", "node")).alias("top")
    token_stats_df = postings_df.groupBy("token").agg(
        F.count("*").alias("entries"), most_typical
    )
    joined_df = skew_inner_join(
        postings_df,
        scratch.keep(token_stats_df.filter("entries > 1")),
        "token",
        uses="entries",
        spread="node",
    )
    return joined_df.groupBy("node", "size").agg(F.max("top")["node"].alias("pivot"))


def _find_probe_shards(
    postings_df: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Pair each `node` with the other shards that may contain a similar set from a different component.

    At least one set of any such pair is outside the largest component in their token's posting list, so only sets
    outside that component need to probe.
    """
    shard = struct(*SHARD_KEYS)
    component_stats_df = postings_df.groupBy("token", "component").agg(
        F.count("*").alias("entries"),
        F.min(xxhash64(shard)).alias("low"),
        F.max(xxhash64(shard)).alias("high"),
    )
    token_stats_df = component_stats_df.groupBy("token").agg(
        F.sum("entries").alias("entries"),
        max_by("component", "entries").alias("main"),
        ((F.count("*") > 1) & (F.min("low") < F.max("high"))).alias("unsettled"),
    )
    unresolved_df = scratch.keep(token_stats_df.filter("unsettled").drop("unsettled"))
    entries_df = postings_df.select(
        "token", "node", "component", "size", "reach", shard.alias("home")
    )
    entries_df = scratch.keep(
        skew_inner_join(
            entries_df, unresolved_df, "token", uses="entries", spread="node"
        )
    )
    return find_candidate_shards(
        entries_df.withColumn("looks", col("component") != col("main")),
        threshold,
        scratch,
    )


def find_candidate_shards(
    entries_df: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return the candidate shards for each `node` with entries flagged `looks`, excluding its `home` shard.

    A block is pruned if it contains only the node's own `component`, or if the size and position filters exclude it.
    """
    # An entry can only match sets up to this size; the bound shrinks for tokens later in the set.
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = expr(f"reach * {numerator + denominator}L DIV {numerator} - size")
    blocks_df = entries_df.groupBy("token", col("home").alias("shard")).agg(
        F.min("size").alias("smallest"),
        F.max(max_match_size).alias("serves"),
        when(F.min("component") == F.max("component"), F.min("component")).alias(
            "only"
        ),
        count_if("looks").alias("lookers"),
    )
    candidates_df = _join_token_blocks(
        entries_df.filter("looks"), scratch.keep(blocks_df), scratch
    ).filter(
        (col("shard") != col("home"))
        & ~col("component").eqNullSafe(col("only"))
        & (col("size") <= col("serves"))
        & (col("smallest") <= max_match_size)
    )
    return candidates_df.select("node", "shard.*").distinct()


def _join_token_blocks(
    probes_df: DataFrame,
    blocks_df: DataFrame,
    scratch: Scratch,
    rows_per_salt: int = 1_000,
) -> DataFrame:
    """Join probe sets to blocks on `token`, salting frequent tokens and replicating their blocks for each salt."""
    num_salts = ceil(F.sum("lookers") / rows_per_salt).alias("lanes")
    token_stats_df = scratch.keep(
        blocks_df.groupBy("token").agg(
            num_salts, (F.sum("lookers") + F.count("*")).alias("uses")
        )
    )
    probe_side_df = skew_inner_join(
        probes_df, token_stats_df, "token", uses="uses", spread="node"
    )
    block_side_df = skew_inner_join(
        blocks_df, token_stats_df, "token", uses="uses", spread="shard"
    )
    return probe_side_df.withColumn("lanes", pmod(xxhash64("node"), "lanes")).join(
        block_side_df.withColumn("lanes", explode(sequence(lit(0), col("lanes") - 1))),
        ["token", "lanes"],
    )


def _find_links(
    assignments_df: DataFrame,
    probes_df: DataFrame,
    sets_df: DataFrame,
    threshold: Fraction,
    among_residents: bool,
) -> DataFrame:
    """Return enough edges to connect each shard's probe sets to the similar sets indexed in that shard.

    If `among_residents` is true, the indexed sets are also matched against each other. Only the indexed sets are held
    in memory; probe sets (flagged `visitor`) are streamed, so there can be any number of them.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = []
        for shard_batches in group_batches_by_shard(batches):
            for edge in _find_shard_links(shard_batches, threshold, among_residents):
                edges.append(dict(zip(_LINK_SCHEMA.names, edge, strict=True)))
                if len(edges) == 10_000:
                    yield pa.RecordBatch.from_pylist(edges, _LINK_SCHEMA)
                    edges = []
        yield pa.RecordBatch.from_pylist(edges, _LINK_SCHEMA)

    members_df = assignments_df.withColumn("visitor", lit(0)).unionByName(
        probes_df.withColumn("visitor", lit(1))
    )
    member_sets_df = members_df.join(
        sets_df.select("node", "component", "size", "tokens"), "node"
    )
    partitioned_df = member_sets_df.repartition(*SHARD_KEYS).sortWithinPartitions(
        *SHARD_KEYS, "visitor"
    )
    return partitioned_df.mapInArrow(process_partition, "node long, component long")


def _split_at_shard_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever the shard key or the `visitor` flag changes."""
    for batch in batches:
        boundaries = np.unique(
            np.concatenate(
                [
                    run_offsets(batch[name].to_numpy())
                    for name in (*SHARD_KEYS, "visitor")
                ]
            )
        )
        yield from (batch[start:stop] for start, stop in pairwise(boundaries.tolist()))


def group_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group sorted batches by shard. No output batch mixes indexed rows with probe rows."""
    return (
        group
        for _, group in groupby(
            _split_at_shard_boundaries(batches),
            key=lambda batch: [batch[name][0] for name in SHARD_KEYS],
        )
    )


def _find_shard_links(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, among_residents: bool
) -> Iterator[tuple]:
    groups = groupby(batches, key=lambda batch: batch["visitor"][0])
    indexed_sets = pa.concat_batches(list(next(groups)[1]))
    index = SkipIndex(
        Ragged.from_lists(indexed_sets["tokens"]),
        indexed_sets["size"].to_numpy(),
        threshold,
    )
    initial_labels = indexed_sets["component"].to_numpy()
    labels = initial_labels.copy()

    def probe_and_merge(probes: pa.RecordBatch) -> Iterator[tuple]:
        tokens = Ragged.from_lists(probes["tokens"])
        sizes = probes["size"].to_pylist()
        for row, component in enumerate(probes["component"].to_pylist()):
            label = next(iter(labels[initial_labels == component]), component)
            if (candidate_mask := labels != label).any() and len(
                matches := index.similar(tokens[row], sizes[row], candidate_mask)
            ):
                matched_labels = np.unique(labels[matches])
                labels[np.isin(labels, matched_labels)] = label
                yield from ((label, matched_label) for matched_label in matched_labels)

    for _, probe_batches in groups:
        for batch in probe_batches:
            yield from probe_and_merge(batch)
    if among_residents:
        yield from probe_and_merge(indexed_sets)
