"""Document clustering by the exact Jaccard similarity of word shingles.

Most documents have no near duplicate, and a hash-range sample of their shingles is enough to prune them: a set with
more unshared shingles than the threshold allows cannot match. Only the remaining candidates are shingled again and
passed to the similarity join (`set_join`), with one representative per distinct set.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from vitals.llm.arrays import (
    Ragged,
    concat_ranges,
    is_space,
    lengths_to_offsets,
    row_sums,
    mix64,
    split_runs,
)
from vitals.llm.frames import document_key, small_batch_scope, make_text_udf, text_of
from vitals.llm.joins import skew_inner_join
from vitals.llm.link_counts import link_counts
from vitals.llm.set_join import jaccard_components, meets_threshold
from vitals.llm.shared_keys import find_shared_keys
from vitals.session import Scratch, materialize

_SET_SUMMARY_SCHEMA = "struct<size: long, high: long, low: long, slice: binary>"


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles.

    A text with at least one word but fewer than `shingle_words` yields a single shingle.
    """
    text_bytes = Ragged.from_binary(pc.ascii_lower(texts))
    words, word_offsets = split_runs(text_bytes, ~is_space(text_bytes.values))
    word_ids, vocabulary = words.distinct()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_binary().to_pylist()),
        np.uint64,
        len(vocabulary),
    )
    padded = Ragged(hashes[word_ids], word_offsets).padded(shingle_words, 0)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = concat_ranges(padded.offsets[:-1], shingle_counts)
    offsets = lengths_to_offsets(shingle_counts)
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(shingle_words):
        shingles = mix64(shingles + padded.values[starts + step])
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return Ragged(shingles[is_first], lengths_to_offsets(row_sums(is_first, offsets)))


def _summarise_sets(sets: Ragged, sample_fraction: Fraction) -> pa.Array:
    """Return each set's size, 128-bit digest halves, and shingles in the lowest `sample_fraction` of the hash range."""
    digests = np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))),
        np.int64,
    )
    in_sample = sets.values <= np.uint64(int(sample_fraction * (2**64 - 1)))
    samples = Ragged(
        sets.values[in_sample], lengths_to_offsets(row_sums(in_sample, sets.offsets))
    )
    fields = [
        sets.lengths,
        digests[0::2],
        digests[1::2],
        samples.to_binary().cast(pa.binary()),
    ]
    return pa.StructArray.from_arrays(fields, ["size", "high", "low", "slice"])


def _slice_keys(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    nodes, first_indices = np.unique(batch["high"].to_numpy(), return_index=True)
    samples = Ragged.from_binary(batch["slice"].take(first_indices), np.uint64)
    yield mix64(samples.values), np.repeat(nodes, samples.lengths)


def _deduplicate_sets(summaries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each distinct `set` with its `first` member, row count (`copies`) and join candidate flag (`hopeful`)."""
    sample_size = (octet_length("slice") / 8).cast("long")
    total_sampled = summaries.agg(F.sum(sample_size)).first()[0] or 0
    shared_shingles = find_shared_keys(
        summaries.select("set.high", "slice"), _slice_keys, total_sampled
    )
    shared_counts = shared_shingles.groupBy(col("node").alias("high")).agg(
        count("*").alias("shared")
    )
    unsampled_count = (col("size") - sample_size).alias("unseen")
    sets = summaries.groupBy("set", "size", unsampled_count).agg(
        F.min("member").alias("first"), count("*").alias("copies")
    )
    max_overlap = col("unseen") + coalesce("shared", lit(0))
    is_candidate = (col("size") > 0) & meets_threshold(
        max_overlap, col("size"), threshold
    )
    joined = sets.join(shared_counts, col("set.high") == col("high"), "left")
    return joined.select("set", "first", "copies", is_candidate.alias("hopeful"))


def cluster_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: Fraction = Fraction(4, 5),
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_tokens: int = 200_000,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns each row's id, `n_shingles`, `component_id` (the smallest id in its component) and `component_size`.

    Texts are ASCII-lowercased and split on ASCII whitespace. Each document is represented by the set of 64-bit hashes
    of its `shingle_words`-word shingles; a shorter document forms a single shingle. Two documents match if the Jaccard
    similarity of their sets meets the threshold. No match is missed, but duplicates and near duplicates are not
    expanded into pairs. `shard_tokens` affects only performance.

    `count_links` adds `n_links`, the exact number of other rows that each row matches, including exact duplicates and
    repeated rows. Unlike the clustering, this takes quadratic time in a large cluster of loosely similar documents
    (see `link_counts`).

    Null, empty and blank texts have no shingles and match nothing. Duplicate rows are preserved and each counts
    towards `component_size`. Null ids sort last, so `component_id` is null only if every id in the component is null.
    No other columns are read or returned.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must lie above 0 and at 1 at most, not at {threshold}."
        )
    member = struct(
        document_key(id_column, text_column).alias("key"), col(id_column).alias("id")
    )
    spark = docs.sparkSession
    texts = docs.select(member.alias("member"), text_of(text_column).alias("text"))
    sample_fraction = min(2 * (1 - threshold), Fraction(1))
    summary_udf = make_text_udf(
        lambda batch: _summarise_sets(
            shingle_sets(batch, shingle_words), sample_fraction
        ),
        _SET_SUMMARY_SCHEMA,
    )

    def to_shingle_lists(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, shingle_words)
        return Ragged(sets.values.view(np.int64), sets.offsets).to_lists()

    with small_batch_scope(spark), Scratch(spark, "jaccard") as scratch:
        with Scratch(spark, "jaccard-slices") as sample_scratch:
            # Empty sets are equal but must not match, so add the document key to keep them distinct.
            set_key = struct(
                "high", "low", when(col("size") == 0, col("member.key")).alias("alone")
            )
            flattened = texts.select(
                "member", summary_udf("text").alias("described")
            ).select("member", "described.*")
            summaries = sample_scratch.keep(
                flattened.select("member", set_key.alias("set"), "size", "slice")
            )
            members = scratch.keep(summaries.drop("slice"))
            deduplicated = sample_scratch.keep(_deduplicate_sets(summaries, threshold))
            distinct_sets = scratch.keep(
                deduplicated.withColumn("node", monotonically_increasing_id())
            )
        candidates = texts.join(
            distinct_sets.filter("hopeful").select("node", "first.key"),
            col("member.key") == col("key"),
        )
        sets = candidates.select(
            "node",
            make_text_udf(to_shingle_lists, "array<long>")("text").alias("tokens"),
        )
        sets = scratch.keep(sets.dropDuplicates(["node"]))
        components = jaccard_components(sets, threshold, scratch, shard_tokens)
        if count_links:
            weighted_sets = sets.join(distinct_sets.select("node", "copies"), "node")
            distinct_sets = _with_link_counts(
                distinct_sets,
                link_counts(
                    weighted_sets, components, threshold, scratch, shard_tokens
                ),
            )
        set_components = _with_components(distinct_sets, components, scratch)
        clustered = skew_inner_join(
            members, set_components, "set", "copies", spread="member"
        )
        columns = col("member.id").alias(id_column), col("size").alias("n_shingles")
        return materialize(
            clustered.select(*columns, *set_components.drop("set", "copies").columns),
            "jaccard-groups",
        )


def _with_link_counts(distinct_sets: DataFrame, match_counts: DataFrame) -> DataFrame:
    duplicate_count = when(col("set.alone").isNull(), col("copies") - 1).otherwise(0)
    return (
        distinct_sets.join(match_counts, "node", "left")
        .withColumn("n_links", duplicate_count + zeroifnull("links"))
        .drop("links")
    )


def _with_components(
    distinct_sets: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    labelled = distinct_sets.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    labelled = scratch.keep(labelled)
    component_stats = labelled.groupBy("component").agg(
        F.min("first")["id"].alias("component_id"),
        F.sum("copies").alias("component_size"),
        count("*").alias("nodes"),
    )
    joined = skew_inner_join(
        labelled,
        scratch.keep(component_stats),
        "component",
        uses="nodes",
        spread="node",
    )
    optional_columns = {"n_links"}.intersection(joined.columns)
    return scratch.keep(
        joined.select(
            "set", "copies", "component_id", "component_size", *optional_columns
        )
    )
