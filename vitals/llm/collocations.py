"""Collocation mining by scanning phrase counts sorted in prefix order and in suffix order.

Every subphrase of a frequent phrase is also frequent, so only the counts of frequent phrases are needed. In prefix
order, the phrases of each length form a sorted stream, and the streams are scanned together: a phrase's k-word prefix
is the current entry of the length-k stream, and its one-word extensions are the entries of the next longer stream
that appear before its own stream advances. Suffix order, with the words reversed, gives the suffixes and left
extensions. No count requires a table lookup.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    coalesce,
    col,
    concat_ws,
    desc,
    element_at,
    floor,
    greatest,
    inline,
    lit,
    log2,
    octet_length,
    reverse,
    row_number,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    unhex,
)

from vitals.llm.arrays import Ragged, concat_ranges, lengths_to_offsets
from vitals.llm.frames import small_batch_scope, text_of
from vitals.llm.phrase_counts import (
    PHRASE_BREAKS,
    SortSizes,
    choose_splitters,
    count_phrases,
    sample_fraction,
)
from vitals.session import Scratch, materialize, setting

UNKNOWN_GROUP = "und"
# Scores are Dice coefficients scaled to integer millionths.
SCORE_SCALE = 1_000_000


def _words(key: Column) -> Column:
    words = split(key, " ")
    return F.slice(words, 2, size(words) - 2)


def _reverse_phrase_key(key: Column) -> Column:
    """Reverse the words in a phrase key, keeping the group prefix in place."""
    return concat_ws(" ", substring_index(key, " ", 1), reverse(_words(key)), lit(""))


def _range_partition_counts(counts: DataFrame, splitters: list[bytes]) -> DataFrame:
    """Range-partition and sort the counts, replicating each phrase to every partition that may hold its extensions.

    This makes each partition self-contained. Only the few prefixes of each splitter are replicated, regardless of
    how many phrases start with the same word.
    """
    boundaries = np.array(splitters, object)

    def assign_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].cast(pa.binary()).to_numpy(zero_copy_only=False)
            first, last = (
                np.searchsorted(boundaries, bounds, "right")
                for bounds in (keys, keys + b"\xff")
            )
            replicated = batch.take(np.repeat(np.arange(len(keys)), last - first + 1))
            yield replicated.append_column(
                "range", pa.array(concat_ranges(first, last - first + 1), pa.int32())
            )

    with_range_ids = counts.mapInArrow(
        assign_ranges, "key string, count long, range int"
    )
    return (
        with_range_ids.repartitionById(len(splitters) + 1, "range")
        .drop("range")
        .sortWithinPartitions("key")
    )


def _scan_prefix_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each key of a sorted partition with its 0, 1, 2, ... word prefix counts and its highest extension count.

    The last key of a batch and its prefixes carry over to the next batch, so they are emitted once per batch they span.
    """
    carryover = []
    for input_batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, input_batch])
        lengths = pc.count_substring(batch["key"], " ").to_numpy() - 1
        counts = batch["count"].to_numpy()
        rows = np.arange(len(batch))
        prefix_lengths = np.arange(lengths.max() + 1)
        prefix_rows = np.maximum.accumulate(
            np.where(lengths[:, None] == prefix_lengths, rows[:, None], 0)
        )
        prefix_counts = Ragged(
            counts[prefix_rows[prefix_lengths <= lengths[:, None]]],
            lengths_to_offsets(lengths + 1),
        )
        max_extension_counts = np.zeros_like(counts)
        phrase_rows = rows[lengths > 0]
        np.maximum.at(
            max_extension_counts,
            prefix_rows[phrase_rows, lengths[phrase_rows] - 1],
            counts[phrase_rows],
        )
        yield pa.record_batch(
            [batch["key"], prefix_counts.to_lists(), max_extension_counts],
            ["key", "parts", "extension"],
        )
        carryover = [batch.take(prefix_rows[-1, : lengths[-1] + 1])]


def _with_prefix_suffix_counts(counts: DataFrame, sizes: SortSizes) -> DataFrame:
    """Return each `key` with the counts of its `prefixes` and `suffixes` by length, and its highest `extension` count."""
    num_phrases, key_bytes = counts.agg(
        F.count("*"), F.sum(octet_length("key"))
    ).first()
    num_ranges = sizes.ranges_for(counts, key_bytes or 0)

    def scan_in_order(
        sort_key: Column, counts_column: str, extension_column: str
    ) -> DataFrame:
        keyed = counts.withColumn("key", sort_key)
        sorted_counts = _range_partition_counts(
            keyed,
            choose_splitters(
                keyed.sample(sample_fraction(num_phrases, num_ranges), 0), num_ranges
            ),
        )
        partial_results = sorted_counts.mapInArrow(
            _scan_prefix_counts, "key string, parts array<long>, extension long"
        )
        return partial_results.groupBy(sort_key.alias("key")).agg(
            F.max("parts").alias(counts_column),
            F.max("extension").alias(extension_column),
        )

    forward = scan_in_order(col("key"), "prefixes", "after")
    backward = scan_in_order(_reverse_phrase_key(col("key")), "suffixes", "before")
    return forward.join(backward.hint("merge"), "key").withColumn(
        "extension", greatest("after", "before")
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(20, 0)")


def score_phrases(phrase_stats: DataFrame, absorbed_percent: int) -> DataFrame:
    """Score each phrase of two or more words by its lowest-scoring split, dropping those subsumed by an extension.

    Checking one-word extensions is enough: any longer phrase contains one that is at least as frequent as itself.
    """
    count = element_at("prefixes", -1)
    length = size("prefixes") - 1

    def score_split(left_length: Column) -> Column:
        left_count = col("prefixes")[left_length]
        right_count = col("suffixes")[length - left_length]
        score = call_function(
            "div",
            _to_decimal(count) * (2 * SCORE_SCALE),
            _to_decimal(left_count) + _to_decimal(right_count),
        )
        return struct(
            score.alias("score"),
            left_length.alias("cut_after"),
            left_count.alias("l"),
            right_count.alias("r"),
        )

    candidates = phrase_stats.filter(
        (length >= 2)
        & (_to_decimal(col("extension")) * 100 < _to_decimal(count) * absorbed_percent)
    )
    weakest_split = array_min(transform(sequence(lit(1), length - 1), score_split))
    return candidates.select(
        unhex(substring_index("key", " ", 1)).cast("string").alias("group"),
        concat_ws(" ", _words(col("key"))).alias("phrase"),
        count.alias("a"),
        col("prefixes")[0].alias("n"),
        inline(array(weakest_split)),
    )


def _rank_top_phrases(scored: DataFrame, top: int, scratch: Scratch) -> DataFrame:
    """Return each group's `top` best phrases with their `rank`, without sorting a whole group in a single task.

    A histogram over a few hundred score tiers gives each tier's rank offset, so the tiers are ranked independently.
    """
    tiered = scored.withColumn("tier", floor(16 * log2(col("score") + 1)))
    tier_keys = ["group", "tier"]
    rank_offset = F.sum("count").over(
        Window.partitionBy("group").orderBy(desc("tier"))
    ) - col("count")
    top_tiers = scratch.keep(
        tiered.groupBy(tier_keys)
        .count()
        .withColumn("before", rank_offset)
        .filter(col("before") < top)
    )
    rank_in_tier = row_number().over(
        Window.partitionBy(tier_keys).orderBy(desc("score"), desc("a"), "phrase")
    )
    ranked = (
        tiered.withColumn("within", rank_in_tier)
        .filter(col("within") <= top)
        .join(top_tiers, tier_keys)
    )
    return ranked.withColumn("rank", col("before") + col("within")).filter(
        col("rank") <= top
    )


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    absorbed_percent: int = 80,
    top: int = 2_000,
    group_column: str = "lang",
    text_column: str = "text",
    breaks: str = PHRASE_BREAKS,
    sizes: SortSizes = SortSizes(),
) -> DataFrame:
    """Return each group's `top` phrases of 2 to `max_words` words, ranked by Dice coefficient.

    A-Z are lowercased, words are split on ASCII whitespace, and phrases never cross a character in `breaks`. A phrase
    must occur at least `min_count` times, including overlaps. It is dropped if a longer qualifying phrase that
    contains it has at least `absorbed_percent` percent of its count.

    The result has the group, a 1-based `rank`, the `phrase`, its count `a`, and the group's word count `n`. `l` and `r`
    are the counts of the left and right parts at the split with the lowest `score`, floor(2,000,000 a / (l + r)).
    `cut_after` is the number of words before that split; the first split wins ties. Phrases with equal scores are
    ordered by `a` descending, then by the phrase's bytes.

    A null group becomes `und`. Null and empty texts have no words, duplicate rows are each counted, and no other
    column is read. Empty input returns no rows.
    """
    group = coalesce(col(group_column).cast("string"), lit(UNKNOWN_GROUP))
    spark = docs.sparkSession
    with small_batch_scope(spark), Scratch(spark, "phrases") as scratch:
        counts = count_phrases(
            docs,
            text_of(text_column),
            group,
            scratch,
            max_words,
            min_count,
            breaks,
            sizes,
        )
        ranked = _rank_top_phrases(
            scratch.keep(
                score_phrases(
                    _with_prefix_suffix_counts(counts, sizes), absorbed_percent
                )
            ),
            top,
            scratch,
        )
        output_columns = "rank", "phrase", "a", "l", "r", "n", "score", "cut_after"
        top_phrases = ranked.select(col("group").alias(group_column), *output_columns)
        # For limits up to this threshold, Spark applies a per-task top-k before shuffling each tier to a single task.
        with setting(spark, "spark.sql.optimizer.windowGroupLimitThreshold", str(top)):
            return materialize(top_phrases, "collocations")
