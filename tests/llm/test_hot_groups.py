"""Data skew tests: a hot key with a third of all rows must span several partitions, even without auto-broadcast or AQE."""

from collections import Counter
from contextlib import ExitStack

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.llm.corpus import documents, random_text
from tests.support import create_df
from vitals.llm import joins, mixing, simhash
from vitals.llm.components import connected_components
from vitals.session import Scratch, setting


@pytest.fixture(autouse=True)
def plain_shuffles(spark):
    with ExitStack() as stack:
        stack.enter_context(
            setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")
        )
        stack.enter_context(setting(spark, "spark.sql.adaptive.enabled", "false"))
        yield


def collect_with_partition_ids(df):
    return df.withColumn("task", spark_partition_id()).collect()


def assert_partitions_balanced(rows, expected_count):
    partition_sizes = Counter(row.task for row in rows)
    assert partition_sizes.total() == expected_count
    assert max(partition_sizes.values()) < expected_count / 4


@pytest.mark.parametrize("hot", [7, None])
def test_skew_join_spreads_hot_key_and_keeps_all_matches(spark, hot):
    keys = [hot if n % 3 == 0 else n + 10 for n in range(6_000)]
    lookup_rows = [
        (key, count, f"entry {key}")
        for key, count in Counter(keys).items()
        if key != 11
    ]
    df = create_df(spark, "id long, key long", enumerate(keys))
    lookup_df = create_df(spark, "key long, n long, v string", lookup_rows)
    result = collect_with_partition_ids(
        joins.skew_inner_join(df, lookup_df, "key", uses="n", spread="id")
    )
    assert sorted(row[:3] for row in result) == [
        (n, key, f"entry {key}") for n, key in enumerate(keys) if key != 11
    ]
    assert_partitions_balanced([row for row in result if row.key == hot], 2_000)


def test_hot_keys_over_broadcast_limit_and_null_ids_are_joined_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "_HOT_KEYS", 2)
    df = spark.range(5_000).selectExpr(
        "IF(id % 2 = 0, id, NULL) AS id", "id % 5 AS key"
    )
    lookup_df = spark.range(4).selectExpr("id AS key", "1000 AS n", "id * 10 AS v")
    result = joins.skew_lookup_join(
        df, col("key"), col("id"), lookup_df, "key", "n", "entry"
    ).select("key", "entry.v")
    assert Counter(result.collect()) == dict.fromkeys(
        [(0, 0), (1, 10), (2, 20), (3, 30), (4, None)], 1_000
    )


def test_duplicate_documents_are_spread_across_partitions(spark):
    docs = documents(spark, (random_text(n if n % 3 else 0, 12) for n in range(3_600)))
    assert_partitions_balanced(
        [
            row
            for row in collect_with_partition_ids(simhash.near_duplicate_groups(docs))
            if row.component_id == 0
        ],
        1_200,
    )


def test_large_source_is_spread_across_partitions(spark):
    docs = spark.range(6_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'large', string(id % 50)) AS source"
    )
    plan = mixing.plan_mix(docs, lit(1), mixing.named_weights({"large": 50}, default=1))
    large_source_rows = [
        row
        for row in collect_with_partition_ids(mixing.assign_copies(docs, plan))
        if row.source == "large"
    ]
    assert_partitions_balanced(large_source_rows, 2_000)
    assert sum(row.copies for row in large_source_rows) == 3_000


def test_connected_components_with_high_degree_non_root_node(spark):
    edges = [(node, 3) for node in range(4, 3_000)] + [(3, 2), (2, 1), (1, 0)]
    with Scratch(spark, "components") as scratch:
        edges_df = create_df(spark, "a long, b long", edges).repartition(8, "a")
        result = connected_components(edges_df, scratch, shard_links=400).collect()
    assert sorted(result) == [(node, 0) for node in range(1, 3_000)]


@pytest.mark.parametrize(
    "key", ["nullif(id, 0)", "named_struct('id', id, 'variant', -id)"]
)
def test_key_prefilter_has_no_false_negatives_and_few_false_positives(spark, key):
    df = spark.range(100_000).selectExpr("id", f"{key} AS key")
    filtered_df = joins.prefilter_by_keys(df, df.filter("id % 5 = 0"), "key")
    filtered_ids = [row.id for row in filtered_df.collect()]
    assert filtered_df.columns == df.columns
    assert sorted(n for n in filtered_ids if n % 5 == 0) == list(range(0, 100_000, 5))
    assert len(filtered_ids) < 20_200
