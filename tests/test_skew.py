"""Tests that a hot key (a third of all readings, on one user and timestamp) spreads across partitions without AQE."""

from contextlib import ExitStack

import pytest
from pyspark.sql.functions import spark_partition_id
from tests.support import make_date, create_df, create_table_df
from vitals.operators.incremental import get_incremental_rows
from vitals.plans import charts
from vitals.session import setting
from vitals.sources.tables import SLEEP_RECOVERY

HOT_KEY = 1


@pytest.fixture(autouse=True)
def plain_shuffles(spark):
    with ExitStack() as stack:
        stack.enter_context(
            setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")
        )
        stack.enter_context(setting(spark, "spark.sql.adaptive.enabled", "false"))
        stack.enter_context(setting(spark, "spark.sql.shuffle.partitions", "31"))
        yield


@pytest.fixture
def readings(spark):
    return spark.range(9_000).selectExpr(
        "id AS seq",
        f"IF(id % 3 = 0, {HOT_KEY}, id + 10) AS user_id",
        "DATE'2024-05-01' AS date",
        "TIMESTAMP_NTZ'2024-05-01 08:00:00' AS ts",
        "100D AS glucose",
    )


def assert_partitions_balanced(df):
    partition_ids = (
        df.withColumn("task", spark_partition_id())
        .toPandas()
        .query(f"user_id == {HOT_KEY}")
        .task
    )
    assert len(partition_ids) == 3_000
    assert partition_ids.value_counts().max() < len(partition_ids) / 3


def test_glucose_curve_spreads_hot_key_across_partitions(spark, readings):
    sleep_row = {
        "date": make_date("05-01"),
        "sleep_time": "01:00:00",
        "sleep_duration": 8.0,
    }
    assert_partitions_balanced(
        charts.day_glucose_curve(
            readings, create_table_df(spark, SLEEP_RECOVERY, [sleep_row])
        )
    )


def test_incremental_filter_spreads_hot_key_across_partitions(spark, readings):
    assert_partitions_balanced(
        get_incremental_rows(
            readings,
            create_df(spark, "user_id long, cut date", [(HOT_KEY, make_date("05-01"))]),
        )
    )
