"""Task count must scale with input size so that task size stays bounded, regardless of session config."""

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.support import create_feeds, create_table_df, write_feed
from vitals.jobs import publish
from vitals.jobs.archive import Archive
from vitals.jobs.refresh import STEPS, refresh
from vitals.operators import temporal
from vitals.period import DEFAULT_PERIOD
from vitals.queries.refreshes import integrated_change_merge
from vitals.session import lean_tasks, setting
from vitals.sources.schemas import FEED_COLUMNS
from vitals.sources.tables import BODY_DAILY

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SMALL_TASK_LIMITS = (str(16 << 20), "8000")


def get_task_limits(spark: SparkSession) -> tuple[str, str]:
    return spark.conf.get(ADVISORY_PARTITION_SIZE_KEY), spark.conf.get(
        "spark.sql.codegen.hugeMethodLimit"
    )


@pytest.fixture
def limits_at_writes(spark, monkeypatch) -> set[tuple[str, str]]:
    """Record the task limits in effect when each write starts, then abort the write."""
    recorded_limits = set()

    def record_and_abort(*_: object, **__: object) -> None:
        recorded_limits.add(get_task_limits(spark))
        raise InterruptedError

    monkeypatch.setattr(DataFrameWriter, "save", record_and_abort)
    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_abort)
    return recorded_limits


def test_lean_tasks_preserves_lower_limits_and_restores_config(spark):
    with setting(spark, ADVISORY_PARTITION_SIZE_KEY, "1m"):
        original_limits = get_task_limits(spark)
        with lean_tasks(spark):
            assert get_task_limits(spark) == ("1m", "8000")
        assert get_task_limits(spark) == original_limits


def test_archive_fetch_and_refresh_use_small_task_limits(
    spark, store, limits_at_writes
):
    archive = Archive.of(store, DEFAULT_PERIOD)
    feeds = create_feeds(spark)
    with pytest.raises(InterruptedError):
        archive.add(feeds, "first")
    with pytest.raises(InterruptedError):
        archive.refresh(feeds)
    failures = refresh(feeds, store, DEFAULT_PERIOD, [STEPS["body_daily"]]).failed
    assert isinstance(failures["body_daily"], InterruptedError)
    assert limits_at_writes == {SMALL_TASK_LIMITS}


def test_change_merge_uses_small_task_limits(spark, tmp_path, limits_at_writes):
    for feed in FEED_COLUMNS:
        write_feed(tmp_path / f"{feed}.parquet", feed, [])
    with pytest.raises(InterruptedError):
        integrated_change_merge(spark, str(tmp_path))
    assert limits_at_writes == {SMALL_TASK_LIMITS}


def test_publish_uses_small_task_limits(spark, store, limits_at_writes):
    with pytest.raises(InterruptedError):
        publish.publish(store, BODY_DAILY, create_table_df(spark, BODY_DAILY, []))
    assert limits_at_writes == {SMALL_TASK_LIMITS}


def test_shuffle_partitions_scale_with_input_size(spark, tmp_path):
    num_tasks = spark.sparkContext.defaultParallelism + 20
    (tmp_path / "odd name 100%.txt").write_text("line\n" * 200 * num_tasks)
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    with lean_tasks(spark, spark.read.text(str(tmp_path)), task_bytes=1_000):
        assert spark.conf.get(config_key) == str(num_tasks)
    assert spark.conf.get(config_key, None) is None


def test_reading_sort_tasks_scale_with_input_size(
    spark, tmp_path, mounted, monkeypatch
):
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    readings_df = spark.range(20_000).selectExpr(
        "id AS user_id", "TIMESTAMP_NTZ'2024-05-01 08:00:00' AS ts"
    )
    readings_df.write.parquet(str(tmp_path / "readings"))
    input_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("readings/*.parquet")
    )
    monkeypatch.setattr(temporal, "_TASK_BYTES", input_bytes // num_tasks)
    aggregated_df = temporal.aggregate_by_timestamp(
        spark.read.parquet(f"{mounted}/readings"), readings="count(*)"
    )
    rows_per_task = (
        aggregated_df.selectExpr("spark_partition_id() AS task")
        .toPandas()
        .task.value_counts()
    )
    assert rows_per_task.sum() == 20_000
    assert rows_per_task.max() < 2 * 20_000 / num_tasks
