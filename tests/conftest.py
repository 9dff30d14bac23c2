import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from vitals.jobs.refresh import refresh
from vitals.period import DEFAULT_PERIOD
from vitals.session import create_session_builder
from vitals.sources.feeds import parquet_feeds
from vitals.sources.store import Store

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with a DST transition on 2024-03-31, which must not affect any result."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Madrid",
        "spark.driver.memory": "4g",
        # The tests run many tiny jobs, for which the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = (
        create_session_builder("vitals-tests")
        .master("local[*]")
        .config(map=spark_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sample feeds."""
    if not (root_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(root_dir) / "sf0.01")


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def refreshed_store(spark: SparkSession, data_dir: str) -> Store:
    """Return a shared store populated with all twelve tables. Tests must not modify it."""
    populated_store = Store.new(spark)
    refresh(
        parquet_feeds(spark, data_dir), populated_store, DEFAULT_PERIOD
    ).raise_for_failures()
    return populated_store


@pytest.fixture
def mounted(spark: SparkSession, tmp_path: Path) -> str:
    """Mount `tmp_path` at a `viewfs://` URI, which only the Hadoop FileSystem API can resolve."""
    mount_table_id = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.m{mount_table_id}.link./mounted", tmp_path.as_uri()
    )
    return f"viewfs://m{mount_table_id}/mounted"
