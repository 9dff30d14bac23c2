"""Helpers for building small test inputs and comparing results."""

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitals.queries.definitions import build_standalone_sql
from vitals.sources.feeds import Feeds
from vitals.sources.schemas import FEED_COLUMNS, to_ddl
from vitals.sources.store import Table


def make_date(text: str) -> date:
    """Parse a string such as `05-31` as a date in 2024."""
    return date.fromisoformat(f"2024-{text}")


def make_datetime(text: str) -> datetime:
    """Parse a string such as `05-31 07:00` as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


@cache
def _parse_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _create_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    arrow_schema = _parse_arrow_schema(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    assert all(record.keys() <= set(arrow_schema.names) for record in records)
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    return spark.createDataFrame(_create_arrow_table(schema, rows), schema)


def create_table_df(
    spark: SparkSession, table: Table, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the table's schema. `user_id` defaults to 1."""
    return create_df(
        spark, to_ddl(table.columns), ({"user_id": 1, **row} for row in rows)
    )


def _add_loader_columns(feed: str, rows: Iterable[dict]) -> list[dict]:
    if feed == "profiles":
        return list(rows)
    return [
        {"seq": seq, "user_id": 1, "landed_at": make_datetime("06-30 12:00"), **row}
        for seq, row in enumerate(rows, 1)
    ]


def create_feeds(spark: SparkSession, **rows: list[dict]) -> Feeds:
    """Create raw feeds from the given rows; other feeds are empty. `seq` defaults to list order and `user_id` to 1."""
    return lambda feed: create_df(
        spark, to_ddl(FEED_COLUMNS[feed]), _add_loader_columns(feed, rows.get(feed, []))
    )


def write_feed(path: Path, feed: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _create_arrow_table(
            to_ddl(FEED_COLUMNS[feed]), _add_loader_columns(feed, rows)
        ),
        path,
    )


def evaluate_expression(
    spark: SparkSession, expression: str, schema: str, inputs: Iterable
) -> list:
    """Evaluate a SQL expression for each input, given as a tuple or a single value."""
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [
        row[0]
        for row in create_df(spark, schema, rows).selectExpr(expression).collect()
    ]


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot change the order."""
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, optionally selecting only the given columns."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(
        (tuple(row) for row in selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets. The float tolerance is relative, or absolute below 1."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    assert [
        pair
        for pair in zip(actual_rows, expected_rows, strict=True)
        if not all(map(values_match, *pair))
    ][:3] == []


def count_scanned_rows(rows: DataFrame) -> int:
    """Count the rows output by a plan's Parquet scans after filter pushdown. The plan must not use AQE."""
    rows.collect()
    leaves = rows._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    assert scans
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the shuffle write `rows` and `bytes` of the block's jobs, populated when the block exits."""
    sc = spark.sparkContext
    shuffle_metrics = Counter()
    job_tag = uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        yield shuffle_metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    # Spark evicts skipped stages from the status store early, so some may be missing.
    retained_stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    stages = list(map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids))
    assert stages
    for stage in stages:
        shuffle_metrics.update(
            rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
        )


def run_duckdb_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a statement in DuckDB with the raw feeds as views."""
    connection = duckdb.connect()
    for feed in FEED_COLUMNS:
        connection.read_parquet(f"{data_dir}/{feed}.parquet").create_view(feed)
    return connection.execute(sql)


def run_reference_query(data_dir: str, name: str) -> pd.DataFrame:
    """Run a query's reference SQL definition in DuckDB and return the result."""
    return run_duckdb_sql(data_dir, build_standalone_sql(f"FROM {name}")).df(
        date_as_object=True
    )


def assert_matches_sql(rows: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_duckdb_sql(data_dir, sql)
    assert rows.columns == [column[0] for column in expected.description]
    assert_same_rows(rows.collect(), expected.fetchall())
