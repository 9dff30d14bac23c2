"""Publish a daily table along with its spreadsheet-ready exports and summary metrics."""

import logging

from pyspark.sql import DataFrame

from vitals.functions.sql import struct
from vitals.operators import USER_DATE_KEYS
from vitals.operators.grids import format_doubles, export_grids
from vitals.plans.quality import EXTENT_AGGREGATES
from vitals.session import lean_tasks
from vitals.sources.store import Store, Table

logger = logging.getLogger(__name__)

SHEET_SHARDS = 16


def csv_export_table(table: Table) -> Table:
    """Return the table definition for a table's CSV export. Use `Store.folders` to locate its files."""
    columns = {
        name: "STRING" if sql_type == "DOUBLE" else sql_type
        for name, sql_type in table.columns.items()
    }
    return Table(
        f"{table.name}_csv", columns, key=(), partition=None, file_format="csv"
    )


def export_csv(store: Store, table: Table) -> None:
    """Overwrite a table's CSV export, which has a header, plain numbers, and empty cells for nulls.

    Rows are clustered and sorted by the table's key before formatting, because numbers are smaller than their strings.
    """
    sorted_df = (
        store.read(table)
        .hint("rebalance", *table.key[:1])
        .sortWithinPartitions(*table.key)
    )
    store.write(csv_export_table(table), format_doubles(sorted_df, by_column=True))
    logger.info(
        "Exported %s to %s",
        table.name,
        ", ".join(store.folders(csv_export_table(table))),
    )


def write_with_metrics(store: Store, table: Table, df: DataFrame) -> None:
    """Overwrite a daily table and log its row count, date range and non-null counts, all observed during the write."""
    non_null_counts = struct(
        **{
            name: f"count({name})"
            for name in table.columns
            if name not in USER_DATE_KEYS
        }
    )
    store.write(table, df, observe={**EXTENT_AGGREGATES, "filled": non_null_counts})
    *extent, non_null_counts = store.metrics(table).values()
    nonzero_counts = {name: count for name, count in non_null_counts.items() if count}
    logger.info(
        "%s: %d rows from %s to %s; values: %s", table.name, *extent, nonzero_counts
    )


def publish(store: Store, table: Table, df: DataFrame) -> None:
    """Overwrite a daily table and its CSV export. The task count scales with the input, so task size stays bounded."""
    with lean_tasks(store.spark, sized_by=df):
        write_with_metrics(store, table, df)
        export_csv(store, table)


def user_sheets_table(table: Table) -> Table:
    """Return the table definition for a daily table's per-user sheets.

    Partitioning by user would create millions of small files. Sheets are sharded and sorted by user instead, so that
    reading one sheet opens a single shard and skips most of its data.
    """
    columns = {"user_id": "BIGINT", "sheet_row": "INT", "cells": "ARRAY<STRING>"}
    return Table(
        f"{table.name}_sheets",
        columns,
        ("user_id", "sheet_row"),
        f"pmod(hash(user_id), {SHEET_SHARDS})",
    )


def export_sheets(store: Store, table: Table, daily_df: DataFrame) -> None:
    """Overwrite all per-user sheets of a daily table."""
    store.write(user_sheets_table(table), export_grids(daily_df))


def read_sheet(store: Store, table: Table, user_id: int) -> DataFrame:
    """Read one user's sheet, ordered by row number."""
    sheets_table = user_sheets_table(table)
    shard = sheets_table.partitions_of(
        store.spark.range(user_id, user_id + 1).toDF("user_id")
    )
    return (
        store.read(sheets_table, shard)
        .filter(f"user_id = {user_id:d}")
        .orderBy("sheet_row")
    )
