"""Helpers for reading report input tables from a store or from raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from vitals.jobs.refresh import get_last_run
from vitals.period import Period
from vitals.plans.cleaning import Cleaned
from vitals.sources.store import Store, Table


def open_store_if_exists(spark: SparkSession, data_dir: str) -> Store | None:
    """Open `data_dir` as a store, or return None if no refresh has run on it."""
    store = Store(spark, data_dir)
    return store if get_last_run(store) else None


def read_table(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    table: Table,
    store: Store | None = None,
) -> DataFrame:
    """Read a table from `store` or the store at `data_dir`, falling back to deriving it from the raw feeds."""
    return (
        store
        or open_store_if_exists(spark, data_dir)
        or Cleaned.of(spark, data_dir, period)
    ).read(table)


def read_tables(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    *tables: Table,
    parse_once: bool = False,
) -> dict[str, DataFrame]:
    """Read multiple tables, keyed by name. Set `parse_once` for reports that reuse the glucose readings."""
    if store := open_store_if_exists(spark, data_dir):
        return {table.name: store.read(table) for table in tables}
    cleaned = Cleaned.of(spark, data_dir, period)
    return (cleaned.parsing_once() if parse_once else cleaned).read_all(*tables)
