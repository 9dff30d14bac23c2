"""Data-quality reports."""

from pyspark.sql import DataFrame, SparkSession

from vitals.jobs import validation
from vitals.period import DEFAULT_PERIOD, Period
from vitals.plans import quality
from vitals.queries.inputs import read_table, read_tables
from vitals.session import materialize
from vitals.sources import tables
from vitals.sources.feeds import parquet_feeds
from vitals.sources.store import Store


def _build_validated_store(spark: SparkSession, data_dir: str, period: Period) -> Store:
    store = Store.new(spark)
    validation.write_validation_results(
        store,
        materialize(read_table(spark, data_dir, period, tables.TRAINING_LOAD), "load"),
    )
    return store


def load_findings(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report invalid values, implausibly high values, sudden form changes and missing days in the training load."""
    return _build_validated_store(spark, data_dir, period).read(
        validation.LOAD_FINDINGS
    )


def load_verdicts(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each athlete's training load validation status, with error and warning counts."""
    return _build_validated_store(spark, data_dir, period).read(
        validation.LOAD_VERDICTS
    )


def missing_days(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find date gaps in each user's sleep, nutrition, watch and weight history."""
    daily_tables = (
        tables.SLEEP_RECOVERY,
        tables.NUTRITION_DAILY,
        tables.WELLNESS_DAILY,
        tables.BODY_DAILY,
    )
    return quality.find_missing_days(
        read_tables(spark, data_dir, period, *daily_tables)
    )


def source_coverage(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report each user's date range, day count and first missing dates for each of the seven daily sources."""
    source_dfs = read_tables(spark, data_dir, period, *tables.DAILY_SOURCES)
    return quality.source_coverage(
        source_dfs, read_table(spark, data_dir, period, tables.PROFILES), period
    )


def future_dated_rows(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report future-dated rows by user and table. A single mistyped year can leave a scorecard empty."""
    tables_to_check = (
        tables.SLEEP_RECOVERY,
        tables.JOURNAL_DAILY,
        tables.GLUCOSE_READINGS,
        tables.GLUCOSE_DAILY,
        tables.INTEGRATED_DAILY,
    )
    return quality.find_future_dated_rows(
        read_tables(spark, data_dir, period, *tables_to_check, parse_once=True),
        period.today,
    )


def column_completeness(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count the days on which each dashboard column is populated, per user."""
    return quality.compute_column_completeness(
        read_table(spark, data_dir, period, tables.DASHBOARD_DAILY)
    )


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that cannot be cleaned, and return them with their rejection reasons."""
    store = Store.new(spark)
    validation.quarantine_rejects(store, parquet_feeds(spark, data_dir))
    return store.read(validation.FEED_REJECTS)
