"""Queries that build and persist the cleaned tables from their raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from vitals.jobs.refresh import STEPS, create_populated_store
from vitals.period import DEFAULT_PERIOD, Period
from vitals.plans import journal, training
from vitals.queries.inputs import read_table
from vitals.sources import tables
from vitals.sources.feeds import parquet_feeds
from vitals.sources.store import Store, Table

JOURNAL_EXPORT_DAILY = Table(
    "journal_export_daily", tables.DAY_COLUMNS | dict.fromkeys(journal.HABITS, "STRING")
)


def _build_table(
    spark: SparkSession, data_dir: str, period: Period, table: Table
) -> DataFrame:
    return create_populated_store(
        spark, parquet_feeds(spark, data_dir), period, [STEPS[table.name]]
    ).read(table)


def body_daily(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return daily weight in kilograms and body fat from each user's latest fetch of scale data."""
    return _build_table(spark, data_dir, period, tables.BODY_DAILY)


def meal_items(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return one row per logged food item, with its meal, quantity and six nutrients."""
    return _build_table(spark, data_dir, period, tables.MEAL_ITEMS)


def nutrition_daily(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return intake, goal, net calories, exercise and calories by meal for each completed diary day."""
    return _build_table(spark, data_dir, period, tables.NUTRITION_DAILY)


def activities(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return watch workouts deduplicated by user, date, type and duration."""
    return _build_table(spark, data_dir, period, tables.ACTIVITIES)


def wellness_daily(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each watch day's stress, body battery, race predictions, forward-filled VO2max and workout totals."""
    return _build_table(spark, data_dir, period, tables.WELLNESS_DAILY)


def daily_stress_score(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the training stress score for every calendar day, using its activity category's built-in formula."""
    return training.daily_stress_score(
        read_table(spark, data_dir, period, tables.ACTIVITIES), period.today
    )


def training_load(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each user's daily stress, fitness, fatigue and form. The table is validated after it is written."""
    return _build_table(spark, data_dir, period, tables.TRAINING_LOAD)


def sleep_recovery(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return one main sleep per user and day, in local time, joined to its recovery record."""
    return _build_table(spark, data_dir, period, tables.SLEEP_RECOVERY)


def journal_export_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the wristband's journal questions and answers into one row per day with eight habit columns."""
    store = Store.new(spark)
    store.write(
        JOURNAL_EXPORT_DAILY,
        journal.extract_export_days(parquet_feeds(spark, data_dir)("journal_export")),
    )
    return store.read(JOURNAL_EXPORT_DAILY)


def journal_form_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse form response sheets with variable-length rows into one row of answers per day."""
    return journal.extract_form_days(parquet_feeds(spark, data_dir)("journal_forms"))


def journal_daily(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each user's habit journal, using the wristband export through its last date and form responses after."""
    return _build_table(spark, data_dir, period, tables.JOURNAL_DAILY)


def glucose_readings(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Parse the glucose sensor export into timestamped readings."""
    return _build_table(spark, data_dir, period, tables.GLUCOSE_READINGS)


def glucose_daily(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return daily glucose statistics for waking hours, plus the reading at wake time."""
    return _build_table(spark, data_dir, period, tables.GLUCOSE_DAILY)
