"""Definitions of the cleaned and published tables derived from the raw feeds."""

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from vitals.operators.columns import project
from vitals.operators.rows import Newest, dedup_latest, shared_latest
from vitals.period import Period
from vitals.plans import (
    body,
    glucose,
    integration,
    journal,
    nutrition,
    sleep,
    training,
    wellness,
)
from vitals.session import materialize, run_concurrently
from vitals.sources import tables
from vitals.sources.feeds import Feeds, parquet_feeds, read_alternative_feeds
from vitals.sources.store import Table


@dataclass(frozen=True)
class Cleaned:
    """Exposes each table as a lazy DataFrame over the feeds, with exactly its declared columns. Nothing is persisted.

    Attributes:
        newest: The deduplication function for workouts and sleeps, which are each used by two tables.
        parsed_readings: Precomputed glucose readings, if available.
        whole: Whether every column of the integrated table will be used, which allows a cheaper join.
    """

    feeds: Feeds
    period: Period
    newest: Newest = dedup_latest
    parsed_readings: DataFrame | None = None
    whole: bool = False

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, period: Period) -> "Cleaned":
        return cls(parquet_feeds(spark, data_dir), period)

    def parsing_once(self) -> "Cleaned":
        """Return a copy with materialized glucose readings, for plans that use this largest feed more than once."""
        return replace(
            self, parsed_readings=materialize(self.glucose_readings, "readings")
        )

    def read(self, table: Table) -> DataFrame:
        return getattr(self, table.name)

    def read_all(self, *requested_tables: Table) -> dict[str, DataFrame]:
        """Return the requested tables keyed by name. File listing and plan analysis run concurrently."""
        dfs = run_concurrently(
            SparkSession.active(),
            *(partial(self.read, table) for table in requested_tables)
        )
        return {table.name: df for table, df in zip(requested_tables, dfs, strict=True)}

    @cached_property
    def profiles(self) -> DataFrame:
        return self.feeds("profiles")

    @cached_property
    def _sleeps(self) -> DataFrame:
        return sleep.get_latest_sleeps(self.feeds("sleeps"), self.period, self.newest)

    @cached_property
    def wake_times(self) -> DataFrame:
        return sleep.get_first_wake_times(self._sleeps)

    @cached_property
    def body_daily(self) -> DataFrame:
        return _select_table_columns(
            tables.BODY_DAILY,
            body.body_daily(self.feeds("body_series"), self.profiles, self.period),
        )

    @cached_property
    def meal_items(self) -> DataFrame:
        return _select_table_columns(
            tables.MEAL_ITEMS,
            nutrition.meal_items(self.feeds("food_diaries"), self.period),
        )

    @cached_property
    def nutrition_daily(self) -> DataFrame:
        return _select_table_columns(
            tables.NUTRITION_DAILY,
            nutrition.nutrition_daily(self.feeds("food_diaries"), self.period),
        )

    @cached_property
    def activities(self) -> DataFrame:
        return _select_table_columns(
            tables.ACTIVITIES,
            training.activities(self.feeds("workouts"), self.period, self.newest),
        )

    @cached_property
    def wellness_daily(self) -> DataFrame:
        daily_df = wellness.wellness_daily(
            self.feeds("watch_days"), self.activities, self.period
        )
        return _select_table_columns(tables.WELLNESS_DAILY, daily_df)

    @cached_property
    def training_load(self) -> DataFrame:
        return _select_table_columns(
            tables.TRAINING_LOAD,
            training.training_load(self.activities, self.period.today),
        )

    @cached_property
    def sleep_recovery(self) -> DataFrame:
        daily_df = sleep.build_daily_sleep_recovery(
            self._sleeps, sleep.extract_recovery_versions(self.feeds("recoveries"))
        )
        return _select_table_columns(tables.SLEEP_RECOVERY, daily_df)

    @cached_property
    def journal_daily(self) -> DataFrame:
        export_df, forms_df = read_alternative_feeds(
            self.feeds, "journal_export", "journal_forms"
        )
        return _select_table_columns(
            tables.JOURNAL_DAILY, journal.journal_daily(export_df, forms_df)
        )

    @cached_property
    def glucose_readings(self) -> DataFrame:
        if self.parsed_readings is not None:
            return self.parsed_readings
        return _select_table_columns(
            tables.GLUCOSE_READINGS,
            glucose.glucose_readings(self.feeds("glucose_export"), self.period),
        )

    @cached_property
    def glucose_daily(self) -> DataFrame:
        return glucose.glucose_daily(self.glucose_readings, self.wake_times)

    @cached_property
    def days_with_height(self) -> DataFrame:
        source_dfs = replace(self, newest=shared_latest).read_all(*tables.DAILY_SOURCES)
        return integration.integrated_daily(
            source_dfs, self.profiles, self.period, "height_m", whole=self.whole
        )

    @cached_property
    def integrated_daily(self) -> DataFrame:
        return self.days_with_height.drop("height_m")

    @cached_property
    def dashboard_daily(self) -> DataFrame:
        return integration.dashboard_daily(self.days_with_height)


def _select_table_columns(table: Table, df: DataFrame) -> DataFrame:
    return project(df, *table.columns)
