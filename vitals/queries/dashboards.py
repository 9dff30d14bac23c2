"""Queries for the integrated table, the dashboard table and the dashboard pages built on them."""

from pyspark.sql import DataFrame, SparkSession

from vitals.jobs import publish
from vitals.period import DEFAULT_PERIOD, Period
from vitals.plans import board, charts, commentary, integration, nutrition, overview
from vitals.plans import scorecard as summary
from vitals.plans.cleaning import Cleaned
from vitals.queries.inputs import open_store_if_exists, read_table, read_tables
from vitals.sources.store import Store, Table
from vitals.sources.tables import (
    DASHBOARD_DAILY,
    GLUCOSE_READINGS,
    INTEGRATED_DAILY,
    MEAL_ITEMS,
    PROFILES,
    SLEEP_RECOVERY,
)

# Spark config key for the language model used to generate commentary.
COMMENTARY_MODEL = "spark.vitals.commentary.model"


def _build_published_table(
    spark: SparkSession, data_dir: str, period: Period, table: Table
) -> DataFrame:
    store = Store.new(spark)
    publish.publish(store, table, Cleaned.of(spark, data_dir, period).read(table))
    return store.read(table)


def integrated_daily(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Publish the seven daily tables as one wide table with a row per user and day, plus a CSV copy."""
    return _build_published_table(spark, data_dir, period, INTEGRATED_DAILY)


def dashboard_daily(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Publish the fixed-schema dashboard table, which adds BMI and fat weight, plus a CSV copy."""
    return _build_published_table(spark, data_dir, period, DASHBOARD_DAILY)


def dashboard_sheet_export(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Export each user's dashboard table as a spreadsheet grid: a header row, then one row of text cells per day."""
    store = Store.new(spark)
    publish.export_sheets(
        store, DASHBOARD_DAILY, read_table(spark, data_dir, period, DASHBOARD_DAILY)
    )
    return store.read(publish.user_sheets_table(DASHBOARD_DAILY))


def period_comparison(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the two-week mean of nine indicators per user, with the change from the preceding month."""
    return summary.compare_periods(
        read_table(spark, data_dir, period, INTEGRATED_DAILY)
    )


def scorecard(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return nine indicators per user, with red/yellow/green statuses for the level and trend."""
    return summary.build_scorecard(period_comparison(spark, data_dir, period))


def scorecard_digest(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Format each user's scorecard as nine lines of text."""
    return summary.scorecard_digest(period_comparison(spark, data_dir, period))


def scorecard_findings(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Describe each user's indicators in sentences, organised by whether they need attention."""
    return commentary.scorecard_findings(scorecard(spark, data_dir, period))


def scorecard_commentary(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Generate commentary on each user's scorecard with the language model set in the Spark config."""
    if not (model_name := spark.conf.get(COMMENTARY_MODEL, None)):
        raise ValueError(
            f"Commentary needs a language model: name one in the setting {COMMENTARY_MODEL}."
        )
    return commentary.generate_model_commentary(
        scorecard(spark, data_dir, period),
        commentary.make_pretrained_model_loader(model_name),
    )


def key_indicator_board(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the latest value and last month's mean of each user's key indicators, supporting metrics and drivers."""
    if store := open_store_if_exists(spark, data_dir):
        daily_df = integration.with_height(
            store.read(INTEGRATED_DAILY), store.read(PROFILES)
        )
    else:
        daily_df = Cleaned.of(spark, data_dir, period).days_with_height
    return board.key_indicator_board(daily_df, period.today)


def overview_cards(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return six metric cards per user, each with the latest value, weekly change, direction and six-week range."""
    return overview.build_overview_cards(
        read_table(spark, data_dir, period, DASHBOARD_DAILY)
    )


def overview_weekly(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return weekly means of the six card metrics, with a week-over-week comparison."""
    return overview.overview_weekly(
        read_table(spark, data_dir, period, DASHBOARD_DAILY)
    )


def overview_sparklines(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return daily sparkline points for the six cards, with each card's description and unit."""
    return overview.build_overview_sparklines(
        read_table(spark, data_dir, period, DASHBOARD_DAILY)
    )


def target_status(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the daily status of the six key indicators against their targets."""
    return overview.compute_target_status(
        read_table(spark, data_dir, period, DASHBOARD_DAILY)
    )


def population_weekly_bands(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return approximate weekly percentiles of the key indicators across all users, for peer comparison."""
    return overview.compute_population_weekly_bands(
        read_table(spark, data_dir, period, DASHBOARD_DAILY)
    )


def preset_range_summary(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Summarise each user's five main metrics over trailing windows from one week to one year."""
    return overview.preset_range_summary(
        read_table(spark, data_dir, period, INTEGRATED_DAILY)
    )


def trend_series(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the eight time series for the training, recovery and nutrition charts, with their colours."""
    return charts.trend_series(read_table(spark, data_dir, period, INTEGRATED_DAILY))


def day_detail(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each day's list position, status, peak, zone counts and sleep interval for the daily glucose view."""
    daily_df, readings_df = read_tables(
        spark, data_dir, period, INTEGRATED_DAILY, GLUCOSE_READINGS, parse_once=True
    ).values()
    return charts.day_detail(daily_df, readings_df)


def day_glucose_curve(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return readings for the daily glucose chart, each with its zone and whether it was taken during a main sleep."""
    readings_df, sleeps_df = (
        read_table(spark, data_dir, period, table)
        for table in (GLUCOSE_READINGS, SLEEP_RECOVERY)
    )
    return charts.day_glucose_curve(readings_df, sleeps_df)


def day_meal_summary(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return nutrient totals and cleaned food lists for each of the four meals in the daily meal view."""
    return nutrition.day_meal_summary(read_table(spark, data_dir, period, MEAL_ITEMS))


def clean_food_names(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the catalogue of logged foods with display names, entry counts and distinct user counts."""
    return nutrition.build_food_catalogue(
        read_table(spark, data_dir, period, MEAL_ITEMS)
    )


def frequent_foods_approx(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return foods that account for at least 0.5% of all entries, with approximate distinct user counts."""
    return nutrition.find_frequent_foods(
        read_table(spark, data_dir, period, MEAL_ITEMS)
    )
