"""Glucose analytics and post-meal glucose response queries.

The meal queries read timed meals from `data_dir`, and glucose readings from `store` if one is provided.
"""

from pyspark.sql import DataFrame, SparkSession

from vitals.period import DEFAULT_PERIOD, Period
from vitals.plans import drivers, glucose, meals
from vitals.plans.cleaning import Cleaned
from vitals.queries.inputs import open_store_if_exists, read_table, read_tables
from vitals.session import materialize
from vitals.sources.feeds import parquet_feeds
from vitals.sources.store import Store
from vitals.sources.tables import GLUCOSE_DAILY, GLUCOSE_READINGS, INTEGRATED_DAILY


def _read_meals(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    return meals.clean_meals(parquet_feeds(spark, data_dir)("timed_meals"), period)


def _read_meals_and_readings(
    spark: SparkSession, data_dir: str, period: Period, store: Store | None
) -> tuple[DataFrame, DataFrame]:
    return _read_meals(spark, data_dir, period), read_table(
        spark, data_dir, period, GLUCOSE_READINGS, store
    )


def _read_materialized_readings(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    return read_tables(spark, data_dir, period, GLUCOSE_READINGS, parse_once=True)[
        GLUCOSE_READINGS.name
    ]


def glucose_day_targets(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Evaluate each day's full-day mean, variability and wake-up glucose against their targets."""
    if store := open_store_if_exists(spark, data_dir):
        return glucose.evaluate_stored_daily_targets(
            store.read(GLUCOSE_READINGS), store.read(GLUCOSE_DAILY)
        )
    cleaned = Cleaned.of(spark, data_dir, period)
    return glucose.evaluate_daily_targets(cleaned.glucose_readings, cleaned.wake_times)


def glucose_forward_peak(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each reading with the peak glucose in the two-hour window starting at that reading."""
    return glucose.add_peak_to_readings(
        _read_materialized_readings(spark, data_dir, period)
    )


def glucose_time_in_range(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the share of each day's monitored time spent below, within and above the healthy range."""
    return glucose.time_in_range(read_table(spark, data_dir, period, GLUCOSE_READINGS))


def glucose_hourly_percentiles(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute approximate glucose percentiles per user and hour of day."""
    return glucose.compute_hourly_percentiles(
        read_table(spark, data_dir, period, GLUCOSE_READINGS)
    )


def meal_glucose_timeline(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store: Store | None = None,
) -> DataFrame:
    """Combine glucose readings and timed meals into a single timeline per user."""
    readings_df = _read_materialized_readings(
        spark, store.root if store else data_dir, period
    )
    return meals.meal_glucose_timeline(
        _read_meals(spark, data_dir, period), readings_df
    )


def meal_nearest_reading(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store: Store | None = None,
) -> DataFrame:
    """Match each timed meal to the user's nearest glucose reading, before or after the meal."""
    return meals.nearest_readings(
        *_read_meals_and_readings(spark, data_dir, period, store)
    )


def meal_response(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store: Store | None = None,
) -> DataFrame:
    """Return each fully logged meal with its nutrients and two-hour post-meal glucose peak."""
    return meals.meal_response(
        *_read_meals_and_readings(spark, data_dir, period, store)
    )


def worst_meals(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store: Store | None = None,
) -> DataFrame:
    """Return each user's top ten meals by glucose rise."""
    return meals.worst_meals(*_read_meals_and_readings(spark, data_dir, period, store))


def worst_situations(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store: Store | None = None,
) -> DataFrame:
    """Rank each user's habits and recovery levels by the post-meal glucose rise that follows them."""
    source_dir = store.root if store else data_dir
    daily_df, readings_df = read_tables(
        spark, source_dir, period, INTEGRATED_DAILY, GLUCOSE_READINGS, parse_once=True
    ).values()
    return drivers.rank_situations_by_glucose_rise(
        meals.meal_rises(_read_meals(spark, data_dir, period), readings_df), daily_df
    )


def meal_response_model(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store: Store | None = None,
) -> DataFrame:
    """Estimate each nutrient's per-gram effect on each user's two-hour peak, ranked by magnitude."""
    return meals.nutrient_effects(
        meals.fit_meal_response(meal_response(spark, data_dir, period, store))
    )


def meal_predictions(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store: Store | None = None,
) -> DataFrame:
    """Return each meal's actual peak and the peak predicted from its nutrients by the user's model."""
    responses_df = materialize(
        meal_response(spark, data_dir, period, store), "meal-responses"
    )
    return meals.predict_peaks(responses_df, meals.fit_meal_response(responses_df))


def meal_top_residuals(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store: Store | None = None,
) -> DataFrame:
    """Return each user's five meals with the largest peak prediction errors."""
    return meals.top_residuals(meal_predictions(spark, data_dir, period, store))


def nutrient_peak_correlation(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store: Store | None = None,
) -> DataFrame:
    """Compute each nutrient's overall and within-user correlation with the two-hour peak, across all users."""
    return meals.nutrient_peak_correlation(
        meal_response(spark, data_dir, period, store)
    )
