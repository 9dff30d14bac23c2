"""Glucose readings and daily statistics. This is the largest feed, and one shared account can heavily skew it."""

from datetime import timedelta

from pyspark.sql import DataFrame

from vitals.functions.numbers import finite, round_half_even
from vitals.functions.sketches import approx_percentiles
from vitals.functions.times import day_of, parse_device_time
from vitals.operators import USER_KEYS, USER_DATE_KEYS
from vitals.operators.columns import (
    derive_columns,
    derive_column_once,
    project,
    summarise,
)
from vitals.operators.daily import filter_dates
from vitals.operators.rows import dedup_latest
from vitals.operators.temporal import (
    USER_TS_KEYS,
    with_forward_max,
    with_seconds_until_next,
)
from vitals.period import Period

# Thresholds in mg/dL: the healthy range, and the exclusive upper bound of the green zone.
RANGE_LOW, RANGE_HIGH = 70, 140
GREEN_ZONE_LIMIT = 100

# Inclusive upper bounds for a day's mean, standard deviation and wake-up value to be on target.
MEAN_TARGET, STD_TARGET, WAKE_TARGET = 100, 14, 99

PEAK_WINDOW = timedelta(hours=2)
SENSOR_INTERVAL = timedelta(minutes=15)

# Prefer the automatic reading and fall back to the manual scan.
GLUCOSE_VALUE_EXPR = f"coalesce({finite('historic_glucose')}, {finite('scan_glucose')})"

DAILY_AGGREGATES = {
    "mean_glucose": "avg(glucose)",
    "std_glucose": "stddev_samp(glucose)",
    "max_glucose": "max(glucose)",
}

# Round for determinism: the last digits of a floating-point standard deviation depend on row order.
ROUNDED_STD_EXPR = round_half_even("std_glucose", 9)

TARGET_FLAGS = {
    "mean_on_target": f"mean_glucose <= {MEAN_TARGET}",
    "std_on_target": f"{ROUNDED_STD_EXPR} <= {STD_TARGET}",
    "wake_on_target": f"wake_up_glucose <= {WAKE_TARGET}",
}

_HOURS_PER_JOIN_KEY = 6


def glucose_readings(export: DataFrame, period: Period) -> DataFrame:
    """Return rows with a valid timestamp and value, adding `ts`, `date`, `time` and `glucose`. Duplicates are kept."""
    with_ts = derive_columns(
        derive_column_once(export, "ts", parse_device_time("device_time")),
        date=day_of("ts"),
    )
    readings = derive_columns(
        with_ts,
        time="concat(substr(device_time, 12), ':00')",
        glucose=GLUCOSE_VALUE_EXPR,
    )
    return filter_dates(readings, period.glucose_start).filter("glucose IS NOT NULL")


def _join_wake_times(readings: DataFrame, wake_times: DataFrame, how: str) -> DataFrame:
    """Join each reading to its day's `wake_ts`. Readings in an earlier quarter of the day do not match.

    Adding the quarter to the join key spreads a hot account's day over several tasks. It also puts a shuffle of partial
    aggregates between the join and the daily aggregation, which lets Spark split partitions that are still skewed. The
    hint selects a sort-merge join, which can spill; without it, Spark may broadcast the highly compressed readings.
    """
    quarters_expr = f"explode(sequence(hour(wake_ts) DIV {_HOURS_PER_JOIN_KEY}, 23 DIV {_HOURS_PER_JOIN_KEY}))"
    return derive_columns(readings, quarter=f"hour(ts) DIV {_HOURS_PER_JOIN_KEY}").join(
        project(wake_times, "*", quarter=quarters_expr).hint("merge"),
        [*USER_DATE_KEYS, "quarter"],
        how,
    )


def glucose_daily(readings: DataFrame, wake_times: DataFrame) -> DataFrame:
    """Compute daily statistics and the first reading from wake time onwards. Days without a wake time are dropped."""
    awake_readings = _join_wake_times(readings, wake_times, "inner").filter(
        "ts >= wake_ts"
    )
    return summarise(
        awake_readings,
        USER_DATE_KEYS,
        **DAILY_AGGREGATES,
        wake_up_glucose="min_by(glucose, (ts, seq))",
    )


def evaluate_daily_targets(readings: DataFrame, wake_times: DataFrame) -> DataFrame:
    """Compute the full-day mean and standard deviation and the wake-up value, each with an on-target flag."""
    days = summarise(
        _join_wake_times(readings, wake_times, "left"),
        USER_DATE_KEYS,
        **DAILY_AGGREGATES,
        wake_up_glucose="min_by(glucose, (ts, seq)) FILTER (WHERE ts >= wake_ts)",
    )
    return _add_target_flags(days)


def evaluate_stored_daily_targets(
    readings: DataFrame, daily_stats: DataFrame
) -> DataFrame:
    """Like `evaluate_daily_targets`, but use the wake-up values in a `glucose_daily` table instead of wake times."""
    wake_up_values = project(daily_stats, *USER_DATE_KEYS, "wake_up_glucose")
    return _add_target_flags(
        summarise(readings, USER_DATE_KEYS, **DAILY_AGGREGATES).join(
            wake_up_values, list(USER_DATE_KEYS), "left"
        )
    )


def _add_target_flags(days: DataFrame) -> DataFrame:
    return derive_columns(days.drop("max_glucose"), **TARGET_FLAGS)


def compute_peak_per_timestamp(readings: DataFrame) -> DataFrame:
    """Return one row per user and timestamp, with `date` and `max_glucose_2h`."""
    max_per_ts = summarise(readings, USER_TS_KEYS, highest="max(glucose)")
    return with_forward_max(max_per_ts, "highest", PEAK_WINDOW, "max_glucose_2h")


def add_peak_to_readings(readings: DataFrame) -> DataFrame:
    """Add the maximum glucose in the two-hour window starting at each reading."""
    # Hint a sort-merge join: readings compress so well that Spark would consider either side small enough to broadcast.
    with_peaks = readings.join(
        compute_peak_per_timestamp(readings).hint("merge"), list(USER_TS_KEYS)
    )
    return project(with_peaks, "seq", *USER_TS_KEYS, "glucose", "max_glucose_2h")


def time_in_range(readings: DataFrame) -> DataFrame:
    """Compute each day's monitored minutes and the percentage of them below, within and above the healthy range.

    Readings are deduplicated to the latest record per user and timestamp. Each one covers the time until the next,
    capped at the sensor interval so that gaps in the data are not counted.
    """
    deduplicated = dedup_latest(
        project(readings, *USER_TS_KEYS, "seq", "glucose"), USER_TS_KEYS
    )
    zone_conditions = {
        "time_below_range": f"glucose < {RANGE_LOW}",
        "time_in_range": f"glucose BETWEEN {RANGE_LOW} AND {RANGE_HIGH}",
        "time_above_range": f"glucose > {RANGE_HIGH}",
    }
    return summarise(
        with_seconds_until_next(deduplicated, SENSOR_INTERVAL, "lasts"),
        USER_DATE_KEYS,
        covered_minutes="sum(lasts) DIV 60",
        **{
            zone: f"100 * sum(IF({condition}, lasts, 0)) / sum(lasts)"
            for zone, condition in zone_conditions.items()
        },
    )


def compute_hourly_percentiles(readings: DataFrame) -> DataFrame:
    """Compute five approximate glucose percentiles per user and hour of day."""
    percentile_exprs = approx_percentiles(
        "glucose", {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    )
    return summarise(
        derive_columns(readings, hour="hour(ts)"),
        [*USER_KEYS, "hour"],
        readings="count(*)",
        **percentile_exprs,
    )
