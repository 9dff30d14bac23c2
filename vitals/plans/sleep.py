"""Transformations for wristband sleep and recovery records, in the user's local time."""

from pyspark.sql import DataFrame

from vitals.functions.numbers import finite
from vitals.functions.sql import literal
from vitals.functions.times import day_of, sleep_day, time_of_day, to_local_time
from vitals.operators import USER_DATE_KEYS
from vitals.operators.columns import (
    coerce_numeric,
    derive_columns,
    flatten_payload,
    project,
    summarise,
)
from vitals.operators.rows import Newest, dedup_latest
from vitals.period import Period

SLEEP_KEY = ("user_id", "sleep_id")

_SCORE_FIELDS = {
    "sleep_score_performance": "sleep_performance_percentage",
    "sleep_score_consistency": "sleep_consistency_percentage",
    "sleep_score_efficiency": "sleep_efficiency_percentage",
}
_STAGE_FIELDS = {
    "sleep_duration": "in_bed_time",
    "sleep_rem": "rem_sleep_time",
    "sleep_deep": "slow_wave_sleep_time",
    "sleep_light": "light_sleep_time",
    "sleep_awake": "awake_time",
}
RECOVERY_FIELDS = {
    "recovery_score": "recovery_score",
    "resting_hr": "resting_heart_rate",
    "hrv": "hrv_rmssd_milli",
    "spo2": "spo2_percentage",
    "skin_temp": "skin_temp_celsius",
}

SLEEP_DATE_EXPR = sleep_day(to_local_time("start_utc", "timezone_offset"))

WAKE_TIME_EXPR = f"IF(NOT nap, {to_local_time('end_utc', 'timezone_offset')}, NULL)"


def flatten_sleeps(sleeps: DataFrame) -> DataFrame:
    """Flatten sleep payloads, converting stage durations to hours and stripping `total_` and `_milli` from their names."""
    flat_df = flatten_payload(sleeps.drop("landed_at"))
    stage_columns = [name for name in flat_df.columns if name.endswith("_milli")]
    hour_exprs = {
        name.removeprefix("total_").removesuffix("_milli"): f"{name} / 1000 / 60 / 60"
        for name in stage_columns
    }
    return coerce_numeric(
        derive_columns(flat_df, **hour_exprs).drop(*stage_columns),
        _SCORE_FIELDS.values(),
    )


def extract_sleep_versions(sleeps: DataFrame, period: Period) -> DataFrame:
    """Extract all versions of each sleep record. `date` is null unless it is a scored main sleep within the period.

    Versions with a null `date` must be kept until after deduplication, because a correction can retract a sleep.
    """
    localised_df = derive_columns(
        flatten_sleeps(sleeps),
        local_start=to_local_time("start_utc", "timezone_offset"),
    )
    sleep_date = sleep_day("local_start")
    return project(
        localised_df,
        *SLEEP_KEY,
        "seq",
        date=f"IF(score_state = 'SCORED' AND NOT nap AND {sleep_date} >= {literal(period.start)}, {sleep_date}, NULL)",
        sleep_time=time_of_day("local_start"),
        **_SCORE_FIELDS,
        **_STAGE_FIELDS,
        wake_ts=WAKE_TIME_EXPR,
    )


def extract_recovery_versions(recoveries_df: DataFrame) -> DataFrame:
    """Flatten all versions of each recovery record. Heart-rate variability stays in milliseconds."""
    return project(
        recoveries_df,
        *SLEEP_KEY,
        "seq",
        **{name: finite(f"score.{field}") for name, field in RECOVERY_FIELDS.items()},
    )


def get_latest_sleeps(
    sleeps: DataFrame, period: Period, dedup_fn: Newest = dedup_latest
) -> DataFrame:
    """Deduplicate the output of `extract_sleep_versions`, keeping the latest version of each sleep."""
    return dedup_fn(extract_sleep_versions(sleeps, period), SLEEP_KEY)


def join_latest_recovery(
    latest_sleeps_df: DataFrame, recoveries_df: DataFrame
) -> DataFrame:
    """Left-join each scored main sleep to its latest recovery record."""
    latest_recoveries_df = dedup_latest(recoveries_df, SLEEP_KEY).drop("seq")
    return (
        latest_sleeps_df.filter("date IS NOT NULL")
        .drop("wake_ts")
        .join(latest_recoveries_df, list(SLEEP_KEY), "left")
    )


def build_daily_sleep_recovery(
    latest_sleeps_df: DataFrame, recoveries_df: DataFrame
) -> DataFrame:
    """Return the most recently fetched main sleep per user and date, with its latest recovery, if any."""
    return dedup_latest(
        join_latest_recovery(latest_sleeps_df, recoveries_df), USER_DATE_KEYS
    ).drop("seq")


def get_first_wake_times(latest_sleeps_df: DataFrame) -> DataFrame:
    """Return the earliest local wake time (`wake_ts`) per user and date. Includes unscored sleeps but not naps."""
    wake_times_df = derive_columns(
        latest_sleeps_df.filter("wake_ts IS NOT NULL"), date=day_of("wake_ts")
    )
    return summarise(wake_times_df, USER_DATE_KEYS, wake_ts="min(wake_ts)")
