"""Daily wellness table from watch data: stress, body battery, race predictions, VO2max and workout totals."""

from pyspark.sql import DataFrame

from vitals.functions.numbers import finite
from vitals.operators import USER_KEYS, USER_DATE_KEYS
from vitals.operators.columns import derive_columns, fill_defaults, project, summarise
from vitals.operators.daily import USER_DATE_WINDOW, forward_fill, filter_dates
from vitals.operators.rows import dedup_latest, union_by_name
from vitals.period import Period
from vitals.plans.training import STRENGTH_TYPE
from vitals.sources.schemas import WATCH_STATS

_RACE_PREDICTION_FIELDS = {
    "predicted_5k": "time_5k",
    "predicted_10k": "time_10k",
    "predicted_half": "time_half_marathon",
    "predicted_marathon": "time_marathon",
}

_IS_VO2MAX_MEASURED = "distance > 0"


def extract_wellness(watch_days_df: DataFrame) -> DataFrame:
    """Flatten dated watch records. Failed fetches (null `stats`) are dropped so they never overwrite valid data."""
    return project(
        watch_days_df.filter("calendar_date IS NOT NULL AND stats IS NOT NULL"),
        "user_id",
        "seq",
        date="calendar_date",
        **{
            name: finite(f"stats.{name}") if dtype == "DOUBLE" else f"stats.{name}"
            for name, dtype in WATCH_STATS.items()
        },
        **{
            name: finite(f"get(predictions, 0).{field}")
            for name, field in _RACE_PREDICTION_FIELDS.items()
        },
        own_vo2max=f"nullif({finite('get(max_metrics, 0).generic.vo2_max_value')}, 0)",
    )


def aggregate_activity_totals(activities_df: DataFrame) -> DataFrame:
    """Sum workout measures and strength training minutes per user and day."""
    return summarise(
        activities_df,
        USER_DATE_KEYS,
        **{
            name: f"sum({name})"
            for name in (
                "training_load",
                "device_tss",
                "duration",
                "distance",
                "elevation_gain",
            )
        },
        strength_minutes=f"sum(IF(type = {STRENGTH_TYPE}, duration, NULL)) / 60",
    )


def build_observed_days(
    watch_days_df: DataFrame, activities_df: DataFrame, period: Period
) -> DataFrame:
    """Left-join each day's latest watch record to its workout totals. Workouts on days without stats are dropped."""
    latest_df = dedup_latest(
        filter_dates(extract_wellness(watch_days_df), period.start, period.today),
        USER_DATE_KEYS,
    )
    return latest_df.drop("seq").join(
        aggregate_activity_totals(activities_df), list(USER_DATE_KEYS), "left"
    )


def fill_missing_values(observed_df: DataFrame) -> DataFrame:
    """Add a forward-filled `vo2max` and fill missing numeric values with 0.

    The watch only measures VO2max on days with a positive distance, so other days use the last measured value.
    `earlier_vo2max` stores the last value measured before each day, so that an incremental run can resume from it.
    """
    prior_vo2max = f"lag(IF({_IS_VO2MAX_MEASURED}, own_vo2max, NULL)) IGNORE NULLS {USER_DATE_WINDOW}"
    filled_df = derive_columns(
        observed_df,
        vo2max=forward_fill("own_vo2max", trusted=_IS_VO2MAX_MEASURED),
        earlier_vo2max=prior_vo2max,
    )
    numeric_columns = [
        name
        for name, dtype in filled_df.dtypes
        if dtype == "double" and not name.endswith("_vo2max")
    ]
    return fill_defaults(filled_df, numeric_columns)


def fill_missing_values_from_cutoffs(
    observed_df: DataFrame, superseded_df: DataFrame, cutoffs_df: DataFrame
) -> DataFrame:
    """Fill missing values from each user's cutoff onward, seeded with the first superseded row's `earlier_vo2max`.

    The result includes a synthetic seed row holding that value on the day before each cutoff.
    """
    prior_vo2max_df = summarise(
        superseded_df, USER_KEYS, own_vo2max="min_by(earlier_vo2max, date)"
    ).join(cutoffs_df, list(USER_KEYS))
    seeds_df = project(
        prior_vo2max_df,
        *USER_KEYS,
        "own_vo2max",
        date="date_sub(cut, 1)",
        distance="1D",
    )
    return fill_missing_values(union_by_name([observed_df, seeds_df]))


def wellness_daily(
    watch_days_df: DataFrame, activities_df: DataFrame, period: Period
) -> DataFrame:
    """Build one row per user and watch day with missing values filled. `own_vo2max` keeps the day's raw reading."""
    return fill_missing_values(
        build_observed_days(watch_days_df, activities_df, period)
    )
