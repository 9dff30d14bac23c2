"""The wide integrated table, with one row per user and day, and the fixed-schema dashboard table derived from it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from vitals.functions.numbers import finite
from vitals.functions.sql import literal
from vitals.functions.text import normalize_answer
from vitals.operators import USER_KEYS
from vitals.operators.columns import (
    conform_schema,
    derive_columns,
    project,
    round_metrics,
)
from vitals.operators.daily import drop_empty_days, join_daily_sources
from vitals.period import Period
from vitals.plans.glucose import ROUNDED_STD_EXPR
from vitals.plans.journal import HABITS
from vitals.sources.tables import (
    DASHBOARD_DAILY,
    GLUCOSE_DAILY,
    INTEGRATED_DAILY,
    JOURNAL_DAILY,
    NON_INTEGRATED_COLUMNS,
)


def _map_decimal_places(places: int, columns: str) -> dict[str, int]:
    return dict.fromkeys(columns.split(), places)


# Decimal places per column in the integrated table. Unlisted columns are not rounded.
INTEGRATED_DECIMALS = {
    **_map_decimal_places(1, "tss ctl atl tsb"),
    **_map_decimal_places(
        0, "sleep_score_performance sleep_score_consistency sleep_score_efficiency"
    ),
    **_map_decimal_places(
        2, "sleep_duration sleep_rem sleep_deep sleep_light sleep_awake"
    ),
    **_map_decimal_places(0, "recovery_score resting_hr hrv"),
    **_map_decimal_places(1, "spo2 skin_temp"),
    **_map_decimal_places(
        0, "carbs fat protein sodium sugar calories_consumed calories_goal calories_net"
    ),
    **_map_decimal_places(0, "calories_consumed_breakfast calories_consumed_lunch"),
    **_map_decimal_places(0, "calories_consumed_dinner calories_consumed_snacks"),
    **_map_decimal_places(0, "mean_glucose std_glucose max_glucose wake_up_glucose"),
    **_map_decimal_places(
        1,
        "rest_stress_percentage low_stress_percentage medium_stress_percentage high_stress_percentage",
    ),
    **_map_decimal_places(
        0,
        "body_battery_highest_value body_battery_lowest_value body_battery_during_sleep",
    ),
    **_map_decimal_places(0, "training_load duration strength_minutes"),
    **_map_decimal_places(1, "weight body_fat"),
}

# Additional rounding applied in the dashboard table.
DASHBOARD_DECIMALS = {
    **_map_decimal_places(1, "bmi fat_weight vo2max"),
    **_map_decimal_places(0, "average_stress_level distance elevation_gain"),
    **_map_decimal_places(
        0, "predicted_5k predicted_10k predicted_half predicted_marathon"
    ),
}

BMI_EXPR = (
    f"IF({finite('height_m')} > 0, try_divide(weight, height_m * height_m), NULL)"
)

_DASHBOARD_COLUMN_RENAMES = {
    "sleep_time": "sleep_start_time",
    "calories_consumed_snacks": "snacks",
}


def filter_from_start_date(
    daily_df: DataFrame, profiles: DataFrame, period: Period, *profile_columns: str
) -> DataFrame:
    """Keep rows on or after each user's profile start date, falling back to the period start."""
    with_start_date = daily_df.join(
        project(profiles, *USER_KEYS, "start_date", *profile_columns),
        list(USER_KEYS),
        "left",
    )
    return with_start_date.filter(
        f"date >= coalesce(start_date, {literal(period.start)})"
    ).drop("start_date")


def integrated_daily(
    sources: Mapping[str, DataFrame],
    profiles: DataFrame,
    period: Period,
    *profile_columns: str,
    whole: bool = False,
) -> DataFrame:
    """Join the seven daily tables (keyed by table name), round metrics and normalize answers to `Yes` or `No`.

    Days with only null values are dropped. Only the journal can produce them, so only its rows are checked, which
    preserves column pruning for reports that use few columns. `profile_columns` lists profile columns to include, and
    `whole` indicates that every column will be used, as in `join_daily_sources`.
    """
    tables = {name: df.drop(*NON_INTEGRATED_COLUMNS) for name, df in sources.items()}
    normalized_journal = derive_columns(
        tables[JOURNAL_DAILY.name],
        **{habit: normalize_answer(habit) for habit in HABITS},
    )
    tables[JOURNAL_DAILY.name] = drop_empty_days(normalized_journal)
    tables[GLUCOSE_DAILY.name] = derive_columns(
        tables[GLUCOSE_DAILY.name], std_glucose=ROUNDED_STD_EXPR
    )
    joined = filter_from_start_date(
        join_daily_sources(tables.values(), whole=whole),
        profiles,
        period,
        *profile_columns,
    )
    return round_metrics(
        project(joined, *INTEGRATED_DAILY.columns, *profile_columns),
        INTEGRATED_DECIMALS,
    )


def with_height(integrated: DataFrame, profiles: DataFrame) -> DataFrame:
    return integrated.join(
        project(profiles, *USER_KEYS, "height_m"), list(USER_KEYS), "left"
    )


def dashboard_daily(days_with_height: DataFrame) -> DataFrame:
    """Add BMI and fat weight and conform to the dashboard schema. The five strength columns have no feed yet and stay null."""
    with_body_composition = derive_columns(
        days_with_height, bmi=BMI_EXPR, fat_weight="weight * (body_fat / 100)"
    )
    return conform_schema(
        round_metrics(with_body_composition, DASHBOARD_DECIMALS),
        DASHBOARD_DAILY.columns,
        _DASHBOARD_COLUMN_RENAMES,
    )
