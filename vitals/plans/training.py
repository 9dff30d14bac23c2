"""Compute daily training stress (TSS), fitness (CTL), fatigue (ATL) and form (TSB) from raw workouts."""

from datetime import date

from pyspark.sql import DataFrame

from vitals.functions.numbers import finite, coalesce_zero, round_half_even
from vitals.functions.sql import case_when, literal, switch
from vitals.functions.times import day_of, parse_local_time
from vitals.operators import USER_KEYS, USER_DATE_KEYS
from vitals.operators.columns import (
    derive_columns,
    derive_column_once,
    fill_defaults,
    project,
    summarise,
)
from vitals.operators.daily import densify_calendar, filter_dates
from vitals.operators.incremental import compare_versions
from vitals.operators.rows import Newest, dedup_latest, union_by_name
from vitals.operators.smoothing import exponential_load
from vitals.period import Period

# Maps each workout measure to its source field in the watch payload.
MEASURES = {
    "duration": "duration",
    "training_load": "activity_training_load",
    "aerobic_te": "aerobic_training_effect",
    "anaerobic_te": "anaerobic_training_effect",
    "avg_hr": "average_hr",
    "max_hr": "max_hr",
    "avg_power": "avg_power",
    "norm_power": "norm_power",
    "intensity_factor": "intensity_factor",
    "device_tss": "training_stress_score",
    "distance": "distance",
    "elevation_gain": "elevation_gain",
}

WORKOUT_DATE_EXPR = day_of(parse_local_time("start_time_local"))

RUN_TYPES = "('running', 'trail_running')"
STRENGTH_TYPE = "'strength_training'"

# Built-in stress score formula per activity category: an intercept and a weight for each daily aggregate.
STRESS_FORMULAS = {
    "running": (
        -15.4521,
        {
            "training_load": 0.7234,
            "duration": 0.0012,
            "aerobic_te": -18.3421,
            "avg_hr": 0.2145,
            "is_trail": 5.8932,
        },
    ),
    "strength": (
        12.8932,
        {
            "training_load": 0.4567,
            "duration": 0.0008,
            "aerobic_te": -12.4532,
            "anaerobic_te": 8.3421,
        },
    ),
    "other": (
        8.2341,
        {"training_load": 0.8605, "duration": 0.0007, "aerobic_te": -24.0555},
    ),
}

# Exponential decay time constants, in days, for fitness (CTL) and fatigue (ATL).
TIME_CONSTANTS = {"exact_ctl": 42, "exact_atl": 7}


def extract_activities(
    workouts: DataFrame, period: Period, *passthrough_columns: str
) -> DataFrame:
    """Extract all workout versions with a parseable start time within the period. Missing measures default to 0."""
    dated_df = derive_column_once(workouts, "date", WORKOUT_DATE_EXPR)
    return project(
        filter_dates(dated_df, period.start, period.today),
        "seq",
        *USER_DATE_KEYS,
        *passthrough_columns,
        type="coalesce(activity_type.type_key, 'unknown')",
        **{
            measure: coalesce_zero(finite(field)) for measure, field in MEASURES.items()
        },
    )


def activities(
    workouts: DataFrame, period: Period, dedup_fn: Newest = dedup_latest
) -> DataFrame:
    """Deduplicate workouts, keeping the latest row per user, date, type and duration."""
    return dedup_fn(
        extract_activities(workouts, period), [*USER_DATE_KEYS, "type", "duration"]
    )


def aggregate_training_days(
    workouts: DataFrame, *, skip_missing_hr: bool = False
) -> DataFrame:
    """Aggregate cleaned workouts into a category, trail flag and totals per user and day.

    The category is `running` if the day has any run, otherwise `strength` if it has any strength session.

    Args:
        skip_missing_hr: Exclude workouts with no heart rate from `avg_hr`. The built-in formulas count them as 0.
    """
    category_cases = [
        (f"any(type IN {RUN_TYPES})", "'running'"),
        (f"any(type = {STRENGTH_TYPE})", "'strength'"),
    ]
    return summarise(
        workouts,
        USER_DATE_KEYS,
        category=case_when(category_cases, otherwise="'other'"),
        is_trail="int(any(contains(type, 'trail_running')))",
        **{
            name: f"sum({name})"
            for name in (
                "device_tss",
                "training_load",
                "duration",
                "aerobic_te",
                "anaerobic_te",
            )
        },
        avg_hr=(
            coalesce_zero("avg(nullif(avg_hr, 0))")
            if skip_missing_hr
            else "avg(avg_hr)"
        ),
        max_hr="max(max_hr)",
    )


def stress_score_expr() -> str:
    """Return the SQL expression for a day's stress score by category, rounded to one decimal and clamped at 0."""
    formulas = {
        category: " + ".join(
            [
                literal(intercept),
                *(
                    f"{literal(weight)} * {column}"
                    for column, weight in weights.items()
                ),
            ]
        )
        for category, (intercept, weights) in STRESS_FORMULAS.items()
    }
    return f"IF(duration = 0, 0D, greatest({round_half_even(switch('category', formulas), 1)}, 0D))"


def score_training_days(workouts: DataFrame) -> DataFrame:
    """Return the category, trail flag and stress score for each day with a workout."""
    return project(
        aggregate_training_days(workouts),
        *USER_DATE_KEYS,
        "category",
        "is_trail",
        tss=stress_score_expr(),
    )


def daily_stress_score(workouts: DataFrame, today: date) -> DataFrame:
    """Compute a stress score for every day from each user's first workout through `today`. Rest days score 0."""
    return densify_calendar(score_training_days(workouts), today).fillna(
        {"category": "other", "is_trail": 0, "tss": 0.0}
    )


def add_rounded_load(exact_load_df: DataFrame) -> DataFrame:
    """Add `ctl`, `atl` and `tsb`. Only these outputs are rounded; the recurrence and subtraction use exact values."""
    load_exprs = {
        "ctl": "exact_ctl",
        "atl": "exact_atl",
        "tsb": "exact_ctl - exact_atl",
    }
    return derive_columns(
        exact_load_df,
        **{name: round_half_even(expr, 1) for name, expr in load_exprs.items()},
    )


def _compute_load_recurrence(daily_df: DataFrame, today: date) -> DataFrame:
    """Evaluate the exponential load recurrence for every day through `today`."""
    return add_rounded_load(
        exponential_load(
            fill_defaults(densify_calendar(daily_df, today), ["tss"]),
            "tss",
            TIME_CONSTANTS,
        )
    )


def training_load(workouts: DataFrame, today: date) -> DataFrame:
    """Compute daily `tss`, `ctl`, `atl` and `tsb` through `today`, plus the unrounded `exact_ctl` and `exact_atl`."""
    return _compute_load_recurrence(
        project(score_training_days(workouts), *USER_DATE_KEYS, "tss"), today
    )


def find_first_changed_days(
    stored_load_df: DataFrame, workouts: DataFrame, today: date
) -> DataFrame:
    """Return each user's cutoff (`cut`): the earliest date whose score was inserted, deleted or updated."""
    old_df, new_df = (
        project(df, *USER_DATE_KEYS, "tss")
        for df in (stored_load_df, daily_stress_score(workouts, today))
    )
    return summarise(
        compare_versions(old_df, new_df, USER_DATE_KEYS).filter("change IS NOT NULL"),
        USER_KEYS,
        cut="min(date)",
    )


def resume_training_load(
    stored_load_df: DataFrame, workouts: DataFrame, cutoffs_df: DataFrame, today: date
) -> DataFrame:
    """Recompute training load for the users in `cutoffs_df`, seeded with the stored row from the day before the cutoff.

    Users without a seed row are computed from scratch. Seed rows are included in the result.
    """
    seeds_df = stored_load_df.join(cutoffs_df, list(USER_KEYS)).filter(
        "date = date_sub(cut, 1)"
    )
    new_scores_df = (
        score_training_days(workouts)
        .join(cutoffs_df, list(USER_KEYS))
        .filter("date >= cut")
    )
    daily_dfs = [
        project(seeds_df, *USER_DATE_KEYS, "tss", *TIME_CONSTANTS),
        project(new_scores_df, *USER_DATE_KEYS, "tss"),
    ]
    return _compute_load_recurrence(union_by_name(daily_dfs), today)
