"""Associations between behaviours and outcomes. These do not establish causation."""

from pyspark.sql import DataFrame

from vitals.functions.bands import RED, classify_value
from vitals.functions.numbers import round_half_even
from vitals.functions.sql import array, literal, over, struct
from vitals.functions.times import day_of, hours_after_noon
from vitals.operators import USER_KEYS, USER_DATE_KEYS
from vitals.operators.columns import derive_columns, to_long_format, project, summarise
from vitals.operators.daily import previous_day_value
from vitals.operators.regression import correlation
from vitals.operators.rows import rank_rows
from vitals.plans.charts import DAILY_FLAGS
from vitals.plans.journal import HABITS

# Maps each habit to the outcome it is expected to affect.
HABIT_OUTCOMES = {
    "bed_full": "sleep_score_performance",
    "read_bed": "sleep_score_performance",
    "screen_bed": "sleep_score_performance",
    "alcohol": "recovery_score",
    "stretch": "recovery_score",
    "avoid_processed_foods": "body_fat",
}

# Maps each outcome to its candidate driver metrics.
OUTCOME_DRIVERS = {
    "wake_up_glucose": ("sugar", "carbs", "calories_consumed_snacks"),
    "body_fat": ("calories_net", "fat"),
    "recovery_score": ("average_stress_level",),
    "training_load": ("strength_minutes", "duration", "protein"),
    "predicted_marathon": ("distance", "elevation_gain", "atl"),
}

# Outcomes that a later bedtime is expected to affect.
SLEEP_OUTCOMES = ("sleep_score_performance", "sleep_duration", "sleep_score_efficiency")


def compute_habit_effects(integrated: DataFrame) -> DataFrame:
    """Compute the mean next-day outcome after `Yes` and `No` answers, and their difference, per user and habit."""
    pairs_expr = array(
        struct(
            habit=literal(habit),
            outcome=literal(outcome),
            answer=previous_day_value(habit),
            result=outcome,
        )
        for habit, outcome in HABIT_OUTCOMES.items()
    )
    observations = project(
        project(integrated, *USER_KEYS, pairs=pairs_expr), *USER_KEYS, "inline(pairs)"
    )
    means = summarise(
        observations.filter("answer IS NOT NULL AND result IS NOT NULL"),
        [*USER_KEYS, "habit", "outcome"],
        yes_days="count_if(answer = 'Yes')",
        no_days="count_if(answer = 'No')",
        yes_mean="avg(result) FILTER (WHERE answer = 'Yes')",
        no_mean="avg(result) FILTER (WHERE answer = 'No')",
    )
    return derive_columns(means, effect="yes_mean - no_mean")


def driver_correlations(integrated: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Correlate each outcome with its drivers per user, at lags of zero and one day."""
    cleaned = derive_columns(
        integrated, predicted_marathon="nullif(predicted_marathon, 0)"
    )
    pairs_expr = array(
        struct(
            outcome=literal(outcome),
            driver=literal(driver),
            lag_days=str(lag),
            x=driver_expr,
            y=outcome,
        )
        for outcome, drivers in OUTCOME_DRIVERS.items()
        for driver in drivers
        for lag, driver_expr in enumerate([driver, previous_day_value(driver)])
    )
    observations = project(
        project(cleaned, *USER_KEYS, pairs=pairs_expr), *USER_KEYS, "inline(pairs)"
    )
    return summarise(
        observations.filter("x IS NOT NULL AND y IS NOT NULL"),
        [*USER_KEYS, "outcome", "driver", "lag_days"],
        pairs="count(*)",
        r=correlation("x", "y"),
    ).filter(f"pairs >= {min_pairs}")


def compute_bedtime_effects(integrated: DataFrame, min_nights: int = 3) -> DataFrame:
    """Compute each user's median bedtime (hours after noon) and the regression slope of each sleep outcome on bedtime."""
    nights = derive_columns(integrated, bedtime=hours_after_noon("sleep_time"))
    observations = to_long_format(
        nights, [*USER_KEYS, "bedtime"], SLEEP_OUTCOMES
    ).withColumnRenamed("metric", "outcome")
    slope_expr = "try_divide(covar_pop(bedtime, value), var_pop(bedtime))"
    return summarise(
        observations.filter("bedtime IS NOT NULL AND value IS NOT NULL"),
        [*USER_KEYS, "outcome"],
        nights="count(*)",
        usual_bedtime="median(bedtime)",
        change_per_hour=f"IF(min(bedtime) < max(bedtime), {slope_expr}, NULL)",
        r=correlation("bedtime", "value"),
    ).filter(f"nights >= {min_nights}")


def rank_situations_by_glucose_rise(
    meal_rises: DataFrame, integrated: DataFrame, min_meals: int = 3
) -> DataFrame:
    """Rank each user's situations by mean post-meal glucose rise relative to the other levels of the same factor.

    A situation is a (factor, level) pair: a habit answer from the previous evening, or that morning's recovery band.
    Meals are pre-aggregated by day before the join.
    """
    situation_exprs = [
        struct(date="date_add(date, 1)", factor=literal(habit), level=habit)
        for habit in HABITS
    ]
    recovery_band = f"IF(recovery_score IS NULL, NULL, {classify_value('recovery_score', DAILY_FLAGS['recovery_score'], RED)})"
    situation_exprs.append(
        struct("date", factor="'recovery_score'", level=recovery_band)
    )
    situations = project(
        integrated, *USER_KEYS, f"inline({array(situation_exprs)})"
    ).filter("level IS NOT NULL")
    daily_rises = summarise(
        derive_columns(meal_rises, date=day_of("ts")),
        USER_DATE_KEYS,
        meals="count(*)",
        rise="sum(rise)",
    )
    joined = situations.join(daily_rises, list(USER_DATE_KEYS)).repartition(*USER_KEYS)
    level_totals = summarise(
        joined, [*USER_KEYS, "factor", "level"], meals="sum(meals)", rise="sum(rise)"
    )

    def sum_other_levels(column: str) -> str:
        """Sum the other levels directly; subtracting an extreme outlier from the total would lose precision."""
        frames = (
            "UNBOUNDED PRECEDING AND 1 PRECEDING",
            "1 FOLLOWING AND UNBOUNDED FOLLOWING",
        )
        windows = (
            over([*USER_KEYS, "factor"], "level", f"ROWS BETWEEN {frame}")
            for frame in frames
        )
        return " + ".join(f"coalesce(sum({column}) {window}, 0)" for window in windows)

    with_other_totals = derive_columns(
        level_totals,
        other_meals=sum_other_levels("meals"),
        other_rise=sum_other_levels("rise"),
    )
    rise_exprs = {
        "mean_rise": "rise / meals",
        "excess_rise": "rise / meals - other_rise / other_meals",
    }
    eligible = with_other_totals.filter(f"least(meals, other_meals) >= {min_meals}")
    order_by = f"{round_half_even('excess_rise', 6)} DESC, factor, level"
    return rank_rows(
        project(eligible, *USER_KEYS, "factor", "level", "meals", **rise_exprs),
        USER_KEYS,
        order_by,
        "situation_rank",
    )
