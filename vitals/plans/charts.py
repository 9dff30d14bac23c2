"""Datasets for the trend charts and the daily glucose view."""

from pyspark.sql import DataFrame

from vitals.functions.bands import GREEN, RED, YELLOW, classify_value, status_band
from vitals.functions.formatting import format_fixed, format_sleep_duration
from vitals.functions.sql import lookup, over, struct, switch
from vitals.functions.times import add_seconds, day_of, sleep_start
from vitals.operators import USER_KEYS, USER_DATE_KEYS
from vitals.operators.columns import derive_columns, to_long_format, project, summarise
from vitals.operators.daily import join_daily_sources
from vitals.operators.rows import rank_rows, salted_join, union_by_name
from vitals.plans.glucose import GREEN_ZONE_LIMIT, RANGE_HIGH
from vitals.plans.scorecard import INDICATORS

# The metrics that each chart plots.
CHARTS = {
    "training": ("ctl", "atl", "tsb"),
    "recovery": ("recovery_score", "sleep_score_performance", "average_stress_level"),
    "nutrition": ("calories_net", "mean_glucose"),
}

# Colour thresholds for daily values; a value that meets neither threshold is red.
DAILY_FLAGS = {
    "recovery_score": {"> 66": GREEN, "> 33": YELLOW},
    "calories_net": {"< 0": GREEN, "<= 150": YELLOW},
    "mean_glucose": {"< 90": GREEN, "<= 100": YELLOW},
}

READING_ZONES = {f"> {RANGE_HIGH}": RED, f"< {GREEN_ZONE_LIMIT}": GREEN}


def trend_series(integrated_df: DataFrame) -> DataFrame:
    """Return the charted metrics in long format, with a colour for those drawn as bars."""
    chart_by_metric = {
        metric: chart for chart, metrics in CHARTS.items() for metric in metrics
    }
    points_df = derive_columns(
        to_long_format(integrated_df, USER_DATE_KEYS, list(chart_by_metric)).filter(
            "value IS NOT NULL"
        ),
        chart=lookup("metric", chart_by_metric),
        colour=switch(
            "metric",
            {
                metric: classify_value("value", thresholds, RED)
                for metric, thresholds in DAILY_FLAGS.items()
            },
        ),
    )
    return project(points_df, *USER_DATE_KEYS, "chart", "metric", "value", "colour")


def _with_sleep_interval(daily_df: DataFrame) -> DataFrame:
    with_start_df = derive_columns(
        daily_df,
        sleep_start=sleep_start("date", "sleep_time"),
        slept="rint(sleep_duration * 3600)",
    )
    return derive_columns(
        with_start_df,
        sleep_end=add_seconds("sleep_start", "slept"),
        sleep_mid=add_seconds("sleep_start", "slept / 2"),
        sleep_text=format_sleep_duration("slept"),
    )


def day_detail(integrated_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Return the recency rank, status, reading statistics and sleep interval of each day with a mean glucose."""
    ranked_df = rank_rows(
        integrated_df.filter("mean_glucose IS NOT NULL"),
        USER_KEYS,
        "date DESC",
        "day_rank",
    )
    with_status_df = derive_columns(
        ranked_df, status=status_band("mean_glucose", INDICATORS["mean_glucose"].level)
    )
    labelled_df = derive_columns(
        with_status_df,
        label=f"concat(date, ': ', {format_fixed('mean_glucose', 1)}, ' ', status)",
    )
    reading_aggs = {
        "readings": "count(*)",
        "peak_glucose": "max(glucose)",
        "high_readings": f"count_if(glucose > {RANGE_HIGH})",
        "low_readings": f"count_if(glucose < {GREEN_ZONE_LIMIT})",
    }
    detail_df = _with_sleep_interval(labelled_df).join(
        summarise(readings_df, USER_DATE_KEYS, **reading_aggs),
        list(USER_DATE_KEYS),
        "left",
    )
    sleep_cols = ("sleep_start", "sleep_end", "sleep_mid", "sleep_text")
    return project(
        detail_df,
        *USER_DATE_KEYS,
        "day_rank",
        "mean_glucose",
        "status",
        "label",
        *reading_aggs,
        *sleep_cols,
    )


def _get_sleep_intervals_by_date(
    readings_df: DataFrame, sleep_recovery_df: DataFrame
) -> DataFrame:
    """Return the `nights` overlapping each reading date: those that start on it, plus the earlier one that ends last.

    A running maximum carries the latest end time across each user's dates, so a sleep of any length needs only one row.
    """
    intervals_df = _with_sleep_interval(sleep_recovery_df.filter("sleep_duration >= 0"))
    night_struct = struct(
        sleep_end="nvl(sleep_end, TIMESTAMP_NTZ'9999-12-31 23:59:59')",
        sleep_start="sleep_start",
    )
    starts_df = project(
        intervals_df, *USER_KEYS, date=day_of("sleep_start"), night=night_struct
    ).filter("date IS NOT NULL")
    combined_df = union_by_name(
        [starts_df, project(readings_df, *USER_DATE_KEYS).distinct()]
    )
    daily_df = summarise(combined_df, USER_DATE_KEYS, starting="collect_list(night)")
    prior_dates_window = over(
        USER_KEYS, "date", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    with_prior_sleep_df = derive_columns(
        daily_df, earlier=f"max(array_max(starting)) {prior_dates_window}"
    )
    nights_expr = f"IF({day_of('earlier.sleep_end')} >= date, array_append(starting, earlier), starting)"
    return project(with_prior_sleep_df, *USER_DATE_KEYS, nights=nights_expr).filter(
        "size(nights) > 0"
    )


def day_glucose_curve(
    readings_df: DataFrame, sleep_recovery_df: DataFrame
) -> DataFrame:
    """Return each reading for the daily glucose chart, with its zone and whether it was taken during a main sleep.

    A sleep applies to every date it overlaps. `asleep` is null if no recorded sleep overlaps the reading's date.
    """
    return project(
        salted_join(
            readings_df,
            _get_sleep_intervals_by_date(readings_df, sleep_recovery_df),
            USER_DATE_KEYS,
            "seq",
            "left",
        ),
        "seq",
        *USER_DATE_KEYS,
        "ts",
        "glucose",
        zone=classify_value("glucose", READING_ZONES, "neutral"),
        asleep="exists(nights, night -> ts >= night.sleep_start AND ts <= night.sleep_end)",
    )


def build_day_summaries(
    integrated_df: DataFrame, readings_df: DataFrame, meal_items_df: DataFrame
) -> DataFrame:
    """Join each day's charted metrics and sleep with its reading count, peak glucose and food totals."""
    chart_metrics = [metric for metrics in CHARTS.values() for metric in metrics]
    source_dfs = [
        project(
            integrated_df,
            *USER_DATE_KEYS,
            *chart_metrics,
            "sleep_time",
            "sleep_duration",
        ),
        summarise(
            readings_df,
            USER_DATE_KEYS,
            readings="count(*)",
            peak_glucose="max(glucose)",
        ),
        summarise(
            meal_items_df,
            USER_DATE_KEYS,
            food_entries="count(*)",
            food_calories="sum(calories)",
        ),
    ]
    defaults = {"readings": "0L", "food_entries": "0L", "food_calories": "0D"}
    return derive_columns(
        join_daily_sources(source_dfs),
        **{name: f"coalesce({name}, {default})" for name, default in defaults.items()},
    )
