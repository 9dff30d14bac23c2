"""The overview page: six KPIs with their latest values, weekly means, targets and population percentile bands."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from vitals.functions.bands import Target, classify_value
from vitals.functions.formatting import (
    format_fixed,
    format_race_time,
    format_race_time_change,
    text_or_na,
)
from vitals.functions.numbers import coalesce_zero, round_half_even
from vitals.functions.sketches import approx_distinct, approx_percentiles
from vitals.functions.sql import array, literal, lookup, over, struct, switch
from vitals.operators import USER_KEYS, USER_DATE_KEYS
from vitals.operators.columns import derive_columns, to_long_format, project, summarise
from vitals.operators.daily import filter_trailing_period
from vitals.operators.rows import top_rows

DAYS_PER_WEEK = 7
WINDOW_DAYS = 6 * DAYS_PER_WEEK

# A card's direction is flat when its absolute percentage change is at most this value.
FLAT_THRESHOLD_PERCENT = 2

# The lookback in days for each preset range, and the metrics summarised over those ranges.
PRESET_RANGES = {"1W": 7, "1M": 30, "3M": 90, "6M": 180, "1Y": 365}
MAIN_METRICS = (
    "sleep_score_performance",
    "recovery_score",
    "wake_up_glucose",
    "body_fat",
    "training_load",
)

_USER_METRIC_KEY = ("user_id", "metric")


@dataclass(frozen=True)
class Card:
    """Target and display format for a KPI."""

    description: str
    target: Target
    unit: str = ""
    decimals: int = 0
    is_race_time: bool = False
    sign_of_no_change: str = "-"

    @property
    def _suffix(self) -> str:
        return "%" if self.unit == "%" else ""

    def value_text(self, value: str) -> str:
        if self.is_race_time:
            return format_race_time(value)
        return text_or_na(value, format_fixed(value, self.decimals, self._suffix))

    def change_text(self, change: str) -> str:
        magnitude = (
            format_race_time_change(f"abs({change})")
            if self.is_race_time
            else format_fixed(f"abs({change})", 1, self._suffix)
        )
        return f"concat({classify_value(change, {'> 0': '+', '< 0': '-'}, self.sign_of_no_change)}, {magnitude})"

    def improved(self, change: str) -> str:
        return f"{change} < 0" if self.target.lower_is_better else f"{change} > 0"


CARDS = {
    "sleep_score_performance": Card("Sleep Performance Score", Target(80, 60)),
    "recovery_score": Card("Recovery Score", Target(70, 50)),
    "wake_up_glucose": Card("Fasting Glucose", Target(90, 100), unit="mg/dL"),
    "body_fat": Card(
        "Body Fat Percentage",
        Target(15, 20),
        unit="%",
        decimals=1,
        sign_of_no_change="+",
    ),
    "ctl": Card("Chronic Training Load", Target(80, 60), decimals=1),
    "predicted_marathon": Card(
        "Predicted Marathon Time",
        Target(12600, 14400),
        is_race_time=True,
        sign_of_no_change="+",
    ),
}


def _get_window_values(dashboard: DataFrame) -> DataFrame:
    """Unpivot the KPIs in each user's last 42 rows within six weeks. `recency` is 1 for the latest row.

    Weeks are seven-row buckets counted from the oldest row, not calendar weeks.
    """
    recent_rows = top_rows(
        filter_trailing_period(dashboard, WINDOW_DAYS),
        USER_KEYS,
        "date DESC",
        WINDOW_DAYS,
        "recency",
    )
    with_week = derive_columns(
        recent_rows,
        week=f"int((max(recency) {over(USER_KEYS)} - recency) DIV {DAYS_PER_WEEK})",
    )
    return to_long_format(with_week, [*USER_DATE_KEYS, "recency", "week"], list(CARDS))


def _value_text_expr(value: str) -> str:
    return switch(
        "metric", {metric: card.value_text(value) for metric, card in CARDS.items()}
    )


def build_overview_cards(dashboard: DataFrame) -> DataFrame:
    """Compute each card's latest value, percentage change over seven rows, direction and range."""
    window_stats = summarise(
        _get_window_values(dashboard),
        _USER_METRIC_KEY,
        latest="max(value) FILTER (WHERE recency = 1)",
        previous=f"IF(count(*) > {DAYS_PER_WEEK + 1}, max(value) FILTER (WHERE recency = {DAYS_PER_WEEK + 1}), NULL)",
        low="min(value)",
        high="max(value)",
    )
    with_change = derive_columns(
        window_stats,
        change_pct=coalesce_zero("try_divide(latest - previous, abs(previous)) * 100"),
    )
    direction_expr = classify_value(
        "change_pct",
        {f"> {FLAT_THRESHOLD_PERCENT}": "up", f"< -{FLAT_THRESHOLD_PERCENT}": "down"},
        "flat",
    )
    cards = derive_columns(
        with_change, direction=direction_expr, value_text=_value_text_expr("latest")
    )
    return project(
        cards,
        *_USER_METRIC_KEY,
        "latest",
        "change_pct",
        "direction",
        "low",
        "high",
        "value_text",
    )


def overview_weekly(dashboard: DataFrame) -> DataFrame:
    """Compare each card's weekly mean with the previous week that has data. An unchanged mean is not an improvement."""
    values = _get_window_values(dashboard).filter("value IS NOT NULL")
    weekly_means = summarise(
        values, [*_USER_METRIC_KEY, "week"], week_mean=round_half_even("avg(value)", 6)
    )
    with_change = derive_columns(
        weekly_means,
        change=round_half_even(
            f"week_mean - lag(week_mean) {over(_USER_METRIC_KEY, 'week')}", 6
        ),
    )
    return derive_columns(
        with_change,
        improved=switch(
            "metric",
            {metric: card.improved("change") for metric, card in CARDS.items()},
        ),
        change_text=switch(
            "metric",
            {metric: card.change_text("change") for metric, card in CARDS.items()},
        ),
    )


def build_overview_sparklines(dashboard: DataFrame) -> DataFrame:
    """Return the daily data points for each card's sparkline, with the card's description and unit."""
    return project(
        _get_window_values(dashboard).filter("value IS NOT NULL"),
        *_USER_METRIC_KEY,
        "date",
        "week",
        "value",
        value_text=_value_text_expr("value"),
        description=lookup(
            "metric", {metric: card.description for metric, card in CARDS.items()}
        ),
        unit=lookup("metric", {metric: card.unit for metric, card in CARDS.items()}),
    )


def _get_measured_values(dashboard: DataFrame) -> DataFrame:
    """Unpivot the daily KPIs, dropping nulls and the zeros used as placeholders for missing values."""
    return to_long_format(dashboard, USER_DATE_KEYS, list(CARDS)).filter("value != 0")


def compute_target_status(dashboard: DataFrame) -> DataFrame:
    """Classify each measured KPI value as `success`, `warning` or `danger` against its target."""
    status_expr = switch(
        "metric",
        {metric: card.target.status("value") for metric, card in CARDS.items()},
    )
    return derive_columns(_get_measured_values(dashboard), status=status_expr)


def compute_population_weekly_bands(dashboard: DataFrame) -> DataFrame:
    """Compute approximate percentiles and distinct user counts per KPI and calendar week, across all users."""
    return summarise(
        derive_columns(
            _get_measured_values(dashboard), week_start="trunc(date, 'week')"
        ),
        ["metric", "week_start"],
        user_days="count(*)",
        users=approx_distinct("user_id"),
        **approx_percentiles("value", {"p10": 0.1, "p50": 0.5, "p90": 0.9}),
    )


def preset_range_summary(integrated: DataFrame) -> DataFrame:
    """Compute count, mean and range of the main metrics per preset range. A constant series gets span 1 for plot scaling."""
    values = to_long_format(
        filter_trailing_period(integrated, max(PRESET_RANGES.values())),
        [*USER_KEYS, "age"],
        MAIN_METRICS,
    )
    presets_expr = array(
        struct(preset=literal(name), reach=str(days))
        for name, days in PRESET_RANGES.items()
    )
    return summarise(
        project(
            values.filter("value IS NOT NULL"), "*", f"inline({presets_expr})"
        ).filter("age <= reach"),
        [*USER_KEYS, "preset", "metric"],
        days="count(*)",
        mean="avg(value)",
        low="min(value)",
        high="max(value)",
        span="coalesce(nullif(max(value) - min(value), 0), 1)",
    )
