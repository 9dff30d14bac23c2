"""Scorecard for the summary page, comparing nine indicators over the last two weeks with the preceding month."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from vitals.functions.bands import GREEN, RED, YELLOW, Bands, status_band
from vitals.functions.formatting import (
    NOT_AVAILABLE,
    format_fixed,
    prefix_plus_if_positive,
)
from vitals.functions.numbers import round_half_even
from vitals.functions.sql import literal, lookup, struct, switch
from vitals.operators import USER_KEYS
from vitals.operators.columns import (
    derive_columns,
    to_long_format,
    require_columns,
    summarise,
)
from vitals.operators.daily import filter_trailing_period

# Inclusive offsets in days from a user's latest date: a 15-day recent period and the 30 days before it.
RECENT_AGE, EARLIER_AGE = 14, 44


@dataclass(frozen=True)
class Indicator:
    """A scorecard metric's display settings and the status thresholds for its level and trend."""

    block: str
    title: str
    level: Bands
    trend: Bands
    decimals: int = 0


_HIGHER_IS_BETTER = (RED, -5, YELLOW, 0, GREEN)
_LOWER_IS_BETTER = (GREEN, 0, YELLOW, 5, RED)

INDICATORS = {
    "ctl": Indicator(
        "training", "CTL", (GREEN, 0, RED, 30, YELLOW, 50, GREEN), _HIGHER_IS_BETTER
    ),
    "tsb": Indicator(
        "training", "TSB", (RED, -20, GREEN, -5, YELLOW, 10, RED), _LOWER_IS_BETTER
    ),
    "atl": Indicator(
        "training",
        "ATL",
        (RED, 40, YELLOW, 70, GREEN, 100, RED),
        (RED, -5, YELLOW, 0, GREEN, 5, RED),
    ),
    "recovery_score": Indicator(
        "recovery",
        "Recovery score",
        (GREEN, 0, RED, 33, YELLOW, 66, GREEN),
        _HIGHER_IS_BETTER,
    ),
    "sleep_score_performance": Indicator(
        "recovery",
        "Sleep score",
        (GREEN, 0, RED, 50, YELLOW, 75, GREEN),
        _HIGHER_IS_BETTER,
    ),
    "average_stress_level": Indicator(
        "recovery", "Stress", (RED, 0, GREEN, 30, YELLOW, 50, RED), _LOWER_IS_BETTER
    ),
    "weight": Indicator(
        "nutrition",
        "Weight",
        (RED, 0, GREEN, 67, YELLOW, 69, RED),
        (GREEN, 0, YELLOW, 0.5, RED),
        decimals=1,
    ),
    "calories_net": Indicator(
        "nutrition",
        "Net calories",
        (GREEN, 0, YELLOW, 150, RED),
        (GREEN, 0, YELLOW, 50, RED),
    ),
    "mean_glucose": Indicator(
        "nutrition",
        "Mean glucose",
        (RED, 0, GREEN, 95, YELLOW, 100, RED),
        _LOWER_IS_BETTER,
    ),
}


def compare_periods(integrated_df: DataFrame) -> DataFrame:
    """Compute each indicator's recent mean (`value`) and its change from the prior period's mean (`trend`).

    Both are rounded to six decimals so that floating-point summation order cannot push a mean across a threshold.

    Raises:
        ValueError: If an indicator's column is missing.
    """
    require_columns(integrated_df, INDICATORS, "the scorecard")
    long_df = to_long_format(
        filter_trailing_period(integrated_df, EARLIER_AGE),
        [*USER_KEYS, "age"],
        list(INDICATORS),
    )
    with_block_df = derive_columns(
        long_df,
        block=lookup(
            "metric",
            {metric: indicator.block for metric, indicator in INDICATORS.items()},
        ),
    )
    recent_mean, prior_mean = (
        f"avg(value) FILTER (WHERE age {op} {RECENT_AGE})" for op in ("<=", ">")
    )
    return summarise(
        with_block_df,
        [*USER_KEYS, "block", "metric"],
        value=round_half_even(recent_mean, 6),
        trend=round_half_even(f"{recent_mean} - {prior_mean}", 6),
    )


def build_scorecard(comparison_df: DataFrame) -> DataFrame:
    """Add red/yellow/green statuses for the level and trend to the output of `compare_periods`."""
    return derive_columns(
        comparison_df,
        status=switch(
            "metric",
            {
                metric: status_band("value", indicator.level)
                for metric, indicator in INDICATORS.items()
            },
        ),
        trend_status=switch(
            "metric",
            {
                metric: status_band("trend", indicator.trend)
                for metric, indicator in INDICATORS.items()
            },
        ),
    )


def concat_in_scorecard_order(text_expr: str, separator: str) -> str:
    """Return an aggregate expression that concatenates one string per indicator in scorecard order, skipping nulls."""
    position_expr = lookup(
        "metric", {metric: position for position, metric in enumerate(INDICATORS)}
    )
    return f"array_join(sort_array(collect_list({struct(position=position_expr, text=text_expr)})).text, {literal(separator)})"


def digest_text_expr() -> str:
    """Return an aggregate expression for a user's nine `CTL: 43 (+2)` lines. Only integer trends get a plus sign."""

    def format_line(indicator: Indicator) -> str:
        value = format_fixed("value", indicator.decimals)
        trend = format_fixed("trend", indicator.decimals)
        if indicator.decimals == 0:
            trend = prefix_plus_if_positive("trend", trend)
        template = literal(f"{indicator.title}: %s (%s)\n")
        return f"format_string({template}, coalesce({value}, {NOT_AVAILABLE}), coalesce({trend}, {NOT_AVAILABLE}))"

    return concat_in_scorecard_order(
        switch(
            "metric",
            {
                metric: format_line(indicator)
                for metric, indicator in INDICATORS.items()
            },
        ),
        "",
    )


def scorecard_digest(comparison_df: DataFrame) -> DataFrame:
    """Aggregate the output of `compare_periods` into one text digest per user."""
    return summarise(comparison_df, USER_KEYS, digest=digest_text_expr())
