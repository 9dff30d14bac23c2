"""Exponential smoothing of a gapless daily series, computed as an exact recurrence in the JVM."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from vitals.functions.sql import literal, struct
from vitals.operators import USER_KEYS
from vitals.operators.columns import project, summarise

_BLOCK_DAYS = 32


def _ewma_scan(values: str, seed: str, decay: float) -> str:
    """Return the expression for an array that starts with `seed` and follows `decay * previous + (1 - decay) * value`.

    Spark has an array fold but no prefix scan, and each append copies the whole array. Folding short blocks and
    flattening them keeps the copying cost constant per day.
    """
    step_expr = f"{literal(decay)} * element_at(run, -1) + {literal(1 - decay)} * value"
    block_expr = f"""aggregate(
        slice({values}, position + 1, {_BLOCK_DAYS}),
        slice(element_at(blocks, -1), -1, 1),
        (run, value) -> array_append(run, {step_expr}),
        run -> slice(run, 2, {_BLOCK_DAYS}))"""
    return f"""flatten(aggregate(
        sequence(1, size({values}), {_BLOCK_DAYS}),
        array(array({seed})),
        (blocks, position) -> array_append(blocks, {block_expr})))"""


def exponential_load(
    daily_df: DataFrame, value_col: str, time_constants: Mapping[str, float]
) -> DataFrame:
    """Compute an EWMA of `value_col` per entry of `time_constants`, which maps output columns to constants in days.

    Each output is `a * previous + (1 - a) * value`, with `a = exp(-1 / time_constant)`. On a user's first row it equals
    `value_col`, unless that row already has a value in the output column, in which case the series resumes from it.
    A resumed series is bit-for-bit identical to one computed in a single run.

    Args:
        daily_df: One row per user and date, without gaps or null values.
    """
    seeds = {
        name: name if name in daily_df.columns else "double(NULL)"
        for name in time_constants
    }
    history_df = summarise(
        daily_df,
        USER_KEYS,
        history=f"sort_array(collect_list({struct('date', value_col, **seeds)}))",
    )
    ewma_exprs = {
        name: _ewma_scan(
            f"history.{value_col}",
            f"coalesce(history[0].{name}, history[0].{value_col})",
            math.exp(-1 / time_constant),
        )
        for name, time_constant in time_constants.items()
    }
    series_df = project(
        history_df,
        *USER_KEYS,
        **{"date": "history.date", value_col: f"history.{value_col}"},
        **ewma_exprs,
    )
    output_cols = ", ".join(["date", value_col, *time_constants])
    return project(
        series_df, *USER_KEYS, f"inline(arrays_zip({output_cols})) AS ({output_cols})"
    )
