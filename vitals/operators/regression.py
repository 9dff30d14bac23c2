"""Grouped least-squares regression for any number of groups of any size.

Spark computes each group's moments with partial aggregation, so a skewed group is distributed across all tasks.
Python receives one row per model and solves thousands of models per NumPy call.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vitals.functions.numbers import round_half_even
from vitals.functions.sql import array, literal, struct
from vitals.operators import solver
from vitals.operators.columns import derive_columns, project, summarise
from vitals.operators.rows import rank_rows

# Pickle the solver by value so that executors need NumPy but do not need this package installed.
cloudpickle.register_pickle_by_value(solver)

_FIT_SCHEMA = "slopes ARRAY<DOUBLE>, intercept DOUBLE, rank BIGINT, r2 DOUBLE, rmse DOUBLE, inverse_diagonal ARRAY<DOUBLE>"


def fit_linear(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    *,
    intercept: bool = True,
) -> DataFrame:
    """Fit a linear model of `label` on `features` per key. Features and label must be non-null SQL expressions.

    Returns:
        One row per key, with `n`; the arrays `slopes`, `means` and `inverse_diagonal` (of the moment matrix) in
        feature order; `intercept`; `rank`, the number of independent features; and the in-sample `rmse` and `r2`.
        `r2` is uncentred without an intercept and null for a constant label. Rank-deficient fits use the
        minimum-norm solution, so a constant feature gets a slope of 0 when the model has an intercept.
    """
    columns = {
        f"_x{index}": f"double({expr})" for index, expr in enumerate([*features, label])
    }
    moment_template = "covar_pop({}, {})" if intercept else "sum({} * {}) / count(*)"
    moments_df = summarise(
        project(df, *keys, **columns),
        keys,
        n="count(*)",
        means=array(f"avg({column})" for column in columns),
        moments=array(
            moment_template.format(*pair)
            for pair in combinations_with_replacement(columns, 2)
        ),
    ).where("n > 0")

    @pandas_udf(_FIT_SCHEMA)
    def least_squares_udf(means: pd.Series, moments: pd.Series) -> pd.DataFrame:
        centres = np.stack(means) if intercept else np.zeros((len(means), len(columns)))
        fit = solver.least_squares(centres, np.stack(moments))
        return pd.DataFrame({name: list(values) for name, values in fit.items()})

    fitted_df = moments_df.withColumn("fit", least_squares_udf("means", "moments"))
    return project(
        fitted_df,
        *keys,
        "n",
        f"slice(means, 1, {len(features)}) AS means",
        "inline(array(fit))",
    )


def prediction(features: Sequence[str]) -> str:
    """Return the SQL expression for the prediction of a row that has been joined to its model."""
    return f"(intercept + {' + '.join(f'slopes[{index}] * ({feature})' for index, feature in enumerate(features))})"


def linear_shap(features: Sequence[str]) -> list[str]:
    """Return one SHAP value expression per feature, for a row that has been joined to its model.

    For a linear model the SHAP value is exactly `slope * (value - mean)` (Lundberg and Lee, 2017).
    """
    return [
        f"slopes[{index}] * (({feature}) - means[{index}]) + 0D"
        for index, feature in enumerate(features)
    ]


def explode_features(
    models_df: DataFrame, features: Sequence[str], **arrays: str
) -> DataFrame:
    """Explode each row into one row per `feature`, with that feature's element from each named array."""
    feature_structs = (
        struct(
            feature=literal(feature),
            **{name: f"{array_expr}[{index}]" for name, array_expr in arrays.items()},
        )
        for index, feature in enumerate(features)
    )
    return project(models_df, "*", f"inline({array(feature_structs)})")


def rank_by_importance(features_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank each model's features by descending `importance` rounded to six decimals, breaking ties by name."""
    return rank_rows(
        features_df,
        keys,
        f"{round_half_even('importance', 6)} DESC, feature",
        "importance_rank",
    )


def with_significance(coefficients_df: DataFrame, dof_expr: str) -> DataFrame:
    """Add `t_value` and a two-sided `p_value` from `coefficient` and `std_error`. Both are null if `std_error` is 0."""

    @pandas_udf("double")
    def p_value_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
        return pd.Series(
            solver.two_sided_p_value(t.to_numpy(float), dof.to_numpy(float))
        )

    t_values_df = derive_columns(
        coefficients_df, t_value="try_divide(coefficient, std_error)"
    )
    return t_values_df.withColumn("p_value", p_value_udf("t_value", F.expr(dof_expr)))


def correlation(x: str, y: str) -> str:
    """Return the aggregate expression for Pearson's r over pairs without nulls; null if either input is constant.

    Spark's built-in `corr` raises an error on a constant input in ANSI mode.
    """
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"IF({both_vary}, try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"
