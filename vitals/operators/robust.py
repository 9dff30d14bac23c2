"""Huber regression for a few large groups, using a damped Newton method.

Each pass runs one Spark aggregation over all rows and collects two small matrices per group, which are used to
update the coefficients.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from vitals.functions.sql import array, literal, switch
from vitals.operators.columns import derive_columns, project, summarise
from vitals.operators.solver import solve_normal_equations

_RELATIVE_TOLERANCE = 1e-11
_MIN_DAMPING = 1e-6


@dataclass(frozen=True)
class HuberFit:
    """Fitted model for one group. `coefficients` starts with the intercept, and `loss` is the mean Huber loss."""

    coefficients: list[float]
    n: int
    loss: float
    converged: bool


@dataclass(frozen=True)
class _LossEvaluation:
    """One group's total loss and weighted cross-product matrices, evaluated at the given coefficients."""

    coefficients: np.ndarray
    n: int
    loss: float
    inliers: np.ndarray
    outliers: np.ndarray

    @property
    def overflowed(self) -> bool:
        return not np.isfinite([self.inliers, self.outliers]).all()

    def step(self, damping: float) -> tuple[np.ndarray, float]:
        """Return the updated coefficients and the predicted decrease in loss.

        Outliers do not contribute to the Hessian, so a damping of 0 gives a Newton step. A damping of 1 gives an
        iteratively reweighted least squares (IRLS) step, which converges more slowly but never increases the loss.
        """
        negative_gradient = (self.inliers + self.outliers)[:-1, -1]
        hessian = (self.inliers + damping * self.outliers)[:-1, :-1]
        update = solve_normal_equations(hessian[None], negative_gradient[None])[0][0]
        return self.coefficients + update, float(negative_gradient @ update)


def _evaluate_loss(
    design_df: DataFrame,
    terms: Sequence[str],
    candidates: Mapping[str, np.ndarray],
    delta: float,
) -> dict[str, _LossEvaluation]:
    """Compute each group's loss and weighted term/residual cross-products for inliers and outliers in one pass."""
    # Passing the coefficients as arrays keeps them out of the generated code, so it compiles only once for all passes.
    candidates_df = derive_columns(
        design_df,
        trial=switch(
            "model",
            {group: array(map(literal, coefs)) for group, coefs in candidates.items()},
        ),
    )
    prediction_expr = " + ".join(
        f"trial[{index}] * {term}" for index, term in enumerate(terms)
    )
    threshold = literal(delta)
    residuals_df = derive_columns(
        candidates_df.filter("trial IS NOT NULL"), r=f"label - ({prediction_expr})"
    )
    weighted_df = derive_columns(
        residuals_df,
        is_outlier=f"abs(r) > {threshold}",
        weight=f"{threshold} / greatest(abs(r), {threshold})",
    )
    pairs = combinations_with_replacement([*terms, "r"], 2)
    aggregate_rows = summarise(
        weighted_df,
        ["model", "is_outlier"],
        n="count(*)",
        loss=f"sum(IF(is_outlier, {threshold} * (abs(r) - {threshold} / 2), r * r / 2))",
        products=array(f"sum(weight * {left} * {right})" for left, right in pairs),
    ).collect()

    matrix_size = len(terms) + 1
    row_idx, col_idx = np.triu_indices(matrix_size)
    evaluations = {}
    for group in sorted({row.model for row in aggregate_rows}):
        group_rows = [row for row in aggregate_rows if row.model == group]
        matrices = np.zeros((2, matrix_size, matrix_size))
        for row in group_rows:
            matrices[int(row.is_outlier), row_idx, col_idx] = matrices[
                int(row.is_outlier), col_idx, row_idx
            ] = row.products
        evaluations[group] = _LossEvaluation(
            candidates[group],
            sum(r.n for r in group_rows),
            sum(r.loss for r in group_rows),
            *matrices,
        )
    return evaluations


def fit_huber(
    df: DataFrame,
    key: str,
    initial_coefs: Mapping[str, Sequence[float]],
    features: Sequence[str],
    label: str,
    *,
    delta: float,
    max_passes: int = 100,
) -> dict[str, HuberFit]:
    """Minimise each group's mean Huber loss, which is quadratic for residuals up to `delta` and linear beyond.

    Args:
        key: The string column to group by.
        initial_coefs: The initial intercept and slopes of each group to fit. The final loss never exceeds the loss
            at these values.
    """
    terms = {
        f"x{index}": f"double({expr})" for index, expr in enumerate(["1", *features])
    }
    design_df = project(df, model=key, label=label, **terms)
    candidates = {
        group: np.nan_to_num(np.array(coefs, dtype=float), posinf=0, neginf=0)
        for group, coefs in initial_coefs.items()
    }
    damping = dict.fromkeys(initial_coefs, 1.0)
    best: dict[str, _LossEvaluation] = {}
    for _ in range(max_passes):
        if not candidates:
            break
        evaluations = _evaluate_loss(design_df, list(terms), candidates, delta)
        candidates = {}
        for group, evaluation in evaluations.items():
            if group not in best or evaluation.loss < best[group].loss:
                best[group], damping[group] = evaluation, max(
                    damping[group] / 10, _MIN_DAMPING
                )
            else:
                damping[group] = min(damping[group] * 4, 1.0)
            if best[group].overflowed:
                continue
            coefficients, predicted_decrease = best[group].step(damping[group])
            if predicted_decrease > _RELATIVE_TOLERANCE * max(best[group].loss, 1.0):
                candidates[group] = coefficients
    unconverged = candidates.keys() | {
        group for group, evaluation in best.items() if evaluation.overflowed
    }
    return {
        group: HuberFit(
            evaluation.coefficients.tolist(),
            evaluation.n,
            evaluation.loss / evaluation.n,
            group not in unconverged,
        )
        for group, evaluation in best.items()
    }
