"""Dense linear algebra for regression, vectorised over a batch of models.

These functions run after Spark has aggregated each model's rows into one k-by-k moment matrix.
"""

import math

import numpy as np

# Correlation matrix eigenvalues below this are treated as rounding noise and do not count towards the rank.
_RANK_TOLERANCE = 1e-13

# A column is constant if its standard deviation is this small relative to its mean; merging partial means adds such noise.
_CONSTANT_TOLERANCE = 1e-14

# Number of term pairs needed for the p-value continued fraction to converge at any degrees of freedom.
_CONTINUED_FRACTION_DEPTH = 100


def solve_normal_equations(
    gram: np.ndarray, rhs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Solve `gram @ slopes = rhs` for a batch of m systems, with shapes (m, k, k) and (m, k).

    The rank is computed on features scaled to unit variance, so it does not depend on their units. Rank-deficient
    systems return the solution with the minimum norm of the unscaled slopes.

    Returns:
        The slopes (m, k), the ranks (m), and the diagonals of the inverse of `gram` (m, k), valid at full rank.
    """
    std = np.sqrt(np.einsum("mii->mi", gram))
    scale = np.where(std > 0, std, 1.0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram / scale[:, :, None] / scale[:, None, :]
    )
    eigenvalues = eigenvalues[:, ::-1]
    eigenvectors = eigenvectors[:, :, ::-1]
    rank_mask = eigenvalues > _RANK_TOLERANCE
    inv_eigenvalues = np.divide(
        1.0, eigenvalues, out=np.zeros_like(eigenvalues), where=rank_mask
    )
    directions = eigenvectors / scale[:, :, None]
    slopes = np.einsum(
        "mij,mj->mi",
        directions,
        inv_eigenvalues * np.einsum("mij,mi->mj", directions, rhs),
    )

    row_space = np.linalg.qr(eigenvectors * std[:, :, None]).Q * rank_mask[:, None, :]
    min_norm_slopes = np.einsum("mij,mkj,mk->mi", row_space, row_space, slopes)
    slopes = np.where(rank_mask.all(axis=1, keepdims=True), slopes, min_norm_slopes)
    inverse_diagonal = np.einsum("mij,mj->mi", directions**2, inv_eigenvalues)
    return np.where(std > 0, slopes, 0.0), rank_mask.sum(axis=1), inverse_diagonal


def least_squares(means: np.ndarray, moments: np.ndarray) -> dict[str, np.ndarray]:
    """Fit m linear models from the moments of their k features and their label, which comes last.

    Args:
        means: Shape (m, k + 1); zeros for models without an intercept.
        moments: The row-major upper triangles of the second-moment matrices about those means.

    Returns:
        `slopes`, `intercept`, `rank`, `r2`, `rmse` and `inverse_diagonal`. A model whose moments overflowed has
        rank 0 and NaN estimates.
    """
    num_models, num_columns = means.shape
    is_finite = np.isfinite(moments).all(axis=1) & np.isfinite(means).all(axis=1)
    matrix = np.zeros((num_models, num_columns, num_columns))
    row_idx, col_idx = np.triu_indices(num_columns)
    matrix[:, row_idx, col_idx] = matrix[:, col_idx, row_idx] = np.where(
        is_finite[:, None], moments, 0.0
    )
    has_variance = np.sqrt(
        np.abs(np.einsum("mii->mi", matrix))
    ) > _CONSTANT_TOLERANCE * np.abs(means)
    matrix *= has_variance[:, :, None] & has_variance[:, None, :]

    rhs = matrix[:, :-1, -1]
    label_moment = matrix[:, -1, -1]
    slopes, rank, inverse_diagonal = solve_normal_equations(matrix[:, :-1, :-1], rhs)
    slopes[~is_finite] = np.nan
    explained_variance = (slopes * rhs).sum(axis=1)
    r2 = np.divide(
        explained_variance,
        label_moment,
        out=np.full(num_models, np.nan),
        where=label_moment > 0,
    )
    return {
        "slopes": slopes,
        "intercept": means[:, -1] - (slopes * means[:, :-1]).sum(axis=1),
        "rank": rank,
        "r2": np.clip(r2, 0.0, 1.0),
        "rmse": np.sqrt(np.maximum(label_moment - explained_variance, 0.0)),
        "inverse_diagonal": inverse_diagonal,
    }


def two_sided_p_value(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Return the two-sided p-value of `t` under Student's t-distribution with `dof` degrees of freedom.

    This is the regularised incomplete beta function I_x(dof / 2, 1 / 2) at x = dof / (dof + t^2). It is evaluated
    as a continued fraction (DLMF 8.17.22), using the symmetry relation where that converges faster.
    """
    is_finite = np.isfinite(t)
    t_squared = np.where(is_finite, t, 0.0) ** 2
    x = dof / (dof + t_squared)
    one_minus_x = t_squared / (dof + t_squared)
    use_symmetry = x > (dof + 2) / (dof + 5)
    a = np.where(use_symmetry, 0.5, dof / 2)
    b = np.where(use_symmetry, dof / 2, 0.5)
    x, one_minus_x = np.where(use_symmetry, one_minus_x, x), np.where(
        use_symmetry, x, one_minus_x
    )

    fraction = np.ones_like(x)
    for m in range(_CONTINUED_FRACTION_DEPTH, 0, -1):
        fraction = 1 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m) * fraction)
        fraction = 1 - (a + m - 1) * (a + b + m - 1) * x / (
            (a + 2 * m - 2) * (a + 2 * m - 1) * fraction
        )
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    beta = (
        x**a
        * one_minus_x**b
        * np.exp(log_gamma(a + b) - log_gamma(a + 1) - log_gamma(b))
        / fraction
    )
    return np.where(is_finite, np.where(use_symmetry, 1 - beta, beta), np.nan)
