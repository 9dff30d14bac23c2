"""Tests for grouped least squares and Huber regression, compared with NumPy fits on the raw rows."""

import math

import numpy as np
import pytest

from tests.support import create_df, values
from vitals.operators.columns import project, summarise
from vitals.operators.regression import correlation, fit_linear, linear_shap
from vitals.operators.robust import fit_huber
from vitals.operators.solver import two_sided_p_value

SCHEMA = "name STRING, a DOUBLE, b DOUBLE, c DOUBLE, y DOUBLE"


def groups_to_rows(groups: dict[str, np.ndarray]) -> list[tuple]:
    return [
        (name, *row) for name, samples in groups.items() for row in samples.tolist()
    ]


@pytest.fixture(scope="module")
def groups() -> dict[str, np.ndarray]:
    """Return full-rank and rank-deficient sample groups whose features have very different scales."""
    rng = np.random.default_rng(3)

    def draw_samples(count: int) -> np.ndarray:
        return rng.normal([5000, 3, 0.1, 80], [2000, 1, 0.01, 30], size=(count, 4))

    constant_feature = draw_samples(30)
    collinear = draw_samples(30)
    constant_label = draw_samples(10)
    constant_feature[:, 2] = 0.1
    collinear[:, 1] = collinear[:, 0] / 1024
    constant_label[:, 3] = 38.7
    return {
        "large": draw_samples(500),
        "two rows": draw_samples(2),
        "repeated rows": np.repeat(draw_samples(3), 4, axis=0),
        "constant feature": constant_feature,
        "collinear": collinear,
        "constant label": constant_label,
    }


def test_exact_linear_data_gives_expected_coefficients_and_shap_values(spark):
    points_df = create_df(
        spark,
        "name STRING, x DOUBLE, y DOUBLE",
        [("g", 1.0, 5.0), ("g", 2.0, 7.0), ("g", 3.0, 9.0)],
    )
    models_df = fit_linear(points_df, ["name"], ["x"], "y")
    model = models_df.first()
    assert (model.n, model.intercept, *model.slopes, model.r2) == pytest.approx(
        (3, 3, 2, 1)
    )
    shap_df = project(points_df.join(models_df, "name"), share=linear_shap(["x"])[0])
    assert [shap_value for (shap_value,) in values(shap_df)] == pytest.approx(
        [-2, 0, 2]
    )


@pytest.mark.parametrize("intercept", [True, False])
def test_fit_linear_matches_minimum_norm_least_squares_solution(
    spark, groups, intercept
):
    points_df = create_df(spark, SCHEMA, groups_to_rows(groups)).repartition(7)
    models = fit_linear(
        points_df, ["name"], ["a", "b", "c"], "y", intercept=intercept
    ).collect()
    assert len(models) == len(groups)
    for model in models:
        samples = groups[model.name]
        centre = samples.mean(axis=0) if intercept else np.zeros(4)
        x = (samples - centre)[:, :3]
        y = (samples - centre)[:, 3]
        slopes, _, rank, _ = np.linalg.lstsq(x, y, rcond=1e-12)
        assert model.rank == rank
        assert model.slopes == pytest.approx(slopes, rel=1e-7, abs=1e-9)
        assert model.intercept == pytest.approx(centre[3] - centre[:3] @ slopes)
        if intercept and model.name == "constant label":
            assert model.r2 is None
        else:
            assert model.r2 == pytest.approx(
                1 - ((y - x @ slopes) ** 2).sum() / (y**2).sum()
            )


def test_overflow_in_one_group_does_not_affect_other_groups(spark):
    points = [
        ("absurd", 1e200, 1.0),
        ("absurd", -1e200, 2.0),
        ("sound", 1.0, 1.0),
        ("sound", 2.0, 3.0),
    ]
    models_df = fit_linear(
        create_df(spark, "name STRING, x DOUBLE, y DOUBLE", points),
        ["name"],
        ["x"],
        "y",
    )
    assert values(models_df, "name", "rank", "slopes") == [
        ("absurd", 0, [None]),
        ("sound", 1, [pytest.approx(2)]),
    ]


def test_empty_input_produces_no_model(spark):
    assert fit_linear(create_df(spark, SCHEMA, []), [], ["a"], "y").count() == 0


def test_correlation_with_a_constant_is_null(spark):
    points = [("flat", 0.1, float(y)) for y in range(7)] + [
        ("falling", float(x), -2.0 * x) for x in range(7)
    ]
    points_df = create_df(spark, "name STRING, x DOUBLE, y DOUBLE", points).repartition(
        3
    )
    assert values(summarise(points_df, ["name"], r=correlation("x", "y"))) == [
        ("falling", pytest.approx(-1)),
        ("flat", None),
    ]


def test_p_values_match_closed_forms_and_t_tables():
    t = np.array([0.0, 0.3, -1.0, 2.5, 5.9, 6.1, -40.0, 1e4])
    assert two_sided_p_value(t, np.full(8, 1.0)) == pytest.approx(
        1 - 2 * np.arctan(abs(t)) / np.pi, rel=1e-9
    )
    assert two_sided_p_value(t, np.full(8, 2.0)) == pytest.approx(
        1 - abs(t) / np.sqrt(2 + t**2), rel=1e-7
    )
    assert two_sided_p_value(t, np.full(8, 1e6)) == pytest.approx(
        [math.erfc(abs(x) / 2**0.5) for x in t], abs=1e-6
    )
    p_values = two_sided_p_value(
        np.array([2.570582, 2.228139, 2.042272, np.nan]),
        np.array([5.0, 10.0, 30.0, 5.0]),
    )
    assert p_values == pytest.approx([0.05, 0.05, 0.05, np.nan], abs=1e-7, nan_ok=True)


def test_fit_huber_converges_to_minimum_loss(spark, groups):
    initial_coefficients = {name: [0.0] * 4 for name in groups}
    fits = fit_huber(
        create_df(spark, SCHEMA, groups_to_rows(groups)),
        "name",
        initial_coefficients,
        ["a", "b", "c"],
        "y",
        delta=10.0,
    )
    assert fits.keys() == groups.keys()
    for name, fit in fits.items():
        x, y = np.c_[np.ones(fit.n), groups[name][:, :3]], groups[name][:, 3]
        weights = np.ones(fit.n)
        for _ in range(2000):
            reference_residuals = abs(
                y - x @ np.linalg.lstsq(x * weights[:, None], y * weights)[0]
            )
            weights = np.sqrt(10 / np.maximum(reference_residuals, 10))
        recomputed_loss, min_loss = (
            np.where(r <= 10, r * r / 2, 10 * r - 50).mean()
            for r in (abs(y - x @ fit.coefficients), reference_residuals)
        )
        assert fit.converged
        assert fit.loss == pytest.approx(recomputed_loss, abs=1e-9)
        assert fit.loss == pytest.approx(min_loss, rel=1e-9, abs=1e-9)


def test_fit_huber_reports_non_convergence_at_max_passes(spark, groups):
    points_df = create_df(spark, SCHEMA, groups_to_rows(groups))
    assert not fit_huber(
        points_df, "name", {"large": [0.0, 0.0]}, ["a"], "y", delta=10.0, max_passes=2
    )["large"].converged


def test_fit_huber_reports_non_convergence_on_overflow(spark):
    points_df = create_df(
        spark,
        "name STRING, x DOUBLE, y DOUBLE",
        [("absurd", 1e200, 1.0), ("absurd", 1.0, 2.0)],
    )
    assert not fit_huber(
        points_df, "name", {"absurd": [None, None]}, ["x"], "y", delta=10.0
    )["absurd"].converged
