"""Tests that validate the fitted models against per-group NumPy reference fits and held-out days.

Every test runs on both a small generated dataset of edge-case users and the sample tables.
"""

import numpy as np
import pandas as pd
import pytest

from tests.odd_people import generate_edge_case_records, write_feeds
from tests.support import assert_same_rows, make_date, run_reference_query
from vitals.operators.solver import two_sided_p_value
from vitals.plans.run_models import FEATURES as RUN_FEATURES
from vitals.queries import glucose, models

TOLERANCE = 1e-7


class ReferenceFit:
    """Minimum-norm least-squares fit, computed directly from the input rows with NumPy."""

    def __init__(
        self, rows: pd.DataFrame, features, label: str, *, intercept: bool = True
    ):
        self.features, self.n = list(features), len(rows)
        x = rows[self.features].to_numpy(float)
        y = rows[label].to_numpy()
        x_offset, y_offset = (
            (x.mean(axis=0), y.mean()) if intercept else (0 * x[0], 0.0)
        )
        self.x = x - x_offset
        self.slopes, _, self.rank, _ = np.linalg.lstsq(
            self.x, y - y_offset, rcond=1e-12
        )
        self.intercept = y_offset - x_offset @ self.slopes
        self.squares = ((y - self.predict(rows)) ** 2).sum()
        self.r2 = (
            1 - self.squares / ss_total
            if (ss_total := ((y - y_offset) ** 2).sum())
            else None
        )

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        return self.intercept + rows[self.features].to_numpy(float) @ self.slopes


def ranked(features, sort_keys) -> list[int]:
    sorted_pairs = sorted(zip(sort_keys, features, strict=True))
    return [
        sorted_pairs.index(pair) + 1 for pair in zip(sort_keys, features, strict=True)
    ]


def assert_rows_close(rows, expected) -> None:
    expected = list(expected)
    assert expected
    assert_same_rows(rows.collect(), expected, TOLERANCE)


@pytest.fixture(scope="module", params=["odd people", "sample"])
def data_dir(request, data_dir, tmp_path_factory) -> str:
    return (
        data_dir
        if request.param == "sample"
        else write_feeds(tmp_path_factory.mktemp("odd"), generate_edge_case_records())
    )


@pytest.fixture(scope="module")
def labelled(data_dir) -> pd.DataFrame:
    return run_reference_query(data_dir, "stress_model_features")


@pytest.fixture(scope="module")
def runners(data_dir) -> list[tuple[int, ReferenceFit, pd.DataFrame]]:
    user_fits = []
    for user_id, runs in run_reference_query(data_dir, "single_run_days").groupby(
        "user_id"
    ):
        train = runs[runs.split == "train"]
        if (
            len(train) >= 7
            and (fit := ReferenceFit(train, RUN_FEATURES, "tss", intercept=False)).rank
            == 6
        ):
            user_fits.append(
                (
                    user_id,
                    fit,
                    runs.assign(
                        predicted=fit.predict(runs),
                        error=abs(runs.tss - fit.predict(runs)),
                    ),
                )
            )
    return user_fits


def test_run_model_holdout_matches_reference(spark, data_dir, runners):
    def build_expected_row(user_id, fit, runs):
        test = runs[runs.split == "test"]
        large_error_count = int((runs.error > 0.1 * runs.tss).sum())
        return (
            user_id,
            len(runs),
            fit.n,
            len(test),
            fit.r2,
            (test.error**2).mean(),
            large_error_count,
            100 * large_error_count / len(runs),
        )

    assert_rows_close(
        models.run_model_holdout(spark, data_dir),
        (build_expected_row(*runner) for runner in runners),
    )


def test_run_model_coefficients_match_reference(spark, data_dir, runners):
    expected = []
    for user_id, fit, _ in runners:
        std_errors = np.sqrt(
            fit.squares / (fit.n - 6) * (np.linalg.pinv(fit.x) ** 2).sum(axis=1)
        )
        t_values = fit.slopes / std_errors
        columns = (
            fit.slopes,
            std_errors,
            t_values,
            two_sided_p_value(t_values, np.full(6, fit.n - 6.0)),
            ranked(RUN_FEATURES, -fit.slopes),
        )
        expected += [
            (user_id, *feature_stats)
            for feature_stats in zip(RUN_FEATURES, *columns, strict=True)
        ]
    assert_rows_close(models.run_model_coefficients(spark, data_dir), expected)


def test_run_model_attributions_match_reference(spark, data_dir, runners):
    expected = []
    for user_id, fit, runs in runners:
        complete_runs = runs.dropna(subset="split")
        for feature, slope in zip(RUN_FEATURES, fit.slopes, strict=True):
            feature_mean, base_value = (
                complete_runs[feature].mean(),
                complete_runs.predicted.mean(),
            )
            activity_values = zip(
                complete_runs.activity_id, complete_runs[feature], strict=True
            )
            expected += [
                (
                    user_id,
                    activity_id,
                    feature,
                    value,
                    slope * (value - feature_mean),
                    base_value,
                )
                for activity_id, value in activity_values
            ]
    assert_rows_close(models.run_model_attributions(spark, data_dir), expected)


def test_run_feature_importance_matches_reference(spark, data_dir, runners):
    expected = []
    for user_id, fit, runs in runners:
        x = runs.dropna(subset="split")[fit.features].to_numpy()
        importances = abs((x - x.mean(axis=0)) * fit.slopes).mean(axis=0)
        expected += [
            (user_id, *feature_stats)
            for feature_stats in zip(
                RUN_FEATURES,
                importances,
                ranked(RUN_FEATURES, -importances),
                strict=True,
            )
        ]
    assert_rows_close(models.run_feature_importance(spark, data_dir), expected)


def test_run_model_predictions_and_large_errors_match_reference(
    spark, data_dir, runners
):
    columns = ["user_id", "activity_id", "date", "split", "tss", "predicted", "error"]
    runs = pd.concat(runs[columns] for _, _, runs in runners).dropna()
    assert_rows_close(
        models.run_model_predictions(spark, data_dir), runs.itertuples(index=False)
    )
    assert_rows_close(
        models.run_model_large_errors(spark, data_dir),
        runs[runs.error > 0.1 * runs.tss].itertuples(index=False),
    )


def test_recovery_model_outperforms_mean_baseline_on_holdout(spark, data_dir):
    daily_scores = run_reference_query(data_dir, "integrated_daily").dropna(
        subset="recovery_score"
    )[["user_id", "date", "recovery_score"]]
    is_holdout = daily_scores.date >= make_date("06-01")
    result = models.recovery_driver_model(spark, data_dir).toPandas()
    assert_same_rows(
        result[daily_scores.columns].itertuples(index=False),
        daily_scores[is_holdout].itertuples(index=False),
    )
    assert result.predicted.between(0, 100).all()
    baseline_mae = abs(
        result.recovery_score - daily_scores.recovery_score[~is_holdout].mean()
    ).mean()
    assert abs(result.recovery_score - result.predicted).mean() < 0.8 * baseline_mae
