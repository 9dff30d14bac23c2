"""Per-user linear models that predict the externally logged stress score from six run features."""

from fractions import Fraction

from pyspark.sql import DataFrame

from vitals.functions.numbers import finite
from vitals.functions.sql import array, literal
from vitals.functions.times import day_of, parse_local_time
from vitals.operators import USER_KEYS, USER_DATE_KEYS
from vitals.operators.columns import derive_columns, project, summarise
from vitals.operators.regression import (
    fit_linear,
    linear_shap,
    explode_features,
    prediction,
    rank_by_importance,
    with_significance,
)
from vitals.operators.rows import dedup_latest, ordered_split, rank_rows, salted_join
from vitals.plans.stress_models import LARGE_ERROR
from vitals.plans.training import RUN_TYPES

FEATURES = (
    "distance",
    "elevation_gain",
    "average_speed",
    "max_speed",
    "calories",
    "average_hr",
)
TRAIN_FRACTION = Fraction(4, 5)

_RUN_KEY = ("user_id", "activity_id")
_IS_LARGE_ERROR = f"abs_error > {literal(LARGE_ERROR)} * tss"
_TRAIN_RSS_EXPR = "sum(abs_error * abs_error) FILTER (WHERE split = 'train')"


def single_run_days(workouts: DataFrame, workout_log_df: DataFrame) -> DataFrame:
    """Label runs with the logged `tss`, keeping only days with exactly one log entry so the label is unambiguous.

    `split` assigns each user's complete runs chronologically to `train` and then `test`. It is null for runs
    with a missing feature or label.
    """
    versions_df = project(
        workouts,
        *_RUN_KEY,
        "seq",
        started=f"IF(activity_type.type_key IN {RUN_TYPES}, {parse_local_time('start_time_local')}, NULL)",
        **{feature: finite(feature) for feature in FEATURES},
    )
    runs_df = derive_columns(
        dedup_latest(versions_df, _RUN_KEY), date=day_of("started")
    )
    labels_df = summarise(
        derive_columns(workout_log_df, date="workout_day"),
        USER_DATE_KEYS,
        entries="count(*)",
        tss=f"max({finite('tss')})",
    )
    split_df = ordered_split(
        runs_df.join(labels_df.filter("entries = 1"), list(USER_DATE_KEYS)),
        USER_KEYS,
        block="unix_date(date) * 24 + hour(started)",
        order="started, seq",
        eligible=" AND ".join(f"{column} IS NOT NULL" for column in [*FEATURES, "tss"]),
        train_share=TRAIN_FRACTION,
    )
    return project(split_df, *_RUN_KEY, "date", *FEATURES, "tss", "split")


def fit_holdout_models(runs_df: DataFrame) -> DataFrame:
    """Fit a no-intercept model per user, keeping full-rank fits with at least one residual degree of freedom."""
    models_df = fit_linear(
        runs_df.filter("split = 'train'"), USER_KEYS, FEATURES, "tss", intercept=False
    )
    return models_df.filter(f"n > {len(FEATURES)} AND rank = {len(FEATURES)}")


def _predict(runs_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Add predictions and errors to all runs of users with a model. The error is null for incomplete runs."""
    predictions_df = derive_columns(
        salted_join(runs_df, models_df, USER_KEYS, "activity_id"),
        predicted_tss=prediction(FEATURES),
    )
    return derive_columns(predictions_df, abs_error="abs(tss - predicted_tss)")


def compute_holdout_metrics(runs_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Compute each model's training R-squared, test MSE and percentage of large errors."""
    return summarise(
        _predict(runs_df, models_df),
        USER_KEYS,
        runs="count(*)",
        n_train="count_if(split = 'train')",
        n_test="count_if(split = 'test')",
        train_r2=f"1 - try_divide({_TRAIN_RSS_EXPR}, sum(tss * tss) FILTER (WHERE split = 'train'))",
        test_mse="avg(abs_error * abs_error) FILTER (WHERE split = 'test')",
        large_errors=f"count_if({_IS_LARGE_ERROR})",
        large_error_pct=f"100 * count_if({_IS_LARGE_ERROR}) / count(*)",
    )


def predict_run_scores(runs_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Return the predicted score and absolute error for every complete run of users with a model."""
    predictions_df = _predict(runs_df.filter("split IS NOT NULL"), models_df)
    return project(
        predictions_df, *_RUN_KEY, "date", "split", "tss", "predicted_tss", "abs_error"
    )


def filter_large_errors(predictions_df: DataFrame) -> DataFrame:
    """Filter the output of `predict_run_scores` to rows whose absolute error exceeds 10% of the actual score."""
    return predictions_df.filter(_IS_LARGE_ERROR)


def build_coefficient_table(runs_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Return each coefficient with its classical standard error, t-value, p-value and rank.

    The residual sum of squares is computed from individual runs, because deriving it from the moments would
    cause catastrophic cancellation for a close fit.
    """
    residual_dof = f"(n - {len(FEATURES)})"
    rss_df = summarise(_predict(runs_df, models_df), USER_KEYS, squares=_TRAIN_RSS_EXPR)
    terms_df = explode_features(
        models_df.join(rss_df, list(USER_KEYS)),
        FEATURES,
        coefficient="slopes",
        inflation="inverse_diagonal",
    )
    significance_df = with_significance(
        derive_columns(
            terms_df, std_error=f"sqrt(squares / {residual_dof} * inflation / n)"
        ),
        residual_dof,
    )
    estimates_df = project(
        significance_df,
        *USER_KEYS,
        "feature",
        "coefficient",
        "std_error",
        "t_value",
        "p_value",
    )
    return rank_rows(
        estimates_df, USER_KEYS, "coefficient DESC, feature", "coefficient_rank"
    )


def attributions(runs_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Decompose each complete run's prediction into the user's mean prediction and one SHAP value per feature."""
    complete_runs_df = runs_df.filter("split IS NOT NULL")
    feature_means_df = summarise(
        complete_runs_df,
        USER_KEYS,
        means=array(f"avg({feature})" for feature in FEATURES),
    )
    shap_df = derive_columns(
        salted_join(
            complete_runs_df,
            models_df.drop("means").join(feature_means_df, list(USER_KEYS)),
            USER_KEYS,
            "activity_id",
        ),
        inputs=array(FEATURES),
        shares=array(linear_shap(FEATURES)),
        base_value=prediction([f"means[{index}]" for index in range(len(FEATURES))]),
    )
    terms_df = explode_features(
        shap_df, FEATURES, feature_value="inputs", attribution="shares"
    )
    return project(
        terms_df, *_RUN_KEY, "feature", "feature_value", "attribution", "base_value"
    )


def feature_importance(attributions_df: DataFrame) -> DataFrame:
    """Rank each user's features by mean absolute SHAP value, given the output of `attributions`."""
    importance_df = summarise(
        attributions_df, [*USER_KEYS, "feature"], importance="avg(abs(attribution))"
    )
    return rank_by_importance(importance_df, USER_KEYS)
