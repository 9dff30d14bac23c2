"""Train and store the models shared across all users, and report fit diagnostics."""

import logging
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame

from vitals.operators.columns import summarise
from vitals.operators.robust import fit_huber
from vitals.plans import recovery_model, stress_models
from vitals.session import materialize, run_concurrently
from vitals.sources.schemas import columns_of_type
from vitals.sources.store import Store, Table

logger = logging.getLogger(__name__)

# Residuals larger than this many points are penalized linearly rather than quadratically in the robust fit.
HUBER_DELTA = 10.0

POOLED_MODELS = Table(
    "pooled_stress_models",
    {
        "category": "STRING",
        "n": "BIGINT",
        "slopes": "ARRAY<DOUBLE>",
        **columns_of_type("DOUBLE", "intercept r2 rmse"),
    },
    key=("category",),
    partition=None,
)

_ROBUST_TERMS_SCHEMA = pa.schema(
    {
        "category": "string",
        "term": "string",
        "coefficient": "double",
        "n": "int64",
        "loss": "double",
    }
)


def store_pooled_models(store: Store, days_df: DataFrame) -> None:
    """Fit the pooled stress models on the labelled training days, and overwrite the stored models."""
    store.write(POOLED_MODELS, stress_models.fit_pooled(days_df))


def score_with_stored_models(store: Store, days_df: DataFrame) -> DataFrame:
    """Predict the external stress score for training days using the stored models, without refitting."""
    return stress_models.score_days(days_df, store.read(POOLED_MODELS))


def fit_robust_models(labelled_days_df: DataFrame) -> DataFrame:
    """Refit the three pooled models with Huber loss, initialized from least squares, and log whether each converged."""
    days_df = materialize(labelled_days_df, "labelled-days")
    initial_coefficients = {
        model.category: [model.intercept, *model.slopes]
        for model in stress_models.fit_pooled(days_df).collect()
    }
    fits = fit_huber(
        days_df,
        "category",
        initial_coefficients,
        stress_models.INPUTS,
        "label_tss",
        delta=HUBER_DELTA,
    )
    records = []
    for category, fit in fits.items():
        if fit.converged:
            logger.info("The robust %s fit converged.", category)
        else:
            logger.warning("The robust %s fit did not converge.", category)
        coefficients = dict(zip(stress_models.TERMS, fit.coefficients, strict=True))
        records += [
            {
                "category": category,
                "term": term,
                "coefficient": coefficients[term],
                "n": fit.n,
                "loss": fit.loss,
            }
            for term in ("intercept", *stress_models.CATEGORY_FEATURES[category])
        ]
    return days_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(records, _ROBUST_TERMS_SCHEMA)
    )


def train_recovery_model(integrated_df: DataFrame, holdout_start: date) -> DataFrame:
    """Fit the recovery model on days before `holdout_start`, predict the holdout set, and log the weights and MAE."""
    features_df = materialize(
        recovery_model.build_recovery_features(integrated_df), "recovery-days"
    )
    model_df = materialize(
        recovery_model.fit(features_df, holdout_start), "recovery-model"
    )
    predictions_df = recovery_model.predict(model_df, features_df, holdout_start)
    mae_exprs = {
        column: f"avg(abs(recovery_score - {column}))"
        for column in ("predicted", "baseline")
    }
    weights, mae_rows = run_concurrently(
        integrated_df.sparkSession,
        recovery_model.weights(model_df, features_df, holdout_start).collect,
        summarise(predictions_df, [], **mae_exprs).collect,
    )
    for weight in sorted(weights):
        logger.info("Recovery model: %s has weight %s and importance %s.", *weight)
    logger.info(
        "Recovery model: the held-out mean absolute error is %s, and %s for the training mean.",
        *mae_rows[0],
    )
    return predictions_df.drop("baseline")
