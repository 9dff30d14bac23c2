"""Train the run and meal models on data pooled across all users, and save them in the store as Spark ML pipelines."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from vitals.functions.sql import array, literal, struct
from vitals.operators.columns import conform_schema, derive_columns, project, summarise
from vitals.operators.regression import fit_linear, with_significance
from vitals.plans import meals, run_models
from vitals.sources.schemas import create_empty_df, columns_of_type
from vitals.sources.store import SINGLE_PARTITION, Store

logger = logging.getLogger(__name__)

TERM_COLUMNS = {
    **columns_of_type("STRING", "model term"),
    **columns_of_type("DOUBLE", "coefficient std_error t_value p_value"),
    **columns_of_type("BIGINT", "n_train n_test"),
    **columns_of_type("DOUBLE", "train_r2 test_mse"),
}


@dataclass(frozen=True)
class ModelSpec:
    """A least-squares model specification. Input rows need the features, the label and a `split` of `train` or `test`."""

    name: str
    features: tuple[str, ...]
    label: str
    intercept: bool

    @property
    def terms(self) -> dict[str, str]:
        """Mapping from each term's name to its SQL expression."""
        return {feature: feature for feature in self.features} | (
            {"intercept": "1"} if self.intercept else {}
        )

    @property
    def registry(self) -> str:
        return f"pooled_{self.name}_model"

    def pipeline(self) -> Pipeline:
        assembler = VectorAssembler(
            inputCols=list(self.features), outputCol="features", handleInvalid="keep"
        )
        regression = LinearRegression(
            labelCol=self.label, fitIntercept=self.intercept, solver="normal"
        )
        return Pipeline(stages=[assembler, regression])


RUN_MODEL_SPEC = ModelSpec("run", run_models.FEATURES, "tss", intercept=False)
MEAL_MODEL_SPEC = ModelSpec("meal", meals.NUTRIENTS, "max_glucose_2h", intercept=True)


def _append_negated_rows(rows: DataFrame) -> DataFrame:
    """Append a negated copy of every row, which leaves a regression through the origin unchanged.

    Spark ML scales features by their standard deviation and cannot fit a constant one, though that is a valid term here.
    """
    signed_df = project(rows, "*", sign="explode(array(1, -1))")
    return project(signed_df, **{name: f"sign * {name}" for name in rows.columns})


def train_model(store: Store, study: ModelSpec, rows: DataFrame) -> bool:
    """Fit a model on the `train` split and save it as the latest version. Return whether a model was saved.

    The design matrix must have full column rank and more rows than terms. Otherwise the store is left unchanged.
    """
    train_df = project(rows.filter("split = 'train'"), *study.features, study.label)
    fit_stats = fit_linear(
        train_df, [], list(study.terms.values()), study.label, intercept=False
    ).first()
    if not fit_stats or not fit_stats.rank == len(study.terms) < fit_stats.n:
        logger.warning("The rows do not determine a pooled %s model.", study.name)
        return False
    folder = f"{uuid.uuid4().hex}/{SINGLE_PARTITION}"
    model = study.pipeline().fit(
        train_df if study.intercept else _append_negated_rows(train_df)
    )
    model.save(f"{store.root}/{study.registry}/{folder}")
    variance_factors = [inverse / fit_stats.n for inverse in fit_stats.inverse_diagonal]
    next_version = store.version(study.registry)["number"] + 1
    store.ledger(study.registry).add(
        next_version, tag=None, folders=[folder], variance_factors=variance_factors
    )
    return True


def has_model(store: Store, study: ModelSpec) -> bool:
    return bool(store.version(study.registry)["folders"])


def load_model(store: Store, study: ModelSpec) -> PipelineModel:
    """Load the study's latest saved model, which may come from an earlier Spark session."""
    if not has_model(store, study):
        raise FileNotFoundError(f"{store.root} has no pooled {study.name} model.")
    return PipelineModel.load(
        f"{store.root}/{study.registry}/{store.version(study.registry)['folders'][0]}"
    )


def add_predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add a `predicted` column, which is null for rows with a missing feature."""
    return project(
        model.transform(rows), *rows.columns, predicted="nanvl(prediction, NULL)"
    )


def coefficient_table(store: Store, study: ModelSpec, rows: DataFrame) -> DataFrame:
    """Return the saved model's coefficients with their t-tests, and its train and test metrics.

    `rows` must be the dataset passed to `train_model`. `train_r2` is uncentred for a model without an intercept.
    """
    model = load_model(store, study)
    label = study.label
    train_filter, test_filter = (
        f"FILTER (WHERE split = '{split}')" for split in ("train", "test")
    )
    error_stats = summarise(
        derive_columns(
            add_predictions(model, rows), square=f"pow({label} - predicted, 2)"
        ),
        [],
        n_train=f"count(*) {train_filter}",
        n_test=f"count(*) {test_filter}",
        squares=f"sum(square) {train_filter}",
        spread=f"{f'var_pop({label})' if study.intercept else f'avg({label} * {label})'} {train_filter}",
        test_mse=f"avg(square) {test_filter}",
    )
    estimates = [*model.stages[-1].coefficients.toArray(), model.stages[-1].intercept][
        : len(study.terms)
    ]
    variance_factors = store.version(study.registry)["variance_factors"]
    residual_dof = f"(n_train - {len(study.terms)})"
    terms = array(
        struct(
            term=literal(term), coefficient=literal(estimate), factor=literal(factor)
        )
        for term, estimate, factor in zip(
            study.terms, estimates, variance_factors, strict=True
        )
    )
    coefficients_df = derive_columns(
        project(error_stats, "*", f"inline({terms})"),
        model=literal(study.name),
        std_error=f"sqrt(squares / {residual_dof} * factor)",
        train_r2="1 - try_divide(squares, n_train * spread)",
    )
    return conform_schema(
        with_significance(coefficients_df, residual_dof), TERM_COLUMNS
    )


def train_and_describe(store: Store, study: ModelSpec, rows: DataFrame) -> DataFrame:
    """Train a model and return its `coefficient_table`, or an empty DataFrame if no model could be fitted."""
    return (
        coefficient_table(store, study, rows)
        if train_model(store, study, rows)
        else create_empty_df(store.spark, TERM_COLUMNS)
    )
