"""Training stress models and driver analysis for sleep, recovery and body fat.

The stress models read the external workout log from `data_dir`, and workouts from `store` if one is provided.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitals.functions.sql import literal
from vitals.jobs import models, pooled_studies
from vitals.jobs.pooled_studies import MEAL_MODEL_SPEC, RUN_MODEL_SPEC, ModelSpec
from vitals.operators.columns import derive_columns
from vitals.operators.rows import union_by_name
from vitals.period import DEFAULT_PERIOD, Period
from vitals.plans import drivers, run_models, stress_models
from vitals.queries.glucose import meal_response
from vitals.queries.inputs import read_table
from vitals.session import materialize, run_concurrently
from vitals.sources.feeds import parquet_feeds
from vitals.sources.store import Store
from vitals.sources.tables import ACTIVITIES, INTEGRATED_DAILY


def _read_activities_and_log(
    spark: SparkSession, data_dir: str, period: Period, store: Store | None
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, period, ACTIVITIES, store), parquet_feeds(
        spark, data_dir
    )("workout_log")


def _load_runs_and_fit_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    runs_df = materialize(single_run_days(spark, data_dir), "runs")
    return runs_df, run_models.fit_holdout_models(runs_df)


def stress_model_features(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store: Store | None = None,
) -> DataFrame:
    """Build the stress models' training set: daily workout totals labelled with the external log's score."""
    return stress_models.model_features(
        *_read_activities_and_log(spark, data_dir, period, store)
    )


def stress_model_by_category(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store: Store | None = None,
) -> DataFrame:
    """Fit a stress score model per athlete and activity category, and return its fit metrics and equation text."""
    features_df = stress_model_features(spark, data_dir, period, store)
    return stress_models.describe_models(stress_models.fit_by_athlete(features_df))


def stress_model_attributions(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store: Store | None = None,
) -> DataFrame:
    """Compute feature attributions for each labelled day's predicted score, using the athlete's own model."""
    features_df = materialize(
        stress_model_features(spark, data_dir, period, store), "labelled-days"
    )
    return stress_models.attributions(
        features_df, stress_models.fit_by_athlete(features_df)
    )


def stress_feature_importance(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store: Store | None = None,
) -> DataFrame:
    """Rank the features of each athlete's model by mean absolute attribution."""
    return stress_models.feature_importance(
        stress_model_attributions(spark, data_dir, period, store)
    )


def stress_model_pooled(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store: Store | None = None,
) -> DataFrame:
    """Refit the three built-in formulas on data pooled across all athletes."""
    return stress_models.pooled_terms(
        stress_models.fit_pooled(stress_model_features(spark, data_dir, period, store))
    )


def stress_model_robust(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store: Store | None = None,
) -> DataFrame:
    """Fit the pooled models with Huber loss to limit the influence of double-logged and mistyped scores."""
    return models.fit_robust_models(
        stress_model_features(spark, data_dir, period, store)
    )


def stress_model_scoring(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store: Store | None = None,
) -> DataFrame:
    """Save the pooled models, then use them to predict the external score for every workout day, labelled or not."""
    inputs = _read_activities_and_log(spark, data_dir, period, store)
    registry = Store.new(spark)
    models.store_pooled_models(registry, stress_models.model_features(*inputs))
    return models.score_with_stored_models(
        registry, stress_models.model_features(*inputs, keep_unlabelled=True)
    )


def stress_formula_validation(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store: Store | None = None,
) -> DataFrame:
    """Compute error metrics for the built-in formulas against the external log, per athlete and category."""
    return stress_models.formula_validation(
        *_read_activities_and_log(spark, data_dir, period, store)
    )


def single_run_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs on days with exactly one logged workout, with a chronological train/test split."""
    feeds = parquet_feeds(spark, data_dir)
    return run_models.single_run_days(feeds("workouts"), feeds("workout_log"))


def run_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each runner's stress score model on earlier runs and evaluate it on later, held-out runs."""
    return run_models.compute_holdout_metrics(
        *_load_runs_and_fit_models(spark, data_dir)
    )


def run_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each runner's model coefficients with standard errors, significance and rank."""
    return run_models.build_coefficient_table(
        *_load_runs_and_fit_models(spark, data_dir)
    )


def run_model_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature attributions for each run's predicted score."""
    return run_models.attributions(*_load_runs_and_fit_models(spark, data_dir))


def run_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of each runner's model by mean absolute attribution."""
    return run_models.feature_importance(run_model_attributions(spark, data_dir))


def run_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's actual score and the score predicted by the runner's model."""
    return run_models.predict_run_scores(*_load_runs_and_fit_models(spark, data_dir))


def run_model_large_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs where the runner's model has a prediction error above 10%."""
    return run_models.filter_large_errors(run_model_predictions(spark, data_dir))


def _load_study_datasets(
    spark: SparkSession, data_dir: str, period: Period
) -> dict[ModelSpec, DataFrame]:
    """Materialize the complete run and meal records with a `row_id`. All meals go in the training split."""
    runs_df = derive_columns(
        single_run_days(spark, data_dir).filter("split IS NOT NULL"),
        row_id="activity_id",
    )
    meals_df = derive_columns(
        meal_response(spark, data_dir, period), row_id="meal_seq", split="'train'"
    )
    datasets = run_concurrently(
        spark,
        partial(materialize, runs_df, "runs"),
        partial(materialize, meals_df, "meals"),
    )
    return dict(zip((RUN_MODEL_SPEC, MEAL_MODEL_SPEC), datasets, strict=True))


def pooled_study_models(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store: Store | None = None,
) -> DataFrame:
    """Fit and save the pooled run and meal models, and return their terms and the reloaded models' error metrics."""
    train_fn = partial(pooled_studies.train_and_describe, store or Store.new(spark))
    datasets = _load_study_datasets(spark, data_dir, period).items()
    return union_by_name(
        run_concurrently(spark, *(partial(train_fn, spec, df) for spec, df in datasets))
    )


def pooled_study_predictions(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store: Store | None = None,
) -> DataFrame:
    """Score every run and meal with its saved pooled model, training the model only if it does not exist."""
    store, scored_dfs = store or Store.new(spark), []
    for spec, df in _load_study_datasets(spark, data_dir, period).items():
        if pooled_studies.has_model(store, spec) or pooled_studies.train_model(
            store, spec, df
        ):
            predictions_df = pooled_studies.add_predictions(
                pooled_studies.load_model(store, spec), df
            )
        else:
            predictions_df = derive_columns(df, predicted="double(NULL)")
        result_df = derive_columns(
            predictions_df, model=literal(spec.name), actual=spec.label
        )
        scored_dfs.append(
            result_df.select(
                "model", "user_id", "row_id", "split", "actual", "predicted"
            )
        )
    return union_by_name(scored_dfs)


def habit_effects(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each user's next-day sleep, recovery and body fat after days with and without each habit."""
    return drivers.compute_habit_effects(
        read_table(spark, data_dir, period, INTEGRATED_DAILY)
    )


def driver_correlations(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute same-day and next-day correlations between key indicators and measured behaviour, per user."""
    return drivers.driver_correlations(
        read_table(spark, data_dir, period, INTEGRATED_DAILY)
    )


def bedtime_sleep_effects(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the change in each user's sleep score, time in bed and efficiency per hour of later bedtime."""
    return drivers.compute_bedtime_effects(
        read_table(spark, data_dir, period, INTEGRATED_DAILY)
    )


def recovery_driver_model(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    holdout_start: date = date(2024, 6, 1),
) -> DataFrame:
    """Train a recovery model across all users, log its weights and errors, and predict the holdout days."""
    return models.train_recovery_model(
        read_table(spark, data_dir, period, INTEGRATED_DAILY), holdout_start
    )
