"""Pooled linear model that predicts next-morning recovery from habits, stress, training and sleep."""

from datetime import date

from pyspark.sql import DataFrame

from vitals.functions.numbers import coalesce_zero
from vitals.functions.sql import literal, lookup, over, struct
from vitals.operators import USER_KEYS, USER_DATE_KEYS
from vitals.operators.columns import derive_columns, to_long_format, project, summarise
from vitals.operators.daily import previous_day_value
from vitals.operators.regression import fit_linear, explode_features, prediction

# Out-of-range values are treated as missing. A stress level of 0 or less means the watch was off.
_VALID_RANGES = {
    "recovery_score": (0, 100),
    "sleep_duration": (0, 24),
    "average_stress_level": (1, 100),
    "tss": (0, 2000),
}
_EVENING_HABITS = (
    "alcohol",
    "stretch",
    "sick_or_ill",
    "bed_full",
    "screen_bed",
    "read_bed",
)

FEATURES = (
    "usual_recovery",
    "is_first_recovery",
    "extra_recovery_yesterday",
    "extra_sleep",
    "extra_stress_yesterday",
    "extra_tss_yesterday",
    *_EVENING_HABITS,
)


def build_recovery_features(integrated_df: DataFrame) -> DataFrame:
    """Build features for each day with a recovery score, using only that night's sleep and prior days.

    Metrics are centred on the user's historical mean, and habits are encoded as 1 (yes) or -1 (no). This makes
    0 neutral, so missing values are imputed with 0.
    """
    validated_exprs = {
        f"sound_{name}": f"IF({name} BETWEEN {low} AND {high}, {name}, NULL)"
        for name, (low, high) in _VALID_RANGES.items()
    }
    prior_days_window = over(
        USER_KEYS, "date", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )

    def historical_mean(name: str) -> str:
        return f"avg(sound_{name}) {prior_days_window}"

    def previous_day_deviation(name: str) -> str:
        return coalesce_zero(
            f"{previous_day_value(f'sound_{name}')} - {historical_mean(name)}"
        )

    return project(
        derive_columns(integrated_df, **validated_exprs),
        *USER_DATE_KEYS,
        "recovery_score",
        usual_recovery=coalesce_zero(historical_mean("recovery_score")),
        is_first_recovery=f"double({historical_mean('recovery_score')} IS NULL)",
        extra_recovery_yesterday=previous_day_deviation("recovery_score"),
        extra_sleep=coalesce_zero(
            f"sound_sleep_duration - {historical_mean('sleep_duration')}"
        ),
        extra_stress_yesterday=previous_day_deviation("average_stress_level"),
        extra_tss_yesterday=previous_day_deviation("tss"),
        **{
            habit: coalesce_zero(
                lookup(previous_day_value(habit), {"Yes": 1.0, "No": -1.0})
            )
            for habit in _EVENING_HABITS
        },
    ).filter("recovery_score IS NOT NULL")


def _filter_training_set(features_df: DataFrame, holdout_start: date) -> DataFrame:
    return features_df.filter(
        f"date < {literal(holdout_start)} AND recovery_score BETWEEN 0 AND 100"
    )


def fit(features_df: DataFrame, holdout_start: date) -> DataFrame:
    """Fit one linear model across all users on the days before `holdout_start`. Returns no rows if there are none."""
    return fit_linear(
        _filter_training_set(features_df, holdout_start), [], FEATURES, "recovery_score"
    )


def weights(model: DataFrame, features_df: DataFrame, holdout_start: date) -> DataFrame:
    """Return each feature's `weight` and `importance` (absolute change in recovery score per standard deviation)."""
    long_df = to_long_format(
        _filter_training_set(features_df, holdout_start), [], FEATURES
    )
    stddev_df = summarise(
        long_df.withColumnRenamed("metric", "feature"),
        ["feature"],
        spread="stddev_pop(value)",
    )
    weights_df = explode_features(model, FEATURES, weight="slopes").join(
        stddev_df, "feature"
    )
    return project(weights_df, "feature", "weight", importance="abs(weight) * spread")


def predict(model: DataFrame, features_df: DataFrame, holdout_start: date) -> DataFrame:
    """Return `predicted` recovery and the training-mean `baseline` for days on or after `holdout_start`.

    If `model` is empty, both default to 50, the midpoint of the scale.
    """
    training_mean = prediction([f"means[{index}]" for index in range(len(FEATURES))])
    model_params = project(
        model, fitted=struct("intercept", "slopes", training_mean=training_mean)
    ).scalar()
    holdout_df = features_df.filter(f"date >= {literal(holdout_start)}").withColumn(
        "fitted", model_params
    )
    return project(
        project(holdout_df, "*", "fitted.*"),
        *USER_DATE_KEYS,
        "recovery_score",
        predicted=f"least(greatest(coalesce({prediction(FEATURES)}, 50), 0), 100)",
        baseline="coalesce(training_mean, 50)",
    )
