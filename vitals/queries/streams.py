"""Queries that run a streaming job over all available input and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitals.period import DEFAULT_PERIOD, Period
from vitals.sources.feeds import Feeds, streamed_feeds
from vitals.sources.store import Store, Table
from vitals.streaming import glucose, load, meals, sleep, watch
from vitals.streaming.sink import ChainedQuery

type StreamingJob = Callable[[Feeds, Store, Period], StreamingQuery | ChainedQuery]


def _run_streaming_job(
    spark: SparkSession, data_dir: str, period: Period, job: StreamingJob, table: Table
) -> DataFrame:
    store = Store.new(spark)
    job(streamed_feeds(spark, data_dir), store, period).awaitTermination()
    return store.read(table)


def stream_watch_upsert(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Upsert daily watch statistics, with late corrections overwriting earlier rows."""
    return _run_streaming_job(
        spark, data_dir, period, watch.keep_watch_days, watch.LIVE_WATCH_DAYS
    )


def stream_training_load(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each athlete's fitness, fatigue and form, accepting workouts and corrections up to a week late."""
    return _run_streaming_job(
        spark, data_dir, period, load.keep_training_load, load.LIVE_TRAINING_LOAD
    )


def stream_sleep_recovery(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build the daily sleep table from sleep and recovery records that arrive separately and may be corrected."""
    return _run_streaming_job(
        spark, data_dir, period, sleep.keep_sleep_recovery, sleep.LIVE_SLEEP_RECOVERY
    )


def stream_glucose_ingest(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Ingest and deduplicate sensor readings from overlapping exports, quarantining invalid lines."""
    return _run_streaming_job(
        spark, data_dir, period, glucose.keep_readings, glucose.LIVE_READINGS
    )


def stream_daily_glucose(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate full-day glucose statistics, accepting readings up to a week late."""
    return _run_streaming_job(
        spark, data_dir, period, glucose.keep_daily_glucose, glucose.LIVE_GLUCOSE_DAYS
    )


def stream_glucose_spikes(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Detect glucose spike episodes in the red zone. Late readings can extend or merge episodes."""
    return _run_streaming_job(
        spark, data_dir, period, glucose.keep_spikes, glucose.LIVE_GLUCOSE_SPIKES
    )


def stream_meal_peaks(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each meal's two-hour glucose peak, regardless of whether the meal or its readings arrive first."""
    return _run_streaming_job(
        spark, data_dir, period, meals.keep_meal_peaks, meals.LIVE_MEAL_PEAKS
    )
