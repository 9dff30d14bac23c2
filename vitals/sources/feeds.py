"""Batch and streaming readers for the raw Parquet feeds."""

import logging
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vitals.functions.sql import literal
from vitals.sources.schemas import FEED_COLUMNS, to_ddl, create_empty_df

logger = logging.getLogger(__name__)

# Returns the DataFrame of a raw feed, given its name.
type Feeds = Callable[[str], DataFrame]


def parquet_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Return a batch reader for feeds stored as `<folder>/<feed>.parquet`, each a file or a folder of files."""
    return lambda name: spark.read.schema(to_ddl(FEED_COLUMNS[name])).parquet(
        f"{folder}/{name}.parquet"
    )


def streamed_feeds(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> Feeds:
    """Return a streaming reader for the `parquet_feeds` layout. New files are processed oldest first."""

    def read_stream(name: str) -> DataFrame:
        # By default, Spark ignores a file whose timestamp is more than a week older than the newest file's.
        reader = spark.readStream.schema(to_ddl(FEED_COLUMNS[name])).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream accepts a single file only through a glob.
        return reader.parquet(f"{folder}/{{{name}.parquet}}")

    return read_stream


def snapshot_feeds_as_of(feeds: Feeds, as_of_date: date) -> Feeds:
    """Return the feeds as of the end of `as_of_date`. Profiles have no history and are returned unfiltered."""
    cutoff_filter = (
        f"landed_at < CAST({literal(as_of_date + timedelta(days=1))} AS TIMESTAMP_NTZ)"
    )
    return lambda name: (
        feeds(name) if name == "profiles" else feeds(name).filter(cutoff_filter)
    )


def read_alternative_feeds(feeds: Feeds, *names: str) -> list[DataFrame]:
    """Read alternative feeds for the same data. A missing feed is returned empty, but at least one must exist."""
    existing_feeds = {}
    for name in names:
        try:
            existing_feeds[name] = feeds(name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            logger.warning("Feed %s does not exist; going on without it.", name)
    if not existing_feeds:
        raise FileNotFoundError(f"None of these feeds exists: {', '.join(names)}")
    spark = next(iter(existing_feeds.values())).sparkSession
    return [
        (
            existing_feeds[name]
            if name in existing_feeds
            else create_empty_df(spark, FEED_COLUMNS[name])
        )
        for name in names
    ]
