"""Helpers for running streaming queries that write to the store."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vitals.functions.times import day_of
from vitals.session import setting
from vitals.sources.store import Store

# The maximum number of days between a row's event date and its arrival.
ALLOWED_LATENESS_DAYS = 7

DAYS_LATE_EXPR = f"datediff({day_of('landed_at')}, date)"

# Keep state off-heap in RocksDB, and checkpoint only the keys that each batch changed.
_STATE_STORE_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to `process_batch`, checkpointing under the store root.

    Args:
        every: A processing-time trigger interval such as `"5 minutes"`, or None to process available data and stop.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store.root}/_checkpoints/{name}"
    )
    # A query copies the session config when it starts, so the caller's settings can be restored afterwards.
    with ExitStack() as stack:
        for key, value in _STATE_STORE_SETTINGS.items():
            stack.enter_context(
                setting(
                    stream_df.sparkSession,
                    f"spark.sql.streaming.stateStore.{key}",
                    value,
                )
            )
        return writer.foreachBatch(process_batch).trigger(**trigger).start()


@dataclass(frozen=True)
class ChainedQuery:
    """Two streaming queries managed as one. The downstream query (`last`) reads the upstream (`feeder`) output."""

    feeder: StreamingQuery
    last: StreamingQuery

    def awaitTermination(self, each_second: Callable[[], None] = lambda: None) -> None:
        """Wait for the downstream query to terminate. If either query fails, stop the other and raise the error."""
        try:
            while not self.last.awaitTermination(1):
                if error := self.feeder.exception():
                    raise error
                each_second()
        finally:
            self.stop()

    def processAllAvailable(self) -> None:
        self.feeder.processAllAvailable()
        self.last.processAllAvailable()

    def stop(self) -> None:
        self.feeder.stop()
        self.last.stop()


def format_batch_tag(batch_id: int) -> str:
    return f"batch {batch_id}"
