"""DataFrame utilities shared by the text operators."""

import ctypes
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

from vitals.llm.arrays import text_slices
from vitals.session import setting

WHITESPACE = " \t\n\v\f\r"
SLICE_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_MAX_ID = 2**63 - 1


def text_of(column: str) -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by replacement characters."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def word_count(column: str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(column, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a sortable key that identifies a document even when ids are null or duplicated.

    Keys sort by id ascending, nulls last. A text hash distinguishes different texts with the same id, and rows with
    the same id and text are treated as one document.
    """
    sort_id = coalesce(col(id_column).cast("long"), lit(_MAX_ID))
    return struct(sort_id.alias("id"), xxhash64(text_column).alias("variant"))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_derived_columns(
    df: DataFrame, value: Column, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add or replace columns derived from an intermediate value, which is dropped from the result."""
    temp_column = temp_column_name()
    return (
        df.withColumn(temp_column, value)
        .withColumns(derive(col(temp_column)))
        .drop(temp_column)
    )


def small_batch_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batches sent to Python workers to a few megabytes for the duration of the `with` block."""
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches that the session sends to Python workers to a few megabytes.

    Several copies of each batch are held off-heap, which takes hundreds of megabytes at Spark's default batch size.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS; Python workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        malloc_trim(0)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to texts in size-bounded slices."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in text_slices(texts, slice_bytes):
                yield func(texts[rows])
            release_memory()

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()


def sum_batch_counts(
    df: DataFrame, count_fn: Callable[[pa.Array], np.ndarray], num_counters: int
) -> np.ndarray:
    """Apply `count_fn` to each batch of a single-column DataFrame and sum the fixed-length count arrays it returns."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.int64)
        for batch in batches:
            counts += count_fn(batch.column(0))
        release_memory()
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_indices, "n": counts[nonzero_indices]})

    aggregated = (
        df.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(num_counters, np.int64)
    totals[aggregated["cell"].to_numpy()] = aggregated["n"].to_numpy()
    return totals
