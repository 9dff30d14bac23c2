"""Spark session configuration and shared scratch storage for intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# The JVM does not JIT-compile methods larger than this, so they run interpreted for every row.
_MAX_COMPILED_METHOD_BYTES = 8000

# Small row groups let Spark split a highly compressed file across multiple tasks.
_COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(4 << 20)}

# These settings only affect performance and resource usage, not results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session_builder(name: str = "vitals") -> SparkSession.Builder:
    """Create a session builder with the recommended settings. The caller or spark-submit sets the master."""
    return SparkSession.builder.appName(name).config(map=RECOMMENDED_SETTINGS)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder on storage that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitals-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. If blocks overlap, the first one entered restores the original value."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        elif previous_value != value:
            spark.conf.set(key, previous_value)


@contextmanager
def _cap_byte_settings(
    spark: SparkSession, limits: Mapping[str, int]
) -> Iterator[None]:
    """Temporarily cap byte-size configs at the given limits."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as stack:
        for key, max_bytes in limits.items():
            if parse_bytes(spark.conf.get(key)) > max_bytes:
                stack.enter_context(setting(spark, key, str(max_bytes)))
        yield


@contextmanager
def even_scans(spark: SparkSession, task_bytes: int = 16 << 20) -> Iterator[None]:
    """Temporarily cap scan partitions at `task_bytes`, including those made of many small files. Lower limits are kept.

    Highly compressed files expand to many times their size on disk, which would cause tasks that sort to spill.
    """
    limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": 32 << 10,
    }
    with _cap_byte_settings(spark, limits):
        yield


def estimate_task_count(rows: DataFrame, task_bytes: int) -> int:
    """Estimate one task per `task_bytes` of input files, with at least one per core. Reads file metadata only."""
    spark = rows.sparkSession
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    uri_cls = spark._jvm.java.net.URI
    hadoop_conf = spark._jsc.hadoopConfiguration()
    paths = (path_cls(uri_cls(file)) for file in rows.inputFiles())
    total_bytes = sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )
    return max(
        math.ceil(total_bytes / task_bytes), spark.sparkContext.defaultParallelism
    )


@contextmanager
def lean_tasks(
    spark: SparkSession, sized_by: DataFrame | None = None, task_bytes: int = 16 << 20
) -> Iterator[None]:
    """Apply `even_scans`, and use the same size limit for shuffle partitions coalesced by AQE.

    Also falls back from whole-stage codegen when a generated method is too large to JIT-compile, as with wide rows.

    Args:
        sized_by: DataFrame whose input file size is used to raise the shuffle partition count if it is too low.
    """
    limits = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.codegen.hugeMethodLimit": _MAX_COMPILED_METHOD_BYTES,
    }
    min_partitions = (
        0 if sized_by is None else estimate_task_count(sized_by, task_bytes)
    )
    with (
        even_scans(spark, task_bytes),
        _cap_byte_settings(spark, limits),
        ExitStack() as stack,
    ):
        if min_partitions > int(
            spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
            or spark.conf.get("spark.sql.shuffle.partitions")
        ):
            stack.enter_context(
                setting(spark, _INITIAL_PARTITIONS_CONF, str(min_partitions))
            )
        yield


def _write_and_reload(rows: DataFrame, path: str, dense: bool = False) -> DataFrame:
    rows.write.options(**(_COMPACT_WRITE_OPTIONS if dense else {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, label: str, keep_in: "Scratch | None" = None
) -> DataFrame:
    """Write a DataFrame to the shared directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    The files are never deleted unless `keep_in` provides a `Scratch` that cleans them up.
    """
    return (
        keep_in.keep(rows)
        if keep_in
        else _write_and_reload(rows, make_scratch_path(rows.sparkSession, label))
    )


class Scratch:
    """Temporary directory for intermediate tables, deleted when its `with` block exits."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = make_scratch_path(spark, label)

    def keep(self, rows: DataFrame, dense: bool = False) -> DataFrame:
        """Materialize a DataFrame until the block exits. Upstream shuffle files are cleaned up immediately.

        Set `dense` for stronger compression, which is worthwhile for repetitive raw data.
        """
        with setting(self._spark, _SHUFFLE_CLEANUP_CONF, "true"):
            return _write_and_reload(rows, f"{self._folder}/{uuid.uuid4().hex}", dense)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
