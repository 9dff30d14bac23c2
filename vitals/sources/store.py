"""Parquet tables with atomic commits, on any file system that Spark supports.

Plain Parquet cannot overwrite a directory that a job is reading, and a job that fails mid-overwrite loses data.
Each write therefore goes to a new directory and is then committed by a JSON record listing the table's directories.
Readers see either the old or the new snapshot, and partitions unaffected by a write are not copied.

This module never deletes data; `Store.unused_folders` lists what is safe to clean up. Each table allows one writer.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from vitals.operators.columns import (
    Columns,
    conform_schema,
    derive_columns,
    project,
    require_columns,
)
from vitals.operators.daily import filter_dates
from vitals.operators.observing import ObservedMetrics
from vitals.session import make_scratch_path
from vitals.sources.csv_files import READ_OPTIONS, WRITE_OPTIONS
from vitals.sources.schemas import to_ddl, create_empty_df

_PARTITION_COLUMN = "part"

# The only partition directory written for an unpartitioned table.
SINGLE_PARTITION = f"{_PARTITION_COLUMN}=0"

# The partition where a month-partitioned table can keep provisional rows that the next run will replace.
OPEN_PARTITION = -1


def month_partition_expr(column: str = "date") -> str:
    """Return a SQL expression for the yyyyMM partition value, e.g. 202406 for June 2024."""
    return f"year({column}) * 100 + month({column})"


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Attributes:
        columns: The schema exposed to readers.
        key: The primary key, which is also the sort order within each file.
        partition: An integer SQL expression. Overwrites replace whole partitions; None means unpartitioned.
        bookkeeping: Internal columns that are stored but only used by the jobs that maintain the table.
        clustered: Shuffle before writing to colocate rows by the first key column. Most tables can skip this
            because an upstream shuffle has already sized their tasks.
        gathered: Shuffle by the partition column alone before writing, to avoid many small files per partition.
        compression: Overrides the session's compression codec, for large tables that need better compression.
    """

    name: str
    columns: Columns
    key: tuple[str, ...] = ("user_id", "date")
    partition: str | None = month_partition_expr()
    bookkeeping: Columns = field(default_factory=dict)
    clustered: bool = False
    gathered: bool = False
    file_format: str = "parquet"
    compression: str | None = field(default=None, kw_only=True)

    @property
    def stored_columns(self) -> Columns:
        return {**self.columns, **self.bookkeeping}

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values in `rows`. The date range bounds their count, so collecting is safe."""
        return {
            row[0] for row in project(rows, self.partition or "0").distinct().collect()
        }

    def load(self, store: "Store", folders: list[str]) -> DataFrame:
        """Read the given table directories. `folders` must not be empty."""
        options = READ_OPTIONS if self.file_format == "csv" else {}
        return store.spark.read.load(
            folders, self.file_format, to_ddl(self.stored_columns), **options
        )

    def save(
        self, rows: DataFrame, path: str, is_open: str, metric_exprs: Mapping[str, str]
    ) -> dict:
        """Write rows to a new directory and return their metrics. Unlike repartition, rebalance splits skewed keys."""
        if self.partition is None:
            partition_cols = []
            path = f"{path}/{SINGLE_PARTITION}"
        else:
            partition_cols = [_PARTITION_COLUMN]
            rows = derive_columns(
                rows,
                **{
                    _PARTITION_COLUMN: f"IF({is_open}, {OPEN_PARTITION}, {self.partition})"
                },
            )
        rows = conform_schema(
            rows, {**self.stored_columns, **dict.fromkeys(partition_cols, "BIGINT")}
        )
        if self.clustered or self.gathered:
            rows = rows.hint(
                "rebalance", *partition_cols, *(self.key[:1] if self.clustered else ())
            )
        observed = ObservedMetrics(rows, metric_exprs)
        sort_cols = [*partition_cols, *self.key]
        sorted_df = (
            observed.rows.sortWithinPartitions(*sort_cols)
            if sort_cols
            else observed.rows
        )
        options = WRITE_OPTIONS if self.file_format == "csv" else {}
        compression_options = (
            {"compression": self.compression} if self.compression else {}
        )
        sorted_df.write.save(
            path,
            self.file_format,
            partitionBy=partition_cols,
            **options,
            **compression_options,
        )
        return observed.metrics()


class CommitLog:
    """A directory of sequentially numbered JSON records, each written atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._folder = folder
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
        self._last_seen = 0

    @property
    def address(self) -> str:
        """The directory's fully qualified URI. Spark's catalog would resolve a relative path against its warehouse."""
        return self._files.makeQualified(self._path(self._folder)).toString()

    def _record(self, number: int) -> object:
        return self._path(f"{self._folder}/{number:09d}.json")

    def _matches(self, pattern: str) -> Sequence:
        """Return the Hadoop `FileStatus` objects matching a glob pattern, sorted by path."""
        return self._files.globStatus(self._path(f"{self._folder}/{pattern}")) or []

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern relative to the log directory."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def subfolders(self) -> list[str]:
        """Return the names of all non-hidden subdirectories."""
        names = (
            status.getPath().getName()
            for status in self._matches("*")
            if status.isDirectory()
        )
        return [name for name in names if not name.startswith(("_", "."))]

    def get(self, number: int) -> dict:
        with closing(self._files.open(self._record(number))) as stream:
            return json.loads(self._hadoop.io.IOUtils.readFullyToByteArray(stream))

    def latest(self) -> dict | None:
        """Return the latest record, with its `number`. Lists the directory once, then only probes for newer records."""
        if not (number := self._last_seen):
            if not (statuses := self._matches("[0-9]*.json")):
                return None
            number = int(statuses[-1].getPath().getName().removesuffix(".json"))
        while self._files.exists(self._record(number + 1)):
            number += 1
        self._last_seen = number
        return self.get(number)

    def add(self, number: int, **record: object) -> None:
        """Commit a record under `number`, failing if that number is already in use."""
        temp_path = self._path(f"{self._folder}/draft-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path)) as stream:
            stream.write(json.dumps({"number": number, **record}, indent=1).encode())
        target_path = self._record(number)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise RuntimeError(
                f"Another job has written {target_path.toString()}; a table can have only one writer."
            )


class Store:
    """A collection of tables under one root directory. A table that has never been written reads as empty.

    A write can include a `tag` identifying its run or micro-batch. The write is skipped if the table's latest commit
    has the same tag, which gives exactly-once semantics across job restarts.

    Args:
        buckets: The number of buckets for keyed tables in a new store. Defaults to the session's number of
            shuffle partitions. Scale it with the number of users, since lookups read whole buckets.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._ledgers: dict[str, CommitLog] = {}
        self._wanted_buckets = buckets
        self._layout_lock = Lock()

    @classmethod
    def new(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, make_scratch_path(spark, "store"))

    @property
    def buckets(self) -> int:
        """The bucket count, which is persisted on first use and cannot change afterwards."""
        with self._layout_lock:
            if not (layout := self.ledger("_layout").latest()):
                layout = {
                    "buckets": self._wanted_buckets
                    or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
                }
                self.ledger("_layout").add(1, **layout)
        if self._wanted_buckets not in (None, layout["buckets"]):
            raise ValueError(
                f"{self.root} has {layout['buckets']} buckets, which cannot change."
            )
        return layout["buckets"]

    def ledger(self, name: str) -> CommitLog:
        if name not in self._ledgers:
            self._ledgers[name] = CommitLog(self.spark, f"{self.root}/{name}")
        return self._ledgers[name]

    def version(self, name: str) -> dict:
        """Return a table's latest commit, including its version `number`, `tag` and `folders`."""
        return self.ledger(name).latest() or {"number": 0, "tag": None, "folders": []}

    def has(self, table: Table, tag: str) -> bool:
        """Return whether the table's latest commit has this tag."""
        return self.version(table.name)["tag"] == tag

    def partitions(self, table: Table, least_folders: int = 1) -> set[int]:
        """Return the partitions with data in at least `least_folders` directories."""
        folder_counts = Counter(map(partition_of, self.version(table.name)["folders"]))
        return {
            partition
            for partition, count in folder_counts.items()
            if count >= least_folders
        }

    def folders(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return the data directories of the table's current version, optionally filtered by partition."""
        return [
            f"{self.root}/{table.name}/{folder}"
            for folder in self.version(table.name)["folders"]
            if partitions is None or partition_of(folder) in partitions
        ]

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and failed writes. Safe to delete once no job is using the store."""
        unused = []
        for name in sorted(
            {
                path.split("/")[-2]
                for path in CommitLog(self.spark, self.root).glob("*/[0-9]*.json")
            }
        ):
            current = set(self.version(name)["folders"])
            unused += [
                path
                for path in self.ledger(name).glob(f"*/{_PARTITION_COLUMN}=*")
                if _to_relative_path(path) not in current
            ]
        return unused

    def read_stored(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table or selected partitions, including bookkeeping columns."""
        return self.read_folders(table, self.folders(table, partitions))

    def read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        return (
            table.load(self, folders)
            if folders
            else create_empty_df(self.spark, table.stored_columns)
        )

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or selected partitions. Later writes do not affect the result."""
        return self.read_stored(table, partitions).drop(*table.bookkeeping)

    def read_days(
        self, table: Table, start_date: date = date.min, end_date: date = date.max
    ) -> DataFrame:
        """Read an inclusive date range from a month-partitioned table, pruning all other months."""
        months = range(
            start_date.year * 100 + start_date.month,
            end_date.year * 100 + end_date.month + 1,
        )
        selected_partitions = {
            partition
            for partition in self.partitions(table)
            if partition == OPEN_PARTITION or partition in months
        }
        return filter_dates(self.read(table, selected_partitions), start_date, end_date)

    def write(
        self,
        table: Table,
        rows: DataFrame,
        *,
        replacing: Collection[int] | None = None,
        tag: str | None = None,
        is_open: str = "false",
        observe: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically add rows and drop the partitions in `replacing`. By default, overwrite the whole table.

        Rows matching the `is_open` predicate go to `OPEN_PARTITION` instead of their usual partition. The SQL
        aggregates in `observe` are computed during the write and are available from `metrics` afterwards.
        """
        version = self.version(table.name)
        write_id = uuid.uuid4().hex
        if tag is not None and version["tag"] == tag:
            return
        require_columns(rows, table.stored_columns, f"table {table.name}")
        retained_folders = [
            path
            for path in version["folders"]
            if replacing is not None and partition_of(path) not in replacing
        ]
        metrics = table.save(
            rows, f"{self.root}/{table.name}/{write_id}", is_open, observe or {}
        )
        new_folders = [
            _to_relative_path(folder)
            for folder in self.ledger(table.name).glob(
                f"{write_id}/{_PARTITION_COLUMN}=*"
            )
        ]
        self.ledger(table.name).add(
            version["number"] + 1,
            tag=tag,
            folders=retained_folders + new_folders,
            metrics=metrics,
        )

    def metrics(self, table: Table) -> dict:
        """Return the metrics observed during the table's latest write."""
        return self.version(table.name).get("metrics", {})


def _to_relative_path(path: str) -> str:
    return "/".join(path.split("/")[-2:])


def partition_of(folder: str) -> int:
    """Parse the partition value from a directory path."""
    return int(folder.rpartition("=")[2])
