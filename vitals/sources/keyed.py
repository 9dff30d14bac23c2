"""Keyed tables for small, incremental upserts, stored as bucketed, sorted Spark tables.

An upsert appends its rows to the same buckets as earlier versions of their keys, without reading existing data. As a
result, deduplication, joins and compaction never shuffle the stored rows, and a lookup opens only the buckets of its
keys. Files are sorted by date first, so a batch large enough to touch every bucket still reads only its own dates. For
a table without dates, such a batch reads the recent writes and a few older Parquet pages.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.functions.sql import literal
from vitals.operators import USER_KEYS, USER_DATE_KEYS
from vitals.operators.columns import (
    conform_schema,
    derive_columns,
    project,
    require_columns,
)
from vitals.operators.observing import ObservedMetrics
from vitals.operators.rows import top_rows, union_by_name
from vitals.sources.schemas import to_ddl
from vitals.sources.store import SINGLE_PARTITION, Store, Table

# Minimum number of writes that accumulate before they are compacted into one.
COMPACTION_THRESHOLD = 8

# Lookups of up to this many locators filter on (locator, bucket) pairs, so Parquet reads one small page per locator.
_MAX_PAGE_PRUNING_LOCATORS = 200
# Larger lookups use an IN list only while it can still prune buckets, up to this many locators per bucket.
_LISTED_LOCATORS_PER_BUCKET = 4

# Within a bucket, Bloom filters let a lookup skip row groups that contain none of its locators.
_FILE_OPTIONS = {
    "parquet.page.row.count.limit": 256,
    "parquet.bloom.filter.enabled#locator": True,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number#locator": 11,
}


@dataclass(frozen=True)
class KeyedTable(Table):
    """A table with one current row per key. It is read like any other table, but written only through `upsert`.

    Attributes:
        located_by: Expressions over the key that form the lookup key (`place`). Rows with the same lookup key share a
            bucket and are looked up together, so each lookup key should cover a bounded number of keys.
        newest: The ordering column; the version of a key with the highest value is current. If unset, or on a tie,
            the last write wins.
        present: A SQL predicate. A latest version that fails it is a tombstone and deletes its key.
    """

    partition: None = None
    located_by: tuple[str, ...] = USER_KEYS
    newest: str | None = None
    present: str = "true"

    @property
    def place(self) -> str:
        return f"struct({', '.join(f'{expr} AS _{position}' for position, expr in enumerate(self.located_by))})"

    @property
    def file_order(self) -> tuple[str, ...]:
        leading_columns = (
            ("date", "locator") if self.key[:2] == USER_DATE_KEYS else ("locator",)
        )
        return tuple(dict.fromkeys([*leading_columns, *self.key]))

    def versions(
        self,
        store: Store,
        folders: list[str],
        bucket_by_locator: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Read all row versions in `folders`, with `locator` (lookup key hash), `bucket` and `written` (write number).

        If given, `bucket_by_locator` restricts the scan to those locators.
        Spark reads bucketing metadata only from its catalog, so the folders are temporarily registered as a table.
        """
        write_ids = ",".join(folder.split("/")[-2] for folder in folders)
        location = (
            f"{store.ledger(self.name).address}/{{{write_ids}}}/{SINGLE_PARTITION}"
        )
        with _temporary_table_name(store.spark) as name:
            store.spark.sql(
                f"""CREATE TABLE {name} ({to_ddl(self.stored_columns)}, locator BIGINT, bucket INT, written BIGINT)
                USING parquet CLUSTERED BY (locator)
                SORTED BY ({", ".join(self.file_order)}) INTO {store.buckets} BUCKETS
                LOCATION {literal(location)}"""
            )
            df = store.spark.table(name)
        if bucket_by_locator is None:
            return df
        if len(bucket_by_locator) > _MAX_PAGE_PRUNING_LOCATORS:
            return df.filter(_locator_in_expr(bucket_by_locator))
        return df.filter(
            " OR ".join(
                f"(locator = {locator}L AND bucket = {bucket})"
                for locator, bucket in bucket_by_locator.items()
            )
        )

    def winners(self, versions_df: DataFrame) -> DataFrame:
        order_by = ", ".join(
            f"{column} DESC" for column in (self.newest, "written") if column
        )
        return top_rows(
            versions_df, ["locator", *self.key], order_by, 1, "_version"
        ).drop("_version")

    def load(self, store: Store, folders: list[str]) -> DataFrame:
        return project(
            self.winners(self.versions(store, folders)).filter(self.present),
            *self.stored_columns,
        )

    def save(self, *_: object) -> dict:
        raise TypeError(f"Table {self.name} is written by upsert alone.")


def _locator_in_expr(locators: Iterable[int]) -> str:
    return f"locator IN ({', '.join(f'{locator}L' for locator in locators)})"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop it on exit. Its files and resolved plans are unaffected."""
    name = f"vitals_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _add_folder(
    store: Store,
    table: KeyedTable,
    bucketed: DataFrame,
    kept: dict[str, int],
    tag: str | None,
) -> None:
    """Write `bucketed` to a new folder and commit a table version consisting of it and the `kept` folders.

    `kept` maps each retained folder to its row count. Nothing is committed if the new folder is empty.
    """
    folder = f"{uuid.uuid4().hex}/{SINGLE_PARTITION}"
    observed = ObservedMetrics(bucketed, {"rows": "count(*)"})
    writer = observed.rows.write.bucketBy(store.buckets, "locator").sortBy(
        *table.file_order
    )
    with _temporary_table_name(bucketed.sparkSession) as name:
        writer.saveAsTable(
            name,
            "parquet",
            path=f"{store.ledger(table.name).address}/{folder}",
            **_FILE_OPTIONS,
        )
    if store.ledger(table.name).glob(f"{folder}/*.parquet"):
        row_counts = {**kept, folder: observed.metrics()["rows"]}
        next_version = store.version(table.name)["number"] + 1
        store.ledger(table.name).add(
            next_version, tag=tag, folders=list(row_counts), sizes=row_counts
        )


def _bucket_expr(store: Store, locator: str) -> str:
    return f"pmod(hash({locator}), {store.buckets})"


def _sizes(store: Store, table: KeyedTable) -> dict[str, int]:
    return store.version(table.name).get("sizes", {})


def _compact_writes(store: Store, table: KeyedTable, tag: str | None) -> None:
    """Compact the latest writes into one, starting at the oldest that is no larger than all later writes combined.

    A large write is therefore rewritten only after as many rows have followed it, so each row is rewritten a
    logarithmic number of times. Tombstones are dropped once there is no older or late-arriving version left to mask.
    """
    row_counts = list(_sizes(store, table).items())
    for start_index, (_, row_count) in enumerate(
        row_counts[: max(len(row_counts) - COMPACTION_THRESHOLD + 1, 0)]
    ):
        if row_count <= sum(
            later_count for _, later_count in row_counts[start_index + 1 :]
        ):
            latest_df = table.winners(
                table.versions(store, store.folders(table)[start_index:])
            )
            compacted_df = (
                latest_df
                if start_index or table.newest
                else latest_df.filter(table.present)
            )
            _add_folder(store, table, compacted_df, dict(row_counts[:start_index]), tag)
            return


def upsert(
    store: Store, table: KeyedTable, changes_df: DataFrame, tag: str | None = None
) -> None:
    """Merge rows into a table by key. Upserts are idempotent, and also order-independent if `newest` is set.

    A `tag` is needed only for changes that were computed from the table itself.
    """
    if tag is not None and store.has(table, tag):
        return
    require_columns(changes_df, table.stored_columns, f"table {table.name}")
    next_version = store.version(table.name)["number"] + 1
    hashed_df = derive_columns(
        conform_schema(changes_df, table.stored_columns),
        locator=f"xxhash64({table.place})",
    )
    deduplicated_df = table.winners(
        derive_columns(
            hashed_df, bucket=_bucket_expr(store, "locator"), written=f"{next_version}L"
        )
    )
    _add_folder(
        store,
        table,
        deduplicated_df.repartition(store.buckets, "locator"),
        _sizes(store, table),
        tag,
    )
    _compact_writes(store, table, tag)


def _build_bulk_lookup_scans(
    store: Store, table: KeyedTable, lookup_keys_df: DataFrame, max_locators: int
) -> list[DataFrame]:
    """Build scans for a lookup of more than `max_locators` keys. All versions of a requested key are in the same scan.

    Most lookup keys in a batch are new or recently written, while most stored rows are old. If the table cannot be
    pruned by date, a locator-only pass finds the batch's oldest versions. Those are read with a locator filter, and
    only later writes are scanned in full.
    """
    folders = store.folders(table)
    versions_df = table.versions(store, folders)
    if table.file_order[0] == "date" or len(folders) == 1:
        return [versions_df]
    matched_df = project(versions_df, "written", "locator").join(
        lookup_keys_df, F.expr("locator = wanted_locator"), "left_semi"
    )
    oldest_rows = (
        derive_columns(matched_df.distinct(), bucket=_bucket_expr(store, "locator"))
        .orderBy("written")
        .take(max_locators + 1)
    )
    cutoff_version = (
        oldest_rows[max_locators].written
        if len(oldest_rows) > max_locators
        else store.version(table.name)["number"] + 1
    )
    recent_df = versions_df.filter(f"written >= {cutoff_version}")
    if bucket_by_locator := {
        row.locator: row.bucket for row in oldest_rows if row.written < cutoff_version
    }:
        return [
            recent_df.filter(f"NOT {_locator_in_expr(bucket_by_locator)}"),
            table.versions(store, folders, bucket_by_locator),
        ]
    return [recent_df]


def lookup(
    store: Store, table: KeyedTable, probes_df: DataFrame, their_dates: bool = False
) -> DataFrame:
    """Return the current rows matching the lookup keys in `probes_df`.

    `probes_df` must have the columns used by `located_by`, in their stored types. With `their_dates`, only rows whose
    `date` appears in `probes_df` are read. The distinct dates are safe to collect, as the calendar bounds their number.
    """
    if not (folders := store.folders(table)):
        return store.read_stored(table)
    lookup_keys_df = project(
        probes_df, wanted_place=table.place, wanted_locator=f"xxhash64({table.place})"
    ).distinct()
    max_locators = max(
        _LISTED_LOCATORS_PER_BUCKET * store.buckets, _MAX_PAGE_PRUNING_LOCATORS
    )
    locator_rows = project(
        lookup_keys_df, "wanted_locator", bucket=_bucket_expr(store, "wanted_locator")
    ).take(max_locators + 1)
    if not locator_rows:
        return store.read_folders(table, [])
    if len(locator_rows) <= max_locators:
        scans = [table.versions(store, folders, dict(locator_rows))]
    else:
        scans = _build_bulk_lookup_scans(store, table, lookup_keys_df, max_locators)
    current_dfs = [table.winners(scan).filter(table.present) for scan in scans]
    if their_dates:
        date_rows = probes_df.select("date").distinct().collect()
        current_dfs = [
            df.filter(f"date IN ({', '.join(literal(row.date) for row in date_rows)})")
            for df in current_dfs
        ]
    # Use >= and <= because a second equality would become a join key, making Spark shuffle the bucketed rows.
    join_condition = f"locator = wanted_locator AND {table.place} >= wanted_place AND {table.place} <= wanted_place"
    # A union loses the bucketing, so apply it after the joins.
    matched_df = union_by_name(
        [
            df.join(lookup_keys_df, F.expr(join_condition), "left_semi")
            for df in current_dfs
        ]
    )
    return project(matched_df, *table.stored_columns)
