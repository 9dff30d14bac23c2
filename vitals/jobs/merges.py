"""Incremental writes to stored tables. Each operation is atomic and rewrites only the affected partitions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from vitals.functions.sql import array, literal, over
from vitals.operators import USER_KEYS, USER_DATE_KEYS, incremental
from vitals.operators.columns import derive_columns, project, summarise
from vitals.operators.rows import rank_rows, salted_join
from vitals.session import cached
from vitals.sources.store import OPEN_PARTITION, Store, Table, partition_of

# A partition is compacted into a single folder once it has this many folders.
COMPACTION_THRESHOLD = 32


def append(
    store: Store,
    table: Table,
    df: DataFrame,
    tag: str,
    compact_at: int = COMPACTION_THRESHOLD,
) -> None:
    """Append rows and compact fragmented partitions. Idempotent per tag."""
    fragmented_partitions = store.partitions(table, least_folders=compact_at)
    combined_df = store.read_stored(table, fragmented_partitions).unionByName(
        project(df, *table.stored_columns)
    )
    store.write(table, combined_df, replacing=fragmented_partitions, tag=tag)


def apply_changes(store: Store, table: Table, changes_df: DataFrame) -> None:
    """Idempotently apply the inserts, updates and deletes from `incremental.compute_change_set`."""
    with cached(changes_df):
        if affected_partitions := table.partitions_of(changes_df):
            merged_df = incremental.apply_change_set(
                store.read_stored(table, affected_partitions), changes_df, table.key
            )
            store.write(table, merged_df, replacing=affected_partitions)


def last_dates(store: Store, table: Table) -> DataFrame:
    """Return each user's latest `date` per table `folder`, ranked by `recency` (1 is the most recent).

    The result is stored in a small index table, tagged with the table version it reflects. Only folders written since
    that version are scanned, regardless of which job wrote them.
    """
    columns = {
        "user_id": "BIGINT",
        "folder": "STRING",
        "date": "DATE",
        "recency": "INT",
    }
    index_table = Table(f"{table.name}_last_dates", columns, partition=None)
    current_version = store.version(table.name)
    indexed_version = int(store.version(index_table.name)["tag"] or 0)
    if indexed_version != current_version["number"]:
        indexed_folders = (
            set(store.ledger(table.name).get(indexed_version)["folders"])
            if indexed_version
            else set()
        )
        removed_folders = array(
            map(literal, indexed_folders.difference(current_version["folders"]) or [""])
        )
        dates_df = (
            store.read(index_table)
            .filter(f"NOT array_contains({removed_folders}, folder)")
            .drop("recency")
        )
        if new_paths := [
            f"{store.root}/{table.name}/{folder}"
            for folder in current_version["folders"]
            if folder not in indexed_folders
        ]:
            folder = (
                "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 2)"
            )
            new_df = project(
                store.read_folders(table, new_paths), *USER_DATE_KEYS, folder=folder
            )
            dates_df = dates_df.union(
                summarise(new_df, [*USER_KEYS, "folder"], date="max(date)")
            )
        store.write(
            index_table,
            rank_rows(dates_df, USER_KEYS, "date DESC", "recency"),
            tag=str(current_version["number"]),
        )
    return store.read(index_table)


def find_affected_partitions(
    store: Store, table: Table, cutoffs_df: DataFrame
) -> set[int]:
    """Return the partitions that contain rows on or after their user's cutoff."""
    if not store.partitions(table):
        return set()
    folders_df = (
        incremental.get_superseded_rows(last_dates(store, table), cutoffs_df)
        .select("folder")
        .distinct()
    )
    return {partition_of(row.folder) for row in folders_df.collect()}


def replace_from(
    store: Store,
    table: Table,
    cutoffs_df: DataFrame,
    new_df: DataFrame,
    tag: str | None = None,
    *,
    open_days: int | None = None,
    within: Collection[int] | None = None,
) -> None:
    """Replace each user's stored rows on or after their cutoff with the new rows. Users with no cutoff get a full load.

    Args:
        open_days: Keep each user's latest day, plus this many preceding days, in `OPEN_PARTITION`. A row moves to its
            monthly partition once, when it leaves that window, and a month is rewritten only if a cutoff reaches back
            into it.
        within: The partitions the cutoffs can affect, if already known.
    """
    affected_partitions = (
        find_affected_partitions(store, table, cutoffs_df) if within is None else within
    )
    merged_df = incremental.lookback_refresh(
        store.read_stored(table, affected_partitions),
        project(new_df, *table.stored_columns),
        cutoffs_df,
    )
    options = {"replacing": affected_partitions, "tag": tag}
    is_open = f"datediff(mark, date) <= {open_days}"
    if open_days is None:
        store.write(table, merged_df, **options)
    elif table.key == USER_DATE_KEYS:
        store.write(
            table,
            derive_columns(merged_df, mark=f"max(date) {over(USER_KEYS)}"),
            is_open=is_open,
            **options,
        )
    else:
        # Rows per user and day are unbounded here, so avoid skew by using a salted join instead of a per-user window.
        with cached(merged_df):
            with_mark_df = salted_join(
                merged_df,
                incremental.high_water_mark(merged_df),
                USER_KEYS,
                ", ".join(table.key),
            )
            store.write(table, with_mark_df, is_open=is_open, **options)


def truncate_from(store: Store, table: Table, start_date: date) -> None:
    """Delete all rows on or after `start_date`. Earlier months are not rewritten, and later ones are simply dropped."""
    if month_partitions := table.partitions_of(store.read_days(table, start_date)):
        affected_partitions = month_partitions | {OPEN_PARTITION}
        store.write(
            table,
            store.read_stored(table, affected_partitions).filter(
                f"date < {literal(start_date)}"
            ),
            replacing=affected_partitions,
        )
