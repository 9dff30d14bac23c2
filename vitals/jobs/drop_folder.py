"""Incrementally load glucose readings from a drop folder of manually uploaded exports.

The files have no ingestion timestamp, so their modification time is used instead. Each run lists the folder without
opening any files, then loads those with an unseen combination of path, modification time and size: new files, replaced
files, and late-arriving files of any age. Deleting a file does not delete its readings.
"""

import logging

from pyspark.sql import DataFrame

from vitals.functions.sql import literal
from vitals.functions.times import day_of
from vitals.operators import USER_KEYS
from vitals.operators.columns import derive_columns, project, summarise
from vitals.operators.rows import salted_join, union_by_name
from vitals.period import Period
from vitals.plans.glucose import glucose_readings
from vitals.session import Scratch, even_scans
from vitals.sources.csv_files import join_file_metadata, scan_by_header
from vitals.sources.landing import LANDED_NAMES, export_columns, list_files
from vitals.sources.schemas import columns_of_type
from vitals.sources.store import Store, Table

logger = logging.getLogger(__name__)

_FILE_SHARDS = 4
_FILE_VERSION_COLUMNS = {
    "file": "STRING",
    "modified_at": "TIMESTAMP_NTZ",
    "size": "BIGINT",
}

# Partitioned by the week of the file's modification time, since recent files are the most likely to be replaced.
DROPPED_READINGS = Table(
    "dropped_readings",
    {"user_id": "BIGINT", "ts": "TIMESTAMP_NTZ", "glucose": "DOUBLE"},
    key=("user_id", "ts"),
    partition=f"floor(unix_date({day_of('modified_at')}) / 7) * {_FILE_SHARDS} + pmod(hash(file), {_FILE_SHARDS})",
    bookkeeping={"file": "STRING", "modified_at": "TIMESTAMP_NTZ"},
    gathered=True,
)

# File manifest with one row per file and user. While a file is loading, all its versions are listed with `loaded` false.
DROPPED_FILES = Table(
    "dropped_files",
    {
        **_FILE_VERSION_COLUMNS,
        **columns_of_type("BIGINT", "user_id readings"),
        "glucose_sum": "DOUBLE",
        "last_ts": "TIMESTAMP_NTZ",
        **columns_of_type("INT", "first_run last_run"),
        "loaded": "BOOLEAN",
    },
    key=("file", "user_id"),
    partition=None,
)
UNREADABLE_FILES = Table(
    "unreadable_dropped_files",
    {**_FILE_VERSION_COLUMNS, "problem": "STRING"},
    key=("file",),
    partition=None,
)
STALE_DROPPED_EXPORTS = Table(
    "stale_dropped_exports",
    {"user_id": "BIGINT", "mark": "DATE"},
    key=USER_KEYS,
    partition=None,
)

_RUN_LOG = "_drop_folder_runs"


def _replace_readings(
    store: Store,
    files_df: DataFrame,
    lines_df: DataFrame,
    period: Period,
    run_number: int,
) -> None:
    """Mark the files as pending in the manifest, replace their readings, then mark them as loaded.

    The pending entries act as a write-ahead log that identifies every partition that may hold rows from these files.
    If a run fails at any point, the next run picks the files up again and removes any leftover rows.
    """
    file_names_df = files_df.select("file")
    manifest_df = store.read(DROPPED_FILES)
    unchanged_df = manifest_df.join(file_names_df, "file", "left_anti")
    replaced_df = manifest_df.join(file_names_df, "file", "left_semi")
    versions_df = union_by_name(
        [replaced_df, derive_columns(files_df, first_run=str(run_number))]
    )
    affected_partitions = DROPPED_READINGS.partitions_of(
        versions_df.filter("loaded IS NOT NULL")
    )
    store.write(
        DROPPED_FILES,
        unchanged_df.unionByName(derive_columns(versions_df, loaded="false")),
    )

    readings_df = project(
        glucose_readings(lines_df, period), *DROPPED_READINGS.stored_columns
    )
    stored_df = store.read_stored(DROPPED_READINGS, affected_partitions)
    retained_df = salted_join(
        stored_df, replaced_df.select("file"), ["file"], "ts, glucose", "left_anti"
    )
    store.write(
        DROPPED_READINGS,
        retained_df.unionByName(readings_df),
        replacing=affected_partitions,
    )

    totals_df = summarise(
        union_by_name(
            [
                readings_df,
                project(lines_df, "file", *USER_KEYS).filter("user_id IS NOT NULL"),
            ]
        ),
        ["file", *USER_KEYS],
        readings="count(glucose)",
        glucose_sum="sum(glucose)",
        last_ts="max(ts)",
    )
    first_runs_df = summarise(versions_df, ["file"], first_run="min(first_run)")
    loaded_df = (
        files_df.join(first_runs_df, "file")
        .join(totals_df, "file", "left")
        .fillna({"readings": 0})
    )
    store.write(
        DROPPED_FILES,
        unchanged_df.unionByName(
            derive_columns(loaded_df, last_run=str(run_number), loaded="true")
        ),
    )


def _parse_files(
    store: Store,
    folder: str,
    files_df: DataFrame,
    file_names: list[str],
    output_scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Return the readable files and their lines with `modified_at`. Record the rest in `UNREADABLE_FILES`."""
    columns = export_columns("glucose_export", USER_KEYS)
    headers = LANDED_NAMES["glucose_export"]
    with Scratch(store.spark, "dropped-lines") as scratch:
        lines_df, errors_df = scan_by_header(
            store.spark, folder, columns, headers, scratch, only=file_names
        )
        if first_error := errors_df.first():
            logger.warning(
                "%s %s; such files are listed in %s.",
                *first_error,
                UNREADABLE_FILES.name,
            )
            store.write(
                UNREADABLE_FILES,
                store.read(UNREADABLE_FILES).unionByName(
                    files_df.join(errors_df, "file")
                ),
            )
        enriched_df = join_file_metadata(
            lines_df, files_df.drop("size"), len(file_names), "device_time"
        )
        return output_scratch.keep(
            files_df.join(errors_df, "file", "left_anti")
        ), output_scratch.keep(enriched_df)


def _marks(files_df: DataFrame) -> DataFrame:
    return summarise(
        files_df.filter("user_id IS NOT NULL"),
        USER_KEYS,
        mark=day_of("max(modified_at)"),
    )


def refresh_from_drop_folder(
    folder: str, store: Store, period: Period, files_per_load: int = 20_000
) -> DataFrame:
    """Load new and changed exports under a folder into `DROPPED_READINGS`, and report on every file loaded so far.

    Reloading a file replaces its previously stored readings. Files that are truncated or missing a column are skipped
    and listed in `UNREADABLE_FILES`. Users whose latest file is not from today are listed in `STALE_DROPPED_EXPORTS`.

    Args:
        files_per_load: Target number of file names collected to the driver at a time. Larger loads are parsed in
            batches and written together.

    Returns:
        One row per `file` and user, with `modified_at` in UTC; the `status` in this run (`new`, `replaced` or
        `unchanged`); the count of stored `readings`, their `glucose_sum` and `last_ts`; the date of the user's latest
        file as `mark`; and whether that date is today as `is_current`.
    """
    run_number = (store.ledger(_RUN_LOG).latest() or {"number": 0})["number"] + 1
    with even_scans(store.spark), Scratch(store.spark, "dropped-files") as scratch:
        processed_df = union_by_name(
            [store.read(DROPPED_FILES).filter("loaded"), store.read(UNREADABLE_FILES)]
        )
        pending_df = scratch.keep(
            list_files(store.spark, folder).join(
                processed_df, list(_FILE_VERSION_COLUMNS), "left_anti"
            )
        )
        num_batches, parsed_batches = (
            -(-(file_count := pending_df.count()) // files_per_load),
            [],
        )
        for batch_index in range(num_batches):
            batch_df = pending_df.filter(
                f"pmod(xxhash64(file), {num_batches}) = {batch_index}"
            )
            if file_names := [row.file for row in batch_df.select("file").collect()]:
                parsed_batches.append(
                    _parse_files(store, folder, batch_df, file_names, scratch)
                )
        if parsed_batches:
            readable_df, lines_df = map(
                union_by_name, zip(*parsed_batches, strict=True)
            )
            _replace_readings(store, readable_df, lines_df, period, run_number)

    files_df = store.read(DROPPED_FILES).filter("loaded")
    is_current = f"mark = {literal(period.today)}"
    store.write(
        STALE_DROPPED_EXPORTS,
        _marks(files_df).filter(f"NOT ({is_current})"),
        observe={"people": "count(*)"},
    )
    stale_user_count = store.metrics(STALE_DROPPED_EXPORTS)["people"]
    logger.info(
        "Found %d new or changed exports; the newest export of %d people is not from today.",
        file_count,
        stale_user_count,
    )
    store.ledger(_RUN_LOG).add(
        run_number,
        today=str(period.today),
        files=file_count,
        stale_people=stale_user_count,
    )
    return project(
        salted_join(files_df, _marks(files_df), USER_KEYS, "file", "left"),
        "file",
        *USER_KEYS,
        "modified_at",
        f"CASE {run_number} WHEN first_run THEN 'new' WHEN last_run THEN 'replaced' ELSE 'unchanged' END AS status",
        *("readings", "glucose_sum", "last_ts", "mark"),
        is_current=is_current,
    )
