"""Raw feed archive that lets the nightly refresh fetch each user's recent data without a full history scan.

Rows are partitioned by event month. That alone would prune nothing, because every month contains the cutoff of some
inactive user. Rows on or after a user's cutoff are therefore kept in the open partition, and move to their monthly
partition once the cutoff passes them. A nightly run reads the open partition, and reads a monthly partition only if a
cutoff has moved back into it.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from vitals.functions.sql import array, literal, struct
from vitals.functions.times import day_of
from vitals.jobs import merges
from vitals.jobs.refresh import (
    ALL_STEPS,
    LOOKBACK_DAYS,
    RAW_DATE_EXPRS,
    RefreshReport,
    RefreshStep,
    refresh,
)
from vitals.operators import USER_KEYS, USER_DATE_KEYS
from vitals.operators.columns import (
    derive_columns,
    derive_column_once,
    project,
    summarise,
)
from vitals.operators.observing import ObservedMetrics
from vitals.operators.rows import dedup_latest, salted_join, union_by_name
from vitals.period import Period
from vitals.plans.sleep import (
    SLEEP_KEY,
    SLEEP_DATE_EXPR,
    WAKE_TIME_EXPR,
    get_first_wake_times,
)
from vitals.session import Scratch, cached, lean_tasks, run_concurrently
from vitals.sources import tables
from vitals.sources.feeds import Feeds, parquet_feeds, streamed_feeds
from vitals.sources.keyed import KeyedTable, lookup, upsert
from vitals.sources.schemas import FEED_COLUMNS
from vitals.sources.store import OPEN_PARTITION, Store, Table, month_partition_expr
from vitals.streaming.sink import format_batch_tag, start

logger = logging.getLogger(__name__)

# The incrementally refreshed tables downstream of each archived feed.
TABLES_BY_FEED = {
    "workouts": (tables.ACTIVITIES, tables.WELLNESS_DAILY),
    "watch_days": (tables.WELLNESS_DAILY,),
    "food_diaries": (tables.MEAL_ITEMS, tables.NUTRITION_DAILY),
    "sleeps": (tables.SLEEP_RECOVERY,),
    "recoveries": (tables.SLEEP_RECOVERY,),
}

UNDATED_PARTITION = 0

ARCHIVE_TABLES = {
    feed: Table(
        f"archived_{feed}",
        {**FEED_COLUMNS[feed], "date": "DATE"},
        key=("user_id", "date", "seq"),
        partition=f"coalesce({month_partition_expr()}, {UNDATED_PARTITION})",
        bookkeeping={"archived_by": "STRING"},
        gathered=True,
    )
    for feed in TABLES_BY_FEED
}

# All rows for a sleep and its recoveries are archived under the maximum date across the sleep's versions, so a
# correction that changes the date is always fetched together with the version it supersedes. `seq` and `wake_ts`
# come from the latest version.
_SLEEP_COLUMNS = {
    "user_id": "BIGINT",
    "sleep_id": "STRING",
    "date": "DATE",
    "wake_ts": "TIMESTAMP_NTZ",
}
SLEEP_DATES = KeyedTable(
    "archived_sleep_dates",
    {**_SLEEP_COLUMNS, "seq": "BIGINT"},
    SLEEP_KEY,
    located_by=SLEEP_KEY,
)

# Index of sleeps by wake date. An incorrect or unparseable start time can put their raw rows in any partition.
WAKE_TIMES = KeyedTable(
    "archived_wake_times",
    _SLEEP_COLUMNS,
    key=(*USER_DATE_KEYS, "sleep_id"),
    located_by=USER_DATE_KEYS,
    present="wake_ts IS NOT NULL",
)

_SLEEP_FEEDS = ("sleeps", "recoveries")
_FEED_GROUPS = (*((feed,) for feed in RAW_DATE_EXPRS), _SLEEP_FEEDS)
_FETCH_LOG = "_fetches"


@dataclass(frozen=True)
class Archive:
    """A store's archived feeds. `cuts` holds each feed's per-user cutoff dates as of when the archive was opened."""

    store: Store
    period: Period
    cuts: Mapping[str, DataFrame]

    @classmethod
    def of(cls, store: Store, period: Period) -> "Archive":
        """Open the archive and compute each feed's per-user cutoffs.

        A cutoff is the earliest date from which any of the feed's downstream tables reloads. A table with no rows for
        the user reloads from the start of the period.
        """
        target_tables = list(
            {
                table.name: table
                for feed_tables in TABLES_BY_FEED.values()
                for table in feed_tables
            }.values()
        )
        last_date_dfs = run_concurrently(
            store.spark,
            *(partial(merges.last_dates, store, table) for table in target_tables),
        )
        cutoffs_by_table = {
            table.name: project(
                dates_df.filter("recency = 1"),
                *USER_KEYS,
                cut=f"date_sub(date, {LOOKBACK_DAYS[table.name]})",
            )
            for table, dates_df in zip(target_tables, last_date_dfs, strict=True)
        }

        def get_earliest_cutoffs(feed_tables: tuple[Table, ...]) -> DataFrame:
            cutoff_expr = f"least(min(cut), IF(count(*) < {len(feed_tables)}, {literal(period.start)}, NULL))"
            return summarise(
                union_by_name(cutoffs_by_table[table.name] for table in feed_tables),
                USER_KEYS,
                cut=cutoff_expr,
            )

        return cls(
            store,
            period,
            {
                feed: get_earliest_cutoffs(feed_tables)
                for feed, feed_tables in TABLES_BY_FEED.items()
            },
        )

    def _with_cut(self, feed: str, df: DataFrame, salt_expr: str = "seq") -> DataFrame:
        joined_df = salted_join(df, self.cuts[feed], USER_KEYS, salt_expr, "left")
        return derive_columns(
            joined_df, cut=f"coalesce(cut, {literal(self.period.start)})"
        )

    def size(self, feed: str) -> int:
        """Return the number of archived rows for a feed."""
        return self.store.metrics(ARCHIVE_TABLES[feed]).get("archived", 0)

    def _file(
        self, feed: str, df: DataFrame, overwrite_partitions: Collection[int], tag: str
    ) -> None:
        metric_exprs = {
            "archived": f"{self.size(feed)} + count_if(archived_by = {literal(tag)})"
        }
        options = {
            "replacing": overwrite_partitions,
            "tag": tag,
            "is_open": "date >= cut",
            "observe": metric_exprs,
        }
        self.store.write(ARCHIVE_TABLES[feed], self._with_cut(feed, df), **options)

    def _move_wake_times(self, sleeps: DataFrame) -> None:
        """Upsert each changed `wake_ts` under its date, and remove the stale entry under the date of `old_wake_ts`."""
        wake_dates = f"explode(array_distinct(array_compact({array(map(day_of, ('wake_ts', 'old_wake_ts')))})))"
        changed_df = project(
            sleeps.filter("wake_ts IS DISTINCT FROM old_wake_ts"),
            *SLEEP_KEY,
            "wake_ts",
            date=wake_dates,
        )
        upsert(
            self.store,
            WAKE_TIMES,
            derive_columns(
                changed_df, wake_ts=f"IF({day_of('wake_ts')} = date, wake_ts, NULL)"
            ),
        )

    def _add_nights(self, new_dfs: Mapping[str, DataFrame], tag: str) -> None:
        """Archive sleeps and recoveries, and relocate the existing rows of any sleep whose date has advanced."""
        sleeps = project(
            new_dfs["sleeps"],
            *SLEEP_KEY,
            "seq",
            date=SLEEP_DATE_EXPR,
            wake_ts=WAKE_TIME_EXPR,
        )
        incoming_df = union_by_name(
            [sleeps, project(new_dfs["recoveries"], *SLEEP_KEY)]
        )
        stored_df = derive_columns(
            lookup(self.store, SLEEP_DATES, incoming_df),
            filed="date",
            known="true",
            old_wake_ts="wake_ts",
        )
        previous_aggs = {
            name: f"max({name})" for name in ("filed", "known", "old_wake_ts")
        }
        latest_aggs = {
            "latest": "max(date)",
            "wake_ts": "max_by(wake_ts, seq)",
            "seq": "max(seq)",
        }
        latest_df = summarise(
            union_by_name([incoming_df, stored_df]),
            SLEEP_KEY,
            **previous_aggs,
            **latest_aggs,
        )
        with cached(latest_df):
            moved_df = project(
                latest_df.filter("known AND latest IS DISTINCT FROM filed"),
                *USER_KEYS,
                cut="filed",
            ).distinct()
            base_partitions = (
                {OPEN_PARTITION}
                if moved_df.filter("cut IS NULL").isEmpty()
                else {OPEN_PARTITION, UNDATED_PARTITION}
            )
            for feed, new_df in new_dfs.items():
                overwrite_partitions = (
                    base_partitions
                    | merges.find_affected_partitions(
                        self.store, ARCHIVE_TABLES[feed], moved_df
                    )
                )
                combined_df = union_by_name(
                    [
                        self.store.read_stored(
                            ARCHIVE_TABLES[feed], overwrite_partitions
                        ),
                        new_df,
                    ]
                )
                dated_df = salted_join(
                    combined_df,
                    project(latest_df, *SLEEP_KEY, "latest"),
                    SLEEP_KEY,
                    "seq",
                    "left",
                )
                self._file(
                    feed,
                    derive_columns(dated_df, date="coalesce(latest, date)"),
                    overwrite_partitions,
                    tag,
                )
            self._move_wake_times(latest_df)
            # Update the date index last, so that a retried load detects the same moved sleeps.
            upsert(self.store, SLEEP_DATES, derive_columns(latest_df, date="latest"))

    def _add_group(self, group: tuple[str, ...], feeds: Feeds, tag: str) -> None:
        new_dfs = {
            feed: derive_columns(feeds(feed), archived_by=literal(tag))
            for feed in group
        }
        if group == _SLEEP_FEEDS:
            self._add_nights(new_dfs, tag)
            return
        for feed, new_df in new_dfs.items():
            open_df = self.store.read_stored(ARCHIVE_TABLES[feed], {OPEN_PARTITION})
            self._file(
                feed,
                open_df.unionByName(
                    derive_column_once(new_df, "date", RAW_DATE_EXPRS[feed])
                ),
                {OPEN_PARTITION},
                tag,
            )

    def add(self, new_feeds: Feeds, tag: str) -> None:
        """Archive newly landed rows as is, including undated rows and duplicates. Retries must reuse the same tag."""
        with lean_tasks(self.store.spark):
            run_concurrently(
                self.store.spark,
                *(
                    partial(self._add_group, group, new_feeds, tag)
                    for group in _FEED_GROUPS
                ),
            )

    def add_unseen_files(self, folder: str) -> dict[str, Exception]:
        """Archive the files added to a raw feed folder since the last call. No other files are read.

        Returns:
            The exception for each feed that failed to archive.
        """
        streams = streamed_feeds(self.store.spark, folder)
        errors = {}

        def process_batch(
            group: tuple[str, ...], batch_df: DataFrame, batch_id: int
        ) -> None:
            with cached(batch_df):
                self._add_group(
                    group,
                    lambda feed: batch_df.dropna(subset=feed).select(f"{feed}.*"),
                    format_batch_tag(batch_id),
                )

        def ingest_group(group: tuple[str, ...]) -> None:
            try:
                stream_df = union_by_name(
                    project(streams(feed), **{feed: struct(*FEED_COLUMNS[feed])})
                    for feed in group
                )
                start(
                    stream_df,
                    self.store,
                    ARCHIVE_TABLES[group[0]].name,
                    partial(process_batch, group),
                    None,
                ).awaitTermination()
            except Exception as error:
                errors.update(dict.fromkeys(group, error))

        with lean_tasks(self.store.spark):
            run_concurrently(
                self.store.spark,
                *(partial(ingest_group, group) for group in _FEED_GROUPS),
            )
        return errors

    def from_cuts(self, feed: str) -> DataFrame:
        """Return a feed's rows on or after each user's cutoff, deduplicated by `seq`. Superseded versions are kept."""
        table = ARCHIVE_TABLES[feed]
        folders_df = self._with_cut(
            feed, merges.last_dates(self.store, table), "folder"
        ).filter("date >= cut")
        table_path = f"{self.store.root}/{table.name}"
        folders = [
            f"{table_path}/{row.folder}"
            for row in folders_df.select("folder").distinct().collect()
        ]
        return dedup_latest(
            self._with_cut(feed, self.store.read_folders(table, folders)).filter(
                "date >= cut"
            ),
            ["seq"],
        )

    def wake_times(self, user_dates_df: DataFrame) -> DataFrame:
        """Look up the first `wake_ts` for the given users and dates, without reading raw sleeps or other dates."""
        return get_first_wake_times(
            lookup(self.store, WAKE_TIMES, user_dates_df, their_dates=True)
        )

    def fetch(self, scratch: Scratch) -> dict[str, DataFrame]:
        """Materialize `from_cuts` for every feed, then log and record the archived and fetched row counts."""

        def fetch_feed(feed: str) -> tuple[DataFrame, dict]:
            observed = ObservedMetrics(self.from_cuts(feed), {"fetched": "count(*)"})
            df = scratch.keep(observed.rows)
            counts = {"archived": self.size(feed), **observed.metrics()}
            logger.info(
                "%s: %d rows are archived, %d were fetched.", feed, *counts.values()
            )
            return df, counts

        with lean_tasks(self.store.spark):
            results = run_concurrently(
                self.store.spark,
                *(partial(fetch_feed, feed) for feed in TABLES_BY_FEED),
            )
        fetched_dfs, counts = zip(*results, strict=True)
        fetch_number = (get_last_fetch(self.store) or {"number": 0})["number"] + 1
        self.store.ledger(_FETCH_LOG).add(
            fetch_number, **dict(zip(TABLES_BY_FEED, counts, strict=True))
        )
        return dict(zip(TABLES_BY_FEED, fetched_dfs, strict=True))

    def refresh(
        self,
        feeds: Feeds,
        steps: Sequence[RefreshStep] = ALL_STEPS,
        archive_errors: Mapping[str, Exception] | None = None,
    ) -> RefreshReport:
        """Refresh the tables in `TABLES_BY_FEED` from the archive, and all other tables from the full `feeds`.

        Daily glucose also gets its wake times from the archive, so archived feeds are never read from `feeds`. Tables
        that depend on a feed in `archive_errors` fail with that feed's error and are left unchanged.
        """

        def raise_if_failed(feed: str) -> None:
            if archive_errors and feed in archive_errors:
                raise archive_errors[feed]

        with Scratch(self.store.spark, "fetched") as scratch:
            fetched_dfs = self.fetch(scratch)

            def get_recent_rows(feed: str) -> DataFrame:
                raise_if_failed(feed)
                return project(fetched_dfs[feed], *FEED_COLUMNS[feed])

            def get_wake_times(user_dates_df: DataFrame) -> DataFrame:
                raise_if_failed("sleeps")
                return self.wake_times(scratch.keep(user_dates_df))

            return refresh(
                feeds, self.store, self.period, steps, get_recent_rows, get_wake_times
            )


def get_last_fetch(store: Store) -> dict | None:
    """Return the latest fetch log entry: its `number` and the `archived` and `fetched` row counts per feed."""
    return store.ledger(_FETCH_LOG).latest()


def refresh_through_archive(
    folder: str, store: Store, period: Period, steps: Sequence[RefreshStep] = ALL_STEPS
) -> RefreshReport:
    """Archive new files from an append-only folder of raw feeds, then run the nightly refresh."""
    archive = Archive.of(store, period)
    return archive.refresh(
        parquet_feeds(store.spark, folder), steps, archive.add_unseen_files(folder)
    )
