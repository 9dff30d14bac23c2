"""Store refresh and maintenance queries.

Incremental behaviour is only observable across two runs, so these queries replay history: they load a new store from
a snapshot of the feeds as of the end of the `earlier` date, then refresh it from the current feeds.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitals.functions.sql import literal
from vitals.functions.times import day_of
from vitals.jobs import merges
from vitals.jobs import refresh as job
from vitals.jobs.archive import TABLES_BY_FEED, Archive
from vitals.operators import USER_KEYS, USER_DATE_KEYS
from vitals.operators.columns import project, summarise
from vitals.operators.incremental import compute_change_set
from vitals.operators.rows import union_by_name
from vitals.period import DEFAULT_PERIOD, Period
from vitals.plans import body, quality
from vitals.plans.cleaning import Cleaned
from vitals.queries.inputs import open_store_if_exists, read_table, read_tables
from vitals.session import Scratch, lean_tasks, materialize, make_scratch_path
from vitals.sources import tables
from vitals.sources.csv_files import read_csv, write_csv
from vitals.sources.feeds import snapshot_feeds_as_of, parquet_feeds
from vitals.sources.keyed import KeyedTable, upsert
from vitals.sources.store import Store, Table

DEFAULT_EARLIER_DATE = date(2024, 5, 31)

BODY_HISTORY = KeyedTable(
    "body_history", {**tables.BODY_DAILY.columns, "seq": "BIGINT"}, newest="seq"
)


def _replay(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    earlier: date,
    steps: Sequence[job.RefreshStep],
) -> Store:
    return job.create_replayed_store(
        spark, parquet_feeds(spark, data_dir), period, earlier, steps
    )


def _replay_table(
    spark: SparkSession, data_dir: str, period: Period, earlier: date, table: Table
) -> DataFrame:
    store = _replay(spark, data_dir, period, earlier, [job.STEPS[table.name]])
    return project(store.read_stored(table), *table.columns, "loaded_run")


def full_refresh(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Load all twelve tables into an empty store, and return a summary per user and table."""
    return job.describe_store(
        job.create_populated_store(spark, parquet_feeds(spark, data_dir), period)
    )


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    earlier: date = DEFAULT_EARLIER_DATE,
) -> DataFrame:
    """Refresh each table of a populated store with its own strategy, and return the published dashboard table."""
    return _replay(spark, data_dir, period, earlier, list(job.STEPS.values())).read(
        tables.DASHBOARD_DAILY
    )


def refresh_metrics(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return metrics observed during a refresh: populated days per published column and violations per load rule."""
    store = open_store_if_exists(spark, data_dir) or job.create_populated_store(
        spark, parquet_feeds(spark, data_dir), period
    )
    return job.get_observed_metrics(store)


def feed_archive_fetch(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    earlier: date = DEFAULT_EARLIER_DATE,
) -> DataFrame:
    """Archive five raw feeds, and return the rows the next refresh would fetch, from each user's cutoff date onward."""
    feeds = parquet_feeds(spark, data_dir)
    steps = {
        table.name: job.STEPS[table.name]
        for feed_tables in TABLES_BY_FEED.values()
        for table in feed_tables
    }
    store = job.create_populated_store(
        spark,
        snapshot_feeds_as_of(feeds, earlier),
        replace(period, today=earlier),
        list(steps.values()),
    )
    archive = Archive.of(store, period)
    archive.add(feeds, f"all by {period.today}")
    fetched_dfs = archive.fetch(Scratch(spark, "fetched"))
    projected_dfs = (
        project(df, f"{literal(feed)} AS feed", "seq", *USER_DATE_KEYS, "cut")
        for feed, df in fetched_dfs.items()
    )
    return union_by_name(projected_dfs)


def archived_nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    earlier: date = DEFAULT_EARLIER_DATE,
) -> DataFrame:
    """Return the dashboard table after two runs that each archive newly landed rows and refresh from the archive."""
    feeds = parquet_feeds(spark, data_dir)
    store = Store.new(spark)
    snapshot_feeds = snapshot_feeds_as_of(feeds, earlier)

    def read_new_rows(feed: str) -> DataFrame:
        return feeds(feed).filter(f"{day_of('landed_at')} > {literal(earlier)}")

    for run_date, incremental_feeds, full_feeds in [
        (earlier, snapshot_feeds, snapshot_feeds),
        (period.today, read_new_rows, feeds),
    ]:
        archive = Archive.of(store, replace(period, today=run_date))
        archive.add(incremental_feeds, f"new by {run_date}")
        archive.refresh(full_feeds).raise_for_failures()
    return store.read(tables.DASHBOARD_DAILY)


def activities_lookback_refresh(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    earlier: date = DEFAULT_EARLIER_DATE,
) -> DataFrame:
    """Refresh workouts with a one-week lookback per user to pick up late-arriving and corrected records."""
    return _replay_table(spark, data_dir, period, earlier, tables.ACTIVITIES)


def wellness_lookback_refresh(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    earlier: date = DEFAULT_EARLIER_DATE,
) -> DataFrame:
    """Refresh daily watch data with a one-week lookback per user, forward-filling VO2max across the cutoff."""
    return _replay_table(spark, data_dir, period, earlier, tables.WELLNESS_DAILY)


def sleep_lookback_refresh(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    earlier: date = DEFAULT_EARLIER_DATE,
) -> DataFrame:
    """Refresh sleep records with a one-week lookback per user to propagate corrections and deletions."""
    return _replay_table(spark, data_dir, period, earlier, tables.SLEEP_RECOVERY)


def glucose_daily_increment(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    earlier: date = DEFAULT_EARLIER_DATE,
) -> DataFrame:
    """Incrementally load daily glucose from the last stored date onward, for users whose export is dated today."""
    return _replay_table(spark, data_dir, period, earlier, tables.GLUCOSE_DAILY)


def meal_items_increment(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    earlier: date = DEFAULT_EARLIER_DATE,
) -> DataFrame:
    """Incrementally load meal items, overwriting each user's last stored day because it may be incomplete."""
    return _replay_table(spark, data_dir, period, earlier, tables.MEAL_ITEMS)


def nutrition_daily_increment(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    earlier: date = DEFAULT_EARLIER_DATE,
) -> DataFrame:
    """Incrementally load daily nutrition through yesterday, overwriting each user's last stored day."""
    return _replay_table(spark, data_dir, period, earlier, tables.NUTRITION_DAILY)


def training_load_resume(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    earlier: date = DEFAULT_EARLIER_DATE,
) -> DataFrame:
    """Resume training load from saved state. `replayed` flags the days from an athlete's earliest change onward."""
    load_df = _replay(
        spark, data_dir, period, earlier, [job.RESUME_LOAD_STEP]
    ).read_stored(tables.TRAINING_LOAD)
    return project(load_df, *tables.TRAINING_LOAD.columns, replayed="loaded_run > 1")


def lookback_drift(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    earlier: date = DEFAULT_EARLIER_DATE,
    store: Store | None = None,
) -> DataFrame:
    """Find stored days that differ from a full rebuild because rows arrived outside the one-week lookback window."""
    audited_tables = (tables.ACTIVITIES, tables.WELLNESS_DAILY, tables.SLEEP_RECOVERY)
    store = store or _replay(
        spark,
        data_dir,
        period,
        earlier,
        [job.STEPS[table.name] for table in audited_tables],
    )
    rebuilt = Cleaned.of(spark, data_dir, period)
    return union_by_name(
        quality.detect_table_drift(table, store.read(table), rebuilt.read(table))
        for table in audited_tables
    )


def high_water_marks(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each user's latest date in each incremental table, and the date the next refresh reloads from."""
    incremental_tables = [
        table for table in tables.CLEANED_TABLES if table.name in job.LOOKBACK_DAYS
    ]
    table_dfs = read_tables(spark, data_dir, period, *incremental_tables)
    return job.get_high_water_marks(
        table_dfs, read_table(spark, data_dir, period, tables.PROFILES), period
    )


def body_upsert(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    earlier: date = DEFAULT_EARLIER_DATE,
) -> DataFrame:
    """Upsert all scale extracts in two batches, keeping the latest record per key. Dates are never deleted."""
    feeds = parquet_feeds(spark, data_dir)
    store = Store.new(spark)
    for comparison in ("<=", ">"):
        batch_df = feeds("body_series").filter(
            f"{day_of('landed_at')} {comparison} {literal(earlier)}"
        )
        upsert(
            store,
            BODY_HISTORY,
            body.build_body_history(batch_df, feeds("profiles"), period),
        )
    return store.read(BODY_HISTORY)


def integrated_change_merge(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    earlier: date = DEFAULT_EARLIER_DATE,
) -> DataFrame:
    """Merge only the changed days into a stored integrated table, and return the inserts, updates and deletes."""
    feeds = parquet_feeds(spark, data_dir)
    store = Store.new(spark)
    table = tables.INTEGRATED_DAILY
    old_df = Cleaned(
        snapshot_feeds_as_of(feeds, earlier), replace(period, today=earlier), whole=True
    ).integrated_daily
    new_df = Cleaned(feeds, period, whole=True).integrated_daily
    with lean_tasks(spark, sized_by=new_df):
        store.write(table, old_df)
        changes_df = materialize(
            compute_change_set(store.read(table), new_df, USER_DATE_KEYS), "changes"
        )
        merges.apply_changes(store, table, changes_df)
    return changes_df.drop("new")


def truncate_from_date(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    cut: date = date(2024, 6, 10),
) -> DataFrame:
    """Delete stored glucose readings on or after `cut`, and return per-user statistics before and after."""
    store = Store.new(spark)
    table = tables.GLUCOSE_READINGS
    store.write(table, Cleaned.of(spark, data_dir, period).glucose_readings)
    before_df = summarise(store.read(table), USER_KEYS, rows_before="count(*)")
    merges.truncate_from(store, table, cut)
    after_df = summarise(
        store.read(table),
        USER_KEYS,
        rows_after="count(*)",
        last_ts="max(ts)",
        glucose_sum="sum(glucose)",
    )
    return before_df.join(after_df, list(USER_KEYS), "left").fillna({"rows_after": 0})


def cleaned_csv_roundtrip(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    earlier: date = DEFAULT_EARLIER_DATE,
) -> DataFrame:
    """Write meal items through `earlier` to CSV, append the rest, and read them back with the declared schema."""
    csv_dir = make_scratch_path(spark, "meal-items-csv")
    columns = tables.MEAL_ITEMS.columns
    items_df = Cleaned.of(spark, data_dir, period).meal_items
    write_csv(
        items_df.filter(f"date <= {literal(earlier)}"), csv_dir, columns, "overwrite"
    )
    write_csv(items_df.filter(f"date > {literal(earlier)}"), csv_dir, columns, "append")
    return read_csv(spark, csv_dir, columns)
