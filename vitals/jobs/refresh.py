"""Refresh job: update each cleaned table with its own load strategy, then integrate and publish.

The same call handles both initial and incremental loads. A failing feed leaves its tables unchanged and does not
block the others. An interrupted run can be restarted: it skips the feeds that it has already loaded, and rebuilds
the tables derived from them.

An incremental table keeps each user's most recent days in one open partition. A nightly run rewrites that partition
and appends newly closed rows to their monthly partitions, no matter how long some users have been inactive.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from vitals.functions.sql import array, literal, struct
from vitals.jobs import merges, publish, validation
from vitals.operators import USER_KEYS, USER_DATE_KEYS
from vitals.operators.columns import derive_columns, project, summarise
from vitals.operators.incremental import (
    freeze_stale_users,
    get_incremental_rows,
    get_superseded_rows,
)
from vitals.period import Period
from vitals.plans import glucose, integration, training, wellness
from vitals.plans.cleaning import Cleaned
from vitals.plans.quality import (
    EXTENT_AGGREGATES,
    union_source_dates,
    compute_table_extents,
    with_findings,
)
from vitals.session import Scratch, lean_tasks, run_concurrently
from vitals.sources import tables
from vitals.sources.feeds import Feeds, snapshot_feeds_as_of
from vitals.sources.schemas import create_df_from_records, columns_of_type
from vitals.sources.store import Store, Table

logger = logging.getLogger(__name__)

# Number of days before a user's high-water mark that each incremental table reloads. The watch and the wristband
# send corrections for about a week; in the other feeds only the last day can be incomplete.
LOOKBACK_DAYS = {
    "activities": 7,
    "wellness_daily": 7,
    "sleep_recovery": 7,
    "meal_items": 0,
    "nutrition_daily": 0,
    "glucose_daily": 0,
}

# Deleting a user's last day moves the next cutoff backwards. Rows stay in the open partition for this many extra
# days, so that the cutoff rarely reaches a monthly partition.
_SPARE_OPEN_DAYS = 2

# Date expression for the feeds in which a raw row's date determines the day it affects. A correction can move a sleep
# record to another day, so sleep records can be filtered by cutoff only after their latest version is known.
RAW_DATE_EXPRS = {
    "workouts": training.WORKOUT_DATE_EXPR,
    "watch_days": "calendar_date",
    "food_diaries": "diary_date",
}

STALE_EXPORTS = Table(
    "stale_glucose_exports", {"user_id": "BIGINT"}, key=USER_KEYS, partition=None
)

_RUN_LOG = "_runs"

# Looks up the wake times for a DataFrame of user and date keys.
type WakeTimes = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RefreshRun:
    """Context for one refresh of a store. Runs are numbered from 1; an interrupted run keeps its number on restart."""

    feeds: Feeds
    store: Store
    period: Period
    number: int
    table_names: frozenset[str]
    recent: Feeds
    woken: WakeTimes | None

    @property
    def tag(self) -> str:
        return f"run {self.number} for {self.period.today}"

    @cached_property
    def fresh(self) -> Cleaned:
        return Cleaned(self.feeds, self.period)

    def fresh_from(self, cutoffs: DataFrame) -> Cleaned:
        """Like `fresh`, but filter out raw rows before each user's cutoff first, to avoid processing them."""

        def read_incremental_feed(name: str) -> DataFrame:
            if name not in RAW_DATE_EXPRS:
                return self.recent(name)
            return get_incremental_rows(
                derive_columns(self.recent(name), date=RAW_DATE_EXPRS[name]), cutoffs
            ).drop("date")

        return Cleaned(read_incremental_feed, self.period)

    def wake_times(self, readings: DataFrame, cutoffs: DataFrame) -> DataFrame:
        """Return wake times covering at least the days with readings on or after each user's cutoff."""
        if self.woken is None:
            return self.fresh.wake_times
        return self.woken(
            get_incremental_rows(project(readings, *USER_DATE_KEYS).distinct(), cutoffs)
        )

    def current(self, table: Table) -> DataFrame:
        """Read the stored table, even if its update failed. Tables outside this run are derived from the feeds."""
        return (
            self.store.read(table)
            if table.name in self.table_names
            else self.fresh.read(table)
        )

    def lookback_cuts(self, table: Table) -> DataFrame:
        high_water_marks = merges.last_dates(self.store, table).filter("recency = 1")
        return project(
            high_water_marks,
            *USER_KEYS,
            cut=f"date_sub(date, {LOOKBACK_DAYS[table.name]})",
        )

    def replace_from(
        self,
        table: Table,
        cutoffs: DataFrame,
        updates: DataFrame,
        within: set[int] | None = None,
    ) -> None:
        open_days = (
            LOOKBACK_DAYS[table.name] + _SPARE_OPEN_DAYS
            if table.name in LOOKBACK_DAYS
            else None
        )
        tagged_updates = derive_columns(updates, loaded_run=str(self.number))
        merges.replace_from(
            self.store,
            table,
            cutoffs,
            tagged_updates,
            self.tag,
            open_days=open_days,
            within=within,
        )


@dataclass(frozen=True)
class RefreshStep:
    """Defines how one table is refreshed.

    Attributes:
        needs: Upstream tables, whose steps run first.
        follow_up: Hook that runs after a successful update; downstream steps do not wait for it.
    """

    table: Table
    update: Callable[[RefreshRun, Table], None]
    needs: tuple[Table, ...] = ()
    follow_up: Callable[[RefreshRun, Table], None] | None = None


@dataclass(frozen=True)
class RefreshReport:
    """The outcome of a run: the names of the refreshed tables, and the error for each table that failed to update."""

    number: int
    refreshed: tuple[str, ...]
    failed: Mapping[str, Exception]

    def raise_for_failures(self) -> None:
        if self.failed:
            raise ExceptionGroup(
                f"Could not refresh {', '.join(self.failed)}",
                list(self.failed.values()),
            )


def _full_reload(run: RefreshRun, table: Table) -> None:
    run.store.write(table, run.fresh.read(table), tag=run.tag)


def _refresh_with_lookback(run: RefreshRun, table: Table) -> None:
    cutoffs = run.lookback_cuts(table)
    run.replace_from(table, cutoffs, run.fresh_from(cutoffs).read(table))


def _refresh_with_lookback_and_forward_fill(run: RefreshRun, table: Table) -> None:
    """Reload the lookback window, seeding the VO2max forward fill from the superseded rows to avoid reading earlier days."""
    cutoffs = run.lookback_cuts(table)
    recent = run.fresh_from(cutoffs)
    affected_partitions = merges.find_affected_partitions(run.store, table, cutoffs)
    observed = wellness.build_observed_days(
        recent.feeds("watch_days"), recent.activities, run.period
    )
    superseded = get_superseded_rows(
        run.store.read_stored(table, affected_partitions), cutoffs
    )
    run.replace_from(
        table,
        cutoffs,
        wellness.fill_missing_values_from_cutoffs(observed, superseded, cutoffs),
        affected_partitions,
    )


def read_readings_for_days(store: Store, user_days: DataFrame) -> DataFrame:
    """Read stored glucose readings, pruned to the monthly partitions that can hold readings for the given user days.

    Every run overwrites all readings, so `merges.last_dates` would compute each one's folder and never reuse the result.
    """
    table = tables.GLUCOSE_READINGS
    last_dates = summarise(
        derive_columns(store.read(table), month=table.partition),
        [*USER_KEYS, "month"],
        last_date="max(date)",
    )
    candidate_days = (
        derive_columns(user_days, month=table.partition)
        .join(last_dates, [*USER_KEYS, "month"])
        .filter("date <= last_date")
    )
    return store.read(table, table.partitions_of(candidate_days))


def _refresh_if_export_current(run: RefreshRun, table: Table) -> None:
    """Refresh daily glucose. Exports are manual, so users without one from today are reported and keep their stored rows."""
    export = run.feeds("glucose_export")
    cutoffs = run.lookback_cuts(table)
    readings = run.current(tables.GLUCOSE_READINGS)
    with Scratch(run.store.spark, "glucose-cuts") as scratch:
        if run.store.partitions(table):
            cutoffs = scratch.keep(
                freeze_stale_users(cutoffs, export, run.period.today)
            )
            run.store.write(STALE_EXPORTS, cutoffs.filter("cut IS NULL"), tag=run.tag)
            logger.info(
                "Skipped %d people whose glucose export is stale.",
                run.store.read(STALE_EXPORTS).count(),
            )
            wake_times = scratch.keep(
                get_incremental_rows(run.wake_times(readings, cutoffs), cutoffs)
            )
            if tables.GLUCOSE_READINGS.name in run.table_names:
                readings = read_readings_for_days(run.store, wake_times)
        else:
            wake_times = run.wake_times(readings, cutoffs)
        run.replace_from(table, cutoffs, glucose.glucose_daily(readings, wake_times))


def _recompute_training_load(run: RefreshRun, table: Table) -> None:
    load_df = training.training_load(run.current(tables.ACTIVITIES), run.period.today)
    validation.write_validated_load(
        run.store, derive_columns(load_df, loaded_run=str(run.number))
    )


def _resume_training_load(run: RefreshRun, table: Table) -> None:
    workouts = run.current(tables.ACTIVITIES)
    today = run.period.today
    with Scratch(run.store.spark, "load-cuts") as scratch:
        cutoffs = scratch.keep(
            training.find_first_changed_days(run.store.read(table), workouts, today)
        )
        updates = training.resume_training_load(
            run.store.read_stored(table), workouts, cutoffs, today
        )
        run.replace_from(table, cutoffs, with_findings(updates))


def _build_integrated_table(run: RefreshRun, table: Table) -> None:
    sources = {source.name: run.store.read(source) for source in tables.DAILY_SOURCES}
    daily_df = integration.integrated_daily(
        sources, run.fresh.profiles, run.period, whole=True
    )
    publish.write_with_metrics(run.store, table, daily_df)


def _build_dashboard_table(run: RefreshRun, table: Table) -> None:
    daily_df = integration.with_height(
        run.store.read(tables.INTEGRATED_DAILY), run.fresh.profiles
    )
    publish.write_with_metrics(run.store, table, integration.dashboard_daily(daily_df))


def _export_table(run: RefreshRun, table: Table) -> None:
    publish.export_csv(run.store, table)


def _export_with_profiles(run: RefreshRun, table: Table) -> None:
    write_profiles = partial(run.store.write, tables.PROFILES, run.fresh.profiles)
    run_concurrently(
        run.store.spark, partial(_export_table, run, table), write_profiles
    )


STEPS = {
    step.table.name: step
    for step in (
        RefreshStep(tables.GLUCOSE_READINGS, _full_reload),
        RefreshStep(
            tables.GLUCOSE_DAILY,
            _refresh_if_export_current,
            needs=(tables.GLUCOSE_READINGS,),
        ),
        RefreshStep(tables.ACTIVITIES, _refresh_with_lookback),
        RefreshStep(
            tables.TRAINING_LOAD, _recompute_training_load, needs=(tables.ACTIVITIES,)
        ),
        RefreshStep(tables.WELLNESS_DAILY, _refresh_with_lookback_and_forward_fill),
        RefreshStep(tables.SLEEP_RECOVERY, _refresh_with_lookback),
        RefreshStep(tables.MEAL_ITEMS, _refresh_with_lookback),
        RefreshStep(tables.NUTRITION_DAILY, _refresh_with_lookback),
        RefreshStep(tables.JOURNAL_DAILY, _full_reload),
        RefreshStep(tables.BODY_DAILY, _full_reload),
        RefreshStep(
            tables.INTEGRATED_DAILY,
            _build_integrated_table,
            needs=tables.DAILY_SOURCES,
            follow_up=_export_with_profiles,
        ),
        RefreshStep(
            tables.DASHBOARD_DAILY,
            _build_dashboard_table,
            needs=(tables.INTEGRATED_DAILY,),
            follow_up=_export_table,
        ),
    )
}
ALL_STEPS = tuple(STEPS.values())

# Incremental alternative to a full recompute of the training load: replay each athlete from their first changed day.
RESUME_LOAD_STEP = RefreshStep(
    tables.TRAINING_LOAD, _resume_training_load, needs=(tables.ACTIVITIES,)
)


def _run_steps(run: RefreshRun, steps: Sequence[RefreshStep]) -> dict[str, Exception]:
    """Run all steps concurrently, each waiting only for its dependencies. Return the errors by table name."""
    done_events = {step.table.name: Event() for step in steps}
    errors = {}

    def run_step(step: RefreshStep) -> None:
        for dependency in done_events.keys() & {table.name for table in step.needs}:
            done_events[dependency].wait()
        try:
            step.update(run, step.table)
        except Exception as error:
            logger.error(
                "Could not refresh %s, which stays as it was: %s",
                step.table.name,
                error,
            )
            errors[step.table.name] = error
            return
        finally:
            done_events[step.table.name].set()
        if step.follow_up:
            step.follow_up(run, step.table)

    with lean_tasks(run.store.spark):
        run_concurrently(run.store.spark, *(partial(run_step, step) for step in steps))
    return errors


def get_last_run(store: Store) -> dict | None:
    """Return the log record of the last completed run: its `number`, `today`, and `refreshed` and `failed` tables."""
    return store.ledger(_RUN_LOG).latest()


def refresh(
    feeds: Feeds,
    store: Store,
    period: Period,
    steps: Sequence[RefreshStep] = ALL_STEPS,
    recent_feeds: Feeds | None = None,
    wake_times_fn: WakeTimes | None = None,
) -> RefreshReport:
    """Refresh a store through `period.today`, and record the outcome in its run log.

    Args:
        steps: The refresh steps to run; by default those of all twelve tables.
        recent_feeds: Feeds for the tables with a lookback window. They only need each user's rows from the cutoff onwards.
        wake_times_fn: Wake time lookup for daily glucose; by default wake times are derived from all raw sleep records.
    """
    last_run = get_last_run(store)
    table_names = frozenset(step.table.name for step in steps)
    run = RefreshRun(
        feeds,
        store,
        period,
        last_run["number"] + 1 if last_run else 1,
        table_names,
        recent_feeds or feeds,
        wake_times_fn,
    )
    errors = _run_steps(run, steps)
    report = RefreshReport(
        run.number,
        tuple(step.table.name for step in steps if step.table.name not in errors),
        errors,
    )
    error_messages = {name: str(error) for name, error in errors.items()}
    store.ledger(_RUN_LOG).add(
        run.number,
        today=str(period.today),
        refreshed=report.refreshed,
        failed=error_messages,
    )
    return report


def create_populated_store(
    spark: SparkSession,
    feeds: Feeds,
    period: Period,
    steps: Sequence[RefreshStep] = ALL_STEPS,
) -> Store:
    """Create a store in the shared folder and populate it with one refresh, raising if any step fails."""
    store = Store.new(spark)
    refresh(feeds, store, period, steps).raise_for_failures()
    return store


def create_replayed_store(
    spark: SparkSession,
    feeds: Feeds,
    period: Period,
    snapshot_date: date,
    steps: Sequence[RefreshStep] = ALL_STEPS,
) -> Store:
    """Create a store from the feeds as of the end of `snapshot_date`, then refresh it with the current feeds."""
    store = create_populated_store(
        spark,
        snapshot_feeds_as_of(feeds, snapshot_date),
        replace(period, today=snapshot_date),
        steps,
    )
    refresh(feeds, store, period, steps).raise_for_failures()
    return store


def describe_store(store: Store) -> DataFrame:
    """Return the row count, day count and date range per user for each of the twelve tables."""
    return compute_table_extents(
        {name: store.read(step.table) for name, step in STEPS.items()}
    )


def get_observed_metrics(store: Store) -> DataFrame:
    """Return the last refresh's write metrics: the number of `days` on which a column is `filled` or a rule has `breaches`."""
    columns = {
        **columns_of_type("STRING", "table_name measure subject"),
        **columns_of_type("BIGINT", "days row_count"),
    }
    records = []
    for table in (tables.TRAINING_LOAD, *tables.PUBLISHED_TABLES):
        metrics = store.metrics(table)
        extent = {name: metrics.get(name) for name in EXTENT_AGGREGATES}
        for measure in metrics.keys() - extent.keys():
            base_record = {"table_name": table.name, "measure": measure, **extent}
            records += [
                {**base_record, "subject": subject, "days": days}
                for subject, days in metrics[measure].items()
            ]
    return create_df_from_records(
        store.spark, columns | columns_of_type("DATE", "first_date last_date"), records
    )


def describe_run(store: Store, report: RefreshReport) -> DataFrame:
    """Return the row count and date range per table and user after a run, with a status of `refreshed` or `kept`."""
    status_expr = f"IF(array_contains({array(map(literal, report.refreshed))}, table_name), 'refreshed', 'kept')"
    summary_df = derive_columns(describe_store(store), status=status_expr)
    return project(
        summary_df,
        "table_name",
        *USER_KEYS,
        "status",
        "row_count",
        "first_date",
        "last_date",
    )


def get_high_water_marks(
    stored_tables: Mapping[str, DataFrame], profiles: DataFrame, period: Period
) -> DataFrame:
    """Return the high-water mark and next reload date for each user with a profile and each given incremental table."""
    last_date_exprs = {
        name: f"max(date) FILTER (WHERE source = {literal(name)})"
        for name in stored_tables
    }
    users = profiles.join(
        summarise(union_source_dates(stored_tables), USER_KEYS, **last_date_exprs),
        list(USER_KEYS),
        "left",
    )
    high_water_marks = array(
        struct(
            table_name=literal(name),
            mark=name,
            reload_from=f"coalesce(date_sub({name}, {LOOKBACK_DAYS[name]}), {literal(period.start)})",
            days_behind=f"datediff({literal(period.today)}, {name})",
        )
        for name in stored_tables
    )
    return project(users, *USER_KEYS, f"inline({high_water_marks})")
