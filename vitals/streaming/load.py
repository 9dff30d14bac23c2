"""Compute each athlete's training load from a stream of workouts, using two chained queries.

The first aggregates workouts into daily scores in the JVM, so even a hot key with a third of all workouts reduces to
one row per batch. The second keeps each athlete's fitness and fatigue in Spark's state store and emits the days that
change. Its event time is the job's current date: advancing it fires every athlete's timeout, which computes the new
days from state alone.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial
from threading import Lock

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from vitals.functions.sql import literal, struct
from vitals.operators import USER_KEYS, USER_DATE_KEYS
from vitals.operators.columns import conform_schema, derive_columns, project, summarise
from vitals.operators.rows import explode_salts, union_by_name, with_salt
from vitals.period import Period
from vitals.plans.training import (
    TIME_CONSTANTS,
    extract_activities,
    add_rounded_load,
    score_training_days,
)
from vitals.session import cached
from vitals.sources.feeds import Feeds
from vitals.sources.keyed import KeyedTable, lookup, upsert
from vitals.sources.schemas import to_ddl, columns_of_type
from vitals.sources.store import Store
from vitals.sources.tables import ACTIVITIES, DAY_COLUMNS, TRAINING_LOAD
from vitals.streaming import load_state
from vitals.streaming.sink import (
    ALLOWED_LATENESS_DAYS,
    DAYS_LATE_EXPR,
    ChainedQuery,
    start,
)

cloudpickle.register_pickle_by_value(load_state)

# Trailing days that can be corrected from state alone: the allowed lateness, plus an equal margin for backlog.
OPEN_WINDOW_DAYS = 2 * ALLOWED_LATENESS_DAYS

LIVE_ACTIVITIES = KeyedTable(
    "live_activities",
    ACTIVITIES.columns,
    ACTIVITIES.key,
    bookkeeping={"_salt": "INT"},
    located_by=(*USER_DATE_KEYS, "_salt"),
    newest="seq",
)
LIVE_DAY_SCORES = KeyedTable("live_day_scores", {**DAY_COLUMNS, "tss": "DOUBLE"})
LIVE_TRAINING_LOAD = KeyedTable("live_training_load", TRAINING_LOAD.columns)

# Schema of the change feed between the two queries. One row per athlete and batch keeps each update atomic.
_CHANGE_COLUMNS = {
    **columns_of_type("BIGINT", "user_id batch"),
    **columns_of_type("INT", "today restated_from"),
    "days": "ARRAY<INT>",
    "scores": "ARRAY<DOUBLE>",
}
_LOAD_OUTPUT_COLUMNS = {
    "user_id": "BIGINT",
    "day": "INT",
    **dict.fromkeys(["tss", *TIME_CONSTANTS], "DOUBLE"),
}


def _get_changes_folder(store: Store) -> str:
    return f"{store.root}/{LIVE_DAY_SCORES.name}_changes"


def _write_changes(
    store: Store, changes_df: DataFrame, batch_id: int, today: date
) -> None:
    stamped_df = derive_columns(
        changes_df, batch=str(batch_id), today=f"unix_date({literal(today)})"
    )
    conform_schema(stamped_df, _CHANGE_COLUMNS).write.parquet(
        f"{_get_changes_folder(store)}/{today}-{uuid.uuid4().hex}"
    )


def _write_heartbeat(store: Store, today: date) -> None:
    """Write an empty change with no user, so that event time advances to `today` even if there are no workouts."""
    date_log = store.ledger(f"_checkpoints/{LIVE_TRAINING_LOAD.name}_days")
    last_commit = date_log.latest() or {"number": 0, "today": ""}
    if str(today) < last_commit["today"]:
        raise ValueError(
            f"The training load has run to {last_commit['today']} and cannot go back to {today}."
        )
    if str(today) > last_commit["today"]:
        date_log.add(last_commit["number"] + 1, today=str(today))
    _write_changes(
        store,
        project(
            store.spark.range(1, numPartitions=1), days="array()", scores="array()"
        ),
        -1,
        today,
    )


class _EventTimeClock:
    """The current event-time date of a running job.

    Changes stamped with one date but written after the next date's heartbeat would fall behind the watermark and be
    dropped. A lock therefore prevents the date from advancing while a batch is using it.
    """

    def __init__(self, store: Store, today: date) -> None:
        _write_heartbeat(store, today)
        self._store = store
        self._today = today
        self._lock = Lock()

    def advance_to(self, today: date) -> None:
        with self._lock:
            if today > self._today:
                _write_heartbeat(self._store, today)
                self._today = today

    @contextmanager
    def held(self) -> Iterator[date]:
        with self._lock:
            yield self._today


def _build_score_changes(store: Store, scores_df: DataFrame, today: date) -> DataFrame:
    """Return one change row per athlete containing their new daily scores.

    Files that arrive weeks late or out of order can affect a closed day. Only those athletes are *restated*: their row
    contains their full score history and the first date whose score changed.
    """
    is_closed_expr = f"date <= {literal(today - timedelta(days=OPEN_WINDOW_DAYS))}"
    history_df = lookup(
        store, LIVE_DAY_SCORES, scores_df.where(is_closed_expr)
    ).withColumnRenamed("tss", "old")
    daily_df = summarise(
        union_by_name([scores_df, history_df]),
        USER_DATE_KEYS,
        new="max(tss)",
        old="max(old)",
    )
    athletes_df = summarise(
        daily_df,
        USER_KEYS,
        restated=f"any({is_closed_expr})",
        first_changed="min(date) FILTER (WHERE new IS NOT NULL AND new IS DISTINCT FROM old)",
        entries=f"collect_list({struct(day='unix_date(date)', score='coalesce(new, old)')})",
    )
    return project(
        athletes_df.where("first_changed IS NOT NULL"),
        *USER_KEYS,
        restated_from="IF(restated, unix_date(first_changed), NULL)",
        days="entries.day",
        scores="entries.score",
    )


def _start_scores_stream(
    feeds: Feeds,
    store: Store,
    period: Period,
    event_clock: _EventTimeClock,
    every: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            upsert(store, LIVE_ACTIVITIES, with_salt(batch_df, "type, duration"))
            affected_keys_df = explode_salts(
                project(batch_df, *USER_DATE_KEYS).distinct()
            )
            with cached(
                score_training_days(
                    lookup(store, LIVE_ACTIVITIES, affected_keys_df, their_dates=True)
                )
            ) as scores_df:
                # Write the changes first: once the scores are upserted, a replayed batch would find nothing to restate.
                with event_clock.held() as today:
                    _write_changes(
                        store,
                        _build_score_changes(store, scores_df, today),
                        batch_id,
                        today,
                    )
                upsert(store, LIVE_DAY_SCORES, scores_df)

    activities_df = extract_activities(
        feeds("workouts"), replace(period, today=date.max), "landed_at"
    )
    return start(
        activities_df.where(f"{DAYS_LATE_EXPR} <= {ALLOWED_LATENESS_DAYS}"),
        store,
        LIVE_DAY_SCORES.name,
        process_batch,
        every,
    )


def _start_load_stream(store: Store, every: str | None) -> StreamingQuery:
    changes_df = store.spark.readStream.schema(to_ddl(_CHANGE_COLUMNS)).parquet(
        f"{_get_changes_folder(store)}/*"
    )
    # Event time is always noon and the watermark delay is one hour, so changes for the current date are never late.
    watermarked_df = derive_columns(
        changes_df, noon="timestamp_seconds(today * 86400L + 43200)"
    ).withWatermark("noon", "1 hour")
    decays = {
        name: math.exp(-1 / time_constant)
        for name, time_constant in TIME_CONSTANTS.items()
    }
    load_df = watermarked_df.groupBy(*USER_KEYS).applyInPandasWithState(
        partial(load_state.advance_athlete, decays, OPEN_WINDOW_DAYS),
        to_ddl(_LOAD_OUTPUT_COLUMNS),
        load_state.STATE_COLUMNS,
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    daily_df = add_rounded_load(
        derive_columns(load_df, date="date_from_unix_date(day)")
    )
    return start(
        daily_df,
        store,
        LIVE_TRAINING_LOAD.name,
        lambda batch_df, _: upsert(store, LIVE_TRAINING_LOAD, batch_df),
        every,
    )


@dataclass(frozen=True)
class TrainingLoadStreams(ChainedQuery):
    """The two training load queries, which can advance to a new date without a restart."""

    calendar: _EventTimeClock

    def advance_to(self, today: date) -> None:
        """Extend every athlete's load through `today`. Does nothing unless it is after the job's current date."""
        self.calendar.advance_to(today)

    def follow(self, clock: Callable[[], date]) -> None:
        """Block until the queries terminate, polling `clock` and advancing to each new date it returns."""
        self.awaitTermination(each_second=lambda: self.advance_to(clock()))


def keep_training_load(
    feeds: Feeds, store: Store, period: Period, every: str | None = None
) -> TrainingLoadStreams:
    """Maintain `LIVE_TRAINING_LOAD` through `period.today`, using workouts that arrive at most a week late.

    Files can arrive in any order. Future-dated workouts are retained and take effect once the job is advanced to their
    date or restarted with it. Restarting with an earlier `period.today` raises `ValueError`.
    """
    event_clock = _EventTimeClock(store, period.today)
    scores_query = _start_scores_stream(feeds, store, period, event_clock, every)
    if every is None:
        scores_query.awaitTermination()
    return TrainingLoadStreams(
        scores_query, _start_load_stream(store, every), event_clock
    )
