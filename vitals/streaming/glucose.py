"""Streaming jobs that derive readings, daily statistics and high-glucose episodes from glucose exports."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from vitals.functions.times import day_of, interval
from vitals.jobs.merges import append
from vitals.jobs.validation import FEED_REJECTS
from vitals.operators import USER_KEYS, USER_DATE_KEYS
from vitals.operators.columns import derive_columns, project, summarise
from vitals.operators.daily import filter_dates
from vitals.operators.rows import union_by_name
from vitals.operators.temporal import USER_TS_KEYS, merge_intervals
from vitals.period import Period
from vitals.plans.glucose import RANGE_HIGH, glucose_readings
from vitals.plans.quality import find_invalid_rows
from vitals.session import cached, run_concurrently
from vitals.sources.feeds import Feeds
from vitals.sources.keyed import KeyedTable, lookup, upsert
from vitals.sources.schemas import columns_of_type
from vitals.sources.store import Store, month_partition_expr
from vitals.sources.tables import DAY_COLUMNS
from vitals.streaming.sink import (
    ALLOWED_LATENESS_DAYS,
    DAYS_LATE_EXPR,
    format_batch_tag,
    start,
)

# Session gap: high readings less than this far apart belong to the same episode.
EPISODE_GAP = timedelta(minutes=30)

# The lower bound is -1 because local event time can be up to a day ahead of the UTC arrival time.
_IS_ON_TIME = f"{DAYS_LATE_EXPR} BETWEEN -1 AND {ALLOWED_LATENESS_DAYS}"

# Aggregates over a full or partial day. `squares` is the sum of squared deviations from the mean.
_PARTIAL_DAY_AGGREGATES = {
    "readings": "count(glucose)",
    "mean_glucose": "avg(glucose)",
    "squares": "var_pop(glucose) * count(glucose)",
    "max_glucose": "max(glucose)",
}

# Expressions that merge a day's stored aggregates with a batch's partial aggregates. Either row may be missing.
_MEAN_RANGE_EXPR = "(max(mean_glucose) - min(mean_glucose))"
_MERGED_DAY_AGGREGATES = {
    "readings": "sum(readings)",
    "mean_glucose": f"IF({_MEAN_RANGE_EXPR} = 0, max(mean_glucose), sum(readings * mean_glucose) / sum(readings))",
    "squares": f"sum(squares) + pow({_MEAN_RANGE_EXPR}, 2) * min(readings) * max(readings) / sum(readings)",
    "max_glucose": "max(max_glucose)",
}

_EPISODE_AGGREGATES = {"readings": "sum(readings)", "peak_glucose": "max(peak_glucose)"}

LIVE_READINGS = KeyedTable(
    "live_readings",
    {
        **columns_of_type("BIGINT", "seq user_id"),
        "device_serial": "STRING",
        "record_type": "INT",
        "ts": "TIMESTAMP_NTZ",
        "glucose": "DOUBLE",
    },
    key=("user_id", "ts", "device_serial", "record_type"),
    located_by=("user_id", day_of("ts"), "device_serial"),
    newest="seq",
)
LIVE_READING_REJECTS = replace(
    FEED_REJECTS,
    name="live_reading_rejects",
    partition=month_partition_expr("landed_at"),
)
LIVE_GLUCOSE_DAYS = KeyedTable(
    "live_glucose_days",
    {
        **DAY_COLUMNS,
        "readings": "BIGINT",
        **columns_of_type("DOUBLE", "mean_glucose std_glucose max_glucose"),
    },
    bookkeeping={"squares": "DOUBLE"},
)

# Counts of late or future-dated readings per user and arrival date.
LIVE_OFF_TIME_READINGS = KeyedTable(
    "live_off_time_readings", {**DAY_COLUMNS, "readings": "BIGINT"}
)

# Keyed by end time: an episode of any length can only merge with a reading if it ends at most `EPISODE_GAP` before it.
LIVE_GLUCOSE_SPIKES = KeyedTable(
    "live_glucose_spikes",
    {
        "user_id": "BIGINT",
        **columns_of_type("TIMESTAMP_NTZ", "start_ts end_ts"),
        "readings": "BIGINT",
        "peak_glucose": "DOUBLE",
    },
    key=(*USER_DATE_KEYS, "end_ts"),
    bookkeeping={"date": "DATE"},
    present="readings IS NOT NULL",
)


def keep_readings(
    feeds: Feeds, store: Store, period: Period, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each sensor reading into `LIVE_READINGS`, and quarantine invalid rows."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: upsert(store, LIVE_READINGS, glucose_readings(batch_df, period)),
            lambda: append(
                store,
                LIVE_READING_REJECTS,
                find_invalid_rows("glucose_export", batch_df),
                tag=format_batch_tag(batch_id),
            ),
        )

    return start(
        feeds("glucose_export"), store, LIVE_READINGS.name, process_batch, every
    )


def _upsert_daily_aggregates(
    store: Store, table: KeyedTable, daily_df: DataFrame, tag: str, **derived_exprs: str
) -> None:
    """Upsert complete daily aggregates as is and merge partial ones with the stored rows, once per tag."""
    merge_exprs = {
        name: expr
        for name, expr in _MERGED_DAY_AGGREGATES.items()
        if name in table.stored_columns
    }
    partial_df = daily_df.filter("NOT is_whole")
    stored_df = lookup(store, table, partial_df, their_dates=True).join(
        partial_df, list(USER_DATE_KEYS), "left_semi"
    )
    merged_df = summarise(
        union_by_name([stored_df, partial_df]), USER_DATE_KEYS, **merge_exprs
    )
    upsert(
        store,
        table,
        derive_columns(
            union_by_name([daily_df.filter("is_whole"), merged_df]), **derived_exprs
        ),
        tag,
    )


def keep_daily_glucose(
    feeds: Feeds, store: Store, period: Period, every: str | None = None
) -> StreamingQuery:
    """Maintain daily statistics of on-time readings in `LIVE_GLUCOSE_DAYS`, and count late or future-dated readings.

    A windowed aggregation holds state for days that can still receive on-time readings, and emits those a batch updates.
    Other readings are counted under their arrival date, so an incorrect device clock never advances the watermark.

    Spark silently drops rows behind the watermark, so the raw readings are also unioned with the aggregation's output.
    When it emits nothing for a day, that day's readings are merged into the stored row. Files can thus arrive in any order.
    """
    flagged_df = derive_columns(
        glucose_readings(feeds("glucose_export"), period), on_time=_IS_ON_TIME
    )
    dated_df = project(
        flagged_df,
        *USER_KEYS,
        "on_time",
        "glucose",
        date=f"IF(on_time, date, {day_of('landed_at')})",
    )
    event_time_df = derive_columns(
        dated_df, midnight="timestamp_seconds(unix_date(date) * 86400L)"
    )
    watermarked_df = event_time_df.withWatermark(
        "midnight", f"{ALLOWED_LATENESS_DAYS + 1} days"
    )
    group_keys = [*USER_DATE_KEYS, "on_time"]
    totals_df = summarise(
        watermarked_df,
        [*group_keys, window("midnight", "1 day")],
        **_PARTIAL_DAY_AGGREGATES,
    ).drop("window")
    total_or_partial_exprs = {
        name: f"coalesce(max({name}), {partial_expr})"
        for name, partial_expr in _PARTIAL_DAY_AGGREGATES.items()
    }
    stddev_expr = "sqrt(try_divide(squares, readings - 1))"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = format_batch_tag(batch_id)
        with cached(
            summarise(
                batch_df,
                group_keys,
                is_whole="count(readings) > 0",
                **total_or_partial_exprs,
            )
        ) as daily_df:
            # count() evaluates the whole batch, which commits its state even if both upserts are skipped on a replay.
            if daily_df.count():
                run_concurrently(
                    daily_df.sparkSession,
                    lambda: _upsert_daily_aggregates(
                        store,
                        LIVE_GLUCOSE_DAYS,
                        daily_df.filter("on_time"),
                        tag,
                        std_glucose=stddev_expr,
                    ),
                    lambda: _upsert_daily_aggregates(
                        store,
                        LIVE_OFF_TIME_READINGS,
                        daily_df.filter("NOT on_time"),
                        tag,
                    ),
                )

    return start(
        union_by_name([totals_df, dated_df]),
        store,
        LIVE_GLUCOSE_DAYS.name,
        process_batch,
        every,
    )


def _sessionize_within_days(high_readings_df: DataFrame) -> DataFrame:
    """Sessionize readings into episodes split at midnight. The session gap limits each user to 48 episodes per day."""
    per_timestamp_df = summarise(
        high_readings_df, USER_TS_KEYS, readings="count(*)", peak_glucose="max(glucose)"
    )
    intervals_df = derive_columns(
        per_timestamp_df, date=day_of("ts"), start_ts="ts", end_ts="ts"
    )
    return merge_intervals(
        intervals_df, USER_DATE_KEYS, EPISODE_GAP, **_EPISODE_AGGREGATES
    ).drop("date")


def _read_mergeable_episodes(store: Store, new_episodes_df: DataFrame) -> DataFrame:
    """Read stored episodes that may merge with the new ones, pruning by user and earliest relevant date."""
    gap = interval(EPISODE_GAP)
    bounds_df = summarise(
        new_episodes_df,
        USER_KEYS,
        earliest=f"min(start_ts) - {gap}",
        latest=f"max(end_ts) + {gap}",
    )
    start_date = (
        project(new_episodes_df, day_of(f"min(start_ts) - {gap}")).first()[0]
        or date.max
    )
    recent_df = filter_dates(
        lookup(store, LIVE_GLUCOSE_SPIKES, new_episodes_df), start_date
    )
    return (
        recent_df.join(bounds_df, list(USER_KEYS))
        .filter("end_ts > earliest AND start_ts < latest")
        .drop("earliest", "latest")
    )


def _merge_changed_episodes(
    stored_df: DataFrame, new_episodes_df: DataFrame
) -> DataFrame:
    """Return merged episodes that contain new readings, plus a tombstone (null `readings`) for each superseded key."""
    combined_df = union_by_name(
        [derive_columns(stored_df, stored_end="end_ts"), new_episodes_df]
    )
    lineage_exprs = {
        "stored_ends": "collect_list(stored_end)",
        "has_new_piece": "any(stored_end IS NULL)",
    }
    episodes_df = merge_intervals(
        combined_df, USER_KEYS, EPISODE_GAP, **_EPISODE_AGGREGATES, **lineage_exprs
    ).filter("has_new_piece")
    exploded_df = project(
        episodes_df, "*", any_end="explode(array_union(stored_ends, array(end_ts)))"
    )
    return derive_columns(
        exploded_df,
        readings="IF(any_end = end_ts, readings, NULL)",
        end_ts="any_end",
        date=day_of("any_end"),
    )


def keep_spikes(
    feeds: Feeds, store: Store, period: Period, every: str | None = None
) -> StreamingQuery:
    """Maintain episodes of on-time readings above `RANGE_HIGH` in `LIVE_GLUCOSE_SPIKES`, including ongoing episodes.

    A session window would emit an episode only after the one-week watermark had passed it. Instead, each batch
    sessionizes its own readings per day, merges the result with stored episodes within the session gap, and upserts
    only the episodes that changed.
    """
    high_readings_df = glucose_readings(feeds("glucose_export"), period).filter(
        f"{_IS_ON_TIME} AND glucose > {RANGE_HIGH}"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_sessionize_within_days(batch_df)) as new_episodes_df:
            changes_df = _merge_changed_episodes(
                _read_mergeable_episodes(store, new_episodes_df), new_episodes_df
            )
            upsert(store, LIVE_GLUCOSE_SPIKES, changes_df, format_batch_tag(batch_id))

    return start(
        project(high_readings_df, *USER_TS_KEYS, "glucose"),
        store,
        LIVE_GLUCOSE_SPIKES.name,
        process_batch,
        every,
    )
