"""Operators on irregular time series, keyed by `user_id` and ordered by the wall-clock column `ts`.

They work on series aggregated to one row per user and timestamp. This limits skew: even a shared account with
thousands of sensors has at most one row per timestamp, and its history is further partitioned by date.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from vitals.functions.sql import over, struct
from vitals.functions.times import day_of, epoch_seconds, interval, seconds_between
from vitals.operators import USER_KEYS, USER_DATE_KEYS
from vitals.operators.columns import derive_columns, project, summarise
from vitals.session import estimate_task_count

USER_TS_KEYS = ("user_id", "ts")

# Parquet input per task. This size holds under a million readings, which take about 100 MB to sort.
_TASK_BYTES = 4 << 20

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_NEIGHBOURS = {
    "before": f"lag(point) IGNORE NULLS {over(USER_DATE_KEYS, 'ts')}",
    "after": f"lead(point) IGNORE NULLS {over(USER_DATE_KEYS, 'ts')}",
}


def _replicate_to_prior_dates(rows: DataFrame, reach: timedelta) -> DataFrame:
    """Add `date` and replicate each row to the prior dates within `reach` of it. `_lent` is the offset in days."""
    row_date = day_of("ts")
    days_back = f"datediff({row_date}, {day_of(f'ts - {interval(reach)}')})"
    return derive_columns(
        project(rows, "*", _lent=f"explode(sequence(0, {days_back}))"),
        date=f"date_sub({row_date}, _lent)",
    )


def _apply_lookahead_windows(
    series_df: DataFrame, reach: timedelta, **window_exprs: str
) -> DataFrame:
    """Evaluate window expressions that are partitioned by user and `date` and look at most `reach` ahead.

    Rows just after midnight are replicated to the previous date so that windows can cross the partition boundary.
    """
    return (
        derive_columns(_replicate_to_prior_dates(series_df, reach), **window_exprs)
        .filter("_lent = 0")
        .drop("_lent")
    )


def _forward_max_expr(value: str, span: timedelta) -> str:
    return f"max({value}) {over(USER_DATE_KEYS, 'ts', f'RANGE BETWEEN CURRENT ROW AND {interval(span)} FOLLOWING')}"


def with_forward_max(
    series_df: DataFrame, value: str, span: timedelta, name: str
) -> DataFrame:
    """Add `date` and the maximum `value` from each timestamp to `span` later, inclusive."""
    return _apply_lookahead_windows(
        series_df, span, **{name: _forward_max_expr(value, span)}
    )


def aggregate_by_timestamp(rows: DataFrame, **aggregations: str) -> DataFrame:
    """Aggregate to one row per user, `date` and timestamp, within the user/date shuffle that the windows need anyway.

    When few rows share a timestamp, pre-aggregating only adds a shuffle and a hash table of all rows. The partition
    count is based on the input files, because Spark would use the shuffle size, which is far smaller than the sorted rows.
    """
    dated_df = (
        rows if "date" in rows.columns else derive_columns(rows, date=day_of("ts"))
    )
    return summarise(
        dated_df.repartition(estimate_task_count(rows, _TASK_BYTES), *USER_DATE_KEYS),
        [*USER_DATE_KEYS, "ts"],
        **aggregations,
    )


def aggregate_by_timestamp_with_forward_max(
    rows: DataFrame, value: str, span: timedelta, name: str, **aggregations: str
) -> DataFrame:
    """Combine `aggregate_by_timestamp` and `with_forward_max` in a single shuffle."""
    series_df = aggregate_by_timestamp(
        _replicate_to_prior_dates(rows, span).drop("_lent"),
        _highest=f"max({value})",
        **aggregations,
    )
    return (
        derive_columns(series_df, **{name: _forward_max_expr("_highest", span)})
        .filter(f"date = {day_of('ts')}")
        .drop("_highest")
    )


def with_seconds_until_next(
    series_df: DataFrame, max_duration: timedelta, name: str
) -> DataFrame:
    """Add `date` and the number of seconds until the user's next timestamp, capped at `max_duration`."""
    until_next = seconds_between("ts", f"lead(ts) {over(USER_DATE_KEYS, 'ts')}")
    return _apply_lookahead_windows(
        series_df,
        max_duration,
        **{name: f"least({until_next}, {int(max_duration.total_seconds())})"},
    )


def asof_nearest(
    series_df: DataFrame, value_cols: Sequence[str], *, is_probe: str, is_point: str
) -> DataFrame:
    """As-of join each probe to the user's `nearest` point (`ts` and `value_cols`), in either direction at any distance.

    Probes and points are rows of the same series, and a row may be both. Ties go to the earlier point, and `nearest`
    is null for users without points.

    The first pass finds neighbours within each day. Only rows still missing a neighbour (each day's first and last
    point and the probes outside them) are then windowed over the user's full history.
    """
    dated_df = (
        series_df
        if "date" in series_df.columns
        else derive_columns(series_df, date=day_of("ts"))
    )
    point_expr = f"IF({is_point}, {struct('ts', *value_cols)}, NULL)"
    within_day_df = derive_columns(
        project(dated_df, *USER_DATE_KEYS, "ts", is_probe=is_probe, point=point_expr),
        **_NEIGHBOURS,
    )
    # Rows with both neighbours stay in their date partition, where the second pass is a no-op; the rest get a null date.
    missing_neighbour = "before IS NULL OR after IS NULL"
    rekeyed_df = derive_columns(
        within_day_df.filter(f"is_probe OR {missing_neighbour}"),
        date=f"IF({missing_neighbour}, NULL, date)",
    )
    resolved_df = derive_columns(
        rekeyed_df,
        **{
            side: f"coalesce(point, {side}, {expr})"
            for side, expr in _NEIGHBOURS.items()
        },
    )
    nearest_expr = "IF(before IS NULL OR after.ts - ts < ts - before.ts, after, before)"
    return project(resolved_df.filter("is_probe"), *USER_TS_KEYS, nearest=nearest_expr)


def summarise_after_events(
    events_df: DataFrame, series_df: DataFrame, span: timedelta, **aggregations: str
) -> DataFrame:
    """For each distinct event time, aggregate the user's series from that time to `span` later, inclusive.

    The range join runs as an equi-join on time buckets of length `span`, so each event is compared with only two buckets.
    Aggregations can refer to the series timestamp as `instant_ts`. Events with no matching rows are dropped.
    """
    bucket = f"floor({epoch_seconds('ts')} / {int(span.total_seconds())})"
    probes_df = project(
        project(events_df, *USER_TS_KEYS).distinct(),
        "*",
        _block=f"explode(array({bucket}, {bucket} + 1))",
    )
    points_df = derive_columns(series_df, _block=bucket).withColumnRenamed(
        "ts", "instant_ts"
    )
    joined_df = probes_df.join(points_df, [*USER_KEYS, "_block"]).filter(
        f"instant_ts BETWEEN ts AND ts + {interval(span)}"
    )
    return summarise(joined_df, USER_TS_KEYS, **aggregations)


def merge_intervals(
    intervals_df: DataFrame, keys: Sequence[str], gap: timedelta, **aggregations: str
) -> DataFrame:
    """Merge each key's intervals (`start_ts`, `end_ts`) that overlap or are less than `gap` apart.

    Merging is associative, so it can be applied per day and then per user, or batch by batch.
    """
    max_prior_end = f"max(end_ts) {over(keys, 'start_ts', _PRECEDING_ROWS_FRAME)}"
    flagged_df = derive_columns(
        intervals_df, _opens=f"IF(start_ts < {max_prior_end} + {interval(gap)}, 0, 1)"
    )
    sessionised_df = derive_columns(
        flagged_df, _run=f"sum(_opens) {over(keys, 'start_ts')}"
    )
    return summarise(
        sessionised_df,
        [*keys, "_run"],
        start_ts="min(start_ts)",
        end_ts="max(end_ts)",
        **aggregations,
    ).drop("_run")
