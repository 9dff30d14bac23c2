"""Operators on daily tables, which hold at most one row per `user_id` and `date`."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from vitals.functions.sql import literal, over, struct
from vitals.operators import USER_KEYS, USER_DATE_KEYS
from vitals.operators.columns import derive_columns, project, summarise
from vitals.operators.rows import union_by_name

USER_DATE_WINDOW = over(USER_KEYS, "date")


def filter_dates(
    df: DataFrame, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Keep rows dated on or after `start_date` and, if it is given, on or before `end_date`."""
    end_condition = "" if end_date is None else f" AND date <= {literal(end_date)}"
    return df.filter(f"date >= {literal(start_date)}{end_condition}")


def drop_empty_days(daily_df: DataFrame) -> DataFrame:
    """Drop days on which every metric is null."""
    return daily_df.dropna(
        how="all",
        subset=[column for column in daily_df.columns if column not in USER_DATE_KEYS],
    )


def filter_trailing_period(daily_df: DataFrame, span_days: int) -> DataFrame:
    """Keep rows at most `span_days` before each user's latest date, and add `age`, the days before that date."""
    return derive_columns(
        daily_df, age=f"datediff(max(date) {over(USER_KEYS)}, date)"
    ).filter(f"age <= {span_days}")


def daily_change(column: str) -> str:
    """Return a SQL expression for a column's difference from the user's previous row."""
    return f"({column} - lag({column}) {USER_DATE_WINDOW})"


def previous_day_value(column: str) -> str:
    """Return a SQL expression for the user's value on the previous calendar day, or null if that day is missing."""
    return f"IF(lag(date) {USER_DATE_WINDOW} = date_sub(date, 1), lag({column}) {USER_DATE_WINDOW}, NULL)"


def forward_fill(column: str, trusted: str) -> str:
    """Return a SQL expression that forward-fills each user's values from rows matching the `trusted` predicate.

    Rows before the first trusted value keep their own value.
    """
    running_window = over(USER_KEYS, "date", "ROWS UNBOUNDED PRECEDING")
    return f"coalesce(last(IF({trusted}, {column}, NULL), true) {running_window}, {column})"


def join_daily_sources(
    sources: Iterable[DataFrame], *, whole: bool = False
) -> DataFrame:
    """Full outer join daily tables that have disjoint metric columns.

    Chained outer joins shuffle once per join. A union followed by one aggregation shuffles only once, and partitions
    by user, which the downstream profile join and report windows can reuse.

    Each source's metrics are packed into one struct, so shuffled rows use no space for the other sources' columns.

    Args:
        whole: Aggregate the structs and unpack them afterwards. This is cheaper per row if all columns are used, but
            prevents column pruning.
    """
    packed_dfs, field_paths = {}, {}
    for index, source_df in enumerate(sources):
        metrics, name = [
            column for column in source_df.columns if column not in USER_DATE_KEYS
        ], f"_source_{index}"
        packed_dfs[name] = project(
            source_df, *USER_DATE_KEYS, **{name: struct(*metrics)}
        )
        field_paths |= {metric: f"{name}.{metric}" for metric in metrics}
    unioned_df = union_by_name(packed_dfs.values()).repartition(*USER_KEYS)
    if whole:
        return project(
            summarise(
                unioned_df,
                USER_DATE_KEYS,
                **{name: f"max({name})" for name in packed_dfs},
            ),
            *USER_DATE_KEYS,
            **field_paths,
        )
    return summarise(
        unioned_df,
        USER_DATE_KEYS,
        **{metric: f"max({path})" for metric, path in field_paths.items()},
    )


def source_cutover(primary_df: DataFrame, fallback_df: DataFrame) -> DataFrame:
    """Return all primary rows, plus the fallback rows dated after the user's last primary row, if there is one."""
    unioned_df = union_by_name(
        [
            derive_columns(primary_df, _primary="true"),
            derive_columns(fallback_df, _primary="false"),
        ]
    )
    with_cutover_df = derive_columns(
        unioned_df, _cutover=f"max(IF(_primary, date, NULL)) {over(USER_KEYS)}"
    )
    return with_cutover_df.filter(
        "_primary OR _cutover IS NULL OR date > _cutover"
    ).drop("_primary", "_cutover")


def densify_calendar(daily_df: DataFrame, end_date: date) -> DataFrame:
    """Return a row for every date from each user's first date through `end_date`. Added rows have null metrics."""
    metrics = [column for column in daily_df.columns if column not in USER_DATE_KEYS]
    with_gaps_df = derive_columns(
        daily_df.filter(f"date <= {literal(end_date)}"),
        _days_after=f"coalesce(datediff(lead(date) {USER_DATE_WINDOW}, date) - 1, datediff({literal(end_date)}, date))",
    )
    return project(
        project(with_gaps_df, "*", _offset="explode(sequence(0, _days_after))"),
        *USER_KEYS,
        date="date_add(date, _offset)",
        **{metric: f"IF(_offset = 0, {metric}, NULL)" for metric in metrics},
    )


def with_gap_after(daily_df: DataFrame, keys: Sequence[str] = USER_KEYS) -> DataFrame:
    """Add `gap_days`, the number of missing dates before the next row with the same key; 0 on the last row."""
    return derive_columns(
        daily_df,
        gap_days=f"coalesce(datediff(lead(date) {over(keys, 'date')}, date) - 1, 0)",
    )


def find_date_gaps(daily_df: DataFrame, keys: Sequence[str] = USER_KEYS) -> DataFrame:
    """Return one row per range of missing dates. No date spine is generated, so even a gap of years costs one row."""
    gaps_df = with_gap_after(daily_df, keys).filter("gap_days > 0")
    return project(
        gaps_df,
        *keys,
        gap_start="date_add(date, 1)",
        gap_end="date_add(date, gap_days)",
        gap_days="gap_days",
    )
