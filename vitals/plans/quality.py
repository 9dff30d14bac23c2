"""Data quality checks: implausible training loads, date gaps, coverage, invalid raw rows and drift."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from vitals.functions.numbers import finite, round_half_even
from vitals.functions.sql import array, case_when, literal, struct
from vitals.functions.times import (
    parse_offset_minutes,
    parse_device_time,
    parse_local_time,
    parse_utc_time,
)
from vitals.operators import USER_KEYS, USER_DATE_KEYS
from vitals.operators.columns import (
    derive_columns,
    derive_column_once,
    to_long_format,
    project,
    summarise,
)
from vitals.operators.daily import daily_change, find_date_gaps, with_gap_after
from vitals.operators.incremental import compare_versions
from vitals.operators.rows import dedup_latest, union_by_name
from vitals.period import Period
from vitals.plans.glucose import GLUCOSE_VALUE_EXPR
from vitals.plans.integration import filter_from_start_date
from vitals.plans.meals import AMOUNTS
from vitals.plans.sleep import SLEEP_KEY
from vitals.sources.feeds import Feeds
from vitals.sources.schemas import LOADER_COLUMNS
from vitals.sources.store import Table

# Validation rules for the training load table, as (severity, column, violation condition).
LOAD_RULES = {
    "negative_tss": ("error", "tss", "< 0"),
    "negative_ctl": ("error", "ctl", "< 0"),
    "negative_atl": ("error", "atl", "< 0"),
    "high_tss": ("warning", "tss", "> 400"),
    "high_ctl": ("warning", "ctl", "> 150"),
    "high_atl": ("warning", "atl", "> 200"),
    "tsb_jump": ("warning", "tsb_change", "NOT BETWEEN -30 AND 30"),
}
MISSING_DAY_RULE = "missing_day"

# Row count and date range of a daily table.
EXTENT_AGGREGATES = {
    "row_count": "count(*)",
    "first_date": "min(date)",
    "last_date": "max(date)",
}


def _any_null_expr(*exprs: str) -> str:
    return " OR ".join(f"{expr} IS NULL" for expr in exprs)


# Reject reasons and their conditions for each feed's raw rows. The first matching reason is reported.
REJECT_REASONS = {
    "glucose_export": {
        "bad_time": _any_null_expr(parse_device_time("device_time")),
        "no_value": _any_null_expr(GLUCOSE_VALUE_EXPR),
    },
    "workouts": {"bad_time": _any_null_expr(parse_local_time("start_time_local"))},
    "watch_days": {
        "bad_time": _any_null_expr("calendar_date"),
        "no_value": _any_null_expr("stats"),
    },
    "sleeps": {
        "bad_time": _any_null_expr(
            parse_utc_time("start_utc"), parse_utc_time("end_utc")
        ),
        "bad_offset": _any_null_expr(parse_offset_minutes("timezone_offset")),
    },
    "food_diaries": {"bad_time": _any_null_expr("diary_date")},
    "journal_export": {
        "bad_time": _any_null_expr(parse_local_time("cycle_start_time")),
        "no_value": _any_null_expr("question_text", "answered_yes"),
    },
    "timed_meals": {
        "bad_time": _any_null_expr("ts"),
        "no_value": _any_null_expr(*map(finite, AMOUNTS)),
    },
}

_USER_SOURCE_KEY = ("user_id", "source")


def with_findings(training_load: DataFrame) -> DataFrame:
    """Add a `findings` array to each day: one entry per violated rule, and a `missing_day` per date in the following gap."""
    with_gaps = with_gap_after(
        derive_columns(
            training_load, tsb_change=round_half_even(daily_change("tsb"), 1)
        )
    )

    def build_finding(date_expr: str, rule: str, severity: str, value_expr: str) -> str:
        return struct(
            date=date_expr,
            rule=literal(rule),
            severity=literal(severity),
            value=value_expr,
        )

    violations_expr = array(
        f"IF({column} {condition}, {build_finding('date', rule, severity, column)}, NULL)"
        for rule, (severity, column, condition) in LOAD_RULES.items()
    )
    missing_day_expr = build_finding(
        "date_add(date, ahead)", MISSING_DAY_RULE, "warning", "double(NULL)"
    )
    gap_findings_expr = f"transform(slice(sequence(0, gap_days), 2, gap_days), ahead -> {missing_day_expr})"
    has_findings = " OR ".join(
        [
            "gap_days > 0",
            *(f"{column} {condition}" for _, column, condition in LOAD_RULES.values()),
        ]
    )
    findings_expr = f"IF({has_findings}, concat(array_compact({violations_expr}), {gap_findings_expr}), NULL)"
    return project(
        with_gaps, *training_load.drop("findings").columns, findings=findings_expr
    )


def explode_findings(df: DataFrame) -> DataFrame:
    return project(df, *USER_KEYS, "inline(findings)")


def validate_training_load(training_load: DataFrame) -> DataFrame:
    """Return one row per rule violation in a training load table, and one `missing_day` row per missing date."""
    return explode_findings(with_findings(training_load))


def summarise_load_validation(
    training_load: DataFrame, findings: DataFrame
) -> DataFrame:
    """Count days, errors and warnings per user and add a `passed` flag. Only errors fail validation."""
    return summarise(
        union_by_name(
            [
                project(training_load, *USER_KEYS),
                project(findings, *USER_KEYS, "severity"),
            ]
        ),
        USER_KEYS,
        days="count_if(severity IS NULL)",
        errors="count_if(severity = 'error')",
        warnings="count_if(severity = 'warning')",
        passed="count_if(severity = 'error') = 0",
    )


def union_source_dates(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union the (`user_id`, `date`) keys of all rows in the given tables, with the table name as `source`."""
    return union_by_name(
        project(df, *USER_DATE_KEYS, source=literal(name))
        for name, df in sources.items()
    )


def find_missing_days(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Find date gaps per user in each of the given daily tables."""
    return find_date_gaps(union_source_dates(sources), _USER_SOURCE_KEY)


def source_coverage(
    sources: Mapping[str, DataFrame],
    profiles: DataFrame,
    period: Period,
    max_missing_dates: int = 5,
) -> DataFrame:
    """Compute the date range, present and missing day counts, and earliest missing dates per user and daily table."""
    source_dates = filter_from_start_date(
        union_source_dates(sources).repartition(*USER_KEYS), profiles, period
    )
    missing_dates_expr = f"IF(gap_days > 0, sequence(date_add(date, 1), date_add(date, least(gap_days, {max_missing_dates}))), NULL)"
    return summarise(
        with_gap_after(source_dates, _USER_SOURCE_KEY),
        _USER_SOURCE_KEY,
        first_date="min(date)",
        last_date="max(date)",
        days="count(*)",
        days_missing="sum(gap_days)",
        first_missing=f"slice(sort_array(flatten(collect_list({missing_dates_expr}))), 1, {max_missing_dates})",
    )


def compute_column_completeness(daily_df: DataFrame) -> DataFrame:
    """Compute the count and percentage of non-null days per user and column, omitting a user's all-null columns."""
    metrics = [column for column in daily_df.columns if column not in USER_DATE_KEYS]
    counts = summarise(
        daily_df,
        USER_KEYS,
        days="count(*)",
        **{metric: f"count({metric})" for metric in metrics},
    )
    non_null_counts = to_long_format(counts, [*USER_KEYS, "days"], metrics).filter(
        "value > 0"
    )
    return project(
        non_null_counts,
        *USER_KEYS,
        column_name="metric",
        filled="value",
        days="days",
        filled_pct="100 * value / days",
    )


def compute_table_extents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, distinct day count and date range per user and table.

    Days are counted exactly using one bitmap per 64-day block. A distinct count on dates would shuffle every day.
    """
    indexed_rows = union_by_name(
        project(
            df,
            *USER_DATE_KEYS,
            number=str(table_index),
            block="shiftright(unix_date(date), 6)",
        )
        for table_index, df in enumerate(tables.values())
    )
    block_stats = summarise(
        indexed_rows,
        ["number", *USER_KEYS, "block"],
        **EXTENT_AGGREGATES,
        days="bit_or(1L << (unix_date(date) & 63))",
    )
    return summarise(
        derive_columns(
            block_stats, table_name=f"{array(map(literal, tables))}[number]"
        ),
        ["table_name", *USER_KEYS],
        row_count="coalesce(sum(row_count), 0)",
        day_count="coalesce(sum(bit_count(days)), 0)",
        first_date="min(first_date)",
        last_date="max(last_date)",
    )


def _count_rows_per_day(tables: Mapping[str, DataFrame]) -> DataFrame:
    return summarise(
        union_source_dates(tables), [*_USER_SOURCE_KEY, "date"], rows="count(*)"
    )


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report counts, date range and gaps in every given table, for each user who appears in at least one of them."""
    aggregates = {
        "row_count": "sum(rows)",
        "day_count": "count(*)",
        "first_date": "min(date)",
        "mark": "max(date)",
        "days_missing": "sum(gap_days)",
        "gaps": "count_if(gap_days > 0)",
        "longest_gap": "max(gap_days)",
    }
    daily_counts = with_gap_after(
        _count_rows_per_day(tables).repartition(*USER_KEYS), _USER_SOURCE_KEY
    )
    stats_map_expr = f"map_from_entries(collect_list((source, {struct(*aggregates)})))"
    user_stats = summarise(
        summarise(daily_counts, _USER_SOURCE_KEY, **aggregates),
        USER_KEYS,
        found=stats_map_expr,
    )
    user_table_pairs = project(
        user_stats, "*", table_name=f"explode({array(map(literal, tables))})"
    )
    report = project(
        user_table_pairs,
        "table_name",
        *USER_KEYS,
        **{name: f"found[table_name].{name}" for name in aggregates},
    )
    return report.fillna(0)


def find_future_dated_rows(tables: Mapping[str, DataFrame], today: date) -> DataFrame:
    """Summarise rows dated after `today` per user and table, along with the last valid date."""
    is_future = f"date > {literal(today)}"
    return summarise(
        _count_rows_per_day(tables),
        _USER_SOURCE_KEY,
        future_rows=f"sum(rows) FILTER (WHERE {is_future})",
        future_days=f"count_if({is_future})",
        first_future_date=f"min(date) FILTER (WHERE {is_future})",
        last_future_date="max(date)",
        days_ahead=f"datediff(max(date), {literal(today)})",
        last_valid_date=f"max(date) FILTER (WHERE NOT {is_future})",
    ).filter("future_days > 0")


def _build_reject_records(feed: str, df: DataFrame, reason_expr: str) -> DataFrame:
    rejected = derive_column_once(df, "reason", reason_expr).filter(
        "reason IS NOT NULL"
    )
    raw_json_expr = f"to_json({struct(*df.columns)})"
    return project(
        rejected, *LOADER_COLUMNS, "reason", table_name=literal(feed), raw=raw_json_expr
    )


def find_invalid_rows(feed: str, df: DataFrame) -> DataFrame:
    """Return a feed's invalid rows, with the reject `reason` and the `raw` row as JSON."""
    reason_expr = case_when(
        (condition, literal(reason))
        for reason, condition in REJECT_REASONS[feed].items()
    )
    return _build_reject_records(feed, df, reason_expr)


def find_feed_rejects(feeds: Feeds) -> DataFrame:
    """Return the deduplicated rejects from all feeds, including recoveries with no matching sleep record."""
    sleep_keys = project(feeds("sleeps"), *SLEEP_KEY).distinct()
    orphan_recoveries = _build_reject_records(
        "recoveries",
        feeds("recoveries").join(sleep_keys, list(SLEEP_KEY), "left_anti"),
        "'no_sleep'",
    )
    rejects = union_by_name(
        [
            *(find_invalid_rows(feed, feeds(feed)) for feed in REJECT_REASONS),
            orphan_recoveries,
        ]
    )
    return dedup_latest(rejects, ["table_name", "seq"])


def detect_table_drift(
    table: Table, stored: DataFrame, rebuilt: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return the user-days on which an incrementally maintained table differs from its full rebuild."""
    daily_drift = summarise(
        derive_columns(
            compare_versions(stored, rebuilt, table.key, tolerance),
            table_name=literal(table.name),
        ),
        ["table_name", *USER_DATE_KEYS],
        drift=case_when(
            [
                ("count(old) = 0", "'missing'"),
                ("count(new) = 0", "'extra'"),
                ("count(change) > 0", "'stale'"),
            ]
        ),
        stored_rows="count(old)",
        rebuilt_rows="count(new)",
    )
    return daily_drift.filter("drift IS NOT NULL")
