"""Weight and body fat from the scale feed, where each record is a full snapshot of a user's history."""

from pyspark.sql import DataFrame

from vitals.functions.numbers import parse_decimal
from vitals.functions.sql import literal, struct
from vitals.functions.times import parse_iso_date
from vitals.operators import USER_KEYS, USER_DATE_KEYS
from vitals.operators.columns import derive_columns, project, summarise
from vitals.operators.daily import filter_dates
from vitals.operators.rows import dedup_latest
from vitals.period import Period

KILOGRAMS_PER_POUND = 0.45359237


def _parse_series_entries(series_col: str) -> str:
    entry_struct = struct(
        series=literal(series_col),
        date=parse_iso_date("entry.date_time"),
        value=parse_decimal("entry.value"),
    )
    return f"coalesce(transform({series_col}, entry -> {entry_struct}), array())"


def extract_body_series(snapshots_df: DataFrame, period: Period) -> DataFrame:
    """Return one row per snapshot (`seq`) and date with a weight, in the scale's unit, using the date's last valid entry."""
    entries_df = project(
        snapshots_df,
        *USER_KEYS,
        "seq",
        f"posexplode(concat({_parse_series_entries('body_weight')}, {_parse_series_entries('body_fat')})) AS (position, entry)",
    )
    valid_df = filter_dates(
        project(entries_df, "*", "entry.*").filter("value IS NOT NULL"),
        period.start,
        period.today,
    )
    return summarise(
        valid_df,
        [*USER_DATE_KEYS, "seq"],
        weight="max_by(value, position) FILTER (WHERE series = 'body_weight')",
        body_fat="max_by(value, position) FILTER (WHERE series = 'body_fat')",
    ).filter("weight IS NOT NULL")


def _convert_to_kilograms(daily_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    with_unit_df = daily_df.join(
        project(profiles_df, *USER_KEYS, "weight_unit"), list(USER_KEYS), "left"
    )
    weight_kg = (
        f"IF(weight_unit = 'lb', weight * {literal(KILOGRAMS_PER_POUND)}, weight)"
    )
    return derive_columns(with_unit_df, weight=weight_kg).drop("weight_unit")


def body_daily(
    body_series_df: DataFrame, profiles_df: DataFrame, period: Period
) -> DataFrame:
    """Return daily measurements from each user's latest snapshot with weights, so that source deletions propagate."""
    latest_df = dedup_latest(body_series_df.filter("size(body_weight) > 0"), USER_KEYS)
    return _convert_to_kilograms(
        extract_body_series(latest_df, period), profiles_df
    ).drop("seq")


def build_body_history(
    body_series_df: DataFrame, profiles_df: DataFrame, period: Period
) -> DataFrame:
    """Return measurements for every date in any snapshot, taken from the latest snapshot (`seq`) containing that date."""
    return _convert_to_kilograms(
        dedup_latest(extract_body_series(body_series_df, period), USER_DATE_KEYS),
        profiles_df,
    )
