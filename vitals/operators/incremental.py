"""Incremental load logic, implemented as pure DataFrame transformations.

*Cutoffs* are (`user_id`, `cut`) rows giving the date from which a user's stored rows are replaced by incoming rows. A
null cutoff freezes the user: all stored rows are retained and none are added. For users with no cutoff row, all
incoming rows are loaded.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vitals.functions.sql import array, case_when, literal, struct
from vitals.functions.times import day_of
from vitals.operators import USER_KEYS
from vitals.operators.columns import derive_columns, project, summarise
from vitals.operators.rows import dedup_latest, explode_salts, with_salt


def high_water_mark(stored_df: DataFrame) -> DataFrame:
    """Return each user's latest stored date as `mark`."""
    return summarise(stored_df, USER_KEYS, mark="max(date)")


def lookback_cuts(stored_df: DataFrame, lookback_days: int) -> DataFrame:
    """Return cutoffs that reload each user's latest stored date and the preceding `lookback_days` days."""
    return project(
        high_water_mark(stored_df), *USER_KEYS, cut=f"date_sub(mark, {lookback_days})"
    )


def freeze_stale_users(
    cutoffs_df: DataFrame, feed_df: DataFrame, today: date
) -> DataFrame:
    """Null the cutoff of users with no data landed today, so that a stale export never overwrites stored rows."""
    current_users_df = project(
        feed_df.filter(f"{day_of('landed_at')} = {literal(today)}"),
        *USER_KEYS,
        is_current="true",
    ).distinct()
    return project(
        cutoffs_df.join(current_users_df, list(USER_KEYS), "left"),
        *USER_KEYS,
        cut="IF(is_current, cut, NULL)",
    )


def _join_cutoffs(
    df: DataFrame, cutoffs_df: DataFrame, condition: str, how: str
) -> DataFrame:
    salted_df = with_salt(df, "seq" if "seq" in df.columns else "date")
    salted_cutoffs_df = explode_salts(
        project(cutoffs_df, "cut", cut_user_id="user_id"), "cut_salt"
    )
    join_condition = expr(
        f"user_id = cut_user_id AND _salt = cut_salt AND ({condition})"
    )
    return salted_df.join(salted_cutoffs_df, join_condition, how).drop("_salt")


def get_superseded_rows(stored_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Return the stored rows dated on or after the user's cutoff."""
    return _join_cutoffs(stored_df, cutoffs_df, "date >= cut", "left_semi")


def get_retained_rows(stored_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Return the stored rows dated before the user's cutoff, or all of them if it is null or missing."""
    return _join_cutoffs(stored_df, cutoffs_df, "date >= cut", "left_anti")


def get_incremental_rows(incoming_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Return the incoming rows to load, excluding frozen users and rows dated before the user's cutoff."""
    return _join_cutoffs(
        incoming_df, cutoffs_df, "cut IS NULL OR date < cut", "left_anti"
    )


def lookback_refresh(
    stored_df: DataFrame, incoming_df: DataFrame, cutoffs_df: DataFrame
) -> DataFrame:
    """Replace stored rows with incoming rows from the cutoff onward, so that upstream deletes propagate."""
    return get_retained_rows(stored_df, cutoffs_df).unionByName(
        get_incremental_rows(incoming_df, cutoffs_df)
    )


def upsert(
    stored_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    order: str | None = "seq",
) -> DataFrame:
    """Insert or update rows by key, keeping the highest `order`. If `order` is None, `changes_df` takes precedence."""
    if order is not None:
        return dedup_latest(stored_df.unionByName(changes_df), keys, order)
    unioned_df = derive_columns(stored_df, _is_change="0").unionByName(
        derive_columns(changes_df, _is_change="1")
    )
    return dedup_latest(unioned_df, keys, "_is_change").drop("_is_change")


def compare_versions(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Diff two versions of a table, returning one row per key. Keys must be unique and non-null.

    `old` and `new` hold each side's non-key columns as a struct, or null if the key is missing on that side. `change`
    is `insert`, `delete`, `update` or null, and `changed_columns` is the sorted list of columns that differ.
    Comparison is null-safe, and doubles within the relative `tolerance` are treated as equal.
    """
    column_types = {
        name: sql_type for name, sql_type in new_df.dtypes if name not in keys
    }

    def name_if_changed(name: str) -> str:
        old_value = f"old.{name}"
        new_value = f"new.{name}"
        is_equal = f"{old_value} <=> {new_value}"
        if tolerance and column_types[name] == "double":
            is_equal += f" OR abs({old_value} - {new_value}) <= {literal(tolerance)} * greatest(abs({old_value}), abs({new_value}))"
        return f"IF({is_equal}, NULL, {literal(name)})"

    joined_df = project(old_df, *keys, old=struct(*column_types)).join(
        project(new_df, *keys, new=struct(*column_types)), list(keys), "full"
    )
    diff_df = derive_columns(
        joined_df,
        changed_columns=f"array_compact({array(map(name_if_changed, sorted(column_types)))})",
    )
    change_cases = [
        ("old IS NULL", "'insert'"),
        ("new IS NULL", "'delete'"),
        ("size(changed_columns) > 0", "'update'"),
    ]
    return derive_columns(diff_df, change=case_when(change_cases))


def compute_change_set(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes that turn `old_df` into `new_df`."""
    return project(
        compare_versions(old_df, new_df, keys).filter("change IS NOT NULL"),
        *keys,
        "change",
        "changed_columns",
        "new",
    )


def apply_change_set(
    stored_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the output of `compute_change_set`. This operation is idempotent."""
    upserts_df = project(changes_df.filter("change != 'delete'"), *keys, "new.*")
    return stored_df.join(changes_df, list(keys), "left_anti").unionByName(upserts_df)
