"""Row operators: deduplication, top-k, ordered train/test splits and salted joins for skewed keys."""

from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame

from vitals.functions.sql import over, struct
from vitals.operators.columns import derive_columns, project, summarise

_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp_ntz"}

NUM_SALTS = 8

# A deduplication function that keeps the latest row per key: `dedup_latest` or `shared_latest`.
type Newest = Callable[[DataFrame, Sequence[str]], DataFrame]


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def dedup_latest(rows: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """Keep the row with the greatest `order` for each key. Null keys are treated as equal.

    Each task deduplicates before the shuffle, so a hot key does not skew a partition. Rows with only fixed-width
    values use a hash aggregate. Other rows require a sort, where ranking whole rows is cheaper than aggregating.
    """
    value_types = {
        column: sql_type for column, sql_type in rows.dtypes if column not in keys
    }
    if not _FIXED_WIDTH_TYPES.issuperset(value_types.values()):
        return top_rows(rows, keys, f"{order} DESC", 1, "_version").drop("_version")
    return project(
        summarise(
            rows,
            keys,
            **{column: f"max_by({column}, {order})" for column in value_types},
        ),
        *rows.columns,
    )


def shared_latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like `dedup_latest`, for non-null keys, so that several branches of a plan can reuse the result.

    Spark reuses a scan and its exchange only between identical subplans. To keep them identical, the values are packed
    into one struct to prevent column pruning, and the null filters that a later join would infer are applied up front.
    """
    value_struct = struct(*(column for column in rows.columns if column not in keys))
    non_null_df = rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return project(
        summarise(non_null_df, keys, newest=f"max_by({value_struct}, seq)"),
        *keys,
        "newest.*",
    )


def rank_rows(
    rows: DataFrame, keys: Sequence[str], order: str, rank_col: str
) -> DataFrame:
    """Add a 1-based row number per key. Intended for groups of bounded size; otherwise see `top_rows`."""
    return derive_columns(rows, **{rank_col: f"row_number() {over(keys, order)}"})


def top_rows(
    rows: DataFrame, keys: Sequence[str], order: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows per key, ranked from 1. Spark applies the limit per task before the shuffle."""
    return rank_rows(rows, keys, order, rank_col).filter(f"{rank_col} <= {limit}")


def ordered_split(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    block: str,
    order: str,
    eligible: str,
    train_share: Fraction,
) -> DataFrame:
    """Add `split`: `train` for the first `train_share` of each key's eligible rows, rounded down, and `test` for the rest.

    To avoid sorting a whole key in one task, rows are numbered within blocks and offset by the cumulative block sizes.

    Args:
        block: A non-null expression that is non-decreasing in `order`, such as a timestamp truncated to the hour.
        eligible: A SQL predicate. Rows that fail it are not counted and get a null split.
    """
    blocked_df = derive_columns(rows, _block=block, _counts=f"IF({eligible}, 1, 0)")
    block_keys = [*keys, "_block"]
    offsets_df = project(
        summarise(blocked_df, block_keys, _size="sum(_counts)"),
        *block_keys,
        _before=f"sum(_size) {over(keys, '_block')} - _size",
        _train=f"sum(_size) {over(keys)} * {train_share.numerator} DIV {train_share.denominator}",
    )
    position_expr = (
        f"_before + sum(_counts) {over(block_keys, order, 'ROWS UNBOUNDED PRECEDING')}"
    )
    split_expr = (
        f"IF(_counts = 0, NULL, IF({position_expr} <= _train, 'train', 'test'))"
    )
    return project(
        blocked_df.join(offsets_df, block_keys), *rows.columns, split=split_expr
    )


def with_salt(rows: DataFrame, row_id: str) -> DataFrame:
    """Add `_salt`, one of `NUM_SALTS` values, by hashing `row_id`, which distinguishes rows within a key."""
    return derive_columns(rows, _salt=f"pmod(hash({row_id}), {NUM_SALTS})")


def explode_salts(rows: DataFrame, salt_col: str = "_salt") -> DataFrame:
    return project(rows, "*", **{salt_col: f"explode(sequence(0, {NUM_SALTS - 1}))"})


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `lookup_df`, which has few rows per key, salting the join key to spread hot keys across tasks.

    Salting alone splits a key `NUM_SALTS` ways. It also forces a shuffle before any later operation by key, without
    which Spark would not split the partitions that are still skewed.
    """
    return (
        with_salt(rows, row_id)
        .join(explode_salts(lookup_df), [*keys, "_salt"], how)
        .drop("_salt")
    )
