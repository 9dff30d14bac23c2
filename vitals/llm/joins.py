"""Join helpers for large DataFrames with skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    desc,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from vitals.llm.frames import temp_column_name

_HOT_KEYS = 10_000
_HOT_KEY_MIN_ROWS = 1_000
_BITMAPS, _BITMAP_BYTES = 1 << 14, 1 << 9


def skew_lookup_join(
    rows: DataFrame,
    key: Column,
    spread: Column,
    lookup: DataFrame,
    lookup_key: str,
    uses: str,
    name: str,
) -> DataFrame:
    """Left join `lookup` on `key` (null-safe), adding the matching row as the struct column `name`, or null if none.

    `lookup` must have one row per key, with the key's frequency in `rows` in its `uses` column. Lookup rows for up to
    10,000 of the hottest keys are broadcast, and the matching input rows are salted with `spread`, such as an id, so
    they do not all land in one task. Every other key has fewer than 1,000 rows or under 0.01% of the total, and goes
    through a regular join.
    """
    hot_column = temp_column_name()
    cold_column = temp_column_name()
    hot_keys = (
        lookup.filter(col(uses) >= _HOT_KEY_MIN_ROWS)
        .orderBy(desc(uses), lookup_key)
        .limit(_HOT_KEYS)
    )
    hot_lookup = broadcast(hot_keys.select(struct("*").alias(hot_column)))
    hot_joined = rows.join(
        hot_lookup, key.eqNullSafe(col(hot_column)[lookup_key]), "left"
    )
    # xxhash64 ignores nulls, so rows with no broadcast match are unsalted and hash the same as their lookup row.
    salted_hash = xxhash64(key, when(col(hot_column).isNotNull(), spread))
    cold_key = col(cold_column)[lookup_key]
    join_condition = key.eqNullSafe(cold_key) & (salted_hash == xxhash64(cold_key))
    joined = hot_joined.join(
        lookup.select(struct("*").alias(cold_column)), join_condition, "left"
    )
    return joined.withColumn(name, coalesce(hot_column, cold_column)).drop(
        hot_column, cold_column
    )


def skew_inner_join(
    rows: DataFrame, lookup: DataFrame, key: str, uses: str, spread: str
) -> DataFrame:
    """Inner join `lookup` on `key` using `skew_lookup_join`, omitting the lookup table's `uses` column."""
    match_column = temp_column_name()
    matched = skew_lookup_join(
        rows, col(key), col(spread), lookup, key, uses, match_column
    ).filter(col(match_column).isNotNull())
    return matched.withColumns(
        {name: col(match_column)[name] for name in lookup.drop(key, uses).columns}
    ).drop(match_column)


def prefilter_by_keys(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose `key` may be in `lookup`, to reduce the shuffle in a subsequent join.

    Key hashes are recorded in broadcast bitmaps totalling 8 MB. There are no false negatives; more keys only raise the
    false positive rate.
    """
    bucket_column = temp_column_name()
    bit_column = temp_column_name()
    bitmap_column = temp_column_name()
    hash_columns = {
        bucket_column: pmod(xxhash64(key), lit(_BITMAPS)),
        bit_column: pmod(F.hash(key), lit(8 * _BITMAP_BYTES)),
    }
    bitmap_agg = substring(
        bitmap_construct_agg(col(bit_column).cast("long")), 1, _BITMAP_BYTES
    )
    bitmaps = (
        lookup.select(key)
        .withColumns(hash_columns)
        .repartition(bucket_column)
        .groupBy(bucket_column)
        .agg(bitmap_agg.alias(bitmap_column))
    )
    byte = conv(
        F.hex(substring(bitmap_column, shiftright(bit_column, 3) + 1, lit(1))), 16, 10
    ).cast("int")
    joined = rows.withColumns(hash_columns).join(broadcast(bitmaps), bucket_column)
    return joined.filter(getbit(byte, col(bit_column) % 8) == 1).drop(
        bucket_column, bit_column, bitmap_column
    )
