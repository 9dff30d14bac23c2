"""Flatten semi-structured documents stored as VARIANT."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitals.functions.sql import case_when, switch
from vitals.operators.columns import derive_columns, project
from vitals.operators.rows import union_by_name
from vitals.session import Scratch

_SCALAR_KINDS = {"STRING": "'string'", "BOOLEAN": "'boolean'"}


def object_members(variant_expr: str) -> str:
    """Return an expression that casts a VARIANT object to a map of its members; null for non-objects."""
    return f"try_cast({variant_expr} AS MAP<STRING, VARIANT>)"


def flatten_variants(
    objects_df: DataFrame, keys: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Flatten the objects in `value` to one row per non-null leaf, at any depth. Lists are treated as leaves.

    Each row has the `keys`, the leaf's dot-separated path as `field`, and its `kind`. A `number` has a `number_value`;
    a `string` or `boolean` has a `text_value`; a `list` has its full value as `content` and its length as
    `number_value`.

    Objects are exploded one level at a time, and only nested objects are kept for the next level. This handles any
    depth, allows a field to be an object in one document and a number in another, and requires no shuffle.
    """
    level_dfs = []
    objects_df = derive_columns(objects_df, field="string(NULL)")
    while not level_dfs or not objects_df.isEmpty():
        exploded_df = project(
            objects_df,
            *keys,
            "field",
            f"explode({object_members('value')}) AS (name, member)",
        )
        level_dfs.append(
            project(
                exploded_df, *keys, field="concat_ws('.', field, name)", value="member"
            )
        )
        objects_df = scratch.keep(
            level_dfs[-1].filter(f"{object_members('value')} IS NOT NULL"), dense=True
        )
    leaves_df = union_by_name(level_dfs).filter(f"{object_members('value')} IS NULL")
    with_length_df = derive_columns(
        leaves_df, length="array_size(try_cast(value AS ARRAY<VARIANT>))"
    )
    scalar_kind = switch(
        "schema_of_variant(value)", _SCALAR_KINDS, otherwise="'number'"
    )
    return project(
        derive_columns(
            with_length_df,
            kind=case_when([("length IS NOT NULL", "'list'")], scalar_kind),
        ).filter("NOT is_variant_null(value)"),
        *keys,
        "field",
        "kind",
        number_value="IF(kind = 'number', CAST(value AS DOUBLE), length)",
        text_value="IF(kind IN ('string', 'boolean'), CAST(value AS STRING), NULL)",
        content="IF(kind = 'list', value, NULL)",
    )
