"""Parse and export spreadsheet grids: arrays of string rows that start with a header row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from vitals.functions.formatting import (
    cast_number_to_string,
    casts_without_exponent,
    format_plain_decimal,
)
from vitals.functions.sql import array, literal, struct
from vitals.operators import USER_KEYS
from vitals.operators.columns import derive_columns, derive_column_once, project
from vitals.operators.daily import USER_DATE_WINDOW


def parse_grids(
    sheets_df: DataFrame, passthrough_columns: Sequence[str], headers: Mapping[str, str]
) -> DataFrame:
    """Explode each `grid` into its data rows, numbered by `grid_row`, with one column per requested header.

    Column order may differ between grids. Empty cells, missing cells and missing columns all yield null.
    """
    header_indices = {
        name: f"int(array_position(get(grid, 0), {literal(header)})) - 1"
        for name, header in headers.items()
    }
    indexed_df = project(sheets_df, *passthrough_columns, "grid", **header_indices)
    data_rows_df = project(
        indexed_df,
        *passthrough_columns,
        *header_indices,
        "posexplode(grid) AS (grid_row, cells)",
    ).filter("grid_row > 0")
    return project(
        data_rows_df,
        *passthrough_columns,
        "grid_row",
        **{name: f"nullif(get(cells, {name}), '')" for name in headers},
    )


def format_doubles(df: DataFrame, *, by_column: bool = False) -> DataFrame:
    """Format double columns as strings in plain decimal notation, as spreadsheets expect.

    They are formatted as one array, because an expression per column generates a method too large for the JVM to
    compile.

    Args:
        by_column: Cast each column separately, and use the interpreted array path only for the rare rows where a cast
            would produce scientific notation. This is faster when long methods are split, as under `lean_tasks`.
    """
    double_columns = [name for name, sql_type in df.dtypes if sql_type == "double"]
    if not double_columns:
        return df
    formatted_array = f"transform({array(double_columns)}, number -> {format_plain_decimal('number')})"
    cell_exprs = {
        name: f"_texts[{position}]" for position, name in enumerate(double_columns)
    }
    if by_column:
        df, formatted_array = (
            derive_columns(df, _plain=casts_without_exponent(double_columns)),
            f"IF(_plain, NULL, {formatted_array})",
        )
        cell_exprs = {
            name: f"IF(_plain, {cast_number_to_string(name)}, {expr})"
            for name, expr in cell_exprs.items()
        }
    return derive_columns(
        derive_column_once(df, "_texts", formatted_array), **cell_exprs
    ).drop("_plain", "_texts")


def export_grids(daily_df: DataFrame) -> DataFrame:
    """Convert each user's daily table to (`sheet_row`, `cells`) rows: a header in row 1, then data in date order."""
    columns = [name for name in daily_df.columns if name not in USER_KEYS]
    cells = array(f"coalesce(CAST({name} AS STRING), '')" for name in columns)
    numbered_df = project(
        format_doubles(
            derive_columns(daily_df, sheet_row=f"row_number() {USER_DATE_WINDOW} + 1")
        ),
        *USER_KEYS,
        "sheet_row",
        cells=cells,
    )
    header_row = struct(sheet_row="1", cells=array(map(literal, columns)))
    data_row = struct("sheet_row", "cells")
    return project(
        numbered_df,
        *USER_KEYS,
        f"inline(IF(sheet_row = 2, array({header_row}, {data_row}), array({data_row})))",
    )
