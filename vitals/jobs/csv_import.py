"""Import folders of CSV files with schema inference.

Each file starts with a header row, which may list columns in any order and omit some. Types are inferred from all rows.
Empty cells are read as null and whitespace is not trimmed.
"""

import logging
from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame

from vitals.functions.sql import array, literal, quoted, struct
from vitals.operators.columns import derive_columns, project, summarise
from vitals.operators.inference import SQL_TYPES, common_type_mask, type_from_mask
from vitals.operators.rows import salted_join, union_by_name
from vitals.session import Scratch, run_concurrently
from vitals.sources.csv_records import (
    has_cells_beyond,
    header_cells_expr,
    read_records,
    parse_cells,
)
from vitals.sources.schemas import (
    create_empty_df,
    create_df_from_records,
    columns_of_type,
)
from vitals.sources.store import CommitLog, Store, Table

logger = logging.getLogger(__name__)

COLUMN_REPORT_SCHEMA = {
    **columns_of_type("STRING", "table_name column_name column_type"),
    **columns_of_type("BIGINT", "conflicting_files row_count filled"),
    **columns_of_type("DOUBLE", "low high"),
    **columns_of_type("TIMESTAMP_NTZ", "earliest latest"),
}

# The report columns that hold the min and max values for each inferred type.
_MIN_MAX_FIELDS = {
    **dict.fromkeys(("bigint", "double"), ("low", "high")),
    **dict.fromkeys(("date", "timestamp"), ("earliest", "latest")),
}


def column_report_table(name: str) -> Table:
    """Return the table definition for an imported table's column report."""
    return Table(
        f"import_columns_{name}",
        COLUMN_REPORT_SCHEMA,
        ("position",),
        None,
        bookkeeping={"position": "INT"},
    )


def type_conflicts_table(name: str) -> Table:
    """Return the table definition for the report of files whose inferred column type differs from the merged type."""
    columns = columns_of_type("STRING", "file column_name file_type column_type")
    return Table(
        f"import_conflicts_{name}", columns, key=("file", "column_name"), partition=None
    )


def _imported_table(name: str, column_types: Iterable[tuple[str, str]]) -> Table:
    return Table(
        f"imported_{name}",
        {column: SQL_TYPES[type_name] for column, type_name in column_types},
        key=(),
        partition=None,
    )


def read_imported(store: Store, name: str) -> DataFrame:
    """Read an imported table using its stored inferred schema, which persists across sessions."""
    schema_df = (
        store.read_stored(column_report_table(name))
        .orderBy("position")
        .select("column_name", "column_type")
    )
    return store.read(_imported_table(name, schema_df.collect()))


def _disambiguate_headers(headers: Iterable[str]) -> Iterator[str]:
    """Append underscores to headers that differ from an earlier one only by case, since Spark is case-insensitive."""
    seen = set()
    for name in headers:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        yield name


def _read_headers_and_rows(
    store: Store, folder: str, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return one DataFrame with the `headers` of each `file`, and one with the `cells` of each data row.

    Blank or duplicate headers are suffixed with their position. A row wider than the widest header gets its raw text
    appended as an extra cell, so that it can be detected later.
    """
    records = read_records(store.spark, folder, scratch)
    if truncated_file := records.files.filter("cut_off").first():
        raise ValueError(f"{truncated_file.file} ends inside a quoted cell")
    block_starts_df = summarise(records.texts, ["file", "block"], line="min(line)")
    header_lines_df = scratch.keep(
        summarise(block_starts_df, ["file"], line="min_by(line, block)").select("line")
    )
    suffixed_name = "concat(IF(name = '', 'column', name), '_', at + 1)"
    unique_names = f"transform(names, (name, at) -> IF(name = '' OR array_position(names, name) <= at, {suffixed_name}, name))"
    raw_headers_df = derive_columns(
        records.texts.join(header_lines_df, "line", "left_semi"),
        names=header_cells_expr("text"),
    )
    headers_df = scratch.keep(project(raw_headers_df, "file", headers=unique_names))
    max_columns = (
        summarise(headers_df, [], width="max(size(headers))").first().width or 1
    )
    rows_df = records.texts.join(header_lines_df, "line", "left_anti")
    parsed_df = parse_cells(
        derive_columns(
            rows_df, surplus=f"IF({has_cells_beyond('text', max_columns)}, text, NULL)"
        ),
        max_columns,
    )
    return headers_df, derive_columns(parsed_df, cells="array_append(cells, surplus)")


def _infer_types_by_file(headers_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Compute the type bitmask (`fit`) per `file` and `position`. Values beyond the last header have a null `header`."""
    cells_df = project(rows_df, "file", "posexplode(cells) AS (position, cell)")
    type_masks_df = summarise(
        cells_df, ["file", "position"], fit=common_type_mask("cell")
    ).filter("fit IS NOT NULL")
    header_positions_df = project(
        headers_df, "file", "posexplode(headers) AS (position, header)"
    )
    return header_positions_df.join(type_masks_df, ["file", "position"], "full")


def _write_typed_table(
    store: Store,
    table: Table,
    types_by_header: dict[str, str],
    headers_df: DataFrame,
    rows_df: DataFrame,
) -> list[dict]:
    """Cast and write the rows, and return the per-column statistics observed during the write."""
    positions_df = project(
        headers_df,
        "file",
        at=array(
            f"int(array_position(headers, {literal(h)})) - 1" for h in types_by_header
        ),
    )
    cast_exprs = {
        name: f"CAST(nullif(get(cells, at[{position}]), '') AS {sql_type})"
        for position, (name, sql_type) in enumerate(table.columns.items())
    }
    stat_exprs = {}
    for name, type_name in zip(
        map(quoted, table.columns), types_by_header.values(), strict=True
    ):
        min_max_exprs = dict(
            zip(
                _MIN_MAX_FIELDS.get(type_name, ()),
                (f"min({name})", f"max({name})"),
                strict=False,
            )
        )
        stat_exprs[str(len(stat_exprs))] = struct(
            row_count="count(*)", filled=f"count({name})", **min_max_exprs
        )
    store.write(
        table,
        project(salted_join(rows_df, positions_df, ["file"], "line"), **cast_exprs),
        observe=stat_exprs,
    )
    return list(store.metrics(table).values())


def _write_column_report(
    store: Store,
    name: str,
    column_types: list[tuple[str, str]],
    column_stats: list[dict],
) -> None:
    conflicts_table = type_conflicts_table(name)
    records = []
    for (column, type_name), conflict_count, stats in zip(
        column_types,
        store.metrics(conflicts_table).get("files", ()),
        column_stats,
        strict=True,
    ):
        if conflict_count:
            logger.warning(
                "%s.%s is %s, but not in %d files: see %s.",
                name,
                column,
                type_name,
                conflict_count,
                conflicts_table.name,
            )
        metadata = {
            "table_name": name,
            "column_name": column,
            "column_type": type_name,
            "position": len(records),
        }
        records.append({**metadata, "conflicting_files": conflict_count, **stats})
    store.write(
        column_report_table(name),
        create_df_from_records(
            store.spark, column_report_table(name).stored_columns, records
        ),
    )


def import_folder(store: Store, name: str, folder: str) -> None:
    """Overwrite the named imported table with all rows under a folder, and write its column and type conflict reports.

    Raises:
        ValueError: If a file ends inside a quoted cell or has a value beyond its last header. Nothing is written.
    """
    with Scratch(store.spark, "csv-import") as scratch:
        headers_df, rows_df = _read_headers_and_rows(store, folder, scratch)
        type_masks_df = scratch.keep(_infer_types_by_file(headers_df, rows_df))
        merged_df = summarise(
            type_masks_df,
            ["header"],
            position="min(position)",
            fit="bit_and(fit)",
            example="min(file)",
        )
        schema_df = derive_columns(merged_df, column_type=type_from_mask("fit")).drop(
            "fit"
        )
        inferred_columns = sorted(
            schema_df.collect(),
            key=lambda column: (column.position, column.header or ""),
        )
        if ragged_files := [
            column.example for column in inferred_columns if column.header is None
        ]:
            raise ValueError(
                f"{ragged_files[0]} has a row with more cells than its header"
            )
        types_by_header = {
            column.header: column.column_type for column in inferred_columns
        }
        table = _imported_table(
            name,
            zip(
                _disambiguate_headers(types_by_header),
                types_by_header.values(),
                strict=True,
            ),
        )
        column_stats = (
            _write_typed_table(store, table, types_by_header, headers_df, rows_df)
            if types_by_header
            else []
        )

        file_types_df = project(
            type_masks_df.filter("fit IS NOT NULL"),
            "file",
            "header",
            file_type=type_from_mask("fit"),
        )
        conflicts_df = derive_columns(
            file_types_df.join(schema_df, "header").filter("file_type != column_type"),
            column_name="header",
        )
        conflict_counts = array(
            f"count_if(column_name = {literal(header)})" for header in types_by_header
        )
        store.write(
            type_conflicts_table(name),
            conflicts_df,
            observe={"files": conflict_counts} if types_by_header else None,
        )
    _write_column_report(
        store,
        name,
        list(zip(table.columns, types_by_header.values(), strict=True)),
        column_stats,
    )


def import_folders(store: Store, root: str) -> DataFrame:
    """Import each subfolder as a table of the same name, and return the combined column report."""
    names = CommitLog(store.spark, root).subfolders()
    run_concurrently(
        store.spark,
        *(partial(import_folder, store, name, f"{root}/{name}") for name in names),
    )
    return union_by_name(
        [
            create_empty_df(store.spark, COLUMN_REPORT_SCHEMA),
            *(store.read(column_report_table(name)) for name in names),
        ]
    )
