"""CSV interchange: a dialect that round-trips arbitrary text, and a reader for exports from other systems."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, from_csv, inline

from vitals.functions.sql import array, case_when, literal, struct
from vitals.operators.columns import (
    Columns,
    derive_columns,
    project,
    require_columns,
    summarise,
)
from vitals.operators.rows import salted_join
from vitals.session import Scratch, materialize
from vitals.sources.csv_records import (
    NO_NULL_MARKER,
    CsvRecords,
    header_cells_expr,
    read_records,
    parse_cells,
)
from vitals.sources.schemas import to_ddl

_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}

# A null is written as an empty cell and an empty string as `""`.
WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

READ_OPTIONS = {**_DIALECT, "multiLine": True, "nullValue": NO_NULL_MARKER}

# Spark's default input split size per task.
TASK_BYTES = 128 << 20

# Broadcast per-file metadata for up to this many files to avoid shuffling their rows.
_MAX_BROADCAST_FILES = 50_000


def write_csv(
    df: DataFrame, folder: str, columns: Columns, mode: str = "error"
) -> None:
    """Write the declared columns, in the declared order, with a header. `mode` is Spark's save mode."""
    require_columns(df, columns, f"the CSV files in {folder}")
    df.select(*columns).write.options(**WRITE_OPTIONS).csv(folder, mode)


def _parse_typed_rows(records: CsvRecords, columns: Columns) -> DataFrame:
    """Parse records into typed rows, validating each file's first line against the declared header."""
    if truncated_file := records.files.filter("cut_off").orderBy("file").first():
        raise ValueError(f"{truncated_file.file} ends inside a quoted cell")
    flagged_df = records.texts.join(
        project(records.files, line="first_line", is_header="true"), "line", "left"
    )
    header_matches = f"{header_cells_expr('lower(text)')} = {array(literal(name.lower()) for name in columns)}"
    error_expr = (
        "raise_error(concat('CSV header does not conform to the schema in ', file))"
    )
    data_df = flagged_df.filter(
        case_when(
            [("is_header IS NULL", "true"), (header_matches, "false")], error_expr
        )
    )
    parsed = from_csv(
        "text",
        to_ddl(columns),
        {"escape": '"', "nullValue": NO_NULL_MARKER, "mode": "FAILFAST"},
    )
    return data_df.select(inline(F.array(parsed)))


def read_csv(
    spark: SparkSession,
    folder: str,
    columns: Columns,
    task_bytes: int = TASK_BYTES,
    keep_in: Scratch | None = None,
) -> DataFrame:
    """Read files written by `write_csv`. A header mismatch or a cell of the wrong type fails the read.

    Cells may contain line breaks, so Spark's reader cannot split a file across tasks. It is used only for files of up
    to `task_bytes`, a threshold that affects performance but not the result. Larger files are split into records and
    parsed in parallel; their rows are materialized in the shared folder, either permanently or in `keep_in`.
    """
    reader = spark.read.options(
        **READ_OPTIONS, enforceSchema=False, mode="FAILFAST", recursiveFileLookup=True
    )
    small_files_df = reader.csv(folder, to_ddl(columns)).filter(
        f"_metadata.file_size <= {task_bytes}"
    )
    file_sizes_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True
    ).select("length")
    if file_sizes_df.filter(f"length > {task_bytes}").isEmpty():
        return small_files_df
    with Scratch(spark, "csv-records") as scratch:
        large_files_df = _parse_typed_rows(
            read_records(spark, folder, scratch, above_bytes=task_bytes), columns
        )
        return small_files_df.unionByName(
            materialize(large_files_df, "csv-rows", keep_in)
        )


def _detect_file_headers(records: CsvRecords, headers: list[str]) -> DataFrame:
    """Return each `file` with its `header` (the first record matching the most `headers`) and its `problem`, if any."""
    expected_headers = array(map(literal, headers))
    candidates_df = records.texts.filter(
        " OR ".join(f"contains(text, {literal(header)})" for header in headers)
    )
    cells_df = derive_columns(candidates_df, cells=header_cells_expr("text"))
    sort_key = struct(
        lacking=f"size(array_except({expected_headers}, cells))",
        block="block",
        line="line",
        cells="cells",
    )
    headers_df = records.files.join(
        summarise(cells_df, ["file"], header=f"min({sort_key})"), "file", "left"
    )
    missing_headers = f"array_except({expected_headers}, nvl(header.cells, array()))"
    problem_cases = [
        ("cut_off", "'ends inside a quoted cell'"),
        (
            f"size({missing_headers}) > 0",
            f"concat('lacks the columns ', array_join({missing_headers}, ', '))",
        ),
    ]
    return project(headers_df, "file", "header", problem=case_when(problem_cases))


def join_file_metadata(
    df: DataFrame, metadata_df: DataFrame, file_count: int, row_id: str
) -> DataFrame:
    """Join rows to metadata that has one row per `file`, using a broadcast or salted join depending on `file_count`.

    `row_id` distinguishes the rows within a file and is used for salting.
    """
    if file_count <= _MAX_BROADCAST_FILES:
        return df.join(broadcast(metadata_df), "file")
    return salted_join(df, metadata_df, ["file"], row_id)


def scan_by_header(
    spark: SparkSession,
    folder: str,
    columns: Columns,
    headers: Mapping[str, str],
    scratch: Scratch,
    only: Collection[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read exports whose files may each start with a preamble and order their columns differently.

    Spark's CSV reader supports neither, and cannot split a file with multiline cells. The files are therefore split
    into records first, and each file's column positions are joined to its rows. Cells that cannot be cast to their
    declared type become null.

    Args:
        headers: Maps a declared column name to its header in the files, where the two differ.
        only: The files to read, as for `read_records`.

    Returns:
        The rows with their source `file`, and each rejected `file` with its `problem`.
    """
    header_by_column = {name: headers.get(name, name) for name in columns}
    records = read_records(spark, folder, scratch, only)
    headers_df = scratch.keep(
        _detect_file_headers(records, list(header_by_column.values()))
    )
    file_count, width = summarise(
        headers_df, [], files="count(*)", width="nvl(max(array_size(header.cells)), 1)"
    ).first()
    positions = array(
        f"int(array_position(header.cells, {literal(header)})) - 1"
        for header in header_by_column.values()
    )
    valid_files_df = project(
        headers_df.filter("problem IS NULL"),
        "file",
        at=positions,
        top="(header.block, header.line)",
    )
    data_df = join_file_metadata(
        records.texts, valid_files_df, file_count, "line"
    ).filter("(block, line) > top")
    cell_exprs = {
        name: f"cells[at[{position}]]" for position, name in enumerate(columns)
    }
    untyped_df = project(
        parse_cells(project(data_df, "file", "at", "text"), width), "file", **cell_exprs
    )
    # Concatenated exports repeat their header row.
    is_header = " AND ".join(
        f"{name} <=> {literal(header)}" for name, header in header_by_column.items()
    )
    cast_exprs = {
        name: f"try_cast({name} AS {sql_type})" for name, sql_type in columns.items()
    }
    rejected_files_df = headers_df.filter("problem IS NOT NULL").select(
        "file", "problem"
    )
    return (
        project(untyped_df.filter(f"NOT ({is_header})"), "file", **cast_exprs),
        rejected_files_df,
    )


def read_by_header(
    spark: SparkSession,
    folder: str,
    columns: Columns,
    headers: Mapping[str, str],
    scratch: Scratch,
) -> DataFrame:
    """Read the declared columns with `scan_by_header`, failing if any file is rejected.

    Raises:
        ValueError: If a file is missing one of the columns, or ends inside a quoted cell.
    """
    df, rejected_files_df = scan_by_header(spark, folder, columns, headers, scratch)
    if rejected_file := rejected_files_df.orderBy("file").first():
        raise ValueError(f"{rejected_file.file} {rejected_file.problem}")
    return df.drop("file")
