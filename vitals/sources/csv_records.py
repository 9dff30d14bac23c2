"""Split CSV files with multiline cells into records, so that a large file can be read in parallel.

Spark's own reader assigns such a file to a single task, because a line alone does not show whether it starts inside a
quoted cell. However, its final quote state can be computed for both cases: `opens` is true if it ends inside quotes
when starting outside, and `stays` if it ends inside quotes when starting inside. These state transitions compose, so a
prefix scan over the lines of each block, and then over the blocks of each file, finds every record boundary.

Lines end in LF or CRLF. A quote opens a quoted cell only at the start of a cell, and is escaped by doubling inside one.
"""

import uuid
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, xxhash64

from vitals.functions.sql import literal, regexp_full_match, over
from vitals.operators.columns import derive_columns, project, summarise
from vitals.session import Scratch

_UNCLOSED_CELL_PATTERN = '"(?:[^"]++|"")*+'
_CELL_PATTERN = f'{_UNCLOSED_CELL_PATTERN}"[^,]*+|[^",][^,]*+|'
_ENDS_IN_QUOTES_PATTERN = f"(?:(?:{_CELL_PATTERN}),)*+{_UNCLOSED_CELL_PATTERN}"

_BLOCK_KEY = ("file", "block")
_QUOTE_STATE_COLUMNS = ("from_outside", "split_outside", "from_inside", "split_inside")
_SO_FAR = "ROWS UNBOUNDED PRECEDING"
_BEFORE = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# Broadcast metadata for up to this many blocks to avoid shuffling the lines.
_MAX_BROADCAST_BLOCKS = 50_000

# Spark also reads `""` as null unless the null marker is set to another value. Empty cells stay null either way.
NO_NULL_MARKER = uuid.uuid4().hex


@dataclass(frozen=True)
class CsvRecords:
    """The file metadata and unparsed records of a folder of CSV files.

    Attributes:
        files: Each non-empty `file`, its `first_line`, and whether it is truncated inside a quoted cell (`cut_off`).
        texts: The `file`, `block`, `line` and `text` of every non-blank record, excluding truncated files. `block` and
            `line` order the records within a file, and `line` is unique across all records.
    """

    files: DataFrame
    texts: DataFrame


def _accumulate_quote_state(
    transitions_df: DataFrame, partition_keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add whether each row ends inside quotes, for both initial states of its partition: `from_outside`, `from_inside`.

    Most transitions preserve or flip the state, so the parity of the flip count determines it. A transition with the
    same result for both input states resets it.
    """
    running_window = over(partition_keys, order_by, _SO_FAR)
    flips_df = derive_columns(
        transitions_df, flips=f"count_if(opens AND NOT stays) {running_window}"
    )
    resets_df = derive_columns(
        flips_df,
        anew=f"last(IF(opens = stays, int(opens) + flips, NULL), true) {running_window}",
    )
    return derive_columns(
        resets_df,
        from_outside="(flips + nvl(anew, 0)) % 2 = 1",
        from_inside="(flips + nvl(anew, 1)) % 2 = 1",
    )


def _accumulate_block_quote_state(lines_df: DataFrame) -> DataFrame:
    """Compute the same states as `_accumulate_quote_state` over the lines of each block, without a shuffle.

    Runs in the task that reads the block's lines in order. Also adds `split_outside` and `split_inside`: whether the
    line is part of a multiline record, for each initial state.
    """

    def compute_quote_states(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        last_block, carried_states = None, [False, True]
        for batch in batches:
            block, opens, stays = (
                column.to_numpy(zero_copy_only=False) for column in batch
            )
            is_block_start = np.append(True, block[1:] != block[:-1])
            flips = np.cumsum(opens & ~stays)
            reset_index = np.maximum.accumulate(
                np.where(is_block_start | (opens == stays), np.arange(len(block)), 0)
            )
            states = []
            for initial_state in (False, True):
                start_states = np.full(len(block), initial_state)
                start_states[0] = (
                    carried_states[initial_state]
                    if block[0] == last_block
                    else initial_state
                )
                ends_inside = np.where(start_states, stays, opens)[reset_index] ^ (
                    (flips - flips[reset_index]) % 2 == 1
                )
                states += [
                    ends_inside,
                    ends_inside
                    | np.where(is_block_start, start_states, np.roll(ends_inside, 1)),
                ]
                carried_states[initial_state] = ends_inside[-1]
            last_block = block[-1]
            yield pa.StructArray.from_arrays(states, list(_QUOTE_STATE_COLUMNS))

    states_udf = arrow_udf(
        compute_quote_states,
        ", ".join(f"{name} BOOLEAN" for name in _QUOTE_STATE_COLUMNS),
    ).asNondeterministic()
    return lines_df.withColumn(
        "states", states_udf(xxhash64(*_BLOCK_KEY), "opens", "stays")
    ).select(*lines_df.columns, "states.*")


def _blocks(lines_df: DataFrame) -> DataFrame:
    """Return one row per block, flagging whether it starts `inside` a record.

    If it does, `home` is the block where that record starts and `closing_line` is its last line, if in this block.
    """
    transitions_df = summarise(
        lines_df,
        _BLOCK_KEY,
        first_line="min(line)",
        closing_line="min(IF(stays, NULL, line))",
        opens="max_by(from_outside, line)",
        stays="max_by(from_inside, line)",
    )
    end_states_df = _accumulate_quote_state(transitions_df, ["file"], "block")
    start_states_df = derive_columns(
        end_states_df, inside=f"lag(from_outside, 1, false) {over(['file'], 'block')}"
    )
    return project(
        start_states_df,
        *_BLOCK_KEY,
        "first_line",
        "inside",
        "closing_line",
        home=f"max(IF(inside AND closing_line IS NULL, NULL, block)) {over(['file'], 'block', _BEFORE)}",
        cut_off=f"max_by(from_outside, block) {over(['file'])}",
    )


def _reassemble_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate lines into records, first reassigning continuation lines to the block where their record starts."""
    partition_keys = ("file", "piece")
    reassigned_df = derive_columns(
        lines_df, piece="IF(inside AND line <= nvl(closing_line, line), home, block)"
    )
    states_df = _accumulate_quote_state(reassigned_df, partition_keys, "block, line")
    numbered_df = derive_columns(
        states_df,
        record=f"count_if(NOT from_outside) {over(partition_keys, 'block, line', _BEFORE)}",
    )
    grouped_df = summarise(
        numbered_df,
        [*partition_keys, "record"],
        parts="sort_array(collect_list(struct(block, line, text)))",
    )
    return project(
        grouped_df,
        "file",
        block="parts[0].block",
        line="parts[0].line",
        text=r"array_join(parts.text, '\n')",
    )


def read_records(
    spark: SparkSession,
    folder: str,
    scratch: Scratch,
    only: Collection[str] | None = None,
    above_bytes: int = 0,
) -> CsvRecords:
    """Read the records of a folder's files larger than `above_bytes`, optionally limited to the paths in `only`.

    The files are scanned once, with Spark's text reader. Only the lines of multiline records are shuffled.
    Paths must use the format of `_metadata.file_path`.
    """
    raw_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).filter(
        f"_metadata.file_size > {above_bytes}"
    )
    if only is not None:
        raw_df = raw_df.filter(
            f"_metadata.file_path IN ({', '.join(map(literal, only))})"
        )
    quote = literal('"')
    transitions_df = project(
        raw_df,
        file="_metadata.file_path",
        block="_metadata.file_block_start",
        line="monotonically_increasing_id()",
        text="value",
        opens=f"contains(value, {quote}) AND {regexp_full_match('value', _ENDS_IN_QUOTES_PATTERN)}",
        stays=f"NOT contains(value, {quote}) OR {regexp_full_match(f'concat({quote}, value)', _ENDS_IN_QUOTES_PATTERN)}",
    )
    lines_df = scratch.keep(_accumulate_block_quote_state(transitions_df), dense=True)
    blocks_df = scratch.keep(_blocks(lines_df))
    flagged_blocks_df = blocks_df.filter("inside OR cut_off")
    # Without a hint, the session's broadcast threshold could make this join shuffle and sort all lines on every use.
    join_hint = (
        "broadcast" if flagged_blocks_df.count() <= _MAX_BROADCAST_BLOCKS else "merge"
    )
    valid_lines_df = lines_df.join(
        flagged_blocks_df.hint(join_hint), list(_BLOCK_KEY), "left"
    ).filter("cut_off IS NOT TRUE")
    is_multiline = "IF(inside, split_inside, split_outside)"
    multiline_df = scratch.keep(
        _reassemble_records(
            valid_lines_df.filter(is_multiline).drop(*_QUOTE_STATE_COLUMNS)
        )
    )
    records_df = (
        valid_lines_df.filter(f"NOT {is_multiline}")
        .select(*multiline_df.columns)
        .union(multiline_df)
    )
    texts_df = derive_columns(
        records_df, text=r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)"
    ).filter("text != ''")
    return CsvRecords(
        summarise(
            blocks_df, ["file", "cut_off"], first_line="min_by(first_line, block)"
        ),
        texts_df,
    )


def header_cells_expr(record_expr: str) -> str:
    """Build a SQL expression that splits a record of unknown width into an array of cells."""
    raw_cells = f"regexp_extract_all(concat(',', {record_expr}), {literal(f',({_CELL_PATTERN})')})"
    unquoted_cell = """replace(substr(cell, 2, length(cell) - 2), '""', '"')"""
    return f"""transform({raw_cells}, cell -> IF(cell LIKE '"%"', {unquoted_cell}, cell))"""


def has_cells_beyond(record_expr: str, width: int) -> str:
    """Build a SQL predicate that checks whether a record has any content after its first `width` cells."""
    return regexp_full_match(
        record_expr, f"(?s)(?:(?:{_CELL_PATTERN}),){{{width}}}+,*+.+"
    )


def parse_cells(records_df: DataFrame, width: int) -> DataFrame:
    """Replace each record's `text` with an array of its first `width` `cells`. An empty cell is null; `""` is not."""
    cell_columns = [f"_c{position}" for position in range(width)]
    options = f"""map('escape', '"', 'nullValue', '{NO_NULL_MARKER}')"""
    parse_expr = f"from_csv(text, '{', '.join(f'{name} STRING' for name in cell_columns)}', {options})"
    other_columns = records_df.drop("text").columns
    return project(
        project(records_df, *other_columns, f"inline(array({parse_expr}))"),
        *other_columns,
        cells=f"array({', '.join(cell_columns)})",
    )
