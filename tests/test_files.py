"""Tests for reading and writing external CSV, JSON and Parquet files. All data, including malformed lines, is synthetic."""

import csv
import gzip
import io
import random

import pytest

from tests.support import make_datetime, make_date, create_df, shuffled, values
from vitals.plans.glucose import glucose_readings
from vitals.session import Scratch, setting
from vitals.sources.csv_files import read_csv, write_csv
from vitals.sources.csv_records import read_records, parse_cells
from vitals.sources.layouts import read_with_schema_evolution
from vitals.sources.schemas import to_ddl

EDGE_CASE_TEXTS = [
    *(
        "plain",
        "",
        None,
        " padded ",
        "a,b",
        '12" sub',
        '"',
        '""',
        "back\\slash",
        "ends in \\",
        '\\"',
        "#first",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "bare\rreturn",
        "\n",
        "\ttab",
        "豆腐 🍽",
        "null",
        "NaN",
        "text",
        "x" * 100_000,
    ),
]


def test_csv_round_trip_preserves_edge_case_text(spark, tmp_path):
    columns = {
        "text": "STRING",
        "id": "INT",
        "date": "DATE",
        "x": "DOUBLE",
        "ts": "TIMESTAMP_NTZ",
    }
    rows = [
        (
            text,
            n,
            make_date("03-31"),
            0.1 + 1e-17**n,
            make_datetime("03-31 02:30:00.000001"),
        )
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    df = create_df(spark, to_ddl(columns), [*rows, (None, 99, None, None, None)])
    output_dir = str(tmp_path / "csv")
    for _ in range(2):
        write_csv(df.filter("id < 10"), output_dir, columns, "overwrite")
        write_csv(
            df.filter("id >= 10").select(*reversed(columns)),
            output_dir,
            columns,
            "append",
        )
    assert values(read_csv(spark, output_dir, columns)) == values(df)


def test_split_read_of_large_csv_matches_single_task_read(spark, tmp_path, mounted):
    columns = {
        "line": "STRING",
        "id": "INT",
        "date": "DATE",
        "x": "DOUBLE",
        "ts": "TIMESTAMP_NTZ",
        "text": "STRING",
    }
    texts = [
        text and text[:5_000]
        for text in [*EDGE_CASE_TEXTS, "ends in\r", f"\n{','.join(columns)}\n"]
    ]
    rows = [
        (
            text,
            n,
            make_date("03-31"),
            n / 7,
            make_datetime("03-31 02:30:00.000001"),
            text,
        )
        for n, text in enumerate(texts * 4)
    ]
    df = create_df(spark, to_ddl(columns), [*rows, (None,) * len(columns)]).coalesce(1)
    write_csv(df.filter("id < 3"), f"{mounted}/csv", columns)
    write_csv(df.filter("id >= 3 OR id IS NULL"), f"{mounted}/csv", columns, "append")
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", "2000"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"),
        Scratch(spark, "test") as scratch,
    ):
        split_df = read_csv(
            spark, f"{mounted}/csv", columns, task_bytes=2_000, keep_in=scratch
        )
        assert (
            values(split_df)
            == values(read_csv(spark, str(tmp_path / "csv"), columns))
            == values(df)
        )
        assert (
            len(
                set(
                    values(
                        split_df.filter("id >= 3").selectExpr("spark_partition_id()")
                    )
                )
            )
            > 1
        )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("text,id\n1,2\n", "header does not conform"),
        ("id,text\none,a\n", "MALFORMED_RECORD"),
        ("id,text\n1,a,b\n", "MALFORMED_RECORD"),
    ],
)
@pytest.mark.parametrize("task_bytes", [1, 1_000])
def test_csv_schema_mismatch_raises_for_any_split_size(
    spark, tmp_path, task_bytes, content, complaint
):
    (tmp_path / "broken.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_csv(
            spark, str(tmp_path), {"id": "INT", "text": "STRING"}, task_bytes
        ).collect()


@pytest.mark.parametrize(("block_bytes", "line_end"), [(61, "\n"), (500, "\r\n")])
def test_multiline_csv_is_read_across_many_partitions(
    spark, tmp_path, block_bytes, line_end
):
    rng = random.Random(block_bytes)

    def generate_cell():
        if rng.random() < 0.6:
            return rng.choice(["plain", "é🍽", '12" sub', 'inch"', " padded ", "back\\"])
        return (
            '"'
            + "".join(
                rng.choices(
                    ["a", ",", '""', "\n", "\r\n", "x,y,z\n"], k=rng.choice([1, 3, 50])
                )
            )
            + '"'
        )

    content = "".join(
        f"{row_id},{generate_cell()},{generate_cell()}{line_end}"
        for row_id in range(block_bytes // 3)
    )
    (tmp_path / "large.csv").write_bytes(content.encode())
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", str(block_bytes)),
        Scratch(spark, "test") as scratch,
    ):
        parsed_rows = values(
            parse_cells(read_records(spark, str(tmp_path), scratch).texts, 3),
            "block",
            "line",
            "cells",
        )
    assert [cells for *_, cells in parsed_rows] == list(
        csv.reader(io.StringIO(content, newline=""))
    )
    partition_ids = {line >> 33 for _, line, _ in parsed_rows}
    assert len(partition_ids) > 10


def test_schema_evolution_matches_columns_by_name(spark, tmp_path):
    old_path = str(tmp_path / "old")
    new_path = str(tmp_path / "new")
    create_df(spark, "id INT, former DOUBLE", [(1, 1.0)]).write.parquet(old_path)
    create_df(
        spark, "extra STRING, added DOUBLE, score DOUBLE, id INT", [("x", 3.0, 2.0, 2)]
    ).write.parquet(new_path)
    combined_df = read_with_schema_evolution(
        spark,
        [old_path, new_path],
        {"id": "INT", "score": "DOUBLE", "added": "DOUBLE"},
        {"former": "score"},
    )
    assert values(combined_df) == [(1, 1.0, None), (2, 2.0, 3.0)]


def test_only_multiline_records_are_shuffled(spark, tmp_path):
    records = [
        f'{n},"two\nlines"' if n % 500 == 0 else f'{n},"one, line"'
        for n in range(5_000)
    ]
    (tmp_path / "plain.csv").write_text("\n".join(records[:2_500]))
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join(records[2_500:]).encode())
    )
    # This batch size makes the second multiline record span two Arrow batches.
    with (
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "502"),
        Scratch(spark, "test") as scratch,
    ):
        with shuffled(spark) as shuffle_metrics:
            assert values(
                read_records(spark, str(tmp_path), scratch).texts, "text"
            ) == sorted(zip(records))
    assert shuffle_metrics["rows"] < 100


def test_read_records_avoids_full_shuffle_when_auto_broadcast_is_disabled(
    spark, tmp_path
):
    records = [f"{n},plain" for n in range(3_000)]
    records[1_500] = '1500,"' + "\n".join(["x" * 5_000] * 5) + '"'
    (tmp_path / "large.csv").write_text("\n".join(records))
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.files.maxPartitionBytes", "16k"),
        Scratch(spark, "test") as scratch,
        shuffled(spark) as shuffle_metrics,
    ):
        assert values(
            read_records(spark, str(tmp_path), scratch).texts, "text"
        ) == sorted(zip(records))
    assert shuffle_metrics["rows"] < 100
