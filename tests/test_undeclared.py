"""Tests for ingesting CSV and JSON without a declared schema. All data, including malformed lines, is synthetic."""

import json
import logging
import random

import pytest

from tests.support import make_datetime, make_date, create_df, shuffled, values
from vitals.cli import main
from vitals.jobs import csv_import, payloads
from vitals.operators.columns import summarise
from vitals.operators.inference import common_type_mask, type_from_mask
from vitals.sources.store import Store

TYPE_INFERENCE_CASES = [
    ("boolean", ["true", "FALSE", "tRuE", None, ""]),
    ("bigint", ["007", "-0", "9223372036854775807", "-9223372036854775808"]),
    ("double", ["1", "9223372036854775808"]),
    ("double", ["1", "-2.50"]),
    ("double", [None, ""]),
    ("date", ["2024-02-29", "0001-01-01"]),
    ("timestamp", ["2024-03-31 02:30:00"]),
    *(
        ("string", ["1", text])
        for text in (
            "true",
            " 1",
            "1 ",
            "1\n",
            "+1",
            "1.",
            ".5",
            "1e3",
            "NaN",
            "1,5",
            "٣",
        )
    ),
    *(
        ("string", ["2024-02-29", text])
        for text in ("2023-02-29", "2024-2-9", "2024-02-29 00:00:00", "20240229")
    ),
    *(
        ("string", [text])
        for text in ("2024-05-01 24:00:00", "2024-05-01T10:00:00", "t", "falſe")
    ),
]


def write(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_infers_first_type_compatible_with_all_values(spark):
    rows = [
        (column, text)
        for column, (_, texts) in enumerate(TYPE_INFERENCE_CASES)
        for text in texts
    ]
    cells_df = create_df(spark, "column int, cell string", rows).repartition(3)
    inferred_types = values(
        summarise(cells_df, ["column"], kind=type_from_mask(common_type_mask("cell")))
    )
    assert [type_name for _, type_name in inferred_types] == [
        type_name for type_name, _ in TYPE_INFERENCE_CASES
    ]


def test_import_merges_schemas_and_reports_type_conflicts(
    spark, store, tmp_path, caplog
):
    files = {
        "log/a.csv": 'id,weight,day,"odd `name`, v1.2",unused\n1,70,2024-05-01," two\nlines, ""quoted"" ",\n2,,,"",\n',
        "log/later/b.csv": "\ufeffweight,id,done,day,ID,,id\r\n70.5,3,TRUE,n/a,2024-03-31 02:30:00,4,5\r\n\r\n71\r\n",
        "log/header only.csv": "id\n",
        "nothing/_SUCCESS": "",
    }
    with caplog.at_level(logging.WARNING, "vitals"):
        report_df = csv_import.import_folders(store, write(tmp_path / "in", files))
    imported_df = csv_import.read_imported(Store(spark, store.root), "log")
    assert imported_df.dtypes == [
        *[
            ("id", "bigint"),
            ("weight", "double"),
            ("day", "string"),
            ("done", "boolean"),
        ],
        *[
            ("odd `name`, v1.2", "string"),
            ("ID_", "timestamp_ntz"),
            ("unused", "double"),
        ],
        *[("column_6", "bigint"), ("id_7", "bigint")],
    ]
    assert values(imported_df) == [
        (None, 71.0, *[None] * 7),
        (1, 70.0, "2024-05-01", None, ' two\nlines, "quoted" ', *[None] * 4),
        (2, *[None] * 8),
        (3, 70.5, "n/a", True, None, make_datetime("03-31 02:30"), None, 4, 5),
    ]
    assert values(
        report_df.filter("column_name IN ('weight', 'day', 'ID_')").drop("table_name")
    ) == [
        (
            "ID_",
            "timestamp",
            0,
            4,
            1,
            None,
            None,
            make_datetime("03-31 02:30"),
            make_datetime("03-31 02:30"),
        ),
        ("day", "string", 1, 4, 2, None, None, None, None),
        ("weight", "double", 1, 4, 3, 70.0, 71.0, None, None),
    ]
    conflicts = [
        (file[-5:], *types)
        for file, *types in values(store.read(csv_import.type_conflicts_table("log")))
    ]
    assert conflicts == [
        ("a.csv", "day", "date", "string"),
        ("a.csv", "weight", "bigint", "double"),
    ]
    assert "log.weight is double" in caplog.text


def test_row_wider_than_header_fails_import_and_preserves_existing_table(
    store, tmp_path
):
    input_dir = write(tmp_path / "in", {"days/a.csv": "day\n2024-05-01"})
    assert main(["import-csv", "--input", input_dir, "--store", store.root]) == 0
    with pytest.raises(ValueError, match="b.csv has a row with more cells"):
        csv_import.import_folders(
            store, write(tmp_path / "in", {"days/b.csv": "day\n2024-05-02,,,stray"})
        )
    assert values(csv_import.read_imported(store, "days")) == [(make_date("05-01"),)]


def test_flatten_preserves_payload_values_and_reports_undeclared_fields(
    store, tmp_path, caplog
):
    def make_json_line(seq, **payload):
        return json.dumps(
            {
                "seq": seq,
                "user_id": 7,
                "landed_at": f"2024-06-0{seq}T10:00:00",
                **payload,
            }
        )

    nested_payload = {
        "a": {"b": {"c": {"d": {"e": {"Snore Index": 1.5e-7, "seq": 2**63}}}}}
    }
    baseline_line = make_json_line(
        1,
        nap=False,
        sleep_id="",
        score={"stage_summary": {"total_awake_time_milli": 5}},
        extra=None,
        none={},
    )
    drifted_line = make_json_line(
        2, sleep_id="12", score={"new": nested_payload}, extra=[1, None, {"x": []}]
    )
    files = {
        "sleeps/a.json": f"{baseline_line}\n{baseline_line}\n\n[1]\n{drifted_line[:40]}"
    }
    files["sleeps/b/c.json"] = f"{drifted_line}\n{make_json_line(3, score=0)}"
    files["rings/a.json"] = (
        f"{make_json_line(1, size=1)}\n{make_json_line(2, size='M', Size=True)}"
    )
    with caplog.at_level(logging.WARNING, "vitals"):
        assert (
            main(
                [
                    "flatten",
                    "--input",
                    write(tmp_path / "in", files),
                    "--store",
                    store.root,
                ]
            )
            == 0
        )
    flattened_df = store.read(payloads.payload_values_table("sleeps"))
    assert values(
        flattened_df.selectExpr(
            "seq", "field", "kind", "number_value", "text_value", "to_json(content)"
        )
    ) == [
        (1, "nap", "boolean", None, "false", None),
        (1, "score.stage_summary.total_awake_time_milli", "number", 5.0, None, None),
        (1, "sleep_id", "string", None, "", None),
        (2, "extra", "list", 3.0, None, '[1,null,{"x":[]}]'),
        (2, "score.new.a.b.c.d.e.Snore Index", "number", 1.5e-7, None, None),
        (2, "score.new.a.b.c.d.e.seq", "number", 2.0**63, None, None),
        (2, "sleep_id", "string", None, "12", None),
        (3, "score", "number", 0.0, None, None),
    ]
    fields_df = store.read(payloads.payload_fields_table("sleeps"))
    assert values(fields_df.filter("declared"), "documents") == [(1,), (1,), (2,)]
    assert values(fields_df.filter("NOT declared"), "kind", "first_landed")[0] == (
        "list",
        make_datetime("06-02 10:00"),
    )
    assert (
        "undeclared number score.new.a.b.c.d.e.Snore Index in 1 documents"
        in caplog.text
    )
    assert values(store.read(payloads.payload_rejects_table("sleeps")), "raw") == [
        ("[1]",),
        (drifted_line[:40],),
    ]

    wide_df = payloads.read_wide(store, "rings")
    assert wide_df.columns == [
        "seq",
        "user_id",
        "landed_at",
        "Size",
        "size:number",
        "size:string",
    ]
    assert [row[3:] for row in values(wide_df)] == [
        (None, 1.0, None),
        (True, None, "M"),
    ]
    assert values(
        payloads.read_wide(store, "sleeps").selectExpr(
            "variant_get(extra, '$[0]', 'int')"
        )
    )[-1] == (1,)
    with pytest.raises(ValueError, match="over 2 fields"):
        payloads.read_wide(store, "rings", most_columns=2)


def test_import_does_not_shuffle_single_line_rows(spark, store, tmp_path):
    lines = [
        f'{n},"two\nlines"' if n % 500 == 0 else f"{n},plain" for n in range(3_000)
    ]
    folder = write(tmp_path / "in", {"a.csv": "\n".join(["", "id,note", *lines])})
    with shuffled(spark) as shuffle_metrics:
        csv_import.import_folder(store, "notes", folder)
    assert values(csv_import.read_imported(store, "notes"), "id") == [
        (n,) for n in range(3_000)
    ]
    assert shuffle_metrics["rows"] < 300


@pytest.mark.parametrize(
    ("broadcast_seqs", "most_bytes"), [(10, 100_000), (0, 2_000_000)]
)
def test_shuffles_only_duplicate_documents_when_under_broadcast_limit(
    spark, store, tmp_path, monkeypatch, broadcast_seqs, most_bytes
):
    monkeypatch.setattr(payloads, "_BROADCAST_SEQS", broadcast_seqs, raising=False)
    texts = [(seq, random.Random(seq).randbytes(2_000).hex()) for seq in range(250)]
    lines = [
        json.dumps({"seq": seq, "user_id": 7, "text": text})
        for seq, text in texts + texts[:2]
    ]
    with shuffled(spark) as shuffle_metrics:
        payloads.flatten_feed(
            store, "notes", write(tmp_path / "in", {"a.json": "\n".join(lines)})
        )
    assert (
        values(store.read(payloads.payload_values_table("notes")), "seq", "text_value")
        == texts
    )
    assert shuffle_metrics["bytes"] < most_bytes
