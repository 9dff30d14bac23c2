"""Tests that table writes are atomic, idempotent per tag, and rewrite only the affected partitions."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import make_date, create_df, create_table_df, values
from vitals.jobs import merges, publish
from vitals.operators.columns import derive_columns
from vitals.operators.incremental import compute_change_set
from vitals.session import materialize, get_shared_folder
from vitals.sources.store import CommitLog, Store, Table

TABLE = Table(
    "numbers", {"user_id": "BIGINT", "date": "DATE", "seq": "BIGINT", "x": "DOUBLE"}
)
APRIL = make_date("04-30")
MAY = make_date("05-15")
JUNE = make_date("06-01")
STRAY = date(2031, 1, 1)


def create_numbers_df(spark, dates, seq=1, x=1.0, user_id=1):
    return create_table_df(
        spark,
        TABLE,
        [
            {"user_id": user_id, "date": row_date, "seq": seq, "x": x}
            for row_date in dates
        ],
    )


def test_unwritten_table_reads_as_empty_with_declared_schema(store):
    assert store.read(TABLE).dtypes == [
        ("user_id", "bigint"),
        ("date", "date"),
        ("seq", "bigint"),
        ("x", "double"),
    ]
    assert store.read(TABLE).count() == 0


def test_table_can_be_overwritten_by_a_query_that_reads_it(spark, store):
    store.write(TABLE, create_numbers_df(spark, [APRIL, MAY]))
    snapshot_df = store.read(TABLE)
    store.write(TABLE, derive_columns(snapshot_df.filter("month(date) = 5"), x="x + 1"))
    assert values(Store(spark, store.root).read(TABLE), "date", "x") == [(MAY, 2.0)]
    assert values(snapshot_df, "date", "x") == [(APRIL, 1.0), (MAY, 1.0)]
    assert len(store.unused_folders()) == 2


def test_failed_write_leaves_table_unchanged(spark, store):
    store.write(TABLE, create_numbers_df(spark, [APRIL, MAY]))
    with pytest.raises(Exception, match="made to fail"):
        store.write(
            TABLE,
            derive_columns(
                store.read(TABLE),
                x="IF(month(date) = 5, raise_error('made to fail'), 2D)",
            ),
        )
    with pytest.raises(ValueError, match="table numbers: x"):
        store.write(TABLE, store.read(TABLE).drop("x"))
    assert values(store.read(TABLE), "date", "x") == [(APRIL, 1.0), (MAY, 1.0)]


def test_appends_are_idempotent_per_tag_and_compacted(spark, store):
    for batch_id in (0, 0, 1, 2, 2):
        merges.append(
            store,
            TABLE,
            create_numbers_df(spark, [MAY], seq=batch_id),
            f"batch {batch_id}",
            compact_at=2,
        )
    assert values(store.read(TABLE), "seq") == [(0,), (1,), (2,)]
    assert len(store.folders(TABLE)) == 1


def test_latest_commit_has_the_highest_number(store):
    for commit_number in (9, 100, 10, 1, 99):
        store.ledger("log").add(commit_number)
    assert store.ledger("log").latest() == {"number": 100}


def test_commit_log_detects_concurrent_writer(store):
    store.ledger("log").add(1)
    with pytest.raises(RuntimeError, match="only one writer"):
        store.ledger("log").add(1)


def test_last_dates_stay_current_after_write_and_truncate(spark, store):
    store.write(
        TABLE,
        create_numbers_df(spark, [APRIL, make_date("05-01"), MAY, JUNE]),
        is_open="month(date) = 6",
    )
    assert values(merges.last_dates(store, TABLE), "recency", "date") == [
        (1, JUNE),
        (2, MAY),
        (3, APRIL),
    ]
    merges.truncate_from(store, TABLE, MAY)
    assert values(merges.last_dates(store, TABLE), "recency", "date") == [
        (1, make_date("05-01")),
        (2, APRIL),
    ]


def test_replace_from_adds_new_users_without_rewriting_old_partitions(spark, store):
    store.write(TABLE, create_numbers_df(spark, [APRIL, MAY]))
    april_folders = store.folders(TABLE, {202404})
    incoming_df = create_numbers_df(spark, [APRIL, JUNE], x=2.0).union(
        create_numbers_df(spark, [APRIL], x=2.0, user_id=2)
    )
    merges.replace_from(
        store,
        TABLE,
        create_df(spark, "user_id BIGINT, cut DATE", [(1, MAY)]),
        incoming_df,
    )
    assert values(store.read(TABLE), "user_id", "date", "x") == [
        (1, APRIL, 1.0),
        (1, JUNE, 2.0),
        (2, APRIL, 2.0),
    ]
    assert set(april_folders) < set(store.folders(TABLE, {202404}))


def test_apply_changes_is_idempotent(spark, store):
    store.write(TABLE, create_numbers_df(spark, [APRIL, MAY, STRAY]))
    new_df = create_numbers_df(spark, [APRIL]).union(
        create_numbers_df(spark, [MAY, JUNE], x=2.0)
    )
    changes = compute_change_set(store.read(TABLE), new_df, TABLE.key)
    for _ in range(2):
        merges.apply_changes(store, TABLE, changes)
        assert values(store.read(TABLE)) == values(new_df)


def test_truncate_from_is_atomic_and_idempotent(spark, store, monkeypatch):
    store.write(
        TABLE,
        create_numbers_df(
            spark, [APRIL, make_date("05-14"), make_date("05-14"), MAY, JUNE, STRAY]
        ),
    )
    april_folders = store.folders(TABLE, {202404})

    def fail_commit(*_, **__):
        raise OSError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(CommitLog, "add", fail_commit)
        merges.truncate_from(store, TABLE, MAY)
    assert store.read(TABLE).count() == 6
    for _ in range(2):
        merges.truncate_from(store, TABLE, MAY)
        assert values(store.read(TABLE), "date") == [
            (APRIL,),
            (make_date("05-14"),),
            (make_date("05-14"),),
        ]
    assert store.folders(TABLE, {202404}) == april_folders


def test_csv_export_has_header_plain_decimals_and_empty_cells_for_nulls(spark, store):
    publish.publish(
        store,
        TABLE,
        create_numbers_df(spark, [JUNE], x=None).union(
            create_numbers_df(spark, [MAY], x=2e7)
        ),
    )
    (csv_path,) = Path(*store.folders(publish.csv_export_table(TABLE))).glob("*.csv")
    assert csv_path.read_text().splitlines() == [
        "user_id,date,seq,x",
        "1,2024-05-15,1,20000000.0",
        "1,2024-06-01,1,",
    ]


def test_overwriting_a_sheet_with_fewer_rows_leaves_no_stale_rows(spark, store):
    for dates in ([APRIL, MAY, JUNE], [MAY]):
        publish.export_sheets(
            store,
            TABLE,
            create_numbers_df(spark, dates, user_id=-3).union(
                create_numbers_df(spark, dates, user_id=13)
            ),
        )
    sheet = [row.cells for row in publish.read_sheet(store, TABLE, -3).collect()]
    assert sheet == [["date", "seq", "x"], ["2024-05-15", "1", "1.0"]]


def test_materialize_writes_to_the_checkpoint_dir(spark):
    files = materialize(spark.range(3), "three").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(cluster_session)
