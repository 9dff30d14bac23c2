"""Tests that keyed tables write only changed rows and never shuffle stored data."""

import random
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_date,
    create_df,
    count_scanned_rows,
    create_table_df,
    values,
)
from vitals.session import setting
from vitals.sources.keyed import COMPACTION_THRESHOLD, KeyedTable, lookup, upsert
from vitals.sources.store import CommitLog, Store

COLUMNS = {"user_id": "BIGINT", "date": "DATE", "seq": "BIGINT", "x": "DOUBLE"}
SEQ_ORDERED_TABLE = KeyedTable("by_seq", COLUMNS, newest="seq")
WRITE_ORDERED_TABLE = KeyedTable("by_write", COLUMNS, present="x IS NOT NULL")
APRIL = make_date("04-30")
MAY = make_date("05-15")
JUNE = make_date("06-01")


def create_numbers_df(spark, dates, seq=1, x=1.0, people=(1,)):
    rows = [
        {"user_id": user_id, "date": row_date, "seq": seq, "x": x}
        for user_id in people
        for row_date in dates
    ]
    return create_table_df(spark, SEQ_ORDERED_TABLE, rows)


def test_upsert_keeps_highest_seq_row_in_any_order_and_ignores_empty_batch(
    spark, store
):
    upsert(
        store,
        SEQ_ORDERED_TABLE,
        create_numbers_df(spark, [APRIL, MAY, None], seq=2, x=None),
    )
    initial_folders = store.folders(SEQ_ORDERED_TABLE)
    for batch_dates in ([MAY, JUNE, JUNE, None], [MAY, JUNE], []):
        upsert(store, SEQ_ORDERED_TABLE, create_numbers_df(spark, batch_dates, seq=1))
    assert values(store.read(SEQ_ORDERED_TABLE), "date", "x") == [
        (None, None),
        (APRIL, None),
        (MAY, None),
        (JUNE, 1.0),
    ]
    assert (
        store.folders(SEQ_ORDERED_TABLE)[:1],
        len(store.folders(SEQ_ORDERED_TABLE)),
    ) == (initial_folders, 3)
    assert spark.catalog.listTables() == []


def test_compaction_merges_small_writes_without_rewriting_large_one(spark, store):
    rng, expected = random.Random(1), dict.fromkeys(range(300), 0.0)
    upsert(
        store,
        WRITE_ORDERED_TABLE,
        create_numbers_df(spark, [MAY], x=0.0, people=expected),
    )
    (large_folder,) = store.folders(WRITE_ORDERED_TABLE)
    for write_index in range(2 * COMPACTION_THRESHOLD):
        user_ids, x = rng.sample(range(12), 3), rng.choice([None, float(write_index)])
        upsert(
            store,
            WRITE_ORDERED_TABLE,
            create_numbers_df(spark, [MAY], x=x, people=user_ids),
        )
        expected |= dict.fromkeys(user_ids, x)
        assert len(store.folders(WRITE_ORDERED_TABLE)) <= COMPACTION_THRESHOLD
    assert store.folders(WRITE_ORDERED_TABLE)[0] == large_folder
    assert values(store.read(WRITE_ORDERED_TABLE), "user_id", "x") == [
        (user_id, x) for user_id, x in expected.items() if x is not None
    ]


def test_full_compaction_drops_tombstones_unless_table_is_seq_ordered(spark, store):
    versioned_table = replace(SEQ_ORDERED_TABLE, present=WRITE_ORDERED_TABLE.present)
    for table, expected_keys in [
        (WRITE_ORDERED_TABLE, [(2,)]),
        (versioned_table, [(1,), (2,)]),
    ]:
        upsert(store, table, create_numbers_df(spark, [MAY], people=(1, 2)))
        for _ in range(COMPACTION_THRESHOLD - 1):
            upsert(store, table, create_numbers_df(spark, [MAY], seq=2, x=None))
        assert (
            values(table.versions(store, store.folders(table)), "user_id")
            == expected_keys
        )
    upsert(store, versioned_table, create_numbers_df(spark, [MAY]))
    assert (
        values(store.read(versioned_table), "user_id")
        == values(store.read(WRITE_ORDERED_TABLE), "user_id")
        == [(2,)]
    )


def test_lookup_prunes_buckets_and_does_not_shuffle_stored_data(
    spark, tmp_path, capsys
):
    store = Store(spark, str(tmp_path), buckets=20)
    dates = [MAY + timedelta(days) for days in range(30)]
    upsert(store, SEQ_ORDERED_TABLE, create_numbers_df(spark, dates, people=range(200)))
    upsert(
        store,
        SEQ_ORDERED_TABLE,
        create_numbers_df(spark, [MAY], seq=2, people=range(200)),
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        for user_ids, expected_buckets in [([7], 1), (range(100, 300), 20)]:
            result_df = lookup(
                store,
                SEQ_ORDERED_TABLE,
                create_df(spark, "user_id long", [(user_id,) for user_id in user_ids]),
            )
            result_df.explain()
            plan_above_scan, scan_plan = capsys.readouterr().out.split("FileScan")
            assert (
                "SortMergeJoin" in plan_above_scan and "Exchange" not in plan_above_scan
            )
            assert f"SelectedBucketsCount: {expected_buckets} out of 20" in scan_plan
            assert values(result_df.groupBy("user_id").sum("seq")) == [
                (user_id, 31) for user_id in user_ids if user_id < 200
            ]
    store.read(SEQ_ORDERED_TABLE).explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("buckets", "people", "most_read"), [(2, 5, 5 * 2 * 256), (60, 220, 60_000)]
)
def test_small_lookup_scans_one_page_per_locator_regardless_of_bucket_size(
    spark, tmp_path, buckets, people, most_read
):
    store = Store(spark, str(tmp_path), buckets)
    columns = (
        "id DIV 3 AS user_id",
        "date_from_unix_date(int(id % 3)) AS date",
        "id AS seq",
        "1D AS x",
    )
    table = replace(SEQ_ORDERED_TABLE, key=("user_id", "seq"))
    upsert(store, table, spark.range(60_000).selectExpr(*columns))
    keys_df = table.versions(store, store.folders(table)).filter(f"user_id < {people}")
    locators = dict(values(keys_df, "locator", "bucket"))
    assert (
        count_scanned_rows(table.versions(store, store.folders(table), locators))
        <= most_read
    )
    assert values(lookup(store, table, keys_df), "seq") == [
        (seq,) for seq in range(3 * people)
    ]


def test_lookup_across_all_buckets_pushes_down_date_filter(spark, store, capsys):
    upsert(
        store,
        SEQ_ORDERED_TABLE,
        create_numbers_df(spark, [APRIL, MAY, JUNE], people=range(100)),
    )
    result_df = lookup(
        store,
        SEQ_ORDERED_TABLE,
        create_numbers_df(spark, [JUNE], people=range(100)),
        their_dates=True,
    )
    result_df.explain("formatted")
    assert "EqualTo(date,2024-06-01)" in capsys.readouterr().out
    assert values(result_df, "user_id", "date") == [
        (user_id, JUNE) for user_id in range(100)
    ]
    for file in Path(*store.folders(SEQ_ORDERED_TABLE)).glob("*.parquet"):
        dates = pq.ParquetFile(file).read()["date"].to_pylist()
        assert dates == sorted(dates)


def test_large_lookup_without_dates_scans_recent_writes_and_one_page_per_old_locator(
    spark, tmp_path, capsys
):
    table = KeyedTable(
        "by_id",
        {"id": "BIGINT", "seq": "BIGINT"},
        key=("id",),
        located_by=("id",),
        newest="seq",
    )
    # Of three existing keys, 5 gets a newer version, 6 gets an older version, and 7 is only looked up.
    batch = [*((-n, 1) for n in range(1, 301)), (5, 3), (6, 1)]
    keys_df = create_df(
        spark, "id long", [*((key,) for key, _ in batch), (7,), (-999,)]
    )
    for history_size in (10_000, 100_000):
        store = Store(spark, str(tmp_path / f"of-{history_size}"), buckets=4)
        upsert(store, table, spark.range(history_size).selectExpr("id", "2L AS seq"))
        upsert(store, table, create_df(spark, "id long, seq long", batch))
        with setting(spark, "spark.sql.adaptive.enabled", "false"):
            assert (
                count_scanned_rows(lookup(store, table, keys_df))
                <= len(batch) + 3 * 2 * 256
            )
        assert values(lookup(store, table, keys_df)) == sorted(
            [*batch[:-1], (6, 2), (7, 2)]
        )
    assert values(lookup(store, table, spark.range(1_000)).groupBy().sum("seq")) == [
        (2_001,)
    ]
    assert values(lookup(store, table, spark.range(-2_000, -1_000))) == []
    assert values(lookup(store, table, spark.range(-2_000, -299))) == [(-300, 1)]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result_df = lookup(store, table, keys_df)
        result_df.explain()
        shuffles = [
            plan_line
            for plan_line in capsys.readouterr().out.splitlines()
            if "Exchange" in plan_line
        ]
        assert shuffles and all(
            "hashpartitioning(wanted_" in plan_line for plan_line in shuffles
        )
        assert result_df.count() == len(batch) + 1


def test_tagged_upsert_applies_exactly_once_after_failed_commit(
    spark, store, monkeypatch
):
    def fail_commit(*_, **__):
        raise OSError("made to fail")

    upsert(store, WRITE_ORDERED_TABLE, create_numbers_df(spark, [MAY]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(CommitLog, "add", fail_commit)
        upsert(
            store,
            WRITE_ORDERED_TABLE,
            create_numbers_df(spark, [MAY], x=9.0),
            "batch 0",
        )
    for _ in range(2):
        upsert(
            store,
            WRITE_ORDERED_TABLE,
            store.read(WRITE_ORDERED_TABLE).selectExpr(
                "user_id", "date", "seq", "x + 1 AS x"
            ),
            "batch 0",
        )
    assert values(store.read(WRITE_ORDERED_TABLE), "x") == [(2.0,)]


def test_bucket_count_is_fixed_per_store(spark, tmp_path):
    assert (
        Store(spark, str(tmp_path), buckets=3).buckets
        == Store(spark, str(tmp_path)).buckets
        == 3
    )
    with pytest.raises(ValueError, match="has 3 buckets"):
        upsert(
            Store(spark, str(tmp_path), buckets=5),
            SEQ_ORDERED_TABLE,
            create_numbers_df(spark, [MAY]),
        )
    with pytest.raises(TypeError, match="upsert"):
        Store(spark, str(tmp_path)).write(
            SEQ_ORDERED_TABLE, create_numbers_df(spark, [MAY])
        )
