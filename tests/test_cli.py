"""Tests for the command-line interface."""

import pytest

from tests.records import watch_day, workout
from tests.support import make_date, create_table_df, values, write_feed
from vitals.cli import main
from vitals.queries.catalog import QUERIES
from vitals.sources.tables import BODY_DAILY
from vitals.streaming.watch import LIVE_WATCH_DAYS


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()


def test_refresh_with_missing_feeds_exits_with_1_and_leaves_store_queryable(
    spark, store, tmp_path
):
    write_feed(tmp_path / "raw" / "workouts.parquet", "workouts", [workout("01-05")])
    date_args = ["--today", "2024-01-06", "--start", "2024-01-01"]
    assert (
        main(
            [
                "refresh",
                "--input",
                str(tmp_path / "raw"),
                "--store",
                store.root,
                *date_args,
            ]
        )
        == 1
    )
    assert (
        main(
            [
                "query",
                "daily_stress_score",
                "--input",
                store.root,
                "--output",
                str(tmp_path / "out"),
                *date_args,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "out")), "date", "tss") == [
        (make_date("01-05"), 61.2),
        (make_date("01-06"), 0.0),
    ]


def test_stream_processes_available_data_and_stops(store, tmp_path):
    write_feed(tmp_path / "watch_days.parquet", "watch_days", [watch_day("05-01")])
    assert (
        main(
            [
                "stream",
                "watch-days",
                "--input",
                str(tmp_path),
                "--store",
                store.root,
                "--today",
                "2024-06-30",
            ]
        )
        == 0
    )
    assert values(store.read(LIVE_WATCH_DAYS), "date", "average_stress_level") == [
        (make_date("05-01"), 30.0)
    ]


@pytest.mark.parametrize(
    "job",
    [
        ["watch-days", "--every", "1 second", "--follow-clock", "UTC"],
        ["training-load", "--follow-clock", "UTC"],
    ],
)
def test_follow_clock_requires_training_load_with_trigger_interval(
    store, tmp_path, job
):
    with pytest.raises(SystemExit, match="only for training-load with --every"):
        main(
            [
                "stream",
                *job,
                "--input",
                str(tmp_path),
                "--store",
                store.root,
                "--today",
                "2024-06-30",
            ]
        )


def test_unused_lists_only_superseded_directories(spark, store, capsys):
    body_df = create_table_df(spark, BODY_DAILY, [{"date": make_date("05-01")}])
    store.write(BODY_DAILY, body_df)
    (superseded_dir,) = store.folders(BODY_DAILY)
    store.write(BODY_DAILY, body_df)
    assert main(["unused", "--store", store.root]) == 0
    assert capsys.readouterr().out.split() == [f"file:{superseded_dir}"]
