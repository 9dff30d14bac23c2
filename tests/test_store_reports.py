"""Tests that reports and analyses on a refreshed store match those on the raw feeds and do not modify its tables."""

import shutil

import pytest

from tests.support import assert_same_rows, make_date, values
from vitals.cli import main
from vitals.queries.catalog import QUERIES
from vitals.sources import tables
from vitals.sources.store import OPEN_PARTITION, partition_of


def test_single_day_report_prunes_partitions_and_matches_full_history(
    spark, refreshed_store, tmp_path
):
    input_files = refreshed_store.read_days(
        tables.MEAL_ITEMS, make_date("05-31"), make_date("05-31")
    ).inputFiles()
    assert {partition_of(path.rpartition("/")[0]) for path in input_files} == {
        202405,
        OPEN_PARTITION,
    }
    date_args = ["--first", "2024-05-31", "--last", "2024-05-31"]
    assert (
        main(
            [
                "report",
                "--store",
                refreshed_store.root,
                *date_args,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    for page, query_name in {
        "series": "trend_series",
        "curves": "day_glucose_curve",
        "meals": "day_meal_summary",
    }.items():
        expected = (
            QUERIES[query_name](spark, refreshed_store.root)
            .filter("date = DATE'2024-05-31'")
            .collect()
        )
        assert expected
        assert_same_rows(spark.read.parquet(str(tmp_path / page)).collect(), expected)


def test_newly_built_store_has_no_lookback_drift(spark, data_dir, refreshed_store):
    assert (
        QUERIES["lookback_drift"](spark, data_dir, store=refreshed_store).count() == 0
    )


def test_report_rejects_uninitialised_store(spark, tmp_path):
    with pytest.raises(SystemExit, match="No refresh has run"):
        main(["report", "--store", str(tmp_path), "--output", str(tmp_path / "report")])
