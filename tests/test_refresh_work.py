"""Tests that refresh optimisations reduce per-row work without changing the stored output."""

import math
import re
from pathlib import Path

import pytest

from tests.records import make_food_diary, make_food_entry
from tests.support import make_date, create_df, create_table_df, values, write_feed
from vitals.jobs import publish
from vitals.jobs.refresh import read_readings_for_days
from vitals.operators.grids import format_doubles
from vitals.period import DEFAULT_PERIOD
from vitals.plans import nutrition
from vitals.sources.feeds import parquet_feeds
from vitals.sources.tables import BODY_DAILY, GLUCOSE_READINGS


def test_csv_export_casts_ordinary_doubles_outside_the_interpreted_array_expression(
    spark, store, capsys, monkeypatch
):
    rows = [
        {"date": make_date("05-01"), "weight": 70.5},
        {"date": make_date("05-02"), "weight": 2e7, "body_fat": -0.0},
    ]
    store.write(BODY_DAILY, create_table_df(spark, BODY_DAILY, rows))
    original_write = store.write
    monkeypatch.setattr(
        store, "write", lambda table, df: (df.explain(), original_write(table, df))
    )
    publish.export_csv(store, BODY_DAILY)
    assert re.search(
        r"Project .*cast\(\(weight#\d+ \+ 0.0\) as string\)", capsys.readouterr().out
    )
    (csv_path,) = Path(*store.folders(publish.csv_export_table(BODY_DAILY))).glob(
        "*.csv"
    )
    assert csv_path.read_text().split()[1:] == [
        "1,2024-05-01,70.5,",
        "1,2024-05-02,20000000.0,0.0",
    ]


def test_format_doubles_gives_same_output_in_column_and_array_modes(spark):
    boundary_values = [
        number
        for threshold in (1e-3, 1e7)
        for number in (threshold, math.nextafter(threshold, 0))
    ]
    numbers = [
        None,
        math.nan,
        *(
            sign * magnitude
            for magnitude in (0.0, 7.25, 5e-324, math.inf, *boundary_values)
            for sign in (1, -1)
        ),
    ]
    df = create_df(
        spark, "x double, y double", [(x, y) for x in numbers for y in numbers]
    )
    formatted = values(format_doubles(df, by_column=True))
    assert formatted == values(format_doubles(df))
    assert {
        ("0.001", "10000000.0"),
        ("0.0009999999999999998", "9999999.999999998"),
        ("0.0", None),
    } <= set(formatted)


@pytest.fixture
def diaries(spark, tmp_path):
    entry_lists = [
        [make_food_entry("egg") | {"quantity": None}],
        [],
        None,
        [None, make_food_entry("tea")],
    ]
    meals = [
        {"name": f"meal {n}", "totals": {"calories": 100.0}, "entries": entries}
        for n, entries in enumerate(entry_lists)
    ]
    rows = [
        make_food_diary("05-01") | {"meals": meals},
        make_food_diary("05-02") | {"meals": [None, meals[0]]},
    ]
    write_feed(tmp_path / "food_diaries.parquet", "food_diaries", rows)
    return parquet_feeds(spark, str(tmp_path))("food_diaries")


def test_nutrition_daily_prunes_food_names_and_nutrients_from_scan(diaries, capsys):
    daily_df = nutrition.nutrition_daily(diaries, DEFAULT_PERIOD)
    daily_df.explain(mode="formatted")
    assert "entries:array<struct<quantity:string>>" in capsys.readouterr().out
    assert values(
        daily_df, "date", *(f"calories_consumed_{meal}" for meal in nutrition.MEALS)
    ) == [
        (make_date("05-01"), 100.0, 0.0, 0.0, 100.0),
        (make_date("05-02"), 0.0, 100.0, 0.0, 0.0),
    ]


def test_meal_items_prunes_meal_totals_from_scan(diaries, capsys):
    items_df = nutrition.meal_items(diaries, DEFAULT_PERIOD)
    items_df.explain(mode="formatted")
    assert "totals:" not in capsys.readouterr().out
    assert values(items_df, "date", "meal_pos", "entry_pos", "meal", "food") == [
        (make_date("05-01"), 0, 0, "meal 0", "egg"),
        (make_date("05-01"), 3, 0, "meal 3", None),
        (make_date("05-01"), 3, 1, "meal 3", "tea"),
        (make_date("05-02"), 1, 0, "meal 0", "egg"),
    ]


def test_read_readings_for_days_writes_no_intermediate_table(spark, store):
    readings = [
        {"date": make_date(date), "seq": seq}
        for seq, date in enumerate(["04-10", "05-10", "05-20", "06-01"])
    ]
    store.write(GLUCOSE_READINGS, create_table_df(spark, GLUCOSE_READINGS, readings))
    days_df = create_df(
        spark,
        "user_id long, date date",
        [(1, make_date("04-11")), (1, make_date("05-20")), (2, make_date("06-01"))],
    )
    assert values(read_readings_for_days(store, days_df), "seq") == [(1,), (2,)]
    assert [folder.name for folder in Path(store.root).iterdir()] == [
        GLUCOSE_READINGS.name
    ]
