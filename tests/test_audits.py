"""Tests for audits and summaries, using small inputs with hand-computed results."""

from datetime import date
from math import sqrt

from tests.records import (
    make_journal_answer,
    make_food_diary,
    make_food_entry,
    reading,
    make_recovery,
    make_scale_response,
    make_sleep,
    make_timed_meal,
    watch_day,
    workout,
)
from tests.support import (
    assert_same_rows,
    make_datetime,
    make_date,
    create_feeds,
    create_df,
    create_table_df,
    values,
)
from vitals.jobs.refresh import get_high_water_marks
from vitals.period import DEFAULT_PERIOD
from vitals.plans import charts, drivers, glucose, overview, quality
from vitals.plans.cleaning import Cleaned
from vitals.sources import tables
from vitals.sources.tables import INTEGRATED_DAILY

TODAY = DEFAULT_PERIOD.today


def create_cleaned(spark, **rows_by_feed):
    return Cleaned(create_feeds(spark, **rows_by_feed), DEFAULT_PERIOD)


def test_high_water_marks_ignore_dropped_rows_and_users_without_profile(spark):
    workouts = [
        workout("06-10"),
        workout("07-01"),
        workout("06-20", start_time_local="soon"),
    ]
    workouts.append(workout("06-01", user_id=3))
    cleaned = create_cleaned(
        spark,
        workouts=workouts,
        food_diaries=[make_food_diary("06-28", make_food_entry("egg"))],
        profiles=[{"user_id": 1}, {"user_id": 2}],
    )
    high_water_marks_df = get_high_water_marks(
        cleaned.read_all(tables.ACTIVITIES, tables.MEAL_ITEMS),
        cleaned.profiles,
        DEFAULT_PERIOD,
    )
    assert values(high_water_marks_df) == [
        (1, "activities", make_date("06-10"), make_date("06-03"), 20),
        (1, "meal_items", make_date("06-28"), make_date("06-28"), 2),
        (2, "activities", None, make_date("03-16"), None),
        (2, "meal_items", None, make_date("03-16"), None),
    ]


def test_drift_reports_missing_extra_and_stale_days_and_tolerates_rounding(spark):
    def create_activities_df(*rows):
        defaults = {"seq": 1, "type": "running", "duration": 60.0}
        return create_table_df(
            spark,
            tables.ACTIVITIES,
            [
                defaults | {"date": make_date(day)} | overrides
                for day, overrides in rows
            ],
        )

    stored_df = create_activities_df(
        ("05-01", {"distance": 1e6}), ("05-02", {}), ("05-03", {}), ("05-05", {})
    )
    row_within_tolerance = ("05-01", {"distance": 1e6 + 1e-4})
    rebuilt_df = create_activities_df(
        row_within_tolerance,
        ("05-03", {"seq": 2}),
        ("05-04", {}),
        ("05-05", {}),
        ("05-05", {"type": "x"}),
    )
    assert values(
        quality.detect_table_drift(tables.ACTIVITIES, stored_df, rebuilt_df).drop(
            "table_name", "user_id"
        )
    ) == [
        (make_date("05-02"), "extra", 1, 0),
        (make_date("05-03"), "stale", 1, 1),
        (make_date("05-04"), "missing", 0, 1),
        (make_date("05-05"), "stale", 1, 2),
    ]


def test_rejected_row_is_reported_once_with_first_reason(spark):
    feeds = create_feeds(
        spark,
        glucose_export=[
            reading("05-01", None, device_time="31-04-2024 10:00"),
            reading("05-01", float("nan")),
            reading("01-01", None, scan_glucose=90.0),
        ],
        workouts=[workout("05-01", start_time_local=None, seq=7)] * 2,
        sleeps=[
            make_sleep("a", "05-01", timezone_offset="+1:00"),
            make_sleep("a", "05-01"),
            make_sleep("b", "05-02", end_utc=""),
        ],
        recoveries=[make_recovery("a", 50.0), make_recovery("a", 50.0, user_id=2)],
        watch_days=[watch_day("05-01", stats=None), watch_day("05-01", stress=None)],
        journal_export=[make_journal_answer("05-01", None)],
        timed_meals=[make_timed_meal("05-01", fat=float("inf"))],
    )
    assert values(quality.find_feed_rejects(feeds), "table_name", "seq", "reason") == [
        ("glucose_export", 1, "bad_time"),
        ("glucose_export", 2, "no_value"),
        ("journal_export", 1, "no_value"),
        ("recoveries", 2, "no_sleep"),
        ("sleeps", 1, "bad_offset"),
        ("sleeps", 3, "bad_time"),
        ("timed_meals", 1, "no_value"),
        ("watch_days", 1, "no_value"),
        ("workouts", 7, "bad_time"),
    ]


def test_coverage_begins_at_profile_start_date_and_lists_first_five_missing_days(spark):
    weights = [(day, "70") for day in ("04-30", "05-01", "05-03", "05-10")]
    scale_responses = [
        make_scale_response(weights),
        make_scale_response(weights[:2], user_id=2),
    ]
    cleaned = create_cleaned(
        spark,
        body_series=scale_responses,
        profiles=[{"user_id": 1, "start_date": make_date("05-01")}],
    )
    missing_dates = [make_date(f"05-0{day}") for day in (2, 4, 5, 6, 7)]
    assert values(
        quality.source_coverage(
            cleaned.read_all(tables.BODY_DAILY), cleaned.profiles, DEFAULT_PERIOD
        )
    ) == [
        (1, "body_daily", make_date("05-01"), make_date("05-10"), 3, 7, missing_dates),
        (2, "body_daily", make_date("04-30"), make_date("05-01"), 2, 0, []),
    ]


def test_preset_ranges_are_inclusive_and_constant_series_has_span_of_one(spark):
    loads = {"06-30": None, "06-23": 0.0, "06-22": 30.0, "05-31": 60.0, "05-30": 110.0}
    daily_df = create_table_df(
        spark,
        INTEGRATED_DAILY,
        [
            {"date": make_date(day), "training_load": load}
            for day, load in loads.items()
        ],
    )
    long_range_stats = (4, 50.0, 0.0, 110.0, 110.0)
    assert values(
        overview.preset_range_summary(daily_df).drop("user_id", "metric")
    ) == [
        ("1M", 3, 30.0, 0.0, 60.0, 60.0),
        ("1W", 1, 0.0, 0.0, 0.0, 1.0),
        *((preset, *long_range_stats) for preset in ("1Y", "3M", "6M")),
    ]


def test_time_in_range_skips_gaps_and_attributes_minutes_past_midnight_to_reading_date(
    spark,
):
    levels = [
        ("05-01 08:00", 200.0),
        ("05-01 08:00", 69.0),
        ("05-01 08:05", 70.0),
        ("05-01 12:00", 140.0),
    ]
    levels += [("05-01 23:59", 141.0), ("05-02 00:04", 100.0)]
    readings_df = create_cleaned(
        spark, glucose_export=[reading(*level) for level in levels]
    ).glucose_readings
    assert values(glucose.time_in_range(readings_df)) == [
        (1, make_date("05-01"), 40, 12.5, 75.0, 12.5),
        (1, make_date("05-02"), 15, 0.0, 100.0, 0.0),
    ]


def test_glucose_curve_flags_readings_as_asleep_across_midnight(spark):
    expected = [
        ("05-01 05:00", 99.0, "green", True),
        ("05-01 22:29", 100.0, "neutral", False),
        ("05-01 22:30", 140.0, "neutral", True),
        ("05-02 06:30", 141.0, "red", True),
        ("05-02 06:31", 141.0, "red", False),
        ("05-03 03:00", 141.0, "red", None),
    ]
    sleeps = [make_sleep("a", "05-01 01:00"), make_sleep("b", "05-01 22:30")]
    cleaned = create_cleaned(
        spark, sleeps=sleeps, glucose_export=[reading(*row[:2]) for row in expected]
    )
    curve_df = charts.day_glucose_curve(
        cleaned.glucose_readings, cleaned.sleep_recovery
    )
    assert values(curve_df, "ts", "glucose", "zone", "asleep") == [
        (make_datetime(time), *rest) for time, *rest in expected
    ]


def test_future_dated_rows_include_tomorrow_and_exclude_today(spark):
    rows = [
        (1, make_date("06-30")),
        (1, make_date("07-01")),
        (1, make_date("07-01")),
        (1, date(2025, 6, 30)),
    ]
    rows += [(2, make_date("07-01")), (3, TODAY)]
    dfs_by_table = {
        "glucose_readings": create_df(spark, "user_id long, date date", rows)
    }
    assert values(quality.find_future_dated_rows(dfs_by_table, TODAY)) == [
        (
            1,
            "glucose_readings",
            3,
            2,
            make_date("07-01"),
            date(2025, 6, 30),
            365,
            TODAY,
        ),
        (2, "glucose_readings", 1, 1, make_date("07-01"), make_date("07-01"), 1, None),
    ]


def test_audit_returns_one_row_per_user_and_table(spark):
    rows = [
        (1, make_date(day)) for day in ("05-01", "05-01", "05-02", "05-04", "05-08")
    ]
    dfs_by_table = {
        "a": create_df(spark, "user_id long, date date", rows),
        "b": create_df(spark, "user_id long, date date", []),
    }
    assert values(quality.audit_tables(dfs_by_table)) == [
        ("a", 1, 5, 4, make_date("05-01"), make_date("05-08"), 4, 2, 3),
        ("b", 1, 0, 0, None, None, 0, 0, 0),
    ]


def test_bedtime_is_continuous_across_midnight(spark):
    nights = [
        ("22:30:00", 9.0, 80.0),
        ("23:30:00", 8.5, 80.0),
        ("00:30:00", 8.0, 80.0),
        ("02:30:00", 7.0, None),
    ]
    columns = ("sleep_time", "sleep_duration", "sleep_score_efficiency")
    daily_rows = [dict(zip(columns, night, strict=True)) for night in nights]
    daily_rows += [
        {"user_id": 2, "sleep_time": "12:00:36", "sleep_duration": hours}
        for hours in (1.0, 2.0, 3.0)
    ]
    assert_same_rows(
        drivers.compute_bedtime_effects(
            create_table_df(spark, INTEGRATED_DAILY, daily_rows)
        ).collect(),
        [
            (1, "sleep_duration", 4, 12.0, -0.5, -1.0),
            (1, "sleep_score_efficiency", 3, 11.5, 0.0, None),
            (2, "sleep_duration", 3, 0.01, None, None),
        ],
    )


def test_situation_ranking_uses_previous_evening_and_requires_three_meals_in_both_groups(
    spark,
):
    daily_rows = [
        {"date": make_date("05-01"), "alcohol": "Yes", "stretch": "Yes"},
        {
            "date": make_date("05-02"),
            "alcohol": "No",
            "stretch": "Yes",
            "recovery_score": 33.0,
        },
        {"date": make_date("05-03"), "stretch": "No", "recovery_score": 67.0},
    ]
    rises_by_time = {
        "05-02 08:00": [50.0, 60.0, 70.0],
        "05-03 23:59": [10.0, 20.0, 30.0],
        "05-04": [99.0, 99.0],
    }
    meal_rows = [
        (1, make_datetime(time), rise)
        for time in rises_by_time
        for rise in rises_by_time[time]
    ]
    meals_df = create_df(
        spark, "user_id long, ts timestamp_ntz, rise double", meal_rows
    )
    assert values(
        drivers.rank_situations_by_glucose_rise(
            meals_df, create_table_df(spark, INTEGRATED_DAILY, daily_rows)
        )
    ) == [
        (1, "alcohol", "No", 3, 20.0, -40.0, 3),
        (1, "alcohol", "Yes", 3, 60.0, 40.0, 1),
        (1, "recovery_score", "green", 3, 20.0, -40.0, 4),
        (1, "recovery_score", "red", 3, 60.0, 40.0, 2),
    ]
