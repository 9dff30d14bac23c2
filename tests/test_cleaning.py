"""Tests for each cleaned table, using small sets of edge-case raw records."""

import pytest

from tests.records import (
    make_journal_answer,
    make_food_diary,
    make_food_entry,
    form,
    reading,
    make_recovery,
    make_scale_response,
    make_sleep,
    watch_day,
    workout,
)
from tests.support import make_datetime, make_date, create_feeds, values, write_feed
from vitals.period import DEFAULT_PERIOD, Period
from vitals.plans import nutrition
from vitals.plans.cleaning import Cleaned

NAN, INF = float("nan"), float("inf")


def create_cleaned(spark, period=DEFAULT_PERIOD, **rows_by_feed) -> Cleaned:
    return Cleaned(create_feeds(spark, **rows_by_feed), period)


def test_training_load_over_one_week(spark):
    sessions = [
        ("05-01", "running", 3600, 150, 3.0, 0.5, 150),
        ("05-03", "strength_training", 2700, 40, 1.0, 1.5, 110),
        ("05-04", "trail_running", 7200, 220, 3.5, 1.0, 140),
        ("05-04", "strength_training", 1800, 30, 0.5, 1.0, None),
        ("05-05", "walking", 1200, 10, 2.0, 0.0, 95),
        ("05-06", "cycling", 5400, 100, 2.5, 0.0, 125),
    ]
    workouts = [
        workout(
            *workout_args,
            aerobic_training_effect=aerobic,
            anaerobic_training_effect=anaerobic,
            average_hr=heart_rate
        )
        for *workout_args, aerobic, anaerobic, heart_rate in sessions
    ]
    other_user_workout = workout("05-07", duration=0.0, user_id=2)
    assert values(
        create_cleaned(
            spark, Period(make_date("05-07")), workouts=[*workouts, other_user_workout]
        ).training_load
    ) == [
        (1, make_date("05-01"), 74.5, 74.5, 74.5, 0.0),
        (1, make_date("05-02"), 0.0, 72.7, 64.6, 8.2),
        (1, make_date("05-03"), 33.4, 71.8, 60.4, 11.4),
        (1, make_date("05-04"), 123.7, 73.0, 68.9, 4.2),
        (1, make_date("05-05"), 0.0, 71.3, 59.7, 11.6),
        (1, make_date("05-06"), 37.9, 70.5, 56.8, 13.7),
        (1, make_date("05-07"), 0.0, 68.9, 49.2, 19.6),
        (2, make_date("05-07"), 0.0, 0.0, 0.0, 0.0),
    ]


def test_workouts_are_deduplicated_by_date_type_and_duration(spark):
    workouts = [
        workout("05-01 07:00", load=1.0),
        workout("05-01 18:00", load=INF, activity_id=2),
        workout("05-01 07:00", "Running"),
        workout("05-02", None, duration=None),
        workout("05-02", None, duration=NAN, load=5.0),
        *(
            workout("03-15"),
            workout("07-01"),
            workout("05-03", start_time_local="soon"),
        ),
    ]
    assert values(
        create_cleaned(spark, workouts=workouts).activities,
        "seq",
        "type",
        "duration",
        "training_load",
    ) == [
        (2, "running", 3600.0, 0.0),
        (3, "Running", 3600.0, 100.0),
        (5, "unknown", 0.0, 5.0),
    ]


def test_vo2max_updates_only_on_days_with_distance(spark):
    metrics_by_date = {
        "05-01": (0.0, 48.0),
        "05-02": (5000.0, 50.0),
        "05-03": (0.0, 51.0),
        "05-04": (4000.0, 0.0),
        "05-05": (6e3, 52.0),
    }
    wellness_df = create_cleaned(
        spark,
        workouts=[
            workout(date, distance=distance)
            for date, (distance, _) in metrics_by_date.items()
        ],
        watch_days=[
            *(
                watch_day(date, vo2max=vo2max)
                for date, (_, vo2max) in metrics_by_date.items()
            ),
            watch_day("05-05", stats=None),
            watch_day("05-06", stress=NAN, user_id=2),
        ],
    ).wellness_daily
    expected = [*((30.0, vo2max) for vo2max in (48, 50, 50, 50, 52)), (0.0, 0.0)]
    assert [
        row[2:]
        for row in values(
            wellness_df, "user_id", "date", "average_stress_level", "vo2max"
        )
    ] == expected


def test_keeps_one_main_sleep_per_local_day(spark):
    sleeps = [
        make_sleep("evening", "05-01 23:30", timezone_offset="-03:30"),
        make_sleep("first", "05-01 22:00"),
        make_sleep("second", "05-02 13:00", hours=1.5),
        *(
            make_sleep("withdrawn", "05-02 22:00"),
            make_sleep("withdrawn", "05-02 22:00", nap=True),
        ),
        *(
            make_sleep("unscored", "05-03 22:00", score_state="PENDING_SCORE"),
            make_sleep("nowhere", "05-04", timezone_offset="local"),
        ),
    ]
    recoveries = [
        make_recovery("second", 40.0),
        make_recovery("second", 60.0),
        make_recovery("evening", 99.0, user_id=2),
    ]
    sleep_recovery_df = create_cleaned(
        spark, sleeps=sleeps, recoveries=recoveries
    ).sleep_recovery
    assert values(
        sleep_recovery_df,
        "date",
        "sleep_id",
        "sleep_time",
        "sleep_duration",
        "recovery_score",
    ) == [
        (make_date("05-01"), "evening", "20:00:00", 8.0, None),
        (make_date("05-02"), "second", "13:00:00", 1.5, 60.0),
    ]


def test_daily_glucose_starts_at_earliest_wake_time(spark):
    readings = [
        reading("05-02 06:45", 80.0),
        reading("05-02 07:00", 90.0, scan_glucose=95.0),
        reading("05-02 08:00", NAN, scan_glucose=150.0),
        reading("05-02 09:00", None),
        reading("05-02 23:59", 120.0),
        *(reading("05-03 12:00", 100.0), reading("03-22 23:59", 100.0)),
    ]
    sleeps = [
        make_sleep("night", "05-01 23:00:00.900"),
        make_sleep("later", "05-02 13:00", 1),
        make_sleep("nap", "05-03 09:00", 1, nap=True),
    ]
    cleaned = create_cleaned(spark, glucose_export=readings, sleeps=sleeps)
    assert values(cleaned.glucose_readings, "seq", "glucose") == [
        (1, 80.0),
        (2, 90.0),
        (3, 150.0),
        (5, 120.0),
        (6, 100.0),
    ]
    assert values(cleaned.glucose_readings)[0] == (
        1,
        1,
        make_date("05-02"),
        "06:45:00",
        80.0,
        make_datetime("05-02 06:45"),
    )
    assert values(cleaned.glucose_daily) == [
        (1, make_date("05-02"), 120.0, pytest.approx(30), 150.0, 90.0)
    ]


def test_meal_items_use_latest_diary_per_day(spark):
    diaries = [
        make_food_diary("05-01", make_food_entry("erased")),
        make_food_diary("05-01"),
        *[
            make_food_diary(
                "05-02",
                make_food_entry("Acme - egg", 70.25, "1/2"),
                None,
                make_food_entry("Acme - egg", 70.25, "2"),
                make_food_entry("tea", INF),
                seq=9,
            )
        ]
        * 2,
    ]
    items_df = create_cleaned(spark, food_diaries=diaries).meal_items
    assert values(items_df, "entry_pos", "food", "quant", "calories") == [
        (0, "Acme - egg", None, 70.25),
        (1, None, None, None),
        (2, "Acme - egg", 2.0, 70.25),
        (3, "tea", 1.0, None),
    ]
    assert values(
        nutrition.day_meal_summary(items_df), "meal", "calories", "foods"
    ) == [
        ("breakfast", 140, ["Egg", "Egg", "Tea"]),
        *((meal, 0, []) for meal in ("dinner", "lunch", "snacks")),
    ]


def test_daily_nutrition_maps_meals_by_position_and_uses_first_exercise_group(spark):
    def make_exercise_group(*calories_burned):
        return {
            "entries": [
                {"nutrition_information": {"calories burned": calories}}
                for calories in calories_burned
            ]
        }

    meals = [
        {"totals": {"calories": 300.0}, "entries": []},
        {"name": "brunch", "totals": {"calories": 700.0}, "entries": [None]},
    ]
    fields = {
        "totals": {"calories": 1800.0, "fat": NAN},
        "goals": {"calories": 2000.0},
        "meals": meals,
    }
    diaries = [
        make_food_diary(
            "05-01",
            **fields,
            exercises=[
                make_exercise_group(200.0, None, 50.0),
                make_exercise_group(999.0),
            ]
        ),
        make_food_diary("05-02"),
        make_food_diary("06-30"),
    ]
    columns = (
        "date",
        "fat",
        "calories_net",
        "calories_burned",
        "calories_consumed_breakfast",
        "calories_consumed_lunch",
    )
    assert values(
        create_cleaned(spark, food_diaries=diaries).nutrition_daily, *columns
    ) == [
        (make_date("05-01"), None, -200.0, 250.0, 0.0, 700.0),
        (make_date("05-02"), None, None, 0.0, 0.0, 0.0),
    ]


def test_body_daily_uses_latest_scale_response_with_weights(spark):
    scale_responses = [
        make_scale_response([("04-30", "1")]),
        make_scale_response(
            [("05-01", "150"), ("05-01", "160"), ("05-01", "71,5"), ("13-01", "1")],
            [("05-01", "20"), ("05-02", "21")],
        ),
        make_scale_response([], [("05-01", "99")]),
        make_scale_response([("05-01", "70")], user_id=2),
    ]
    body_df = create_cleaned(
        spark,
        body_series=scale_responses,
        profiles=[{"user_id": 1, "weight_unit": "lb"}],
    ).body_daily
    assert values(body_df) == [
        (1, make_date("05-01"), 160 * 0.45359237, 20.0),
        (2, make_date("05-01"), 70.0, None),
    ]


def test_journal_uses_form_responses_after_last_export_date(spark):
    export_rows = [
        make_journal_answer("05-01 23:00", None),
        make_journal_answer("05-02 01:00", False),
        make_journal_answer("05-01 23:00", True),
        make_journal_answer("05-03 22:00", True, "?"),
    ]
    responses = [
        ["5/3/2024 8:00:00", "", "a gap"],
        ["5/5/2024 9:00:00", "", "Yes, 3"],
        ["5/5/2024 8:00:00", "2024-05-04", "No"],
    ]
    journal_df = create_cleaned(
        spark,
        journal_export=export_rows,
        journal_forms=[form(*responses, ["never"]), form()],
    ).journal_daily
    assert values(journal_df, "date", "alcohol", "source") == [
        (make_date("05-01"), "No", "export"),
        (make_date("05-03"), None, "export"),
        (make_date("05-04"), "Yes, 3", "form"),
    ]


def test_journal_requires_at_least_one_feed(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="journal_export, journal_forms"):
        Cleaned.of(spark, str(tmp_path), DEFAULT_PERIOD).journal_daily.count()
    write_feed(
        tmp_path / "journal_forms.parquet",
        "journal_forms",
        [form(["5/3/2024 8:00:00", "", "no"])],
    )
    assert values(
        Cleaned.of(spark, str(tmp_path), DEFAULT_PERIOD).journal_daily,
        "date",
        "alcohol",
    ) == [(make_date("05-02"), "no")]


def test_dashboard_begins_at_profile_start_date_and_drops_empty_days(spark):
    dashboard_df = create_cleaned(
        spark,
        profiles=[
            {"user_id": 1, "height_m": 1.75, "start_date": make_date("05-01")},
            {"user_id": 2, "height_m": 0.0},
        ],
        body_series=[
            make_scale_response(
                [("04-30", "71"), ("05-01", "70.04")], [("05-01", "20")]
            ),
            make_scale_response([("04-30", "60")], user_id=2),
        ],
        journal_forms=[
            form(["5/3/2024 8:00:00", "", "TRUE"], ["5/4/2024 8:00:00", "", "maybe"])
        ],
    ).dashboard_daily
    assert values(
        dashboard_df,
        "user_id",
        "date",
        "weight",
        "bmi",
        "fat_weight",
        "alcohol",
        "muscle_mass",
    ) == [
        (1, make_date("05-01"), 70.0, 22.9, 14.0, None, None),
        (1, make_date("05-02"), None, None, None, "Yes", None),
        (2, make_date("04-30"), 60.0, None, None, None, None),
    ]
