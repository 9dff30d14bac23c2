"""Tests for incremental refreshes of a store: per-table update rules, failure handling and restarts."""

import logging
from functools import partial

import pytest

from tests.records import (
    make_food_diary,
    make_food_entry,
    reading,
    make_scale_response,
    make_sleep,
    watch_day,
    workout,
)
from tests.support import (
    make_datetime,
    make_date,
    create_feeds,
    create_table_df,
    values,
)
from vitals.jobs.publish import write_with_metrics
from vitals.jobs.refresh import (
    RESUME_LOAD_STEP,
    STALE_EXPORTS,
    STEPS,
    RefreshStep,
    describe_run,
    get_last_run,
    get_observed_metrics,
    refresh,
)
from vitals.jobs.validation import read_load_findings
from vitals.period import Period
from vitals.plans import glucose, training
from vitals.session import setting
from vitals.sources import tables
from vitals.sources.store import partition_of

FIRST_NIGHT = Period(make_date("05-20"))
SECOND_NIGHT = Period(make_date("06-02"))


def run(store, period, *steps, **rows):
    resolved_steps = [STEPS[step] if isinstance(step, str) else step for step in steps]
    refresh(
        create_feeds(store.spark, **rows), store, period, resolved_steps
    ).raise_for_failures()


def test_retracted_sleep_is_deleted_only_within_lookback_window(store):
    sleeps = [make_sleep(date, date) for date in ("05-12", "05-13", "05-20")]
    run(store, FIRST_NIGHT, "sleep_recovery", sleeps=sleeps)
    corrections = [
        make_sleep("05-12", "05-12", nap=True),
        make_sleep("05-13", "05-13", nap=True),
        make_sleep("new", "04-01", user_id=2),
    ]
    run(store, SECOND_NIGHT, "sleep_recovery", sleeps=sleeps + corrections)
    stored = values(store.read_stored(tables.SLEEP_RECOVERY), "sleep_id", "loaded_run")
    assert stored == [("05-12", 1), ("05-20", 2), ("new", 2)]


def get_written_keys(store, table, write_fn):
    """Call `write_fn` and return the (user_id, date) keys of the rows in the files it wrote."""
    folders_before = set(store.folders(table))
    write_fn()
    return values(
        store.read_folders(table, sorted(set(store.folders(table)) - folders_before)),
        "user_id",
        "date",
    )


def test_closed_rows_are_not_rewritten_when_users_churn_every_month(store):
    last_month_by_user = {3: 3, 4: 4, 5: 5, 6: 5}
    workouts = [
        workout(f"0{month}-{day}", user_id=user_id)
        for user_id, last_month in last_month_by_user.items()
        for month in range(3, last_month + 1)
        for day in (16, 30)
    ]
    run(store, Period(make_date("05-30")), "activities", workouts=workouts)
    workouts.append(workout("06-20", user_id=6))
    churned_keys = [
        (3, make_date("03-30")),
        (4, make_date("04-30")),
        (5, make_date("05-30")),
    ]
    for today, newly_closed_keys in (
        ("06-20", [(6, make_date("05-30"))]),
        ("06-21", []),
    ):
        run_refresh = partial(
            run, store, Period(make_date(today)), "activities", workouts=workouts
        )
        assert get_written_keys(store, tables.ACTIVITIES, run_refresh) == [
            *churned_keys,
            *newly_closed_keys,
            (6, make_date("06-20")),
        ]
    assert store.read(tables.ACTIVITIES).count() == len(workouts)


def test_cutoff_moving_backwards_reopens_only_the_affected_partition(store):
    sleeps = [make_sleep(date, date) for date in ("03-20", "04-01", "04-20", "05-20")]
    run(store, FIRST_NIGHT, "sleep_recovery", sleeps=sleeps)
    sleeps += [
        make_sleep("05-20", "05-20", nap=True),
        make_sleep("04-20", "04-20", hours=5),
        make_sleep("04-01", "04-01", hours=5),
    ]
    run(store, SECOND_NIGHT, "sleep_recovery", sleeps=sleeps)
    assert values(store.read(tables.SLEEP_RECOVERY), "sleep_duration") == [(8.0,)] * 3
    run_third_refresh = partial(
        run, store, Period(make_date("06-03")), "sleep_recovery", sleeps=sleeps
    )
    assert get_written_keys(store, tables.SLEEP_RECOVERY, run_third_refresh) == [
        (1, make_date("04-01")),
        (1, make_date("04-20")),
    ]
    stored = values(
        store.read_stored(tables.SLEEP_RECOVERY),
        "sleep_id",
        "sleep_duration",
        "loaded_run",
    )
    assert stored == [("03-20", 8.0, 1), ("04-01", 8.0, 1), ("04-20", 5.0, 3)]


def test_glucose_daily_reads_only_partitions_needed_by_cutoffs_and_new_users(
    store, monkeypatch
):
    def make_feed_rows(*user_dates):
        return {
            "sleeps": [
                make_sleep(date, date, user_id=user_id) for user_id, date in user_dates
            ],
            "glucose_export": [
                reading(
                    f"{date} 09:00",
                    100.0,
                    user_id=user_id,
                    landed_at=make_datetime("06-02"),
                )
                for user_id, date in user_dates
            ],
        }

    def spy_glucose_daily(readings, wake_times):
        scanned_partitions.update(
            partition_of(path.rpartition("/")[0]) for path in readings.inputFiles()
        )
        return original_glucose_daily(readings, wake_times)

    user_dates = [(1, "03-25"), (1, "04-10"), (1, "05-20")]
    run(
        store,
        FIRST_NIGHT,
        "glucose_readings",
        "glucose_daily",
        **make_feed_rows(*user_dates),
    )
    scanned_partitions = set()
    original_glucose_daily = glucose.glucose_daily
    monkeypatch.setattr(glucose, "glucose_daily", spy_glucose_daily)
    run(
        store,
        SECOND_NIGHT,
        "glucose_readings",
        "glucose_daily",
        **make_feed_rows(*user_dates, (1, "06-01"), (2, "03-30")),
    )
    assert scanned_partitions == {202403, 202405, 202406}
    assert store.read(tables.GLUCOSE_DAILY).count() == 5


def test_training_load_uses_stored_activities_when_workout_feed_fails(store):
    def failing_feeds(_):
        raise OSError("made to fail")

    run(store, FIRST_NIGHT, "activities", "training_load", workouts=[workout("05-20")])
    report = refresh(
        failing_feeds,
        store,
        SECOND_NIGHT,
        [STEPS["activities"], STEPS["training_load"]],
    )
    assert (list(report.failed), report.refreshed) == (
        ["activities"],
        ("training_load",),
    )
    assert values(store.read(tables.ACTIVITIES), "date") == [(make_date("05-20"),)]
    assert values(store.read(tables.TRAINING_LOAD), "date")[-1] == (SECOND_NIGHT.today,)


def test_vo2max_is_forward_filled_across_the_cutoff(store):
    watch_days = [watch_day("04-01", vo2max=50.0), watch_day("05-20", vo2max=44.0)]
    workouts = [workout("04-01", distance=1.0)]
    run(store, FIRST_NIGHT, "wellness_daily", watch_days=watch_days, workouts=workouts)
    updates = [watch_day("04-01", vo2max=60.0), watch_day("06-01")]
    run(
        store,
        SECOND_NIGHT,
        "wellness_daily",
        watch_days=watch_days + updates,
        workouts=workouts,
    )
    stored = values(
        store.read_stored(tables.WELLNESS_DAILY), "date", "vo2max", "loaded_run"
    )
    assert stored == [
        (make_date("04-01"), 50.0, 1),
        (make_date("05-20"), 50.0, 2),
        (make_date("06-01"), 50.0, 2),
    ]
    updates.append(watch_day("06-20"))
    run(
        store,
        Period(make_date("06-20")),
        "wellness_daily",
        watch_days=watch_days + updates,
        workouts=workouts,
    )
    assert values(store.read(tables.WELLNESS_DAILY), "vo2max") == [(50.0,)] * 4


def test_stale_glucose_export_deletes_nothing_and_is_reported(store):
    sleeps = [make_sleep("night", "05-20", user_id=user_id) for user_id in (1, 2)]
    export = [
        reading("05-20 09:00", 100.0, user_id=user_id, landed_at=make_datetime("05-20"))
        for user_id in (1, 2)
    ]
    run(store, FIRST_NIGHT, "glucose_daily", sleeps=sleeps, glucose_export=export)
    export += [
        reading(
            "05-20 10:00",
            120.0,
            user_id=user_id,
            landed_at=make_datetime(f"06-0{user_id}"),
        )
        for user_id in (1, 2)
    ]
    run(store, SECOND_NIGHT, "glucose_daily", sleeps=sleeps, glucose_export=export)
    assert values(store.read(tables.GLUCOSE_DAILY), "user_id", "mean_glucose") == [
        (1, 100.0),
        (2, 110.0),
    ]
    assert values(store.read(STALE_EXPORTS)) == [(1,)]


def test_resumed_training_load_exactly_matches_full_recompute(store):
    initial_workouts = [
        workout(date, user_id=user_id)
        for user_id in (1, 2, 3, 4, 5)
        for date in ("04-10", "05-10")
    ]
    run(store, FIRST_NIGHT, RESUME_LOAD_STEP, workouts=initial_workouts)
    updated_workouts = [
        *initial_workouts[:6],
        initial_workouts[7],
        workout("04-20", user_id=2),
        workout("04-01", user_id=3),
    ]
    run(store, SECOND_NIGHT, RESUME_LOAD_STEP, workouts=updated_workouts)
    activities_df = training.activities(
        create_feeds(store.spark, workouts=updated_workouts)("workouts"), SECOND_NIGHT
    )
    expected_df = training.training_load(activities_df, SECOND_NIGHT.today)
    stored_df = store.read_stored(tables.TRAINING_LOAD)
    assert values(stored_df, *expected_df.columns) == values(expected_df)
    replay_start_df = (
        stored_df.filter("loaded_run = 2").groupBy("user_id").agg({"date": "min"})
    )
    assert values(replay_start_df) == [
        (1, make_date("05-21")),
        (2, make_date("04-20")),
        (3, make_date("04-01")),
        (4, make_date("05-10")),
    ]


def test_validation_findings_are_reported_without_blocking_the_write(store, caplog):
    with caplog.at_level(logging.INFO, "vitals"):
        run(
            store,
            FIRST_NIGHT,
            "training_load",
            workouts=[workout("05-20", load=1000.0)],
        )
    assert store.read(tables.TRAINING_LOAD).count() == 1
    assert values(read_load_findings(store), "rule") == [
        ("high_atl",),
        ("high_ctl",),
        ("high_tss",),
    ]
    assert "high_tss" in caplog.text


def test_row_counts_and_rule_violations_are_observed_during_the_write(
    store, monkeypatch
):
    monkeypatch.setattr(
        store, "read_folders", lambda *_: pytest.fail("a stored table was read")
    )
    run(
        store,
        FIRST_NIGHT,
        "training_load",
        workouts=[workout("05-19", load=1000.0), workout("05-20", user_id=2)],
    )
    violation_counts = {"high_tss": 1, "high_ctl": 2, "high_atl": 2, "tsb_jump": 1}
    assert values(
        get_observed_metrics(store).filter("days > 0").drop("table_name", "measure")
    ) == [
        (rule, days, 3, make_date("05-19"), make_date("05-20"))
        for rule, days in sorted(violation_counts.items())
    ]
    for weights, non_null_count in [([70.0, None], 1), ([], 0)]:
        body_df = create_table_df(
            store.spark,
            tables.BODY_DAILY,
            [{"date": make_date("05-01"), "weight": kg} for kg in weights],
        )
        write_with_metrics(store, tables.BODY_DAILY, body_df.distinct())
        metrics = store.metrics(tables.BODY_DAILY)
        assert (metrics["row_count"], metrics["filled"]) == (
            len(weights),
            {"weight": non_null_count, "body_fat": 0},
        )


def test_restarting_an_interrupted_run_does_not_apply_the_cutoff_twice(store):
    def interrupt(*_):
        raise KeyboardInterrupt

    diaries = [
        make_food_diary("05-19", make_food_entry("egg")),
        make_food_diary("05-20", make_food_entry("half logged")),
    ]
    run(store, FIRST_NIGHT, "meal_items", food_diaries=diaries)
    diaries += [
        make_food_diary("05-19", make_food_entry("edited too late")),
        make_food_diary("05-20"),
    ]
    with pytest.raises(KeyboardInterrupt):
        run(
            store,
            SECOND_NIGHT,
            "meal_items",
            RefreshStep(tables.INTEGRATED_DAILY, interrupt),
            food_diaries=diaries,
        )
    run(store, SECOND_NIGHT, "meal_items", food_diaries=diaries)
    assert values(store.read(tables.MEAL_ITEMS), "food") == [("egg",)]
    assert get_last_run(store)["number"] == 2


def test_feed_failure_leaves_its_table_unchanged_and_publishes_the_rest(store):
    run(
        store,
        FIRST_NIGHT,
        "body_daily",
        body_series=[make_scale_response([("05-01", "70")])],
    )
    healthy_feeds = create_feeds(store.spark, workouts=[workout("06-02")])

    def read_feed(name):
        if name == "body_series":
            raise OSError("made to fail")
        return healthy_feeds(name)

    report = refresh(read_feed, store, SECOND_NIGHT)
    assert get_last_run(store)["failed"] == {"body_daily": "made to fail"}
    assert values(store.read(tables.DASHBOARD_DAILY), "date", "weight", "ctl") == [
        (make_date("05-01"), 70.0, None),
        (make_date("06-02"), None, 61.2),
    ]
    assert values(
        describe_run(store, report).filter("status = 'kept'"), "table_name", "row_count"
    ) == [("body_daily", 1)]
    with pytest.raises(ExceptionGroup, match="body_daily"):
        report.raise_for_failures()


def test_refresh_uses_small_input_partitions_and_restores_session_config(spark, store):
    conf_key = "spark.sql.files.maxPartitionBytes"
    observed_values = []
    original_value = spark.conf.get(conf_key)
    step = RefreshStep(
        tables.BODY_DAILY, lambda *_: observed_values.append(spark.conf.get(conf_key))
    )
    run(store, FIRST_NIGHT, step)
    with setting(spark, conf_key, "1m"):
        run(store, SECOND_NIGHT, step)
    assert (observed_values, spark.conf.get(conf_key)) == (
        [str(16 << 20), "1m"],
        original_value,
    )
