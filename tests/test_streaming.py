"""Streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import os
from collections import Counter
from datetime import timedelta
from functools import partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.records import (
    reading,
    make_recovery,
    make_sleep,
    make_timed_meal,
    watch_day,
    workout,
)
from tests.support import (
    assert_matches_sql,
    make_datetime,
    make_date,
    create_feeds,
    count_scanned_rows,
    values,
    write_feed,
)
from vitals.period import DEFAULT_PERIOD, Period
from vitals.plans.cleaning import Cleaned
from vitals.queries.definitions import build_standalone_sql
from vitals.session import setting
from vitals.sources import keyed
from vitals.sources.feeds import streamed_feeds
from vitals.sources.keyed import KeyedTable
from vitals.sources.store import CommitLog, Store
from vitals.streaming import glucose, load, meals, watch
from vitals.streaming import sleep as sleep_stream
from vitals.streaming.load_state import AthleteState
from vitals.streaming.sink import ChainedQuery

# Name of the reference SQL definition -> (streaming job, output table, input feeds).
JOBS = {
    "stream_watch_upsert": (
        watch.keep_watch_days,
        watch.LIVE_WATCH_DAYS,
        ["watch_days"],
    ),
    "stream_training_load": (
        load.keep_training_load,
        load.LIVE_TRAINING_LOAD,
        ["workouts"],
    ),
    "stream_sleep_recovery": (
        sleep_stream.keep_sleep_recovery,
        sleep_stream.LIVE_SLEEP_RECOVERY,
        ["sleeps", "recoveries"],
    ),
    "stream_glucose_ingest": (
        glucose.keep_readings,
        glucose.LIVE_READINGS,
        ["glucose_export"],
    ),
    "stream_daily_glucose": (
        glucose.keep_daily_glucose,
        glucose.LIVE_GLUCOSE_DAYS,
        ["glucose_export"],
    ),
    "stream_glucose_spikes": (
        glucose.keep_spikes,
        glucose.LIVE_GLUCOSE_SPIKES,
        ["glucose_export"],
    ),
    "stream_meal_peaks": (
        meals.keep_meal_peaks,
        meals.LIVE_MEAL_PEAKS,
        ["glucose_export", "timed_meals"],
    ),
}


@pytest.fixture(autouse=True)
def few_buckets_and_state_stores(spark):
    with setting(spark, "spark.sql.shuffle.partitions", "3"):
        yield


def make_crashing_store(store: Store, table, at_write: int = 2) -> Store:
    """Return a store that fails right after write number `at_write` to the table, before Spark commits the batch."""
    crashing_store = Store(store.spark, store.root)
    write_counter = count(1)

    def add_then_fail(number, **record):
        CommitLog.add(crashing_store.ledger(table.name), number, **record)
        if next(write_counter) == at_write:
            raise OSError("made to fail")

    crashing_store.ledger(table.name).add = add_then_fail
    return crashing_store


def read_last_write(store: Store, table: KeyedTable, *columns: str) -> list[tuple]:
    return values(store.read_folders(table, store.folders(table)[-1:]), *columns)


@pytest.fixture
def traffic(monkeypatch):
    """Count the rows read from and written to the keyed tables' files."""
    row_counts = Counter()
    original_versions = KeyedTable.versions
    original_add_folder = keyed._add_folder

    def track_reads(table, store, folders, locators=None):
        row_counts["read"] += count_scanned_rows(
            original_versions(table, store, folders, locators)
        )
        return original_versions(table, store, folders, locators)

    def track_writes(store, table, bucketed_df, retained_folders, tag):
        existing_folders = set(store.folders(table))
        original_add_folder(store, table, bucketed_df, retained_folders, tag)
        for folder in set(store.folders(table)) - existing_folders:
            row_counts["written"] += sum(
                pq.read_metadata(path).num_rows
                for path in Path(folder).glob("*.parquet")
            )

    monkeypatch.setattr(KeyedTable, "versions", track_reads)
    monkeypatch.setattr(keyed, "_add_folder", track_writes)
    return row_counts


@pytest.fixture
def deliver(store):
    """Return a helper that writes one new file per feed and runs a job from its checkpoint until it catches up."""
    file_counter, seq_counter = count(), count(1)

    def write_and_run(
        job, period=DEFAULT_PERIOD, target_store=store, **records_by_feed
    ):
        landing_dir = Path(f"{target_store.root}-landing")
        for feed, records in records_by_feed.items():
            records_with_seq = [
                {"seq": next(seq_counter), **record} for record in records
            ]
            write_feed(
                landing_dir / f"{feed}.parquet" / f"{next(file_counter)}.parquet",
                feed,
                records_with_seq,
            )
        query = job(streamed_feeds(store.spark, str(landing_dir)), target_store, period)
        query.awaitTermination()
        return query

    return write_and_run


def land_in_three_files(rows, folder: Path) -> None:
    folder.mkdir()
    for file_number, indices in enumerate(np.array_split(np.arange(len(rows)), 3), 1):
        pq.write_table(rows.take(indices), folder / f"{file_number}.parquet")
        os.utime(folder / f"{file_number}.parquet", (file_number, file_number))


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_reference_sql_after_crash_and_restart(
    spark, store, data_dir, tmp_path, name
):
    job, table, feeds = JOBS[name]
    for feed in feeds:
        rows = pq.read_table(Path(data_dir) / f"{feed}.parquet")
        land_in_three_files(
            rows.take(np.random.default_rng(5).permutation(len(rows))),
            tmp_path / f"{feed}.parquet",
        )

    source_feeds = streamed_feeds(spark, str(tmp_path), files_per_batch=1)
    table_written_per_file = (
        load.LIVE_DAY_SCORES if table is load.LIVE_TRAINING_LOAD else table
    )
    with pytest.raises(StreamingQueryException, match="made to fail"):
        job(
            source_feeds,
            make_crashing_store(store, table_written_per_file),
            DEFAULT_PERIOD,
        ).awaitTermination()
    resumed_query = job(source_feeds, store, DEFAULT_PERIOD)
    resumed_query.awaitTermination()
    source_query = (
        resumed_query.feeder
        if isinstance(resumed_query, ChainedQuery)
        else resumed_query
    )
    assert [progress.batchId for progress in source_query.recentProgress][:2] == [1, 2]
    assert_matches_sql(
        store.read(table), data_dir, build_standalone_sql(f"FROM {name}")
    )


def test_files_split_by_user_preserve_readings_and_off_time_counts(
    spark, store, data_dir, tmp_path
):
    export = pq.read_table(Path(data_dir) / "glucose_export.parquet")
    land_in_three_files(export.sort_by("user_id"), tmp_path / "glucose_export.parquet")
    source_feeds = streamed_feeds(spark, str(tmp_path), files_per_batch=1)
    crashing_store = make_crashing_store(store, glucose.LIVE_OFF_TIME_READINGS)
    with pytest.raises(StreamingQueryException, match="made to fail"):
        glucose.keep_daily_glucose(
            source_feeds, crashing_store, DEFAULT_PERIOD
        ).awaitTermination()
    glucose.keep_daily_glucose(source_feeds, store, DEFAULT_PERIOD).awaitTermination()
    assert_matches_sql(
        store.read(glucose.LIVE_GLUCOSE_DAYS),
        data_dir,
        build_standalone_sql("FROM stream_daily_glucose"),
    )
    off_time_sql = """
        SELECT user_id, landed_at::DATE AS date, count(*) AS readings FROM glucose_export
        WHERE seq IN (SELECT seq FROM glucose_readings EXCEPT SELECT seq FROM on_time_readings) GROUP BY ALL
    """
    assert_matches_sql(
        store.read(glucose.LIVE_OFF_TIME_READINGS),
        data_dir,
        build_standalone_sql(off_time_sql),
    )


# For each job with keyed tables, a factory that builds one record of its first feed for a given date.
RECORD_FACTORIES = {
    "stream_watch_upsert": watch_day,
    "stream_training_load": workout,
    "stream_sleep_recovery": lambda date, **kwargs: make_sleep(date, date, **kwargs),
    "stream_glucose_ingest": partial(reading, glucose=150.0),
    "stream_daily_glucose": partial(reading, glucose=150.0),
    "stream_glucose_spikes": partial(reading, glucose=150.0),
}


@pytest.mark.parametrize("name", RECORD_FACTORIES)
def test_batch_io_is_roughly_constant_with_ten_times_the_users(
    spark, tmp_path, deliver, traffic, name
):
    job, _, (feed, *other_feeds) = JOBS[name]
    io_counts = []
    history_dates = [f"05-{day:02d}" for day in range(1, 21)]

    def make_records(dates, user_ids):
        return [
            RECORD_FACTORIES[name](date, user_id=user_id, landed_at=make_datetime(date))
            for date in dates
            for user_id in user_ids
        ]

    for num_users in (40, 400):
        store = Store(spark, str(tmp_path / f"of-{num_users}"), buckets=num_users // 10)
        deliver(
            job,
            target_store=store,
            **{feed: make_records(history_dates, range(num_users))},
            **dict.fromkeys(other_feeds, ()),
        )
        traffic.clear()
        deliver(
            job, target_store=store, **{feed: make_records(["05-01", "06-29"], [7])}
        )
        io_counts.append(traffic.copy())
    small_store_io, large_store_io = io_counts
    assert 0 < small_store_io["written"] == large_store_io["written"] <= 6
    assert (
        large_store_io["read"] <= 2 * small_store_io["read"] < 400 * len(history_dates)
    )


def test_spike_batch_writes_only_changed_episodes(store, deliver):
    def ingest_high_readings(*times, user_ids=(7,)):
        high_readings = [
            reading(time, 150.0, user_id=user_id, landed_at=make_datetime("06-03"))
            for time in times
            for user_id in user_ids
        ]
        deliver(glucose.keep_spikes, glucose_export=high_readings)

    three_day_timestamps = [
        f"{make_datetime('05-30') + timedelta(minutes=20 * step):%m-%d %H:%M}"
        for step in range(3 * 72)
    ]
    ingest_high_readings(
        *three_day_timestamps,
        "06-02 05:00",
        "06-02 08:00",
        "06-02 08:40",
        user_ids=range(10),
    )
    ingest_high_readings("05-30 12:10", "06-02 08:20")
    assert read_last_write(
        store, glucose.LIVE_GLUCOSE_SPIKES, "user_id", "start_ts", "end_ts", "readings"
    ) == [
        (7, make_datetime("05-30"), make_datetime("06-01 23:40"), 217),
        (7, make_datetime("06-02 08:00"), make_datetime("06-02 08:40"), 3),
    ]
    ingest_high_readings("06-02 00:09")
    ingest_high_readings("06-02 00:39")
    ingest_high_readings()
    episodes_df = store.read(glucose.LIVE_GLUCOSE_SPIKES)
    assert values(episodes_df.groupBy("user_id").count()) == [
        (user_id, 4) for user_id in range(10)
    ]
    assert values(episodes_df.where("user_id = 7"), "end_ts", "readings")[:2] == [
        (make_datetime("06-02 00:09"), 218),
        (make_datetime("06-02 00:39"), 1),
    ]


def test_spike_batch_for_all_users_scans_only_recent_episodes(spark, store, deliver):
    dates = [f"05-{day:02d}" for day in range(1, 31)]
    user_ids = range(900)
    high_readings = [
        reading(date, 150.0, user_id=user_id, landed_at=make_datetime(date))
        for date in dates
        for user_id in user_ids
    ]
    deliver(glucose.keep_spikes, glucose_export=high_readings)
    last_day_df = Cleaned(
        create_feeds(spark, glucose_export=high_readings[-len(user_ids) :]),
        DEFAULT_PERIOD,
    ).glucose_readings
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        mergeable_df = glucose._read_mergeable_episodes(
            store, glucose._sessionize_within_days(last_day_df)
        )
        assert (
            mergeable_df.count()
            == len(user_ids)
            <= count_scanned_rows(mergeable_df)
            < len(high_readings) / 5
        )


def test_running_job_picks_up_new_files_and_keeps_highest_seq(spark, store, tmp_path):
    def write_watch_day(seq: int, stress: float) -> None:
        # Spark ignores dot-prefixed files, so it never reads a partially written one.
        temp_file = tmp_path / "watch_days.parquet" / f".{seq}"
        write_feed(temp_file, "watch_days", [watch_day("05-01", stress, seq=seq)])
        temp_file.rename(temp_file.with_name(f"{seq}.parquet"))

    write_watch_day(1, 10.0)
    query = watch.keep_watch_days(
        streamed_feeds(spark, str(tmp_path)), store, DEFAULT_PERIOD, every="1 second"
    )
    try:
        for seq, stress in [(3, 30.0), (2, 20.0)]:
            write_watch_day(seq, stress)
            query.processAllAvailable()
            assert values(
                store.read(watch.LIVE_WATCH_DAYS), "seq", "average_stress_level"
            ) == [(3, 30.0)]
    finally:
        query.stop()


def test_training_load_extends_to_later_period_and_drops_late_workouts(
    spark, store, deliver
):
    earlier_period = Period(make_date("05-30"))
    later_period = Period(make_date("06-05"))
    date_by_user = {1: "05-28", 2: "05-28", 3: "06-01"}
    initial_workouts = [
        workout(date, user_id=user_id, landed_at=make_datetime(date))
        for user_id, date in date_by_user.items()
    ]
    corrected_workout = workout(
        "05-28", load=200.0, landed_at=make_datetime("06-04 23:59")
    )
    late_workout = workout("05-28", load=9.0, landed_at=make_datetime("06-05"))
    deliver(load.keep_training_load, earlier_period, workouts=initial_workouts)
    deliver(
        load.keep_training_load,
        later_period,
        workouts=[corrected_workout, late_workout],
    )
    expected_df = Cleaned(
        create_feeds(spark, workouts=[*initial_workouts, corrected_workout]),
        later_period,
    ).training_load
    assert values(store.read(load.LIVE_TRAINING_LOAD)) == values(expected_df)


def assert_training_load_matches(store, workouts, period):
    expected_df = Cleaned(
        create_feeds(store.spark, workouts=workouts), period
    ).training_load
    assert values(store.read(load.LIVE_TRAINING_LOAD)) == values(expected_df)


def test_load_state_emits_only_changed_days_and_advances_without_table_reads(
    store, deliver, traffic
):
    current_period = Period(make_date("06-10"))
    later_period = Period(make_date("06-12"))
    table = load.LIVE_TRAINING_LOAD
    workouts = [
        workout(date, user_id=user_id, landed_at=make_datetime(date))
        for user_id in (1, 2)
        for date in ("04-01", "06-08")
    ]
    deliver(load.keep_training_load, current_period, workouts=workouts)

    workouts += [workouts[3], workout("06-09", landed_at=make_datetime("06-10"))]
    deliver(load.keep_training_load, current_period, workouts=workouts[-2:])
    assert read_last_write(store, table, "user_id", "date") == [
        (1, make_date("06-09")),
        (1, make_date("06-10")),
    ]

    traffic.clear()
    with pytest.raises(StreamingQueryException, match="made to fail"):
        deliver(
            load.keep_training_load,
            later_period,
            target_store=make_crashing_store(store, table, at_write=1),
        )
    (state_operator,) = deliver(
        load.keep_training_load, later_period
    ).last.lastProgress.stateOperators
    assert traffic == {"written": 4}
    assert (state_operator.operatorName, state_operator.numRowsTotal) == (
        "applyInPandasWithState",
        2,
    )
    assert_training_load_matches(store, workouts, later_period)

    workouts += [workouts[2], workout("05-01", landed_at=make_datetime("05-02"))]
    deliver(load.keep_training_load, later_period, workouts=workouts[-2:])
    assert read_last_write(store, table, "user_id", "date") == [
        (1, make_date("05-01") + timedelta(days)) for days in range(43)
    ]
    assert_training_load_matches(store, workouts, later_period)
    with pytest.raises(ValueError, match="cannot go back"):
        deliver(load.keep_training_load, current_period)


def test_chained_load_queries_stay_active_and_exchange_one_row_per_athlete(
    spark, store, tmp_path
):
    workouts = [
        workout(
            "06-28", duration=float(seconds), load=0.1, landed_at=make_datetime("06-28")
        )
        for seconds in range(3_000)
    ]
    write_feed(tmp_path / "workouts.parquet" / "hot.parquet", "workouts", workouts)
    query = load.keep_training_load(
        streamed_feeds(spark, str(tmp_path)), store, DEFAULT_PERIOD, every="0 seconds"
    )
    try:
        query.processAllAvailable()
        assert query.feeder.isActive and query.last.isActive
    finally:
        query.stop()
    changes_df = spark.read.parquet(f"{store.root}/live_day_scores_changes/*")
    assert values(changes_df.where("user_id = 1").selectExpr("size(scores)")) == [(1,)]
    assert_training_load_matches(store, workouts, DEFAULT_PERIOD)


def test_load_stream_follows_clock_and_keeps_workouts_arriving_at_midnight(
    spark, store, tmp_path
):
    workouts = []

    def write_workouts(*dates, user_id):
        dates_with_seq = enumerate(dates, len(workouts))
        new_workouts = [
            workout(date, user_id=user_id, landed_at=make_datetime(date), seq=seq)
            for seq, date in dates_with_seq
        ]
        temp_file = tmp_path / "workouts.parquet" / f".{user_id}"
        write_feed(temp_file, "workouts", new_workouts)
        temp_file.rename(temp_file.with_name(f"{user_id}.parquet"))
        workouts.extend(new_workouts)

    def fake_clock():
        query.processAllAvailable()
        assert_training_load_matches(store, workouts, Period(make_date("06-10")))
        write_workouts("05-28", "06-10", user_id=2)
        yield from (make_date("06-11"), make_date("06-01"), make_date("06-12"))
        query.processAllAvailable()
        query.stop()
        yield make_date("06-12")

    write_workouts("05-01", "06-12", user_id=1)
    query = load.keep_training_load(
        streamed_feeds(spark, str(tmp_path)),
        store,
        Period(make_date("06-10")),
        "0 seconds",
    )
    query.follow(partial(next, fake_clock()))
    assert_training_load_matches(store, workouts, Period(make_date("06-12")))


def test_athlete_state_size_is_bounded():
    incremental_state = AthleteState()
    batch_state = AthleteState()
    for today in range(1_000):
        incremental_state.take(today, {today: float(today % 90)}, None)
        last_day = incremental_state.run_to(today, [0.9, 0.5], load.OPEN_WINDOW_DAYS)[
            -1
        ]
        assert len(incremental_state.scores) <= load.OPEN_WINDOW_DAYS
    batch_state.take(
        0, {today: float(today % 90) for today in range(1_000)}, restated_from=0
    )
    assert batch_state.run_to(999, [0.9, 0.5], load.OPEN_WINDOW_DAYS)[-1] == last_day
    assert (batch_state.closed_load, batch_state.scores) == (
        incremental_state.closed_load,
        incremental_state.scores,
    )
    assert incremental_state.take(999, {999: 1.0}, None) == []


def test_glucose_state_retains_nine_days_and_merges_older_days_exactly(
    store, deliver, traffic
):
    def make_on_time_reading(date, value):
        return reading(date, value, landed_at=make_datetime(date))

    month_readings = [
        make_on_time_reading(f"05-{day:02d}", 90.0) for day in range(1, 31)
    ]
    (state_operator,) = deliver(
        glucose.keep_daily_glucose, glucose_export=month_readings
    ).lastProgress.stateOperators
    assert state_operator.numRowsTotal == 9
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)

    for date, expect_table_read in [("05-22", False), ("05-21", True)]:
        traffic.clear()
        deliver(
            glucose.keep_daily_glucose,
            glucose_export=[
                make_on_time_reading(date, 100.0),
                make_on_time_reading(date, 110.0),
            ],
        )
        assert (traffic["read"] > 0) == expect_table_read
        written_rows = read_last_write(
            store, glucose.LIVE_GLUCOSE_DAYS, *glucose.LIVE_GLUCOSE_DAYS.columns
        )
        assert written_rows == [
            (1, make_date(date), 3, 100.0, pytest.approx(10.0), 110.0)
        ]


def test_sleep_moved_to_another_date_is_replaced_by_next_candidate(store, deliver):
    job = sleep_stream.keep_sleep_recovery
    table = sleep_stream.LIVE_SLEEP_RECOVERY
    deliver(job, sleeps=[], recoveries=[make_recovery("moved", 70.0)])
    deliver(
        job,
        sleeps=[
            make_sleep("other", "05-31 01:00"),
            make_sleep("moved", "05-31 02:00"),
            make_sleep("nap", "04-01"),
        ],
    )
    assert values(store.read(table), "sleep_id", "recovery_score") == [
        ("moved", 70.0),
        ("nap", None),
    ]
    deliver(
        job,
        sleeps=[
            make_sleep("moved", "05-31 22:00"),
            make_sleep("nap", "04-01", nap=True),
        ],
    )
    assert values(store.read(table), "date", "sleep_id") == [
        (make_date("05-31"), "other"),
        (make_date("06-01"), "moved"),
    ]


def test_clock_skewed_reading_is_counted_without_dropping_valid_readings(
    store, deliver
):
    future_reading = reading(
        "05-08", 1.0, device_time="08-05-2031 00:00", landed_at=make_datetime("05-08")
    )
    deliver(
        glucose.keep_daily_glucose,
        glucose_export=[
            future_reading,
            reading("05-09 23:59", 90.0, landed_at=make_datetime("05-08")),
        ],
    )
    late_readings = [
        reading(time, 100.0, landed_at=make_datetime("05-08 23:59"))
        for time in ("05-01 00:00", "04-30 23:59")
    ]
    deliver(glucose.keep_daily_glucose, glucose_export=late_readings)
    assert values(store.read(glucose.LIVE_GLUCOSE_DAYS), "date", "mean_glucose") == [
        (make_date("05-01"), 100.0),
        (make_date("05-09"), 90.0),
    ]
    assert values(store.read(glucose.LIVE_OFF_TIME_READINGS)) == [
        (1, make_date("05-08"), 2)
    ]


def test_newer_export_upserts_readings_and_quarantines_invalid_rows(store, deliver):
    deliver(
        glucose.keep_readings,
        glucose_export=[
            reading("05-01", 90.0),
            reading("05-01", 80.0, device_serial="B"),
        ],
    )
    deliver(
        glucose.keep_readings,
        glucose_export=[
            reading("05-01", 95.0, device_time="01/05/2024 00:00"),
            reading("05-01", None),
        ],
    )
    assert values(store.read(glucose.LIVE_READINGS), "device_serial", "glucose") == [
        (None, 95.0),
        ("B", 80.0),
    ]
    assert values(store.read(glucose.LIVE_READING_REJECTS), "seq", "reason") == [
        (4, "no_value")
    ]


def test_late_reading_merges_episodes_across_month_boundary(store, deliver):
    for times in (
        ["05-31 23:20", "05-31 23:45", "06-01 00:30", "06-01 01:00"],
        ["06-01 00:10"],
    ):
        deliver(
            glucose.keep_spikes,
            glucose_export=[
                reading(time, 150.0, landed_at=make_datetime("06-02")) for time in times
            ],
        )
    assert values(
        store.read(glucose.LIVE_GLUCOSE_SPIKES), "start_ts", "end_ts", "readings"
    ) == [
        (make_datetime("05-31 23:20"), make_datetime("06-01 00:30"), 4),
        (make_datetime("06-01 01:00"), make_datetime("06-01 01:00"), 1),
    ]


def test_meals_join_readings_in_any_arrival_order_across_week_and_month_boundaries(
    store, deliver
):
    deliver(
        meals.keep_meal_peaks,
        glucose_export=[],
        timed_meals=[make_timed_meal("03-31 23:00"), make_timed_meal("05-01")],
    )
    deliver(
        meals.keep_meal_peaks,
        glucose_export=[
            reading(f"04-01 {time}", 150.0) for time in ("00:30", "01:00", "01:01")
        ],
    )
    deliver(meals.keep_meal_peaks, timed_meals=[make_timed_meal("03-31 23:00")])
    peaks = values(
        store.read(meals.LIVE_MEAL_PEAKS), "readings", "peak_glucose", "peak_ts"
    )
    assert peaks == [(0, None, None), *[(2, 150.0, make_datetime("04-01 00:30"))] * 2]
