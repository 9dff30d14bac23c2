"""Tests for the generic operators, using small examples and brute-force reference implementations."""

import math
import random
from datetime import timedelta
from fractions import Fraction

import pytest

from tests.support import make_datetime, make_date, create_df, values
from vitals.operators import (
    USER_KEYS,
    columns,
    daily,
    grids,
    incremental,
    rows,
    temporal,
)
from vitals.operators.smoothing import exponential_load

DAYS_SCHEMA = "user_id BIGINT, date DATE, x DOUBLE"


def may_date(day: int):
    return make_date("04-30") + timedelta(days=day)


def create_days_df(spark, days, x=None, user_id=1):
    return create_df(spark, DAYS_SCHEMA, [(user_id, may_date(day), x) for day in days])


@pytest.fixture(scope="module")
def instants():
    """Return readings for two users across several day boundaries, with a one-week gap and a far-future outlier."""
    rng = random.Random(1)
    minutes = [*range(0, 3 * 1440, 5), *range(10 * 1440, 11 * 1440, 5)]
    readings = [
        (
            user_id,
            make_datetime("03-30 00:00") + timedelta(minutes=minute),
            float(rng.randrange(60, 200)),
        )
        for user_id in (1, 2)
        for minute in rng.sample(minutes, 250)
    ]
    return [*readings, (1, make_datetime("01-01 00:00").replace(year=2031), 99.0)]


def test_conform_schema_renames_fills_casts_and_drops(spark):
    source_df = create_df(
        spark, "extra STRING, old INT, a INT", [("x", 1, None), ("y", None, 2)]
    )
    conformed_df = columns.conform_schema(
        source_df, {"a": "DOUBLE", "b": "DATE"}, renamed={"old": "a"}
    )
    assert conformed_df.dtypes == [("a", "double"), ("b", "date")]
    assert values(conformed_df) == [(1.0, None), (2.0, None)]


def test_dedup_latest_keeps_entire_latest_row_including_nulls(spark):
    versions_df = create_df(
        spark,
        "key STRING, seq INT, x STRING",
        [("a", 1, "old"), ("a", 2, None), ("a", 2, None), (None, 3, "z")],
    )
    assert values(rows.dedup_latest(versions_df.repartition(3), ["key"])) == [
        (None, 3, "z"),
        ("a", 2, None),
    ]


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = create_df(
        spark, "user_id INT, id INT", [(min(n % 7, 3), n) for n in range(-50, 50)]
    )
    users_df = create_df(
        spark, "user_id INT, name STRING", [(1, "a"), (3, "hot"), (9, "unused")]
    )
    assert values(rows.salted_join(skewed_df, users_df, USER_KEYS, "id")) == values(
        skewed_df.join(users_df, "user_id")
    )


@pytest.mark.parametrize("block", ["0", "step DIV 4", "step"])
def test_ordered_split_is_independent_of_block_partitioning(spark, block):
    series_df = create_df(
        spark,
        "user_id INT, step INT",
        [(size, step) for size in (1, 7, 23) for step in range(size)],
    )
    split_df = rows.ordered_split(
        series_df,
        USER_KEYS,
        block=block,
        order="step",
        eligible="step % 3 != 1",
        train_share=Fraction(4, 5),
    )
    expected = []
    for size in (1, 7, 23):
        eligible = [step for step in range(size) if step % 3 != 1]
        labels = {
            step: "train" if index < len(eligible) * 4 // 5 else "test"
            for index, step in enumerate(eligible)
        }
        expected += [(size, step, labels.get(step)) for step in range(size)]
    assert values(split_df) == expected


def test_join_daily_sources_matches_full_outer_join(spark):
    left_df = create_days_df(spark, [1, 2], 1.0).union(
        create_days_df(spark, [2], None, user_id=2)
    )
    right_df = create_days_df(spark, [2, 3], 2.0).withColumnRenamed("x", "y")
    assert values(daily.join_daily_sources([left_df, right_df])) == values(
        left_df.join(right_df, ["user_id", "date"], "full")
    )


def test_source_cutover_does_not_backfill_gaps_from_fallback(spark):
    fallback_df = create_days_df(spark, [2, 3, 4], 2.0).union(
        create_days_df(spark, [1], 2.0, user_id=2)
    )
    merged_df = daily.source_cutover(create_days_df(spark, [1, 3], 1.0), fallback_df)
    assert values(merged_df) == [
        (1, may_date(1), 1.0),
        (1, may_date(3), 1.0),
        (1, may_date(4), 2.0),
        (2, may_date(1), 2.0),
    ]


def test_densify_calendar_spans_each_users_first_date_to_end_date(spark):
    sparse_df = create_days_df(spark, [1, 3, 9], 5.0).union(
        create_days_df(spark, [9], 5.0, user_id=2)
    )
    assert values(daily.densify_calendar(sparse_df, may_date(4))) == [
        (1, may_date(1), 5.0),
        (1, may_date(2), None),
        (1, may_date(3), 5.0),
        (1, may_date(4), None),
    ]


def test_find_date_gaps_returns_missing_ranges_between_observed_dates(spark):
    observed_df = create_days_df(spark, [1, 2, 5, 7, 4000]).union(
        create_days_df(spark, [3], user_id=2)
    )
    assert values(daily.find_date_gaps(observed_df)) == [
        (1, may_date(3), may_date(4), 2),
        (1, may_date(6), may_date(6), 1),
        (1, may_date(8), may_date(3999), 3992),
    ]


def test_exponential_load_matches_sequential_recurrence_exactly(spark):
    rng, decay = random.Random(2), math.exp(-1 / 7)
    series, expected = [], []
    for length in (1, 2, 32, 33, 34, 65, 6000):
        level = None
        for day in range(length):
            x = rng.choice([0.0, rng.uniform(0, 300)])
            level = x if level is None else decay * level + (1 - decay) * x
            series.append((length, may_date(day), x))
            expected.append((*series[-1], level))
    rng.shuffle(series)
    assert (
        values(
            exponential_load(create_df(spark, DAYS_SCHEMA, series), "x", {"level": 7})
        )
        == expected
    )


def test_exponential_load_resumes_from_seed_value(spark):
    seeded_df = create_df(
        spark,
        f"{DAYS_SCHEMA}, level DOUBLE",
        [(1, may_date(1), 9.0, 50.0), (1, may_date(2), 0.0, None)],
    )
    assert values(exponential_load(seeded_df, "x", {"level": 7}), "date", "level") == [
        (may_date(1), 50.0),
        (may_date(2), math.exp(-1 / 7) * 50),
    ]


@pytest.mark.parametrize("hours", [2, 30])
def test_forward_max_window_crosses_day_boundaries(spark, instants, hours):
    window = timedelta(hours=hours)
    peaks_df = temporal.with_forward_max(
        create_df(spark, "user_id INT, ts TIMESTAMP_NTZ, x DOUBLE", instants),
        "x",
        window,
        "peak",
    )
    expected = [
        (
            uid,
            ts,
            max(
                x
                for other_uid, other_ts, x in instants
                if other_uid == uid and ts <= other_ts <= ts + window
            ),
        )
        for uid, ts, _ in instants
    ]
    assert values(peaks_df, "user_id", "ts", "peak") == sorted(expected)


def test_seconds_until_next_is_capped_at_limit(spark, instants):
    readings_df = create_df(spark, "user_id INT, ts TIMESTAMP_NTZ, x DOUBLE", instants)
    expected = [
        (
            uid,
            ts,
            min(
                [
                    900,
                    *(
                        (other_ts - ts).total_seconds()
                        for other_uid, other_ts, _ in instants
                        if other_uid == uid and other_ts > ts
                    ),
                ]
            ),
        )
        for uid, ts, _ in instants
    ]
    assert values(
        temporal.with_seconds_until_next(readings_df, timedelta(minutes=15), "s"),
        "user_id",
        "ts",
        "s",
    ) == sorted(expected)


def test_asof_join_matches_nearest_point_at_any_distance(spark, instants):
    points = {(uid, ts): x for uid, ts, x in instants}
    offsets = [*range(-3000, 13 * 86400, 4350), 2000 * 86400, 4000 * 86400]
    probes = {
        (uid, make_datetime("03-30 00:00") + timedelta(seconds=offset))
        for uid in (1, 2, 3)
        for offset in offsets
    }
    series = [(*key, points.get(key), key in probes) for key in points.keys() | probes]
    matches_df = temporal.asof_nearest(
        create_df(
            spark, "user_id INT, ts TIMESTAMP_NTZ, x DOUBLE, asks BOOLEAN", series
        ),
        ["x"],
        is_probe="asks",
        is_point="x IS NOT NULL",
    )

    def find_nearest(user_id, ts):
        user_points = [(point_ts, x) for uid, point_ts, x in instants if uid == user_id]
        return min(
            user_points, key=lambda point: (abs(point[0] - ts), point[0]), default=None
        )

    assert values(matches_df) == [
        (*probe, find_nearest(*probe)) for probe in sorted(probes)
    ]


def test_range_join_bounds_are_inclusive(spark, instants):
    window = timedelta(hours=2)
    events = [
        (uid, ts - offset)
        for uid, ts, _ in instants[::9]
        for offset in (timedelta(0), window, window + timedelta(seconds=1))
    ]
    counts_df = temporal.summarise_after_events(
        create_df(spark, "user_id INT, ts TIMESTAMP_NTZ", events * 2),
        create_df(spark, "user_id INT, ts TIMESTAMP_NTZ, x DOUBLE", instants),
        window,
        n="count(*)",
    )
    expected = [
        (
            uid,
            ts,
            sum(
                other_uid == uid and ts <= other_ts <= ts + window
                for other_uid, other_ts, _ in instants
            ),
        )
        for uid, ts in set(events)
    ]
    assert values(counts_df) == sorted(row for row in expected if row[2])


def test_intervals_merge_only_when_gap_is_below_threshold(spark):
    time_ranges = [
        ("08:00", "10:00"),
        ("08:10", "08:20"),
        ("08:00", "08:00"),
        ("10:29", "10:30"),
        ("11:00", "11:00"),
    ]
    interval_rows = [
        (1, make_datetime(f"05-01 {start}"), make_datetime(f"05-01 {end}"))
        for start, end in time_ranges
    ]
    intervals_df = create_df(
        spark,
        "user_id INT, start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ",
        interval_rows,
    )
    assert values(
        temporal.merge_intervals(
            intervals_df, USER_KEYS, timedelta(minutes=30), n="count(*)"
        )
    ) == [
        (1, make_datetime("05-01 08:00"), make_datetime("05-01 10:30"), 4),
        (1, make_datetime("05-01 11:00"), make_datetime("05-01 11:00"), 1),
    ]


def test_lookback_refresh_overwrites_window_while_upsert_merges_by_key(spark):
    incoming_days = [day for day in range(1, 13) if day != 5]
    stored_df = create_days_df(spark, range(1, 11), 1.0)
    incoming_df = create_days_df(spark, incoming_days, 2.0)
    refreshed_df = incremental.lookback_refresh(
        stored_df, incoming_df, incremental.lookback_cuts(stored_df, 7)
    )
    assert values(refreshed_df, "date", "x") == [
        (may_date(day), 1.0 if day < 3 else 2.0) for day in incoming_days
    ]
    merged_df = incremental.upsert(
        stored_df, incoming_df, ["user_id", "date"], order=None
    )
    assert values(merged_df, "date", "x") == [
        (may_date(day), 1.0 if day == 5 else 2.0) for day in range(1, 13)
    ]


def test_lookback_refresh_skips_stale_users_and_fully_loads_new_users(spark):
    stored_df = create_df(
        spark, DAYS_SCHEMA, [(user_id, may_date(1), 1.0) for user_id in (1, 2)]
    )
    incoming_df = create_df(
        spark,
        DAYS_SCHEMA,
        [(user_id, may_date(day), 2.0) for user_id in (1, 2, 3) for day in (1, 2)],
    )
    landing_times_df = create_df(
        spark,
        "user_id BIGINT, landed_at TIMESTAMP_NTZ",
        [(1, make_datetime("05-02 23:59")), (2, make_datetime("05-01 23:59"))],
    )
    cutoffs_df = incremental.freeze_stale_users(
        incremental.lookback_cuts(stored_df, 0), landing_times_df, may_date(2)
    )
    assert values(incremental.lookback_refresh(stored_df, incoming_df, cutoffs_df)) == [
        *[(1, may_date(1), 2.0), (1, may_date(2), 2.0)],
        (2, may_date(1), 1.0),
        *[(3, may_date(1), 2.0), (3, may_date(2), 2.0)],
    ]


def test_applying_change_set_yields_new_snapshot_and_is_idempotent(spark):
    schema = "id INT, b DOUBLE, a STRING"
    old_df = create_df(spark, schema, [(1, 1.0, None), (2, 1.0, "x"), (3, None, "x")])
    new_df = create_df(spark, schema, [(1, 1.0, None), (2, 2.0, None), (4, None, None)])
    changes_df = incremental.compute_change_set(old_df, new_df, ["id"])
    assert values(changes_df.drop("new")) == [
        (2, "update", ["a", "b"]),
        (3, "delete", ["a"]),
        (4, "insert", []),
    ]
    applied_df = incremental.apply_change_set(old_df, changes_df, ["id"])
    assert (
        values(applied_df)
        == values(incremental.apply_change_set(applied_df, changes_df, ["id"]))
        == values(new_df)
    )


def test_parse_grids_maps_ragged_rows_by_each_grids_header(spark):
    sheets = [
        (1, [["B", "A", "A"], ["b", "a", "second", "extra"], ["only"], [], None]),
        (2, [["A"], [""]]),
        (3, None),
    ]
    parsed_df = grids.parse_grids(
        create_df(spark, "user_id INT, grid ARRAY<ARRAY<STRING>>", sheets),
        USER_KEYS,
        {"a": "A", "b": "B"},
    )
    assert values(parsed_df) == [
        (1, 1, "a", "b"),
        (1, 2, None, "only"),
        (1, 3, None, None),
        (1, 4, None, None),
        (2, 1, None, None),
    ]


def test_export_grids_emits_header_and_date_ordered_rows_per_user(spark):
    df = create_df(
        spark,
        DAYS_SCHEMA,
        [(1, may_date(2), None), (1, may_date(1), 2e7), (2, may_date(1), 7.25)],
    )
    assert values(grids.export_grids(df)) == [
        *[
            (1, 1, ["date", "x"]),
            (1, 2, ["2024-05-01", "20000000.0"]),
            (1, 3, ["2024-05-02", ""]),
        ],
        *[(2, 1, ["date", "x"]), (2, 2, ["2024-05-01", "7.25"])],
    ]
