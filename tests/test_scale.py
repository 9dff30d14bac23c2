"""Tests for physical plan properties that determine whether queries scale on a cluster."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from tests.support import make_date, create_df, create_table_df, values
from vitals.jobs import publish
from vitals.operators.daily import join_daily_sources
from vitals.operators.incremental import lookback_cuts, lookback_refresh
from vitals.operators.rows import dedup_latest
from vitals.period import DEFAULT_PERIOD
from vitals.plans.cleaning import Cleaned
from vitals.queries.catalog import QUERIES
from vitals.session import setting
from vitals.sources.feeds import parquet_feeds
from vitals.sources.tables import ACTIVITIES, BODY_DAILY

LAZY_QUERIES = (
    *(
        "scorecard_digest",
        "overview_weekly",
        "day_detail",
        "driver_correlations",
        "source_coverage",
    ),
    *(
        "day_meal_summary",
        "clean_food_names",
        "glucose_day_targets",
        "glucose_forward_peak",
        "glucose_time_in_range",
    ),
    *(
        "meal_glucose_timeline",
        "worst_meals",
        "meal_response_model",
        "single_run_days",
        "stress_model_by_category",
    ),
)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_avoids_operators_that_do_not_scale(spark, data_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert (
        re.findall(
            "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython|ShuffledHashJoin",
            plan,
        )
        == []
    )


@pytest.mark.parametrize(
    "name",
    [
        "scorecard_digest",
        "overview_weekly",
        "preset_range_summary",
        "driver_correlations",
    ],
)
def test_dashboard_query_on_the_store_shuffles_once(
    spark, refreshed_store, plan_of, name
):
    assert plan_of(QUERIES[name](spark, refreshed_store.root)).count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "glucose_day_targets",
        "glucose_forward_peak",
        "meal_glucose_timeline",
        "meal_response",
    ],
)
def test_readings_are_never_broadcast(spark, data_dir, plan_of, name):
    assert "Broadcast" not in plan_of(QUERIES[name](spark, data_dir))


def test_largest_feed_is_column_pruned_and_parsed_once(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["meal_response"](spark, data_dir), "formatted")
    assert plan.count("octet_length(device_time") == 1
    assert re.findall("notes|device_serial|landed_at|dish", plan) == []


def test_date_filters_are_pushed_down_to_the_scan(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["clean_food_names"](spark, data_dir), "formatted")
    assert (
        "GreaterThanOrEqual(diary_date,2024-03-16), LessThanOrEqual(diary_date,2024-06-30)"
        in plan
    )


def test_worst_meals_applies_group_limit_before_the_shuffle(spark, data_dir, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(QUERIES["worst_meals"](spark, data_dir))
    )


def test_dedup_latest_partially_deduplicates_before_the_shuffle(
    spark, data_dir, plan_of
):
    sleeps_df = parquet_feeds(spark, data_dir)("sleeps")
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(dedup_latest(sleeps_df, ["user_id"]))
    )
    assert "partial_max_by" in plan_of(
        dedup_latest(sleeps_df.select("user_id", "seq", "nap"), ["user_id"])
    )


def test_lookback_adds_no_join_union_or_shuffle_on_initial_load(
    store, refreshed_store, plan_of
):
    empty_df = store.read(ACTIVITIES)
    incoming_df = refreshed_store.read(ACTIVITIES)
    assert (
        re.findall(
            "Join|Union|Exchange",
            plan_of(
                lookback_refresh(empty_df, incoming_df, lookback_cuts(empty_df, 7))
            ),
        )
        == []
    )


def test_dashboard_deduplicates_sleeps_and_workouts_only_once(spark, data_dir, plan_of):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        plan = plan_of(
            Cleaned.of(spark, data_dir, DEFAULT_PERIOD).dashboard_daily, "formatted"
        )
    scan_counts = Counter(re.findall(r"(\w+)\.parquet\]", plan))
    assert {feed: count for feed, count in scan_counts.items() if count > 1} == {
        "profiles": 2
    }
    assert len(scan_counts) == 10


@pytest.mark.parametrize(
    ("name", "feed"),
    [
        ("glucose_forward_peak", "glucose_export"),
        ("meal_glucose_timeline", "glucose_export"),
        ("day_detail", "glucose_export"),
        ("frequent_foods_approx", "food_diaries"),
    ],
)
def test_reused_feed_is_not_rescanned(spark, data_dir, plan_of, name, feed):
    assert f"{feed}.parquet" not in plan_of(QUERIES[name](spark, data_dir), "formatted")


def test_csv_export_sorts_before_formatting_numbers(spark, store, plan_of, monkeypatch):
    rows = [
        {"user_id": user_id, "date": make_date(date), "weight": 70.0}
        for date in ("06-01", "05-01")
        for user_id in (2, 1)
    ]
    store.write(BODY_DAILY, create_table_df(spark, BODY_DAILY, rows))
    original_write, plans = store.write, []
    monkeypatch.setattr(
        store,
        "write",
        lambda table, df: (plans.append(plan_of(df)), original_write(table, df)),
    )
    publish.export_csv(store, BODY_DAILY)
    assert re.search("(?s)Generate .*Sort .*Exchange", plans[0])
    (csv_path,) = Path(*store.folders(publish.csv_export_table(BODY_DAILY))).glob(
        "*.csv"
    )
    assert csv_path.read_text().split()[1:] == sorted(
        f"{row['user_id']},{row['date']},70.0," for row in rows
    )


def test_join_daily_sources_sorts_packed_rows_and_prunes_unused_columns(
    spark, tmp_path, plan_of
):
    keys_df = spark.range(3).selectExpr("id AS user_id", "DATE'2024-05-01' AS date")
    for name in "abc":
        metric_exprs = (
            f"string(user_id + {n}) AS {name}_metric_{n}" for n in range(10)
        )
        keys_df.selectExpr("*", *metric_exprs).write.save(f"{tmp_path}/{name}")
    joined_df = join_daily_sources(
        spark.read.load(f"{tmp_path}/{name}") for name in "abc"
    )
    assert re.findall(r"\) Sort\nInput \[(\d+)\]", plan_of(joined_df, "formatted")) == [
        "5"
    ]
    assert set(
        re.findall(
            r"\w_metric_\d", plan_of(joined_df.select("b_metric_3"), "formatted")
        )
    ) == {"b_metric_3"}


def test_join_daily_sources_uses_one_aggregate_per_source_in_whole_mode(spark, plan_of):
    day1 = make_date("05-01")
    day2 = make_date("05-02")
    source_dfs = [
        create_df(
            spark,
            "user_id long, date date, a double, b string",
            [(1, day1, 1.5, "x"), (2, day1, None, None)],
        ),
        create_df(
            spark,
            "user_id long, date date, c double, d string",
            [(1, day1, None, "y"), (1, day2, 2.0, None)],
        ),
    ]
    joined_df = join_daily_sources(source_dfs, whole=True)
    assert plan_of(joined_df).count("partial_max(") == 2
    assert joined_df.dtypes == join_daily_sources(source_dfs).dtypes
    assert values(joined_df) == [
        (1, day1, 1.5, "x", None, "y"),
        (1, day2, None, None, 2.0, None),
        (2, day1, None, None, None, None),
    ]
