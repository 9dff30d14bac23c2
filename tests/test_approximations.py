"""Tests that sketch-based reports stay within their error bounds of the exact results."""

from datetime import timedelta

import numpy as np

from tests.support import (
    make_datetime,
    make_date,
    run_reference_query,
    create_table_df,
    values,
)
from vitals.plans.glucose import compute_hourly_percentiles
from vitals.plans.nutrition import find_frequent_foods
from vitals.plans.overview import CARDS, compute_population_weekly_bands
from vitals.queries import dashboards, glucose
from vitals.sources.tables import DASHBOARD_DAILY, GLUCOSE_READINGS, MEAL_ITEMS


def assert_close_ranks(exact_values, estimates: dict[float, float]) -> None:
    """Assert that each quantile estimate occurs in the data, with a rank error of at most 1% of the rows plus one."""
    sorted_values = np.sort(exact_values)
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        ranks = np.flatnonzero(sorted_values == estimate) + 1
        assert (
            abs(ranks - quantile * len(sorted_values)) <= 0.01 * len(sorted_values) + 1
        ).any()


def assert_close_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_hourly_percentiles(spark, data_dir):
    readings_by_user_hour = dict(
        iter(
            run_reference_query(data_dir, "glucose_readings")
            .assign(hour=lambda pdf: pdf.ts.dt.hour)
            .groupby(["user_id", "hour"])
        )
    )
    bands = glucose.glucose_hourly_percentiles(spark, data_dir).collect()
    assert {(band.user_id, band.hour): band.readings for band in bands} == {
        key: len(group) for key, group in readings_by_user_hour.items()
    }
    for band in bands:
        estimates = {
            0.05: band.p05,
            0.25: band.p25,
            0.5: band.p50,
            0.75: band.p75,
            0.95: band.p95,
        }
        assert_close_ranks(
            readings_by_user_hour[band.user_id, band.hour].glucose, estimates
        )


def test_population_bands(spark, data_dir, refreshed_store):
    metrics_pdf = (
        run_reference_query(data_dir, "dashboard_daily")
        .melt(["user_id", "date"], list(CARDS), "metric")
        .dropna()
        .query("value != 0")
    )
    week_starts = metrics_pdf.date.map(
        lambda date: date - timedelta(days=date.weekday())
    )
    rows_by_metric_week = dict(iter(metrics_pdf.groupby(["metric", week_starts])))
    bands = dashboards.population_weekly_bands(spark, refreshed_store.root).collect()
    assert {(band.metric, band.week_start): band.user_days for band in bands} == {
        key: len(group) for key, group in rows_by_metric_week.items()
    }
    for band in bands:
        week_pdf = rows_by_metric_week[band.metric, band.week_start]
        assert_close_count(band.users, week_pdf.user_id.nunique())
        assert_close_ranks(
            week_pdf.value, {0.1: band.p10, 0.5: band.p50, 0.9: band.p90}
        )


def test_frequent_foods(spark, data_dir):
    items_pdf = run_reference_query(data_dir, "meal_items").merge(
        run_reference_query(data_dir, "clean_food_names"), on="food"
    )
    exact_counts = items_pdf.groupby("clean_name").user_id.agg(
        entries="size", users="nunique"
    )
    foods = dashboards.frequent_foods_approx(spark, data_dir).collect()
    assert foods
    assert {food.clean_name: food.entries for food in foods} == exact_counts.entries[
        exact_counts.entries >= 0.005 * len(items_pdf)
    ].to_dict()
    for food in foods:
        assert_close_count(food.users, exact_counts.users[food.clean_name])


def test_hourly_percentiles_handle_skewed_group_sizes(spark):
    glucose_values = [
        *np.random.default_rng(7).lognormal(4.6, 0.3, 40_000).tolist(),
        *[100.0] * 5_000,
        -1.0,
        1e12,
    ]
    readings = [
        *(
            {"ts": make_datetime("03-31 02:30"), "glucose": value}
            for value in glucose_values
        ),
        {"ts": make_datetime("03-31"), "glucose": 90.0},
    ]
    small_group, large_group = values(
        compute_hourly_percentiles(
            create_table_df(spark, GLUCOSE_READINGS, readings).repartition(16)
        )
    )
    assert small_group == (1, 0, 1, *[90.0] * 5)
    assert large_group[:3] == (1, 2, len(glucose_values))
    assert_close_ranks(
        glucose_values,
        dict(zip([0.05, 0.25, 0.5, 0.75, 0.95], large_group[3:], strict=True)),
    )


def test_population_bands_exclude_nulls_and_zeros_with_many_users(spark):
    ctl_values = [i / 10 for i in range(1, 30_001)]
    daily_rows = [
        {"user_id": i // 2, "date": make_date("03-31"), "ctl": ctl}
        for i, ctl in enumerate([*ctl_values, 0.0, None])
    ]
    (band,) = compute_population_weekly_bands(
        create_table_df(spark, DASHBOARD_DAILY, daily_rows).repartition(16)
    ).collect()
    assert (band.metric, band.week_start, band.user_days) == (
        "ctl",
        make_date("03-25"),
        30_000,
    )
    assert_close_count(band.users, 15_000)
    assert_close_ranks(ctl_values, {0.1: band.p10, 0.5: band.p50, 0.9: band.p90})


def test_frequent_food_threshold_is_inclusive_and_ignores_null_names(spark):
    counts_by_food = {"Acme - EGG, 1": 500, "egg": 491, "豆腐": 5, "rare": 4, None: 300}
    items = [
        {"user_id": i % 3, "food": name}
        for name, count in counts_by_food.items()
        for i in range(count)
    ]
    assert values(find_frequent_foods(create_table_df(spark, MEAL_ITEMS, items))) == [
        ("", 5, 3),
        ("Egg", 991, 3),
    ]
