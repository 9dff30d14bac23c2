"""Tests that table extents report exact row and distinct date counts with only a small shuffle."""

from datetime import date, timedelta

from tests.support import create_df, shuffled, values
from vitals.plans.quality import compute_table_extents


def test_counts_distinct_dates_exactly_without_shuffling_every_date(spark):
    schema = "user_id long, date date"
    start_date = date(1968, 1, 1)
    dates = [start_date + timedelta(offset) for offset in range(2_000)]
    dfs_by_table = {
        "long": create_df(spark, schema, [(1, day) for day in dates for _ in range(2)]),
        "empty": create_df(spark, schema, []),
        "odd": create_df(
            spark,
            schema,
            [
                (1, start_date),
                (1, dates[64]),
                (1, None),
                (1, date.max),
                (2, None),
                (None, start_date),
            ],
        ),
    }
    with shuffled(spark) as shuffle_metrics:
        extents = values(compute_table_extents(dfs_by_table))
    assert extents == [
        ("long", 1, 4_000, 2_000, start_date, dates[-1]),
        ("odd", None, 1, 1, start_date, start_date),
        ("odd", 1, 4, 3, start_date, date.max),
        ("odd", 2, 1, 0, None, None),
    ]
    assert shuffle_metrics["rows"] < 500
