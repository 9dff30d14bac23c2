"""Compute the glucose peak after each meal from streams of meals and readings."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vitals.functions.sql import array
from vitals.functions.times import day_of, interval
from vitals.operators import USER_KEYS, USER_DATE_KEYS
from vitals.operators.columns import derive_columns, project, summarise
from vitals.operators.rows import union_by_name
from vitals.operators.temporal import USER_TS_KEYS
from vitals.period import Period
from vitals.plans.glucose import PEAK_WINDOW, glucose_readings
from vitals.plans.meals import clean_meals, meal_peaks
from vitals.session import cached
from vitals.sources.feeds import Feeds
from vitals.sources.keyed import KeyedTable, lookup, upsert
from vitals.sources.schemas import columns_of_type
from vitals.sources.store import Store
from vitals.streaming.sink import start

_HOUR = timedelta(hours=1)
_USER_HOUR_KEY = (*USER_DATE_KEYS, "hour(ts)")

LIVE_MEAL_PEAKS = KeyedTable(
    "live_meal_peaks",
    {
        **columns_of_type("BIGINT", "meal_seq user_id"),
        "ts": "TIMESTAMP_NTZ",
        "readings": "BIGINT",
        "peak_glucose": "DOUBLE",
        "peak_ts": "TIMESTAMP_NTZ",
    },
    key=(*USER_DATE_KEYS, "ts", "meal_seq"),
    bookkeeping={"date": "DATE"},
    located_by=_USER_HOUR_KEY,
)

# All readings received so far, retained so that late-arriving meals can be joined to them.
LIVE_MEAL_READINGS = KeyedTable(
    "live_meal_readings",
    {
        **columns_of_type("BIGINT", "seq user_id"),
        "date": "DATE",
        "ts": "TIMESTAMP_NTZ",
        "glucose": "DOUBLE",
    },
    key=(*USER_DATE_KEYS, "ts", "seq"),
    located_by=_USER_HOUR_KEY,
)


def _add_date(df: DataFrame) -> DataFrame:
    return derive_columns(df, date=day_of("ts"))


def _explode_peak_window_hours(df: DataFrame, direction: int) -> DataFrame:
    """Return a lookup timestamp for each hour within `PEAK_WINDOW` after (`direction` 1) or before (-1) the rows."""
    hourly_df = summarise(
        project(df, *USER_TS_KEYS, hour=LIVE_MEAL_PEAKS.place),
        [*USER_KEYS, "hour"],
        ts="min(ts)",
    )
    timestamps_expr = array(
        f"ts + {interval(direction * hours * _HOUR)}"
        for hours in range(math.ceil(PEAK_WINDOW / _HOUR) + 1)
    )
    return _add_date(project(hourly_df, *USER_KEYS, ts=f"explode({timestamps_expr})"))


def keep_meal_peaks(
    feeds: Feeds, store: Store, period: Period, every: str | None = None
) -> StreamingQuery:
    """Maintain each meal's two-hour peak in `LIVE_MEAL_PEAKS`, whether the meal or its readings arrive first.

    Lateness is unbounded, so both sides are stored in tables instead of stream-stream join state. Each batch recomputes
    its new meals and any stored meals that its readings may affect, looking up only the relevant hours of readings.
    """
    readings_df = project(
        glucose_readings(feeds("glucose_export"), period), *LIVE_MEAL_READINGS.columns
    )
    meals_df = project(
        _add_date(clean_meals(feeds("timed_meals"), period)), *LIVE_MEAL_PEAKS.key
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            new_readings_df = batch_df.filter("meal_seq IS NULL")
            new_meals_df = batch_df.filter("meal_seq IS NOT NULL")
            upsert(store, LIVE_MEAL_READINGS, new_readings_df)
            stored_meals_df = lookup(
                store,
                LIVE_MEAL_PEAKS,
                _explode_peak_window_hours(new_readings_df, -1),
                their_dates=True,
            )
            with cached(
                project(
                    union_by_name([stored_meals_df, new_meals_df]), *LIVE_MEAL_PEAKS.key
                )
            ) as affected_meals_df:
                window_readings_df = lookup(
                    store,
                    LIVE_MEAL_READINGS,
                    _explode_peak_window_hours(affected_meals_df, 1),
                    their_dates=True,
                )
                upsert(
                    store,
                    LIVE_MEAL_PEAKS,
                    _add_date(meal_peaks(affected_meals_df, window_readings_df)),
                )

    return start(
        union_by_name([readings_df, meals_df]),
        store,
        LIVE_MEAL_PEAKS.name,
        process_batch,
        every,
    )
