"""Synthetic users whose records cover edge cases in model fitting."""

import random
from datetime import timedelta
from pathlib import Path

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
from tests.support import make_date, write_feed
from vitals.sources.schemas import FEED_COLUMNS

NAN, INF = float("nan"), float("inf")

ORDINARY, SAME_SCORE, NO_CLIMBING, TWO_DAYS, ONE_DAY, NO_LOG = range(1, 7)
_DAYS_PER_USER = {
    ORDINARY: 60,
    SAME_SCORE: 6,
    NO_CLIMBING: 24,
    TWO_DAYS: 2,
    ONE_DAY: 1,
    NO_LOG: 8,
}

_WORKOUT_TYPES = ("running", "trail_running", "strength_training", "running", None)
_RUN_MEASURES = {
    "distance": 9000,
    "elevation_gain": 200,
    "average_speed": 3,
    "max_speed": 5,
    "calories": 600,
}


def _generate_day_records(
    rng: random.Random, user_id: int, day_offset: int
) -> dict[str, list[dict]]:
    def jitter(baseline: float) -> float:
        return round(baseline * rng.uniform(0.5, 1.5) * 64) / 64

    date = f"{make_date('04-15') + timedelta(days=day_offset):%m-%d}"
    drank_alcohol = day_offset % 3 == 0
    measures = {name: jitter(baseline) for name, baseline in _RUN_MEASURES.items()}
    effects = {
        "aerobic_training_effect": jitter(3),
        "anaerobic_training_effect": jitter(1),
        "average_hr": jitter(140),
    }
    nutrients = {
        name: jitter(20) for name in ("carbs", "sugar", "fiber", "fat", "protein")
    }
    if user_id == NO_CLIMBING:
        measures["elevation_gain"], nutrients["fat"] = 0.0, 2 * nutrients["protein"]
    peak_glucose = 120.0 if user_id == SAME_SCORE else jitter(150)
    return {
        "workouts": [
            workout(
                date,
                _WORKOUT_TYPES[day_offset % 5],
                jitter(3600),
                jitter(120),
                activity_id=day_offset,
                **measures,
                **effects,
            )
        ],
        "workout_log": [
            {
                "workout_day": make_date(date),
                "tss": 50.0 if user_id == SAME_SCORE else jitter(80),
            }
        ]
        * (user_id != NO_LOG),
        "timed_meals": [make_timed_meal(f"{date} 12:05", **nutrients)],
        "glucose_export": [
            reading(f"{date} 12:00", 70.0),
            reading(f"{date} 13:00", peak_glucose),
        ]
        * (user_id != NO_LOG),
        "sleeps": [make_sleep(date, date, jitter(7))],
        "recoveries": [
            make_recovery(date, jitter(10) + (30 if day_offset % 3 == 1 else 70))
        ],
        "journal_export": [make_journal_answer(f"{date} 23:00", drank_alcohol)],
        "watch_days": [watch_day(date, jitter(30))],
        "food_diaries": [make_food_diary(date, make_food_entry("Acme - egg"))],
        "body_series": [make_scale_response([(date, str(jitter(70)))])],
    }


def generate_edge_case_records() -> dict[str, list[dict]]:
    """Generate records for each feed, with nulls, non-finite values, outliers and duplicates for the ORDINARY user."""
    rng = random.Random(4)
    feeds = {feed: [] for feed in FEED_COLUMNS}
    for user_id, num_days in _DAYS_PER_USER.items():
        for day_offset in range(num_days):
            for feed, records in _generate_day_records(
                rng, user_id, day_offset
            ).items():
                feeds[feed] += [{**record, "user_id": user_id} for record in records]
    for feed, field in [
        ("workouts", "average_hr"),
        ("workout_log", "tss"),
        ("timed_meals", "fat"),
    ]:
        for record, edge_case_value in zip(
            feeds[feed][5::5], (None, NAN, INF, 900.0), strict=False
        ):
            record[field] = edge_case_value
        feeds[feed] += [feeds[feed][30]] * 2
    feeds["workout_log"].append({"workout_day": None, "tss": 1.0})
    feeds["timed_meals"].append({"ts": None})
    return {
        feed: [{"seq": seq, **record} for seq, record in enumerate(records)]
        for feed, records in feeds.items()
    }


def write_feeds(output_dir: Path, records_by_feed: dict[str, list[dict]]) -> str:
    for feed, rows in records_by_feed.items():
        write_feed(output_dir / f"{feed}.parquet", feed, rows)
    return str(output_dir)
