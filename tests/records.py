"""Raw record factories for small test cases. All users and measurements are synthetic."""

from datetime import datetime, timedelta

from tests.support import make_datetime, make_date


def workout(
    start: str,
    kind: str | None = "running",
    duration: float | None = 3600.0,
    load: float = 100.0,
    **more,
) -> dict:
    fields = {
        "activity_type": {"type_key": kind},
        "duration": duration,
        "activity_training_load": load,
    }
    return {
        "activity_id": 1,
        "start_time_local": str(make_datetime(start)),
        **fields,
        **more,
    }


def watch_day(
    date: str, stress: float | None = 30.0, vo2max: float | None = None, **more
) -> dict:
    fields = {
        "stats": {"average_stress_level": stress},
        "max_metrics": [{"generic": {"vo2_max_value": vo2max}}],
    }
    return {"calendar_date": make_date(date), **fields, **more}


def _format_utc(time: datetime) -> str:
    return f"{time.isoformat(timespec='milliseconds')}Z"


def make_sleep(sleep_id: str, start: str, hours: float = 8, **more) -> dict:
    time_fields = {
        "start_utc": _format_utc(make_datetime(start)),
        "end_utc": _format_utc(make_datetime(start) + timedelta(hours=hours)),
        "timezone_offset": "Z",
    }
    score = {"stage_summary": {"total_in_bed_time_milli": int(hours * 3_600_000)}}
    return {
        "sleep_id": sleep_id,
        "nap": False,
        "score_state": "SCORED",
        "score": score,
        **time_fields,
        **more,
    }


def make_recovery(sleep_id: str, score: float, **more) -> dict:
    return {"sleep_id": sleep_id, "score": {"recovery_score": score}, **more}


def reading(time: str, glucose: float | None, **more) -> dict:
    return {
        "device_time": f"{make_datetime(time):%d-%m-%Y %H:%M}",
        "historic_glucose": glucose,
        **more,
    }


def make_timed_meal(time: str, **more) -> dict:
    return {
        "ts": make_datetime(time),
        "carbs": 50.0,
        "sugar": 10.0,
        "fiber": 5.0,
        "fat": 20.0,
        "protein": 30.0,
        **more,
    }


def make_food_entry(
    name: str | None, calories: float | None = 100.0, quantity: str = "1"
) -> dict:
    return {
        "name": name,
        "quantity": quantity,
        "nutrition_information": {"calories": calories},
    }


def make_food_diary(date: str, *foods: dict, **more) -> dict:
    return {
        "diary_date": make_date(date),
        "meals": [{"name": "breakfast", "entries": list(foods)}],
        **more,
    }


def make_scale_response(
    weights: list[tuple[str, str]] | None,
    body_fats: list[tuple[str, str]] | None = None,
    **more,
) -> dict:
    def to_entries(pairs: list[tuple[str, str]] | None) -> list[dict] | None:
        return pairs and [
            {"date_time": f"2024-{date}", "value": value} for date, value in pairs
        ]

    return {
        "body_weight": to_entries(weights),
        "body_fat": to_entries(body_fats),
        **more,
    }


def make_journal_answer(
    bed_time: str,
    answer: bool | None,
    question: str | None = "Have any alcoholic drinks?",
    **more,
) -> dict:
    return {
        "cycle_start_time": str(make_datetime(bed_time)),
        "question_text": question,
        "answered_yes": answer,
        **more,
    }


def form(*responses: list[str], **more) -> dict:
    return {
        "grid": [
            ["Timestamp", "Day logging (if empty, yesterday)", "Consume alcohol?"],
            *responses,
        ],
        **more,
    }
