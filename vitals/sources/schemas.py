"""The declared schemas of the twelve raw feeds.

Every feed except `profiles` starts with three columns populated by the loader: `seq`, the arrival sequence number,
where a higher value marks a newer version of a record; `user_id`; and `landed_at`, the arrival time in UTC.
"""

import json

from pyspark.sql import DataFrame, SparkSession

from vitals.functions.sql import literal, quoted
from vitals.operators.columns import Columns, conform_schema


def columns_of_type(sql_type: str, names: str) -> dict[str, str]:
    """Map each of the whitespace-separated column `names` to `sql_type`."""
    return dict.fromkeys(names.split(), sql_type)


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())


def _struct_type(fields: Columns) -> str:
    return f"STRUCT<{to_ddl(fields)}>"


def _struct_array_type(fields: Columns) -> str:
    return f"ARRAY<{_struct_type(fields)}>"


LOADER_COLUMNS = columns_of_type("BIGINT", "seq user_id") | columns_of_type(
    "TIMESTAMP_NTZ", "landed_at"
)

WATCH_STATS = {
    **columns_of_type("DOUBLE", "average_stress_level"),
    **columns_of_type(
        "DOUBLE",
        "rest_stress_percentage low_stress_percentage medium_stress_percentage high_stress_percentage",
    ),
    **columns_of_type("STRING", "stress_qualifier"),
    **columns_of_type(
        "DOUBLE",
        "body_battery_highest_value body_battery_lowest_value body_battery_during_sleep",
    ),
}
_SLEEP_STAGE_FIELDS = {
    **columns_of_type(
        "BIGINT",
        "total_in_bed_time_milli total_awake_time_milli total_no_data_time_milli",
    ),
    **columns_of_type(
        "BIGINT",
        "total_light_sleep_time_milli total_slow_wave_sleep_time_milli total_rem_sleep_time_milli",
    ),
}
_SLEEP_SCORE_FIELDS = {
    **columns_of_type(
        "DOUBLE",
        "sleep_performance_percentage sleep_consistency_percentage sleep_efficiency_percentage",
    ),
    "stage_summary": _struct_type(_SLEEP_STAGE_FIELDS),
}
_RECOVERY_SCORE_FIELDS = columns_of_type(
    "DOUBLE",
    "recovery_score resting_heart_rate hrv_rmssd_milli spo2_percentage skin_temp_celsius",
)
_AMOUNTS_TYPE = "MAP<STRING, DOUBLE>"
_FOOD_ENTRY_FIELDS = {
    "name": "STRING",
    "quantity": "STRING",
    "nutrition_information": _AMOUNTS_TYPE,
}

FEED_COLUMNS: dict[str, Columns] = {
    "profiles": {
        "user_id": "BIGINT",
        "height_m": "DOUBLE",
        "weight_unit": "STRING",
        "start_date": "DATE",
    },
    "glucose_export": {
        **LOADER_COLUMNS,
        **columns_of_type("STRING", "device_serial device_time"),
        "record_type": "INT",
        **columns_of_type("DOUBLE", "historic_glucose scan_glucose"),
        "notes": "STRING",
    },
    "workouts": {
        **LOADER_COLUMNS,
        "activity_id": "BIGINT",
        **columns_of_type("STRING", "activity_name start_time_local"),
        "activity_type": _struct_type({"type_key": "STRING"}),
        **columns_of_type(
            "DOUBLE",
            "duration activity_training_load aerobic_training_effect anaerobic_training_effect",
        ),
        **columns_of_type(
            "DOUBLE",
            "average_hr max_hr avg_power norm_power intensity_factor training_stress_score",
        ),
        **columns_of_type(
            "DOUBLE", "distance elevation_gain average_speed max_speed calories"
        ),
    },
    "workout_log": {
        **LOADER_COLUMNS,
        "workout_day": "DATE",
        "title": "STRING",
        "tss": "DOUBLE",
    },
    "watch_days": {
        **LOADER_COLUMNS,
        "calendar_date": "DATE",
        "stats": _struct_type(WATCH_STATS),
        "predictions": _struct_array_type(
            columns_of_type(
                "DOUBLE", "time_5k time_10k time_half_marathon time_marathon"
            )
        ),
        "max_metrics": _struct_array_type(
            {"generic": _struct_type({"vo2_max_value": "DOUBLE"})}
        ),
    },
    "sleeps": {
        **LOADER_COLUMNS,
        **columns_of_type("STRING", "sleep_id start_utc end_utc timezone_offset"),
        "nap": "BOOLEAN",
        "score_state": "STRING",
        "score": _struct_type(_SLEEP_SCORE_FIELDS),
    },
    "recoveries": {
        **LOADER_COLUMNS,
        **columns_of_type("STRING", "sleep_id score_state"),
        "score": _struct_type(_RECOVERY_SCORE_FIELDS),
    },
    "food_diaries": {
        **LOADER_COLUMNS,
        "diary_date": "DATE",
        **columns_of_type(_AMOUNTS_TYPE, "totals goals"),
        "meals": _struct_array_type(
            {
                "name": "STRING",
                "totals": _AMOUNTS_TYPE,
                "entries": _struct_array_type(_FOOD_ENTRY_FIELDS),
            }
        ),
        "exercises": _struct_array_type(
            {
                "name": "STRING",
                "entries": _struct_array_type({"nutrition_information": _AMOUNTS_TYPE}),
            }
        ),
    },
    "body_series": {
        **LOADER_COLUMNS,
        **columns_of_type(
            _struct_array_type(columns_of_type("STRING", "date_time value")),
            "body_weight body_fat",
        ),
    },
    "journal_export": {
        **LOADER_COLUMNS,
        **columns_of_type("STRING", "cycle_start_time question_text"),
        "answered_yes": "BOOLEAN",
        "notes": "STRING",
    },
    "journal_forms": {**LOADER_COLUMNS, "grid": "ARRAY<ARRAY<STRING>>"},
    "timed_meals": {
        **LOADER_COLUMNS,
        "ts": "TIMESTAMP_NTZ",
        "dish": "STRING",
        **columns_of_type("DOUBLE", "carbs sugar fiber fat protein"),
    },
}


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows to be empty."""
    return conform_schema(spark.range(0).filter("false").drop("id"), columns)


def create_df_from_records(
    spark: SparkSession, columns: Columns, records: list[dict]
) -> DataFrame:
    """Create a small DataFrame from JSON-serializable records, such as observed metrics. Missing fields are null."""
    parse_expr = f"from_json({literal(json.dumps(records))}, {literal(_struct_array_type(columns))})"
    return spark.range(1, numPartitions=1).selectExpr(f"inline({parse_expr})")
