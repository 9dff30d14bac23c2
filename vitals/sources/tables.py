"""Definitions of the ten cleaned tables and the two published tables."""

from vitals.sources.schemas import FEED_COLUMNS, WATCH_STATS, columns_of_type
from vitals.sources.store import Table

DAY_COLUMNS = {"user_id": "BIGINT", "date": "DATE"}

# The number of the refresh run that loaded each row of an incrementally maintained table.
_LOADED_RUN_COLUMN = {"loaded_run": "INT"}

BODY_DAILY = Table(
    "body_daily", DAY_COLUMNS | columns_of_type("DOUBLE", "weight body_fat")
)

MEAL_ITEMS = Table(
    "meal_items",
    {
        **DAY_COLUMNS,
        **columns_of_type("INT", "meal_pos entry_pos"),
        **columns_of_type("STRING", "meal food"),
        **columns_of_type("DOUBLE", "quant calories carbs fat protein sodium sugar"),
    },
    key=("user_id", "date", "meal_pos", "entry_pos"),
    bookkeeping=_LOADED_RUN_COLUMN,
)

NUTRITION_DAILY = Table(
    "nutrition_daily",
    {
        **DAY_COLUMNS,
        **columns_of_type("DOUBLE", "calories_burned carbs fat protein sodium sugar"),
        **columns_of_type("DOUBLE", "calories_consumed calories_goal calories_net"),
        **columns_of_type(
            "DOUBLE", "calories_consumed_breakfast calories_consumed_lunch"
        ),
        **columns_of_type(
            "DOUBLE", "calories_consumed_dinner calories_consumed_snacks"
        ),
    },
    bookkeeping=_LOADED_RUN_COLUMN,
)

ACTIVITIES = Table(
    "activities",
    {
        "seq": "BIGINT",
        **DAY_COLUMNS,
        "type": "STRING",
        **columns_of_type(
            "DOUBLE", "duration training_load aerobic_te anaerobic_te avg_hr max_hr"
        ),
        **columns_of_type(
            "DOUBLE",
            "avg_power norm_power intensity_factor device_tss distance elevation_gain",
        ),
    },
    key=("user_id", "date", "type", "duration"),
    bookkeeping=_LOADED_RUN_COLUMN,
)

# Maps column names in older workout files to their current names.
LEGACY_ACTIVITY_COLUMN_NAMES = {"tss": "device_tss"}

WELLNESS_DAILY = Table(
    "wellness_daily",
    {
        **DAY_COLUMNS,
        **WATCH_STATS,
        **columns_of_type(
            "DOUBLE",
            "predicted_5k predicted_10k predicted_half predicted_marathon vo2max",
        ),
        **columns_of_type(
            "DOUBLE",
            "training_load device_tss duration distance elevation_gain strength_minutes",
        ),
    },
    bookkeeping=columns_of_type("DOUBLE", "own_vo2max earlier_vo2max")
    | _LOADED_RUN_COLUMN,
)

TRAINING_LOAD = Table(
    "training_load",
    DAY_COLUMNS | columns_of_type("DOUBLE", "tss ctl atl tsb"),
    bookkeeping={
        **columns_of_type("DOUBLE", "exact_ctl exact_atl"),
        "findings": "ARRAY<STRUCT<date DATE, rule STRING, severity STRING, value DOUBLE>>",
        **_LOADED_RUN_COLUMN,
    },
)

SLEEP_RECOVERY = Table(
    "sleep_recovery",
    {
        **DAY_COLUMNS,
        **columns_of_type("STRING", "sleep_time sleep_id"),
        **columns_of_type(
            "DOUBLE",
            "sleep_score_performance sleep_score_consistency sleep_score_efficiency",
        ),
        **columns_of_type(
            "DOUBLE", "sleep_duration sleep_rem sleep_deep sleep_light sleep_awake"
        ),
        **columns_of_type("DOUBLE", "recovery_score resting_hr hrv spo2 skin_temp"),
    },
    bookkeeping=_LOADED_RUN_COLUMN,
)

JOURNAL_DAILY = Table(
    "journal_daily",
    {
        **DAY_COLUMNS,
        **columns_of_type(
            "STRING",
            "avoid_processed_foods bed_full sick_or_ill injury alcohol read_bed stretch screen_bed",
        ),
        "source": "STRING",
    },
)

GLUCOSE_READINGS = Table(
    "glucose_readings",
    {
        "seq": "BIGINT",
        **DAY_COLUMNS,
        "time": "STRING",
        "glucose": "DOUBLE",
        "ts": "TIMESTAMP_NTZ",
    },
    key=("user_id", "ts", "seq"),
    clustered=True,
    compression="zstd",
)

GLUCOSE_DAILY = Table(
    "glucose_daily",
    DAY_COLUMNS
    | columns_of_type("DOUBLE", "mean_glucose std_glucose max_glucose wake_up_glucose"),
    bookkeeping=_LOADED_RUN_COLUMN,
)

# The source tables combined into the integrated table, and the columns excluded from it.
DAILY_SOURCES = (
    TRAINING_LOAD,
    SLEEP_RECOVERY,
    NUTRITION_DAILY,
    GLUCOSE_DAILY,
    WELLNESS_DAILY,
    JOURNAL_DAILY,
    BODY_DAILY,
)
NON_INTEGRATED_COLUMNS = ("sleep_id", "device_tss", "source")

INTEGRATED_DAILY = Table(
    "integrated_daily",
    {
        name: data_type
        for table in DAILY_SOURCES
        for name, data_type in table.columns.items()
        if name not in NON_INTEGRATED_COLUMNS
    },
)

DASHBOARD_DAILY = Table(
    "dashboard_daily",
    {
        **DAY_COLUMNS,
        **columns_of_type(
            "DOUBLE",
            "sleep_score_performance sleep_duration sleep_score_efficiency body_battery_highest_value",
        ),
        **columns_of_type("STRING", "bed_full read_bed sleep_start_time"),
        **columns_of_type("DOUBLE", "recovery_score resting_hr hrv tsb"),
        **columns_of_type("STRING", "alcohol stretch"),
        **columns_of_type("DOUBLE", "average_stress_level"),
        **columns_of_type(
            "DOUBLE",
            "wake_up_glucose mean_glucose max_glucose std_glucose sugar carbs snacks",
        ),
        **columns_of_type(
            "DOUBLE",
            "muscle_mass bench_1rm pullups_num squat_1rm jefit_entries strength_minutes protein",
        ),
        **columns_of_type("DOUBLE", "body_fat weight fat_weight bmi calories_net"),
        **columns_of_type("STRING", "avoid_processed_foods"),
        **columns_of_type("DOUBLE", "fat"),
        **columns_of_type(
            "DOUBLE",
            "predicted_marathon vo2max predicted_5k predicted_10k predicted_half",
        ),
        **columns_of_type("DOUBLE", "distance elevation_gain ctl"),
    },
)

# A snapshot of the profiles as of the last refresh, so that reports depend only on the store.
PROFILES = Table("profiles", FEED_COLUMNS["profiles"], key=("user_id",), partition=None)

CLEANED_TABLES = (ACTIVITIES, MEAL_ITEMS, GLUCOSE_READINGS, *DAILY_SOURCES)
PUBLISHED_TABLES = (INTEGRATED_DAILY, DASHBOARD_DAILY)
