"""Food diary transformations: meal items, daily totals, meal summaries and the food catalogue."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_divide

from vitals.functions.numbers import finite, coalesce_zero, parse_decimal
from vitals.functions.sketches import approx_distinct
from vitals.functions.sql import array, literal, struct
from vitals.functions.text import clean_food_name
from vitals.operators import USER_DATE_KEYS
from vitals.operators.columns import derive_columns, project, summarise
from vitals.operators.daily import filter_dates
from vitals.operators.rows import dedup_latest
from vitals.period import Period
from vitals.session import materialize

MEALS = ("breakfast", "lunch", "dinner", "snacks")

# Maps each nutrient column to its key in the diary's map columns.
NUTRIENTS = {
    "calories": "calories",
    "carbs": "carbohydrates",
    "fat": "fat",
    "protein": "protein",
    "sodium": "sodium",
    "sugar": "sugar",
}
_MEAL_NUTRIENTS = ("calories", "carbs", "fat", "protein", "sugar")


def _amount_expr(map_expr: str, key: str) -> str:
    return finite(f"{map_expr}[{literal(key)}]")


def _sum_amounts_expr(array_expr: str, amount_expr: str) -> str:
    """Sum `amount_expr` over each `item` in an array, in array order so the result is independent of partitioning."""
    return coalesce_zero(
        f"aggregate({array_expr}, 0D, (total, item) -> total + {coalesce_zero(amount_expr)})"
    )


def _meal_calories_expr(position: int) -> str:
    """Build an expression for a meal's calories. Entries are counted by `quantity` so their other fields can be pruned."""
    meal_expr = f"get(meals, {position})"
    return coalesce_zero(
        f"IF(size({meal_expr}.entries.quantity) > 0, {_amount_expr(meal_expr + '.totals', 'calories')}, NULL)"
    )


def _filter_diaries(
    food_diaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    return filter_dates(
        food_diaries.withColumnRenamed("diary_date", "date"), start_date, end_date
    )


def meal_items(food_diaries: DataFrame, period: Period) -> DataFrame:
    """Explode each day's latest diary into one row per entry. Nutrient amounts already account for the quantity."""
    diaries = _filter_diaries(food_diaries, period.start, period.today)
    latest_diaries = dedup_latest(
        project(
            diaries, *USER_DATE_KEYS, "seq", names="meals.name", eaten="meals.entries"
        ),
        USER_DATE_KEYS,
    )
    meals = project(
        latest_diaries,
        *USER_DATE_KEYS,
        "names",
        "posexplode(eaten) AS (meal_pos, entries)",
    )
    entries = project(
        meals,
        *USER_DATE_KEYS,
        "meal_pos",
        "posexplode(entries) AS (entry_pos, entry)",
        meal="names[meal_pos]",
    )
    return derive_columns(
        entries,
        food="entry.name",
        quant=parse_decimal("entry.quantity"),
        **{
            name: _amount_expr("entry.nutrition_information", key)
            for name, key in NUTRIENTS.items()
        },
    ).drop("entry")


def nutrition_daily(food_diaries: DataFrame, period: Period) -> DataFrame:
    """Compute intake, goal, exercise and per-meal calories from the latest diary of each completed day.

    The goal already includes exercise, so net calories do not subtract it again. Meals are matched by position
    because users can rename them.
    """
    diary_versions = project(
        _filter_diaries(food_diaries, period.start, period.yesterday),
        *USER_DATE_KEYS,
        "seq",
        calories_burned=_sum_amounts_expr(
            "get(exercises, 0).entries",
            _amount_expr("item.nutrition_information", "calories burned"),
        ),
        **{
            name: _amount_expr("totals", key)
            for name, key in NUTRIENTS.items()
            if name != "calories"
        },
        calories_consumed=_amount_expr("totals", "calories"),
        calories_goal=_amount_expr("goals", "calories"),
        **{
            f"calories_consumed_{meal}": _meal_calories_expr(position)
            for position, meal in enumerate(MEALS)
        },
    )
    return derive_columns(
        dedup_latest(diary_versions, USER_DATE_KEYS),
        calories_net="calories_consumed - calories_goal",
    ).drop("seq")


def day_meal_summary(items: DataFrame) -> DataFrame:
    """Return integer totals and cleaned food names for each day's four meals, matched by name. Empty meals are included."""
    entry_expr = struct(
        "meal_pos", "entry_pos", "meal", *_MEAL_NUTRIENTS, name=clean_food_name("food")
    )
    daily_entries = summarise(
        items, USER_DATE_KEYS, diary=f"sort_array(collect_list({entry_expr}))"
    )
    meals_expr = array(
        struct(
            meal=literal(meal),
            eaten=f"filter(diary, item -> item.meal = {literal(meal)})",
        )
        for meal in MEALS
    )
    return project(
        project(daily_entries, *USER_DATE_KEYS, f"inline({meals_expr})"),
        *USER_DATE_KEYS,
        "meal",
        **{
            name: f"try_cast(rint({_sum_amounts_expr('eaten', f'item.{name}')}) AS BIGINT)"
            for name in _MEAL_NUTRIENTS
        },
        foods="array_compact(eaten.name)",
    )


def build_food_catalogue(items: DataFrame) -> DataFrame:
    """Return each logged food with its display name, entry count and distinct user count."""
    food_counts = summarise(
        items.filter("food IS NOT NULL"),
        ["food"],
        entries="count(*)",
        users="count(DISTINCT user_id)",
    )
    return project(
        food_counts,
        "food",
        clean_name=clean_food_name("food"),
        entries="entries",
        users="users",
    )


def find_frequent_foods(items: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return display names that make up at least `min_share` of all entries, with approximate distinct user counts."""
    with_clean_name = derive_columns(
        items.filter("food IS NOT NULL"), clean_name=clean_food_name("food")
    )
    food_counts = summarise(
        with_clean_name,
        ["clean_name"],
        entries="count(*)",
        users=approx_distinct("user_id"),
    )
    materialized_counts = materialize(food_counts, "food-counts")
    total_entries = summarise(materialized_counts, [], entries="sum(entries)").scalar()
    return materialized_counts.filter(try_divide("entries", total_entries) >= min_share)
