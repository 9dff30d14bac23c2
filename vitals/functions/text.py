"""SQL expressions for cleaning free-text fields."""

from vitals.functions.sql import case_when, literal, regexp_full_match

# Characters that are not allowed in a food's display name.
_INVALID_FOOD_NAME_CHARS = r"[^a-zA-ZñÑáéíóúÁÉÍÓÚ\p{IsWhite_Space}]"


def format_yes_no(flag: str) -> str:
    return f"CASE {flag} WHEN true THEN 'Yes' WHEN false THEN 'No' END"


def normalize_answer(text: str) -> str:
    """Map `true` or a `yes` prefix to `Yes`, `false` or a `no` prefix to `No`, and anything else to null.

    Matching is case-insensitive and does not trim whitespace. Only the prefix is checked, so `not sure` maps to `No`.
    """
    return case_when(
        [
            (regexp_full_match(text, "(?is)yes.*|true"), "'Yes'"),
            (regexp_full_match(text, "(?is)no.*|false"), "'No'"),
        ]
    )


def clean_food_name(raw_name: str) -> str:
    """Extract the food from `Brand - food, serving`, keep only letters and whitespace, and apply sentence case."""
    parts = f"split(substring_index({raw_name}, ',', 1), ' - ')"
    cleaned = f"regexp_replace(coalesce(get({parts}, 1), get({parts}, 0)), {literal(_INVALID_FOOD_NAME_CHARS)}, '')"
    return f"concat(upper(left({cleaned}, 1)), lower(substr({cleaned}, 2)))"
