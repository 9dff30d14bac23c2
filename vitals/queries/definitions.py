"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify the Spark jobs.

Each file in `sql/` references the raw feeds and other files by name. A reference can be qualified with a scope, as in
`earlier.activities`, to evaluate the same definition with some of its inputs overridden.
"""

import re
from pathlib import Path

from vitals.sources.schemas import FEED_COLUMNS

DEFINITIONS = {
    path.stem: path.read_text("utf-8")
    for path in sorted(Path(__file__).with_name("sql").glob("*.sql"))
}

_INCREMENTAL_QUERIES = {
    "activities": "activities_lookback_refresh",
    "wellness_observed": "wellness_observed_lookback",
    "sleep_recovery": "sleep_lookback_refresh",
    "meal_items": "meal_items_increment",
    "nutrition_daily": "nutrition_daily_increment",
    "glucose_daily": "glucose_daily_increment",
}

# Input overrides per scope. `earlier`: the feeds as of the end of May. `refreshed`: the tables of a store loaded on
# that date and incrementally refreshed since. `punctual`: only workouts that landed within a week of their start.
SCOPES = {
    "earlier": {
        "period": "SELECT * REPLACE (DATE '2024-05-31' AS today) FROM period",
        **{
            feed: f"FROM {feed} WHERE landed_at < DATE '2024-06-01'"
            for feed in FEED_COLUMNS
            if feed != "profiles"
        },
    },
    "refreshed": {
        table: f"SELECT * EXCLUDE (loaded_run) FROM {query_name}"
        for table, query_name in _INCREMENTAL_QUERIES.items()
    },
    "punctual": {
        "workouts": "FROM workouts WHERE landed_at::DATE - try_cast(start_time_local[:10] AS DATE) <= 7"
    },
}

_TABLE_REFERENCE_PATTERN = re.compile(
    r"(?<!DISTINCT )\b(?P<keyword>FROM|JOIN) (?:(?P<scope>\w+)\.)?(?P<name>\w+)"
)


def build_standalone_sql(sql: str, **extra_scopes: dict[str, str]) -> str:
    """Prepend the statement's transitive dependencies as CTEs, so that it depends only on the raw feeds."""
    ctes: dict[str, str] = {}

    def resolve_references(query: str, outer_scope: str | None) -> str:
        def replace_reference(match: re.Match) -> str:
            scope = match["scope"] or outer_scope
            name = match["name"]
            overrides = (SCOPES | extra_scopes)[scope] if scope else {}
            if name not in overrides and name not in DEFINITIONS:
                return match[0]
            alias = f"{scope}_{name}" if scope else name
            if alias not in ctes:
                ctes[alias] = (
                    resolve_references(overrides[name], None)
                    if name in overrides
                    else resolve_references(DEFINITIONS[name], scope)
                )
            return f"{match['keyword']} {alias}"

        return _TABLE_REFERENCE_PATTERN.sub(replace_reference, query)

    ctes["result"] = resolve_references(sql, None)
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
        + "\nSELECT * FROM result"
    )
