"""Infer a column's type from all of its string values, using one aggregate whose partial results merge in any order.

A value's *type mask* has one bit set for each type that can represent it. Masks are combined across values, files or
folders with bitwise AND, and the lowest set bit gives the inferred type.
"""

from vitals.functions.numbers import parse_decimal
from vitals.functions.sql import case_when, literal, regexp_full_match
from vitals.functions.times import parse_iso_date, parse_local_time

# Candidate types in order of precedence, mapped to their SQL storage types.
SQL_TYPES = {
    "boolean": "BOOLEAN",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "date": "DATE",
    "timestamp": "TIMESTAMP_NTZ",
    "string": "STRING",
}
DEFAULT_TYPE = "double"

_TYPE_BITS = {name: 1 << position for position, name in enumerate(SQL_TYPES)}


def _type_mask(*types: str) -> str:
    return str(sum(_TYPE_BITS[name] for name in (*types, "string")))


def common_type_mask(column: str) -> str:
    """Return a SQL aggregate for the type mask shared by all non-null, non-empty values, or null if there are none."""
    mask_cases = [
        (f"{column} IS NULL OR {column} = ''", "NULL"),
        (
            f"{regexp_full_match(column, r'-?\d+')} AND try_cast({column} AS BIGINT) IS NOT NULL",
            _type_mask("bigint", "double"),
        ),
        (f"{parse_decimal(column)} IS NOT NULL", _type_mask("double")),
        (f"{parse_local_time(column)} IS NOT NULL", _type_mask("timestamp")),
        (f"{parse_iso_date(column)} IS NOT NULL", _type_mask("date")),
        (regexp_full_match(column, "(?i)true|false"), _type_mask("boolean")),
    ]
    return f"bit_and({case_when(mask_cases, otherwise=_type_mask())})"


def type_from_mask(mask: str) -> str:
    """Return a SQL expression for the name of the highest-precedence type in a mask."""
    type_cases = (
        (f"{mask} & {bit} != 0", literal(name)) for name, bit in _TYPE_BITS.items()
    )
    return case_when(type_cases, otherwise=literal(DEFAULT_TYPE))
