"""Helpers for building SQL literals and compound expressions."""

from collections.abc import Iterable, Mapping
from datetime import date

type Constant = str | int | float | date | None


def literal(value: Constant) -> str:
    """Render a Python value as a SQL literal. Floats get a `D` suffix so they are parsed as doubles, not decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def quoted(name: str) -> str:
    """Quote and escape a string for use as a column identifier."""
    return "`" + name.replace("`", "``") + "`"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs. The first matching condition wins."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def switch(key: str, cases: Mapping[Constant, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that maps the value of `key` to its expression in `cases`."""
    return case_when(
        ((f"{key} = {literal(match)}", result) for match, result in cases.items()),
        otherwise,
    )


def lookup(key: str, mapping: Mapping[Constant, Constant]) -> str:
    """Build a CASE expression that maps the value of `key` to its constant in `mapping`, or null if absent."""
    return switch(key, {match: literal(value) for match, value in mapping.items()})


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct(*columns: str, **named_exprs: str) -> str:
    """Build a `named_struct` from the given columns, followed by the named expressions."""
    fields = {column: column for column in columns} | named_exprs
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def regexp_full_match(text: str, pattern: str) -> str:
    """Build a predicate that matches the entire string against a regex. Unlike `$`, it rejects a trailing newline."""
    return f"{text} RLIKE {literal(rf'\A(?:{pattern})\z')}"


def over(partition_by: Iterable[str], order_by: str = "", frame: str = "") -> str:
    """Build the OVER clause of a window function."""
    order_clause = f" ORDER BY {order_by}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(partition_by)}{order_clause} {frame})"
