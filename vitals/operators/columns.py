"""Select, derive, reshape and conform columns."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from vitals.functions.numbers import finite, coalesce_zero, round_half_even
from vitals.functions.sql import literal, quoted

# Ordered mapping of column name to SQL type.
type Columns = Mapping[str, str]


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {quoted(name)}" for name, sql in expressions.items()]


def project(rows: DataFrame, /, *kept: str, **derived: str) -> DataFrame:
    """Select columns, followed by named SQL expressions."""
    return rows.selectExpr(*kept, *_alias_expressions(derived))


def derive_columns(rows: DataFrame, /, **derived: str) -> DataFrame:
    """Add columns from named SQL expressions, replacing existing columns of the same name in place."""
    return rows.withColumns({name: expr(sql) for name, sql in derived.items()})


def derive_column_once(rows: DataFrame, name: str, sql: str) -> DataFrame:
    """Add a column from an expensive expression, such as a parse, evaluating it only once per row.

    The optimizer inlines an ordinary projection into every filter that references it, but does not inline a generator.
    """
    return rows.selectExpr("*", f"explode(array({sql})) AS `{name}`")


def summarise(
    rows: DataFrame, keys: Iterable[str | Column], /, **aggregates: str
) -> DataFrame:
    """Group by `keys` and compute named SQL aggregates."""
    return rows.groupBy(*keys).agg(*map(expr, _alias_expressions(aggregates)))


def to_long_format(
    rows: DataFrame, kept: Iterable[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot to one (metric, value) row per input row and metric. Unlike `unpivot`, this preserves partitioning."""
    pairs = ", ".join(f"{literal(metric)}, {metric}" for metric in metrics)
    return rows.selectExpr(*kept, f"stack({len(metrics)}, {pairs}) AS (metric, value)")


def require_columns(rows: DataFrame, required: Iterable[str], purpose: str) -> None:
    """Raise a ValueError listing any required columns that are missing."""
    present = set(rows.columns)
    missing = [column for column in required if column not in present]
    if missing:
        raise ValueError(f"Missing columns for {purpose}: {', '.join(missing)}")


def conform_schema(
    rows: DataFrame, columns: Columns, renamed: Mapping[str, str] | None = None
) -> DataFrame:
    """Select the declared columns in order and cast them. Missing columns become null; extra ones are dropped.

    Args:
        renamed: Maps source column aliases to their declared names.
    """
    present = set(rows.columns)

    def build_cast_expr(name: str, sql_type: str) -> str:
        candidates = [
            name,
            *(alias for alias, declared in (renamed or {}).items() if declared == name),
        ]
        source_columns = [
            quoted(candidate) for candidate in candidates if candidate in present
        ] or ["NULL"]
        return f"CAST(coalesce({', '.join(source_columns)}) AS {sql_type})"

    return project(
        rows,
        **{name: build_cast_expr(name, sql_type) for name, sql_type in columns.items()},
    )


def _iter_leaf_paths(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        path = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_paths(field.dataType, f"{path}.")
        else:
            yield path


def flatten_payload(rows: DataFrame) -> DataFrame:
    """Flatten nested structs into top-level columns named after their leaf fields."""
    return rows.selectExpr(*_iter_leaf_paths(rows.schema))


def coerce_numeric(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast columns to double; non-numeric and non-finite values become null."""
    return derive_columns(
        rows, **{column: finite(f"try_cast({column} AS DOUBLE)") for column in columns}
    )


def fill_defaults(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with 0 in the given columns."""
    return derive_columns(rows, **{column: coalesce_zero(column) for column in columns})


def round_metrics(rows: DataFrame, decimals: Mapping[str, int]) -> DataFrame:
    """Round each column half-even to its configured decimal places. Entries for missing columns are ignored."""
    return derive_columns(
        rows,
        **{
            name: round_half_even(name, decimals[name])
            for name in rows.columns
            if name in decimals
        },
    )
