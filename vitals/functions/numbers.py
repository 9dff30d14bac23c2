"""Parse, clean and round numeric values."""

from vitals.functions.sql import regexp_full_match


def finite(value: str) -> str:
    """Replace NaN and infinities with null so that Spark aggregates skip them instead of propagating them."""
    return f"IF(abs({value}) < double('infinity'), {value}, NULL)"


def coalesce_zero(value: str) -> str:
    return f"coalesce({value}, 0D)"


def parse_decimal(text: str) -> str:
    """Parse a plain decimal such as `-71.5` as a double. Anything else (`71,5`, `1/2`, `1e3`, `NaN`) yields null."""
    is_plain_decimal = regexp_full_match(text, r"-?\d+(\.\d+)?")
    return f"IF({is_plain_decimal}, {finite(f'try_cast({text} AS DOUBLE)')}, NULL)"


def round_half_even(value: str, decimals: int = 0) -> str:
    """Scale, round half to even in binary, and scale back, as NumPy does; the result is never negative zero.

    Spark's `round` rounds half up and `bround` operates on decimal digits, so both differ on values like 0.545.
    """
    if decimals == 0:
        return f"(rint({value}) + 0D)"
    return f"(rint(({value}) * 1E{decimals}) / 1E{decimals} + 0D)"
