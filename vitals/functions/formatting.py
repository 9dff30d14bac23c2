"""Format numbers as display strings for dashboards and spreadsheets."""

from collections.abc import Sequence

from vitals.functions.numbers import round_half_even
from vitals.functions.sql import literal

NOT_AVAILABLE = literal("N/A")

# One required decimal place, then enough optional ones to represent the smallest double.
_PLAIN_DECIMAL = "0.0" + "#" * 339


def format_fixed(value: str, decimals: int = 0, suffix: str = "") -> str:
    """Format to fixed decimal places, rounding half to even, without separators or negative zero. Preserves nulls."""
    pattern = literal(f"%.{decimals}f{suffix.replace('%', '%%')}")
    return f"IF({value} IS NULL, NULL, format_string({pattern}, {round_half_even(value, decimals)}))"


def format_percentage(fraction: str) -> str:
    """Format a fraction as a whole percentage, e.g. 0.256 as `26%`."""
    return format_fixed(f"({fraction}) * 100", suffix="%")


def prefix_plus_if_positive(value: str, text: str) -> str:
    return f"concat(IF({value} > 0, '+', ''), {text})"


def text_or_na(value: str, text: str) -> str:
    """Return the text, or `N/A` if the value is null or 0, the sentinel for a missing measurement."""
    return f"IF({value} != 0, {text}, {NOT_AVAILABLE})"


def _format_hours_minutes(seconds: str, pattern: str) -> str:
    return f"format_string({literal(pattern)}, floor(({seconds}) / 3600), pmod(floor(({seconds}) / 60), 60))"


def format_race_time(seconds: str) -> str:
    """Format seconds as hours and minutes, truncating the remainder, e.g. 12359 as `3h25`."""
    return text_or_na(seconds, _format_hours_minutes(seconds, "%dh%02d"))


def format_race_time_change(seconds: str) -> str:
    """Format seconds as whole minutes, rounding half to even, e.g. 150 as `2min`."""
    return text_or_na(seconds, format_fixed(f"({seconds}) / 60", suffix="min"))


def format_sleep_duration(seconds: str) -> str:
    """Format seconds as hours and minutes, e.g. 25500 as `7h 5m`. Preserves nulls."""
    return f"IF({seconds} IS NULL, NULL, {_format_hours_minutes(seconds, '%dh %dm')})"


def cast_number_to_string(value: str) -> str:
    """Cast a double to a string, normalizing negative zero. Very large and small values use scientific notation."""
    return f"CAST({value} + 0D AS STRING)"


def casts_without_exponent(values: Sequence[str]) -> str:
    """Check whether `cast_number_to_string` renders all of these doubles in plain decimal notation, ignoring nulls."""
    max_magnitude = f"greatest(1D, {', '.join(f'abs({value})' for value in values)})"
    min_magnitude = f"least(1D, {', '.join(f'IF({value} = 0, 1D, abs({value}))' for value in values)})"
    return f"({max_magnitude} < 1E7 AND {min_magnitude} >= 1E-3)"


def format_plain_decimal(value: str) -> str:
    """Format a double with the fewest digits that round-trip, at least one decimal place and no exponent."""
    return f"IF({casts_without_exponent([value])}, {cast_number_to_string(value)}, format_number({value}, {literal(_PLAIN_DECIMAL)}))"
