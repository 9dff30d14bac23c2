"""SQL expressions for strict date and timestamp parsing, and for assigning timestamps to reporting dates.

All timestamps are wall-clock TIMESTAMP_NTZ values. `date_format`, `date_trunc` and `timestampdiff` are deliberately
avoided: they convert through the session time zone, which shifts timestamps that fall in a daylight-saving gap.
"""

from datetime import timedelta

from vitals.functions.sql import case_when, literal, regexp_full_match

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_MONTH_FIRST_DATE = rf"\d\d?/\d\d?/{_YEAR}"


def _parse_temporal(text: str, pattern: str, iso_text: str, sql_type: str) -> str:
    """Validate the format with a regex, then cast. The cast returns null for out-of-range dates and times."""
    return f"IF({regexp_full_match(text, pattern)}, try_cast({iso_text} AS {sql_type}), NULL)"


def _month_first_to_iso(text: str) -> str:
    return f"regexp_replace({text}, {literal(r'(\d+)/(\d+)/(\d+)')}, '$3-$1-$2')"


def _concat_slices(text: str, *parts: slice | str) -> str:
    """Concatenate byte slices of `text` and string literals."""
    part_exprs = (
        (
            f"substr(binary({text}), {part.start + 1}, {part.stop - part.start})"
            if isinstance(part, slice)
            else f"binary({literal(part)})"
        )
        for part in parts
    )
    return f"string(concat({', '.join(part_exprs)}))"


def parse_iso_date(text: str) -> str:
    """Parse `yyyy-MM-dd`; null if invalid."""
    return _parse_temporal(text, _ISO_DATE, text, "DATE")


def parse_local_time(text: str) -> str:
    """Parse `yyyy-MM-dd HH:mm:ss`; null if invalid."""
    return _parse_temporal(text, rf"{_ISO_DATE} \d\d:\d\d:\d\d", text, "TIMESTAMP_NTZ")


def parse_utc_time(text: str) -> str:
    """Parse `yyyy-MM-ddTHH:mm:ssZ` with optional milliseconds, truncating to whole seconds; null if invalid."""
    return _parse_temporal(
        text,
        rf"{_ISO_DATE}T\d\d:\d\d:\d\d(\.\d\d\d)?Z",
        f"left({text}, 19)",
        "TIMESTAMP_NTZ",
    )


def parse_device_time(text: str) -> str:
    """Parse `dd-MM-yyyy HH:mm` or `dd/MM/yyyy HH:mm`; null if invalid.

    This runs on every row of the largest feed, where a regex would double the scan cost, so the format check looks at
    the separators rather than the digits. The cast rejects non-digits between the separators, because the added sign
    and seconds prevent it from trimming leading or trailing characters.
    """
    day = slice(0, 2)
    month = slice(3, 5)
    year = slice(6, 10)
    time_part = slice(10, 16)
    separators = _concat_slices(
        text, *(slice(index, index + 1) for index in (2, 5, 10, 13))
    )
    is_well_formed = f"octet_length({text}) = 16 AND {separators} IN ('-- :', '// :') AND {_concat_slices(text, year)} != '0000'"
    iso_text = _concat_slices(text, "+", year, "-", month, "-", day, time_part, ":00")
    return f"IF({is_well_formed}, try_cast({iso_text} AS TIMESTAMP_NTZ), NULL)"


def parse_form_time(text: str) -> str:
    """Parse `M/d/yyyy H:mm:ss`; null if invalid."""
    return _parse_temporal(
        text,
        rf"{_MONTH_FIRST_DATE} \d\d?:\d\d:\d\d",
        _month_first_to_iso(text),
        "TIMESTAMP_NTZ",
    )


def parse_form_date(text: str) -> str:
    """Parse `M/d/yyyy` or `yyyy-MM-dd`; null if invalid."""
    return _parse_temporal(
        text, f"{_MONTH_FIRST_DATE}|{_ISO_DATE}", _month_first_to_iso(text), "DATE"
    )


def parse_offset_minutes(text: str) -> str:
    """Parse `Z`, `+HH:mm` or `-HH:mm` into minutes; null if invalid. The sign applies to both parts: `-03:30` is -210."""
    abs_minutes = f"(int(substr({text}, 2, 2)) * 60 + int(substr({text}, 5, 2)))"
    signed_minutes = f"IF(startswith({text}, '-'), -1, 1) * {abs_minutes}"
    return case_when(
        [
            (f"{text} = 'Z'", "0"),
            (regexp_full_match(text, r"[+-]([01]\d|2[0-3]):[0-5]\d"), signed_minutes),
        ]
    )


def to_local_time(utc_text: str, offset_text: str) -> str:
    """Convert a UTC timestamp string to local time, in whole seconds, using the row's UTC offset."""
    return f"timestampadd(MINUTE, {parse_offset_minutes(offset_text)}, {parse_utc_time(utc_text)})"


def day_of(time: str) -> str:
    return f"CAST({time} AS DATE)"


def time_of_day(time: str) -> str:
    """Format a timestamp as `HH:mm:ss`."""
    return f"left(substring_index(CAST({time} AS STRING), ' ', -1), 8)"


def hours_after_noon(time_text: str) -> str:
    """Convert an `HH:mm:ss` time to hours since the preceding noon, so values are continuous across midnight."""
    seconds = f"int(substr({time_text}, 1, 2)) * 3600 + int(substr({time_text}, 4, 2)) * 60 + int(substr({time_text}, 7, 2))"
    return f"pmod({seconds} - 12 * 3600, 24 * 3600) / 3600"


def seconds_between(start: str, end: str) -> str:
    """Return the whole seconds from `start` to `end`, truncated toward zero."""
    return f"CAST(({end}) - ({start}) AS BIGINT)"


def epoch_seconds(time: str) -> str:
    return seconds_between("TIMESTAMP_NTZ'1970-01-01 00:00:00'", time)


def interval(duration: timedelta) -> str:
    return f"INTERVAL {int(duration.total_seconds())} SECONDS"


def sleep_day(local_start: str) -> str:
    """Return the reporting date of a sleep. Sleeps starting at 20:00:01 or later are assigned to the next day."""
    return day_of(f"{local_start} + INTERVAL '03:59:59' HOUR TO SECOND")


def sleep_start(day: str, bed_time: str) -> str:
    """Reconstruct a sleep's start timestamp from its reporting date and `HH:mm:ss` bed time. Inverse of `sleep_day`."""
    start_date = f"IF({bed_time} > '20:00:00', date_sub({day}, 1), {day})"
    return f"try_cast(concat({start_date}, ' ', {bed_time}) AS TIMESTAMP_NTZ)"


def add_seconds(time: str, seconds: str) -> str:
    """Add seconds to a timestamp; null on overflow."""
    return f"try_add({time}, try_multiply(INTERVAL 1 SECOND, {seconds}))"


def journal_day(bed_time: str) -> str:
    """Return the reporting date of a journal entry. Bed times before noon are assigned to the previous day."""
    return day_of(f"{bed_time} - INTERVAL 12 HOURS")


def form_day(date_text: str, submitted_at: str) -> str:
    """Return the reporting date of a form response: the entered date if valid, else the day before submission."""
    return (
        f"coalesce({parse_form_date(date_text)}, date_sub({day_of(submitted_at)}, 1))"
    )
