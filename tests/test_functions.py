"""Boundary and edge-case tests for the scalar SQL expressions."""

import re
from contextlib import suppress
from datetime import date, datetime
from itertools import combinations, product

import numpy as np
import pytest

from tests.support import make_datetime, make_date, evaluate_expression
from vitals.functions import formatting, numbers, text, times
from vitals.functions.bands import Target, status_band
from vitals.functions.sql import literal
from vitals.plans.scorecard import INDICATORS

NAN, INF = float("nan"), float("inf")


def assert_evaluates_to(spark, expression: str, schema: str, cases: dict) -> None:
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, expression, schema, cases),
                strict=True,
            )
        )
        == cases
    )


def test_literal_preserves_quotes_backslashes_and_precision(spark):
    constants = [
        "it's",
        "a\\b",
        "two\nlines",
        "%_",
        0.1,
        -1e-300,
        7,
        make_date("03-31"),
        None,
    ]
    assert (
        list(spark.range(1).selectExpr(*map(literal, constants)).first()) == constants
    )


def test_finite_returns_null_for_nan_and_infinities(spark):
    assert_evaluates_to(
        spark,
        numbers.finite("x"),
        "x DOUBLE",
        {1.5: 1.5, -1e308: -1e308, NAN: None, INF: None, -INF: None, None: None},
    )


def test_parse_decimal_accepts_only_plain_decimals(spark):
    invalid_inputs = [
        "71,5",
        "1/2",
        "1e3",
        "NaN",
        ".5",
        "5.",
        "+5",
        " 5",
        "5\n",
        "٥",
        "",
        "9" * 400,
        None,
    ]
    assert_evaluates_to(
        spark,
        numbers.parse_decimal("x"),
        "x STRING",
        {"71.5": 71.5, "-3": -3.0, **dict.fromkeys(invalid_inputs)},
    )


@pytest.mark.parametrize("decimals", [0, 1, 2, 6])
def test_round_half_even_matches_numpy(spark, decimals):
    inputs = [2.5, 3.5, 1.015, 0.545, -0.04, *(np.arange(-2000, 2000) / 200)]
    rounded = evaluate_expression(
        spark, numbers.round_half_even("x", decimals), "x DOUBLE", inputs
    )
    assert list(map(repr, rounded)) == [
        repr(value + 0.0) for value in np.round(inputs, decimals).tolist()
    ]


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            times.parse_iso_date,
            {"2024-02-29": make_date("02-29")},
            ["2023-02-29", "2024-2-9", "2024-02-09 ", "0000-01-01"],
        ),
        (
            times.parse_local_time,
            {"2024-03-31 02:30:00": make_datetime("03-31 02:30")},
            [
                "2024-03-31T02:30:00",
                "2024-03-31 24:00:00",
                "2024-03-31 02:30:60",
                "2024-03-31 02:30:00\n",
            ],
        ),
        (
            times.parse_utc_time,
            {
                "2024-05-01T07:12:30.999Z": make_datetime("05-01 07:12:30"),
                "2024-05-01T07:12:30Z": make_datetime("05-01 07:12:30"),
            },
            [
                "2024-13-02T01:00:00.000Z",
                "2024-05-01T07:12:30.9Z",
                "2024-05-01T07:12:30",
            ],
        ),
        (
            times.parse_device_time,
            {
                "31-03-2024 02:30": make_datetime("03-31 02:30"),
                "02/01/2024 06:45": make_datetime("01-02 06:45"),
            },
            [
                "31-04-2024 06:45",
                "02-01/2024 06:45",
                "2-1-2024 06:45",
                "02-01-2024 06:45:00",
                "02-01-2024 6:45 ",
                "--",
            ],
        ),
        (
            times.parse_form_time,
            {"5/9/2024 6:35:56": make_datetime("05-09 06:35:56")},
            ["13/9/2024 6:35:56", "5/9/24 6:35:56"],
        ),
        (
            times.parse_form_date,
            {
                "5/9/2024": make_date("05-09"),
                "2024-05-09": make_date("05-09"),
                "05/09/0224": date(224, 5, 9),
            },
            ["2024-5-9", "2/30/2024", "yesterday"],
        ),
    ],
)
def test_dates_and_timestamps_are_parsed_strictly(spark, parse, readable, unreadable):
    assert_evaluates_to(
        spark, parse("x"), "x STRING", readable | dict.fromkeys([*unreadable, "", None])
    )


def test_parse_device_time_matches_reference_on_two_character_mutations(spark):
    def parse_reference(candidate):
        if re.fullmatch(r"\d\d(-\d\d-|/\d\d/)\d{4} \d\d:\d\d", candidate, re.ASCII):
            with suppress(ValueError):
                return datetime.strptime(candidate.replace("/", "-"), "%d-%m-%Y %H:%M")
        return None

    valid = "12-11-2004 10:35"
    replacements = [*" \t\n\x0009T:-/+.Zé٣", ""]
    candidates = {
        valid[:i] + first_char + valid[i + 1 : j] + second_char + valid[j + 1 :]
        for i, j in combinations(range(len(valid)), 2)
        for first_char, second_char in product(replacements, repeat=2)
    }
    assert_evaluates_to(
        spark,
        times.parse_device_time("x"),
        "x STRING",
        {candidate: parse_reference(candidate) for candidate in candidates},
    )


def test_utc_offset_sign_applies_to_minutes(spark):
    cases = {
        "+05:30": make_datetime("05-01 17:30"),
        "-03:30": make_datetime("05-01 08:30"),
        "-00:30": make_datetime("05-01 11:30"),
        "Z": make_datetime("05-01 12:00"),
    }
    invalid_cases = dict.fromkeys(["local", "+5:30", "+24:00", "+01:60", "", None])
    assert_evaluates_to(
        spark,
        times.to_local_time("'2024-05-01T12:00:00Z'", "x"),
        "x STRING",
        cases | invalid_cases,
    )


def test_wall_clock_times_ignore_daylight_saving(spark):
    dst_gap_ts = make_datetime("03-31 02:30:15.700")
    assert evaluate_expression(
        spark, times.time_of_day("x"), "x TIMESTAMP_NTZ", [dst_gap_ts]
    ) == ["02:30:15"]
    cases = {
        (make_datetime("03-31 01:00"), make_datetime("03-31 04:00")): 3 * 3600,
        (dst_gap_ts, make_datetime("03-31 02:30")): -15,
    }
    assert_evaluates_to(
        spark,
        times.seconds_between("a", "b"),
        "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ",
        cases,
    )


def test_sleep_day_rolls_over_strictly_after_8pm(spark):
    cases = {
        make_datetime("05-01 20:00:00.900"): make_date("05-01"),
        make_datetime("05-01 20:00:01"): make_date("05-02"),
        make_datetime("05-02 00:30"): make_date("05-02"),
    }
    assert_evaluates_to(spark, times.sleep_day("x"), "x TIMESTAMP_NTZ", cases)


def test_sleep_start_inverts_sleep_day(spark):
    starts = [
        make_datetime("05-01 20:00:00"),
        make_datetime("05-01 20:00:01"),
        make_datetime("05-01 23:59:59"),
        make_datetime("05-02 00:00"),
        None,
    ]
    round_trip_expr = times.sleep_start(times.sleep_day("x"), times.time_of_day("x"))
    assert (
        evaluate_expression(spark, round_trip_expr, "x TIMESTAMP_NTZ", starts) == starts
    )


def test_add_seconds_returns_null_for_out_of_range_duration(spark):
    cases = {90.5: make_datetime("05-01 00:01:30.500"), 1e300: None, None: None}
    assert_evaluates_to(
        spark,
        times.add_seconds("TIMESTAMP_NTZ'2024-05-01 00:00:00'", "x"),
        "x DOUBLE",
        cases,
    )


def test_journal_day_assigns_entries_before_noon_to_previous_day(spark):
    cases = {
        make_datetime("05-02 11:59:59"): make_date("05-01"),
        make_datetime("05-02 12:00"): make_date("05-02"),
    }
    assert_evaluates_to(spark, times.journal_day("x"), "x TIMESTAMP_NTZ", cases)


def test_normalize_answer_matches_on_prefix(spark):
    cases = {
        **dict.fromkeys(["Yes, 2", "TRUE", "yes\nreally"], "Yes"),
        **dict.fromkeys(["not sure", "false", "None", "No "], "No"),
        **dict.fromkeys(["maybe", "Sí", " yes", "true ", "", None]),
    }
    assert_evaluates_to(spark, text.normalize_answer("x"), "x STRING", cases)


def test_clean_food_name_strips_brand_quantity_and_unsupported_characters(spark):
    cases = {
        "Acme - GREEK yogurt - plain, 150 g": "Greek yogurt",
        "PIÑA": "Piña",
        "ñoquis, Acme - 1 cup": "Ñoquis",
        "müsli": "Msli",
        "0% Milk": " milk",
        "two\nlines 🍽": "Two\nlines ",
        "Acme - ": "",
        "豆腐": "",
        None: None,
    }
    assert_evaluates_to(spark, text.clean_food_name("x"), "x STRING", cases)


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            formatting.format_fixed("x"),
            {2.5: "2", -0.4: "0", 12345.6: "12346", None: None},
        ),
        (formatting.format_fixed("x", 1, "%"), {18.25: "18.2%", -0.04: "0.0%"}),
        (formatting.format_percentage("x"), {0.256: "26%"}),
        (
            formatting.format_race_time("x"),
            {12359.0: "3h25", 11100.0: "3h05", 0.0: "N/A", None: "N/A"},
        ),
        (
            formatting.format_race_time_change("x"),
            {150.0: "2min", 210.0: "4min", 0.0: "N/A"},
        ),
        (
            formatting.format_sleep_duration("x"),
            {27000.0: "7h 30m", 25559.0: "7h 5m", None: None},
        ),
        (
            formatting.format_plain_decimal("x"),
            {
                82.0: "82.0",
                7.25: "7.25",
                -0.0: "0.0",
                12345678.9: "12345678.9",
                1e21: f"1{'0' * 21}.0",
                -1.5e-5: "-0.000015",
            },
        ),
    ],
)
def test_number_formatting(spark, expression, cases):
    assert_evaluates_to(spark, expression, "x DOUBLE", cases)


def test_status_band_lower_bounds_are_inclusive(spark):
    cases = {
        -20.1: "red",
        -20.0: "green",
        -5.0: "yellow",
        9.9: "yellow",
        10.0: "red",
        None: None,
    }
    assert_evaluates_to(
        spark, status_band("x", INDICATORS["tsb"].level), "x DOUBLE", cases
    )


def test_target_thresholds_are_inclusive_in_both_directions(spark):
    assert_evaluates_to(
        spark,
        Target(80, 60).status("x"),
        "x DOUBLE",
        {80.0: "success", 60.0: "warning", 59.9: "danger", None: None},
    )
    assert_evaluates_to(
        spark,
        Target(90, 100).status("x"),
        "x DOUBLE",
        {90.0: "success", 100.0: "warning", 100.1: "danger"},
    )
