"""Tests for the dashboard pages and data quality reports, using series that can be verified by hand."""

from datetime import timedelta

import pytest
from tests.support import make_datetime, make_date, create_table_df, values
from vitals.plans import (
    commentary,
    drivers,
    glucose,
    overview,
    quality,
    recovery_model,
    scorecard,
)
from vitals.queries.catalog import QUERIES
from vitals.sources.tables import INTEGRATED_DAILY, TRAINING_LOAD


def make_daily_series(metric: str, metric_values, user_id: int = 1) -> list[dict]:
    """Return one row per value, on consecutive days starting on 1 May."""
    return [
        {
            "user_id": user_id,
            "date": make_date("05-01") + timedelta(days=offset),
            metric: value,
        }
        for offset, value in enumerate(metric_values)
    ]


@pytest.fixture(scope="module")
def graded(spark):
    rows = [
        row | {"weight": 70 - row["ctl"] / 1000, "tsb": row["ctl"] / 1000}
        for row in make_daily_series("ctl", range(1, 51))
    ]
    return scorecard.build_scorecard(
        scorecard.compare_periods(create_table_df(spark, INTEGRATED_DAILY, rows))
    )


def test_scorecard_compares_last_two_weeks_with_preceding_month(graded):
    assert graded.count() == 9
    assert values(graded.filter("metric IN ('ctl', 'atl')")) == [
        (1, "training", "atl", None, None, None, None),
        (1, "training", "ctl", 43.0, 22.5, "yellow", "green"),
    ]


def test_scorecard_error_names_the_missing_column(spark):
    with pytest.raises(ValueError, match="scorecard: tsb"):
        scorecard.compare_periods(
            create_table_df(spark, INTEGRATED_DAILY, []).drop("tsb")
        )


def test_digest_has_nine_lines(graded):
    lines = scorecard.scorecard_digest(graded).first().digest.splitlines(keepends=True)
    assert len(lines) == 9
    assert [*lines[:3], lines[6]] == [
        "CTL: 43 (+22)\n",
        "TSB: 0 (+0)\n",
        "ATL: N/A (N/A)\n",
        "Weight: 70.0 (0.0)\n",
    ]


def test_findings_group_metrics_by_status(graded):
    result = commentary.scorecard_findings(graded).first()
    assert result.findings.startswith(
        "Needs attention: Weight. Worth watching: CTL, TSB. No recent data: ATL, "
    )


def test_findings_flag_every_user_with_a_red_status(spark, refreshed_store):
    red_users_df = (
        QUERIES["scorecard"](spark, refreshed_store.root)
        .filter("status = 'red'")
        .select("user_id")
        .distinct()
    )
    flagged_df = QUERIES["scorecard_findings"](spark, refreshed_store.root).filter(
        "findings LIKE 'Needs attention: %'"
    )
    assert values(flagged_df, "user_id") == values(red_users_df) != []


def test_commentary_raises_without_a_language_model(spark, data_dir):
    with pytest.raises(ValueError, match="needs a language model"):
        QUERIES["scorecard_commentary"](spark, data_dir)


def test_model_prompt_includes_the_digest(graded):
    # The stub model returns each prompt in upper case.
    result = commentary.generate_model_commentary(
        graded, lambda: lambda prompts: [prompt.upper() for prompt in prompts]
    ).first()
    assert result.commentary == (commentary.PROMPT % result.digest).upper()


def test_card_trend_requires_nine_rows_and_a_change_above_two_percent(spark):
    histories = [
        [1, 100, *[1] * 6, 103],
        [1, 100, *[1] * 6, 102],
        [100, *[1] * 6, 200],
        [1, 0, *[1] * 6, None],
    ]
    rows = [
        row
        for user_id, history in enumerate(histories)
        for row in make_daily_series("ctl", history, user_id)
    ]
    cards_df = overview.build_overview_cards(
        create_table_df(spark, INTEGRATED_DAILY, rows)
    ).filter("metric = 'ctl'")
    assert values(cards_df, "user_id", "change_pct", "direction", "value_text") == [
        (0, 3.0, "up", "103.0"),
        (1, 2.0, "flat", "102.0"),
        (2, 0.0, "flat", "200.0"),
        (3, 0.0, "flat", "N/A"),
    ]


def test_weekly_change_is_relative_to_previous_non_null_week(spark):
    marathon_seconds = [99999] * 3 + [
        weekly_mean
        for weekly_mean in (12600, None, 12390, 12390, 12450, 12450)
        for _ in range(7)
    ]
    weekly_df = overview.overview_weekly(
        create_table_df(
            spark,
            INTEGRATED_DAILY,
            make_daily_series("predicted_marathon", marathon_seconds),
        )
    )
    assert values(weekly_df, "week", "improved", "change_text") == [
        (0, None, None),
        (2, True, "-4min"),
        (3, False, "+N/A"),
        (4, False, "+1min"),
        (5, False, "+N/A"),
    ]


def test_habit_is_paired_only_with_the_next_calendar_day(spark):
    days = [
        ("05-01", "Yes", 1.0),
        ("05-02", "No", 40.0),
        ("05-03", "Yes", 70.0),
        ("05-05", None, 1.0),
    ]
    rows = [
        {"date": make_date(date), "alcohol": alcohol, "recovery_score": score}
        for date, alcohol, score in days
    ]
    effects_df = drivers.compute_habit_effects(
        create_table_df(spark, INTEGRATED_DAILY, rows)
    )
    assert values(effects_df) == [
        (1, "alcohol", "recovery_score", 1, 1, 40.0, 70.0, -30.0)
    ]


def test_recovery_features_use_no_same_day_data_except_sleep(spark):
    history = [
        row | {"tss": row["recovery_score"], "sleep_duration": 7.0}
        for row in make_daily_series("recovery_score", [50, 70, 60, 20])
    ]
    overrides = {
        "recovery_score": 5.0,
        "tss": 300.0,
        "alcohol": "Yes",
        "average_stress_level": 90.0,
    }
    modified_history = [
        *history[:2],
        history[2] | overrides,
        history[3] | overrides | {"sleep_duration": 2.0},
    ]
    baseline_features, modified_features = (
        values(
            recovery_model.build_recovery_features(
                create_table_df(spark, INTEGRATED_DAILY, rows)
            ).drop("recovery_score")
        )
        for rows in (history, modified_history)
    )
    assert baseline_features[:3] == modified_features[:3]
    assert baseline_features[3] != modified_features[3]


def test_training_load_validation_fails_on_errors_but_not_warnings(spark):
    columns = ("user_id", "date", "tss", "ctl", "atl", "tsb")
    rows = [
        (1, make_date("05-01"), 400.0, 150.0, 200.0, 40.1),
        (1, make_date("05-02"), 400.1, 1.0, 1.0, 10.1),
        (1, make_date("05-05"), 0.0, 1.0, 1.0, -20.0),
        (2, make_date("05-01"), 0.0, -0.1, 0.0, 99.0),
    ]
    load_df = create_table_df(
        spark, TRAINING_LOAD, [dict(zip(columns, row, strict=True)) for row in rows]
    )
    findings_df = quality.validate_training_load(load_df)
    assert values(findings_df) == [
        (1, make_date("05-02"), "high_tss", "warning", 400.1),
        (1, make_date("05-03"), "missing_day", "warning", None),
        (1, make_date("05-04"), "missing_day", "warning", None),
        (1, make_date("05-05"), "tsb_jump", "warning", -30.1),
        (2, make_date("05-01"), "negative_ctl", "error", -0.1),
    ]
    assert values(quality.summarise_load_validation(load_df, findings_df)) == [
        (1, 3, 0, 4, True),
        (2, 1, 1, 0, False),
    ]
