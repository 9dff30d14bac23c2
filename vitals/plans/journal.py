"""The habit journal, sourced from the wristband export and later from a web form."""

from pyspark.sql import DataFrame

from vitals.functions.sql import literal
from vitals.functions.text import format_yes_no
from vitals.functions.times import (
    form_day,
    journal_day,
    parse_form_time,
    parse_local_time,
)
from vitals.operators import USER_KEYS, USER_DATE_KEYS
from vitals.operators.columns import (
    derive_columns,
    derive_column_once,
    project,
    summarise,
)
from vitals.operators.daily import source_cutover
from vitals.operators.grids import parse_grids
from vitals.operators.rows import dedup_latest

# Maps each habit to its question text in the wristband export.
EXPORT_QUESTIONS = {
    "avoid_processed_foods": "Avoid consuming processed foods?",
    "bed_full": "Eat any food close to bedtime?",
    "sick_or_ill": "Feeling sick or ill?",
    "injury": "Have an injury or wound",
    "alcohol": "Have any alcoholic drinks?",
    "read_bed": "Read (non-screened device) while in bed?",
    "stretch": "Spend time stretching?",
    "screen_bed": "Viewed a screen device in bed?",
}

# Maps each habit to its column header in the form. The form has no injury question.
FORM_QUESTIONS = {
    "avoid_processed_foods": "Avoid processed foods?",
    "bed_full": "Eat close to bedtime?",
    "sick_or_ill": "Feeling sick or ill?",
    "alcohol": "Consume alcohol?",
    "read_bed": "Read non-screen in bed?",
    "stretch": "Stretch?",
    "screen_bed": "Screen in bed?",
}
_FORM_TIME_HEADERS = {
    "submitted_text": "Timestamp",
    "stated_day": "Day logging (if empty, yesterday)",
}

HABITS = tuple(EXPORT_QUESTIONS)


def _first_answer_expr(question: str) -> str:
    is_answered = f"question_text = {literal(question)} AND answered_yes IS NOT NULL"
    return format_yes_no(f"min_by(answered_yes, seq) FILTER (WHERE {is_answered})")


def extract_export_days(journal_export: DataFrame) -> DataFrame:
    """Pivot the export to eight `Yes`/`No` habit columns per user and day, keeping the first answer to each question."""
    answers = journal_export.filter("question_text IS NOT NULL")
    with_date = derive_column_once(
        answers, "date", journal_day(parse_local_time("cycle_start_time"))
    ).filter("date IS NOT NULL")
    return summarise(
        with_date,
        USER_DATE_KEYS,
        **{
            habit: _first_answer_expr(question)
            for habit, question in EXPORT_QUESTIONS.items()
        },
    )


def extract_form_days(journal_forms: DataFrame) -> DataFrame:
    """Return the last submitted free-text answers for each day, from each user's latest sheet that has responses."""
    latest_sheets = dedup_latest(journal_forms.filter("size(grid) >= 2"), USER_KEYS)
    responses = parse_grids(
        latest_sheets, USER_KEYS, _FORM_TIME_HEADERS | FORM_QUESTIONS
    )
    valid_responses = derive_column_once(
        responses, "submitted", parse_form_time("submitted_text")
    ).filter("submitted IS NOT NULL")
    with_date = derive_columns(
        valid_responses, date=form_day("stated_day", "submitted")
    )
    return project(
        dedup_latest(with_date, USER_DATE_KEYS, order="(submitted, grid_row)"),
        *USER_DATE_KEYS,
        *FORM_QUESTIONS,
    )


def journal_daily(journal_export: DataFrame, journal_forms: DataFrame) -> DataFrame:
    """Use each user's export through its last date, then cut over to the form. `source` records each row's origin."""
    return source_cutover(
        derive_columns(extract_export_days(journal_export), source="'export'"),
        derive_columns(extract_form_days(journal_forms), source="'form'"),
    )
