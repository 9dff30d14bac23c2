"""Data quality reporting. These checks never fail a job or modify the data that they validate."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from vitals.functions.sql import struct
from vitals.operators.columns import summarise
from vitals.operators.rows import union_by_name
from vitals.plans import quality
from vitals.sources.feeds import Feeds
from vitals.sources.landing import broken_documents, intact_documents
from vitals.sources.schemas import columns_of_type
from vitals.sources.store import Store, Table
from vitals.sources.tables import DAY_COLUMNS, TRAINING_LOAD

logger = logging.getLogger(__name__)

LOAD_FINDINGS = Table(
    "load_findings",
    {**DAY_COLUMNS, **columns_of_type("STRING", "rule severity"), "value": "DOUBLE"},
    key=("user_id", "date", "rule"),
    partition=None,
)
LOAD_VERDICTS = Table(
    "load_verdicts",
    {**columns_of_type("BIGINT", "user_id days errors warnings"), "passed": "BOOLEAN"},
    key=("user_id",),
    partition=None,
)
FEED_REJECTS = Table(
    "feed_rejects",
    {"table_name": "STRING", "seq": "BIGINT", "user_id": "BIGINT", "reason": "STRING"},
    key=("table_name", "seq"),
    partition=None,
    bookkeeping={"landed_at": "TIMESTAMP_NTZ", "raw": "STRING"},
)
MALFORMED_DOCUMENTS = Table(
    "broken_documents",
    columns_of_type("STRING", "feed file raw"),
    key=("file", "raw"),
    partition=None,
)

_SEVERITIES = {
    rule: severity for rule, (severity, *_) in quality.LOAD_RULES.items()
} | {quality.MISSING_DAY_RULE: "warning"}


def _log_violations(violation_counts: Mapping[str, int]) -> None:
    for rule, day_count in violation_counts.items():
        if day_count:
            level = logging.WARNING if _SEVERITIES[rule] == "error" else logging.INFO
            logger.log(
                level, "Load %s %s: %d days.", _SEVERITIES[rule], rule, day_count
            )


def write_validated_load(store: Store, load_df: DataFrame) -> None:
    """Overwrite the training load table, validating it, storing each day's findings and counting them in a single pass."""
    count_exprs = {
        rule: f"nvl(sum(array_size(filter(findings, it -> it.rule = '{rule}'))), 0)"
        for rule in _SEVERITIES
    }
    store.write(
        TRAINING_LOAD,
        quality.with_findings(load_df),
        observe={**quality.EXTENT_AGGREGATES, "breaches": struct(**count_exprs)},
    )
    _log_violations(store.metrics(TRAINING_LOAD)["breaches"])


def read_load_findings(store: Store) -> DataFrame:
    """Read the validation findings stored with the training load, using the `LOAD_FINDINGS` schema."""
    return quality.explode_findings(store.read_stored(TRAINING_LOAD))


def write_validation_results(store: Store, load_df: DataFrame) -> None:
    """Validate any training load table, write the findings and per-athlete results, and log violation counts per rule."""
    count_exprs = {rule: f"count_if(rule = '{rule}')" for rule in _SEVERITIES}
    store.write(
        LOAD_FINDINGS, quality.validate_training_load(load_df), observe=count_exprs
    )
    _log_violations(store.metrics(LOAD_FINDINGS))
    store.write(
        LOAD_VERDICTS,
        quality.summarise_load_validation(load_df, store.read(LOAD_FINDINGS)),
    )
    logger.info(
        "The verdict per athlete is in %s", ", ".join(store.folders(LOAD_VERDICTS))
    )


def quarantine_rejects(store: Store, feeds: Feeds) -> None:
    """Quarantine the raw rows that cleaning rejects, and log their counts by feed and reason."""
    store.write(FEED_REJECTS, quality.find_feed_rejects(feeds))
    for row in sorted(
        summarise(
            store.read(FEED_REJECTS), ["table_name", "reason"], rows="count(*)"
        ).collect()
    ):
        logger.info("Rejected from %s for %s: %d rows.", *row)


def quarantine_documents(
    store: Store, parsed_feeds: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Quarantine the malformed lines of parsed JSON feeds, and return each feed's valid documents."""
    if parsed_feeds:
        store.write(
            MALFORMED_DOCUMENTS,
            union_by_name(
                broken_documents(lines, feed) for feed, lines in parsed_feeds.items()
            ),
        )
    return {feed: intact_documents(lines) for feed, lines in parsed_feeds.items()}
