"""Maintain the daily sleep table from sleep and recovery streams, which arrive independently and can be corrected."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vitals.operators import USER_DATE_KEYS
from vitals.operators.columns import derive_columns, project
from vitals.operators.rows import dedup_latest, union_by_name
from vitals.period import Period
from vitals.plans.sleep import (
    SLEEP_KEY,
    RECOVERY_FIELDS,
    extract_recovery_versions,
    extract_sleep_versions,
    join_latest_recovery,
)
from vitals.session import cached
from vitals.sources.feeds import Feeds
from vitals.sources.keyed import KeyedTable, lookup, upsert
from vitals.sources.store import Store
from vitals.sources.tables import SLEEP_RECOVERY
from vitals.streaming.sink import start

LIVE_SLEEP_RECOVERY = KeyedTable(
    "live_sleep_recovery", SLEEP_RECOVERY.columns, present="sleep_id IS NOT NULL"
)

# For each sleep, the latest recovery and the latest sleep version for every date it has been assigned to.
LIVE_SLEEP_VERSIONS = KeyedTable(
    "live_sleep_versions",
    {**SLEEP_RECOVERY.columns, "seq": "BIGINT", "is_sleep": "BOOLEAN"},
    key=(*SLEEP_KEY, "is_sleep", "date"),
    located_by=SLEEP_KEY,
    newest="seq",
)

# The current main sleep candidates for each user and date.
LIVE_SLEEP_CLAIMS = KeyedTable(
    "live_sleep_claims",
    {**SLEEP_RECOVERY.columns, "seq": "BIGINT"},
    key=(*USER_DATE_KEYS, "sleep_id"),
    located_by=USER_DATE_KEYS,
    present="seq IS NOT NULL",
)


def _build_date_claims(versions: DataFrame) -> DataFrame:
    """Return a row per sleep and current or former date, with null values unless its latest version has that date."""
    join_keys = list(LIVE_SLEEP_CLAIMS.key)
    latest_sleeps = dedup_latest(
        versions.filter("is_sleep").drop(*RECOVERY_FIELDS), SLEEP_KEY
    )
    current_claims = join_latest_recovery(
        latest_sleeps,
        project(versions.filter("NOT is_sleep"), *SLEEP_KEY, "seq", *RECOVERY_FIELDS),
    )
    return project(versions.filter("date IS NOT NULL"), *join_keys).join(
        current_claims, join_keys, "left"
    )


def keep_sleep_recovery(
    feeds: Feeds, store: Store, period: Period, every: str | None = None
) -> StreamingQuery:
    """Start a query that keeps `LIVE_SLEEP_RECOVERY` equal to the batch table computed over all data received so far.

    A stream-stream join cannot retract rows, and lateness is unbounded, so its state could never be evicted. Instead,
    each micro-batch looks up its sleeps in a state table, then reselects the main sleep for each affected date.
    """
    version_streams = [
        derive_columns(
            extract_sleep_versions(feeds("sleeps"), period), is_sleep="true"
        ),
        derive_columns(
            extract_recovery_versions(feeds("recoveries")), is_sleep="false"
        ),
    ]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            upsert(store, LIVE_SLEEP_VERSIONS, batch_df)
            with cached(
                _build_date_claims(lookup(store, LIVE_SLEEP_VERSIONS, batch_df))
            ) as claims:
                upsert(store, LIVE_SLEEP_CLAIMS, claims)
                affected_days = project(claims, *USER_DATE_KEYS).distinct()
                main_sleeps = dedup_latest(
                    lookup(store, LIVE_SLEEP_CLAIMS, affected_days, their_dates=True),
                    USER_DATE_KEYS,
                )
                upsert(
                    store,
                    LIVE_SLEEP_RECOVERY,
                    affected_days.join(main_sleeps, list(USER_DATE_KEYS), "left"),
                )

    combined_stream = project(
        union_by_name(version_streams), *LIVE_SLEEP_VERSIONS.columns
    )
    return start(combined_stream, store, LIVE_SLEEP_RECOVERY.name, process_batch, every)
