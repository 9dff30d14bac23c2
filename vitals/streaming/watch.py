"""Maintain daily watch statistics from a stream of watch payloads."""

from pyspark.sql.streaming import StreamingQuery

from vitals.period import Period
from vitals.plans.wellness import extract_wellness
from vitals.sources.feeds import Feeds
from vitals.sources.keyed import KeyedTable, upsert
from vitals.sources.schemas import WATCH_STATS
from vitals.sources.store import Store
from vitals.sources.tables import DAY_COLUMNS
from vitals.streaming.sink import start

LIVE_WATCH_DAYS = KeyedTable(
    "live_watch_days", {**DAY_COLUMNS, "seq": "BIGINT", **WATCH_STATS}, newest="seq"
)


def keep_watch_days(
    feeds: Feeds, store: Store, period: Period, every: str | None = None
) -> StreamingQuery:
    """Upsert daily stats for any date into `LIVE_WATCH_DAYS`, keeping the highest `seq` regardless of arrival order."""
    daily_stats = extract_wellness(feeds("watch_days")).select(*LIVE_WATCH_DAYS.columns)
    return start(
        daily_stats,
        store,
        LIVE_WATCH_DAYS.name,
        lambda batch_df, _: upsert(store, LIVE_WATCH_DAYS, batch_df),
        every,
    )
