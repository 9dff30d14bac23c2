"""Tests for invariants that must hold for any input feed data."""

import random

from tests.odd_people import write_feeds
from vitals.queries import refreshes
from vitals.sources.schemas import FEED_COLUMNS


def test_empty_feeds_produce_empty_tables(spark, tmp_path):
    assert (
        refreshes.full_refresh(
            spark, write_feeds(tmp_path, {feed: [] for feed in FEED_COLUMNS})
        ).count()
        == 0
    )
