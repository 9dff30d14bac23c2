"""Tests that query results match their reference SQL definitions."""

import pytest

from tests.support import assert_matches_sql
from vitals.queries.definitions import DEFINITIONS, build_standalone_sql
from vitals.sources import tables


@pytest.mark.parametrize(
    "table",
    tables.CLEANED_TABLES + tables.PUBLISHED_TABLES,
    ids=lambda table: table.name,
)
def test_refreshed_table_matches_sql_definition(data_dir, refreshed_store, table):
    assert_matches_sql(
        refreshed_store.read(table),
        data_dir,
        build_standalone_sql(DEFINITIONS[table.name]),
    )
