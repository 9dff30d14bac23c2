"""Check that text queries expressible in plain SQL exactly match their reference SQL, run in DuckDB."""

import duckdb
import pytest

from tests.support import values
from vitals.llm import definitions, queries


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.jaccard_groups, definitions.JACCARD_GROUPS_SQL, id="jaccard"
        ),
        pytest.param(
            queries.jaccard_link_counts,
            definitions.JACCARD_LINK_COUNTS_SQL,
            id="link counts",
        ),
        pytest.param(
            queries.phrase_collocations,
            definitions.PHRASE_COLLOCATIONS_SQL,
            id="collocations",
        ),
        pytest.param(
            queries.infilling_examples,
            definitions.INFILLING_EXAMPLES_SQL,
            id="infilling",
        ),
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    connection = duckdb.connect()
    result = query(spark, data_dir)
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(sql)
    assert result.columns == expected.columns
    assert values(result) == sorted(expected.fetchall())
