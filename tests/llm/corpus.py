"""Small test corpora and helpers for the text operators. All texts defined here are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "two  spaces,\ttab.\r\nWindows line \n\n\nend ",
    "naïve Ärger ÉTÉ ß 東京タワー 🙂🙂 \0 e\u0301",
    "no\u00a0break\u00a0 wide\u3000 \u2003thin\u0085 next\u2028 line\x1c sep",
    "it's  they'll 3.14, 1,000... a<|endoftext|>b <s> <unk> <0x41>",
    " " * 37 + "indented" + "=" * 70 + "a" * 300,
]
# Input column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "unit",
    "place",
    "digest",
    "node",
    "component",
    "key",
    "size",
    "draw",
    "budget",
    "counts",
    "id",
    "rank",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int) -> str:
    """Generate a single line of random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential `doc_id` values starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'own' AS {name}" for name in CONFLICTING_COLUMNS))


def create_edge_case_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return with_conflicting_columns(create_df(spark, schema, rows))


def count_id_text_pairs(rows: list) -> Counter:
    return Counter((row.doc_id, row.text) for row in rows)


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"own"}


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using plain Python sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def remove_spans(text: str, spans: Iterable) -> str:
    for start, end in reversed(list(spans)):
        text = text[:start] + text[end:]
    return text
