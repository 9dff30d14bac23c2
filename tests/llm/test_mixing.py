import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    random_text,
    read_sample_rows,
    split_words,
)
from tests.support import create_df, values
from vitals.llm import queries
from vitals.llm.frames import word_count
from vitals.llm.mixing import (
    assign_copies,
    cycling_weights,
    mix_sources,
    named_weights,
    plan_mix,
)


def reference_capped_targets(sizes, weights, budget=1.0):
    """Allocate the budget by weight, repeatedly capping sources at 3x their size and redistributing the excess."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / (sum(uncapped_weights.values()) or 1)
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped_weights
                if targets[source] > 3 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped


def in_turn(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    return {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}


def assert_near_targets(rows, size_fn, weight_fn):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(map(size_fn, group)) for source, group in rows_by_source.items()
    }
    targets = reference_capped_targets(sizes, weight_fn(sizes))
    for source, group in rows_by_source.items():
        assert {row.source_size for row in group} == {sizes[source]}
        assert [row.target for row in group] == pytest.approx(
            [targets[source]] * len(group)
        )
        assert (
            abs(sum(size_fn(row) * row.copies for row in group) - targets[source])
            <= max(map(size_fn, group)) / 2 + 1e-6
        )
        assert max(row.copies for row in group) <= min(
            3, min(row.copies for row in group) + 1
        )


def assert_sampled_in_order(sorted_rows):
    """Assert that a source's sorted rows are sampled cyclically while the next row moves the total closer to the target."""
    remaining = sorted_rows[0].target
    expected_copies = Counter()
    for row in sorted_rows * 3:
        if 2 * remaining <= row.size:
            break
        remaining, expected_copies[row.doc_id] = (
            remaining - row.size,
            expected_copies[row.doc_id] + 1,
        )
    assert Counter({row.doc_id: row.copies for row in sorted_rows}) == expected_copies


def test_corpus_mix_approximates_targets_and_samples_in_hash_order(spark, data_dir):
    result = by_id(queries.source_mix(spark, data_dir))
    assert {doc_id: row.size for doc_id, row in result.items()} == {
        doc["doc_id"]: len(split_words(doc["text"]))
        for doc in read_sample_rows(data_dir, "documents")
    }
    assert all(row.taken == row.size * row.copies for row in result.values())
    assert_near_targets(result.values(), lambda row: row.size, in_turn)

    hashes = values(
        queries.read_table(spark, data_dir, "documents").selectExpr(
            "doc_id", "xxhash64(0, doc_id)"
        )
    )
    sorted_by_hash = [
        result[doc_id] for doc_id, _ in sorted(hashes, key=lambda pair: pair[1] % 2**64)
    ]
    for source in {row.source for row in sorted_by_hash}:
        assert_sampled_in_order([row for row in sorted_by_hash if row.source == source])


def test_samples_are_nested_across_budgets_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 6_000
        + ["b"] * 900
        + ["c"] * 300
        + ["tiny"] * 5
        + [None] * 200
        + ["unwanted"] * 100
    )
    rows = [
        (doc_id, source, rng.randint(0, 50)) for doc_id, source in enumerate(sources)
    ]
    docs_df = create_df(spark, "doc_id long, source string, tokens long", rows)
    weights = {"hot": 1, "b": 1, "c": 1, "tiny": 2, None: 0.1, "unwanted": 0}
    budgets = (0.05, 0.1, 1.0, 5.0)
    plan = plan_mix(docs_df, col("tokens"), named_weights(weights), budgets)
    assert values(plan) == values(
        plan_mix(docs_df.repartition(5), col("tokens"), named_weights(weights), budgets)
    )
    sizes = {
        source: sum(row[2] for row in rows if row[1] == source) for source in weights
    }
    previous_sample = Counter()
    for budget in budgets:
        mixed_rows = mix_sources(docs_df, plan, budget).collect()
        for source, target in reference_capped_targets(sizes, weights, budget).items():
            assert (
                abs(
                    sum(row.tokens for row in mixed_rows if row.source == source)
                    - target
                )
                <= 25
            )
        assert previous_sample <= Counter(mixed_rows)
        previous_sample = Counter(mixed_rows)


def test_handles_edge_case_rows(spark):
    rows = [
        (doc_id, text, "é" if doc_id % 2 else None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (20, random_text(1, 100_000), "Z"),
        (21, None, "empty"),
        (22, "a b", ""),
        (22, "a b", ""),
        (None, "c", "z"),
    ]
    docs_df = corpus.create_edge_case_df(
        spark, rows, "doc_id long, text string, source string"
    )
    plan = plan_mix(docs_df, word_count("text"), cycling_weights((1, 2, 3)))
    result = assign_copies(docs_df.withColumn("target", lit("old")), plan).collect()
    assert len(result) == len(rows)
    assert_near_targets(result, lambda row: len(split_words(row.text)), in_turn)
    mixed_df = mix_sources(docs_df, plan)
    assert (mixed_df.columns, mixed_df.count()) == (
        docs_df.columns,
        sum(row.copies for row in result),
    )
    corpus.assert_conflicting_columns_preserved(result)


def test_handles_empty_input(spark):
    docs_df = create_df(spark, "doc_id long, text string, source string", [])
    assert (
        mix_sources(
            docs_df, plan_mix(docs_df, word_count("text"), cycling_weights((1,)))
        ).collect()
        == []
    )
