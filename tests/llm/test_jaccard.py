import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    reference_connected_components,
)
from tests.support import create_df, values
from vitals.llm import link_counts, queries
from vitals.llm.arrays import Ragged
from vitals.llm.jaccard import cluster_similar_documents
from vitals.llm.set_join import jaccard_components
from vitals.llm.skip_index import SkipIndex
from vitals.session import Scratch, setting

THRESHOLD = Fraction(85, 100)


def shingles(text, size=4):
    words = tuple((text or "").encode().lower().split())
    return {words[i : i + size] for i in range(max(len(words) - size + 1, bool(words)))}


def meets_jaccard_threshold(a, b, threshold=THRESHOLD):
    numerator, denominator = threshold.as_integer_ratio()
    passes_size_filter = a and denominator * min(len(a), len(b)) >= numerator * max(
        len(a), len(b)
    )
    return bool(passes_size_filter) and denominator * (
        overlap := len(a & b)
    ) >= numerator * (len(a) + len(b) - overlap)


def brute_force_groups(sets, threshold=THRESHOLD):
    component_ids = reference_connected_components(
        sets,
        (
            (a, b)
            for a, b in combinations(sets, 2)
            if meets_jaccard_threshold(sets[a], sets[b], threshold)
        ),
    )
    component_sizes = Counter(component_ids.values())
    return [
        (
            doc_id,
            len(sets[doc_id]),
            component_ids[doc_id],
            component_sizes[component_ids[doc_id]],
        )
        for doc_id in sorted(sets)
    ]


def brute_force_link_counts(sets, copies, threshold=THRESHOLD):
    counts = Counter()
    for a, b in combinations(sets, 2):
        if meets_jaccard_threshold(sets[a], sets[b], threshold):
            counts.update({a: copies[b], b: copies[a]})
    return counts


def compute_link_counts(spark, sets, copies, threshold, shard_tokens):
    rows = [(node, list(tokens), copies[node]) for node, tokens in sets.items()]
    sets_df = create_df(spark, "node long, tokens array<long>, copies long", rows)
    component_rows = [
        (node, root)
        for node, _, root, _ in brute_force_groups(sets, threshold)
        if node != root
    ]
    components_df = create_df(spark, "node long, component long", component_rows)
    with Scratch(spark, "test") as scratch, setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "20"
    ):
        return dict(
            values(
                link_counts.link_counts(
                    sets_df, components_df, threshold, scratch, shard_tokens
                )
            )
        )


def mutate_set(rng, base, max_changes, universe_size):
    return frozenset(
        rng.sample(sorted(base), len(base) - rng.randint(0, max_changes))
    ).union(rng.sample(range(universe_size), rng.randint(0, max_changes)))


def build_skip_index(sets, threshold=THRESHOLD):
    return SkipIndex(
        Ragged.from_lists(pa.array(map(sorted, sets))),
        np.array([len(tokens) for tokens in sets]),
        threshold,
    )


def test_corpus_groups_match_brute_force(spark, data_dir):
    expected = brute_force_groups(
        {
            doc["doc_id"]: shingles(doc["text"])
            for doc in read_sample_rows(data_dir, "documents")
        }
    )
    result = queries.jaccard_groups(spark, data_dir)
    assert result.columns == ["doc_id", "n_shingles", "component_id", "component_size"]
    assert values(result) == expected


@pytest.mark.parametrize(
    ("threshold", "shard_tokens"), [(THRESHOLD, 200), (Fraction(7, 10), 1)]
)
def test_components_match_brute_force_across_shards(spark, threshold, shard_tokens):
    rng = random.Random(shard_tokens)
    bases = [frozenset(rng.sample(range(90), size)) for size in (14, 25, 40, 60)]
    sets = [
        mutate_set(rng, base, int(len(base) * (1 - threshold) * 1.4), 90)
        for base in bases
        for _ in range(70)
    ]
    for _ in range(40):
        sets.append(mutate_set(rng, sets[-1], 4, 300))
    sets = dict(
        enumerate(
            [
                *sets,
                *(
                    frozenset(rng.sample(range(9), rng.randint(1, 8)))
                    for _ in range(60)
                ),
            ]
        )
    )
    sets_df = create_df(
        spark,
        "node long, tokens array<long>",
        [(node, list(tokens)) for node, tokens in sets.items()],
    )
    with Scratch(spark, "test") as scratch, setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"
    ):
        actual = values(jaccard_components(sets_df, threshold, scratch, shard_tokens))
    expected = [
        (node, root)
        for node, _, root, _ in brute_force_groups(sets, threshold)
        if node != root
    ]
    assert 100 < len(expected) < len(sets) - 50
    assert actual == expected


@pytest.mark.parametrize(
    ("threshold", "shard_tokens"), [(THRESHOLD, 150), (Fraction(7, 10), 5)]
)
def test_links_in_dense_clusters_and_chains_are_counted_once_per_endpoint(
    spark, threshold, shard_tokens
):
    rng = random.Random(shard_tokens)
    bases = [frozenset(rng.sample(range(200), size)) for size in (20, 40, 100)]
    sets = [
        mutate_set(rng, base, len(base) // 6, universe_size)
        for base in bases
        for universe_size in (200, 9_000) * 50
    ]
    for _ in range(60):
        sets.append(mutate_set(rng, sets[-1], 5, 400))
    sets = dict(enumerate(sets))
    copies = {node: rng.choice([1, 1, 2, 1_000]) for node in sets}
    expected = brute_force_link_counts(sets, copies, threshold)
    assert len(set(expected.values())) > 100
    assert compute_link_counts(spark, sets, copies, threshold, shard_tokens) == expected


def test_dense_cluster_links_are_counted_without_shard_comparisons(spark, monkeypatch):
    sets = {
        node: frozenset(range(100)) - {node % 100} | {1_000 + node}
        for node in range(300)
    }
    monkeypatch.setattr(link_counts, "_count_in_shard", lambda *_: ())
    assert compute_link_counts(
        spark, sets, dict.fromkeys(sets, 2), THRESHOLD, 500
    ) == dict.fromkeys(sets, 598)


def test_link_counts_handle_edge_case_rows(spark):
    words = random_text(1, 23).split()
    rows = [(1, None), (2, ""), (2, ""), (3, "x"), (3, "x"), (None, "X"), (4, "alone")]
    rows += [(length, " ".join(words[:length])) for length in (19, 20, 23)]
    docs_df = corpus.create_edge_case_df(spark, rows).selectExpr("*", "1 AS n_links")
    counts = values(
        cluster_similar_documents(docs_df, 4, THRESHOLD, count_links=True),
        "doc_id",
        "n_links",
    )
    assert counts == [
        (None, 2),
        (1, 0),
        (2, 0),
        (2, 0),
        (3, 2),
        (3, 2),
        (4, 0),
        (19, 1),
        (20, 2),
        (23, 1),
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), THRESHOLD, Fraction(1)])
def test_skip_index_returns_exactly_the_similar_sets(threshold):
    rng = random.Random(3)
    sets = [
        mutate_set(rng, range(size), size // 6, 80)
        for size in (1, 7, 20, 24, 50)
        for _ in range(40)
    ]
    indexed_sets = sets[:-40:2]
    index = build_skip_index(indexed_sets, threshold)
    eligible_mask = np.ones(len(indexed_sets), bool)
    for probe in sets:
        assert index.overlaps(np.array(sorted(probe))).tolist() == [
            len(probe & other) for other in indexed_sets
        ]
        matches = index.similar(np.array(sorted(probe)), len(probe), eligible_mask)
        assert matches.tolist() == [
            i
            for i, other in enumerate(indexed_sets)
            if meets_jaccard_threshold(probe, other, threshold)
        ]


def test_skip_index_prunes_blocks_by_size_and_position():
    probe = range(100, 200)
    indexed_sets = [
        range(100, 200),
        range(92, 192),
        range(91, 191),
        range(100, 184),
        range(100, 218),
    ]
    assert build_skip_index(indexed_sets).candidates(np.array(probe), 100).tolist() == [
        0,
        1,
    ]


def test_near_duplicate_probe_reads_only_differing_posting_lists(monkeypatch):
    index = build_skip_index([range(start, start + 100) for start in range(5)])
    read_counts = []
    monkeypatch.setattr(
        index,
        "_holding",
        lambda lists: read_counts.append(len(lists))
        or SkipIndex._holding(index, lists),
    )
    assert index.overlaps(np.arange(100)).tolist() == [100, 99, 98, 97, 96]
    assert index.overlaps(np.arange(2, 102)).tolist() == [98, 99, 100, 99, 98]
    assert read_counts == [100, 2, 2]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = random_text(1, 23).split()
    other_words = random_text(2, 22).split()
    long_text = random_text(3, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "X"),
        (11, "a b c"),
        (12, "A\tb\nc "),
        (13, "c b a"),
        (14, ""),
    ]
    rows += [
        (20, " ".join(words)),
        (21, " ".join(words[:20])),
        (22, " ".join(other_words)),
        (23, " ".join(other_words[:19])),
    ]
    rows += [(31, long_text), (30, f"{long_text} more")]
    expected = [
        row[:3]
        for row in brute_force_groups({doc_id: shingles(text) for doc_id, text in rows})
    ]
    assert {(21, 17, 20), (23, 16, 23), (14, 0, 14), (10, 1, 3)} < set(expected)
    rows += [
        (31, long_text),
        (11, "another text"),
        (None, "a b c"),
        (None, "alone"),
        (None, None),
    ]
    expected += [
        expected[-1],
        (11, 1, 11),
        (None, 1, 11),
        (None, 1, None),
        (None, 0, None),
    ]
    result = cluster_similar_documents(
        corpus.create_edge_case_df(spark, rows).selectExpr("*", "1 AS member"),
        4,
        THRESHOLD,
    )
    assert Counter(tuple(row)[:3] for row in result.collect()) == Counter(expected)


@pytest.mark.parametrize("count_links", [False, True])
def test_handles_empty_input(spark, count_links):
    assert (
        cluster_similar_documents(
            documents(spark, []), count_links=count_links
        ).collect()
        == []
    )
