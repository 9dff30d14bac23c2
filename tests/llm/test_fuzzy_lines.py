import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    random_text,
    reference_connected_components,
    remove_spans,
)
from tests.support import create_df
from vitals.llm import minhash, queries
from vitals.llm.buckets import bucket_components
from vitals.llm.fuzzy_lines import remove_similar_lines
from vitals.llm.minhash import Banding, rarest_shingles, shingle_sets, similar_lines
from vitals.session import Scratch


def shingles(line):
    return {line[start : start + 5] for start in range(max(len(line) - 4, 1))}


def jaccard(a, b):
    return len(a & b) / len(a | b)


def mutate_line(line, rng, num_edits):
    characters = list(line)
    for position in rng.sample(range(1, len(line) - 1), num_edits):
        characters[position] = rng.choice("0123456789")
    return "".join(characters)


def brute_force_dedup_lines(texts):
    """Link all line pairs that share an LSH band and meet the Jaccard threshold; keep each component's first line."""
    lines = {
        (doc_id, position): (
            shingles(line.strip()),
            set(Banding().keys(pa.array([line.strip()]))[0]),
        )
        for doc_id, text in enumerate(texts)
        for position, line in enumerate(text.split("\n"))
        if line.strip()
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(lines, 2)
        if jaccard(lines[a][0], lines[b][0]) >= 0.8
    ]
    edges = [(a, b) for a, b in similar_pairs if lines[a][1] & lines[b][1]]
    assert len(edges) > 0.99 * len(similar_pairs)
    roots = reference_connected_components(lines, edges)
    return [
        "\n".join(
            line
            for i, line in enumerate(text.split("\n"))
            if roots.get((doc_id, i), (doc_id, i)) == (doc_id, i)
        )
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("block_chars", ["of the query", 6_000])
def test_matches_brute_force_dedup(spark, tmp_path, block_chars):
    rng = random.Random(1)
    lines = (
        [random_text(seed, rng.randint(1, 40)) for seed in range(150)]
        + [random_text(500, 9)] * 60
        + ["", "  "] * 5
    )
    lines += [
        mutate_line(random_text(1_000, 25), rng, rng.randint(0, 5)) for _ in range(120)
    ]
    lines += [
        mutate_line(random_text(seed, 20), rng, num_edits)
        for seed in range(2_000, 2_020)
        for num_edits in (0, 2, 4)
    ]
    lines += [
        f"{random_text(3_000, 20)} {random_text(seed % 90, 3)}{seed // 90}"
        for seed in range(120)
    ]
    for _ in range(25):
        lines.append(mutate_line(lines[-1], rng, 2))
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    docs = documents(spark, texts).repartition(3)
    if block_chars == "of the query":
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        result = by_id(queries.fuzzy_line_dedup(spark, str(tmp_path)))
    else:
        result = by_id(remove_similar_lines(docs, block_chars=block_chars))
    assert [
        result[doc_id].text for doc_id in range(len(texts))
    ] == brute_force_dedup_lines(texts)
    assert all(
        row.text == remove_spans(texts[doc_id], row.removed)
        for doc_id, row in result.items()
    )


@pytest.mark.parametrize("words", [8, 30, 200])
def test_lsh_bands_find_pairs_just_above_threshold(words):
    rng, banding = random.Random(words), Banding()
    originals = [random_text(seed, words) for seed in range(1_500)]
    pairs = [
        (line, mutate_line(line, rng, max(len(line) // 48, 1))) for line in originals
    ]
    borderline_pairs = [
        pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) < 0.85
    ]
    left_keys, right_keys = (
        banding.keys(pa.array(side)) for side in zip(*borderline_pairs, strict=True)
    )
    assert len(borderline_pairs) > 300
    assert banding.recall(0.8) > 0.995
    assert (left_keys == right_keys).any(axis=1).mean() > 0.99
    assert not (left_keys[1:] == left_keys[:-1]).any()


@pytest.mark.parametrize("others", [0, 20])
def test_edge_requires_exact_threshold_and_shared_band_at_any_tile_size(others):
    lines = [
        "abcdefghijklmn",
        "abcdefghijkl",
        "ABCDEFGHIJKLMN",
        "ABCDEFGHIJK",
        "0123456789abcd",
        "0123456789abc",
    ]
    lines += [random_text(seed, 5) for seed in range(others)]
    bands = np.zeros((len(lines), 2), np.uint64)
    singleton_components = np.arange(len(lines))
    bands[1, 0] = bands[5] = 1
    left, right = similar_lines(
        pa.array(lines),
        bands,
        singleton_components,
        np.array([0, len(lines)]),
        shingle=5,
        threshold=0.8,
    )
    assert (left.tolist(), right.tolist()) == ([0], [1])


def test_small_buckets_sharing_a_leader_are_merged_within_capacity(spark):
    def link_all(members, tile_offsets):
        if np.diff(tile_offsets).max() > 40:
            raise ValueError("a tile exceeds the capacity")
        return np.repeat(tile_offsets[:-1], np.diff(tile_offsets)), np.arange(
            len(members)
        )

    rows = [
        (bucket, bucket * 100 + member)
        for bucket in range(1, 40)
        for member in range(bucket)
    ]
    members_df = create_df(
        spark, "bucket long, node long", rows + [(bucket, 0) for bucket in range(1, 40)]
    )
    with Scratch(spark, "test") as scratch:
        weighted_df = members_df.selectExpr("*", "1 AS weight", "true AS resident")
        nodes_df = members_df.select("node").distinct()
        components_df = bucket_components(
            weighted_df, link_all, scratch, 40, 1_000, nodes_df
        )
        assert sorted(components_df.collect()) == [(node, 0) for _, node in rows]


def test_similar_lines_share_a_rare_shingle_under_arbitrary_ranking():
    rng = random.Random(2)
    lines = [
        mutate_line(random_text(1, 12), rng, rng.randint(0, 2))[rng.randint(0, 12) :]
        for _ in range(150)
    ] + ["ab", "ab"]
    sets = shingle_sets(pa.array(lines), 5)
    assert sets.lengths.tolist() == [len(shingles(line)) for line in lines]
    rows, hashes, in_index_prefix = rarest_shingles(sets, sets.values % 7, 0.8)
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if jaccard(set(sets[a]), set(sets[b])) >= 0.8
    ]
    assert len(similar_pairs) > 500
    for pair in similar_pairs:
        smaller, larger = sorted(pair, key=lambda line: len(sets[line]))
        assert set(hashes[(rows == smaller) & in_index_prefix]) & set(
            hashes[rows == larger]
        )


def test_edge_case_rows(spark):
    line = random_text(1, 30)
    long_line = random_text(2, 40_000)
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, line), (20, line)]
    rows += [(21, long_line), (22, long_line + " more"), (None, line + "!")]
    result = remove_similar_lines(corpus.create_edge_case_df(spark, rows)).collect()
    expected = [*rows[:-2], (22, ""), (None, "")]
    assert corpus.count_id_text_pairs(result) == Counter(expected)
    corpus.assert_conflicting_columns_preserved(result)


def test_empty_input(spark):
    result = remove_similar_lines(documents(spark, []))
    assert (result.columns, result.collect()) == (["doc_id", "text", "removed"], [])


def test_large_cluster_spanning_many_buckets_avoids_redundant_comparisons(spark):
    num_buckets = 12
    num_nodes = 120
    rows_processed = spark.sparkContext.accumulator(0)

    def link_lower_half_and_upper_pairs(members, tile_offsets):
        rows_processed.add(len(members))
        node_ids = members.field("node").to_numpy()
        tile_ids = np.repeat(np.arange(len(tile_offsets) - 1), np.diff(tile_offsets))
        group_ids = np.where(node_ids < 60, 0, node_ids // 2)
        return np.nonzero(
            (group_ids[:, None] == group_ids) & (tile_ids[:, None] == tile_ids)
        )

    rows = [
        (bucket, node)
        for bucket in range(num_buckets)
        for node in range(num_nodes)
        if node != bucket + 1
    ]
    members_df = create_df(spark, "bucket long, node long", rows).selectExpr(
        "*", "1 AS weight", "true AS resident"
    )
    with Scratch(spark, "test") as scratch:
        nodes_df = spark.range(num_nodes).toDF("node")
        components_df = bucket_components(
            members_df, link_lower_half_and_upper_pairs, scratch, 10, 100, nodes_df
        )
        expected = [(node, 0) for node in range(1, 60)] + [
            (node + 1, node) for node in range(60, num_nodes, 2)
        ]
        assert sorted(components_df.collect()) == expected
    assert rows_processed.value < 2 * len(rows)


@pytest.mark.parametrize("joined_before", [0, 150])
def test_large_tile_finds_all_components_without_full_shingle_scan(
    monkeypatch, joined_before
):
    monkeypatch.delattr(minhash, "_connect_many")
    rng = random.Random(3)
    lines = [
        mutate_line(random_text(1, 25), rng, rng.randint(1, 4))[rng.randint(0, 3) :]
        for _ in range(400)
    ]
    sets = [shingles(line) for line in lines]
    bands = Banding().keys(pa.array(lines))
    known_edges = [(0, line) for line in range(joined_before)]
    pairs = combinations(range(400), 2)
    expected_edges = [
        (a, b)
        for a, b in pairs
        if jaccard(sets[a], sets[b]) >= 0.8 and (bands[a] == bands[b]).any()
    ]
    components = np.where(np.arange(400) < joined_before, 0, np.arange(400))
    left, right = similar_lines(
        pa.array(lines), bands, components, np.array([0, 400]), shingle=5, threshold=0.8
    )
    actual_edges = list(zip(left.tolist(), right.tolist(), strict=True))
    expected = reference_connected_components(range(400), known_edges + expected_edges)
    assert 20 < len(set(expected.values())) < 300
    assert (
        reference_connected_components(range(400), known_edges + actual_edges)
        == expected
    )
