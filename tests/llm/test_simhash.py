import random
import string
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    random_text,
    read_sample_rows,
    reference_connected_components,
    split_words,
)
from tests.support import create_df, values
from vitals.llm import queries
from vitals.llm.components import connected_components
from vitals.llm.pigeonhole import allocate_parts, group_correlated_bits
from vitals.llm.simhash import (
    drop_near_duplicates,
    hamming_components,
    near_duplicate_groups,
)
from vitals.session import Scratch


def fingerprint(text):
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints, max_distance=4):
    ids = list(fingerprints)
    bits = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    similar_pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return reference_connected_components(
        ids, ((ids[a], ids[b]) for a, b in similar_pairs)
    )


def test_corpus_groups_match_brute_force(spark, data_dir):
    expected = {
        doc["doc_id"]: fingerprint(doc["text"])
        for doc in read_sample_rows(data_dir, "documents")
    }
    component_ids = brute_force_components(expected)
    assert values(queries.simhash_groups(spark, data_dir)) == [
        (doc_id, f"{expected[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(expected)
    ]


@pytest.mark.parametrize(("max_parts", "block"), [(4, 1_024), (3, 8)])
def test_components_match_brute_force_for_skewed_buckets_and_chains(
    spark, max_parts, block
):
    rng = random.Random(7)

    def flip_random_bits(value, count):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), count))

    unsigned = [flip_random_bits(0, rng.randint(0, 7)) for _ in range(300)] + [
        rng.getrandbits(64) for _ in range(200)
    ]
    for _ in range(60):
        unsigned.append(flip_random_bits(unsigned[-1], rng.choice((4, 4, 4, 5))))
    signed = {value - (value >> 63 << 64) for value in unsigned}
    with Scratch(spark, "test") as scratch:
        fingerprints_df = create_df(
            spark, "fingerprint long", [(value,) for value in signed]
        )
        actual = dict(
            values(hamming_components(fingerprints_df, 4, scratch, max_parts, block))
        )
    expected = brute_force_components({value: value for value in signed})
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_connected_components_match_reference_across_shards(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(-5_000, 5_000), 600)
    edges = [
        *zip(nodes[:150], nodes[1:151], strict=True),
        *((6_000, node) for node in nodes[200:400]),
    ]
    edges += [tuple(rng.choices(nodes[400:], k=2)) for _ in range(120)]
    with Scratch(spark, "test") as scratch:
        actual = values(
            connected_components(
                create_df(spark, "a long, b long", edges).repartition(4), scratch, 100
            )
        )
    expected = reference_connected_components([*nodes, 6_000], edges)
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_correlated_bits_share_a_group():
    bits = np.random.default_rng(0).integers(0, 2, (2_000, 64))
    bits[:, [17, 40, 63]] = bits[:, [3]]
    groups = group_correlated_bits(bits.T @ bits, len(bits))
    assert {3, 17, 40, 63} <= set(groups[0])
    assert sorted(groups.ravel()) == list(range(64))


def test_allocates_radii_by_estimated_candidate_count():
    groups = np.arange(64).reshape(8, 8)
    small_input_plan, large_input_plan = (
        allocate_parts(groups, np.full((8, 256), count // 256), 4, 4)
        for count in (10**4, 10**11)
    )
    assert [
        sum(part.radius + 1 for part in plan)
        for plan in (small_input_plan, large_input_plan)
    ] == [5, 5]
    assert sorted(part.radius for part in small_input_plan) == [0, 0, 0, 1]
    assert sorted((part.radius, len(part.bits)) for part in large_input_plan) == [
        (1, 32),
        (2, 32),
    ]

    skewed_histograms = np.full((8, 256), 4_000)
    skewed_histograms[:2] = [256 * 4_000] + [0] * 255
    assert all(
        max(part.bits) >= 16 for part in allocate_parts(groups, skewed_histograms, 4, 4)
    )


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 100_000), "One TWO", "one  two", "É", "é"]
    expected = dict(enumerate(map(fingerprint, texts)))
    result = by_id(
        near_duplicate_groups(corpus.with_conflicting_columns(documents(spark, texts)))
    )
    assert {
        doc_id: int(row.fingerprint, 16) for doc_id, row in result.items()
    } == expected
    assert {
        doc_id: row.component_id for doc_id, row in result.items()
    } == brute_force_components(expected)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c = (random_text(seed, 50) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (7, a.replace(" ", "\n")),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
        (9, None),
        (8, ""),
    ]
    result = drop_near_duplicates(corpus.create_edge_case_df(spark, rows)).collect()
    assert corpus.count_id_text_pairs(result) == Counter(
        [(5, a), (5, b), (None, c), (8, "")]
    )
    corpus.assert_conflicting_columns_preserved(result)


def test_handles_empty_input(spark):
    result = near_duplicate_groups(documents(spark, []))
    assert (result.columns, result.collect()) == (
        ["doc_id", "fingerprint", "component_id"],
        [],
    )
