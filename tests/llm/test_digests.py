from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from vitals.llm import digests
from vitals.llm.arrays import Ragged, mix64
from vitals.llm.digests import (
    FEATURES_PER_FILTER,
    FILTER_BYTES,
    WINDOW_SIZE,
    chain_likeness,
    entropy_classes,
)


@pytest.fixture(scope="module")
def rarity(spark):
    return digests.fit_entropy_ranks(
        documents(spark, [random_text(seed, 300) for seed in range(100)])
    )


def digest_similarity(rarity, left_text, right_text):
    return chain_likeness(
        *rarity.digests(pa.array([left_text, right_text])).to_pylist()
    )


def test_entropy_classes_and_features_match_sliding_window_reference(rarity):
    data = (random_text(1, 150) + "=" * 60 + random_text(2, 30)).encode()
    text = Ragged.from_binary(pa.array([data]))
    windows = [
        data[start : start + WINDOW_SIZE]
        for start in range(len(data) - WINDOW_SIZE + 1)
    ]
    byte_distributions = [
        np.array(list(Counter(window).values())) / WINDOW_SIZE for window in windows
    ]
    classes = entropy_classes(text)[: len(windows)]
    entropies = np.array(
        [-(probs * np.log2(probs)).sum() for probs in byte_distributions]
    )
    assert classes == pytest.approx(1_000 * entropies / np.log2(WINDOW_SIZE), abs=1)

    neighbourhoods = (
        range(max(end - WINDOW_SIZE, 0), min(end, len(windows)))
        for end in range(1, len(windows) + WINDOW_SIZE)
    )
    popularity = Counter(
        min(starts, key=lambda start: rarity.ranks[classes[start]])
        for starts in neighbourhoods
    )
    assert rarity.features(text).tolist() == sorted(
        start for start, count in popularity.items() if count >= WINDOW_SIZE // 4
    )


def reference_filter_chain(rarity, text):
    """Build a text's Bloom filters as sets of bit positions, inserting one feature at a time."""
    data = text.encode().ljust(WINDOW_SIZE, b"\0")
    starts = rarity.features(Ragged.from_binary(pa.array([data])))
    filters = []
    for i, window in enumerate(
        dict.fromkeys(data[start : start + WINDOW_SIZE] for start in starts)
    ):
        feature_hash = np.zeros(1, np.uint64)
        for word in np.frombuffer(window, "<u8"):
            feature_hash = mix64(feature_hash + word + 1)
        if i % FEATURES_PER_FILTER == 0:
            filters.append(set())
        filters[-1] |= {
            int(feature_hash[0]) // 2048**probe % 2048 for probe in range(5)
        }
    return filters


def reference_similarity(*chains):
    def chance_adjusted_overlap(bits, other_bits):
        density = len(other_bits) / 2048
        chance_cutoff = (
            len(bits) * density + 4 * (len(bits) * density * (1 - density)) ** 0.5
        )
        return max(
            (len(bits & other_bits) - chance_cutoff)
            / max(min(len(bits), len(other_bits)) - chance_cutoff, 1e-9),
            0,
        )

    smaller, larger = sorted(chains, key=lambda chain: sum(map(len, chain)))
    return sum(
        len(bits)
        * max(chance_adjusted_overlap(bits, other_bits) for other_bits in larger)
        for bits in smaller
    ) / sum(map(len, smaller))


def test_filter_chains_and_similarity_match_set_based_reference(rarity):
    text = random_text(1, 2_500)
    texts = [
        text,
        text[:9_000] + random_text(2, 900),
        text[4_000:5_000] * 2,
        random_text(3, 700),
        "short",
        "",
    ]
    packed_digests = rarity.digests(pa.array(texts)).to_pylist()
    chains = [reference_filter_chain(rarity, sample) for sample in texts]
    for digest, chain in zip(packed_digests, chains, strict=True):
        filters = np.unpackbits(np.frombuffer(digest, np.uint8)).reshape(
            -1, 8 * FILTER_BYTES
        )
        assert [set(np.flatnonzero(bits)) for bits in filters] == chain
        assert chain_likeness(packed_digests[0], digest) == pytest.approx(
            reference_similarity(chains[0], chain)
        )


def test_rare_classes_rank_before_common_classes_and_padding_ranks_last(rarity):
    counts = np.bincount(
        entropy_classes(Ragged.from_binary(pa.array([random_text(7, 5_000)])))[
            :-WINDOW_SIZE
        ]
    )
    rare_class = np.flatnonzero(counts)[0]
    common_class = counts.argmax()
    assert rarity.ranks[rare_class] < rarity.ranks[common_class] < rarity.ranks[0]


def test_similarity_tracks_overlap_regardless_of_position(rarity):
    text = random_text(1, 3_000)
    other_text = random_text(2, 3_000)
    split_points = [int(len(text) * fraction) for fraction in (0, 0.25, 0.5, 0.75, 1)]
    scores = [
        digest_similarity(rarity, text, text[:split] + other_text[split : len(text)])
        for split in split_points
    ]
    assert scores == pytest.approx([0, 0.25, 0.5, 0.75, 1], abs=0.1)
    assert digest_similarity(rarity, text, other_text[:500] + text) > 0.7
    assert (
        digest_similarity(rarity, text[1_000:2_000], text)
        == digest_similarity(rarity, text, text[1_000:2_000])
        > 0.8
    )
    assert (
        max(
            digest_similarity(rarity, random_text(seed, 12), text)
            for seed in range(10, 60)
        )
        < 0.2
    )


def test_filters_are_chained_and_repeated_features_are_deduplicated(rarity):
    text = random_text(1, 5_000)
    digest, repeated_digest = rarity.digests(pa.array([text, text + text])).to_pylist()
    num_features = len(rarity.features(Ragged.from_binary(pa.array([text]))))
    assert (
        len(digest)
        == -(-num_features // FEATURES_PER_FILTER) * FILTER_BYTES
        > FILTER_BYTES
    )
    assert len(repeated_digest) <= len(digest) + FILTER_BYTES


def test_edge_case_digests_are_independent_of_batching(spark, rarity):
    texts = [
        *EDGE_CASE_TEXTS,
        "y" * WINDOW_SIZE,
        "y" * (WINDOW_SIZE + 1),
        random_text(1, 200_000),
        random_text(2, 40),
        random_text(2, 40),
    ]
    docs = corpus.with_conflicting_columns(documents(spark, texts)).withColumn(
        "other", lit("x")
    )
    digests_df = docs.withColumn("own", digests.similarity_digest("text", rarity))
    comparison_cols = {
        "itself": digests.likeness("own", "own"),
        "nothing": digests.likeness("own", lit(None).cast("binary")),
        "both": digests.compare_texts("text", ["other"], rarity),
    }
    result = digests_df.withColumns(comparison_cols).collect()
    unbatched_digests = [
        rarity.digests(pa.array([text or ""]))[0].as_py() for text in texts
    ]
    assert (
        [row.own for row in result]
        == [row.both.text.digest for row in result]
        == unbatched_digests
    )
    assert {(row.itself, row.nothing) for row in result} == {(1.0, None)}
    assert [row.text for row in result if row.both.other.likeness > 0.5] == ["x"]
    corpus.assert_conflicting_columns_preserved(result)


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        docs.select(
            digests.similarity_digest("text", digests.fit_entropy_ranks(docs))
        ).collect()
        == []
    )
