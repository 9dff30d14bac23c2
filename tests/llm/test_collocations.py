import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows
from tests.support import create_df, values
from vitals.llm import queries
from vitals.llm.collocations import mine_collocations, score_phrases
from vitals.llm.phrase_counts import SortSizes
from vitals.session import setting

TEXTS_SCHEMA = "lang string, text string"


def iter_ngrams(words, max_words):
    return (
        words[start : start + size]
        for size in range(1, max_words + 1)
        for start in range(len(words) - size + 1)
    )


def reference_collocations(docs, min_count=30, top_k=2_000, max_words=4):
    """Mine collocations by brute force: count all n-grams, then check every split point and longer candidate."""
    counts_by_lang, result = defaultdict(Counter), []
    for lang, text in docs:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            counts_by_lang["und" if lang is None else lang].update(
                iter_ngrams(tuple(re.findall(rb"[^ \t]+", segment)), max_words)
            )
    for lang, freq in sorted(counts_by_lang.items()):
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= min_count
        }
        subsumed = {
            part
            for phrase in candidates
            for part in iter_ngrams(phrase, len(phrase) - 1)
            if 100 * freq[phrase] >= 80 * freq[part]
        }
        scored = []
        for phrase in candidates - subsumed:
            splits = [
                (k, freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            ]
            score, k, left_count, right_count = min(
                (2_000_000 * freq[phrase] // sum(split[1:]), *split) for split in splits
            )
            scored.append(
                (
                    b" ".join(phrase).decode(),
                    freq[phrase],
                    left_count,
                    right_count,
                    total_words,
                    score,
                    k,
                )
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return result


def test_matches_reference_on_sample_corpus(spark, data_dir):
    result = queries.phrase_collocations(spark, data_dir)
    expected = reference_collocations(
        (doc["lang"], doc["text"]) for doc in read_sample_rows(data_dir, "documents")
    )
    assert result.columns[:8] == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert len(expected) > 100
    assert values(result) == expected


@pytest.mark.parametrize(("min_count", "max_words"), [(1, 4), (4, 5)])
def test_counts_are_exact_across_run_range_and_batch_boundaries(
    spark, min_count, max_words
):
    rng = random.Random(min_count)
    words = ["the"] * 6 + [
        "The",
        "a",
        "a\x01",
        "a\x00",
        "ab",
        "É",
        "é",
        "🙂",
        "～",
        "new york city",
        "of the",
    ]
    separators = [" "] * 12 + ["\t", "  ", ", ", ".\n", "\x0b"]
    texts = (
        "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randint(0, 40))
        )
        for _ in range(300)
    )
    docs = [(rng.choice(["en", "en", "en x", "", None]), text) for text in texts]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        df = create_df(spark, TEXTS_SCHEMA, docs).repartition(3)
        result = mine_collocations(
            df,
            max_words,
            min_count,
            top=100_000,
            sizes=SortSizes(run=4_000, range=9_000),
        )
    assert values(result) == reference_collocations(docs, min_count, 100_000, max_words)


def test_thresholds_are_inclusive_and_ties_break_by_count_then_bytes(spark):
    texts = (
        ["p q r"] * 32
        + ["p q"] * 8
        + ["s t u"] * 31
        + ["s t"] * 8
        + ["v w"] * 30
        + ["x y"] * 29
        + ["é z"] * 30
    )
    result = mine_collocations(
        create_df(spark, TEXTS_SCHEMA, [("en", text) for text in texts]), top=4
    )
    assert values(result, "rank", "phrase") == [
        (1, "s t"),
        (2, "v w"),
        (3, "é z"),
        (4, "p q r"),
    ]


def test_scores_stay_exact_beyond_64_bits(spark):
    count = 2**62 + 1
    left_count = 2**63 - 1
    right_count = 2**63 - 3
    row = (
        "656E a b ",
        [left_count, left_count, count],
        [left_count, right_count, count],
        count * 4 // 5 - 1,
    )
    counts_df = create_df(
        spark,
        "key string, prefixes array<long>, suffixes array<long>, extension long",
        [row],
    )
    assert values(score_phrases(counts_df, 80), "group", "score") == [
        ("en", 2_000_000 * count // (left_count + right_count))
    ]


def test_edge_case_rows(spark):
    docs = [(lang, text) for lang in (None, "und") for text in EDGE_CASE_TEXTS] * 2
    docs += [("en", "la " * 200_000), ("en", f"{'x' * 100_000} y. " * 3)]
    result = mine_collocations(
        corpus.create_edge_case_df(spark, docs, TEXTS_SCHEMA).selectExpr(
            "*", "1 AS `group`"
        ),
        min_count=3,
    )
    assert values(result) == reference_collocations(docs, min_count=3)


@pytest.mark.parametrize("docs", [[], [("en", None), (None, " . ")]])
def test_input_without_words_returns_no_rows(spark, docs):
    assert (
        mine_collocations(create_df(spark, TEXTS_SCHEMA, docs), min_count=1).collect()
        == []
    )
