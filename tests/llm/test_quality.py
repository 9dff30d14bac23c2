from collections import Counter

import numpy as np
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    random_text,
    read_sample_rows,
    split_words,
)
from vitals.llm import quality, queries
from vitals.llm.quality import (
    BASE_COUNTS,
    RULES,
    assess_quality,
    drop_low_quality,
    estimate_accuracies,
    fit_label_model,
)


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def get_reported_counts(row):
    return tuple(row[name] for name in (*BASE_COUNTS, "base_failed"))


def test_corpus_counts_match_reference_and_predictions_match_held_out_labels(
    spark, data_dir
):
    result = by_id(queries.quality_verdicts(spark, data_dir))
    assert {doc_id: get_reported_counts(row) for doc_id, row in result.items()} == {
        doc["doc_id"]: reference_quality_counts(doc["text"])
        for doc in read_sample_rows(data_dir, "documents")
    }
    labeled_rows = [
        (result[label["doc_id"]], label["quality"])
        for label in read_sample_rows(data_dir, "labels")
    ]
    assert not any(row.kept for row, _ in labeled_rows if row.base_failed)
    for label in (0, 1):
        predictions = [
            row.kept
            for row, true_label in labeled_rows
            if true_label == label and not row.base_failed
        ]
        assert np.mean(np.equal(predictions, label)) > 0.98


def reference_em_probabilities(votes):
    """Return each document's probability of being high quality, using per-document expectation-maximization (EM)."""

    def smoothed_rate(successes, total, prior):
        return (successes + quality._PRIOR_DOCUMENTS * prior) / (
            total + quality._PRIOR_DOCUMENTS
        )

    def estimate_accuracy(weights, rule_index, correct_vote, prior):
        weighted_votes = [
            (weight, doc_votes[rule_index])
            for weight, doc_votes in zip(weights, votes, strict=True)
            if doc_votes[rule_index]
        ]
        return smoothed_rate(
            sum(weight for weight, vote in weighted_votes if vote == correct_vote),
            sum(w for w, _ in weighted_votes),
            prior,
        )

    posterior_good = posterior_bad = [0.0] * len(votes)
    for _ in range(200):
        class_prior = smoothed_rate(
            sum(posterior_good),
            sum(posterior_good) + sum(posterior_bad),
            quality._PRIOR_GOOD,
        )
        joint_good, joint_bad = [class_prior] * len(votes), [1 - class_prior] * len(
            votes
        )
        for rule_index in range(len(RULES)):
            sensitivity = estimate_accuracy(
                posterior_good, rule_index, 1, quality._PRIOR_RIGHT_ON_GOOD
            )
            specificity = max(
                estimate_accuracy(
                    posterior_bad, rule_index, -1, quality._PRIOR_RIGHT_ON_BAD
                ),
                1 - sensitivity,
            )
            for i, doc_votes in enumerate(votes):
                joint_good[i] *= {1: sensitivity, 0: 1, -1: 1 - sensitivity}[
                    doc_votes[rule_index]
                ]
                joint_bad[i] *= {1: 1 - specificity, 0: 1, -1: specificity}[
                    doc_votes[rule_index]
                ]
        posterior_good = [
            a / (a + b) for a, b in zip(joint_good, joint_bad, strict=True)
        ]
        posterior_bad = [1 - probability for probability in posterior_good]
    return posterior_good


def test_predictions_match_per_document_em_reference(spark, data_dir):
    counts_df = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", quality.text_counts("text").alias("of")
    )
    votes = {
        doc_id: doc_votes
        for doc_id, *doc_votes in counts_df.select(
            "doc_id", *(rule.vote(counts_df.of) for rule in RULES)
        ).collect()
    }
    expected = dict(
        zip(votes, reference_em_probabilities(list(votes.values())), strict=True)
    )
    result = by_id(queries.quality_verdicts(spark, data_dir))
    assert {
        doc_id: row.quality_probability for doc_id, row in result.items()
    } == pytest.approx(expected, abs=1e-9)
    assert all(
        row.kept == (expected[doc_id] >= 0.5 and not row.base_failed)
        for doc_id, row in result.items()
    )


def test_recovers_rule_accuracies_from_unlabeled_votes():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.99, 0.9, 0.95, 0.7, 0.97])
    specificity = np.array([0.9, 0.8, 0.5, 0.6, 0.95])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    model = estimate_accuracies(
        RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(sensitivity, abs=0.02)
    assert model.right_on_bad == pytest.approx(specificity, abs=0.02)


@pytest.mark.parametrize("junk", [0, 30])
def test_keeps_clean_texts_and_single_rule_failure_with_or_without_junk(spark, junk):
    texts = [
        random_text(0, 80).upper(),
        *(random_text(seed, 80) for seed in range(1, 200)),
    ]
    texts += [random_text(seed, 80).replace(" ", " ### ") for seed in range(junk)]
    docs_df = documents(spark, texts)
    result = by_id(assess_quality(docs_df, fit_label_model(docs_df)))
    assert result[0].objections == ["capitals"]
    assert [result[doc_id].kept for doc_id in range(len(texts))] == [True] * 200 + [
        False
    ] * junk


def test_handles_edge_case_rows(spark):
    clean_text = random_text(1, 50)
    half_repeated_text = random_text(2, 50) + " " + " ".join([random_text(3, 25)] * 2)
    texts = [*EDGE_CASE_TEXTS, "a a a a", "a b", "c a b c", "x\n \nx\n \nx\r"]
    texts += [
        random_text(4, 49),
        half_repeated_text,
        random_text(5, 200_000),
        clean_text,
        clean_text,
    ]
    docs_df = corpus.create_edge_case_df(spark, [(None, text) for text in texts])
    model = fit_label_model(docs_df)
    result = assess_quality(docs_df.selectExpr("*", "'old' AS kept"), model).collect()
    assert [get_reported_counts(row) for row in result] == [
        reference_quality_counts(row.text) for row in result
    ]
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert (
        [row.text for row in filtered_df.collect()]
        == [row.text for row in result if row.kept]
        == texts[-4:]
    )
    corpus.assert_conflicting_columns_preserved(result)


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert assess_quality(docs_df, fit_label_model(docs_df)).collect() == []
