import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    random_text,
    read_sample_rows,
    remove_spans,
    split_words,
)
from tests.support import create_df, values
from vitals.llm import queries
from vitals.llm.passages import remove_repeated_passages
from vitals.llm.units import PARAGRAPH

A, B, C = (random_text(seed, 8) for seed in range(3))


def reference_dedup_passages(docs, min_chars, min_words):
    """Return each document's text after removing duplicate passages in a single pass ordered by ID."""
    deduplicated, seen = {}, set()
    for doc in sorted(docs, key=lambda doc: doc["doc_id"]):
        lines, duplicate_runs = doc["text"].split("\n"), [[]]
        for position, line in enumerate(lines):
            key = " ".join(re.findall(r"(?:[^\W_]|[$+<=>^`|~©])+", line.lower()))
            if len(line.strip()) >= min_chars and key in seen:
                duplicate_runs[-1].append(position)
            elif len(line.strip()) >= min_chars:
                seen.add(key)
                duplicate_runs.append([])
        removed_positions = {
            i
            for run in duplicate_runs
            if sum(len(lines[i].split()) for i in run) >= min_words
            for i in run
        }
        deduplicated[doc["doc_id"]] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_positions
        )
    return deduplicated


def reference_remaining_words(texts, window_size, removed_spans=None):
    """Return each text's words, excluding those in `removed_spans` or in a previously seen window of `window_size` words."""
    remaining, seen = {}, set()
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = (
            list(re.finditer(r"[^\x20\x09-\x0D]+", text or "")),
            set(),
        )
        normalized = [
            re.sub(f"[{re.escape(string.punctuation)}]", "", word[0].lower())
            for word in words
        ]
        for i in range(len(words) - window_size + 1):
            if (window := " ".join(normalized[i : i + window_size])) in seen:
                removed_positions.update(range(i, i + window_size))
            seen.add(window)
        for start, end in (removed_spans or {}).get(doc_id, ()):
            removed_positions.update(
                i for i, word in enumerate(words) if start <= word.start() < end
            )
        remaining[doc_id] = [
            word[0] for i, word in enumerate(words) if i not in removed_positions
        ]
    return remaining


def test_removes_all_duplicate_lines_and_reports_spans_in_original_text(
    spark, data_dir
):
    docs = read_sample_rows(data_dir, "documents")
    result = by_id(queries.passage_dedup(spark, data_dir))
    assert {
        doc_id: row.text for doc_id, row in result.items()
    } == reference_dedup_passages(docs, min_chars=1, min_words=0)
    lines = [
        line for row in result.values() for line in row.text.split("\n") if line.strip()
    ]
    assert len(lines) == len(set(lines))
    assert all(
        result[doc["doc_id"]].text
        == remove_spans(doc["text"], result[doc["doc_id"]].removed)
        for doc in docs
    )


def test_removes_only_long_duplicate_passages_from_corpus(spark, data_dir):
    docs = read_sample_rows(data_dir, "documents")
    result = by_id(queries.long_passage_dedup(spark, data_dir))
    docs_df = queries.read_table(spark, data_dir, "documents")
    line_result = by_id(remove_repeated_passages(docs_df, min_chars=1, min_words=50))
    assert {
        doc_id: row.text for doc_id, row in line_result.items()
    } == reference_dedup_passages(docs, min_chars=1, min_words=50)
    texts = {doc["doc_id"]: doc["text"] for doc in docs}
    line_spans = {doc_id: row.removed for doc_id, row in line_result.items()}
    assert {
        doc_id: split_words(row.text) for doc_id, row in result.items()
    } == reference_remaining_words(texts, 50, line_spans)
    for doc in docs:
        row = result[doc["doc_id"]]
        assert row.text == remove_spans(doc["text"], row.removed)
        assert row.removed_chars == len(doc["text"]) - len(row.text)


def test_removes_embedded_passage_at_word_boundaries_and_keeps_shorter_match(spark):
    passage = random_text(7, 50)
    short = passage.split(" ", 1)[1]
    wrapped = passage.upper().replace(" ", ",\n", 3)
    texts = [
        f"{A} {passage} {B}",
        f"🙂 {passage} end",
        f"x {short} y",
        f"top\n{wrapped} rest",
        f"{passage} tail",
    ]
    texts += [f"head {passage}\nnext"]
    result = by_id(
        remove_repeated_passages(documents(spark, texts), min_words=50, window_words=50)
    )
    assert [result[n].text for n in range(6)] == [
        texts[0],
        "🙂 end",
        texts[2],
        "top\nrest",
        "tail",
        "head\nnext",
    ]
    assert [tuple(span) for span in result[1].removed] == [(1, 2 + len(passage))]


@pytest.mark.parametrize(("size", "vocabulary"), [(5, "abcde"), (12, "ab")])
def test_window_dedup_matches_reference_on_repetitive_random_text(
    spark, size, vocabulary
):
    rng = random.Random(size)
    word_lists = (
        [
            rng.choice(vocabulary) + rng.choice("   \n")
            for _ in range(rng.randint(0, 70))
        ]
        for _ in range(60)
    )
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "la " * 40, "- " * 30, *map("".join, word_lists)])
    )
    docs_df = documents(spark, texts.values())
    line_spans = {
        doc_id: row.removed
        for doc_id, row in by_id(remove_repeated_passages(docs_df, min_chars=9)).items()
    }
    result = by_id(remove_repeated_passages(docs_df, min_chars=9, window_words=size))
    assert {
        doc_id: split_words(row.text) for doc_id, row in result.items()
    } == reference_remaining_words(texts, size, line_spans)
    assert all(
        row.text == remove_spans(texts[doc_id], row.removed)
        for doc_id, row in result.items()
    )


def test_window_dedup_respects_rank_on_edge_case_rows(spark):
    long_text = random_text(5, 80_000)
    rows = [
        (1, f"a {A} b", 2),
        (2, f"c {A} d", 1),
        (2, f"c {A} d", 3),
        (None, f"e {A} f", None),
        (3, None, None),
    ]
    rows += [(4, long_text, 1), (5, f"g {long_text} h", 1)]
    docs_df = corpus.create_edge_case_df(
        spark, rows, "doc_id long, text string, tier int"
    )
    result = remove_repeated_passages(
        docs_df, rank=col("tier"), window_words=8
    ).collect()
    expected = [
        (1, "a b"),
        rows[1][:2],
        rows[2][:2],
        (None, "e f"),
        (3, None),
        (4, long_text),
        (5, "g h"),
    ]
    assert corpus.count_id_text_pairs(result) == Counter(expected)
    corpus.assert_conflicting_columns_preserved(result)


def test_removes_duplicate_lines_of_any_word_count_by_default(spark, data_dir):
    result = remove_repeated_passages(queries.read_table(spark, data_dir, "documents"))
    assert dict(values(result, "doc_id", "text")) == reference_dedup_passages(
        read_sample_rows(data_dir, "documents"), 20, 0
    )


def test_adjacent_duplicates_count_toward_min_words_across_blank_lines(spark):
    texts = [f"{A}\n{B}", f"{A}\n\n{B}\n{C}", f"{A}\n{random_text(9, 8)}\n{B}"]
    result = remove_repeated_passages(documents(spark, texts), min_words=16)
    assert values(result, "doc_id", "text") == [
        (0, texts[0]),
        (1, f"\n{C}"),
        (2, texts[2]),
    ]


def test_matching_ignores_case_punctuation_and_whitespace(spark):
    variant = "  " + A.upper().replace(" ", ",  ") + "!"
    result = by_id(
        remove_repeated_passages(
            documents(spark, [f"{A}\nshort", f"🙂 {B}\n{variant}\nshort\n{C}\n{C}"])
        )
    )
    assert (result[0].text, result[0].removed) == (f"{A}\nshort", [])
    assert result[1].text == f"🙂 {B}\nshort\n{C}"
    assert tuple(result[1].removed[0]) == (len(B) + 2, len(B) + 3 + len(variant))


def test_merges_leading_and_adjacent_removals_into_one_span(spark):
    result = by_id(
        remove_repeated_passages(
            documents(spark, [f"{A}\n{B}", f"{A}\n{B}\n{C}", f"{B}\n{A}"])
        )
    )
    assert [(result[n].text, len(result[n].removed)) for n in (1, 2)] == [
        (C, 1),
        ("", 1),
    ]


def test_compares_whole_paragraphs_regardless_of_line_wrapping(spark):
    texts = [f"{A}\n{B}\n\n{C}", f"{A} {B}\r\n \r\n{A}"]
    result = remove_repeated_passages(documents(spark, texts), PARAGRAPH)
    assert values(result, "doc_id", "text") == [(0, texts[0]), (1, A)]


def test_prioritizes_by_rank_then_id_with_nulls_last(spark):
    docs_df = create_df(
        spark,
        "doc_id long, text string, tier int",
        [(1, A, None), (2, A, 2), (3, A, 1), (4, A, 1)],
    )
    assert values(
        remove_repeated_passages(docs_df, rank=col("tier")).filter("text != ''"),
        "doc_id",
    ) == [(3,)]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(
        f"line number {n % 30_000} of a long text" for n in range(40_000)
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, A),
        (20, A),
        (20, B),
        (None, A),
        (None, C),
        (21, long_text),
    ]
    docs_df = corpus.create_edge_case_df(spark, rows).withColumn("removed", lit(1))
    result = remove_repeated_passages(docs_df).collect()
    expected = [
        *rows[:-3],
        (None, ""),
        (None, C),
        (21, "\n".join(long_text.split("\n")[:30_000])),
    ]
    assert corpus.count_id_text_pairs(result) == Counter(expected)
    corpus.assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize("window_words", [None, 50])
def test_handles_empty_input(spark, window_words):
    result = remove_repeated_passages(documents(spark, []), window_words=window_words)
    assert (result.columns, result.collect()) == (["doc_id", "text", "removed"], [])


def test_text_column_is_pruned_from_exploded_lines(spark, data_dir, capsys):
    remove_repeated_passages(queries.read_table(spark, data_dir, "documents")).explain(
        "formatted"
    )
    assert re.search(
        r"\[document#\d+\], false, \[position#\d+, unit#\d+\]", capsys.readouterr().out
    )
