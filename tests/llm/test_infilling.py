import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    random_text,
    read_sample_rows,
)
from vitals.llm import queries, swar
from vitals.llm.arrays import Ragged
from vitals.llm.infilling import Sentinels, fill_in_middle, restore_original_text

UNIT_PATTERNS = {
    swar.token_ends: r"[A-Za-z]+|[^A-Za-z]",
    swar.character_ends: r"(?s).",
    swar.line_ends: r"[^\n]*\n|[^\n]+",
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_infilling_example(doc_id, text, unit=swar.token_ends):
    """Split the text into units by regex and return (example, unit count, form, prefix length, middle length)."""
    text = text or ""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}")
    units = re.findall(UNIT_PATTERNS[unit], text)
    *split_hashes, rate_hash, form_hash = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    low, high = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    prefix, middle, suffix = (
        "".join(part) for part in (units[:low], units[low:high], units[high:])
    )
    if not text or re.search("<[PSM]>", text) or rate_hash % 100 >= 90:
        return text, len(units), "plain", None, None
    if form_hash % 100 < 20:
        return (
            f"<S>{suffix}<P>{prefix}<M>{middle}",
            len(units),
            "spm",
            len(prefix),
            len(middle),
        )
    return (
        f"<P>{prefix}<S>{suffix}<M>{middle}",
        len(units),
        "psm",
        len(prefix),
        len(middle),
    )


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("@AZ[`az{ \n\x0b\x00\x7f\x8aÁáé東🙂", max_size=30) | st.text(),
        max_size=6,
    )
)
def test_swar_unit_boundaries_match_regex(unit, texts):
    unit_ends = swar.UnitEnds(Ragged.from_binary(pa.array(texts, pa.string())), unit)
    boundaries = np.cumsum(
        [
            0,
            *(
                len(match.encode())
                for text in texts
                for match in re.findall(UNIT_PATTERNS[unit], text)
            ),
        ]
    )
    assert (
        unit_ends.bytes_of(np.arange(len(boundaries))).tolist() == boundaries.tolist()
    )
    byte_offsets = np.arange(boundaries[-1] + 1)
    assert (
        unit_ends.units_within(byte_offsets).tolist()
        == (np.searchsorted(boundaries, byte_offsets, "right") - 1).tolist()
    )


def test_matches_reference_and_round_trips_on_sample_corpus(spark, data_dir):
    result = by_id(queries.infilling_examples(spark, data_dir))
    expected = {}
    for doc in read_sample_rows(data_dir, "documents"):
        example, *metadata = reference_infilling_example(doc["doc_id"], doc["text"])
        expected[doc["doc_id"]] = (
            doc["doc_id"],
            *metadata,
            sha256(example),
            sha256(doc["text"]),
        )
    assert {doc_id: tuple(row) for doc_id, row in result.items()} == expected
    assert {row.form for row in result.values()} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_edge_case_rows(spark, unit):
    texts = [
        *EDGE_CASE_TEXTS,
        "has <M> inside",
        "<<P<S<M",
        "P>S>M><",
        random_text(1, 50_000),
    ]
    rows = [
        *enumerate(texts * 6, -5),
        (7, "twice"),
        (7, "twice"),
        (None, "no id at all"),
    ]
    examples_df = fill_in_middle(
        corpus.create_edge_case_df(spark, rows).selectExpr(
            "*", "1 AS form", "'old' AS n"
        ),
        unit,
    )
    result = examples_df.withColumn("original", restore_original_text()).collect()
    actual = Counter(
        (r.doc_id, r.original, r.text, r.n, r.form, r.prefix_chars, r.middle_chars)
        for r in result
    )
    assert actual == Counter(
        (doc_id, text or "", *reference_infilling_example(doc_id, text, unit))
        for doc_id, text in rows
    )
    corpus.assert_conflicting_columns_preserved(result)


def test_custom_sentinels_round_trip_and_ambiguous_sentinels_are_rejected(spark):
    sentinels = Sentinels("<|pre|>", "<|suf|>", "<|mid|>")
    texts = [f"<P> {random_text(seed, 9)} <|" for seed in range(40)]
    examples_df = fill_in_middle(
        documents(spark, texts),
        rate_percent=100,
        spm_percent=50,
        seed=7,
        sentinels=sentinels,
    )
    result = by_id(
        examples_df.withColumn("original", restore_original_text(sentinels=sentinels))
    )
    assert [result[doc_id].original for doc_id in range(40)] == texts
    assert {row.form for row in result.values()} == {"psm", "spm"}
    for ambiguous_tokens in [
        ("<P>", "<P>", "<M>"),
        ("##", "<S>", "<M>"),
        ("<P>", "><", "<M>"),
        ("", "<S>", "<M>"),
    ]:
        with pytest.raises(ValueError, match="Sentinels"):
            Sentinels(*ambiguous_tokens)


def test_empty_input(spark):
    result = fill_in_middle(documents(spark, []))
    assert (result.columns, result.collect()) == (
        ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars"],
        [],
    )
