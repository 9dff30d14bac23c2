import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, read_sample_rows
from tests.support import values
from vitals.llm import queries
from vitals.llm.arrays import Ragged
from vitals.llm.bit_packing import required_bit_width, pack_bits, unpack_bits
from vitals.llm.byte_bpe import TextEncoder
from vitals.llm.token_files import (
    MAGIC,
    read_token_files,
    read_token_span,
    write_token_files,
)
from vitals.llm.word_cache import WordCache


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_file(queries.BYTE_TOKENIZER)


def reference_token_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_token_ids(row):
    return np.frombuffer(row.token_ids, "<u4").tolist()


def test_corpus_round_trip_matches_reference_tokenizer(spark, data_dir, tokenizer_file):
    docs = sorted(
        read_sample_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    expected, start = [], 0
    for doc, ids in zip(
        docs,
        reference_token_ids(tokenizer_file, [doc["text"] for doc in docs]),
        strict=True,
    ):
        expected.append(
            (doc["doc_id"], start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert values(queries.packed_token_files(spark, data_dir)) == expected


def test_per_word_encoding_matches_reference_tokenizer(tokenizer_file):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\v.,'1aZéÀ×ɏ東🙂\x1c\x00\u0085\u00a0\u1680\u2003\u205f\u3000",
        " ",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(10_000)
    ]
    encoder = TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    for batch in (texts[::2], texts):
        assert encoder.encode(
            pa.array(batch)
        ).to_lists().to_pylist() == reference_token_ids(tokenizer_file, batch)


def test_encodes_all_words_when_cache_is_full():
    cache = WordCache(
        lambda words: Ragged(words.values.astype(np.int32), words.offsets),
        max_bytes=100,
    )
    for words in (["a", "bb", "a"], [f"w{i}" for i in range(50)], ["bb", "w7", "new"]):
        encoded = cache.encode(Ragged.from_binary(pa.array(words)))
        assert encoded.to_lists().to_pylist() == [[*word.encode()] for word in words]


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31, 32])
def test_bit_packing_is_little_endian_and_round_trips(bits):
    for count in (0, 1, 7, 8, 9, 100):
        ids = np.random.default_rng(count).integers(0, 1 << bits, count)
        packed_int = sum(
            int(value) << (bits * position) for position, value in enumerate(ids)
        )
        assert pack_bits(ids, bits).tobytes() == packed_int.to_bytes(
            -(-count * bits // 8), "little"
        )
        assert (
            unpack_bits(pack_bits(ids, bits).tobytes(), count, bits).tolist()
            == ids.tolist()
        )
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([1 << bits]), bits)


def test_small_vocabulary_uses_minimal_bit_width_and_supports_random_access(
    spark, tmp_path
):
    assert [required_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    tokenizer = Tokenizer(
        models.WordLevel({f"w{token_id}": token_id for token_id in range(20)}, "w0")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "words.json"))
    rng = random.Random(0)
    output_dir = tmp_path / "with space"
    ids_per_doc = [rng.choices(range(20), k=rng.randint(0, 200)) for _ in range(100)]
    docs_df = documents(
        spark, (" ".join(f"w{token_id}" for token_id in ids) for ids in ids_per_doc)
    )
    write_token_files(
        docs_df,
        str(output_dir),
        str(tmp_path / "words.json"),
        end_id=20,
        block_tokens=300,
    )

    stream = [token_id for ids in ids_per_doc for token_id in (*ids, 20)]
    files = list(output_dir.glob("*.tokens"))
    assert {file.read_bytes()[:8] for file in files} == {MAGIC + b"\x05"}
    assert sum(file.stat().st_size for file in files) < len(stream) * 5 / 8 * 1.03
    for start, stop in (
        (0, 1),
        (13, 14),
        (1_003, 4_321),
        (len(stream) - 3, len(stream) + 9),
        (5, 5),
    ):
        rows = sorted(read_token_span(spark, str(output_dir), start, stop).collect())
        assert [
            token_id for row in rows for token_id in unpack_token_ids(row)
        ] == stream[start:stop]
    selected_rows = read_token_files(spark, str(output_dir), [3, 77]).collect()
    assert {row.doc_id: unpack_token_ids(row) for row in selected_rows} == {
        doc_id: [*ids_per_doc[doc_id], 20] for doc_id in (3, 77)
    }
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, str(output_dir), str(tmp_path / "words.json"), end_id=20
        )


def test_handles_edge_case_rows(spark, tmp_path, tokenizer_file):
    rows = [
        (-5, random_text(1, 50_000)),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "same"),
        (20, "same"),
        (None, "no id"),
    ]
    docs_df = corpus.create_edge_case_df(spark, reversed(rows))
    write_token_files(docs_df, str(tmp_path / "tokens"), tokenizer_file, end_id=2)
    result = sorted(
        read_token_files(spark, str(tmp_path / "tokens")).collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in rows]
    expected = reference_token_ids(tokenizer_file, [text for _, text in rows])
    assert [unpack_token_ids(row) for row in result] == [[*ids, 2] for ids in expected]


def test_handles_empty_input(spark, tmp_path, tokenizer_file):
    write_token_files(
        documents(spark, []), str(tmp_path / "tokens"), tokenizer_file, end_id=2
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
