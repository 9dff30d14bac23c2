import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    random_text,
    read_sample_rows,
)
from tests.support import create_df
from vitals.llm import queries
from vitals.llm.arrays import code_points
from vitals.llm.piece_lattice import PieceTable, segment
from vitals.llm.sentence_pieces import (
    PieceEncoder,
    PieceModel,
    decode_pieces,
    encode_pieces,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel(queries.tokenizer_file(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=queries.tokenizer_file(queries.PIECE_MODEL)
    )


def test_corpus_token_ids_match_sentencepiece(spark, data_dir, library):
    result = by_id(queries.sentence_piece_ids(spark, data_dir))
    assert {doc_id: row.token_ids for doc_id, row in result.items()} == {
        doc["doc_id"]: library.encode(doc["text"])
        for doc in read_sample_rows(data_dir, "documents")
    }
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) for row in result.values()
    )


def test_concatenated_pieces_and_tied_merges_match_sentencepiece(model, library):
    rng = random.Random(0)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(259, len(library))]
    texts = [
        "".join(rng.choices(pieces[: rng.choice((300, 3_000, None))], k=6))
        for _ in range(6_000)
    ]
    texts += [
        "".join(rng.choice(" -=*ae.\n") * rng.randint(1, 40) for _ in range(4))
        for _ in range(600)
    ]
    encoder = PieceEncoder(model)
    for batch in (texts[::2], texts):
        assert encoder.encode(pa.array(batch)).to_lists().to_pylist() == library.encode(
            batch
        )


def test_unigram_segmentation_maximizes_likelihood():
    rng = random.Random(1)
    vocabulary = sorted(
        {*"abc", *("".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60))}
    )
    scores = np.array([0.0, *(-rng.uniform(1, 9) for _ in vocabulary)])
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocabulary, 1)}

    def enumerate_segmentations(word):
        prefixes = [
            word[:end] for end in range(1, len(word) + 1) if word[:end] in piece_ids
        ]
        return (
            [
                [piece_ids[prefix], *rest]
                for prefix in prefixes
                for rest in enumerate_segmentations(word[len(prefix) :])
            ]
            if word
            else [[]]
        )

    words = ["".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(300)]
    characters = code_points(pa.array(words))
    ids_per_word = np.split(
        segment(characters, PieceTable(piece_ids, scores, 0), None),
        characters.offsets[1:-1],
    )
    for word, ids in zip(words, ids_per_word, strict=True):
        segmentations = enumerate_segmentations(word)
        assert ids[ids >= 0].tolist() in segmentations
        assert scores[ids[ids >= 0]].sum() == pytest.approx(
            max(scores[candidate].sum() for candidate in segmentations)
        )


def test_bpe_vocabulary_loaded_as_unigram_model_matches_sentencepiece(
    tmp_path, library
):
    model_bytes = Path(queries.tokenizer_file(queries.PIECE_MODEL)).read_bytes()
    # The model type (2 = BPE, 1 = unigram) is protobuf field 3 of the trainer spec and precedes the vocabulary size.
    model_bytes = model_bytes.replace(
        b"\x18\x02\x20\x80\xfa\x01", b"\x18\x01\x20\x80\xfa\x01"
    )
    # Replace the -1e9 score of whitespace pieces, which would round away all other scores in float32 sums.
    (tmp_path / "unigram.model").write_bytes(
        model_bytes.replace(struct.pack("<f", -1e9), struct.pack("<f", -40.5))
    )
    texts = [*EDGE_CASE_TEXTS[1:], *(random_text(seed, 5) for seed in range(500))]
    expected = SentencePieceProcessor(
        model_file=str(tmp_path / "unigram.model")
    ).encode(texts)
    encoded = PieceEncoder(PieceModel(str(tmp_path / "unigram.model"))).encode(
        pa.array(texts)
    )
    assert encoded.to_lists().to_pylist() == expected != library.encode(texts)


def test_handles_edge_case_rows(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 100_000),
        "ab" * 3_000,
        "same",
        "same",
        "a ▁ mark",
    ]
    docs_df = corpus.create_edge_case_df(spark, [(None, text) for text in texts])
    encoded_df = encode_pieces(docs_df.selectExpr("*", "'old' AS n_tokens"), model)
    result = decode_pieces(encoded_df, model, text_column="decoded").collect()
    assert [row.token_ids for row in result] == [
        library.encode(text or "") for text in texts
    ]
    assert [row.decoded for row in result] == [
        *(text or "" for text in texts[:-1]),
        "a   mark",
    ]
    assert [row.lossless for row in result] == [True] * (len(texts) - 1) + [False]
    corpus.assert_conflicting_columns_preserved(result)


def test_decodes_null_special_and_invalid_ids(spark, model, library):
    hello_ids = library.encode("Hello")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    rows = [
        (None,),
        ([],),
        ([1, *hello_ids, None, 2],),
        ([*hello_ids, 99_999, -1],),
        ([*hello_ids, invalid_byte_id],),
    ]
    decoded = [
        row.text
        for row in decode_pieces(
            create_df(spark, "token_ids array<int>", rows), model
        ).collect()
    ]
    assert decoded == [
        "",
        "",
        "Hello",
        library.decode([*hello_ids, 0, 0]),
        "Hello\ufffd",
    ]


def test_handles_empty_input(spark, model):
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )
    assert PieceEncoder(model).encode(pa.array([""])).to_lists().to_pylist() == [[]]
