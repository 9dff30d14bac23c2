"""SentencePiece encoding and decoding, implemented with batched Viterbi in NumPy.

The `sentencepiece` library is used only to read the model file and apply its normalisation rules. Token ids match the
library's encoder for unigram and BPE models without user-defined symbols.
"""

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, size
from sentencepiece import SentencePieceProcessor

from vitals.llm.arrays import (
    Ragged,
    bounded_slices,
    code_points,
    lengths_to_offsets,
    row_sums,
    split_at_boundaries,
)
from vitals.llm.frames import make_text_udf, text_of, with_derived_columns
from vitals.llm.piece_lattice import MergeRules, PieceTable, merge_history, segment
from vitals.llm.word_cache import WordCache

_SPACE_MARK = "▁"
_DECODE_BATCH_IDS = 1 << 20
_PAIR_BITS = 20


def _pair_slots(characters: np.ndarray) -> np.ndarray:
    return (
        (characters[:-1] * np.uint32(0x9E3779B1) + characters[1:])
        * np.uint32(0x85EBCA6B)
    ) >> (32 - _PAIR_BITS)


def _piece_surface_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if processor.is_control(piece_id) or processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode()
    return piece.replace(_SPACE_MARK, " ").encode()


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its support for n-best encoding, since the library does not expose the model type."""
    try:
        processor.nbest_encode_as_ids("a", 1)
    except RuntimeError:
        return False
    return True


class PieceModel:
    """A SentencePiece vocabulary stored as arrays. The model file is needed only on the driver."""

    def __init__(self, model_file: str) -> None:
        self._content = Path(model_file).read_bytes()
        processor = SentencePieceProcessor(model_proto=self._content)
        piece_ids = range(len(processor))
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(piece_id): piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        }
        scores = np.array([processor.get_score(piece_id) for piece_id in piece_ids])
        if is_bpe := not _is_unigram(processor):
            priorities = dict(
                zip(vocab, scores[list(vocab.values())].tolist(), strict=True)
            )
            merge_histories = {
                piece: merge_history(piece, priorities) for piece in vocab
            }
            vocab = {
                piece: piece_id
                for piece, piece_id in vocab.items()
                if merge_histories[piece][-1][0] == piece
            }
        self.table = PieceTable(vocab, scores, processor.unk_id())
        self.rules = MergeRules(merge_histories, vocab, self.table) if is_bpe else None
        surfaces = [_piece_surface_bytes(processor, piece_id) for piece_id in piece_ids]
        self.surfaces = Ragged.from_binary(pa.array(surfaces))
        self.byte_ids = np.array(
            sorted(filter(processor.is_byte, piece_ids), key=surfaces.__getitem__),
            np.int32,
        )
        self.adds_space = processor.normalize("a").startswith(_SPACE_MARK)
        characters = code_points(pa.array(vocab))
        self.joined_pairs = np.zeros(1 << _PAIR_BITS, bool)
        self.joined_pairs[
            np.delete(_pair_slots(characters.values), characters.offsets[1:-1] - 1)
        ] = True

    def normaliser(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    def encode_words(self, words: Ragged) -> Ragged:
        """Encode words from code points to token ids. Unknown characters use byte fallback if the model supports it."""
        ids_by_end = segment(words, self.table, self.rules)
        token_counts = (ids_by_end >= 0).astype(np.int64)
        if not len(self.byte_ids):
            return Ragged(
                ids_by_end[ids_by_end >= 0],
                lengths_to_offsets(row_sums(token_counts, words.offsets)),
            )
        is_unknown = ids_by_end == self.table.unknown_id
        token_counts[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], words.values[is_unknown], "right"
        )
        ids = np.repeat(ids_by_end, token_counts)
        fallback_bytes = words.values[is_unknown].tobytes().decode("utf-32-le").encode()
        ids[ids == self.table.unknown_id] = self.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return Ragged(ids, lengths_to_offsets(row_sums(token_counts, words.offsets)))

    def decode(self, ids: Ragged) -> pa.Array:
        valid_ids = np.where(
            (ids.values >= 0) & (ids.values < len(self.surfaces)),
            ids.values,
            self.table.unknown_id,
        )
        texts = (
            self.surfaces.take(valid_ids).joined(ids.offsets).to_binary().to_pylist()
        )
        prefix = b" " if self.adds_space else b""
        return pa.array(
            [text.removeprefix(prefix).decode(errors="replace") for text in texts],
            pa.string(),
        )


class PieceEncoder:
    """Encodes batches of texts, caching token ids per word."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._cache = WordCache(model.encode_words)

    @cached_property
    def _normaliser(self) -> SentencePieceProcessor:
        return self._model.normaliser()

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode texts to token ids.

        Words are split between characters that are never adjacent in any piece, since every segmentation splits there.
        """
        characters = code_points(
            pa.array(self._normaliser.normalize(texts.to_pylist()), pa.large_string())
        )
        words, text_offsets = split_at_boundaries(
            characters, ~self._model.joined_pairs[_pair_slots(characters.values)]
        )
        ids = self._cache.encode(words).joined(text_offsets)
        return (
            ids
            if len(self._model.byte_ids)
            else _collapse_unknown_runs(ids, self._model.table.unknown_id)
        )


def _collapse_unknown_runs(ids: Ragged, unknown_id: int) -> Ragged:
    """Collapse consecutive unknown tokens within each row into a single token."""
    is_continuation = np.zeros(len(ids.values) + 1, bool)
    is_continuation[1:-1] = (ids.values[1:] == unknown_id) & (
        ids.values[:-1] == unknown_id
    )
    is_continuation[ids.offsets] = False
    keep_mask = ~is_continuation[:-1]
    return Ragged(
        ids.values[keep_mask], lengths_to_offsets(row_sums(keep_mask, ids.offsets))
    )


def encode_pieces(
    docs_df: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Tokenize each row, adding `token_ids`, `n_tokens` and `lossless` (whether the ids decode to the original text).

    Null and empty texts produce no tokens. Only the model's normalisation is lossy; for example, it treats `▁` as a
    space. Rows are processed independently without a shuffle, so document ids may be null or duplicated.
    """
    encoder = PieceEncoder(model)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids.to_lists(), pc.equal(model.decode(ids), texts)], ["ids", "lossless"]
        )

    encoded = make_text_udf(encode_batch, "struct<ids: array<int>, lossless: boolean>")(
        text_of(text_column)
    )
    return with_derived_columns(
        docs_df,
        encoded,
        lambda result: {
            "token_ids": result["ids"],
            "n_tokens": size(result["ids"]).cast("long"),
            "lossless": result["lossless"],
        },
    )


def decode_pieces(
    df: DataFrame,
    model: PieceModel,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each row's token ids into `text_column`.

    A null array decodes to an empty string. Null and control ids produce no text, out-of-vocabulary ids decode to the
    unknown piece, and invalid UTF-8 bytes become replacement characters.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in bounded_slices(
                pc.list_value_length(id_lists).fill_null(0).to_numpy(),
                _DECODE_BATCH_IDS,
            ):
                yield model.decode(Ragged.from_lists(id_lists[row_slice]))

    return df.withColumn(text_column, arrow_udf(decode, "string")(ids_column))
