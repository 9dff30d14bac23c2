"""Text encoding with a `tokenizers` JSON definition, cached so that each distinct word is tokenized only once."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from vitals.llm.arrays import Ragged, is_space, lengths_to_offsets, split_at_boundaries
from vitals.llm.word_cache import WordCache

# Byte-level pre-tokenization never splits a run of Latin letters with an optional leading space.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
_BYTE_TO_UNICODE = [
    chr(0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
]
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0xC2, 0x80, 0x81, 0x9A, 0xA0)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, which encodes each word independently of its context."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens_split_safe = all(
        not (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \t\n\v\f\r.,")
        )
        for token in config.get("added_tokens", ())
    )
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    return is_plain and added_tokens_split_safe and not config.get("normalizer")


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark where byte-level pre-tokenization always splits: before a whitespace run, or between a letter and `.`/`,`."""
    is_non_space = data > 0x20
    is_non_space[1:] &= (data[1:] < 0x80) | ~np.logical_or.reduce(
        [data[:-1] == byte for byte in _UNICODE_SPACE_BYTES]
    )
    is_letter = (data | 0x20) - ord("a") < 26
    next_bytes = data[1:]
    return (is_non_space[:-1] & is_space(next_bytes)) | (
        is_letter[:-1] & ((next_bytes == ord(".")) | (next_bytes == ord(",")))
    )


def vocabulary_size(tokenizer_json: str) -> int:
    """Return the largest token ID plus one, given the contents of a tokenizer's JSON file."""
    return max(Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1


class TextEncoder:
    """Produces the same IDs as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_plain_byte_level_bpe(json.loads(tokenizer_json))
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._by_words:
            return _to_ragged([self._encode_text(text) for text in texts.to_pylist()])
        text_bytes = Ragged.from_binary(texts)
        words, words_per_text = split_at_boundaries(
            text_bytes, _find_word_boundaries(text_bytes.values)
        )
        return self._cache.encode(words).joined(words_per_text)

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: Ragged) -> Ragged:
        """Encode words, passing single words directly to the BPE model to avoid most of the per-call overhead."""
        strings = words.to_binary().cast(pa.large_string())
        single_word_mask = pc.match_substring_regex(
            strings, _SINGLE_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        tokenize = self._tokenizer.model.tokenize
        return _to_ragged(
            [
                (
                    [
                        token.id
                        for token in tokenize(
                            word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
                        )
                    ]
                    if is_single_word
                    else self._encode_text(word)
                )
                for word, is_single_word in zip(
                    strings.to_numpy(zero_copy_only=False),
                    single_word_mask,
                    strict=True,
                )
            ]
        )


def _to_ragged(rows: list[list[int]]) -> Ragged:
    return Ragged(
        np.fromiter(chain.from_iterable(rows), np.int32),
        lengths_to_offsets(np.fromiter(map(len, rows), np.int64)),
    )
