"""Deobfuscation of leetspeak, spaced-out letters and elongated words with a noisy-channel model.

Each observed character may be kept, replaced by a letter it resembles, or deleted. Viterbi decoding picks the most
likely candidate under those channel costs and a character language model trained on the corpus. Words with no sign of
obfuscation are kept as is, so only suspect spans are decoded. Decoding loops over characters, so text that is suspect
throughout, such as base64, is about 40 times as expensive as prose.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, product
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from vitals.llm.arrays import Ragged, code_points, is_space, run_spans, text_slices
from vitals.llm.frames import make_text_udf, text_of, sum_batch_counts

# Maps each lookalike character to the letters it can replace.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
}
# Separators, other than spaces, that are inserted between the letters of a word.
JOINERS = ".-_*~/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}"
_BLANKS = " \t"

# Channel costs, as negative log probabilities.
_SUBSTITUTION_COST = 3.0
_LITERAL_PUNCTUATION_COST = 2.0
_LITERAL_SYMBOL_COST = 8.0
_ELONGATION_COST = 1.0
_DOUBLED_CHAR_COST = 10.0
_SPACED_LETTERS_COST = 1.5
_WORD_SPLIT_COST = 5.0
_WORD_FRAGMENT_COST = 10.0

# The language model predicts each symbol from the previous three in the word. Its 32 symbols are the word boundary
# (any non-letter), a to z, and five hash buckets for all other letters.
_ORDER, _BITS = 4, 5
_BOUNDARY, _OTHER_LETTERS = 0, 27
_CONTEXT_MASK = (1 << (_BITS * (_ORDER - 1))) - 1
_BACKOFF_WEIGHT = 10.0
_SLICE_BYTES = 1 << 18
_LETTER, _LOOKALIKE, _JOINER = 1, 2, 4


def _encode_character(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    return _OTHER_LETTERS + ord(character) % 5 if character.isalpha() else _BOUNDARY


def _character_flags(character: str) -> int:
    return (
        _LETTER * character.isalpha()
        | _LOOKALIKE * (character in LOOKALIKES)
        | _JOINER * (character in JOINERS)
    )


_SYMBOLS, _KINDS = (
    np.array([func(chr(code_point)) for code_point in range(1 << 16)], np.uint8)
    for func in (_encode_character, _character_flags)
)


def _encode_ngrams(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each symbol and its preceding in-word context into one integer. A boundary is appended to every text."""
    symbols = np.insert(symbols, offsets[1:], _BOUNDARY)
    ngrams, in_word = symbols.astype(np.int32), True
    for lag in range(1, _ORDER):
        lagged_symbols = np.roll(symbols, lag) * in_word
        ngrams |= lagged_symbols.astype(np.int32) << (_BITS * lag)
        in_word = lagged_symbols != _BOUNDARY
    return ngrams


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count character n-grams, excluding suspect spans so the model does not learn the obfuscations it should undo."""
    counts = np.zeros(1 << (_BITS * _ORDER), np.int64)
    for rows in text_slices(texts, _SLICE_BYTES):
        text = code_points(pc.utf8_lower(texts[rows]))
        symbols = _SYMBOLS.take(text.values, mode="clip")
        for start, end in zip(*_find_suspect_spans(text), strict=True):
            symbols[start:end] = _BOUNDARY
        np.add.at(counts, _encode_ngrams(symbols, text.offsets), 1)
    return counts


def _find_suspect_spans(
    text: Ragged, high_surprisal: np.ndarray | bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of potentially obfuscated spans.

    These are runs of single letters on one line, with gaps of any width; words with a lookalike or joiner among their
    letters, or the same letter three times in a row; and doubled letters or inter-word spaces with `high_surprisal`.
    """
    characters, offsets = text.values, text.offsets

    def shift(mask: np.ndarray, step: int) -> np.ndarray:
        """Return the mask value `step` positions ahead of each position, or False beyond the ends of its text."""
        shifted = np.append(np.roll(mask, -step), False)
        shifted[offsets - 1 if step > 0 else offsets] = False
        return shifted[:-1]

    flags = _KINDS.take(characters, mode="clip")
    is_letter, is_lookalike, is_joiner = (
        flags & flag != 0 for flag in (_LETTER, _LOOKALIKE, _JOINER)
    )
    is_repeat = shift(characters == np.roll(characters, -1), -1)
    is_triple = is_repeat & shift(is_repeat, 1)
    starts_triple = shift(is_triple, 1)
    after_letter = shift(is_letter, -1)
    before_letter = shift(is_letter, 1)
    is_lookalike &= ~(
        after_letter & ~before_letter & (starts_triple | (characters == ord("!")))
    )
    is_word_char = is_letter | (is_lookalike & ~is_joiner)
    is_isolated = is_word_char & ~shift(is_word_char, 1) & ~shift(is_word_char, -1)
    is_blank = (characters == ord(" ")) | (characters == ord("\t"))
    is_separator = is_joiner | is_blank
    separator_starts, separator_ends = run_spans(is_separator, offsets)
    splits_word = is_blank & after_letter & before_letter & high_surprisal
    is_gap = np.zeros_like(is_separator)
    is_gap[is_separator] = np.repeat(
        shift(is_isolated, -1)[separator_starts]
        & shift(is_isolated, 1)[separator_ends - 1],
        separator_ends - separator_starts,
    )
    is_suspect = (
        (is_lookalike & (before_letter | after_letter))
        | (is_joiner & after_letter & before_letter)
        | (is_letter & (is_triple | (is_repeat & high_surprisal)))
        | (is_isolated & shift(is_gap, 1) & shift(is_gap, -1))
        | splits_word
    )
    starts, ends = run_spans(~is_space(characters) | is_gap | splits_word, offsets)
    span_indices = np.unique(
        np.searchsorted(starts, np.flatnonzero(is_suspect), "right") - 1
    )
    return starts[span_indices], ends[span_indices]


def _literal_cost(character: str) -> float:
    """Return the extra cost of keeping a character, as the language model treats all non-letters as one boundary."""
    if character.isalpha() or character in _BLANKS:
        return 0.0
    return (
        _LITERAL_PUNCTUATION_COST
        if character in ".,;:!?'\"()-/"
        else _LITERAL_SYMBOL_COST
    )


def _build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate replacements and their channel costs for each run of identical characters."""
    is_spaced_out = 3 * sum(
        character in JOINERS + _BLANKS for character in span
    ) >= len(span)
    in_gap = False
    for character, run in groupby(span):
        run_length = len(list(run))
        candidates = [(character * run_length, _literal_cost(character) * run_length)]
        # The gap cost applies once per gap, regardless of its width.
        gap_cost = (
            0.0
            if in_gap
            else (
                _SPACED_LETTERS_COST
                if is_spaced_out
                else _WORD_FRAGMENT_COST if character in _BLANKS else _WORD_SPLIT_COST
            )
        )
        if in_gap := character in JOINERS + _BLANKS:
            candidates.append(("", gap_cost))
        letters = LOOKALIKES.get(
            character, character if character.isalpha() and run_length > 1 else ""
        )
        for decoded_length in range(1, min(run_length, 2) + 1) if letters else ():
            cost = _SUBSTITUTION_COST * (
                character in LOOKALIKES
            ) + decoded_length * log(len(letters))
            if decoded_length < run_length:
                cost += _ELONGATION_COST if run_length > 2 else _DOUBLED_CHAR_COST
            candidates += [
                ("".join(combination), cost)
                for combination in product(letters, repeat=decoded_length)
            ]
        yield candidates


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model holding the cost (negative log probability) of every symbol in every context."""

    costs: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "CharacterModel":
        """Build a model from n-gram counts, interpolating each order with the next lower one.

        Counts are damped by a square root; otherwise a few very common words would make rare ones look misspelled.
        """
        damped_counts = np.sqrt(counts, dtype=np.float32).reshape(
            (1 << _BITS,) * _ORDER
        )
        damped_counts[(_BOUNDARY,) * _ORDER] = 0
        probabilities = np.float32(1 / (1 << _BITS))
        for num_summed_axes in reversed(range(_ORDER)):
            marginal_counts = damped_counts.sum(axis=tuple(range(num_summed_axes)))
            probabilities = (marginal_counts + _BACKOFF_WEIGHT * probabilities) / (
                marginal_counts.sum(-1, keepdims=True) + _BACKOFF_WEIGHT
            )
        probabilities[(_BOUNDARY,) * _ORDER] = 1
        return cls(-np.log(probabilities).ravel())

    def best_reading(self, span: str) -> str:
        """Viterbi-decode a span's lattice. States are model contexts, and paths are linked lists of candidates."""
        costs = self.costs.data
        states = {0: (0.0, None)}
        for candidates in _build_lattice(span):
            next_states = {}
            for candidate, channel_cost in candidates:
                symbols = [_encode_character(character) for character in candidate]
                for context, (cost, path) in states.items():
                    cost += channel_cost
                    for symbol in symbols:
                        ngram = context << _BITS | symbol
                        cost, context = cost + costs[ngram], (
                            ngram & _CONTEXT_MASK if symbol else 0
                        )
                    if context not in next_states or cost < next_states[context][0]:
                        next_states[context] = cost, (path, candidate)
            states = next_states
        _, path = states[
            min(
                states, key=lambda context: states[context][0] + costs[context << _BITS]
            )
        ]
        backtrace = []
        while path:
            path, candidate = path
            backtrace.append(candidate)
        return "".join(reversed(backtrace))

    def _surprising(self, text: Ragged) -> np.ndarray:
        """Return a mask of positions with high surprisal under the model.

        A letter is flagged if it and the next symbol together cost more than `_DOUBLED_CHAR_COST`, and a boundary if
        removing it saves more than `_WORD_FRAGMENT_COST`.
        """
        ngrams = _encode_ngrams(_SYMBOLS.take(text.values, mode="clip"), text.offsets)
        costs = self.costs.take(ngrams)
        symbols = ngrams & (1 << _BITS) - 1
        high_surprisal = costs + np.roll(costs, -1) > _DOUBLED_CHAR_COST
        boundaries = np.flatnonzero(symbols == _BOUNDARY)
        merge_savings = costs[boundaries]
        context = ngrams[boundaries] >> _BITS
        in_word = True
        for lookahead in range(1, _ORDER):
            next_symbols = symbols.take(boundaries + lookahead, mode="clip")
            merged_ngrams = context << _BITS | next_symbols
            merge_savings += (
                costs.take(boundaries + lookahead, mode="clip")
                - self.costs.take(merged_ngrams)
            ) * in_word
            context = merged_ngrams & _CONTEXT_MASK
            in_word = in_word & (next_symbols != _BOUNDARY)
        high_surprisal[boundaries] = merge_savings > _WORD_FRAGMENT_COST
        return np.delete(high_surprisal, text.offsets[1:] + np.arange(len(text)))

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and replace every suspect span with its most likely decoding."""
        lowercased = pc.utf8_lower(texts)
        characters = code_points(lowercased)
        restored = lowercased.to_pylist()
        decode_cache = {}
        starts, ends = _find_suspect_spans(characters, self._surprising(characters))
        rows = np.searchsorted(characters.offsets, starts, "right") - 1
        spans = np.column_stack(
            [rows, starts - characters.offsets[rows], ends - characters.offsets[rows]]
        ).tolist()
        for row, row_spans in groupby(spans, key=lambda span: span[0]):
            text, parts, prev_end = restored[row], [], 0
            for _, start, end in row_spans:
                if (span := text[start:end]) not in decode_cache:
                    decode_cache[span] = self.best_reading(span)
                parts += [text[prev_end:start], decode_cache[span]]
                prev_end = end
            restored[row] = "".join(parts) + text[prev_end:]
        return pa.array(restored, pa.string())


def fit_character_model(docs: DataFrame, text_column: str = "text") -> CharacterModel:
    """Fit a character 4-gram model on all texts. Training is unsupervised, and the model size is fixed."""
    counts = sum_batch_counts(
        docs.select(text_of(text_column)), _count_ngrams, 1 << (_BITS * _ORDER)
    )
    return CharacterModel.from_counts(counts)


def deobfuscate_text(text_column: str, model: CharacterModel) -> Column:
    """Return the text column lowercased and deobfuscated. Nulls become empty strings."""
    return make_text_udf(model.restore, "string")(text_of(text_column))
