"""Vectorized Viterbi segmentation of words into the pieces of a SentencePiece vocabulary.

For a unigram model, the best path has the highest total score. A BPE model's scores are merge priorities rather than
probabilities, but its encoding is the unique path in which no two adjacent pieces would merge across their boundary
if encoded in isolation. The same search therefore finds it when all other transitions score negative infinity.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from vitals.llm.arrays import Ragged, lengths_to_offsets, run_offsets

_HASH_BASE = 0x9E3779B97F4A7C15
_DIRECTORY_SHIFT = 64 - 18
_MEMO_SHIFT = 64 - 20
_BATCH_CHARACTERS = 1 << 16
# SentencePiece scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


def _polynomial_hash(text: str) -> int:
    value = 0
    for character in text:
        value = (value + ord(character) + 1) * _HASH_BASE % 2**64
    return value


class PieceTable:
    """Lookup table from a piece's polynomial hash to its id, stored as sorted keys indexed by their leading bits."""

    def __init__(
        self, pieces: Mapping[str, int], scores: np.ndarray, unknown_id: int
    ) -> None:
        entries = sorted(
            (_polynomial_hash(piece), piece_id) for piece, piece_id in pieces.items()
        )
        self.keys = np.array([*(key for key, _ in entries), 2**64 - 1], np.uint64)
        self.ids = np.array([*(piece_id for _, piece_id in entries), -1], np.int32)
        slots = (
            np.arange(1 << (64 - _DIRECTORY_SHIFT), dtype=np.uint64) << _DIRECTORY_SHIFT
        )
        self.directory = np.searchsorted(self.keys, slots).astype(np.int32)
        self.unknown_id = unknown_id
        self.lengths = np.ones(len(scores), np.int64)
        self.lengths[list(pieces.values())] = [len(piece) for piece in pieces]
        # Append a sentinel score for id -1, which means no matching piece.
        self.scores = np.append(scores, -np.inf).astype(np.float32)
        self.scores[unknown_id] = scores[list(pieces.values())].min() - _UNKNOWN_PENALTY

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or -1 if it is not in the vocabulary."""
        queries = hashes.ravel()
        positions = self.directory[(queries >> _DIRECTORY_SHIFT).view(np.int64)].astype(
            np.int64
        )
        probed_keys = self.keys[positions]
        pending = (probed_keys < queries).nonzero()[0]
        while len(pending):
            positions[pending] += 1
            probed_keys[pending] = self.keys[positions[pending]]
            pending = pending[probed_keys[pending] < queries[pending]]
        return np.where(probed_keys == queries, self.ids[positions], -1).reshape(
            hashes.shape
        )


def merge_history(
    piece: str, scores: Mapping[str, float]
) -> list[tuple[str, str, float]]:
    """Run BPE on a piece's text, recording the first and last symbols before each merge and that merge's score."""
    symbols, history = list(piece), []
    while True:
        pair_scores = [
            scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
        ]
        best_score = max(pair_scores, default=-np.inf)
        history.append((symbols[0], symbols[-1], best_score))
        if best_score == -np.inf:
            return history
        index = pair_scores.index(best_score)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


class MergeRules:
    """Checks whether BPE leaves two adjacent pieces unmerged by replaying their merge histories together."""

    def __init__(
        self,
        histories: Mapping[str, list],
        pieces: Mapping[str, int],
        table: PieceTable,
    ) -> None:
        self._table = table
        vocab_size = len(table.lengths)
        # Ids without text get the hash of a lone surrogate, which cannot occur in any piece.
        self._hashes = np.full(vocab_size, _polynomial_hash(chr(0xD800)), np.uint64)
        self._powers = np.full(vocab_size, _HASH_BASE, np.uint64)
        self._first_step = np.zeros(vocab_size, np.int64)
        steps = [(table.unknown_id, table.unknown_id, -np.inf)]
        for piece, piece_id in pieces.items():
            self._hashes[piece_id], self._powers[piece_id] = _polynomial_hash(
                piece
            ), pow(_HASH_BASE, len(piece), 2**64)
            self._first_step[piece_id] = len(steps)
            steps += [
                (
                    pieces.get(first, table.unknown_id),
                    pieces.get(last, table.unknown_id),
                    score,
                )
                for first, last, score in histories[piece]
            ]
        first_ids, last_ids, scores = zip(*steps, strict=True)
        self._first = np.array(first_ids, np.int32)
        self._last = np.array(last_ids, np.int32)
        self._next_score = np.array(scores, np.float32)
        self._memo = None

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of adjacent pieces stays unmerged.

        Results are memoized in a direct-mapped cache. Each entry packs the pair key with the result in the lowest bit.
        """
        if self._memo is None:
            self._memo = np.full(1 << (64 - _MEMO_SHIFT), -1)
        pair_keys = left.astype(np.int64) * len(self._hashes) + right
        slots = (
            (pair_keys.view(np.uint64) * np.uint64(_HASH_BASE)) >> _MEMO_SHIFT
        ).view(np.int64)
        entries = self._memo[slots]
        if len(misses := (entries >> 1 != pair_keys).nonzero()[0]):
            entries[misses] = self._memo[slots[misses]] = 2 * pair_keys[
                misses
            ] + self._replay(left[misses], right[misses])
        return (entries & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_unmerged = np.ones(len(left), bool)
        active = np.arange(len(left))
        i = self._first_step[left]
        j = self._first_step[right]
        while len(active):
            left_symbols = self._last[i]
            right_symbols = self._first[j]
            merged_ids = self._table.find(
                self._hashes[left_symbols] * self._powers[right_symbols]
                + self._hashes[right_symbols]
            )
            cross_score = self._table.scores[merged_ids]
            left_score = self._next_score[i]
            right_score = self._next_score[j]
            # Break ties in favor of the leftmost merge.
            merges_across = (cross_score > left_score) & (cross_score >= right_score)
            is_unmerged[active[merges_across]] = False
            still_active = ~merges_across & (
                np.maximum(left_score, right_score) > -np.inf
            )
            active = active[still_active]
            i = (i + (left_score >= right_score))[still_active]
            j = (j + (left_score < right_score))[still_active]
        return is_unmerged


def _find_best_paths(
    characters: np.ndarray, table: PieceTable, rules: MergeRules | None
) -> np.ndarray:
    """Run Viterbi on a matrix with one word per column. Return the best-path piece id ending at each character, or -1."""
    word_length, num_words = characters.shape
    max_piece_length = table.lengths.max()
    word_indices = np.arange(num_words)
    best_scores = np.zeros((word_length + 1, num_words), np.float32)
    backpointers = np.full((word_length + 1, num_words), table.unknown_id, np.int32)
    hashes = np.zeros((word_length, num_words), np.uint64)
    for end, character in enumerate(characters.astype(np.uint64) + 1, 1):
        starts = slice(max(end - max_piece_length, 0), end)
        hashes[starts] = (hashes[starts] + character) * np.uint64(_HASH_BASE)
        piece_ids = table.find(hashes[starts])
        piece_ids[-1, piece_ids[-1] < 0] = table.unknown_id
        if rules is not None:
            is_match = piece_ids >= 0
            candidates = piece_ids[is_match]
            piece_ids[is_match] = np.where(
                rules.stay_apart(backpointers[starts][is_match], candidates),
                candidates,
                -1,
            )
        path_scores = best_scores[starts] + table.scores[piece_ids]
        best_index = path_scores.argmax(axis=0), word_indices
        best_scores[end], backpointers[end] = (
            path_scores[best_index],
            piece_ids[best_index],
        )
    paths = np.full((word_length, num_words), -1, np.int32)
    ends = np.full(num_words, word_length)
    while len(word_indices):
        paths[ends - 1, word_indices] = piece_ids = backpointers[ends, word_indices]
        ends = ends - table.lengths[piece_ids]
        word_indices = word_indices[ends > 0]
        ends = ends[ends > 0]
    return paths


def segment(words: Ragged, table: PieceTable, rules: MergeRules | None) -> np.ndarray:
    """Segment words into pieces. Return the id of the piece ending at each character, or -1 if none ends there."""
    piece_ids = np.empty(len(words.values), np.int32)
    order = np.argsort(words.lengths, kind="stable")
    lengths = words.lengths[order]
    batch_offsets = np.union1d(
        run_offsets(lengths),
        run_offsets(lengths_to_offsets(lengths)[:-1] // _BATCH_CHARACTERS),
    )
    for start, stop in pairwise(batch_offsets.tolist()):
        positions = (
            words.offsets[order[start:stop]] + np.arange(lengths[start])[:, None]
        )
        piece_ids[positions] = _find_best_paths(words.values[positions], table, rules)
    return piece_ids
