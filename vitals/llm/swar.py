"""Count and locate units of UTF-8 text eight bytes at a time, using SWAR (SIMD within a register) on 64-bit words.

A byte is *marked* by setting its high bit. A rule takes the words and the same words shifted by one byte, and returns a
mask that marks the last byte of each unit. The text is never decoded, and no per-character array is allocated.
"""

from collections.abc import Callable

import numpy as np

from vitals.llm.arrays import Ragged, lengths_to_offsets

UnitRule = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _broadcast_byte(value: int) -> np.uint64:
    return np.uint64(value * 0x0101010101010101)


_ONES, _LOW_BITS, _MARKS = (_broadcast_byte(value) for value in (0x01, 0x7F, 0x80))


def _letter_mask(words: np.ndarray) -> np.ndarray:
    """Mark the ASCII letters, in either case.

    Sums of seven-bit values cannot carry into the next byte, so the high bit of each sum acts as a comparison.
    """
    lowercased = (words | _broadcast_byte(0x20)) & _LOW_BITS
    at_least_a, above_z = (
        lowercased + _broadcast_byte(0x80 - bound) for bound in (ord("a"), ord("z") + 1)
    )
    return at_least_a & ~above_z & ~words & _MARKS


def character_ends(words: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Mark the last byte of each code point, i.e. every byte not followed by a continuation byte (10xxxxxx)."""
    return (~following | following << 1) & _MARKS


def token_ends(words: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Mark the last byte of each token. A token is a run of ASCII letters or any other single code point."""
    return character_ends(words, following) & ~(
        _letter_mask(words) & _letter_mask(following)
    )


def line_ends(words: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Mark each line feed, which counts as the last byte of its line."""
    difference = words ^ _broadcast_byte(ord("\n"))
    return ~((difference & _LOW_BITS) + _LOW_BITS | difference) & _MARKS


class UnitEnds:
    """Rank/select index of the unit boundaries in a batch of texts. Byte and unit indices are global and zero-based."""

    def __init__(self, texts: Ragged, rule: UnitRule) -> None:
        padded = np.zeros(len(texts.values) // 8 + 2, "<u8")
        padded.view(np.uint8)[: len(texts.values)] = texts.values
        self._marks = rule(padded[:-1], padded[:-1] >> 8 | padded[1:] << 56)
        self._marks.view(np.uint8)[texts.offsets[texts.offsets > 0] - 1] = 0x80
        self._before = lengths_to_offsets(np.bitwise_count(self._marks))

    def units_within(self, byte_counts: np.ndarray) -> np.ndarray:
        """Return the number of units that end within the first `byte_counts` bytes."""
        word_index, byte_index = np.divmod(byte_counts, 8)
        prefix_mask = (np.uint64(1) << 8 * byte_index.astype(np.uint64)) - np.uint64(1)
        return self._before[word_index] + np.bitwise_count(
            self._marks[word_index] & prefix_mask
        )

    def bytes_of(self, unit_counts: np.ndarray) -> np.ndarray:
        """Return the length in bytes of the first `unit_counts` units.

        A binary search of the cumulative counts finds the word. One multiplication then computes the per-byte prefix
        sums of its marks, and one subtraction marks the bytes whose prefix sum is still below the target.
        """
        last_unit = np.maximum(unit_counts - 1, 0)
        word_index = np.searchsorted(self._before[:-1], last_unit, "right") - 1
        prefix_sums = (self._marks[word_index] >> 7) * _ONES
        below_target = (
            (last_unit - self._before[word_index]).astype(np.uint64) * _ONES | _MARKS
        ) - prefix_sums & _MARKS
        return np.where(
            unit_counts > 0, 8 * word_index + np.bitwise_count(below_target) + 1, 0
        )
