"""One shard of an exact Jaccard similarity index that exploits set relations (Wang, Qin, Lin, Zhang and Chang, 2017).

All sets use the same token order, rarest first. Tokens unique to one set sort first and are only counted, so a set is
represented by its `size` and its shared `tokens`. A token's *suffix length* is the number of tokens in the set from
that token onwards. The overlap of two sets cannot exceed the suffix length of their first common token in either set.
"""

from fractions import Fraction

import numpy as np

from vitals.llm.arrays import (
    Ragged,
    concat_ranges,
    find_sorted,
    offsets_to_row_indices,
    run_offsets,
)


def min_overlap(size_sums: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap for two sets to meet the Jaccard threshold, given the sum of their sizes."""
    return -(
        -size_sums
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


class SkipIndex:
    """Inverted index for finding the indexed sets that are similar to a query set.

    Each posting list has one block per set size, sorted by the token's position in the set. The position filter can
    therefore skip the rest of a block at the first entry that fails, and the length filter can skip whole blocks.
    """

    def __init__(self, sets: Ragged, sizes: np.ndarray, threshold: Fraction) -> None:
        self._sizes, self._threshold = sizes, threshold
        set_ids = offsets_to_row_indices(sets.offsets)
        suffix_lengths = sets.offsets[set_ids + 1] - np.arange(len(set_ids))
        self._tokens, token_ids = np.unique(sets.values, return_inverse=True)
        token_order = np.argsort(token_ids)
        self._holders = Ragged(
            set_ids[token_order], run_offsets(token_ids[token_order])
        )

        in_prefix = (
            suffix_lengths * threshold.denominator
            >= sizes[set_ids] * threshold.numerator
        )
        set_ids = set_ids[in_prefix]
        token_ids = token_ids[in_prefix]
        self._stride = int(sizes.max()) + 1
        self._blocks, block_ids = np.unique(
            token_ids * self._stride + sizes[set_ids], return_inverse=True
        )
        entries = block_ids * self._stride + sizes[set_ids] - suffix_lengths[in_prefix]
        order = np.argsort(entries)
        self._entries = entries[order]
        self._residents = set_ids[order]

        self._answered = np.empty(0, np.int64), np.zeros(len(sizes), np.int64)

    def candidates(self, tokens: np.ndarray, size: int) -> np.ndarray:
        """Return the indexed sets that pass the prefix, length and position filters for the query set."""
        numerator, denominator = self._threshold.as_integer_ratio()
        min_size = -(-size * numerator // denominator)
        token_ids = find_sorted(
            self._tokens, tokens[: max(len(tokens) - min_size + 1, 0)]
        )
        suffix_lengths = len(tokens) - np.flatnonzero(token_ids >= 0)
        max_sizes = np.minimum(
            suffix_lengths * (numerator + denominator) // numerator - size,
            self._stride - 1,
        )
        starts = token_ids[token_ids >= 0] * self._stride
        blocks = _positions_in_ranges(
            self._blocks, starts + min_size, starts + max_sizes
        )
        sizes = self._blocks[blocks] % self._stride
        last_position = sizes - min_overlap(size + sizes, self._threshold)
        entries = _positions_in_ranges(
            self._entries, blocks * self._stride, blocks * self._stride + last_position
        )
        return np.flatnonzero(np.bincount(self._residents[entries]))

    def _holding(self, token_ids: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._holders.take(token_ids).values, minlength=len(self._sizes)
        )

    def overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Return the exact overlap of the query set with every indexed set.

        If the query is close to the last one that was computed in full, the cached overlaps are adjusted
        incrementally. Only the posting lists of the tokens that differ between the two queries are read.
        """
        token_ids = find_sorted(self._tokens, tokens)
        token_ids, (cached_ids, cached_overlaps) = (
            token_ids[token_ids >= 0],
            self._answered,
        )
        added = np.setdiff1d(token_ids, cached_ids, True)
        removed = np.setdiff1d(cached_ids, token_ids, True)
        if len(added) + len(removed) < len(token_ids):
            return cached_overlaps + self._holding(added) - self._holding(removed)
        self._answered = token_ids, self._holding(token_ids)
        return self._answered[1]

    def similar(self, tokens: np.ndarray, size: int, mask: np.ndarray) -> np.ndarray:
        """Return the indexed sets selected by `mask` whose Jaccard similarity to the query meets the threshold."""
        set_ids = self.candidates(tokens, size)
        if not len(set_ids := set_ids[mask[set_ids]]):
            return set_ids
        return set_ids[
            self.overlaps(tokens)[set_ids]
            >= min_overlap(size + self._sizes[set_ids], self._threshold)
        ]


def _positions_in_ranges(
    keys: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> np.ndarray:
    """Return the positions of the sorted keys that fall within each pair of inclusive bounds."""
    starts = np.searchsorted(keys, lower_bounds)
    return concat_ranges(
        starts, np.maximum(np.searchsorted(keys, upper_bounds, "right") - starts, 0)
    )
