"""Vectorized character shingling, MinHash LSH banding and exact Jaccard similarity for batches of lines."""

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from vitals.llm.arrays import (
    Ragged,
    code_points,
    concat_ranges,
    factorize,
    lengths_to_offsets,
    offsets_to_row_indices,
    mix64,
    text_slices,
)

_EMPTY_BIN = np.uint32(0xFFFFFFFF)
_EXACT_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Sized so that a block of text and its temporary arrays fit in the CPU cache.
_CACHE_BLOCK_BYTES = 1 << 16
# Buckets up to this size are compared pairwise, which is cheaper than dictionary-encoding their shingles first.
_SMALL_BUCKET_LINES = 12
# Above this size, it is worth pruning most pairs with a bitmap filter first.
_LARGE_BUCKET_LINES = 300
_BITS_PER_SHINGLE = 4


def _shingle_hashes(
    lines: pa.Array, size: int, multiplier: np.unsignedinteger
) -> Ragged:
    """Hash the `size` characters starting at each position. The last `size - 1` hashes of each line are invalid.

    Lines shorter than `size` are padded with newlines, so they produce exactly one shingle.
    """
    characters = code_points(lines).padded(size, ord("\n"))
    values = characters.values.astype(multiplier.dtype, copy=False)
    hashes = values * multiplier
    for shift in range(1, size):
        hashes[:-shift] += values[shift:]
        hashes *= multiplier
    return Ragged(hashes, characters.offsets)


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme: signatures of `bands * rows` MinHash values over shingles of `shingle` characters."""

    shingle: int = 5
    bands: int = 18
    rows: int = 6

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def signatures(self, lines: pa.Array) -> np.ndarray:
        """Compute one-permutation MinHash signatures: hash each shingle once into a bin and keep each bin's minimum."""
        num_bins = self.bands * self.rows
        minima = [
            self._bin_minima(lines[block], num_bins)
            for block in text_slices(lines, _CACHE_BLOCK_BYTES)
        ]
        return _densify_signatures(np.concatenate(minima), num_bins).reshape(
            len(lines), num_bins
        )

    def _bin_minima(self, lines: pa.Array, num_bins: int) -> np.ndarray:
        shingles = _shingle_hashes(lines, self.shingle, np.uint32(0x9E3779B1))
        hashes = shingles.values
        hashes ^= hashes >> 15
        hashes *= np.uint32(0x85EBCA6B)
        bin_indices = ((hashes >> 16) * np.uint32(num_bins)) >> 16
        bin_indices += np.repeat(
            np.arange(len(lines), dtype=np.uint32) * num_bins, shingles.lengths
        )
        hashes[shingles.offsets[1:, None] - np.arange(1, self.shingle)] = _EMPTY_BIN
        minima = np.full(len(lines) * num_bins, _EMPTY_BIN)
        np.minimum.at(minima, bin_indices.astype(np.intp), hashes)
        return minima

    def keys(self, lines: pa.Array) -> np.ndarray:
        """Return a 64-bit LSH bucket key for each line and band."""
        weights = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ).reshape(self.bands, self.rows)
        signatures = self.signatures(lines).reshape(-1, self.bands, self.rows)
        return mix64(np.einsum("lbr,br->lb", signatures, weights))


def _densify_signatures(minima: np.ndarray, num_bins: int) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its own random probe order (Shrivastava, 2017)."""
    probe_order = np.argsort(
        mix64(np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)).reshape(
            num_bins, num_bins
        ),
        axis=0,
    )
    dense = minima.copy()
    empty_indices = np.flatnonzero(minima == _EMPTY_BIN)
    bin_ids = empty_indices % num_bins
    for probe_offsets in probe_order - np.arange(num_bins):
        if not len(empty_indices):
            break
        dense[empty_indices] = fill_values = minima[
            empty_indices + probe_offsets[bin_ids]
        ]
        still_empty = np.flatnonzero(fill_values == _EMPTY_BIN)
        empty_indices = empty_indices[still_empty]
        bin_ids = bin_ids[still_empty]
    return dense


def shingle_sets(lines: pa.Array, size: int) -> Ragged:
    """Return the distinct shingle hashes of each line."""
    hashes = _shingle_hashes(lines, size, _EXACT_MULTIPLIER)
    invalid_positions = (hashes.offsets[1:, None] - np.arange(1, size)).ravel()
    codes, unique_hashes = factorize(np.delete(hashes.values, invalid_positions))
    _, pair_keys = factorize(
        np.delete(offsets_to_row_indices(hashes.offsets), invalid_positions)
        * len(unique_hashes)
        + codes
    )
    return Ragged(
        unique_hashes[pair_keys % len(unique_hashes)],
        np.searchsorted(pair_keys // len(unique_hashes), np.arange(len(lines) + 1)),
    )


def rarest_shingles(
    sets: Ragged, frequency: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Select each set's rarest shingles for prefix filtering (Xiao et al., 2008).

    Returns the line index and hash of each shingle in the probing prefix, and whether it is also in the shorter
    indexing prefix. Two sets that meet the threshold share one of these shingles, which is in the indexing prefix of
    the smaller set. This holds for any global ordering, so each shingle's `frequency` may be a rough estimate.
    """
    line_indices = offsets_to_row_indices(sets.offsets)
    sorted_hashes = sets.values[np.lexsort((sets.values, frequency, line_indices))]
    suffix_fraction = (
        sets.offsets[line_indices + 1] - np.arange(len(line_indices))
    ) / sets.lengths[line_indices] + 1e-9
    in_prefix = suffix_fraction >= threshold
    return (
        line_indices[in_prefix],
        sorted_hashes[in_prefix],
        suffix_fraction[in_prefix] >= 2 * threshold / (1 + threshold),
    )


def similar_lines(
    lines: pa.Array,
    bands: np.ndarray,
    components: np.ndarray,
    tile_offsets: np.ndarray,
    shingle: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return enough edges to connect the lines in each tile that share a band and meet the Jaccard threshold.

    The bands are rechecked here so that an edge does not depend on how two lines were assigned to the same tile.
    """
    hashes = _shingle_hashes(lines, shingle, _EXACT_MULTIPLIER)
    starts = hashes.offsets[:-1].tolist()
    ends = (hashes.offsets[1:] - (shingle - 1)).tolist()
    pairs = []
    for start, stop in pairwise(tile_offsets.tolist()):
        shingles = [
            hashes.values[starts[line] : ends[line]] for line in range(start, stop)
        ]
        num_lines = len(shingles)
        link_fn = (
            _link_small_bucket
            if num_lines <= _SMALL_BUCKET_LINES
            else (
                _connect_many
                if num_lines <= _LARGE_BUCKET_LINES
                else _link_large_bucket
            )
        )
        tile_pairs = link_fn(
            shingles, bands[start:stop], components[start:stop], threshold
        )
        pairs += [(start + a, start + b) for a, b in tile_pairs]
    return tuple(np.array(pairs, np.int64).reshape(-1, 2).T)


def _count_distinct(hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(hashes)
    return np.count_nonzero(sorted_hashes[1:] != sorted_hashes[:-1]) + 1


def _link_small_bucket(
    shingles: list[np.ndarray],
    bands: np.ndarray,
    components: np.ndarray,
    threshold: float,
) -> list[tuple[int, int]]:
    """Link similar lines by pairwise comparison, skipping pairs that are already in the same component."""
    sizes, labels, pairs = (
        [_count_distinct(line) for line in shingles],
        components.tolist(),
        [],
    )
    for a, b in combinations(range(len(shingles)), 2):
        if labels[a] != labels[b] and (bands[a] == bands[b]).any():
            union_size = _count_distinct(np.concatenate([shingles[a], shingles[b]]))
            if (sizes[a] + sizes[b] - union_size) / union_size >= threshold:
                pairs.append((a, b))
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    return pairs


def _encode_shingle_sets(shingles: list[np.ndarray]) -> tuple[Ragged, int]:
    """Dictionary-encode each line's distinct shingles. Return the zero-based codes and the vocabulary size."""
    codes, unique_hashes = factorize(np.concatenate(shingles))
    positions = np.arange(len(codes))
    last_seen = np.empty(len(unique_hashes), np.int64)
    sets = []
    for start, stop in pairwise(
        lengths_to_offsets([len(line) for line in shingles]).tolist()
    ):
        line_codes = codes[start:stop]
        last_seen[line_codes] = positions[start:stop]
        sets.append(line_codes[last_seen[line_codes] == positions[start:stop]])
    return Ragged(
        np.concatenate(sets), lengths_to_offsets([len(line) for line in sets])
    ), len(unique_hashes)


def _candidate_mask(sets: Ragged, threshold: float) -> np.ndarray:
    """Flag the lines whose Jaccard upper bound meets the threshold.

    The bound assumes that the smallest set contains every shingle that the line shares with any other line.
    """
    max_overlap = np.add.reduceat(
        (np.bincount(sets.values) > 1)[sets.values], sets.offsets[:-1], dtype=np.int32
    )
    return (
        max_overlap / (sets.lengths + np.maximum(sets.lengths.min() - max_overlap, 0))
        >= threshold
    )


def _connect_many(
    shingles: list[np.ndarray],
    bands: np.ndarray,
    components: np.ndarray,
    threshold: float,
) -> list[tuple[int, int]]:
    """Link similar lines by graph traversal. Only unvisited lines are compared, so near-duplicates take one pass."""
    sets, vocab_size = _encode_shingle_sets(shingles)
    in_current = np.zeros(vocab_size, np.int32)
    is_candidate = _candidate_mask(sets, threshold)
    unvisited = is_candidate.nonzero()[0]
    sizes = sets.lengths[is_candidate]
    flat_codes = sets.values[is_candidate.repeat(sets.lengths)]
    pairs, frontier = [], []
    while len(unvisited) > (0 if frontier else 1):
        if frontier:
            line = frontier.pop()
        else:
            line, unvisited, flat_codes, sizes = (
                unvisited[0],
                unvisited[1:],
                flat_codes[sizes[0] :],
                sizes[1:],
            )
        line_codes = sets[line]
        in_current[line_codes] = 1
        overlap = np.add.reduceat(
            in_current[flat_codes], sizes.cumsum() - sizes, dtype=np.int32
        )
        in_current[line_codes] = 0
        is_neighbor = (overlap / (len(line_codes) + sizes - overlap) >= threshold) & (
            bands[unvisited] == bands[line]
        ).any(axis=1)
        is_neighbor |= components[unvisited] == components[line]
        if neighbors := unvisited[is_neighbor].tolist():
            pairs += [(line, neighbor) for neighbor in neighbors]
            frontier += neighbors
            unvisited = unvisited[~is_neighbor]
            flat_codes = flat_codes[np.repeat(~is_neighbor, sizes)]
            sizes = sizes[~is_neighbor]
    return pairs


def _parity_bitmaps(sets: Ragged) -> np.ndarray:
    """Build one bitmap per set, stored as a column of 64-bit words, in which each shingle toggles one bit.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the size of the sets'
    symmetric difference.
    """
    num_bits = 64 * (_BITS_PER_SHINGLE * len(sets.values) // len(sets) // 64 + 1)
    bitmaps = [
        np.packbits(np.bincount(sets[line] % num_bits, minlength=num_bits) & 1 == 1)
        for line in range(len(sets))
    ]
    return np.stack([bitmap.view(np.uint64) for bitmap in bitmaps], axis=1)


def _link_large_bucket(
    shingles: list[np.ndarray],
    bands: np.ndarray,
    components: np.ndarray,
    threshold: float,
) -> list[tuple[int, int]]:
    """Compare lines outside the largest component with all others, verifying only pairs that pass the bitmap filter."""
    sets, vocab_size = _encode_shingle_sets(shingles)
    labels = factorize(components)[0]
    is_candidate = _candidate_mask(sets, threshold)
    in_largest = labels == np.bincount(labels).argmax()
    probe_lines = np.flatnonzero(is_candidate & ~in_largest)
    order = np.concatenate([probe_lines, np.flatnonzero(is_candidate & in_largest)])
    sizes = sets.lengths[order]
    labels = labels[order]
    bitmaps = _parity_bitmaps(sets).take(order, axis=1)
    in_current = np.zeros(vocab_size, np.int32)
    pairs = []
    for i, line in enumerate(probe_lines.tolist()):
        hamming = np.bitwise_count(bitmaps[:, i:] ^ bitmaps[:, i, None]).sum(
            axis=0, dtype=np.int32
        )
        size_sums = sizes[i:] + sizes[i]
        candidates = i + np.flatnonzero(
            ((size_sums - hamming) / (size_sums + hamming) >= threshold)
            & (labels[i:] != labels[i])
        )
        candidates = candidates[(bands[order[candidates]] == bands[line]).any(axis=1)]
        if not len(candidates):
            continue
        flat_codes = sets.values[
            concat_ranges(sets.offsets[order[candidates]], sizes[candidates])
        ]
        in_current[sets[line]] = 1
        overlap = np.add.reduceat(
            in_current[flat_codes],
            lengths_to_offsets(sizes[candidates])[:-1],
            dtype=np.int32,
        )
        in_current[sets[line]] = 0
        matches = candidates[
            overlap / (sizes[i] + sizes[candidates] - overlap) >= threshold
        ]
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        pairs += [
            (line, neighbor) for neighbor in order[matches[first_indices]].tolist()
        ]
        labels[np.isin(labels, matched_labels)] = labels[i]
    return pairs
