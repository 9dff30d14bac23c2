"""Plan a Hamming-distance join using the generalized pigeonhole principle (Qin et al., 2018).

The 64 bits are split into parts, each with a radius, such that the sum of the radii plus the number of parts exceeds
the maximum distance. Any two fingerprints within that distance are then within the radius on at least one part. Every
such plan finds all pairs; corpus statistics are only used to choose the cheapest one.
"""

from dataclasses import dataclass
from functools import cache, reduce
from itertools import combinations
from math import comb, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from vitals.llm.frames import sum_batch_counts

_BITS = 64
_GROUP_BITS = 8
_GROUPS = _BITS // _GROUP_BITS
_VALUES = 1 << _GROUP_BITS
# Approximate cost of shuffling one probe, relative to verifying one candidate.
_PROBE_COST = 200


@dataclass(frozen=True)
class Part:
    """A subset of bit positions and the maximum Hamming distance a candidate may have on them."""

    bits: tuple[int, ...]
    radius: int

    def flips(self) -> list[int]:
        """Return every XOR mask that flips at most `radius` of this part's bits."""
        return [
            _mask(flipped_bits)
            for num_flips in range(self.radius + 1)
            for flipped_bits in combinations(self.bits, num_flips)
        ]


def _mask(bits: tuple[int, ...]) -> int:
    return sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits)


def _bit_matrix(fingerprints: pa.Array) -> np.ndarray:
    return np.unpackbits(
        fingerprints.to_numpy().view(np.uint8), bitorder="little"
    ).reshape(-1, _BITS)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_fingerprints: int
) -> np.ndarray:
    """Cluster bit positions into groups of eight, given how often each pair of bits is set in the same fingerprint.

    Greedily picks the bit most correlated with the last few chosen. This concentrates the skew in a few parts, which
    can then be given a small radius, and keeps the others selective.
    """
    mean = np.diag(cooccurrence) / max(num_fingerprints, 1)
    std = np.sqrt(mean * (1 - mean)) + 1e-12
    correlation = np.abs(
        cooccurrence / max(num_fingerprints, 1) - np.outer(mean, mean)
    ) / np.outer(std, std)
    np.fill_diagonal(correlation, 0)
    order = [int(correlation.sum(axis=0).argmax())]
    while len(order) < _BITS:
        affinity = correlation[order[-_GROUP_BITS:]].sum(axis=0)
        affinity[order] = -1
        order.append(int(affinity.argmax()))
    return np.array(order).reshape(_GROUPS, _GROUP_BITS)


def _distance_distribution(histogram: np.ndarray) -> np.ndarray:
    """Compute the distribution of pairwise Hamming distances within one bit group from its value histogram."""
    probabilities = histogram / max(histogram.sum(), 1)
    distances = np.bitwise_count(
        np.bitwise_xor.outer(np.arange(_VALUES), np.arange(_VALUES))
    )
    return np.bincount(
        distances.ravel(), np.outer(probabilities, probabilities).ravel()
    )


def allocate_parts(
    groups: np.ndarray, histograms: np.ndarray, max_distance: int, max_parts: int
) -> tuple[Part, ...]:
    """Find the lowest-cost parts and radii by dynamic programming. Each part is a contiguous range of bit groups.

    A part's cost covers one fingerprint's probes plus its expected candidates, assuming the groups are independent.
    """
    num_fingerprints = int(histograms[0].sum())
    distributions = [_distance_distribution(histogram) for histogram in histograms]

    def estimate_cost(start: int, stop: int, radius: int) -> float:
        num_probes = sum(
            comb((stop - start) * _GROUP_BITS, num_flips)
            for num_flips in range(radius + 1)
        )
        return (
            _PROBE_COST * (num_probes + 1)
            + num_fingerprints
            * reduce(np.convolve, distributions[start:stop])[: radius + 1].sum()
        )

    @cache
    def find_best_plan(
        start: int, radius_budget: int, parts_left: int
    ) -> tuple[float, tuple[Part, ...]]:
        """Return the lowest cost and its parts for `groups[start:]`. A part of radius `r` uses `r + 1` of the budget."""
        if radius_budget == 0:
            return 0.0, ()
        if start == len(groups) or parts_left == 0:
            return inf, ()
        options = [find_best_plan(start + 1, radius_budget, parts_left)]
        for stop in range(start + 1, len(groups) + 1):
            bits = tuple(groups[start:stop].ravel().tolist())
            for radius in range(radius_budget):
                rest_cost, rest_parts = find_best_plan(
                    stop, radius_budget - radius - 1, parts_left - 1
                )
                options.append(
                    (
                        estimate_cost(start, stop, radius) + rest_cost,
                        (Part(bits, radius), *rest_parts),
                    )
                )
        return min(options, key=lambda option: option[0])

    return find_best_plan(0, max_distance + 1, max_parts)[1]


def plan_search(
    fingerprints: DataFrame, max_distance: int, max_parts: int
) -> tuple[Part, ...]:
    """Choose parts and radii from bit statistics over all rows of a single-column DataFrame of distinct fingerprints."""

    def count_cooccurrences(batch: pa.Array) -> np.ndarray:
        bits = _bit_matrix(batch).astype(np.float64)
        return np.append((bits.T @ bits).ravel(), len(bits)).astype(np.int64)

    *cooccurrence, num_fingerprints = sum_batch_counts(
        fingerprints, count_cooccurrences, _BITS * _BITS + 1
    )
    groups = group_correlated_bits(
        np.reshape(cooccurrence, (_BITS, _BITS)), num_fingerprints
    )

    def count_group_values(batch: pa.Array) -> np.ndarray:
        values = np.packbits(_bit_matrix(batch)[:, groups.ravel()], axis=1)
        return np.bincount(
            (values + np.arange(_GROUPS) * _VALUES).ravel(), minlength=_GROUPS * _VALUES
        )

    histograms = sum_batch_counts(
        fingerprints, count_group_values, _GROUPS * _VALUES
    ).reshape(_GROUPS, _VALUES)
    return allocate_parts(groups, histograms, max_distance, max_parts)


def generate_probes(fingerprints: DataFrame, parts: tuple[Part, ...]) -> DataFrame:
    """For each fingerprint (`node`) and part, emit its own bucket (`resident`) and probes of buckets within the radius.

    Of two different masked values, only the larger probes the smaller, which finds every pair with half the probes.
    """
    masks, flips = zip(
        *((_mask(part.bits), flip) for part in parts for flip in part.flips()),
        strict=True,
    )
    array_literals = [
        f"array({', '.join(f'{value}L' for value in values)})"
        for values in (masks, flips)
    ]
    exploded_df = fingerprints.toDF("node").selectExpr(
        "node", f"inline(arrays_zip({', '.join(array_literals)})) AS (mask, flip)"
    )
    masked_value = col("node").bitwiseAND(col("mask"))
    probe_value = masked_value.bitwiseXOR(col("flip"))
    bucket = xxhash64("mask", probe_value).alias("bucket")
    return exploded_df.filter(probe_value <= masked_value).select(
        bucket, "node", (col("flip") == 0).alias("resident")
    )
