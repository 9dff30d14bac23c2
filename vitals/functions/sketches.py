"""Approximate aggregates backed by mergeable sketches, whose state stays small regardless of group size."""

from collections.abc import Mapping

# 2^14 registers give a standard error of 0.8%, and near-exact counts at low cardinality.
_HLL_PRECISION = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 500


def approx_distinct(value: str) -> str:
    """Return an aggregate expression that estimates the distinct count using HyperLogLog."""
    return f"hll_sketch_estimate(hll_sketch_agg({value}, {_HLL_PRECISION}))"


def approx_percentiles(value: str, quantiles: Mapping[str, float]) -> dict[str, str]:
    """Return one named aggregate per quantile. They share a sketch, so results are observed values and monotonic."""
    sketch = f"percentile_approx({value}, array({', '.join(map(str, quantiles.values()))}), {_PERCENTILE_ACCURACY})"
    return {name: f"{sketch}[{index}]" for index, name in enumerate(quantiles)}
