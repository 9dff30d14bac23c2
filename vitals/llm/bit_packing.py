"""Bit packing of fixed-width integers, stored contiguously with the least significant bit first.

A group of eight values occupies exactly `bit_width` bytes, so each of the eight lanes has the same offset in every
group and can be read or written across all groups with vectorised operations.
"""

import numpy as np

from vitals.llm.arrays import sliding_uint64

LANES = 8


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every token id in a vocabulary."""
    return max((vocabulary_size - 1).bit_length(), 1)


def packed_size(count: int, bit_width: int) -> int:
    return -(-count * bit_width // 8)


def pack_bits(values: np.ndarray, bit_width: int) -> np.ndarray:
    """Pack values into a byte array using `bit_width` bits each, up to a width of 32."""
    if len(values) and not 0 <= values.min() <= int(values.max()) < 1 << bit_width:
        raise ValueError(f"A value does not fit into {bit_width} bits.")
    packed = np.zeros((-(-len(values) // LANES), bit_width), np.uint8)
    for lane in range(LANES):
        byte_offset, shift = divmod(lane * bit_width, 8)
        shifted = (
            (values[lane::LANES].astype("<u8") << np.uint64(shift))
            .view(np.uint8)
            .reshape(-1, 8)
        )
        for byte_index in range(-(-(shift + bit_width) // 8)):
            packed[: len(shifted), byte_offset + byte_index] |= shifted[:, byte_index]
    return packed.ravel()[: packed_size(len(values), bit_width)]


def unpack_bits(data: bytes, count: int, bit_width: int) -> np.ndarray:
    """Unpack the first `count` values from packed bytes as little-endian unsigned 32-bit integers."""
    if len(data) < packed_size(count, bit_width):
        raise ValueError(
            f"{len(data)} bytes cannot hold {count} values of {bit_width} bits."
        )
    words = sliding_uint64(np.frombuffer(data, np.uint8))
    values = np.empty(count, "<u4")
    for lane in range(LANES):
        byte_offset, shift = divmod(lane * bit_width, 8)
        lane_values = values[lane::LANES]
        lane_values[:] = (
            words[byte_offset::bit_width][: len(lane_values)] >> np.uint64(shift)
        ) & np.uint64((1 << bit_width) - 1)
    return values
