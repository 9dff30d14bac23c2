"""Flat NumPy representations of text batches, for vectorised processing without per-word Python loops."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    @classmethod
    def from_binary(
        cls, array: pa.Array, dtype: np.dtype | type = np.uint8
    ) -> "Ragged":
        """Build from an Arrow string or binary array, viewing its bytes as `dtype`. Nulls become empty rows."""
        array = array.cast(pa.large_binary())
        array = array.fill_null(b"") if array.null_count else array
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, array: pa.Array) -> "Ragged":
        """Build from an Arrow list array. Null lists become empty rows and null elements are dropped."""
        elements = array.flatten()
        offsets = lengths_to_offsets(
            pc.list_value_length(array).fill_null(0).to_numpy()
        )
        non_null_counts = row_sums(
            elements.is_valid().to_numpy(zero_copy_only=False), offsets
        )
        return cls(elements.drop_null().to_numpy(), lengths_to_offsets(non_null_counts))

    def to_binary(self) -> pa.Array:
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def take(self, indices: np.ndarray) -> "Ragged":
        return self.from_binary(self.to_binary().take(indices), self.values.dtype)

    def distinct(self) -> tuple[np.ndarray, "Ragged"]:
        """Dictionary-encode the rows, returning each row's code and the distinct rows."""
        encoded = self.to_binary().dictionary_encode()
        return encoded.indices.to_numpy(), self.from_binary(
            encoded.dictionary, self.values.dtype
        )

    def padded(self, min_length: int, fill_value: int) -> "Ragged":
        """Right-pad rows shorter than `min_length` with `fill_value`."""
        pad_widths = np.maximum(min_length - self.lengths, 0)
        if not pad_widths.any():
            return self
        values = np.insert(
            self.values, np.repeat(self.offsets[1:], pad_widths), fill_value
        )
        return type(self)(values, lengths_to_offsets(self.lengths + pad_widths))

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate each group of consecutive rows, delimited by `group_offsets`, into one row."""
        return type(self)(self.values, self.offsets[group_offsets])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values of each row."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each value, and the distinct values in order of first appearance."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def find_sorted(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(queries.shape, -1)
    positions = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    return np.where(sorted_keys[positions] == queries, positions, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian 64-bit integer starting at each byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text. Texts must not be null."""
    concatenated = str(Ragged.from_binary(texts).values.data, "utf-8")
    lengths = pc.utf8_length(texts).to_numpy()
    return Ragged(
        np.frombuffer(concatenated.encode("utf-32-le"), np.uint32),
        lengths_to_offsets(lengths),
    )


def is_space(values: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace. Values must be unsigned."""
    return (values == 0x20) | (values - 0x09 <= 0x0D - 0x09)


def run_spans(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values. Runs never cross row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def split_runs(rows: Ragged, mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the runs of values where `mask` is true, such as words or lines, and the offsets that group them by row."""
    starts, ends = run_spans(mask, rows.offsets)
    return Ragged(
        rows.values[mask], lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, rows.offsets)


def split_at_boundaries(
    rows: Ragged, split_after: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Like `split_runs`, but keep every value: `split_after[i]` marks a boundary between values `i` and `i + 1`."""
    is_boundary = np.zeros(len(rows.values) + 1, bool)
    is_boundary[1:-1] = split_after
    is_boundary[rows.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return Ragged(rows.values, offsets), np.searchsorted(offsets, rows.offsets)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices covering all rows, each exceeding `limit` by at most the size of its last row."""
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return slices of about `target_bytes` each, to bound the size of the caller's temporary arrays."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)
