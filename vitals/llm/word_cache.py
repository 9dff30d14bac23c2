"""Cache token ids by word, since a small set of words makes up most of a corpus."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitals.llm.arrays import Ragged


class WordCache:
    """Caches the token ids of each distinct word, until the cached words and ids reach `max_bytes`."""

    def __init__(
        self, encode: Callable[[Ragged], Ragged], max_bytes: int = 48 << 20
    ) -> None:
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, words: Ragged) -> Ragged:
        """Return the 32-bit token ids of each word, encoding only the cache misses."""
        inverse_indices, distinct_words = words.distinct()
        match_indices = (
            pc.index_in(self._words, value_set=distinct_words.to_binary())
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        ids = pa.concat_arrays([self._ids, self._encode(new_words).to_binary()])
        if self._words.nbytes + new_words.values.nbytes + ids.nbytes <= self._max_bytes:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words.to_binary()]),
                ids,
            )
        # Release freed buffers: the arrays grow on every call, so the allocator could never reuse the smaller ones.
        pa.default_memory_pool().release_unused()
        return Ragged.from_binary(ids.take(cache_indices[inverse_indices]), np.int32)
