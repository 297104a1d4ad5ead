"""Per-worker cache of encoded text chunks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hopgraph.llm.batches import get_bytes_and_offsets
from hopgraph.llm.byte_ranges import ByteRanges


class ChunkCache:
    """Caches the encodings of the first `capacity` chunks of up to `max_bytes` bytes.

    Entries are stored in flat arrays to avoid a Python object per chunk. A lookup binary-searches the sorted hashes,
    then compares bytes to rule out a hash collision. An empty chunk has an empty encoding.
    """

    def __init__(self, capacity: int, max_bytes: int):
        self._capacity = capacity
        self._max_bytes = max_bytes
        # Store the empty chunk as a sentinel under the maximum hash, so every search returns a valid index.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)
        self._chunks = self._encodings = pa.array([b""], pa.binary())

    def __len__(self) -> int:
        return len(self._rows) - 1

    def encodings(self, chunks: pa.Array, encode: Callable[[bytes], bytes]) -> pa.Array:
        """Return the encoding of each of the distinct `chunks`, calling `encode` only on cache misses."""
        data, offsets = get_bytes_and_offsets(chunks)
        hashes = ByteRanges(data, offsets[:-1], np.diff(offsets)).xxh64()
        rows = self._rows[np.searchsorted(self._hashes, hashes)]
        is_miss = pc.not_equal(self._chunks.take(rows), chunks)
        misses = chunks.filter(is_miss)
        encoded = pa.array(
            [encode(chunk) for chunk in misses.to_numpy(zero_copy_only=False)],
            pa.binary(),
        )
        self._remember(misses, encoded, hashes[is_miss.to_numpy(zero_copy_only=False)])
        return pc.replace_with_mask(self._encodings.take(rows), is_miss, encoded)

    def _remember(
        self, chunks: pa.Array, encodings: pa.Array, hashes: np.ndarray
    ) -> None:
        to_cache = np.flatnonzero(
            pc.binary_length(chunks).to_numpy() <= self._max_bytes
        )[: self._capacity - len(self)]
        if len(to_cache):
            to_cache = to_cache[np.argsort(hashes[to_cache])]
            insert_positions = np.searchsorted(self._hashes, hashes[to_cache])
            self._hashes = np.insert(self._hashes, insert_positions, hashes[to_cache])
            self._rows = np.insert(
                self._rows,
                insert_positions,
                len(self._chunks) + np.arange(len(to_cache)),
            )
            self._chunks = pa.concat_arrays([self._chunks, chunks.take(to_cache)])
            self._encodings = pa.concat_arrays(
                [self._encodings, encodings.take(to_cache)]
            )
            # Arrow's memory pool would otherwise retain the pages of the replaced arrays.
            pa.default_memory_pool().release_unused()
