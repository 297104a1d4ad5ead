"""A NumPy-backed open-addressing hash table that interns the word n-grams in a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hopgraph.llm.batches import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from hopgraph.llm.byte_ranges import ByteRanges

_EMPTY_SLOT = -1
_SPACE = ord(" ")
# Digits, letters and non-ASCII bytes are word characters, with A-Z lowercased. All other bytes map to a space.
_CASE_FOLD_TABLE = np.array(
    [
        (
            byte
            if byte > 127
            else ord(chr(byte).lower()) if chr(byte).isalnum() else _SPACE
        )
        for byte in range(256)
    ],
    np.uint8,
)


class NgramTable:
    """Hash table with a slot, `bucket` and `count` for each distinct n-gram of 1 to `max_words` words in `texts`.

    `slots` holds the slot of every occurrence, grouped by text according to `offsets`. Lookup uses linear probing from
    the n-gram's XXH64 hash, and also compares bytes to rule out hash collisions.
    """

    def __init__(self, texts: pa.Array, max_words: int, n_buckets: int):
        self._grams, self.offsets, self.n_words = _extract_ngrams(texts, max_words)
        capacity = 2 << len(self._grams).bit_length()
        self._key = np.empty(capacity, np.uint64)
        self._tenant = np.full(capacity, _EMPTY_SLOT, np.int32)
        self.slots = self._intern(self._grams.xxh64())
        self.count = np.bincount(self.slots, minlength=capacity)
        self.used = np.flatnonzero(self._tenant != _EMPTY_SLOT)
        self.bucket = np.zeros(capacity, np.uint32)
        self.bucket[self.used] = self._grams.crc32(self._tenant[self.used]) % n_buckets
        self._n_buckets = n_buckets

    def bucket_counts(self) -> np.ndarray:
        """Return the number of n-gram occurrences in each bucket."""
        return np.bincount(
            self.bucket[self.used], self.count[self.used], self._n_buckets
        ).astype(np.int64)

    def totals(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum the integer `bucket_values` over each text's n-gram occurrences."""
        return np.diff(
            lengths_to_offsets(bucket_values.take(self.bucket.take(self.slots)))[
                self.offsets
            ]
        )

    def _intern(self, keys: np.ndarray) -> np.ndarray:
        """Assign a slot to every occurrence using vectorised linear probing.

        When several occurrences reach the same empty slot, one is inserted and the rest are compared against it.
        """
        slot_mask = len(self._key) - 1
        slots = np.empty(len(keys), np.int64)
        pending = np.arange(len(keys))
        probe_slots = (keys & slot_mask).view(np.int64)
        while len(pending):
            slots[pending] = probe_slots
            to_insert = np.flatnonzero(self._tenant[probe_slots] == _EMPTY_SLOT)
            self._tenant[probe_slots[to_insert]] = pending[to_insert]
            stored_ids = self._tenant[probe_slots]
            is_resolved = stored_ids == pending
            self._key[probe_slots[is_resolved]] = keys[is_resolved]
            hash_matches = np.flatnonzero(
                ~is_resolved & (self._key[probe_slots] == keys)
            )
            is_resolved[hash_matches] = self._grams.are_equal(
                pending[hash_matches], stored_ids[hash_matches]
            )
            unresolved = np.flatnonzero(~is_resolved)
            pending = pending[unresolved]
            keys = keys[unresolved]
            probe_slots = probe_slots[unresolved] + 1 & slot_mask
        return slots


def _extract_ngrams(
    texts: pa.Array, max_words: int
) -> tuple[ByteRanges, np.ndarray, np.ndarray]:
    """Return the n-grams as byte ranges over space-terminated words, plus per-text offsets and word counts."""
    data, byte_offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    data = _CASE_FOLD_TABLE.take(data)
    in_word = data != _SPACE
    word_boundaries = np.flatnonzero(in_word != np.roll(in_word, 1))
    word_offsets = np.searchsorted(word_boundaries[::2], byte_offsets)
    word_starts = lengths_to_offsets(word_boundaries[1::2] - word_boundaries[::2] + 1)
    in_word[word_boundaries[1::2]] = True

    n_words = np.diff(word_offsets)
    ngram_counts = np.maximum(n_words[:, None] - np.arange(max_words), 0)
    first_words = concat_ranges(
        np.repeat(word_offsets[:-1], max_words), ngram_counts.ravel()
    )
    orders = np.repeat(
        np.tile(np.arange(1, max_words + 1), len(texts)), ngram_counts.ravel()
    )
    starts = word_starts[first_words]
    ngrams = ByteRanges(
        data[in_word], starts, word_starts[first_words + orders] - starts - 1
    )
    return ngrams, lengths_to_offsets(ngram_counts.sum(axis=1)), n_words
