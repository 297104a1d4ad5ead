"""Vectorised hashing and comparison of many ranges of one byte array, avoiding a Python call per range.

Short ranges are batched by length and processed one lane or byte at a time. Only ranges of `LONG_RANGE_BYTES` or more
are passed to the hash libraries individually, where the call overhead is small relative to the hashing cost.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
from xxhash import xxh64_intdigest

from hopgraph.llm.batches import lengths_to_offsets

LONG_RANGE_BYTES = 32
# XXH64 consumes its input in stripes of this many bytes, four lanes each, before processing the remainder.
_STRIPE_BYTES = 32
# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
# CRC is linear, so it can be precomputed: row k holds each byte's contribution when k more bytes follow it.
_CRC_TERMS = np.array(
    [
        [
            zlib.crc32(bytes([byte]) + bytes(k)) ^ zlib.crc32(bytes(k + 1))
            for byte in range(256)
        ]
        for k in range(LONG_RANGE_BYTES)
    ],
    np.uint32,
)


class ByteRanges:
    """Possibly overlapping ranges of the byte array `data`, defined by `starts` and `lengths`."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.starts, self.lengths = starts, lengths
        self._raw = data.tobytes() + bytes(8)
        self._bytes = np.frombuffer(self._raw, np.uint8)
        # Strided view that reads the eight bytes at each offset as a little-endian uint64.
        self._lanes = np.ndarray(len(data) + 1, "<u8", self._raw, strides=1)

    def __len__(self) -> int:
        return len(self.starts)

    def xxh64(self, seed: int = 0, long: int = LONG_RANGE_BYTES) -> np.ndarray:
        """Return the XXH64 of each range. If many exceed `LONG_RANGE_BYTES`, a higher `long` (max 255) is faster."""
        batch_hash = partial(self._short_xxh64, seed)
        scalar_hash = partial(xxh64_intdigest, seed=seed)
        return self._fill(
            np.empty(len(self), np.uint64), slice(None), batch_hash, scalar_hash, long
        )

    def crc32(self, indices: np.ndarray) -> np.ndarray:
        """Return the CRC-32 of the ranges at `indices`."""
        return self._fill(
            np.empty(len(indices), np.uint32),
            indices,
            self._short_crc32,
            zlib.crc32,
            LONG_RANGE_BYTES,
        )

    def are_equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare the ranges at indices `left` and `right` pairwise for byte equality."""
        remaining = self.lengths[left]
        equal = remaining == self.lengths[right]
        pairs = np.flatnonzero(equal & (remaining > 0))
        left_pos = self.starts[left[pairs]]
        right_pos = self.starts[right[pairs]]
        remaining = remaining[pairs]
        while len(pairs):
            excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
            differs = (
                self._lanes[left_pos] ^ self._lanes[right_pos]
            ) << excess_bits != 0
            equal[pairs[differs]] = False
            active = np.flatnonzero(~differs & (remaining > 8))
            pairs = pairs[active]
            left_pos = left_pos[active] + 8
            right_pos = right_pos[active] + 8
            remaining = remaining[active] - 8
        return equal

    def _fill(
        self,
        hashes: np.ndarray,
        indices: np.ndarray | slice,
        batch_hash: Callable,
        scalar_hash: Callable,
        long: int,
    ) -> np.ndarray:
        starts = self.starts[indices]
        lengths = self.lengths[indices]
        length_buckets = np.minimum(lengths, long).astype(np.uint8)
        by_length = np.argsort(length_buckets, kind="stable")
        for length, (group_start, group_end) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(length_buckets)))
        ):
            group = by_length[group_start:group_end]
            if length == long:
                bounds = zip(starts[group].tolist(), lengths[group].tolist())
                hashes[group] = [
                    scalar_hash(self._raw[start : start + size])
                    for start, size in bounds
                ]
            elif len(group):
                hashes[group] = batch_hash(starts[group], length)
        return hashes

    def _short_xxh64(self, seed: int, starts: np.ndarray, length: int) -> np.ndarray:
        stripes_end = length - length % _STRIPE_BYTES
        state = self._after_stripes(seed, starts, stripes_end) + length
        for offset in range(stripes_end, length - 7, 8):
            state = (
                _rotate_left(state ^ _xxhash_round(0, self._lanes[offset:][starts]), 27)
                * _P1
                + _P4
            )
        if length & 4:
            state = (
                _rotate_left(
                    state ^ (self._lanes[length & ~7 :][starts] & 0xFFFFFFFF) * _P1, 23
                )
                * _P2
                + _P3
            )
        for offset in range(length & ~3, length):
            state = (
                _rotate_left(
                    state ^ self._bytes[offset:].take(starts) * np.uint64(_P5), 11
                )
                * _P1
            )
        state = (state ^ state >> 33) * _P2
        state = (state ^ state >> 29) * _P3
        return state ^ state >> 32

    def _after_stripes(self, seed: int, starts: np.ndarray, length: int) -> np.ndarray:
        if not length:
            return np.full(len(starts), (seed + _P5) % 2**64, np.uint64)
        lanes = [
            (seed + seed_offset) % 2**64 for seed_offset in (_P1 + _P2, _P2, 0, -_P1)
        ]
        for stripe in range(0, length, _STRIPE_BYTES):
            lanes = [
                _xxhash_round(lane, self._lanes[stripe + 8 * i :][starts])
                for i, lane in enumerate(lanes)
            ]
        state = sum(map(_rotate_left, lanes, (1, 7, 12, 18)))
        for lane in lanes:
            state = (state ^ _xxhash_round(0, lane)) * _P1 + _P4
        return state

    def _short_crc32(self, starts: np.ndarray, length: int) -> np.ndarray:
        state = np.full(len(starts), zlib.crc32(bytes(length)), np.uint32)
        for offset in range(length):
            state ^= _CRC_TERMS[length - offset - 1].take(
                self._bytes[offset:].take(starts)
            )
        return state


def _xxhash_round(state: np.ndarray | int, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(state + lane * _P2, 31) * _P1


def _rotate_left(values: np.ndarray, n_bits: int) -> np.ndarray:
    return values << n_bits | values >> 64 - n_bits
