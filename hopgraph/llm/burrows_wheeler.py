"""Suffix and longest common prefix (LCP) arrays for one shard of bytes, computed up to a length threshold."""

from __future__ import annotations

import numpy as np

from hopgraph.llm.batches import concat_ranges, find_run_offsets


def build_prefix_keys(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes at each position of `data`, wrapping around, into an order-preserving uint64 sort key."""
    padded = np.resize(data, len(data) + 7)
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Argsort the rotations of `data` by at least their first `depth` bytes, using generalised prefix doubling."""
    keys, prefix_length = build_prefix_keys(data), 8
    rank_bits = len(data).bit_length()
    while prefix_length < depth:
        ranks = np.unique(keys, return_inverse=True)[1].astype(np.uint64)
        ranks_per_key = 64 // rank_bits
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -i * prefix_length)
        prefix_length *= ranks_per_key
    return np.argsort(keys)


def build_lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Compute each row's LCP with the previous row from the Burrows-Wheeler transform `bwt`, capped at `threshold`.

    Rows that share a prefix form an interval. Each iteration extends all intervals of the current prefix length
    backward by one byte. If an extended interval ends at an unvisited boundary, that length is the LCP at the
    boundary, and only those intervals are extended further. Values are thus found in increasing order, and the search
    stops at `threshold` (Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on
    the Burrows-Wheeler transform", 2013). The rows only need to be sorted to that depth.
    """
    n_rows = len(bwt)
    last_to_first = np.empty(n_rows, np.int64)
    sort_order = np.argsort(bwt, kind="stable")
    last_to_first[sort_order] = np.arange(n_rows)
    # Sorting packed (row, byte, interval) keys groups each interval's extensions into contiguous runs.
    interval_bits = n_rows.bit_length()
    row_shift = interval_bits + 8
    packed_keys = last_to_first << row_shift | bwt.astype(np.int64) << interval_bits

    lcp = np.full(n_rows + 1, threshold, np.int32)
    lcp[[0, n_rows]] = 0
    starts, ends = np.array([0]), np.array([n_rows])
    for prefix_length in range(threshold):
        sizes = ends - starts
        extensions = np.sort(
            packed_keys[concat_ranges(starts, sizes)]
            | np.repeat(np.arange(len(sizes)), sizes)
        )
        bounds = find_run_offsets(extensions & ((1 << row_shift) - 1))
        starts = extensions[bounds[:-1]] >> row_shift
        ends = starts + np.diff(bounds)
        is_unvisited = lcp[ends] == threshold
        starts = starts[is_unvisited]
        ends = ends[is_unvisited]
        lcp[ends] = prefix_length
    return lcp[:n_rows]
