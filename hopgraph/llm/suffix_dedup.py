"""Exact substring deduplication against earlier documents, using Burrows-Wheeler search in size-bounded shards.

A corpus does not fit in one suffix array, so the text is first partitioned such that identical windows land in the
same shard:

1. A window's *anchor* is its minimizer: the smallest hash of its fixed-length substrings. Equal windows share one.
2. An anchor found in two documents is assigned a shard key, `home`, identifying the first text chunk that contains it.
   Windows with any other anchor cannot be duplicates.
3. Consecutive windows with the same shard key are shuffled as one passage, so a long duplicate is sent only once.

Each shard is then suffix-sorted, and `burrows_wheeler.build_lcp_array` splits its suffixes into groups of equal
windows. An oversized shard is searched in sub-shards, whose groups are then merged by window content. Hashes only
affect partitioning; a collision adds work but never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr

from hopgraph.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    make_struct_array,
    find_run_offsets,
    mix64,
    slice_by_bytes,
    rebatch_by_key,
)
from hopgraph.llm.burrows_wheeler import (
    build_lcp_array,
    build_prefix_keys,
    build_suffix_array,
)
from hopgraph.llm.documents import MAX_RANK, doc_key, materialise_table, clean_utf8
from hopgraph.llm.spans import remove_spans
from hopgraph.scratch import release

WINDOWS_PER_PIECE = 4096
# Anchors are computed per block of chunks and compared per bucket. Both sizes are in bytes of input text.
BLOCK_BYTES = 2 << 20
BUCKET_BYTES = 16 << 20
# Small shards are searched together, up to about this size.
SEARCH_BYTES = 1 << 17

_DOC_KEY_DDL = "doc struct<rank: long, version: long>"


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 50, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte UTF-8 substring that also occurs in a lower-id document.

    Adds `kept_bytes`, `removed_spans` (merged, at their original byte offsets) and `n_removed`. A span may split a
    multi-byte character. Matches are found in the original input and never cross document boundaries. Duplicates within
    a document are kept, as are those between rows with equal or null ids. `shard_bytes` limits the work per search and
    does not affect the result.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8")
    content = clean_utf8().cast("binary")
    texts = docs.select(doc_key().alias("doc"), content.alias("bytes")).filter(
        F.length("bytes") >= min_length
    )
    passages = materialise_table(_shard_candidate_passages(texts, min_length))

    split_counts = passages.groupBy("home").agg(
        ceil(F.sum(F.length("bytes")) / shard_bytes).alias("n_parts")
    )
    shards = passages.join(
        materialise_table(split_counts.filter("n_parts > 1")), "home", "left"
    ).selectExpr(
        "xxhash64(home, pmod(xxhash64(doc, start), n_parts)) AS shard",
        "n_parts IS NOT NULL AS is_part",
        "doc",
        "start",
        "bytes",
    )
    search = partial(_search_shards, min_length)
    shards = shards.repartition("shard").sortWithinPartitions("shard")
    search_results = materialise_table(
        shards.mapInArrow(
            search, f"{_DOC_KEY_DDL}, start long, end long, window binary"
        )
    )
    release(passages)

    candidates = search_results.filter("window IS NOT NULL")
    ranks = candidates.groupBy("window").agg(
        F.min("doc.rank").alias("earliest"), F.max("doc.rank").alias("latest")
    )
    cross_shard_duplicates = candidates.join(
        materialise_table(ranks.filter("earliest < latest")), "window"
    ).filter("doc.rank > earliest")
    spans = search_results.filter("window IS NULL").unionByName(
        cross_shard_duplicates.select(search_results.columns)
    )
    return remove_spans(docs, spans, content, "kept_bytes")


def _shard_candidate_passages(texts: DataFrame, length: int) -> DataFrame:
    """Return `(home, doc, start, bytes)` for runs of windows whose anchor also occurs in another document."""
    n_bytes = texts.agg(F.sum(F.length("bytes"))).first()[0] or 0
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(2 * n_partitions, n_bytes // BLOCK_BYTES)
    anchor_index = _BlockAnchorIndex(
        length, n_buckets=max(n_partitions, n_bytes // BUCKET_BYTES)
    )
    blocks = (
        texts.withColumn(
            "start",
            expr(
                f"explode(sequence(0L, length(bytes) - {length}, {WINDOWS_PER_PIECE}))"
            ),
        )
        .withColumn(
            "bytes",
            expr(f"substring(bytes, start + 1, {WINDOWS_PER_PIECE + length - 1})"),
        )
        .withColumn("block", expr(f"pmod(xxhash64(doc, start), {n_blocks})"))
        .groupBy("block")
    )
    block_anchors = blocks.applyInArrow(
        lambda chunks: anchor_index.list_anchors(chunks),
        "bucket long, sender long, codes binary, pieces binary",
    )
    shard_assignments = block_anchors.groupBy("bucket").applyInArrow(
        _assign_anchor_shards, "receiver long, anchors binary, homes binary"
    )
    return blocks.cogroup(shard_assignments.groupBy("receiver")).applyInArrow(
        lambda chunks, assignments: anchor_index.cut_passages(chunks, assignments),
        f"home long, {_DOC_KEY_DDL}, start long, bytes binary",
    )


@dataclass(frozen=True)
class _BlockAnchorIndex:
    """Anchor indexing for one block of chunks. An anchor packs a bucket (upper 32 bits) and a hash code (lower 32)."""

    length: int
    n_buckets: int

    def list_anchors(self, chunks: pa.Table) -> pa.Table:
        """Return a packed row per bucket. Anchors are listed once, or twice if shared by documents in the block."""
        chunks = _deduplicate_and_sort(chunks)
        anchor, chunk_idx, _, _ = self._runs(chunks)
        order = np.argsort(anchor)
        anchor = anchor[order]
        chunk_idx = chunk_idx[order]
        starts = find_run_offsets(anchor)[:-1]
        first_chunk = np.minimum.reduceat(chunk_idx, starts)
        last_chunk = np.maximum.reduceat(chunk_idx, starts)
        rank = chunks["doc"].field("rank").to_numpy()
        n_copies = 1 + (rank[first_chunk] != rank[last_chunk])
        anchor = np.repeat(anchor[starts], n_copies)
        chunk_idx = np.repeat(first_chunk, n_copies)
        bounds = find_run_offsets(anchor >> 32)
        return pa.table(
            {
                "bucket": anchor[bounds[:-1]] >> 32,
                "sender": pa.repeat(chunks["block"][0], len(bounds) - 1),
                "codes": to_binary_array(anchor.astype(np.uint32), bounds),
                "pieces": to_binary_array(chunk_idx.astype(np.uint16), bounds),
            }
        )

    def cut_passages(self, chunks: pa.Table, assignments: pa.Table) -> pa.Table:
        """Extract the block's maximal runs of windows that share a shard key."""
        chunks = _deduplicate_and_sort(chunks)
        anchor, chunk_idx, starts, ends = self._runs(chunks)
        assignment_idx = (
            pc.index_in(
                anchor, pa.array(_unpack_binary(assignments["anchors"], np.int64)[0])
            )
            .fill_null(-1)
            .to_numpy()
        )
        shard_key = np.append(_unpack_binary(assignments["homes"], np.int64)[0], -1)[
            assignment_idx
        ]
        bounds = find_run_offsets(shard_key, chunk_idx)
        is_assigned = shard_key[bounds[:-1]] >= 0
        first = bounds[:-1][is_assigned]
        last = bounds[1:][is_assigned] - 1
        sizes = ends[last] - starts[first]
        data, offsets = get_bytes_and_offsets(chunks["bytes"])
        chunk_idx = chunk_idx[first]
        return pa.table(
            {
                "home": shard_key[first],
                "doc": make_struct_array(
                    rank=chunks["doc"].field("rank"),
                    version=chunks["doc"].field("version"),
                ).take(chunk_idx),
                "start": chunks["start"].to_numpy()[chunk_idx]
                + starts[first]
                - offsets[chunk_idx],
                "bytes": to_binary_array(
                    data[concat_ranges(starts[first], sizes)], lengths_to_offsets(sizes)
                ),
            }
        )

    def _runs(self, chunks: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return `(anchor, chunk_idx, start, end)` per run of same-anchor windows, with block-relative byte offsets."""
        data, offsets = get_bytes_and_offsets(chunks["bytes"])
        # Longer n-grams repeat less often by chance; shorter ones let more windows share an anchor.
        ngram_size = max(8, self.length * 3 // 5)
        prefix_keys = build_prefix_keys(data)
        min_hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
        for offset in (*range(0, ngram_size - 8, 8), ngram_size - 8):
            min_hashes = mix64(
                min_hashes + prefix_keys[offset : offset + len(min_hashes)]
            )
        n_covered = 1
        while step := min(n_covered, self.length - ngram_size + 1 - n_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step

        start_limits = offsets[1:] - self.length + 1
        is_boundary = np.concatenate(
            [[True], min_hashes[1:] != min_hashes[:-1], [True]]
        )
        is_boundary[offsets[:-1]] = is_boundary[start_limits] = True
        bounds = np.flatnonzero(is_boundary)
        chunk_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
        is_within_chunk = bounds[:-1] < start_limits[chunk_idx]
        starts = bounds[:-1][is_within_chunk]
        ends = bounds[1:][is_within_chunk] + self.length - 1
        mixed_hashes = mix64(min_hashes[starts])
        anchor = (mixed_hashes >> 32) % self.n_buckets << 32 | mixed_hashes & 0xFFFFFFFF
        return anchor.view(np.int64), chunk_idx[is_within_chunk], starts, ends


def _deduplicate_and_sort(chunks: pa.Table) -> pa.RecordBatch:
    """Deduplicate and sort a block's chunks so that their indices are deterministic across task retries."""
    keys = [
        chunks.flatten()[name].to_numpy()
        for name in ("start", "doc.version", "doc.rank")
    ]
    order = np.lexsort(keys)
    return (
        chunks.take(order[find_run_offsets(*(key[order] for key in keys))[:-1]])
        .combine_chunks()
        .to_batches()[0]
    )


def _unpack_binary(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat `dtype` array and its row offsets."""
    data, offsets = get_bytes_and_offsets(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _assign_anchor_shards(listed: pa.Table) -> pa.Table:
    """Assign shard keys to the anchors listed more than once in a bucket, and return them grouped by source block."""
    code, offsets = _unpack_binary(listed["codes"], np.uint32)
    location = (
        listed["sender"].to_numpy()[offsets_to_segment_ids(offsets)] << 16
        | _unpack_binary(listed["pieces"], np.uint16)[0]
    )
    order = np.argsort(code)
    code, location = code[order], location[order]
    bounds = find_run_offsets(code)
    counts = np.diff(bounds)
    shard_key = np.repeat(np.minimum.reduceat(location, bounds[:-1]), counts)
    shared_idx = np.flatnonzero(np.repeat(counts > 1, counts))
    shared_idx = shared_idx[np.argsort(location[shared_idx])]
    block_ids = location[shared_idx] >> 16
    bounds = find_run_offsets(block_ids)
    return pa.table(
        {
            "receiver": block_ids[bounds[:-1]],
            "anchors": to_binary_array(
                listed["bucket"][0].as_py() << 32 | code[shared_idx].astype(np.int64),
                bounds,
            ),
            "homes": to_binary_array(shard_key[shared_idx], bounds),
        }
    )


def _search_shards(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield confirmed duplicate spans, and candidates for deduplication across sub-shards.

    Confirmed spans have a null `window`. Candidates are the lowest-rank occurrences of each distinct window in a
    sub-shard, and carry their bytes in `window`.
    """
    sliced_batches = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["bytes"], SEARCH_BYTES)
    )
    for passages in rebatch_by_key(sliced_batches, "shard"):
        data, offsets = get_bytes_and_offsets(passages["bytes"])
        passage_idx = offsets_to_segment_ids(offsets)
        rank = passages["doc"].field("rank").to_numpy()
        window_starts = concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
        is_duplicate = rank[passage_idx[window_starts]] > _min_window_ranks(
            passages["bytes"], rank, length
        )

        duplicates = window_starts[is_duplicate]
        run_offsets = find_run_offsets(duplicates - np.arange(len(duplicates)))
        candidates = window_starts[
            ~is_duplicate
            & passages["is_part"].to_numpy(zero_copy_only=False)[
                passage_idx[window_starts]
            ]
        ]
        shift = passages["start"].to_numpy() - offsets[:-1]
        candidate_bytes = np.lib.stride_tricks.sliding_window_view(data, length)[
            candidates
        ].ravel()
        for first, last, window in (
            (
                duplicates[run_offsets[:-1]],
                duplicates[run_offsets[1:] - 1],
                pa.nulls(len(run_offsets) - 1, pa.binary()),
            ),
            (
                candidates,
                candidates,
                to_binary_array(
                    candidate_bytes, length * np.arange(len(candidates) + 1)
                ),
            ),
        ):
            row_idx = passage_idx[first]
            start = first + shift[row_idx]
            end = last + length + shift[row_idx]
            yield pa.record_batch(
                {
                    "doc": passages["doc"].take(row_idx),
                    "start": start,
                    "end": end,
                    "window": window,
                }
            )


def _min_window_ranks(passages: pa.Array, rank: np.ndarray, length: int) -> np.ndarray:
    """Return, for each window in passage order, the minimum `rank` of the passages that contain it.

    Passages are deduplicated before the Burrows-Wheeler transform.
    """
    encoded = passages.dictionary_encode()
    (data, offsets), dictionary_idx = (
        get_bytes_and_offsets(encoded.dictionary),
        encoded.indices.to_numpy(),
    )
    passage_ranks = np.full(len(encoded.dictionary), MAX_RANK)
    np.minimum.at(passage_ranks, dictionary_idx, rank)
    min_ranks = np.repeat(passage_ranks, np.diff(offsets))
    # Ignore windows that cross a passage boundary, since they do not belong to any document.
    min_ranks[offsets[1:, None] - np.arange(1, length)] = MAX_RANK

    suffixes = build_suffix_array(data, length)
    group_starts = np.flatnonzero(build_lcp_array(data[suffixes - 1], length) < length)
    min_ranks[suffixes] = np.repeat(
        np.minimum.reduceat(min_ranks[suffixes], group_starts),
        np.diff(group_starts, append=len(data)),
    )
    return min_ranks[
        concat_ranges(
            offsets[dictionary_idx], np.diff(offsets)[dictionary_idx] - length + 1
        )
    ]
