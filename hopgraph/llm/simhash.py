"""SimHash near-duplicate detection, using a grid range join on the bit counts of fingerprint segments.

Each fingerprint is split into 32 two-bit segments and mapped to a point whose coordinates are the segments' bit
counts. Flipping one bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound
on the Hamming distance between their fingerprints.

The axes are partitioned into `max_distance + k` groups. Points within `max_distance` of each other match on at least k
whole groups, so they share a cell in one of the grids spanned by k groups. Within a cell, points are swept in order
of coordinate sum, filtered by Manhattan distance, and then verified by Hamming distance. Every k finds all matching
pairs. A larger k produces more grids with sparser cells, which becomes cheaper as the corpus grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_intdigest

from hopgraph.llm.batches import (
    get_bytes_and_offsets,
    concat_ranges,
    split_words,
    text_udf,
    rebatch_by_key,
)
from hopgraph.llm.documents import (
    doc_key,
    materialise_table,
    temp_column_name,
    clean_utf8,
)
from hopgraph.operators.graph.components import weak_components
from hopgraph.operators.skew import join_summary
from hopgraph.scratch import release

SEED = 42
N_SEGMENTS = 32
# Cost model: the probability that two random segments have equal bit counts, and a row's shuffle cost in comparisons.
SAME_COUNT_PROBABILITY = 3 / 8
COMPARISONS_PER_ROW = 20
_LOW_BITS = 0x5555555555555555


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a non-null text as a signed long.

    A-Z are lower-cased, and each shingle of `shingle_words` words is hashed with XXH64. Each output bit is a majority
    vote, with ties set to 0. A shorter text is a single shingle, and a text without words has fingerprint 0.
    """
    return text_udf(partial(_compute_fingerprints, shingle_words), "long")(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 1024,
) -> DataFrame:
    """Return only `(doc_id, fingerprint, component_id)` for every row of `docs`.

    Fingerprints are connected if at most `max_distance` bits differ; texts without words get no special handling.
    `component_id` is the component's smallest `doc_id`, and is null only if all its ids are null. A cell with more than
    `block_size` distinct fingerprints is split across tasks, which does not change the result.
    """
    fingerprints, groups = _fingerprint_and_group(
        docs, shingle_words, max_distance, block_size
    )
    return fingerprints.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` group, choosing one with the smallest `doc_id`."""
    _, groups = _fingerprint_and_group(docs, shingle_words, max_distance, block_size)
    # Duplicate rows are combined before the shuffle. Flattening the key into columns lets the join reuse that shuffle.
    key_columns = {temp_column_name(): field for field in ("rank", "version")}
    canonical_keys = (
        groups.filter("first_doc = keeper").select("keeper.*").toDF(*key_columns)
    )
    keyed_docs = docs.withColumns(
        {name: doc_key()[field] for name, field in key_columns.items()}
    )
    return (
        keyed_docs.dropDuplicates(list(key_columns))
        .join(canonical_keys, list(key_columns), "semi")
        .drop(*key_columns)
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 4, block_size: int = 1024
) -> DataFrame:
    """Return `(src, dst)` edges that connect distinct `fingerprint` values exactly when a chain of near matches does.

    A dense cluster has quadratically many matching pairs, so each task emits only its local spanning forest.
    """
    if not 0 <= max_distance < N_SEGMENTS:
        raise ValueError(f"max_distance must lie between 0 and {N_SEGMENTS - 1}")
    point = _encode_segment_counts(col("fingerprint"))
    cells = fingerprints.select(
        "fingerprint",
        explode(lit(_choose_grid_masks(max_distance, fingerprints.count()))).alias(
            "grid"
        ),
    )
    cells = cells.select(
        "fingerprint", xxhash64("grid", point.bitwiseAND(col("grid"))).alias("cell")
    )
    skewed_cells = (
        cells.groupBy("cell")
        .agg(ceil(F.count("*") / block_size).alias("n_blocks"))
        .filter("n_blocks > 1")
    )

    # Hash-partition each skewed cell into blocks, with one tile per pair of blocks. Any other cell is a single tile.
    partners_sql = (
        "if(n_blocks IS NULL, array(0), array_remove(sequence(0, n_blocks - 1), block))"
    )
    tiles = (
        cells.join(materialise_table(skewed_cells), "cell", "left")
        .withColumn("block", expr("pmod(xxhash64(fingerprint), n_blocks)"))
        .withColumn("partner", explode(expr(partners_sql)))
        .selectExpr(
            "xxhash64(cell, least(block, partner), greatest(block, partner)) AS tile",
            "fingerprint",
        )
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", bit_count("fingerprint")
    )
    return (
        sorted_tiles.withColumn("point", point)
        .mapInArrow(partial(_sweep_tiles, max_distance), "src long, dst long")
        .distinct()
    )


def _fingerprint_and_group(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and `(fingerprint, first_doc, keeper, component_id)` per distinct fingerprint."""
    fingerprint_col = fingerprint(clean_utf8(), shingle_words).alias("fingerprint")
    fingerprints = materialise_table(
        docs.select("doc_id", doc_key().alias("doc"), fingerprint_col)
    )
    first_docs = fingerprints.groupBy("fingerprint").agg(
        F.min("doc").alias("first_doc"), F.min("doc_id").alias("first_id")
    )
    first_docs = materialise_table(first_docs)
    edges = materialise_table(find_spanning_edges(first_docs, max_distance, block_size))
    components = first_docs.join(
        weak_components(edges).selectExpr("id AS fingerprint", "component"),
        "fingerprint",
        "left",
    )
    components = materialise_table(
        components.withColumn("component", coalesce("component", "fingerprint"))
    )
    release(first_docs, edges)
    canonical_docs = components.groupBy("component").agg(
        F.min("first_doc").alias("keeper"), F.min("first_id").alias("component_id")
    )
    return fingerprints, join_summary(components, canonical_docs, "component")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, offsets = split_words(pc.ascii_lower(texts))
    spaced_words, word_starts = get_bytes_and_offsets(
        pc.binary_replace_slice(words, 0, 0, " ")
    )
    n_words = np.diff(offsets)
    n_shingles = np.minimum(n_words, np.maximum(n_words - shingle_words + 1, 1))
    text_idx = np.repeat(np.arange(len(texts)), n_shingles)
    first_word = concat_ranges(offsets[:-1], n_shingles)
    starts = word_starts[first_word] + 1
    ends = word_starts[np.minimum(first_word + shingle_words, offsets[text_idx + 1])]
    buffer = spaced_words.tobytes()
    hashes = np.array(
        [
            xxh64_intdigest(buffer[start:end], SEED)
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
        "<u8",
    )

    # Count votes one byte at a time: multiply the histogram of byte values by the bits of each value.
    bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    votes = [
        np.bincount(text_idx * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(votes) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _encode_segment_counts(bits: Column) -> Column:
    """Encode each segment's bit count in unary (00, 01, 11), so the popcount of an XOR is the Manhattan distance."""
    low = bits.bitwiseAND(_LOW_BITS)
    high = shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def _choose_grid_masks(max_distance: int, n_points: int) -> list[int]:
    """Choose the lowest-cost set of grids and return the signed masks that select each grid's axes from a point."""

    def estimate_cost(n_groups: int) -> float:
        points_per_cell = n_points * SAME_COUNT_PROBABILITY ** (
            N_SEGMENTS * (1 - max_distance / n_groups)
        )
        return comb(n_groups, max_distance) * (
            COMPARISONS_PER_ROW + points_per_cell / 2
        )

    n_groups = min(range(max_distance + 1, N_SEGMENTS + 1), key=estimate_cost)
    group_masks = [
        sum(0b11 << 2 * axis for axis in range(group, N_SEGMENTS, n_groups))
        for group in range(n_groups)
    ]
    grid_masks = [
        sum(subset) for subset in combinations(group_masks, n_groups - max_distance)
    ]
    return np.array(grid_masks, np.uint64).view(np.int64).tolist()


def _sweep_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges by comparing each point with later points in its tile whose coordinate sums are in range."""
    for batch in rebatch_by_key(batches, "tile"):
        tile, bits, point = (
            batch[name].to_numpy().view(np.uint64)
            for name in ("tile", "fingerprint", "point")
        )
        coord_sum = np.bitwise_count(point)
        distinct_fingerprints, node_ids = np.unique(
            bits.view(np.int64), return_inverse=True
        )
        roots = np.arange(len(distinct_fingerprints))
        active = np.arange(len(tile))
        for offset in count(1):
            active = active[: np.searchsorted(active, len(tile) - offset)]
            neighbours = active + offset
            active = active[
                (tile[neighbours] == tile[active])
                & (coord_sum[neighbours] - coord_sum[active] <= max_distance)
            ]
            if not len(active):
                break
            candidates = active[
                np.bitwise_count(point[active] ^ point[active + offset]) <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
                <= max_distance
            ]
            roots = _union_sets(roots, node_ids[matches], node_ids[matches + offset])
        is_child = roots != np.arange(len(roots))
        yield pa.record_batch(
            {
                "src": distinct_fingerprints[is_child],
                "dst": distinct_fingerprints[roots[is_child]],
            }
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each `(left, right)` pair and return every node's root, the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
