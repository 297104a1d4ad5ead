"""Bit-packed sets of (origin, node) pairs, with up to 64 pairs per row.

Each origin is assigned one bit of a numbered 64-bit word. A packed row `(word, node_id, mask)` represents the
pairs of `node_id` with every origin whose bit is set in `mask`. Traversing an edge then propagates up to 64
origins in one row, and duplicates are merged with `bit_or`, which Spark pre-aggregates before the shuffle
(Then et al., "The More the Merrier: Efficient Multi-Source Graph Traversal", VLDB 2014).

Packing is densest when the origins of a word reach the same nodes, so origins are first sorted by min-hashes
of their neighbourhoods (Chierichetti et al., "On Compressing Social Networks", KDD 2009). The
order affects only the number of rows, never the pairs they represent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, lit, monotonically_increasing_id

from hopgraph.operators.graph.sliced_edges import SaltedEdges

SHINGLE_SEEDS = (1, 2, 3)
# Additional hops barely improve packing density.
MAX_SHINGLE_HOPS = 6


def assign_slots(
    edges: DataFrame, origins: DataFrame, hops: int | None = None
) -> DataFrame:
    """Assign each of the distinct `origins(origin)` a `word` and a `bit` (a one-bit mask) for a search of depth `hops`.

    Slot numbers depend on sampled partition bounds, so materialize the result before reusing it.
    """
    hops = MAX_SHINGLE_HOPS if hops is None else min(hops, MAX_SHINGLE_HOPS)
    if hops:
        origins = origins.join(_neighbourhood_shingles(edges, hops), "origin", "left")
    sort_cols = [*origins.columns[1:], "origin"]
    return (
        origins.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("origin", monotonically_increasing_id().alias("slot"))
        .selectExpr(
            "origin",
            "shiftright(slot, 6) AS word",
            "shiftleft(1L, int(slot & 63)) AS bit",
        )
    )


def _neighbourhood_shingles(edges: DataFrame, hops: int) -> DataFrame:
    """Return the min-hashes of the nodes within `hops` of each `origin` that has an out-edge."""
    src_hashes = [F.expr(f"hash({seed}, src) AS own_{seed}") for seed in SHINGLE_SEEDS]
    successor_hashes = [
        F.expr(f"min(least(hash({seed}, dst), shingle_{seed})) AS ahead_{seed}")
        for seed in SHINGLE_SEEDS
    ]
    min_hashes = [
        f"least(own_{seed}, ahead_{seed}) AS shingle_{seed}" for seed in SHINGLE_SEEDS
    ]
    labelled_edges = edges.withColumns(
        {f"shingle_{seed}": lit(None) for seed in SHINGLE_SEEDS}
    )
    for _ in range(hops):
        # Group by more than the next join key, so the join gets its own shuffle whose skewed partitions can be split.
        shingles = (
            labelled_edges.groupBy("src", *src_hashes)
            .agg(*successor_hashes)
            .selectExpr("src AS origin", *min_hashes)
        )
        labelled_edges = edges.join(shingles, F.expr("dst = origin"), "left")
    return shingles


def init_origin_masks(slots: DataFrame) -> DataFrame:
    """Return packed rows that pair each origin with itself."""
    return slots.selectExpr("word", "origin AS node_id", "bit AS mask")


def follow(packed: DataFrame, edges: SaltedEdges) -> DataFrame:
    """Propagate every packed pair by exactly one hop."""
    return (
        edges.send(packed).groupBy("word", "node_id").agg(bit_or("mask").alias("mask"))
    )


def propagate_masks(
    state: DataFrame,
    edges: SaltedEdges,
    output_col: str,
    first_visits_only: bool = False,
) -> DataFrame:
    """Propagate the last mask of `state(word, node_id, <masks>)` by exactly one hop and append it as `output_col`.

    With `first_visits_only`, bits already set in one of a node's earlier masks are excluded.
    """
    mask_cols = state.columns[2:]
    existing_masks = [f"bit_or(if(moved, 0L, {mask_col}))" for mask_col in mask_cols]
    incoming_mask = f"bit_or(if(moved, {mask_cols[-1]}, 0L))"
    if first_visits_only:
        incoming_mask += f" & ~({' | '.join(existing_masks)})"
    agg_exprs = (
        F.expr(f"{expr} AS {mask_col}")
        for expr, mask_col in zip(
            [*existing_masks, incoming_mask], [*mask_cols, output_col]
        )
    )
    return (
        edges.keep_and_send(state, f"{mask_cols[-1]} != 0")
        .groupBy("word", "node_id")
        .agg(*agg_exprs)
    )


def unpack(packed: DataFrame, slots: DataFrame) -> DataFrame:
    """Return one row per set bit of `mask`, with the corresponding `origin` and `bit` added."""
    return packed.join(slots, "word").filter("mask & bit != 0")
