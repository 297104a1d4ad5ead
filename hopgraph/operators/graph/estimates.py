"""Approximate neighbourhood sizes, computed without enumerating vertex pairs.

Each vertex holds a HyperLogLog sketch of a set of vertices, and merging the sketches of its successors
extends that set by one hop (Boldi et al., "HyperANF", WWW 2011). A step costs one merge per edge, regardless
of set size. Sketches of small sets are exact and compact.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
)

from hopgraph.operators.graph.basics import distinct_edges, vertices, drop_null_edges
from hopgraph.operators.graph.sliced_edges import SaltedEdges
from hopgraph.operators.skew import join_summary
from hopgraph.scratch import materialize_and_count, materialize, measured, release

# 2**12 registers give a standard error of 1.6%. Such a sketch stays in sparse mode well beyond 256 distinct values.
LOG_REGISTERS = 12
LISTED_SIZE = 256
HOPS_PER_JOB = 4


def approx_fanout(edges: DataFrame, hops: int = 4) -> DataFrame:
    """Return `(id, fanout)`: the estimated number of vertices reachable in exactly `hops` steps; 0 only if none are."""
    if hops < 1:
        raise ValueError("hops must be at least 1")
    edges = drop_null_edges(edges)
    sketches = _sketch_successors(edges)
    for _ in range(hops - 1):
        sketches = _propagate_sketches(sketches, edges)
    fanouts = sketches.selectExpr("id", "hll_sketch_estimate(sketch) AS fanout")
    return vertices(edges).join(fanouts, "id", "left").fillna(0, ["fanout"])


def approx_graph_size(edges: DataFrame) -> DataFrame:
    """Return one row of estimates `(n_vertices, n_edges, n_two_hop, n_four_hop)`, to size a job before running it."""
    edges = drop_null_edges(edges)
    vertex_sketch = edges.selectExpr("explode(array(src, dst)) AS id").agg(
        hll_sketch_agg("id", LOG_REGISTERS).alias("sketch")
    )
    one_hop = materialize(_sketch_successors(edges))
    two_hop = materialize(_propagate_sketches(one_hop, edges))
    four_hop = _propagate_sketches(_propagate_sketches(two_hop, edges), edges)
    metrics = {
        "n_vertices": vertex_sketch,
        "n_edges": one_hop,
        "n_two_hop": two_hop,
        "n_four_hop": four_hop,
    }
    size = hll_sketch_estimate("sketch").alias("size")
    estimates = (
        sketches.select(lit(name).alias("figure"), size)
        for name, sketches in metrics.items()
    )
    totals = (
        expr(f"sum(if(figure = '{name}', size, 0L)) AS {name}") for name in metrics
    )
    return reduce(DataFrame.union, estimates).agg(*totals)


def _sketch_successors(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("src").alias("id")).agg(
        hll_sketch_agg("dst", LOG_REGISTERS).alias("sketch")
    )


def _propagate_sketches(sketches: DataFrame, edges: DataFrame) -> DataFrame:
    successor_sketches = join_summary(
        edges.withColumnRenamed("dst", "id"), sketches, "id"
    )
    return successor_sketches.groupBy(col("src").alias("id")).agg(
        hll_union_agg("sketch").alias("sketch")
    )


def approx_hop_plot(edges: DataFrame) -> DataFrame:
    """Return `(hops, n_pairs)`: the estimated number of ordered pairs at most `hops` apart, up to convergence."""
    edges = materialize(distinct_edges(edges))
    sketches, n_vertices = materialize_and_count(
        vertices(edges)
        .groupBy("id")
        .agg(hll_sketch_agg("id", LOG_REGISTERS).alias("sketch"))
    )
    reversed_edges = SaltedEdges(edges.toDF("dst", "src"))
    sketches = sketches.selectExpr(
        "id AS node_id", "sketch", "0L AS size_0", "1L AS size_1"
    )
    size_cols = [f"size_{step}" for step in range(HOPS_PER_JOB + 2)]
    is_growing = f"{size_cols[-1]} != {size_cols[-2]}"
    deltas = [n_vertices]
    n_growing = n_vertices
    materialized = sketches
    while n_growing:
        active_edges = reversed_edges.near(sketches).near(sketches, "dst")
        for name in size_cols[2:]:
            sketches = _expand_neighbourhoods(sketches, active_edges, name)
        previous = materialized
        materialized, n_growing, *job_deltas = measured(
            sketches,
            expr(f"count_if({is_growing})"),
            *(
                expr(f"sum({next_col} - {prev_col})")
                for prev_col, next_col in zip(size_cols[1:], size_cols[2:])
            ),
        )
        release(previous)
        deltas += job_deltas
        # A neighbourhood that stopped growing has converged, but only small, exact sketches can confirm that.
        active = materialized.filter(f"{is_growing} OR {size_cols[-1]} > {LISTED_SIZE}")
        sketches = active.selectExpr(
            "node_id",
            "sketch",
            f"{size_cols[-2]} AS size_0",
            f"{size_cols[-1]} AS size_1",
        )
    while deltas and not deltas[-1]:
        deltas.pop()
    totals = lit(list(accumulate(accumulate(deltas), max))).cast("array<bigint>")
    return edges.sparkSession.range(1).select(
        posexplode(totals).alias("hops", "n_pairs")
    )


def _expand_neighbourhoods(
    sketches: DataFrame, reversed_edges: SaltedEdges, output_col: str
) -> DataFrame:
    """Merge successor sketches that just grew into `sketches(node_id, sketch, <sizes>)`, adding size `output_col`."""
    size_cols = sketches.columns[2:]
    has_grown = f"{size_cols[-1]} != {size_cols[-2]}"
    # A converged neighbourhood keeps its row for the size columns, but its sketch no longer needs to be shuffled.
    is_active = f"{has_grown} OR {size_cols[-1]} > {LISTED_SIZE}"
    return (
        reversed_edges.keep_and_send(
            sketches.withColumn("sketch", expr(f"if({is_active}, sketch, NULL)")),
            has_grown,
        )
        .groupBy("node_id")
        .agg(
            expr("hll_union_agg(sketch) AS sketch"),
            *(
                expr(f"max(if(moved, NULL, {size_col})) AS {size_col}")
                for size_col in size_cols
            ),
        )
        .filter(f"{size_cols[-1]} IS NOT NULL")
        .selectExpr(
            "*",
            f"if({is_active}, hll_sketch_estimate(sketch), {size_cols[-1]}) AS {output_col}",
        )
    )
