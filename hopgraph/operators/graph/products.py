"""Sparse matrix products, where an edge `(src, dst)` is a non-zero cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from hopgraph.concurrency import run_concurrently
from hopgraph.operators.graph.basics import distinct_edges
from hopgraph.operators.skew import (
    fan_out_join,
    repartition_and_group,
    compute_join_size,
    join_summary,
    join_from_smaller_side,
)
from hopgraph.scratch import materialize, materialize_all


def join_edges(first: DataFrame, second: DataFrame) -> DataFrame:
    """Join two edge tables on `first.dst = second.src`, returning `(src, via, dst, ...)`."""
    return fan_out_join(
        first.withColumnRenamed("dst", "via"),
        second.withColumnRenamed("src", "via"),
        "via",
    )


def edge_join_size(first: DataFrame, second: DataFrame) -> float:
    """Return the number of rows `join_edges` would produce."""
    return compute_join_size(
        first.selectExpr("dst AS via"), second.selectExpr("src AS via"), "via"
    )


def two_step_walks(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return `(src, via, dst)` for every walk along one edge of `first` and then one edge of `second`."""
    walks = join_edges(*materialize_all(distinct_edges(first), distinct_edges(second)))
    return walks.select("src", "via", "dst")


def product_cells(first: DataFrame, second: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute only the requested `cells` of the boolean product, as `(src, dst, cell_value)` with values 1 or 0."""
    cells = distinct_edges(cells)
    left, right = materialize_all(
        distinct_edges(first).toDF("src", "via"),
        distinct_edges(second).toDF("via", "dst"),
    )
    ones = join_from_smaller_side(cells, left, right).selectExpr(
        "src", "dst", "1 AS cell_value"
    )
    zeros = cells.selectExpr("src", "dst", "0 AS cell_value")
    return (
        ones.union(zeros)
        .groupBy("src", "dst")
        .agg(F.max("cell_value").alias("cell_value"))
    )


def two_hop(edges: DataFrame) -> DataFrame:
    """Return the distinct `(src, dst)` pairs connected by a walk of exactly two edges."""
    edges = materialize(distinct_edges(edges))
    return join_edges(edges, edges).select("src", "dst").distinct()


def _count_two_step_walks(edges: DataFrame) -> DataFrame:
    return repartition_and_group(
        join_edges(edges, edges), edge_join_size(edges, edges), "src", "dst"
    ).agg(count("*").alias("n_walks"))


def four_hop_walk_counts(edges: DataFrame) -> DataFrame:
    """Return `(src, dst, n_walks)`: the number of four-edge walks for each pair that has at least one."""
    squared = materialize(_count_two_step_walks(materialize(distinct_edges(edges))))
    joined = join_edges(
        squared.toDF("src", "dst", "n_first"), squared.toDF("src", "dst", "n_second")
    )
    pairs = repartition_and_group(
        joined, edge_join_size(squared, squared), "src", "dst"
    )
    return pairs.agg(expr("sum(n_first * n_second) AS n_walks"))


def four_hop_witness(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Check whether a four-edge walk connects each requested pair, returning `(src, dst, joined, via1, via2, via3)`.

    For connected pairs, the via columns hold the intermediate vertices of the lexicographically smallest walk. The
    search is bidirectional: two-edge walks are expanded from the requested endpoints only and joined on the midpoint.
    """
    edges, pairs = materialize_all(distinct_edges(edges), distinct_edges(pairs))

    def build_half_walks(endpoint_col: str) -> DataFrame:
        incident_edges = join_summary(
            edges, pairs.select(endpoint_col).distinct(), endpoint_col
        )
        walks = (
            join_edges(incident_edges, edges)
            if endpoint_col == "src"
            else join_edges(edges, incident_edges)
        )
        return materialize(walks.groupBy("src", "dst").agg(F.min("via").alias("via")))

    prefixes, suffixes = run_concurrently(
        edges.sparkSession,
        lambda: build_half_walks("src"),
        lambda: build_half_walks("dst"),
    )
    walks = join_from_smaller_side(
        pairs, prefixes.toDF("src", "via", "via1"), suffixes.toDF("via", "dst", "via3")
    )
    min_walks = walks.groupBy("src", "dst").agg(
        expr("min(struct(via1, via AS via2, via3)) AS walk")
    )
    return pairs.join(min_walks, ["src", "dst"], "left").selectExpr(
        "src", "dst", "walk IS NOT NULL AS joined", "walk.*"
    )


def suggest_two_hop_links(edges: DataFrame, per_vertex: int = 5) -> DataFrame:
    """Return `(src, dst, n_via, place)`: each vertex's top link suggestions, ranked by number of two-edge walks.

    Self-loops and existing edges are excluded, and ties are broken by smallest id. Spark applies the per-vertex
    limit before the window's shuffle, so no single task receives all of a hub's candidates.
    """
    edges = materialize(distinct_edges(edges))
    candidates = (
        _count_two_step_walks(edges)
        .filter("src != dst")
        .join(edges, ["src", "dst"], "anti")
    )
    rank = row_number().over(Window.partitionBy("src").orderBy(desc("n_walks"), "dst"))
    ranked = candidates.select(
        "src", "dst", col("n_walks").alias("n_via"), rank.alias("place")
    )
    return ranked.filter(col("place") <= per_vertex)
