"""Counting of triangles and short directed cycles.

Both algorithms rank vertices by degree and find each triangle or cycle only from its highest-ranked vertex. The
number of walks to enumerate is then bounded by the sum over edges of the smaller endpoint degree, so a hub's
neighbours are never paired with each other (Chiba and Nishizeki, "Arboricity and Subgraph Listing Algorithms", 1985).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from hopgraph.operators.graph.basics import adjacent_pairs, with_endpoint_values
from hopgraph.operators.skew import fan_out_join
from hopgraph.scratch import materialize


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return `(id, n_adjacent, n_triangles, clustering)`, ignoring direction and self-loops.

    `clustering` is the local clustering coefficient: the fraction of a vertex's neighbour pairs that are adjacent.
    """
    adjacency, degrees = _build_adjacency(edges)
    oriented_edges = adjacency.filter("descends").select("src", "dst")
    wedges = fan_out_join(
        oriented_edges.toDF("src", "via"), oriented_edges.toDF("via", "dst"), "via"
    )
    triangle_vertices = wedges.join(oriented_edges, ["src", "dst"], "semi").selectExpr(
        "explode(array(src, via, dst)) AS id"
    )
    return (
        degrees.join(triangle_vertices.groupBy("id").count(), "id", "left")
        .selectExpr("id", "degree AS n_adjacent", "coalesce(count, 0L) AS n_triangles")
        .selectExpr(
            "*",
            "if(n_adjacent > 1, 2D * n_triangles / n_adjacent / (n_adjacent - 1), 0D) AS clustering",
        )
    )


def short_cycle_counts(edges: DataFrame) -> DataFrame:
    """Return `(id, rings_two, rings_three, rings_four)` for each vertex on a simple directed cycle of length 2 to 4."""
    adjacency, _ = _build_adjacency(edges)
    oriented_edges = adjacency.filter("descends")

    # A wedge top - via - far, where top ranks highest, can be traversed from top (`away`), to top (`home`), or both.
    first_hop = oriented_edges.selectExpr(
        "src AS top", "src_degree", "dst AS via", "forth AS forth_1", "back AS back_1"
    )
    second_hop = adjacency.selectExpr(
        "src AS via", "dst AS far", "dst_degree", "forth AS forth_2", "back AS back_2"
    )
    wedges = materialize(
        fan_out_join(first_hop, second_hop, "via")
        .filter("dst_degree < src_degree OR dst_degree = src_degree AND far < top")
        .selectExpr(
            "top",
            "via",
            "far",
            "int(forth_1 AND forth_2) AS away",
            "int(back_1 AND back_2) AS home",
        )
        .filter("away + home > 0")
    )

    # An outbound wedge forms a 4-cycle with a return wedge through a different via, or a 3-cycle with a return edge.
    closing_edges = oriented_edges.selectExpr(
        "src AS top", "dst AS far", "int(back) AS edge_home"
    )
    pair_counts = materialize(
        wedges.groupBy("top", "far")
        .agg(
            expr("sum(away) AS n_away"),
            expr("sum(home) AS n_home"),
            expr("sum(away * home) AS n_both"),
        )
        .join(closing_edges, ["top", "far"], "left")
        .fillna(0, ["edge_home"])
        .selectExpr(
            "*", "n_away * edge_home AS threes", "n_away * n_home - n_both AS fours"
        )
        .filter("threes + fours > 0")
    )

    two_cycles = adjacency.filter("forth AND back").selectExpr(
        "src AS id", "1L AS rings_two", "0L AS rings_three", "0L AS rings_four"
    )
    endpoint_counts = pair_counts.selectExpr(
        "explode(array(top, far))", "0L", "threes", "fours"
    )
    via_counts = wedges.join(pair_counts, ["top", "far"]).selectExpr(
        "via",
        "0L",
        "away * edge_home",
        "away * (n_home - home) + home * (n_away - away)",
    )
    partial_counts = two_cycles.union(endpoint_counts).union(via_counts)
    counts = partial_counts.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )
    return counts.filter("rings_two + rings_three + rings_four > 0")


def _build_adjacency(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the adjacent pairs in both orders, and the vertex degrees as `(id, degree)`.

    Each pair has its endpoint degrees and the flags `forth` and `back`, which mark the directions in which an
    edge exists. `descends` is true if `src` ranks above `dst` by degree and then id.
    """
    pairs = materialize(
        adjacent_pairs(edges.filter("src != dst")).toDF("src", "dst", "forth", "back")
    )
    degrees = materialize(
        pairs.groupBy(col("src").alias("id")).agg(count("*").alias("degree"))
    )
    src_ranks_higher = expr(
        "src_degree > dst_degree OR src_degree = dst_degree AND src > dst"
    )
    return (
        materialize(
            with_endpoint_values(pairs, degrees, "degree").withColumn(
                "descends", src_ranks_higher
            )
        ),
        degrees,
    )
