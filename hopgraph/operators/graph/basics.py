"""Basic operations on edges, vertices and degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from hopgraph.operators.ordering import add_row_index


def drop_null_edges(edges: DataFrame) -> DataFrame:
    """Return the `(src, dst)` rows with no null endpoint, keeping duplicates."""
    return edges.select("src", "dst").filter("src IS NOT NULL AND dst IS NOT NULL")


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Return the deduplicated edges with no null endpoint."""
    return drop_null_edges(edges).distinct()


def explode_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into one `(id, other, is_out)` row per endpoint. `is_out` is true when `id` is the source."""
    return edges.selectExpr(
        "explode(array(true, false)) AS is_out", "src", "dst"
    ).selectExpr(
        "if(is_out, src, dst) AS id", "if(is_out, dst, src) AS other", "is_out"
    )


def adjacent_pairs(edges: DataFrame) -> DataFrame:
    """Return `(id, other, forth, back)` for each pair of adjacent vertices, in both orders.

    `forth` flags an edge from `id` to `other`, and `back` flags the reverse edge.
    """
    pairs = explode_endpoints(drop_null_edges(edges)).groupBy("id", "other")
    return pairs.agg(expr("any(is_out) AS forth"), expr("any(NOT is_out) AS back"))


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as `(id)`."""
    return (
        drop_null_edges(edges).selectExpr("explode(array(src, dst)) AS id").distinct()
    )


def count_vertices(edges: DataFrame) -> DataFrame:
    """Return the exact vertex count as a single `(n_vertices)` row. The count is 0 for a graph with no edges."""
    return vertices(edges).agg(count("*").alias("n_vertices"))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Return `(id, in_degree, out_degree, walks_through, kind)` for each vertex.

    `walks_through` counts the two-hop walks with the vertex in the middle, which is its contribution to the
    cost of squaring the graph. `kind` is `source`, `sink` or `inner`.
    """
    return (
        explode_endpoints(distinct_edges(edges))
        .groupBy("id")
        .agg(
            expr("count_if(NOT is_out) AS in_degree"),
            expr("count_if(is_out) AS out_degree"),
        )
        .selectExpr(
            "*",
            "in_degree * out_degree AS walks_through",
            "CASE WHEN in_degree = 0 THEN 'source' WHEN out_degree = 0 THEN 'sink' ELSE 'inner' END AS kind",
        )
    )


def dense_ids(edges: DataFrame) -> DataFrame:
    """Return `(id, dense_id)`, numbering the N vertices from 0 to N-1 in id order."""
    return add_row_index(vertices(edges), "dense_id", "id")


def with_endpoint_values(
    edges: DataFrame, vertex_attrs: DataFrame, column: str
) -> DataFrame:
    """Join `column` from the materialised `vertex_attrs(id, ...)` to each edge as `src_<column>` and `dst_<column>`."""
    for endpoint in ("src", "dst"):
        edges = edges.join(
            vertex_attrs.selectExpr(
                f"id AS {endpoint}", f"{column} AS {endpoint}_{column}"
            ),
            endpoint,
        )
    return edges


def renumber_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return `(src, dst, dense_src, dense_dst)` for each edge, using a `mapping` from `dense_ids`."""
    renumbered = with_endpoint_values(distinct_edges(edges), mapping, "dense_id")
    return renumbered.selectExpr(
        "src", "dst", "src_dense_id AS dense_src", "dst_dense_id AS dense_dst"
    )
