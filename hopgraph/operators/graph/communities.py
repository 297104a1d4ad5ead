"""Community detection by label propagation (Raghavan, Albert and Kumara, 2007)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from hopgraph.operators.graph.basics import explode_endpoints, drop_null_edges
from hopgraph.operators.graph.sliced_edges import SaltedEdges
from hopgraph.operators.skew import join_summary
from hopgraph.scratch import materialize, release


def vertex_communities(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Return `(id, community, n_members)` after exactly `iterations` steps, ignoring direction and duplicate edges.

    Each vertex's label is initialized to its id. In each iteration, all vertices synchronously adopt the most frequent
    label among themselves and their neighbours, breaking ties by largest label. Label counts are partially aggregated
    before the shuffle, which limits skew from hubs.
    """
    if iterations < 0:
        raise ValueError("iterations must not be negative")
    adjacency = explode_endpoints(drop_null_edges(edges)).selectExpr(
        "id AS src", "explode(array(id, other)) AS dst"
    )
    adjacency = materialize(adjacency.distinct())
    salted_edges = SaltedEdges(adjacency)
    labels = adjacency.filter("src = dst").toDF("node_id", "community")
    for _ in range(iterations):
        label_counts = salted_edges.send(labels).groupBy("node_id", "community").count()
        new_labels = label_counts.groupBy("node_id").agg(
            expr("max(struct(count, community)).community AS community")
        )
        previous, labels = labels, materialize(new_labels)
        release(previous)
    sizes = labels.groupBy("community").agg(count("*").alias("n_members"))
    return join_summary(labels, sizes, "community").selectExpr(
        "node_id AS id", "community", "n_members"
    )
