"""Per-node reachability reports. They aggregate bit-packed BFS levels and never shuffle the full list of node pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr, when

from hopgraph.concurrency import run_concurrently
from hopgraph.operators.graph.frontier import prepare_search_edges
from hopgraph.operators.graph.search import Search
from hopgraph.operators.overlay.registry import merge_nodes, peer_links
from hopgraph.operators.store import REPLICATION_FACTOR
from hopgraph.operators.store.local import free_capacity
from hopgraph.scratch import materialize


def search_from_every_node(nodes: DataFrame, max_hops: int | None = None) -> Search:
    """Create a search over the peer links with every registered node as an origin."""
    return Search.over(
        peer_links(nodes), nodes.selectExpr("node_id AS origin"), max_hops
    )


def compute_eccentricity(nodes: DataFrame) -> DataFrame:
    """Return `(node_id, n_reached, max_hops, mean_hops)` over the other registered nodes reachable from each node."""
    search = search_from_every_node(nodes)
    level_counts = (
        search.all_rings()
        .join(nodes, "node_id", "semi")
        .groupBy("word", "hops", "mask")
        .count()
    )
    return (
        search.unpack(level_counts)
        .groupBy(col("origin").alias("node_id"))
        .agg(
            expr("sum(count) - 1 AS n_reached"),
            expr("nullif(max(hops), 0) AS max_hops"),
            expr("try_divide(sum(hops * count), sum(count) - 1) AS mean_hops"),
        )
    )


def compute_reach_impact(nodes: DataFrame, updates: DataFrame) -> DataFrame:
    """Return `(node_id, reach_before, reach_after, n_lost, n_gained)`: how `updates` would change reachability.

    A node's reachable set includes the node itself and unregistered ids.
    """
    old_search = search_from_every_node(nodes)
    new_search = Search(
        prepare_search_edges(materialize(peer_links(merge_nodes(nodes, updates)))),
        old_search.slots,
    )
    before, after = run_concurrently(
        nodes.sparkSession, old_search.all_rings, new_search.all_rings
    )
    comparison = (
        before.selectExpr("word", "node_id", "mask AS before", "0L AS after")
        .union(after.selectExpr("word", "node_id", "0L", "mask"))
        .groupBy("word", "node_id")
        .agg(bit_or("before").alias("before"), bit_or("after").alias("after"))
        .selectExpr("*", "before | after AS mask")
    )
    return (
        old_search.unpack(comparison)
        .groupBy(col("origin").alias("node_id"))
        .agg(
            expr("count_if(before & bit != 0) AS reach_before"),
            expr("count_if(after & bit != 0) AS reach_after"),
            expr("count_if(after & bit = 0) AS n_lost"),
            expr("count_if(before & bit = 0) AS n_gained"),
        )
    )


def compute_write_headroom(
    nodes: DataFrame, replicas: DataFrame, n_replicas: int = REPLICATION_FACTOR
) -> DataFrame:
    """Report whether a new key written at each node could be fully replicated, and within how many hops.

    Returns `(node_id, n_open, free_slots, can_store, last_copy_hops)`: the number of reachable nodes with free
    capacity, their total free slots, and the hops to the farthest of the nearest `n_replicas` (null if too few).
    """
    search = search_from_every_node(nodes)
    available_nodes = materialize(free_capacity(nodes, replicas).filter("has_space"))
    levels = search.all_rings().join(available_nodes, "node_id")
    return (
        search.unpack(levels)
        .groupBy(col("origin").alias("node_id"), "hops")
        .agg(count("*").alias("n_open"), F.sum("free").alias("free"))
        .withColumn(
            "n_within",
            F.sum("n_open").over(Window.partitionBy("node_id").orderBy("hops")),
        )
        .groupBy("node_id")
        .agg(
            F.sum("n_open").alias("n_open"),
            F.sum("free").alias("free_slots"),
            F.min(when(col("n_within") >= n_replicas, col("hops"))).alias(
                "last_copy_hops"
            ),
        )
        .join(nodes.select("node_id"), "node_id", "right")
        .fillna(0, ["n_open", "free_slots"])
        .select(
            "node_id",
            "n_open",
            "free_slots",
            (col("n_open") >= n_replicas).alias("can_store"),
            "last_copy_hops",
        )
    )
