"""Find the overlay's articulation points (single points of failure) using a spanning tree and its fundamental cycles.

See Tarjan and Vishkin, "An efficient parallel biconnectivity algorithm", 1985.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from hopgraph.concurrency import run_concurrently
from hopgraph.operators.graph.basics import explode_endpoints, with_endpoint_values
from hopgraph.operators.graph.components import weak_components
from hopgraph.operators.graph.frontier import prepare_search_edges
from hopgraph.operators.graph.trails import ShortestPathSearch
from hopgraph.operators.overlay.registry import peer_links
from hopgraph.scratch import union_materialized, materialize, materialize_all


def find_cut_nodes(nodes: DataFrame) -> DataFrame:
    """Return `(node_id, n_pieces, n_cut_off, is_cut)`: how removing each node alone would split its component.

    Links are treated as undirected, and only those between registered nodes count. The rest of the connected
    component splits into `n_pieces` components, with `n_cut_off` nodes outside the largest one.
    """
    links = peer_links(nodes).join(nodes.selectExpr("node_id AS dst"), "dst", "semi")
    links = materialize(
        explode_endpoints(links).selectExpr("id AS src", "other AS dst").distinct()
    )
    search_edges, roots = run_concurrently(
        nodes.sparkSession,
        lambda: prepare_search_edges(links),
        lambda: materialize(
            weak_components(links)
            .filter("id = component")
            .selectExpr("id AS origin", "n_members")
        ),
    )
    search = ShortestPathSearch(search_edges, roots)
    tree = search.all_rings().selectExpr("node_id AS id", "origin", "parent", "hops")
    sizes, same_cycle_pairs = _aggregate_subtrees(
        search.rings,
        with_endpoint_values(links, tree.withColumn("at", struct("*")), "at"),
    )

    # A tree link is identified by its child node. Links in the same block (biconnected component) stay connected
    # when their parent node is removed.
    blocks = tree.join(weak_components(same_cycle_pairs), "id", "left").withColumn(
        "block", coalesce("component", "id")
    )
    blocks = materialize(blocks.select("id", "origin", "parent", "block"))
    child_block_stats = (
        blocks.join(sizes, "id")
        .join(blocks.selectExpr("id AS parent", "block AS block_above"), "parent")
        .filter("block != block_above")
        .groupBy(col("parent").alias("id"), "block")
        .agg(F.sum("size").alias("size"))
        .groupBy("id")
        .agg(
            count("*").alias("n_pieces"),
            F.sum("size").alias("n_below"),
            F.max("size").alias("largest"),
        )
    )
    removal_impact = (
        blocks.join(roots, "origin")
        .join(child_block_stats, "id", "left")
        .fillna(0, ["n_pieces", "n_below", "largest"])
        .withColumn("n_above", expr("n_members - 1 - n_below"))
        .selectExpr(
            "id AS node_id",
            "n_pieces + int(n_above > 0) AS n_pieces",
            "n_members - 1 - greatest(largest, n_above) AS n_cut_off",
        )
    )
    all_nodes = (
        nodes.select("node_id")
        .join(removal_impact, "node_id", "left")
        .fillna(0, ["n_pieces", "n_cut_off"])
    )
    return all_nodes.withColumn("is_cut", col("n_pieces") >= 2)


def _aggregate_subtrees(
    levels: list[DataFrame], links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Traverse the tree bottom-up by level and return each subtree's `(id, size)` and `(src, dst)` pairs of tree links.

    Every non-tree link closes a cycle and connects nodes at most one level apart. Both endpoints are traced up in
    lockstep to their lowest common ancestor, and the tree links traversed are paired as lying on the same cycle.
    """
    non_tree_links = materialize(
        links.filter(
            "src_at.hops > dst_at.hops AND src_at.parent != dst OR src_at.hops = dst_at.hops AND src < dst"
        )
        .withColumn("level", expr("if(src_at.hops > dst_at.hops, src_at.parent, src)"))
        .select("src", "level", "dst", "dst_at.hops")
    )
    sizes, pairs = [], []
    for hops in range(len(levels), 0, -1):
        level_nodes = levels[hops - 1].selectExpr("node_id AS id", "parent")
        members = level_nodes.withColumn("size", lit(1))
        level_pairs = non_tree_links.filter(col("hops") == hops).select("level", "dst")
        if sizes:
            members = members.union(sizes[-1].selectExpr("parent", "NULL", "size"))
            level_pairs = level_pairs.union(
                pairs[-1]
                .filter("src_parent != dst_parent")
                .select("src_parent", "dst_parent")
            )
        level_pairs = level_pairs.selectExpr(
            "least(level, dst) AS src", "greatest(level, dst) AS dst"
        ).distinct()
        subtrees = members.groupBy("id").agg(
            F.max("parent").alias("parent"), F.sum("size").alias("size")
        )
        subtrees, level_pairs = materialize_all(
            subtrees, with_endpoint_values(level_pairs, level_nodes, "parent")
        )
        sizes.append(subtrees)
        pairs.append(level_pairs)
    child_parent_pairs = (
        union_materialized(pairs)
        .filter("src_parent != dst_parent")
        .select("src", "src_parent")
    )
    same_cycle_pairs = (
        union_materialized(pairs)
        .select("src", "dst")
        .union(child_parent_pairs)
        .union(non_tree_links.select("src", "level"))
    )
    return union_materialized(sizes).drop("parent"), same_cycle_pairs
