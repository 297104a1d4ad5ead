"""Node registry operators: link extraction, upserts and link audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
)

from hopgraph.functions.formatting import join_with_spaces
from hopgraph.operators.graph.basics import adjacent_pairs

_IS_VALID_UPDATE = "node_id IS NOT NULL AND capacity IS NOT NULL"


def adjacency_to_edges(nodes: DataFrame) -> DataFrame:
    """Return `(src, pos, dst)`: each non-null neighbour with its 0-based position in the declared list."""
    return nodes.selectExpr(
        "node_id AS src", "posexplode(neighbours) AS (pos, dst)"
    ).filter("dst IS NOT NULL")


def peer_links(nodes: DataFrame) -> DataFrame:
    """Return the distinct `(src, dst)` links, excluding self-loops, which searches do not need."""
    return nodes.selectExpr(
        "node_id AS src", "explode(array_distinct(neighbours)) AS dst"
    ).filter("src != dst")


def peer_lists(nodes: DataFrame, in_declared_order: bool) -> DataFrame:
    """Return `(node_id, peers)`: each node's distinct neighbours except itself, in declared order or sorted by id."""
    peers = expr("array_remove(array_distinct(array_compact(neighbours)), node_id)")
    return nodes.select(
        "node_id", (peers if in_declared_order else sort_array(peers)).alias("peers")
    )


def explode_peer_lists(nodes: DataFrame, in_declared_order: bool) -> DataFrame:
    """Return the `peer_links` rows with `pos`, each link's 0-based position in `peer_lists` order."""
    return peer_lists(nodes, in_declared_order).selectExpr(
        "node_id AS src", "posexplode(peers) AS (pos, dst)"
    )


def neighbours(nodes: DataFrame, queries: DataFrame) -> DataFrame:
    """Add each node's space-separated `neighbours` to `queries(node_id, ...)`, or null if it is unregistered."""
    neighbour_lists = nodes.select(
        "node_id", join_with_spaces(col("neighbours")).alias("neighbours")
    )
    return queries.join(neighbour_lists, "node_id", "left").select(
        *queries.columns, "neighbours"
    )


def get_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct updates with a null `node_id` or `capacity`."""
    return updates.filter(f"NOT ({_IS_VALID_UPDATE})").distinct()


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each node's latest valid update by `update_id`: `(node_id, update_id, capacity, neighbours, n_updates)`."""
    valid_updates = updates.filter(_IS_VALID_UPDATE).distinct()
    normalized = valid_updates.withColumn("neighbours", coalesce("neighbours", array()))
    return merge_registrations(normalized.withColumn("n_updates", lit(1)))


def merge_registrations(registrations: DataFrame) -> DataFrame:
    """Merge rows with the `get_latest_updates` schema, keeping the latest record per node and summing `n_updates`."""
    return (
        registrations.groupBy("node_id")
        .agg(
            max_by(struct("update_id", "capacity", "neighbours"), "update_id").alias(
                "newest"
            ),
            F.sum("n_updates").alias("n_updates"),
        )
        .select("node_id", "newest.*", "n_updates")
    )


def merge_nodes(nodes: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates(update_id, node_id, capacity, neighbours)` into the registry and add a `status` to each row.

    A node's latest valid update replaces its entire row. `status` is `added`, `replaced` or `kept`.
    """
    old = nodes.selectExpr("node_id", "struct(capacity, neighbours) AS old")
    new = get_latest_updates(updates).selectExpr(
        "node_id", "struct(capacity, neighbours) AS new"
    )
    return old.join(new, "node_id", "full").selectExpr(
        "node_id",
        "coalesce(new, old).capacity AS capacity",
        "coalesce(new, old).neighbours AS neighbours",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'kept' ELSE 'replaced' END AS status",
    )


def audit_links(nodes: DataFrame) -> DataFrame:
    """Report per-node link issues that could misdirect a search or make it double-count a replica.

    `n_peers` counts the node's distinct neighbours other than itself, `n_unregistered` those missing from the registry,
    and `n_one_way` the registered ones that do not link back. `n_inbound` counts the other nodes that link to it.
    `self_link` and `n_repeats` report self-loops and duplicates in the declared list.
    """
    link_stats = (
        adjacent_pairs(peer_links(nodes))
        .join(
            nodes.selectExpr("node_id AS other", "true AS registered"), "other", "left"
        )
        .groupBy(col("id").alias("node_id"))
        .agg(
            expr("count_if(registered IS NULL) AS n_unregistered"),
            expr("count_if(registered AND NOT back) AS n_one_way"),
            expr("count_if(back) AS n_inbound"),
        )
    )
    declared_stats = nodes.selectExpr(
        "node_id", "array_compact(neighbours) AS listed"
    ).selectExpr(
        "node_id",
        "bigint(size(array_except(listed, array(node_id)))) AS n_peers",
        "array_contains(listed, node_id) AS self_link",
        "bigint(size(listed) - size(array_distinct(listed))) AS n_repeats",
    )
    return declared_stats.join(link_stats, "node_id", "left").fillna(
        0, link_stats.columns[1:]
    )
