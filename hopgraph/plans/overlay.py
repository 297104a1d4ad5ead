"""Queries on the node registry and overlay reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hopgraph.functions.formatting import join_with_spaces
from hopgraph.jobs import store_updates
from hopgraph.operators.graph import search
from hopgraph.operators.overlay import coverage, cut_nodes, reach, registry
from hopgraph.operators.store import messages
from hopgraph.plans.inputs import load_tables, resolve_output_path
from hopgraph.plans.shared_sql import (
    NEIGHBOUR_TEXT,
    REQUEST_REACH,
    ROOM,
    WINNING_UPDATES,
    reach_sql,
)

_REACH = reach_sql("overlay_nodes")
_MERGED = f"""{WINNING_UPDATES},
merged AS (
    SELECT node_id, capacity, neighbours,
           if(node_id IN (SELECT node_id FROM overlay_nodes), 'replaced', 'added') AS status
    FROM winners
    UNION ALL SELECT node_id, capacity, neighbours, 'kept' FROM overlay_nodes ANTI JOIN winners USING (node_id)
)"""


def merge_nodes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert the batch of registrations into the node registry."""
    nodes, updates = load_tables(spark, tables, "overlay_nodes", "node_updates")
    merged = store_updates.merge_registry(
        nodes, updates, resolve_output_path(spark, output)
    )
    return merged.withColumn("neighbours", join_with_spaces(col("neighbours")))


MERGE_NODES_SQL = f"WITH {_MERGED} SELECT node_id, capacity, {NEIGHBOUR_TEXT} AS neighbours, status FROM merged"


def replace_nodes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Re-register nodes, which clears their stores, and report the keys that lose replicas."""
    nodes, updates, holdings = load_tables(
        spark, tables, "overlay_nodes", "node_updates", "holdings"
    )
    return store_updates.replace_nodes(
        nodes, updates, holdings, resolve_output_path(spark, output)
    )


REPLACE_NODES_SQL = f"""
WITH {_MERGED}
SELECT entry_key, count(*) AS copies_before, count(*) FILTER (status IS DISTINCT FROM 'replaced') AS copies_after,
       copies_after > 0 AS available
FROM holdings LEFT JOIN merged USING (node_id) GROUP BY entry_key HAVING bool_or(status = 'replaced')"""


def adjacency_to_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the adjacency lists to an edge table for use with the graph operators."""
    return registry.adjacency_to_edges(*load_tables(spark, tables, "overlay_nodes"))


ADJACENCY_TO_EDGES_SQL = """
SELECT * FROM (
    SELECT node_id AS src, (generate_subscripts(neighbours, 1) - 1)::INTEGER AS pos, unnest(neighbours) AS dst
    FROM overlay_nodes
) WHERE dst IS NOT NULL"""


def neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Return the node's neighbour list for each `GET_NEIGHBOURS` request."""
    nodes, requests = load_tables(spark, tables, "overlay_nodes", "requests")
    return registry.neighbours(nodes, messages.get_neighbour_requests(requests))


NEIGHBOURS_SQL = f"""
SELECT DISTINCT seq, origin AS node_id, if(n.node_id IS NULL, NULL, {NEIGHBOUR_TEXT}) AS neighbours
FROM requests LEFT JOIN overlay_nodes n ON n.node_id = origin
WHERE message_type = 'GET_NEIGHBOURS' AND origin IS NOT NULL"""


def bfs_distances(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the hop distance from each request origin to every reachable node."""
    nodes, requests = load_tables(spark, tables, "overlay_nodes", "requests")
    return search.bfs_distances(registry.peer_links(nodes), requests)


BFS_DISTANCES_SQL = f"WITH RECURSIVE {REQUEST_REACH} SELECT * FROM reach SEMI JOIN requests USING (origin)"


def overlay_link_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit each node for self-links and for duplicate, dangling and one-way links."""
    return registry.audit_links(*load_tables(spark, tables, "overlay_nodes"))


OVERLAY_LINK_AUDIT_SQL = """
WITH links AS (SELECT node_id AS src, unnest(neighbours) AS dst FROM overlay_nodes),
peers AS (SELECT DISTINCT * FROM links WHERE src <> dst),
dangling AS (FROM peers WHERE dst NOT IN (SELECT node_id FROM overlay_nodes)),
one_way AS (FROM peers EXCEPT FROM dangling EXCEPT SELECT dst, src FROM peers)
SELECT node_id,
       (SELECT count(*) FROM peers WHERE src = node_id) AS n_peers,
       coalesce(list_contains(neighbours, node_id), false) AS self_link,
       (list_count(neighbours) - list_unique(neighbours))::BIGINT AS n_repeats,
       (SELECT count(*) FROM dangling WHERE src = node_id) AS n_unregistered,
       (SELECT count(*) FROM one_way WHERE src = node_id) AS n_one_way,
       (SELECT count(*) FROM peers WHERE dst = node_id) AS n_inbound
FROM overlay_nodes"""


def overlay_eccentricity(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each node's reachable node count and its maximum and mean hop distance."""
    return reach.compute_eccentricity(*load_tables(spark, tables, "overlay_nodes"))


OVERLAY_ECCENTRICITY_SQL = f"""
WITH RECURSIVE {_REACH},
targets AS (SELECT origin, hops FROM reach SEMI JOIN overlay_nodes USING (node_id) WHERE hops > 0)
SELECT node_id, count(hops) AS n_reached, max(hops) AS max_hops, avg(hops) AS mean_hops
FROM overlay_nodes LEFT JOIN targets ON origin = node_id GROUP BY node_id"""


def update_reach_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Count the reachable nodes that each node would gain or lose if the batch of registrations were applied."""
    return reach.compute_reach_impact(
        *load_tables(spark, tables, "overlay_nodes", "node_updates")
    )


UPDATE_REACH_IMPACT_SQL = f"""
WITH RECURSIVE {_MERGED}, {reach_sql("overlay_nodes", "earlier")}, {reach_sql("merged", "later")}
SELECT origin AS node_id, count(earlier.hops) AS reach_before, count(later.hops) AS reach_after,
       count(*) - reach_after AS n_lost, count(*) - reach_before AS n_gained
FROM earlier FULL JOIN later USING (origin, node_id)
WHERE origin IN (SELECT node_id FROM overlay_nodes) GROUP BY origin"""


def write_headroom(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether a new key written at each node would get five replicas, and the hop distance to the fifth."""
    headroom = reach.compute_write_headroom(
        *load_tables(spark, tables, "overlay_nodes", "holdings")
    )
    return headroom.withColumnRenamed("last_copy_hops", "fifth_hops")


WRITE_HEADROOM_SQL = f"""
WITH RECURSIVE {_REACH}, {ROOM},
spare AS (SELECT origin, hops, free FROM reach JOIN room USING (node_id) WHERE free > 0)
SELECT node_id, count(hops) AS n_open, coalesce(sum(free), 0)::BIGINT AS free_slots, n_open >= 5 AS can_store,
       list(hops ORDER BY hops)[5] AS fifth_hops
FROM overlay_nodes LEFT JOIN spare ON origin = node_id GROUP BY node_id"""


def key_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count the distinct keys available to each node locally, within two hops and within four hops."""
    return coverage.key_coverage(
        *load_tables(spark, tables, "overlay_nodes", "holdings")
    )


KEY_COVERAGE_SQL = f"""
WITH RECURSIVE {_REACH},
distances AS (SELECT origin, min(hops) AS hops FROM reach JOIN holdings USING (node_id) GROUP BY origin, entry_key)
SELECT node_id, count(*) FILTER (hops = 0) AS keys_local, count(*) FILTER (hops <= 2) AS keys_within_two,
       count(*) FILTER (hops <= 4) AS keys_within_four
FROM overlay_nodes LEFT JOIN distances ON origin = node_id GROUP BY node_id"""


def overlay_cut_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Find the overlay's cut nodes (articulation points) and how many nodes each one's removal would disconnect."""
    return cut_nodes.find_cut_nodes(*load_tables(spark, tables, "overlay_nodes"))


def connect_overlay_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Add the fewest links that make the overlay strongly connected, and write the updated registry."""
    return store_updates.connect_overlay(
        *load_tables(spark, tables, "overlay_nodes"), resolve_output_path(spark, output)
    )
