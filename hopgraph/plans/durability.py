"""Queries that audit key durability under node losses, and that repair the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopgraph.jobs import store_updates
from hopgraph.operators.store import audits
from hopgraph.plans.inputs import load_tables, resolve_output_path
from hopgraph.plans.shared_sql import SURVIVORS


def surviving_holdings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the entries that remain after the node losses."""
    return audits.surviving_holdings(
        *load_tables(spark, tables, "holdings", "node_losses")
    )


SURVIVING_HOLDINGS_SQL = (
    f"WITH {SURVIVORS} SELECT node_id, entry_key, entry_value FROM survivors"
)


def replica_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report each stored key's replica and distinct value counts after the losses, and whether at least five replicas remain."""
    return audits.replica_audit(*load_tables(spark, tables, "holdings", "node_losses"))


REPLICA_AUDIT_SQL = f"""
WITH {SURVIVORS}
SELECT entry_key, count(node_id) AS n_copies, count(DISTINCT entry_value) AS n_values,
       n_copies >= 1 AS available, n_copies >= 5 AS fully_replicated
FROM (SELECT DISTINCT entry_key FROM holdings) LEFT JOIN survivors USING (entry_key) GROUP BY entry_key"""


def incident_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Count the lost replicas, under-replicated keys and permanently lost keys for each failure incident in isolation."""
    return audits.incident_impact(
        *load_tables(spark, tables, "holdings", "node_losses")
    )


INCIDENT_IMPACT_SQL = """
WITH lost AS (SELECT DISTINCT incident_id, node_id FROM node_losses),
copies AS (SELECT node_id, entry_key, count(*) OVER (PARTITION BY entry_key) AS n_copies FROM holdings),
hit AS (
    SELECT *, n_copies - count(*) OVER (PARTITION BY incident_id, entry_key) AS n_left
    FROM lost LEFT JOIN copies USING (node_id)
)
SELECT incident_id, count(DISTINCT node_id) AS n_nodes, count(entry_key) AS n_copies_lost,
       count(DISTINCT entry_key) AS n_keys_hit, count(DISTINCT entry_key) FILTER (n_left = 0) AS n_keys_lost,
       count(DISTINCT entry_key) FILTER (n_left BETWEEN 1 AND 4) AS n_keys_short
FROM hit GROUP BY incident_id"""


def node_criticality(spark: SparkSession, tables: str) -> DataFrame:
    """Report the impact of losing each node in isolation."""
    return audits.node_criticality(*load_tables(spark, tables, "holdings"))


NODE_CRITICALITY_SQL = """
SELECT node_id, count(*) AS n_entries, count(*) FILTER (of_key = 1) AS n_sole_keys,
       count(*) FILTER (of_value = 1) AS n_sole_values, count(*) FILTER (of_key = 5) AS n_at_margin
FROM (SELECT node_id, count(*) OVER (PARTITION BY entry_key) AS of_key,
             count(*) OVER (PARTITION BY entry_key, entry_value) AS of_value FROM holdings)
GROUP BY node_id"""


def repair_replicas(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the new replicas that restore each key to a replication factor of five after the losses."""
    nodes, holdings, losses = load_tables(
        spark, tables, "overlay_nodes", "holdings", "node_losses"
    )
    return store_updates.repair(
        nodes, holdings, losses, resolve_output_path(spark, output)
    )


def reconcile_copies(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the corrections that set all replicas of a key to its most common value."""
    return store_updates.reconcile(
        *load_tables(spark, tables, "holdings"), resolve_output_path(spark, output)
    )


RECONCILE_COPIES_SQL = """
WITH agreed AS (
    SELECT entry_key, entry_value AS new_value, count(*) AS n_votes FROM holdings GROUP BY entry_key, entry_value
    QUALIFY row_number() OVER (PARTITION BY entry_key ORDER BY n_votes DESC, new_value) = 1
)
SELECT node_id, entry_key, entry_value AS old_value, new_value, n_votes
FROM holdings JOIN agreed USING (entry_key) WHERE entry_value <> new_value"""


def rebalance_holdings(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the moves that transfer entries from nodes over capacity to reachable nodes with free slots."""
    return store_updates.rebalance(
        *load_tables(spark, tables, "overlay_nodes", "holdings"),
        resolve_output_path(spark, output),
    )


def maintenance_waves(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Group nodes into waves that can be taken offline together while every replicated key stays available."""
    return store_updates.plan_maintenance(
        *load_tables(spark, tables, "holdings"), resolve_output_path(spark, output)
    )
