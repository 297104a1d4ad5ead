"""Queries that read or modify each node's local entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size

from hopgraph.functions.formatting import format_map
from hopgraph.jobs import store_updates
from hopgraph.operators.store import local, messages
from hopgraph.plans.inputs import load_tables, resolve_output_path
from hopgraph.plans.shared_sql import LOCAL_TARGETS, PAIRS, READS, ROOM


def parse_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the key and value of every STORE message, flagging malformed ones."""
    store_requests = messages.filter_by_type(
        *load_tables(spark, tables, "requests"), messages.STORE
    )
    return messages.parse_pairs(
        store_requests.select("seq", "payload").distinct()
    ).drop("payload")


PARSE_PAIRS_SQL = f"""
WITH {PAIRS}
SELECT seq, if(valid, fields[1], NULL) AS entry_key, if(valid, fields[2], NULL) AS entry_value, valid FROM pairs"""


def free_capacity(spark: SparkSession, tables: str) -> DataFrame:
    """Count the used and free slots of every node."""
    return local.free_capacity(*load_tables(spark, tables, "overlay_nodes", "holdings"))


FREE_CAPACITY_SQL = (
    f"WITH {ROOM} SELECT node_id, used, free, free > 0 AS has_space FROM room"
)


def lookup_local(spark: SparkSession, tables: str) -> DataFrame:
    """Look up every read at its origin node only."""
    holdings, requests = load_tables(spark, tables, "holdings", "requests")
    return local.lookup_local(holdings, messages.reads(requests))


LOOKUP_LOCAL_SQL = f"""
WITH {READS}
SELECT seq, origin, reads.entry_key, node_id IS NOT NULL AS found, entry_value
FROM reads LEFT JOIN holdings ON node_id = origin AND holdings.entry_key = reads.entry_key"""


def store_snapshot(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return each node's entire store as one record."""
    nodes, holdings = load_tables(spark, tables, "overlay_nodes", "holdings")
    return store_updates.snapshot_stores(
        nodes, holdings, resolve_output_path(spark, output)
    ).select("node_id", *_format_store_columns())


STORE_SNAPSHOT_SQL = """
SELECT node_id, count(entry_key) AS n_entries,
       coalesce(string_agg(entry_key || '->' || entry_value, ', ' ORDER BY entry_key), '') AS store
FROM overlay_nodes LEFT JOIN holdings USING (node_id) GROUP BY node_id"""


def store_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Return each node's store in numbered pages of at most 1,000 entries, which scales to stores of any size."""
    return local.store_pages(
        *load_tables(spark, tables, "overlay_nodes", "holdings")
    ).select("node_id", "page", *_format_store_columns())


STORE_PAGES_SQL = f"""
WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY node_id ORDER BY entry_key) - 1) // {local.PAGE_ENTRIES} AS page
    FROM overlay_nodes LEFT JOIN holdings USING (node_id))
SELECT node_id, page, count(entry_key) AS n_entries,
       coalesce(string_agg(entry_key || '->' || entry_value, ', ' ORDER BY entry_key), '') AS store
FROM paged GROUP BY node_id, page"""


def _format_store_columns() -> tuple[Column, Column]:
    return size("store").cast("bigint").alias("n_entries"), format_map(
        col("store")
    ).alias("store")


def upsert_with_quota(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert the writes at their origin nodes, within capacity, and report every outcome."""
    nodes, holdings, requests = load_tables(
        spark, tables, "overlay_nodes", "holdings", "requests"
    )
    return store_updates.upsert_locally(
        nodes, holdings, requests, resolve_output_path(spark, output)
    )


UPSERT_WITH_QUOTA_SQL = f"""
WITH {LOCAL_TARGETS}
SELECT seq, origin, writes.entry_key,
       if(NOT kept, 'refused', if(seq = first_seq AND NOT held, 'added', 'overwritten')) AS outcome,
       if(kept, last_value, NULL) AS final_value
FROM writes JOIN targets ON node_id = origin AND targets.entry_key = writes.entry_key"""


def delete_keys(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Remove a batch of entries, and report whether each existed."""
    return store_updates.delete_keys(
        *load_tables(spark, tables, "holdings", "key_removals"),
        resolve_output_path(spark, output),
    )


DELETE_KEYS_SQL = """
SELECT seq, node_id, entry_key,
       entry_value IS NOT NULL AND seq = min(seq) OVER (PARTITION BY node_id, entry_key) AS removed
FROM (SELECT DISTINCT * FROM key_removals) LEFT JOIN holdings USING (node_id, entry_key)"""


def apply_change_log(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the holdings after applying an ordered log of local writes and removals."""
    nodes, holdings, requests, removals = load_tables(
        spark, tables, "overlay_nodes", "holdings", "requests", "key_removals"
    )
    return store_updates.apply_change_log(
        nodes, holdings, requests, removals, resolve_output_path(spark, output)
    )
