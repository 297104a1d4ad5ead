"""Queries that backfill a stream from a full table and return its persisted output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hopgraph.functions.formatting import join_with_spaces
from hopgraph.plans import shared_sql
from hopgraph.plans.inputs import load_tables, resolve_output_path
from hopgraph.streaming.graph import FourHopStream, TimedWalkStream, VertexCountStream
from hopgraph.streaming.monitors import (
    LossAlertStream,
    NodeRegistryStream,
    ReadHitRateStream,
)
from hopgraph.streaming.writes import QuotaUpsertStream, ReplicatedStoreStream

_ARRIVALS = """
arrivals AS (
    SELECT DISTINCT arrival_id, src, dst, make_timestamp(epoch_us(seen_at)) AS seen_at FROM edge_arrivals
    WHERE src IS NOT NULL AND dst IS NOT NULL
)"""


def stream_four_hop(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the four-hop pairs in the edge stream, with the time each pair was first connected."""
    return FourHopStream(spark, resolve_output_path(spark, output)).backfill(
        *load_tables(spark, tables, "edge_arrivals")
    )


TIMED_FOUR_HOP_SQL = f"""
WITH {_ARRIVALS}, edges AS (SELECT src, dst, min(seen_at) AS since FROM arrivals GROUP BY ALL)
SELECT a.src, d.dst, min(greatest(a.since, b.since, c.since, d.since)) AS joined_at
FROM edges a JOIN edges b ON b.src = a.dst JOIN edges c ON c.src = b.dst JOIN edges d ON d.src = c.dst GROUP BY ALL"""


def stream_timed_walks(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Find two-hop temporal walks in the edge stream: an edge into a vertex, then one out of it within an hour."""
    return TimedWalkStream(spark, resolve_output_path(spark, output)).backfill(
        *load_tables(spark, tables, "edge_arrivals")
    )


TIMED_WALKS_SQL = f"""
WITH {_ARRIVALS}
SELECT a.arrival_id AS first_id, b.arrival_id AS second_id, a.src, a.dst AS via, b.dst, b.seen_at AS completed_at
FROM arrivals a JOIN arrivals b ON b.src = a.dst
WHERE a.arrival_id <> b.arrival_id AND b.seen_at BETWEEN a.seen_at AND a.seen_at + INTERVAL 1 HOUR"""


def stream_vertex_count(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return daily new and cumulative counts of distinct vertices and edges in the edge stream."""
    return VertexCountStream(spark, resolve_output_path(spark, output)).backfill(
        *load_tables(spark, tables, "edge_arrivals")
    )


DAILY_COUNTS_SQL = f"""
WITH {_ARRIVALS},
edges AS (SELECT min(seen_at)::DATE AS since FROM arrivals GROUP BY src, dst),
ends AS (SELECT unnest([src, dst]) AS id, seen_at FROM arrivals),
vertices AS (SELECT min(seen_at)::DATE AS since FROM ends GROUP BY id)
SELECT seen_date,
       (SELECT count(*) FROM vertices WHERE since = seen_date) AS new_vertices,
       (SELECT count(*) FROM edges WHERE since = seen_date) AS new_edges,
       (SELECT count(*) FROM vertices WHERE since <= seen_date) AS n_vertices,
       (SELECT count(*) FROM edges WHERE since <= seen_date) AS n_edges
FROM (SELECT DISTINCT seen_at::DATE AS seen_date FROM arrivals)"""


def stream_node_registry(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the node registry from a stream that may contain duplicate or out-of-order registrations."""
    nodes = NodeRegistryStream(spark, resolve_output_path(spark, output)).backfill(
        *load_tables(spark, tables, "node_updates")
    )
    return nodes.withColumn("neighbours", join_with_spaces(col("neighbours")))


NODE_REGISTRY_SQL = f"""
WITH {shared_sql.WINNING_UPDATES}
SELECT node_id, update_id, capacity, {shared_sql.NEIGHBOUR_TEXT} AS neighbours, n_updates FROM winners"""


def stream_quota_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert a stream of local writes, enforcing each node's capacity, and return the resulting holdings."""
    nodes, holdings, requests = load_tables(
        spark, tables, "overlay_nodes", "holdings", "requests"
    )
    return QuotaUpsertStream(
        spark, resolve_output_path(spark, output), nodes, holdings
    ).backfill(requests)


UPSERTED_HOLDINGS_SQL = f"""
WITH {shared_sql.LOCAL_TARGETS}
SELECT node_id, entry_key, coalesce(last_value, entry_value) AS entry_value, last_seq
FROM holdings FULL JOIN (FROM targets WHERE kept) USING (node_id, entry_key)"""


def stream_replicated_store(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Apply a stream of writes with a replication factor of five and return the resulting holdings."""
    nodes, holdings, requests = load_tables(
        spark, tables, "overlay_nodes", "holdings", "requests"
    )
    return ReplicatedStoreStream(
        spark, resolve_output_path(spark, output), nodes, holdings
    ).backfill(requests)


def stream_read_hit_rate(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Aggregate a stream of reads into hourly local hits, remote hits, misses and mean hop distance."""
    nodes, holdings, requests = load_tables(
        spark, tables, "overlay_nodes", "holdings", "requests"
    )
    return ReadHitRateStream(
        spark, resolve_output_path(spark, output), nodes, holdings
    ).backfill(requests)


HOURLY_HIT_RATE_SQL = f"""
WITH RECURSIVE {shared_sql.REQUEST_REACH}, {shared_sql.READS}, {shared_sql.nearest_sql("holdings")}
SELECT date_trunc('hour', make_timestamp(epoch_us(sent_at))) AS hour_start, count(*) FILTER (hops = 0) AS n_local,
       count(*) FILTER (hops > 0) AS n_remote, count(*) FILTER (hops IS NULL) AS n_missed, avg(hops) AS mean_hops
FROM reads LEFT JOIN nearest USING (seq) WHERE sent_at IS NOT NULL GROUP BY ALL"""


def stream_loss_alerts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return an alert for each key left with at most one replica by a stream of node failures."""
    holdings, losses = load_tables(spark, tables, "holdings", "node_losses")
    return LossAlertStream(
        spark, resolve_output_path(spark, output), holdings
    ).backfill(losses)


LOSS_ALERTS_SQL = """
WITH lost AS (SELECT node_id, make_timestamp(epoch_us(min(lost_at))) AS since FROM node_losses GROUP BY node_id)
SELECT entry_key, count(since) AS copies_lost, count(*) - count(since) AS copies_left,
       min(node_id) FILTER (since IS NULL) AS last_holder, max(since) AS alert_at
FROM holdings LEFT JOIN lost USING (node_id) GROUP BY entry_key HAVING copies_lost > 0 AND copies_left <= 1"""
