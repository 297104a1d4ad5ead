"""Approximate, sampling and machine learning queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hopgraph.jobs import learning, store_updates
from hopgraph.models import embeddings
from hopgraph.operators.graph import estimates, random_walks
from hopgraph.operators.store import summaries
from hopgraph.plans.inputs import load_tables, resolve_output_path

LINK_PREDICTION_CUTOFF = datetime(2025, 3, 17, tzinfo=timezone.utc)
FORECAST_WEEK = datetime(2025, 3, 24, tzinfo=timezone.utc)


def approx_graph_size(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of vertices, edges, two-hop pairs and four-hop pairs in the graph."""
    return estimates.approx_graph_size(*load_tables(spark, tables, "graph_edges"))


def approx_four_hop_fanout(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of four-hop neighbours of each vertex."""
    return estimates.approx_fanout(*load_tables(spark, tables, "graph_edges"), hops=4)


def approx_hop_plot(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of vertex pairs within each hop distance."""
    return estimates.approx_hop_plot(*load_tables(spark, tables, "graph_edges"))


def approx_hot_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Find the hot keys that account for at least 0.5% of all read traffic."""
    return summaries.approx_hot_keys(*load_tables(spark, tables, "requests"))


def approx_key_presence(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Test the keys of read requests for membership in a compact sketch of the stored keys."""
    return store_updates.screen_reads(
        *load_tables(spark, tables, "holdings", "requests"),
        resolve_output_path(spark, output),
    )


def approx_store_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Find node pairs whose key sets largely overlap, so they should not share a failure domain."""
    return summaries.compute_store_overlap(*load_tables(spark, tables, "holdings"))


STORE_OVERLAP_SQL = """
WITH members AS (
    SELECT node_id, entry_key, count(*) OVER (PARTITION BY node_id) AS size FROM holdings QUALIFY size >= 5
)
SELECT a.node_id AS node_a, b.node_id AS node_b, count(*) / (a.size + b.size - count(*)) AS overlap
FROM members a JOIN members b ON a.entry_key = b.entry_key AND a.node_id < b.node_id
GROUP BY a.node_id, b.node_id, a.size, b.size HAVING overlap >= 0.5"""


def sample_four_hop_walks(spark: SparkSession, tables: str, seed: int = 0) -> DataFrame:
    """Sample one four-hop random walk from every vertex that has an outgoing edge."""
    return random_walks.sample_walks(
        *load_tables(spark, tables, "graph_edges"), length=4, seed=seed
    )


def link_prediction(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cut: datetime = LINK_PREDICTION_CUTOFF,
) -> DataFrame:
    """Score each requested pair that has no edge as of the cutoff `cut`. Higher scores mean an edge is more likely."""
    edges, pairs, arrivals = load_tables(
        spark, tables, "graph_edges", "cell_probes", "edge_arrivals"
    )
    return learning.predict_links(
        edges, pairs, arrivals, cut, resolve_output_path(spark, output)
    )


def write_demand_forecast(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    target_week: datetime = FORECAST_WEEK,
) -> DataFrame:
    """Forecast the number of writes each node receives in the target week."""
    nodes, requests = load_tables(spark, tables, "overlay_nodes", "requests")
    return learning.forecast_writes(
        nodes, requests, target_week, resolve_output_path(spark, output)
    )


def vertex_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a unit-length embedding per vertex from its two-hop and four-hop walks, one column per dimension."""
    vectors = embeddings.vertex_embeddings(*load_tables(spark, tables, "graph_edges"))
    dim_exprs = (
        f"double(embedding[{dim}]) AS x{dim:02d}"
        for dim in range(embeddings.DIMENSIONS)
    )
    return vectors.selectExpr("id", *dim_exprs)
