"""Schemas and readers for the library's Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "edge_lines": "line_no bigint, line string",
    "graph_edges": "src bigint, dst bigint",
    "edge_arrivals": "arrival_id bigint, src bigint, dst bigint, seen_at timestamp",
    "cell_probes": "src bigint, dst bigint",
    "overlay_lines": "line_no bigint, line string",
    "overlay_nodes": "node_id string, capacity int, neighbours array<string>",
    "node_updates": "update_id bigint, node_id string, capacity int, neighbours array<string>",
    "node_losses": "incident_id bigint, node_id string, lost_at timestamp",
    "holdings": "node_id string, entry_key string, entry_value string",
    "requests": "seq bigint, origin string, message_type string, payload string, sent_at timestamp",
    "key_removals": "seq bigint, node_id string, entry_key string",
}


def find_missing_columns(spark: SparkSession, path: str, table_name: str) -> list[str]:
    """Return the columns of `SCHEMAS[table_name]` missing from the files at `path`, which would be read as all nulls."""
    actual_columns = spark.read.parquet(path).columns
    return [
        name
        for name in StructType.fromDDL(SCHEMAS[table_name]).names
        if name not in actual_columns
    ]


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory at `path` with the schema `SCHEMAS[table_name]`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)
