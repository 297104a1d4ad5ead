"""Spark session configuration for graph and replica placement jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These defaults suit any data size. Only `get_session` and `tune` apply them; no query or operator does.
SQL_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # ID columns compress well; without this, Spark underestimates table sizes and broadcasts oversized tables.
    "spark.sql.sources.fileCompressionFactor": "6",
    # Iterative plans repeat the same step many times: reuse its generated code and skip constraint propagation.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}

_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Defaults for sessions created by this package.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Iterative jobs plan hundreds of stages: enlarge the codegen cache and reduce explain and debugging overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every broadcast and sort allocates at least one memory page, which can be up to 64 MB by default.
    "spark.buffer.pageSize": "2m",
    # Streams that never drop late data keep more state than fits on the heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKS_DB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def tune(spark: SparkSession) -> SparkSession:
    """Apply `SQL_DEFAULTS` without overriding explicitly configured settings."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_session(
    app_name: str = "hopgraph", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. Master and resources come from `settings` or from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    return tune(builder.getOrCreate())
