"""Helpers for keying documents and joining results back to them."""

from __future__ import annotations

import threading
import uuid
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from hopgraph.scratch import materialize

MAX_RANK = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
# Per-session stack of the shuffle cleanup config values saved by in-flight writes, oldest first.
_saved_settings: dict[SparkSession, list[str]] = defaultdict(list)


def clean_utf8(column: str = "text") -> Column:
    """Return `column` as a string, replacing null with "" and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def doc_key() -> Column:
    """Build a `(rank, version)` key that sorts by id and distinguishes different texts with the same or a null id."""
    rank = coalesce(col("doc_id").cast("long"), lit(MAX_RANK))
    return struct(rank.alias("rank"), xxhash64(clean_utf8()).alias("version"))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` to `df` as a top-level column."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_on_doc_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `docs` to `results`, which must have at most one row per `doc` key. Unmatched rows get nulls."""
    join_key = temp_column_name()
    struct_name = temp_column_name()
    packed = results.select(
        col("doc").alias(join_key),
        struct(*results.drop("doc").columns).alias(struct_name),
    )
    return with_struct_fields(
        docs.withColumn(join_key, doc_key()).join(packed, join_key, "left"),
        col(struct_name),
    ).drop(join_key, struct_name)


def materialise_table(
    df: DataFrame, partition_by: list[str] | None = None
) -> DataFrame:
    """Materialise `df` as a table in the shared directory, freeing its upstream shuffle files once it is written.

    This temporarily sets a session config. With concurrent writes, the last to finish restores the original value.
    """
    spark = df.sparkSession
    with _lock:
        _saved_settings[spark].append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, partition_by=partition_by)
    finally:
        with _lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _saved_settings[spark].pop())
            if not _saved_settings[spark]:
                del _saved_settings[spark]
