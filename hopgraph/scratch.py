"""Intermediate tables in the cluster's shared checkpoint directory.

Iterative jobs truncate their lineage by writing Parquet under `spark.checkpoint.dir`. A materialized table
survives executor loss and gives the optimizer size statistics for choosing the next join strategy.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from hopgraph.concurrency import run_concurrently
from hopgraph.session import is_local
from hopgraph.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A row group is the smallest unit a task can read. ID-only rows are tiny, so cap the row count to keep parallelism.
_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "100000",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_lock = threading.Lock()
_application_folders: dict[tuple[str, str], str] = {}
_table_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[list[DataFrame] | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hopgraph-"))
    return get_shared_folder(spark)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    checkpoint_dir = get_shared_folder(spark)
    key = spark.sparkContext.applicationId, checkpoint_dir
    with _lock:
        if key not in _application_folders:
            folder = Folder(
                spark, f"{checkpoint_dir}/hopgraph-scratch-{uuid.uuid4().hex}"
            )
            folder.filesystem.mkdirs(folder.location)
            folder.filesystem.deleteOnExit(folder.location)
            _application_folders[key] = folder.path
    return f"{_application_folders[key]}/{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    spark: SparkSession | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write `df` to a scratch table and read it back, using its own session unless `spark` is given."""
    spark = spark or df.sparkSession
    if df in _table_folders and spark is df.sparkSession and not partition_by:
        # Already materialized. Return a new DataFrame so this caller cannot release another caller's table.
        return df.select("*")
    path = new_scratch_path(spark)
    df.write.options(**_WRITE_OPTIONS).parquet(path, partitionBy=partition_by)
    table = _scan(spark, df.schema, path)
    _table_folders[table] = Folder(spark, path)
    if (scoped_tables := _scope.get()) is not None:
        scoped_tables.append(table)
    return table


def _scan(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    table = spark.read.schema(schema).parquet(path)
    _table_paths[table] = path
    return table


def union_materialized(tables: Sequence[DataFrame]) -> DataFrame:
    """Union materialized tables with the same schema in one scan, so the plan does not grow with the table count."""
    return (
        tables[0]
        .sparkSession.read.schema(tables[0].schema)
        .parquet(*(_table_paths[table] for table in tables))
    )


def materialize_all(*dfs: DataFrame) -> tuple[DataFrame, ...]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def measured(df: DataFrame, *figures: Column) -> tuple[Any, ...]:
    """Materialize `df` and return `(table, *metrics)`, observing the aggregates in `figures` during the same write."""
    if not figures:
        return (materialize(df),)
    observation = Observation()
    metric_cols = [metric.alias(f"figure_{i}") for i, metric in enumerate(figures)]
    table = materialize(df.observe(observation, *metric_cols))
    return table, *(observation.get[f"figure_{i}"] for i in range(len(figures)))


def materialize_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize `df` and count the rows matching the SQL `condition`."""
    return measured(df, expr(f"count_if({condition})"))


def release(*tables: DataFrame | None) -> None:
    """Delete tables created by `materialize`, which must no longer be in use. Other DataFrames are ignored."""
    for table in tables:
        if (
            table is not None
            and (folder := _table_folders.pop(table, None)) is not None
        ):
            folder.filesystem.delete(folder.location, True)


@contextmanager
def scope() -> Iterator[None]:
    """Release every table materialized inside the block or decorated function when it exits."""
    tables: list[DataFrame] = []
    token = _scope.set(tables)
    try:
        yield
    finally:
        _scope.reset(token)
        release(*tables)


class JobCheckpoint:
    """A drop-in replacement for `measured` whose tables persist across application restarts.

    Tables are numbered in call order. A job restarted on the same input requests the same tables
    and reuses the completed ones instead of recomputing them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._steps = 0

    def __call__(self, df: DataFrame, *figures: Column) -> tuple[Any, ...]:
        step_folder = self._folder / f"step-{self._steps:05d}"
        self._steps += 1
        if not step_folder.is_complete():
            step_folder.write_table(df)
        table = _scan(df.sparkSession, df.schema, step_folder.path)
        return table, *(table.agg(*figures).first() if figures else ())
