"""Base classes for streams, providing a file source, checkpointing and idempotent micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hopgraph import scratch
from hopgraph.sources.folders import Folder
from hopgraph.sources.keyed_table import KeyedTable
from hopgraph.sources.tables import SCHEMAS


@contextmanager
def _state_partitions(spark: SparkSession) -> Iterator[None]:
    """Use two state store partitions per core for streams started in this block, unless shuffle partitions are set."""
    conf_key = "spark.sql.shuffle.partitions"
    is_unset = spark.conf.get(conf_key, None) is None
    if is_unset:
        spark.conf.set(conf_key, 2 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(conf_key)


class FileStream(ABC):
    """A stream that stores its checkpoint and tables under `output` and resumes from that checkpoint on restart."""

    # The input table's name in `SCHEMAS`, and the column by which its rows are usually ordered on arrival.
    source: ClassVar[str]
    arrival_order: ClassVar[str]

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.folder = Folder(spark, output)

    @abstractmethod
    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Build the streaming plan from the input `df` to its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of the batches processed so far."""

    def start(
        self, inbox: str, files_per_batch: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start streaming Parquet files from the `inbox` directory. `trigger` is passed to `DataStreamWriter.trigger`."""
        reader = self.spark.readStream.schema(SCHEMAS[self.source])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = self.sink(reader.parquet(inbox)).option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        with _state_partitions(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, inbox: str, files_per_batch: int | None = None) -> None:
        """Process all unprocessed files in `inbox`, then stop."""
        self.start(inbox, files_per_batch, availableNow=True).awaitTermination()

    def backfill(self, history: DataFrame, n_batches: int = 2) -> DataFrame:
        """Replay `history` through the stream in roughly equal batches, in arrival order, and return the result."""
        inbox = (self.folder / "inbox").path
        order_col = col(self.arrival_order)
        quantiles = [n / n_batches for n in range(1, n_batches + 1)]
        bounds = history.agg(percentile_approx(order_col, quantiles)).first()[0] or []
        batch_index = sum(
            ((order_col > bound).cast("int") for bound in bounds[:-1]), lit(0)
        )
        for index in range(n_batches):
            history.filter(batch_index == index).write.parquet(inbox, mode="append")
            self.catch_up(inbox)
        return self.result()


class TableStream(FileStream):
    """A stream that updates keyed tables after each micro-batch.

    Spark reruns a batch that was interrupted before its commit. To stay idempotent, `apply` reads its tables as
    they were before the batch and writes under the batch ID, so a retry overwrites the previous attempt.
    """

    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may be stateful, and emit the rows updated by each batch."""
        return df

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with one batch of prepared rows."""

    def sink(self, df: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(df)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
        )

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch to update streaming state only once and to move it to a session with AQE enabled.
        with scratch.scope():
            self.apply(scratch.materialize(batch, self.spark), batch_id)

    def table(
        self, name: str, schema: str, keys: list[str], looked_up_by: str | None = None
    ) -> KeyedTable:
        return KeyedTable(self.folder / name, schema, keys, looked_up_by)

    def log(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Write `df` to this batch's partition of the table `name`."""
        (self.folder / name / f"batch={batch_id}").write_table(df)
