"""Directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hopgraph.concurrency import run_concurrently


@dataclass(frozen=True)
class Folder:
    """A directory on local disk, HDFS or an object store. `folder / "name"` returns a subdirectory."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def location(self) -> Any:
        """The Hadoop `Path`."""
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @property
    def filesystem(self) -> Any:
        """The Hadoop `FileSystem` for this path."""
        return self.location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.filesystem.exists(self.location)

    def contains(self, path: str) -> bool:
        """Return whether `path` is this directory or one of its descendants."""
        return Folder(self.spark, path)._url().startswith(self._url())

    def _url(self) -> str:
        return self.filesystem.makeQualified(self.location).toString().rstrip("/") + "/"

    def names(self) -> list[str]:
        """Return the sorted names of this directory's immediate children."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self.filesystem.listStatus(self.location)
        )

    def is_complete(self) -> bool:
        """Return whether this directory has the `_SUCCESS` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def claim(self) -> str:
        """Mark the path as safe to overwrite and return it. Raise if it exists but was not written by hopgraph.

        Ownership is tracked by a hidden marker file next to the directory, created before the first write.
        """
        parent, _, name = self._url().rstrip("/").rpartition("/")
        marker = Folder(self.spark, parent) / f".{name}.hopgraph"
        if not marker.exists():
            if self.exists():
                raise FileExistsError(
                    f"{self.path} was not written by hopgraph, so it will not be replaced"
                )
            self.filesystem.createNewFile(marker.location)
        return self.path

    def write_table(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Overwrite this directory with `df` as Parquet and read the table back."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self.claim(), mode="overwrite", partitionBy=partition_by)
        return df.sparkSession.read.schema(df.schema).parquet(self.path)

    def write_tables(self, **tables: DataFrame) -> tuple[DataFrame, ...]:
        """Write the tables concurrently to subdirectories named after them, and read them back in the same order."""
        return run_concurrently(
            self.spark,
            *(partial((self / name).write_table, df) for name, df in tables.items()),
        )

    def write_report(self, **metrics: float | str | None) -> None:
        """Overwrite this directory with `metrics` as a single JSON record."""
        record = self.spark.range(1, numPartitions=1).select(
            *(lit(v).alias(k) for k, v in metrics.items())
        )
        record.write.json(self.claim(), mode="overwrite", ignoreNullFields=False)
