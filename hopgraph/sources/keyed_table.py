"""Upserts on plain Parquet, for jobs that update a table incrementally."""

from __future__ import annotations

from functools import reduce
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number
from pyspark.sql.types import StructType

from hopgraph.operators.skew import JoinPrefilter
from hopgraph.sources.folders import Folder

SNAPSHOT_EVERY = 16
# Default bucket count, also assumed for snapshots that have no bucket count marker.
N_BUCKETS = 32
# Session config key that sets the bucket count for tables without an explicit `n_buckets`.
BUCKETS_SETTING = "spark.hopgraph.table.buckets"
_BUCKETS_MARKER_PREFIX = "_buckets-"


class KeyedTable:
    """A table that is unique on non-null `keys`, stored as one directory of changed rows per version.

    An upsert writes only the changed rows. Reading `before` a version and then writing that version is
    idempotent, so batches are safe to retry. The table is periodically compacted into a full snapshot,
    after which older directories are no longer read.

    If `looked_up_by` names a key column, snapshots are hash-partitioned on it. A read filtered by `among` on that column
    scans only the matching buckets, so `n_buckets` should be well above the number of distinct values per batch. Each
    snapshot records its own bucket count, so `n_buckets` can be changed at any time and applies from the next snapshot.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: list[str],
        looked_up_by: str | None = None,
        snapshot_every: int = SNAPSHOT_EVERY,
        n_buckets: int | None = None,
    ):
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._keys = keys
        self._looked_up_by = looked_up_by
        self._snapshot_every = snapshot_every
        self._n_buckets = n_buckets or int(
            folder.spark.conf.get(BUCKETS_SETTING, str(N_BUCKETS))
        )

    def seed(self, df: DataFrame) -> None:
        """Write `df` as the initial snapshot before version 0, unless the table is already seeded."""
        if not self._part("snapshot", 0).is_complete():
            self._write_snapshot(self._conform(df), 0)

    def upsert(self, df: DataFrame, version: int) -> DataFrame:
        """Write `df` as the changes for `version` and return a DataFrame that reads them back."""
        if (
            version
            and version % self._snapshot_every == 0
            and not self._part("snapshot", version).is_complete()
        ):
            self._write_snapshot(self.read(before=version), version)
        return self._part("changes", version).write_table(self._conform(df))

    def next_version(self) -> int:
        """Return the version following the latest fully written one."""
        return self._newest("changes", default=-1) + 1

    def read(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        sieve: JoinPrefilter | None = None,
    ) -> DataFrame:
        """Read the table's state prior to version `before`, or its latest state by default.

        `among` filters the result with a semi join on its columns, which must be key columns. If it is too large
        to broadcast, the `sieve` prefilter drops most non-matching rows before the shuffle.
        """
        snapshot, *changes = self._scans(before, among)
        if among is not None:
            scans = (
                (sieve or JoinPrefilter(0)).keep(scan, among, *among.columns)
                for scan in (snapshot, *changes)
            )
            snapshot, *changes = (
                scan.join(among, among.columns, "semi") for scan in scans
            )
        if not changes:
            return snapshot.select(*self._schema.names)
        all_changes = latest_changes = reduce(DataFrame.union, changes)
        if len(changes) > 1:
            version_rank = row_number().over(
                Window.partitionBy(*self._keys).orderBy(desc("_version"))
            )
            latest_changes = all_changes.withColumn("_age", version_rank).filter(
                "_age = 1"
            )
        unchanged = snapshot.join(all_changes, self._keys, "anti")
        return latest_changes.select(*self._schema.names).union(
            unchanged.select(*self._schema.names)
        )

    def read_unmerged(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Like `read`, but avoids a shuffle, so it may return superseded rows and rows that do not match `among`."""
        df = reduce(DataFrame.union, self._scans(before, among)).drop("_version")
        return (
            df if among is None else JoinPrefilter(inf).keep(df, among, *among.columns)
        )

    def _scans(
        self, before: int | None, among: DataFrame | None = None
    ) -> list[DataFrame]:
        """Return scans of the latest usable snapshot, bucket-pruned by `among` if possible, and of later changes."""
        before = self.next_version() if before is None else before
        base_version = self._newest("snapshot", at_most=before)
        spark = self._folder.spark
        paths = (
            [] if base_version is None else [self._part("snapshot", base_version).path]
        )
        snapshot = spark.read.schema(
            StructType(list(self._schema)).add("bucket", "integer")
        ).parquet(*paths)
        if paths and among is not None and self._looked_up_by in among.columns:
            buckets = [
                bucket
                for (bucket,) in among.select(self._bucket(base_version))
                .distinct()
                .collect()
            ]
            snapshot = snapshot.filter(
                col("bucket").isin(buckets) | col("bucket").isNull()
            )
        change_paths = (
            self._part("changes", version).path
            for version in range(base_version or 0, before)
        )
        scans = snapshot.drop("bucket"), *(
            spark.read.schema(self._schema).parquet(path) for path in change_paths
        )
        return [
            scan.withColumn("_version", lit(index)) for index, scan in enumerate(scans)
        ]

    def _write_snapshot(self, df: DataFrame, version: int) -> None:
        if self._looked_up_by:
            if self._noted_buckets(version) is None:
                marker = (
                    self._folder
                    / f"{_BUCKETS_MARKER_PREFIX}{version}-{self._n_buckets}"
                )
                marker.filesystem.createNewFile(marker.location)
            df = df.withColumn("bucket", self._bucket(version)).hint(
                "rebalance", "bucket"
            )
        self._part("snapshot", version).write_table(
            df, partition_by="bucket" if self._looked_up_by else None
        )

    def _bucket(self, version: int) -> Column:
        return pmod(
            F.hash(self._looked_up_by), lit(self._noted_buckets(version) or N_BUCKETS)
        )

    def _noted_buckets(self, version: int) -> int | None:
        """Return the bucket count from a snapshot's marker file, or None if there is no marker.

        The marker is an empty file created before the snapshot, so a retry uses the same bucket count.
        """
        prefix = f"{_BUCKETS_MARKER_PREFIX}{version}-"
        return next(
            (
                int(name.removeprefix(prefix))
                for name in self._folder.names()
                if name.startswith(prefix)
            ),
            None,
        )

    def _newest(
        self, kind: str, at_most: float = float("inf"), default: int | None = None
    ) -> int | None:
        versions = [
            int(name.partition("-")[2])
            for name in self._folder.names()
            if name.startswith(f"{kind}-")
        ]
        return next(
            (
                v
                for v in reversed(versions)
                if v <= at_most and self._part(kind, v).is_complete()
            ),
            default,
        )

    def _part(self, kind: str, version: int) -> Folder:
        return self._folder / f"{kind}-{version:010d}"

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )
