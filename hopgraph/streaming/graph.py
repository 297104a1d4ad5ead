"""Streams over edge arrivals. Input rows may be late, duplicated or out of order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod

from hopgraph.concurrency import run_concurrently
from hopgraph.functions.time import to_micros, period_index, utc_date
from hopgraph.jobs.four_hop_index import FourHopIndex
from hopgraph.operators.skew import choose_partition_count
from hopgraph.scratch import materialize_and_count, materialize
from hopgraph.sources.tables import SCHEMAS
from hopgraph.streaming.base import TableStream

_IS_VALID_EDGE = "src IS NOT NULL AND dst IS NOT NULL"


class FourHopStream(TableStream):
    """Maintains `(src, dst, joined_at)`: each four-hop pair and the earliest time a walk connected it."""

    source, arrival_order = "edge_arrivals", "arrival_id"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._index = FourHopIndex(spark, output, time_type="timestamp")

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.filter(_IS_VALID_EDGE).selectExpr(
            "src", "dst", "seen_at AS joined_at"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._index.update(batch, batch_id)

    def result(self) -> DataFrame:
        return self._index.pairs()


class TimedWalkStream(TableStream):
    """Appends two-hop walks to `walks`: an edge into a vertex, followed by an outgoing edge at most `within` later.

    Past edges are stored in the `arrivals` table, and each batch is joined with those in the same or adjacent periods.
    This handles arbitrarily late rows without executor state. Setting `lateness`, such as "3 days", adds a watermark
    that drops rows delayed by more than that. The join key includes both vertex and period, which spreads a hot vertex
    across partitions. Salting splits each period into a further `slices` squared keys, at the cost of replicating
    each row `slices` times.
    """

    source, arrival_order = "edge_arrivals", "arrival_id"
    _SCHEMA = "first_id bigint, second_id bigint, src bigint, via bigint, dst bigint, completed_at timestamp"
    _ARRIVAL = ["arrival_id", "seen_at", "period"]

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        within: timedelta = timedelta(hours=1),
        lateness: str | None = None,
        slices: int = 3,
    ):
        super().__init__(spark, output)
        self._within = within
        self._lateness = lateness
        self._slices = slices
        self._arrivals = self.table(
            "arrivals",
            f"{SCHEMAS[self.source]}, period bigint",
            self._ARRIVAL,
            "period",
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        if self._lateness:
            df = df.withWatermark("seen_at", self._lateness).dropDuplicates(
                ["arrival_id", "seen_at"]
            )
        return df.filter(_IS_VALID_EDGE).withColumn(
            "period", period_index(col("seen_at"), self._within)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        periods = materialize(
            batch.selectExpr(
                "explode(sequence(period - 1, period + 1)) AS period"
            ).distinct()
        )
        existing, n_existing = materialize_and_count(
            self._arrivals.read(batch_id, among=periods)
        )
        new, n_new = materialize_and_count(
            batch.dropDuplicates(self._ARRIVAL).join(existing, self._ARRIVAL, "anti")
        )
        walks = self._relays(new, new.unionByName(existing), n_existing + n_new)
        if n_existing:
            walks = walks.union(self._relays(existing, new, n_existing + n_new))
        run_concurrently(
            self.spark,
            lambda: self._arrivals.upsert(new, batch_id),
            lambda: self.log("walks", walks, batch_id),
        )

    def _relays(
        self, first_hop: DataFrame, second_hop: DataFrame, n_arrivals: int
    ) -> DataFrame:
        hash_salt = pmod(F.hash("arrival_id"), lit(self._slices)).alias("own_slice")
        exploded_salt = explode(lit(list(range(self._slices)))).alias("any_slice")
        first_hop = first_hop.select("*", hash_salt, exploded_salt).selectExpr(
            "arrival_id AS first_id",
            "src",
            "dst AS via",
            "seen_at AS started_at",
            "explode(array(period, period + 1)) AS period",
            f"own_slice * {self._slices} + any_slice AS slice",
        )
        second_hop = second_hop.select("*", hash_salt, exploded_salt).selectExpr(
            "arrival_id AS second_id",
            "src AS via",
            "dst",
            "seen_at AS completed_at",
            "period",
            f"any_slice * {self._slices} + own_slice AS slice",
        )
        join_keys = ["via", "period", "slice"]
        n_partitions = choose_partition_count(first_hop, 3 * self._slices * n_arrivals)
        first_hop, second_hop = (
            side.repartition(n_partitions, *join_keys)
            for side in (first_hop, second_hop)
        )
        walks = first_hop.join(second_hop.hint("merge"), join_keys).filter(
            "first_id != second_id AND completed_at >= started_at"
            f" AND completed_at <= started_at + INTERVAL {to_micros(self._within)} MICROSECONDS"
        )
        return walks.select(
            "first_id", "second_id", "src", "via", "dst", "completed_at"
        )

    def result(self) -> DataFrame:
        walks_dir = self.folder / "walks"
        batches = (walks_dir / name for name in walks_dir.names())
        return self.spark.read.schema(self._SCHEMA).parquet(
            *(batch.path for batch in batches if batch.is_complete())
        )


class VertexCountStream(TableStream):
    """Maintains `(seen_date, new_vertices, new_edges, n_vertices, n_edges)`: exact counts per UTC day with arrivals.

    If a late row gives a vertex or edge an earlier first-seen date, its count moves to that date.
    """

    source, arrival_order = "edge_arrivals", "arrival_id"
    _ITEM = ["is_edge", "src", "dst"]

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        item_schema = "is_edge boolean, src bigint, dst bigint, seen_date date"
        day_schema = "seen_date date, new_vertices bigint, new_edges bigint, n_vertices bigint, n_edges bigint"
        self._first_seen = self.table("first_seen", item_schema, self._ITEM)
        self._days = self.table("days", day_schema, ["seen_date"])

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.filter(_IS_VALID_EDGE).select(
            "src", "dst", utc_date(col("seen_at")).alias("seen_date")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        unpivot_expr = "stack(3, true, src, dst, false, src, src, false, dst, dst) AS (is_edge, src, dst)"
        items = materialize(
            batch.selectExpr(unpivot_expr, "seen_date")
            .groupBy(*self._ITEM)
            .agg(F.min("seen_date").alias("seen_date"))
        )
        existing = self._first_seen.read(batch_id, among=items.select(*self._ITEM))
        joined = items.join(
            existing.withColumnRenamed("seen_date", "known_date"), self._ITEM, "left"
        )
        first_seen_updates = materialize(
            joined.filter("known_date IS NULL OR seen_date < known_date")
        )

        # An unpartitioned window is safe here because there is only one row per calendar day.
        cumulative_window = Window.orderBy("seen_date")
        daily_counts = (
            self._days.read(batch_id)
            .select("seen_date", "new_vertices", "new_edges")
            .union(
                first_seen_updates.selectExpr(
                    "seen_date", "int(NOT is_edge)", "int(is_edge)"
                )
            )
            .union(
                first_seen_updates.dropna().selectExpr(
                    "known_date", "-int(NOT is_edge)", "-int(is_edge)"
                )
            )
            .union(batch.selectExpr("seen_date", "0", "0"))
            .groupBy("seen_date")
            .agg(
                F.sum("new_vertices").alias("new_vertices"),
                F.sum("new_edges").alias("new_edges"),
            )
            .withColumn("n_vertices", F.sum("new_vertices").over(cumulative_window))
            .withColumn("n_edges", F.sum("new_edges").over(cumulative_window))
        )
        run_concurrently(
            self.spark,
            lambda: self._first_seen.upsert(first_seen_updates, batch_id),
            lambda: self._days.upsert(daily_counts, batch_id),
        )

    def result(self) -> DataFrame:
        return self._days.read()
