"""Streams that monitor overlay registrations, reads and node losses. Input rows may be late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hopgraph.concurrency import run_concurrently
from hopgraph.functions.time import hour_start
from hopgraph.operators.overlay import registry
from hopgraph.operators.store import ENTRY_KEY_COLUMNS, messages
from hopgraph.operators.store.lookup import Finder
from hopgraph.scratch import materialize
from hopgraph.streaming.base import TableStream

_COPIES_SCHEMA = "node_id string, entry_key string"


class NodeRegistryStream(TableStream):
    """Maintains `(node_id, update_id, capacity, neighbours, n_updates)`: each node's latest valid update by `update_id`.

    Invalid updates are written to `quarantine`.
    """

    source, arrival_order = "node_updates", "update_id"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "node_id string, update_id bigint, capacity int, neighbours array<string>, n_updates bigint"
        self._nodes = self.table("nodes", schema, ["node_id"], looked_up_by="node_id")

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.dropDuplicates(["update_id"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        existing = self._nodes.read(batch_id, among=batch.select("node_id").distinct())
        merged = registry.merge_registrations(
            existing.unionByName(registry.get_latest_updates(batch))
        )
        run_concurrently(
            self.spark,
            lambda: self._nodes.upsert(merged, batch_id),
            lambda: self.log(
                "quarantine", registry.get_invalid_updates(batch), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self._nodes.read()


class ReadHitRateStream(TableStream):
    """Maintains `(hour_start, n_local, n_remote, n_missed, mean_hops)` for each UTC hour in which a read was sent.

    By default every `seq` stays in the deduplication state, so duplicates are detected however late they arrive.
    Setting `lateness`, such as "3 days", adds a watermark that evicts older state and drops rows delayed by more
    than that. `holdings` seeds the state on the first start only.
    """

    source, arrival_order = "requests", "seq"
    _FIGURES = {
        "n_local": "if(hops = 0, 1, 0)",
        "n_remote": "if(hops > 0, 1, 0)",
        "n_missed": "if(hops IS NULL, 1, 0)",
        "total_hops": "coalesce(hops, 0)",
    }

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        nodes: DataFrame,
        holdings: DataFrame,
        lateness: str | None = None,
    ):
        super().__init__(spark, output)
        self._lateness = lateness
        self._finder = Finder(nodes).prepared()
        self._copies = self.table(
            "copies", _COPIES_SCHEMA, ENTRY_KEY_COLUMNS, looked_up_by="entry_key"
        )
        self._copies.seed(holdings)
        metrics_ddl = ", ".join(f"{name} bigint" for name in self._FIGURES)
        self._hours = self.table(
            "hours", f"hour_start timestamp, {metrics_ddl}", ["hour_start"]
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        if self._lateness:
            df = df.withWatermark("sent_at", self._lateness)
        reads = (
            messages.filter_by_type(df, messages.RETRIEVE)
            .dropna()
            .dropDuplicates(["seq", "sent_at"])
        )
        hour = hour_start(col("sent_at"))
        return reads.select(
            "origin", col("payload").alias("entry_key"), hour.alias("hour_start")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        replicas = materialize(
            self._copies.read_unmerged(among=batch.select("entry_key"))
        )
        lookups = self._finder.nearest(replicas, batch.select("origin", "entry_key"))
        deltas = batch.join(lookups, ["origin", "entry_key"], "left").selectExpr(
            "hour_start", *self._FIGURES.values()
        )
        existing = self._hours.read(
            batch_id, among=batch.select("hour_start").distinct()
        )
        totals = (
            existing.union(deltas)
            .groupBy("hour_start")
            .agg(*(F.sum(name).alias(name) for name in self._FIGURES))
        )
        self._hours.upsert(totals, batch_id)

    def result(self) -> DataFrame:
        with_mean = self._hours.read().selectExpr(
            "*", "try_divide(total_hops, n_local + n_remote) AS mean_hops"
        )
        return with_mean.drop("total_hops")


class LossAlertStream(TableStream):
    """Maintains one alert `(entry_key, copies_lost, copies_left, last_holder, alert_at)` per at-risk key.

    A key is at risk once node losses leave it with at most one replica. `alert_at` is the time of its latest replica
    loss, using each node's earliest reported loss time. `holdings` seeds the state on the first start only.
    """

    source, arrival_order = "node_losses", "incident_id"

    def __init__(self, spark: SparkSession, output: str, holdings: DataFrame):
        super().__init__(spark, output)
        self._by_node = self.table(
            "copies_by_node", _COPIES_SCHEMA, ENTRY_KEY_COLUMNS, looked_up_by="node_id"
        )
        self._by_key = self.table(
            "copies_by_key", _COPIES_SCHEMA, ENTRY_KEY_COLUMNS, looked_up_by="entry_key"
        )
        run_concurrently(
            spark,
            lambda: self._by_node.seed(holdings),
            lambda: self._by_key.seed(holdings),
        )
        self._lost_nodes = self.table(
            "lost_nodes", "node_id string, lost_at timestamp", ["node_id"], "node_id"
        )
        schema = "entry_key string, copies_lost bigint, copies_left bigint, last_holder string, alert_at timestamp"
        self._alerts = self.table("alerts", schema, ["entry_key"])

    def prepare(self, df: DataFrame) -> DataFrame:
        return (
            df.filter("node_id IS NOT NULL")
            .groupBy("node_id")
            .agg(F.min("lost_at").alias("lost_at"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._lost_nodes.upsert(batch, batch_id)
        affected_keys = materialize(
            self._by_node.read(among=batch.select("node_id"))
            .select("entry_key")
            .distinct()
        )
        replicas = materialize(self._by_key.read(among=affected_keys))
        lost_nodes = self._lost_nodes.read(
            batch_id + 1, among=replicas.select("node_id").distinct()
        )
        alerts = (
            replicas.join(lost_nodes, "node_id", "left")
            .groupBy("entry_key")
            .agg(
                expr("count(lost_at) AS copies_lost"),
                expr("count_if(lost_at IS NULL) AS copies_left"),
                expr("max(if(lost_at IS NULL, node_id, NULL)) AS last_holder"),
                expr("max(lost_at) AS alert_at"),
            )
        )
        self._alerts.upsert(alerts.filter("copies_left <= 1"), batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()
