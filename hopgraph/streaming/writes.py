"""Streams that apply STORE messages to stored holdings."""

from __future__ import annotations

from abc import abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from hopgraph.concurrency import run_concurrently
from hopgraph.operators.overlay.vicinity import Vicinity
from hopgraph.operators.skew import JoinPrefilter
from hopgraph.operators.store import REPLICATION_FACTOR, ENTRY_KEY_COLUMNS, messages
from hopgraph.operators.store.local import free_capacity, upsert_into
from hopgraph.operators.store.replication import place_into
from hopgraph.scratch import materialize_and_count, materialize
from hopgraph.sources.tables import SCHEMAS
from hopgraph.streaming.base import TableStream


class WriteStream(TableStream):
    """Maintains `holdings(node_id, entry_key, entry_value, last_seq)` and each node's free capacity in `room`.

    Batches must arrive in `seq` order, although duplicates may appear in any later batch. An out-of-order write could
    need capacity that has since been allocated, so a late, previously unseen message fails its batch before any table
    is modified. Malformed messages are written to `quarantine`. The `holdings` argument seeds the state on the first
    start only.
    """

    source, arrival_order = "requests", "seq"

    def __init__(
        self, spark: SparkSession, output: str, nodes: DataFrame, holdings: DataFrame
    ):
        super().__init__(spark, output)
        self._holdings = self.table(
            "holdings",
            f"{SCHEMAS['holdings']}, last_seq bigint",
            ENTRY_KEY_COLUMNS,
            "entry_key",
        )
        self._room = self.table("room", "node_id string, free bigint", ["node_id"])
        self._applied = self.table(
            "applied", "message_type string, seq bigint", ["message_type"]
        )
        self._seen = self.table("seen", "seq bigint", ["seq"], looked_up_by="seq")
        run_concurrently(
            spark,
            lambda: self._holdings.seed(holdings.withColumn("last_seq", lit(None))),
            lambda: self._room.seed(free_capacity(nodes, holdings)),
        )

    @abstractmethod
    def write(
        self,
        writes: DataFrame,
        free_slots: DataFrame,
        holdings: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Process a batch of writes, log their outcomes, and return the changed entries with an `is_new` flag."""

    def start(
        self, inbox: str, files_per_batch: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        if files_per_batch:
            raise ValueError(
                "files_per_batch would split a delivery by file, and writes have to be applied by seq"
            )
        return super().start(inbox, **trigger)

    def prepare(self, df: DataFrame) -> DataFrame:
        return messages.filter_by_type(df, messages.STORE)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if last_applied := self._applied.read(batch_id).first():
            self._require_repeats(
                batch.filter(col("seq") <= last_applied.seq).select("seq"), batch_id
            )
            batch = batch.filter(col("seq") > last_applied.seq)
        writes, n_writes = materialize_and_count(messages.writes(batch))
        free_slots = self._room.read(batch_id)
        keys = materialize(writes.select("entry_key").distinct())
        holdings = self._holdings.read(
            batch_id, among=keys, sieve=JoinPrefilter(n_writes)
        )
        changes = materialize(self.write(writes, free_slots, holdings, batch_id))
        insert_counts = changes.filter("is_new").groupBy("node_id").count()
        remaining_slots = insert_counts.join(free_slots, "node_id").selectExpr(
            "node_id", "free - count AS free"
        )
        run_concurrently(
            self.spark,
            lambda: self._holdings.upsert(changes, batch_id),
            lambda: self._room.upsert(remaining_slots, batch_id),
            lambda: self._applied.upsert(
                batch.groupBy("message_type").agg(F.max("seq").alias("seq")), batch_id
            ),
            lambda: self._seen.upsert(batch.select("seq").distinct(), batch_id),
            lambda: self.log(
                "quarantine",
                messages.get_malformed_requests(batch, messages.STORE),
                batch_id,
            ),
        )

    def _require_repeats(self, late_seqs: DataFrame, batch_id: int) -> None:
        if unseen := late_seqs.join(
            self._seen.read(batch_id, among=late_seqs), "seq", "anti"
        ).first():
            raise ValueError(
                f"the STORE message with seq {unseen.seq} is out of order: later ones have been applied"
            )

    def result(self) -> DataFrame:
        return self._holdings.read()


class QuotaUpsertStream(WriteStream):
    """Upserts each write on its origin node only, subject to capacity, and logs rejected writes to `refused`."""

    def write(
        self,
        writes: DataFrame,
        free_slots: DataFrame,
        holdings: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        upsert = upsert_into(free_slots, holdings, writes)
        self.log(
            "refused",
            upsert.outcomes.filter("outcome = 'refused'").select(writes.columns),
            batch_id,
        )
        return upsert.changes


class ReplicatedStoreStream(WriteStream):
    """Replicates each write to the nearest `copies` nodes that can accept it and logs its status to `responses`."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        nodes: DataFrame,
        holdings: DataFrame,
        copies: int = REPLICATION_FACTOR,
    ):
        super().__init__(spark, output, nodes, holdings)
        self._vicinity = Vicinity(nodes, nodes.selectExpr("node_id AS origin"))
        self._copies = copies

    def write(
        self,
        writes: DataFrame,
        free_slots: DataFrame,
        holdings: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        placement = place_into(
            self._vicinity.of, free_slots, holdings, writes, self._copies
        )
        self.log("responses", placement.status(), batch_id)
        return placement.changes()
