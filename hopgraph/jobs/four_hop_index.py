"""A persisted table of four-hop pairs, updated incrementally as edges are added."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hopgraph.operators.graph.basics import drop_null_edges
from hopgraph.operators.graph.incremental import find_upserts, find_incremental_walks
from hopgraph.sources.folders import Folder
from hopgraph.sources.keyed_table import KeyedTable


class FourHopIndex:
    """Maintains the `edges`, `two_hop` and `four_hop` tables under `path`, each with columns `(src, dst, joined_at)`.

    An update joins only the changed rows of one table to compute the changes to the next. `joined_at` has
    type `time_type` and holds either the number of the batch that connected the pair or a caller-supplied time.
    """

    def __init__(self, spark: SparkSession, path: str, time_type: str = "bigint"):
        schema = f"src bigint, dst bigint, joined_at {time_type}"
        self._edges, self._two_hop, self._four_hop = (
            KeyedTable(Folder(spark, path) / name, schema, ["src", "dst"])
            for name in ("edges", "two_hop", "four_hop")
        )

    def pairs(self) -> DataFrame:
        return self._four_hop.read()

    def add(self, edges: DataFrame) -> DataFrame:
        """Add a batch of edges and return the new four-hop pairs as `(src, dst)`."""
        # `four_hop` is written last, so an interrupted update is retried under the same version.
        version = self._four_hop.next_version()
        return self.update(
            drop_null_edges(edges).withColumn("joined_at", lit(version)), version
        ).select("src", "dst")

    def update(self, timed_edges: DataFrame, version: int) -> DataFrame:
        """Upsert `(src, dst, joined_at)` rows as `version`. Returns new pairs and those with an earlier `joined_at`."""
        candidates = timed_edges, timed_edges.count()
        for table in (self._edges, self._two_hop):
            existing = table.read_unmerged(before=version)
            candidates = find_incremental_walks(
                table.upsert(find_upserts(*candidates, existing), version), existing
            )
        return self._four_hop.upsert(
            find_upserts(*candidates, self._four_hop.read_unmerged(before=version)),
            version,
        )
