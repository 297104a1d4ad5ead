"""Iterative message passing along graph edges, using salted joins to handle skew."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hopgraph.operators.skew import (
    MAX_SALT_BUCKETS,
    JoinPrefilter,
    find_hot_keys,
    aggregate_for_skew_join,
)

EDGES_PER_SLICE = 2_000


class SaltedEdges:
    """Wraps distinct, materialized `edges(src, dst, ...)`, salting each hub's edges to spread joins across tasks.

    Adaptive query execution cannot split the right side of a left join, and does not account for join fan-out. Hubs
    (high-degree vertices) are detected once and reused in every step. Messages identify their vertex in `node_id`.
    """

    def __init__(self, edges: DataFrame):
        self._edges, self._hubs = edges, None
        largest_degree, n_edges = (
            self.degrees().agg(F.max("degree"), F.sum("degree")).first()
        )
        self.largest_degree = largest_degree or 0
        self.sieve = JoinPrefilter(n_edges or 0)
        if self.largest_degree > EDGES_PER_SLICE:
            n_buckets_expr = f"int(least(ceil(degree / {EDGES_PER_SLICE}), {MAX_SALT_BUCKETS})) AS n_slices"
            self._hubs = find_hot_keys(
                self.degrees(),
                "degree",
                EDGES_PER_SLICE,
                "node_id AS hub",
                n_buckets_expr,
            )
            self._edges = edges.join(self._hubs, expr("src = hub"), "left").selectExpr(
                *edges.columns, "pmod(hash(dst), coalesce(n_slices, 1)) AS edge_slice"
            )

    def degrees(self) -> DataFrame:
        """Return the out-degree of each vertex that has an out-edge, as `(node_id, degree)`."""
        return aggregate_for_skew_join(
            self._edges, "src", "count(*) AS degree"
        ).withColumnRenamed("src", "node_id")

    def near(self, nodes: DataFrame, end: str = "src") -> SaltedEdges:
        """Return a copy prefiltered to the edges whose `end` matches a `node_id` in the materialized `nodes`.

        The filter is approximate, so some non-matching edges may remain.
        """
        filtered = copy(self)
        filtered._edges = self.sieve.keep(
            self._edges, nodes.selectExpr(f"node_id AS {end}"), end
        )
        return filtered

    @contextmanager
    def pinned(self) -> Iterator[None]:
        """Cache the edges within the block, partitioned and sorted by join key, to avoid reshuffling them each step.

        Cached partitions lost with an executor are recomputed from the materialized table.
        """
        original_edges = self._edges
        join_keys = ["src"] if self._hubs is None else ["src", "edge_slice"]
        self._edges = (
            original_edges.repartition(*join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )
        try:
            yield
        finally:
            self._edges.unpersist()
            self._edges = original_edges

    def send(self, messages: DataFrame) -> DataFrame:
        """Return a copy of each row for every successor of its vertex, with `node_id` set to the successor."""
        return self._join(messages, "true", "inner").withColumn("node_id", col("dst"))

    def keep_and_send(self, messages: DataFrame, condition: str) -> DataFrame:
        """Keep each row at its vertex, and copy rows matching the SQL `condition` to every successor with `moved` true.

        A sent row is also kept once per out-edge, so merge with a duplicate-insensitive aggregate. In exchange,
        `messages` is scanned once, and chained steps form a linear plan that reuses the edges' shuffle or broadcast.
        """
        joined = self._join(messages, condition, "left")
        exploded = joined.selectExpr(
            "*", "explode(if(dst IS NULL, array(false), array(false, true))) AS moved"
        )
        return exploded.withColumn("node_id", expr("if(moved, dst, node_id)"))

    def _join(self, messages: DataFrame, condition: str, how: str) -> DataFrame:
        if self._hubs is None:
            return messages.join(
                self._edges, expr(f"node_id = src AND ({condition})"), how
            )
        salted_messages = messages.join(
            self._hubs, expr(f"node_id = hub AND ({condition})"), "left"
        ).selectExpr(
            *messages.columns,
            "explode(sequence(0, coalesce(n_slices, 1) - 1)) AS slice",
        )
        return salted_messages.join(
            self._edges,
            expr(f"node_id = src AND slice = edge_slice AND ({condition})"),
            how,
        )
