"""Breadth-first searches with one row per origin and node, which can say how or in what turn the node was reached."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, expr, lit

from hopgraph.concurrency import run_concurrently
from hopgraph.functions.formatting import join_with_spaces
from hopgraph.operators.graph.basics import distinct_edges
from hopgraph.operators.graph.frontier import FrontierSearch, prepare_search_edges
from hopgraph.operators.graph.sliced_edges import SaltedEdges
from hopgraph.operators.ordering import rank_within_groups
from hopgraph.operators.skew import join_summary
from hopgraph.scratch import (
    union_materialized,
    materialize_and_count,
    materialize,
    release,
)

# Checking one request against new rings costs about as much as sending this many rows along edges.
ROWS_PER_CHECK = 8
# A route is traced back this many hops in one job.
HOPS_PER_JOB = 6

_VISIT_KEYS = ["origin", "node_id"]


class _PerOriginSearch(FrontierSearch):
    searcher = "origin"

    def narrow(self, origins: DataFrame) -> None:
        """Go on only from the `origin`s in `origins`."""
        self._frontier = self._frontier.join(
            origins.select("origin").distinct(), "origin", "semi"
        )

    def _unseen(
        self, frontier: DataFrame, seen: DataFrame, *merged: Column
    ) -> DataFrame:
        """The nodes newly reached from `frontier`, with the aggregates `merged` of the rows that got there."""
        seen = self._edges.sieve.keep(seen, frontier, "origin")
        return (
            self._edges.near(frontier)
            .send(frontier)
            .unionByName(
                seen.selectExpr(*_VISIT_KEYS, "true AS is_seen"),
                allowMissingColumns=True,
            )
            .groupBy(*_VISIT_KEYS)
            .agg(
                *merged,
                *(
                    F.max(name).alias(name)
                    for name in ("degree", "is_entrance", "is_seen")
                ),
            )
            .filter("is_seen IS NULL")
            .drop("is_seen")
            .withColumn("hops", lit(1))
        )


class ShortestPathSearch(_PerOriginSearch):
    """Rings of `(origin, node_id, hops, parent)`. `parent` is the smallest node before it on a shortest walk."""

    def __init__(self, edges: SaltedEdges, origins: DataFrame):
        origins = materialize(origins.select("origin").distinct())
        super().__init__(
            edges,
            origins.selectExpr(
                "origin", "origin AS node_id", "nullif(origin, origin) AS parent"
            ),
        )

    def _first_visits(
        self, frontier: DataFrame, seen: DataFrame, n_hops: int
    ) -> DataFrame:
        return self._unseen(frontier, seen, F.min("src").alias("parent"))

    def routes(self, ends: DataFrame) -> DataFrame:
        """Add to `ends(origin, node_id, hops)`, which the search has reached, the `route` to them as an array."""
        routes = previous = ends.withColumn("route", array("node_id"))
        for hops in range(len(self.rings), 0, -1):
            parents = self.rings[hops - 1].selectExpr(
                "origin", "node_id AS head", "parent"
            )
            stepped = routes.withColumn("head", col("route")[0]).join(
                parents, ["origin", "head"], "left"
            )
            routes = stepped.selectExpr(
                *ends.columns,
                "nvl2(parent, concat(array(parent), route), route) AS route",
            )
            if hops % HOPS_PER_JOB == 1:
                routes = materialize(routes)
                release(previous)
                previous = routes
        return routes


class ReachabilitySearch(_PerOriginSearch):
    """Rings of `(origin, node_id, hops)`. The nodes of the stored `start` that share an `origin` search as one."""

    def _first_visits(
        self, frontier: DataFrame, seen: DataFrame, n_hops: int
    ) -> DataFrame:
        return self._unseen(frontier, seen)


class PathCountSearch(_PerOriginSearch):
    """Rings of `(origin, node_id, hops, n_routes)`. `n_routes` counts the shortest walks there, as a double."""

    def __init__(self, edges: SaltedEdges, origins: DataFrame):
        origins = materialize(origins.select("origin").distinct())
        super().__init__(
            edges, origins.selectExpr("origin", "origin AS node_id", "1D AS n_routes")
        )

    def _first_visits(
        self, frontier: DataFrame, seen: DataFrame, n_hops: int
    ) -> DataFrame:
        return self._unseen(frontier, seen, F.sum("n_routes").alias("n_routes"))


class RankedSearch(_PerOriginSearch):
    """Rings of `(origin, node_id, hops, place)`, where `place` numbers the nodes of an origin from 1, nearest first.

    Equally distant nodes go by id. With `in_queue_order` they go as a first-in-first-out queue would give them out,
    if each node put in its edges by their `pos`. An origin's search ends at its `width`, unless that is null.
    `longest_ring` is a bound on the nodes that one origin reaches in a hop, if the caller knows one.
    """

    def __init__(
        self,
        edges: SaltedEdges,
        origins: DataFrame,
        in_queue_order: bool,
        max_hops: int | None = None,
        longest_ring: int | None = None,
    ):
        start = origins.selectExpr(
            "origin",
            "origin AS node_id",
            "1L AS place",
            "1L AS n_listed",
            "bigint(width)",
        )
        super().__init__(edges, start, max_hops)
        self._in_queue_order = in_queue_order
        self._longest_ring = longest_ring

    def _first_visits(
        self, frontier: DataFrame, seen: DataFrame, n_hops: int
    ) -> DataFrame:
        turn = (
            expr("min(shiftleft(place, 31) + pos) AS turn")
            if self._in_queue_order
            else lit(0).alias("turn")
        )
        unseen = self._unseen(
            frontier,
            seen,
            turn,
            *(F.max(name).alias(name) for name in ("n_listed", "width")),
        )
        return (
            rank_within_groups(
                unseen,
                "origin",
                "turn",
                "node_id",
                bound=self._longest_ring or self._next_cost,
            )
            .withColumn("place", expr("n_listed + rank"))
            .withColumn("n_listed", expr("n_listed + group_size"))
            .filter("width IS NULL OR place <= width")
            .withColumn("degree", expr("if(n_listed >= width, 0, degree)"))
            .drop("turn", "rank", "group_size")
        )


class SharedRankedSearch(RankedSearch):
    """`Turns` in queue order that hold for every node with the same list of peers as the origin.

    Such nodes fill their queues alike, except that each leaves itself out. Here nobody is left out: an origin is listed
    again where a peer leads back to it. So a node's own places are one less from its own entry on.
    """

    def __init__(self, edges: SaltedEdges, origins: DataFrame):
        super().__init__(
            edges, origins.withColumn("width", lit(None)), in_queue_order=True
        )

    def _first_visits(
        self, frontier: DataFrame, seen: DataFrame, n_hops: int
    ) -> DataFrame:
        visits = super()._first_visits(frontier, seen.filter("hops > 0"), n_hops)
        return visits.withColumn("degree", expr("if(node_id = origin, 0, degree)"))


def find_shortest_paths(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """`(src, dst, hops, route)`: the distance of each requested pair and the vertices of one shortest walk.

    `route` is space-separated. Both are null if there is no walk; a vertex is at 0 from itself. A search ends
    when it has reached all its targets, and only the routes to those are put together.
    """
    edges, pairs = materialize(
        distinct_edges(edges).filter("src != dst")
    ), distinct_edges(pairs).toDF(*_VISIT_KEYS)
    with_way_in = edges.selectExpr("dst AS node_id").distinct()
    prepared, (pending, n_pending) = run_concurrently(
        edges.sparkSession,
        lambda: prepare_search_edges(edges),
        lambda: materialize_and_count(
            join_summary(pairs.filter("origin != node_id"), with_way_in, "node_id")
        ),
    )
    search = ShortestPathSearch(prepared, pending)
    checked = []
    while not checked or n_pending and not search.finished:
        rings = search.advance(ROWS_PER_CHECK * n_pending).select(*_VISIT_KEYS, "hops")
        outcome, n_pending = materialize_and_count(
            pending.join(rings, _VISIT_KEYS, "left"), "hops IS NULL"
        )
        checked.append(outcome)
        pending = outcome.filter("hops IS NULL").drop("hops")
        search.narrow(pending)
    routes = search.routes(union_materialized(checked).dropna())
    release(*search.rings, *checked)
    walk = expr("if(origin = node_id, array(origin), route)")
    return pairs.join(routes, _VISIT_KEYS, "left").select(
        col("origin").alias("src"),
        col("node_id").alias("dst"),
        (array_size(walk) - 1).alias("hops"),
        join_with_spaces(walk).alias("route"),
    )
