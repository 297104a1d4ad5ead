"""Shared breadth-first search (BFS) logic: only the frontier is expanded, and each level is written once.

A search prunes most of its visited set. A bidirectional edge can only lead back into the last two levels, so from
older levels it retains just the origins and the *entrances*: nodes with several in-edges, at least one of them one-way
(Korf et al., "Frontier search", JACM 2005).
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from itertools import accumulate
from math import inf
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, expr, lit

from hopgraph.operators.graph.basics import adjacent_pairs
from hopgraph.operators.graph.sliced_edges import SaltedEdges
from hopgraph.operators.skew import aggregate_for_skew_join
from hopgraph.scratch import union_materialized, materialize, measured, release

# Once this many level tables accumulate, they are compacted to the visited rows that active searches still need.
LEVELS_PER_COMPACTION = 16
# Assumed cost ratio between consecutive hops, used until the actual ratio has been measured.
INITIAL_GROWTH_FACTOR = 3

SaveFn = Callable[..., tuple[Any, ...]]


def prepare_search_edges(edges: DataFrame) -> SaltedEdges:
    """Materialize already-distinct `edges(src, dst, ...)` with the out-`degree` and `is_entrance` of each `dst`."""
    is_entrance = "count_if(back) > 1 AND any(back AND NOT forth) AS is_entrance"
    vertex_stats = aggregate_for_skew_join(
        adjacent_pairs(edges), "id", "count_if(forth) AS degree", is_entrance
    )
    return SaltedEdges(
        materialize(edges.join(vertex_stats.withColumnRenamed("id", "dst"), "dst"))
    )


class FrontierSearch(ABC):
    """Base class for a BFS from `start` over the output of `prepare_search_edges`.

    Level n holds the nodes first reached after n `hops`. `rings` lists the materialized level tables in order.
    Each holds one level, unless a subclass increases `hops_per_job`.
    """

    # The column that identifies which origins a row belongs to.
    searcher: ClassVar[str]
    hops_per_job: ClassVar[int] = 1

    def __init__(
        self,
        edges: SaltedEdges,
        start: DataFrame,
        max_hops: int | None = None,
        save: SaveFn = measured,
    ):
        if max_hops is not None and max_hops < 0:
            raise ValueError("max_hops must not be negative")
        self._edges = edges
        self._max_hops = max_hops
        self._save = save
        self.start = self._frontier = start.withColumns(
            {"hops": lit(0), "is_entrance": lit(True)}
        )
        self.rings: list[DataFrame] = []
        self.finished = max_hops == 0
        self._remembered = self.start
        self._n_compacted = 0
        self.depth = 0
        # Costs are in rows sent: an upper bound for the next hop (None until known), and the total for the last job.
        self._next_cost: int | None = None
        self._last_cost = self._n_searchers = 0
        self._growth = INITIAL_GROWTH_FACTOR

    @abstractmethod
    def _first_visits(
        self, frontier: DataFrame, visited: DataFrame, n_hops: int
    ) -> DataFrame:
        """Return the rows within `n_hops` of `frontier` not in `visited`, with `hops`, `degree` and `is_entrance`."""

    def next_cost(self, exact_above: float = inf) -> int:
        """Return an upper bound on the rows the next hop will send, recomputing it if it exceeds `exact_above`.

        The first hop sends one row per out-edge of an origin, and is reported as 0 unless it is measured.
        """
        if (self._next_cost or 0) > exact_above:
            frontier = (
                self._frontier
                if self.rings
                else self._frontier.join(self._edges.degrees(), "node_id")
            )
            self._next_cost = frontier.agg(F.sum("degree")).first()[0] or 0
        return self._next_cost or 0

    def last_ring(self) -> DataFrame:
        """Return the nodes at the current search depth."""
        return (
            self.rings[-1].filter(f"hops = {self.depth}") if self.rings else self.start
        )

    def advance(self, budget: float = 0) -> DataFrame:
        """Advance one hop, continue while the extra hops send at most `budget` rows in total, and return the new levels.

        Callers set `budget` to the cost of checking whether origins can stop early. Several hops are batched into one
        job if they fit the budget at the frontier's current growth rate, even if every searcher hits the largest hub.
        """
        n_previous_tables = len(self.rings)
        self._go(self._stride(budget))
        while not self.finished and self._next_cost <= budget:
            self._go(self._stride(budget))
            budget -= self._last_cost
        return union_materialized(self.rings[n_previous_tables:])

    def all_rings(self) -> DataFrame:
        """Run the search to completion and return all levels, including `start`."""
        if not self.finished:
            self.advance(inf)
        return (
            self.start.unionByName(
                union_materialized(self.rings).select(self.start.columns)
            )
            if self.rings
            else self.start
        )

    def _stride(self, budget: float) -> int:
        n_hops = self.hops_per_job
        if budget < inf and n_hops > 1:
            hop_costs = [
                (self._next_cost or 0) * self._growth**hop for hop in range(n_hops)
            ]
            available_budget = (
                budget - self._n_searchers * self._edges.largest_degree
                if self.rings
                else -1
            )
            n_hops = max(
                1, sum(total <= available_budget for total in accumulate(hop_costs))
            )
        return (
            n_hops
            if self._max_hops is None
            else min(n_hops, self._max_hops - self.depth)
        )

    def _go(self, n_hops: int) -> None:
        discovered = self._first_visits(
            self._frontier.drop("hops", "degree", "is_entrance"), self._seen(), n_hops
        )
        discovered = discovered.withColumn("hops", col("hops") + self.depth)
        self.depth += n_hops
        costs = (
            expr(f"coalesce(sum(if(hops {op} {self.depth}, degree, 0)), 0)")
            for op in ("<", "=")
        )
        n_searchers = approx_count_distinct(self.searcher, 0.2)
        table, intermediate_cost, next_cost, self._n_searchers = self._save(
            discovered, *costs, n_searchers
        )
        self._growth = (
            (next_cost / self._next_cost) ** (1 / n_hops)
            if self._next_cost
            else INITIAL_GROWTH_FACTOR
        )
        self.rings.append(table)
        self._frontier = table.filter(f"hops = {self.depth} AND degree > 0")
        self._last_cost, self._next_cost = (
            self._next_cost or 0
        ) + intermediate_cost, next_cost
        self.finished = not next_cost or self.depth == self._max_hops

    def _seen(self) -> DataFrame:
        """Return the visited rows that the next hop could reach again."""

        def build_visited_set(levels: list[DataFrame]) -> DataFrame:
            revisitable = union_materialized(levels).filter(
                f"is_entrance OR hops >= {self.depth - 1}"
            )
            return self._remembered.unionByName(revisitable.select(self.start.columns))

        if (
            len(older_levels := self.rings[self._n_compacted : -2])
            == LEVELS_PER_COMPACTION
        ):
            active_searchers = self._frontier.select(self.searcher).distinct()
            (compacted,) = self._save(
                build_visited_set(older_levels).join(
                    active_searchers, self.searcher, "semi"
                )
            )
            release(self._remembered)
            self._remembered, self._n_compacted = compacted, len(self.rings) - 2
        return (
            build_visited_set(self.rings[self._n_compacted :])
            if self.rings
            else self.start
        )
