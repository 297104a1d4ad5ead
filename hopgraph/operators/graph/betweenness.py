"""Betweenness centrality: how often each vertex lies on the shortest paths between other vertices.

A breadth-first search counts the shortest paths from every origin, level by level. A backward pass then accumulates
each target's dependency onto its predecessors (Brandes, "A faster algorithm for betweenness centrality", 2001).

Origins with similar neighbourhoods are grouped (the `team` column), and one search finds the edges reachable from each
group. If that subgraph fits in a task, it is sent there once, avoiding any per-pair shuffle. Origins in the remaining
groups use a join-based search.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from hopgraph.operators.graph.basics import distinct_edges, vertices
from hopgraph.operators.graph.frontier import prepare_search_edges
from hopgraph.operators.graph.search import origin_slots
from hopgraph.operators.graph.sliced_edges import SaltedEdges
from hopgraph.operators.graph.trails import ReachabilitySearch, PathCountSearch
from hopgraph.scratch import (
    union_materialized,
    materialize_and_count,
    materialize,
    release,
)

# Bitset words per origin group, with 64 origins per word.
WORDS_PER_BATCH = 8
# Maximum number of reachable edges for a group to be processed in a single task.
EDGES_PER_TEAM = 500_000
# Worst-case edge traversal budget that determines how many origins a task processes at once.
STEPS_PER_CHUNK = 2_000_000


def betweenness(edges: DataFrame, n_batches: int = 1) -> DataFrame:
    """Return `(id, betweenness)` for each vertex.

    Betweenness is the fraction of shortest paths through the vertex, summed over all pairs of other vertices. It is
    exact and not normalised, and costs one traversal per origin and reachable edge. Origins with large reachable
    subgraphs run in `n_batches` sequential batches, which divides their scratch space by that factor without changing
    the result.
    """
    if n_batches < 1:
        raise ValueError("n_batches must be at least 1")
    edges = materialize(distinct_edges(edges))
    search_edges = prepare_search_edges(edges.filter("src != dst"))
    slots = origin_slots(edges, search_edges.degrees().selectExpr("node_id AS origin"))
    group_search = ReachabilitySearch(
        search_edges,
        slots.selectExpr(f"word DIV {WORDS_PER_BATCH} AS origin", "origin AS node_id"),
    )
    subgraphs = search_edges.send(group_search.all_rings()).selectExpr(
        "origin AS team", "src", "dst", "hops = 0 AS is_member"
    )
    subgraphs = materialize(subgraphs)
    large_groups, n_large_groups = materialize_and_count(
        subgraphs.groupBy("team").count().filter(col("count") > EDGES_PER_TEAM)
    )
    origin_edges = subgraphs.filter("is_member").join(large_groups, "team", "semi")
    origins = materialize(origin_edges.selectExpr("src AS origin").distinct())
    zeros = vertices(edges).withColumn("betweenness", lit(0.0))
    local_scores = (
        subgraphs.join(large_groups, "team", "anti")
        .groupBy("team")
        .applyInArrow(_make_batch_betweenness_fn(STEPS_PER_CHUNK), zeros.schema)
    )
    totals = materialize(
        zeros.union(local_scores)
        .groupBy("id")
        .agg(F.sum("betweenness").alias("betweenness"))
    )
    release(slots, subgraphs, large_groups, *group_search.rings)
    for batch in range(n_batches if n_large_groups else 0):
        search = PathCountSearch(
            search_edges,
            origins.filter(pmod(F.hash("origin"), lit(n_batches)) == batch),
        )
        search.all_rings()
        if dependencies := _accumulate_dependencies(search.rings, search_edges):
            grouped = totals.union(
                union_materialized(dependencies).selectExpr(
                    "node_id", "n_routes * share"
                )
            ).groupBy("id")
            previous = totals
            totals = materialize(grouped.agg(F.sum("betweenness").alias("betweenness")))
            release(previous)
        release(*dependencies, *search.rings)
    return totals


def _make_batch_betweenness_fn(steps_per_chunk: int) -> Callable[[pa.Table], pa.Table]:
    """Build a function that maps a group's edges to its origins' betweenness contribution for each `id`.

    The function is a closure, so executors do not need to import it.
    """

    def compute_partial_betweenness(edges):
        edges = edges.sort_by("src")
        ids, endpoints = np.unique(
            np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()]),
            return_inverse=True,
        )
        src, dst = np.split(endpoints, 2)
        degrees = np.bincount(src, minlength=len(ids))
        totals = np.zeros(len(ids))
        end_offsets = np.cumsum(degrees)
        group_origins = np.unique(src[edges["is_member"].to_numpy()])
        chunk_size = max(1, steps_per_chunk // len(src))
        for origins in np.split(
            group_origins, range(chunk_size, len(group_origins), chunk_size)
        ):
            # Each (origin, vertex) pair is an index into a flattened origins x vertices matrix.
            n_paths, dependency = np.zeros((2, len(origins) * len(ids)))
            frontier = np.arange(len(origins)) * len(ids) + origins
            level_edges = []
            n_paths[frontier] = 1
            while frontier.size:
                fanout = degrees[frontier % len(ids)]
                edge_indices = np.arange(fanout.sum()) + np.repeat(
                    end_offsets[frontier % len(ids)] - np.cumsum(fanout), fanout
                )
                tails = np.repeat(frontier, fanout)
                heads = tails - src[edge_indices] + dst[edge_indices]
                is_unvisited = n_paths[heads] == 0
                tails = tails[is_unvisited]
                heads = heads[is_unvisited]
                np.add.at(n_paths, heads, n_paths[tails])
                level_edges.append((tails, heads))
                frontier = np.unique(heads)
            for tails, heads in reversed(level_edges[1:]):
                contribution = 1 / n_paths[heads] + dependency[heads]
                np.add.at(dependency, tails, contribution)
                np.add.at(totals, tails % len(ids), n_paths[tails] * contribution)
        return pa.table(
            {
                "id": pa.array(ids[totals != 0], edges["src"].type),
                "betweenness": totals[totals != 0],
            }
        )

    return compute_partial_betweenness


def _accumulate_dependencies(
    frontiers: list[DataFrame], edges: SaltedEdges
) -> list[DataFrame]:
    """Return per-level `(origin, node_id, n_routes, share)` tables for nodes with a successor on a shortest path.

    `share` is the node's betweenness contribution per shortest path reaching it: the sum of each target's
    1 / `n_routes` over all shortest-path continuations to that target.
    """
    join_keys = ["origin", "node_id"]
    dependencies = []
    for frontier, next_frontier in zip(frontiers[-2::-1], frontiers[::-1]):
        successors = (
            next_frontier.join(dependencies[-1].drop("n_routes"), join_keys, "left")
            if dependencies
            else next_frontier
        )
        successors = successors.selectExpr(
            *join_keys,
            f"1 / n_routes + {'coalesce(share, 0)' if dependencies else 0} AS worth",
        )
        path_edges = (
            edges.near(frontier)
            .send(frontier.select(*join_keys, "n_routes"))
            .join(successors, join_keys)
        )
        path_edges = path_edges.groupBy(
            "origin", col("src").alias("node_id"), "n_routes"
        )
        dependencies.append(materialize(path_edges.agg(F.sum("worth").alias("share"))))
    return dependencies
