"""Store maintenance: repair missing replicas, reconcile conflicting values and rebalance nodes over capacity."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, xxhash64

from hopgraph.operators.ordering import rank_within_groups
from hopgraph.operators.overlay.vicinity import Vicinity
from hopgraph.operators.skew import JoinPrefilter, join_summary
from hopgraph.operators.store import REPLICATION_FACTOR, ENTRY_KEY_COLUMNS
from hopgraph.operators.store.assignment import assign_copies
from hopgraph.operators.store.audits import mark_lost
from hopgraph.operators.store.copy_index import ReplicaIndex
from hopgraph.operators.store.local import free_capacity
from hopgraph.scratch import (
    union_materialized,
    materialize_and_count,
    materialize,
    materialize_all,
    release,
)

# A donor's entries are joined to its targets in blocks of this many ranks, to spread the range join across tasks.
RANKS_PER_BLOCK = 256


class RepairResult(NamedTuple):
    """The `new_copies(entry_key, node_id, entry_value, source_node, hops)` and the resulting `holdings`.

    `shortfalls(entry_key, n_copies)` lists the keys that are lost or still under-replicated.
    """

    new_copies: DataFrame
    holdings: DataFrame
    shortfalls: DataFrame


class RebalanceResult(NamedTuple):
    """The `moves(from_node, entry_key, to_node, hops)`, the resulting `holdings`, and `overfull(node_id, excess)`."""

    moves: DataFrame
    holdings: DataFrame
    overfull: DataFrame


def repair_replicas(
    nodes: DataFrame,
    holdings: DataFrame,
    losses: DataFrame,
    copies: int = REPLICATION_FACTOR,
) -> RepairResult:
    """Restore every key that survives `losses` to `copies` replicas, as far as capacity allows.

    Slots are allocated in key order. A key is copied from its surviving replica with the smallest `node_id` to
    the nearest nodes that lack it and have free capacity, including the nodes emptied by the losses.
    """
    prefilter = JoinPrefilter(holdings.count())
    flagged_holdings = mark_lost(holdings, losses, prefilter)
    survivors = flagged_holdings.filter("NOT is_lost").drop("is_lost")
    under_replicated = materialize(
        flagged_holdings.groupBy("entry_key")
        .agg(
            expr("count_if(NOT is_lost) AS n_copies"),
            expr("min(if(is_lost, NULL, node_id)) AS origin"),
        )
        .filter(col("n_copies") < copies)
    )
    repair_requests = under_replicated.filter("n_copies > 0").selectExpr(
        "entry_key AS seq", "origin", "entry_key", f"{copies} - n_copies AS wanted"
    )
    free_slots = free_capacity(nodes, survivors)
    assignments, _ = assign_copies(
        repair_requests,
        partial(Vicinity, nodes),
        free_slots,
        survivors,
        copies,
        overwrite=False,
    )
    sources = prefilter.keep(
        holdings.withColumnRenamed("node_id", "origin"),
        repair_requests,
        "origin",
        "entry_key",
    )
    new_copies = materialize(
        assignments.join(sources, ["origin", "entry_key"]).selectExpr(
            "entry_key", "node_id", "entry_value", "origin AS source_node", "hops"
        )
    )
    shortfalls = (
        under_replicated.select("entry_key", "n_copies")
        .union(new_copies.selectExpr("entry_key", "1"))
        .groupBy("entry_key")
        .agg(F.sum("n_copies").alias("n_copies"))
        .filter(col("n_copies") < copies)
    )
    return RepairResult(
        new_copies,
        survivors.unionByName(new_copies.select(survivors.columns)),
        shortfalls,
    )


def reconcile_copies(holdings: DataFrame) -> DataFrame:
    """Return `(node_id, entry_key, old_value, new_value, n_votes)` for replicas that differ from their key's most common value.

    Ties are broken by the smallest value.
    """
    resolved_conflicts = (
        holdings.groupBy("entry_key", "entry_value")
        .count()
        .groupBy("entry_key")
        .agg(
            expr("min(struct(-count AS deficit, entry_value)) AS winner"),
            count("*").alias("n_values"),
        )
        .filter("n_values > 1")
        .selectExpr(
            "entry_key", "winner.entry_value AS new_value", "-winner.deficit AS n_votes"
        )
    )
    divergent_replicas = join_summary(holdings, resolved_conflicts, "entry_key").filter(
        "entry_value != new_value"
    )
    return divergent_replicas.selectExpr(
        *ENTRY_KEY_COLUMNS, "entry_value AS old_value", "new_value", "n_votes"
    )


def rebalance_holdings(nodes: DataFrame, holdings: DataFrame) -> RebalanceResult:
    """Move entries off nodes that are over capacity, to reachable nodes that have free capacity and lack the key.

    In each iteration the overfull nodes propose one move per excess entry, and each target accepts as many as fit.
    This repeats until no entry can move, so the plan is maximal. No key loses a replica.
    """
    capacities = nodes.selectExpr("node_id", "bigint(greatest(capacity, 0)) AS room")
    free_slots = materialize(
        _sum_free_capacity(capacities.union(holdings.selectExpr("node_id", "-1")))
    )
    donors = materialize(
        free_slots.filter("room < 0")
        .join(nodes, "node_id", "semi")
        .selectExpr("node_id AS origin")
    )
    vicinity = Vicinity(nodes, donors)
    movable = materialize(
        holdings.selectExpr("node_id AS origin", "entry_key").join(
            donors, "origin", "semi"
        )
    )
    replicas = materialize(
        holdings.select(*ENTRY_KEY_COLUMNS).join(
            movable.select("entry_key"), "entry_key", "semi"
        )
    )
    move_log = [
        materialize(
            movable.selectExpr(
                "origin", "entry_key", "origin AS node_id", "0 AS hops"
            ).limit(0)
        )
    ]
    while True:
        moves = union_materialized(move_log)
        slot_deltas = moves.selectExpr("stack(2, origin, 1L, node_id, -1L)")
        remaining_slots = _sum_free_capacity(free_slots.union(slot_deltas))
        excess = remaining_slots.filter("room < 0").selectExpr(
            "node_id AS origin", "-room AS excess"
        )
        unmoved, targets = materialize_all(
            movable.join(excess, "origin", "semi").join(
                moves, ["origin", "entry_key"], "anti"
            ),
            vicinity.nodes.join(excess, "origin").join(
                remaining_slots.filter("room > 0"), "node_id"
            ),
        )
        proposals, n_proposals = materialize_and_count(
            _propose_moves(
                unmoved, targets, replicas.unionByName(moves.select(*ENTRY_KEY_COLUMNS))
            )
        )
        if n_proposals:
            move_log.append(
                materialize(_accept_moves(proposals, n_proposals).select(moves.columns))
            )
        release(unmoved, targets, proposals)
        if not n_proposals and not vicinity.widen(excess):
            break

    moves = moves.toDF("from_node", "entry_key", "to_node", "hops")
    holdings_with_moves = holdings.join(
        moves.withColumnRenamed("from_node", "node_id"), ENTRY_KEY_COLUMNS, "left"
    )
    return RebalanceResult(
        moves,
        holdings_with_moves.withColumn(
            "node_id", coalesce("to_node", "node_id")
        ).select(holdings.columns),
        excess.withColumnRenamed("origin", "node_id"),
    )


def _sum_free_capacity(slot_deltas: DataFrame) -> DataFrame:
    return (
        slot_deltas.groupBy("node_id")
        .agg(F.sum("room").alias("room"))
        .filter("room != 0")
    )


def _propose_moves(
    entries: DataFrame, targets: DataFrame, replicas: DataFrame
) -> DataFrame:
    """Propose a target for about as many `entries` of each `origin` as it has in excess.

    The entries are ranked, and the nearest targets each get the next range of ranks that fits their free capacity. A range
    is extended by the number of those keys that its target already stores, so it always contains enough eligible entries.
    """
    index = ReplicaIndex(replicas)
    entries, conflict_counts = materialize_all(
        rank_within_groups(
            entries.withColumn("lot", xxhash64("origin", "entry_key")),
            "origin",
            "lot",
            "entry_key",
        ),
        index.in_reach(index.answerable(entries), targets, "origin")
        .groupBy("origin", "node_id")
        .count(),
    )
    cumulative_quota = F.sum("quota").over(
        Window.partitionBy("origin").orderBy("place")
    )
    rank_ranges = (
        targets.join(
            entries.filter("rank = 1").selectExpr("origin", "group_size AS n_entries"),
            "origin",
        )
        .join(
            conflict_counts.withColumnRenamed("count", "n_clashes"),
            ["origin", "node_id"],
            "left",
        )
        .fillna(0, ["n_clashes"])
        .withColumn("quota", expr("least(room, excess, n_entries - n_clashes)"))
        .withColumn("n_before", cumulative_quota - col("quota"))
        .filter("quota > 0 AND n_before < excess")
        .withColumn("last", expr("least(n_before + quota + n_clashes, n_entries)"))
        .withColumn("first", expr("last - quota - n_clashes + 1"))
        .withColumn(
            "block",
            expr(
                f"explode(sequence(first DIV {RANKS_PER_BLOCK}, last DIV {RANKS_PER_BLOCK}))"
            ),
        )
    )
    return (
        entries.withColumn("block", expr(f"rank DIV {RANKS_PER_BLOCK}"))
        .join(rank_ranges, ["origin", "block"])
        .filter("rank BETWEEN first AND last")
        .join(replicas, ENTRY_KEY_COLUMNS, "anti")
        .groupBy("origin", "entry_key", "excess")
        .agg(expr("min(struct(place, node_id, hops, room)) AS target"))
        .select("origin", "entry_key", "excess", "target.*")
    )


def _accept_moves(proposals: DataFrame, n_proposals: int) -> DataFrame:
    """Deduplicate proposals by target and key, then accept them up to each target's free capacity and each origin's excess."""
    nearest = proposals.groupBy(*ENTRY_KEY_COLUMNS, "room").agg(
        expr("min(struct(hops, origin, place, excess)) AS giver")
    )
    candidates = rank_within_groups(
        nearest.select(*ENTRY_KEY_COLUMNS, "room", "giver.*"),
        "node_id",
        "hops",
        "entry_key",
        bound=n_proposals,
    )
    candidates = candidates.filter("rank <= room").drop("rank", "group_size")
    return rank_within_groups(
        candidates, "origin", "place", "entry_key", bound=n_proposals
    ).filter("rank <= excess")
