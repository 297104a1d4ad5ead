"""Tests that nearest-replica reads of hot keys scale with readers plus replicas and are spread across tasks."""

from random import Random

import pytest
from hopgraph.operators.store.copy_index import ReplicaIndex
from tests import made_up
from tests.helpers import READS_SCHEMA


def test_hot_key_replica_join_is_spread_across_tasks(spark, stages):
    index = ReplicaIndex(
        spark.range(500).selectExpr("id AS node_id", "'popular' AS entry_key")
    )
    probes = spark.range(200).selectExpr("id AS origin", "'popular' AS entry_key")
    reachable = spark.range(200 * 600).selectExpr(
        "id % 200 AS origin", "id DIV 200 AS node_id"
    )
    with stages() as stage_rows:
        assert (
            index.in_reach(index.answerable(probes), reachable, "origin").count()
            == 200 * 500
        )
    assert all(
        max(task_rows) < 0.3 * sum(task_rows)
        for task_rows in stage_rows
        if sum(task_rows) >= 200 * 500
    )


def make_shared_peer_overlay(seed):
    """Build a synthetic overlay with directed links and clients that have peer lists in common."""
    rng, nodes = Random(seed), made_up.nodes(seed, n_nodes=40)
    clients = [(f"client{i}", 1, rng.choice(nodes[:8])[2]) for i in range(20)]
    nodes = [
        (node, 1, [*peers, rng.choice(clients)[0]]) for node, _, peers in nodes
    ] + clients
    holdings = made_up.holdings(seed, nodes[::5], n_rows=25)
    return nodes, holdings, made_up.reads(seed, nodes, n_rows=900)
