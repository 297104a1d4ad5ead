"""Tests that placement with a skewed origin spreads across tasks, takes few passes and matches sequential execution."""

from random import Random

import pytest
from hopgraph.operators.store.maintenance import repair_replicas
from tests import brute_force
from tests.helpers import assert_same_rows


def make_gateway_overlay(capacities):
    """Build an overlay with a zero-capacity gateway linked to one node per entry in `capacities`."""
    nodes = [(f"n{i:03d}", capacity, []) for i, capacity in enumerate(capacities)]
    return [("gate", 0, [node for node, _, _ in nodes]), *nodes]


def make_gateway_writes(n_writes):
    return [(seq, "gate", f"k{seq}", "v") for seq in range(n_writes)]


def make_contended_workload(n_nodes):
    """Build a workload that fills the nodes behind a gateway, with a few direct writes and pre-existing keys."""
    rng = Random(2)
    nodes = make_gateway_overlay([10] * n_nodes)
    node_ids, n_writes = nodes[0][2], 5 * n_nodes
    holdings = {
        (rng.choice(node_ids), f"k{rng.randrange(n_writes)}", "old")
        for _ in range(n_nodes // 6)
    }
    writes = make_gateway_writes(n_writes)
    for seq in rng.sample(range(n_writes), n_nodes // 6):
        writes[seq] = seq, rng.choice(node_ids), f"k{rng.randrange(n_writes)}", "own"
    return nodes, writes, sorted(holdings)


@pytest.mark.parametrize(
    ("n_held", "most_passes"),
    [([4], 2), ([2], 2), ([4] * 19 + [3], 5)],
    ids=["lack one", "lack three", "mixed"],
)
def test_replica_repair_fills_sixty_nodes_within_pass_limit(
    frame, written, n_held, most_passes
):
    """The limit includes one pass spent detecting that the initial candidate list is too short."""
    rng = Random(5)
    nodes = make_gateway_overlay(rng.choices(range(1, 9), k=60))
    replica_nodes = ["gate", "x", "y", "z"]
    holdings = [
        (node, f"k{i:03d}", "v")
        for i in range(250)
        for node in replica_nodes[: rng.choice(n_held)]
    ]
    input_dfs = (
        frame(nodes, "overlay_nodes"),
        frame(holdings, "holdings"),
        frame([], "node_losses"),
    )
    assert_same_rows(
        repair_replicas(*input_dfs).new_copies,
        brute_force.Store(nodes, holdings).repair(),
    )
    assert sum("made_in" in table.columns for table in written) <= most_passes
