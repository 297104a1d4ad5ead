"""Tests for applying change logs of writes and removals, with and without chunking."""

import random

import pytest

from hopgraph.operators.store.change_log import apply_change_log
from tests import brute_force
from tests.helpers import WRITES_SCHEMA, assert_same_rows


@pytest.fixture
def apply(frame):
    def run(nodes, holdings, writes, removals, **options):
        tables = zip(
            (nodes, holdings, writes, removals),
            ("overlay_nodes", "holdings", WRITES_SCHEMA, "key_removals"),
        )
        return apply_change_log(
            *(frame(rows, schema) for rows, schema in tables), **options
        )

    return run


def test_removal_frees_capacity_for_later_writes_only(apply):
    writes = [
        (1, "a", "early", "v"),
        (2, "a", "same seq", "v"),
        (3, "a", "late", "v"),
        (4, "a", "old", "again"),
    ]
    result = apply([("a", 1, [])], [("a", "old", "v")], writes, [(2, "a", "old")])
    assert_same_rows(result.holdings, [("a", "late", "v", 3)])
    assert_same_rows(result.refused, [writes[0], writes[1], writes[3]])


@pytest.mark.parametrize("chunk_rows", [70, 10_000])
def test_long_logs_match_sequential_replay(apply, chunk_rows):
    rng = random.Random(0)
    nodes = [
        ("churning", 4, []),
        ("filling", 25, []),
        ("overfull", 2, []),
        ("roomy", 999, []),
        ("negative", -1, []),
    ]
    node_ids = [node for node, _, _ in nodes] + ["ghost"]
    holdings = [
        (node, f"k{i}", "v")
        for node in node_ids
        for i in range(9 if node == "overfull" else 2)
    ]
    writes = [
        (seq, rng.choice(node_ids), f"k{rng.randrange(40)}", f"v{seq}")
        for seq in range(1500)
    ]
    removals = [
        (seq, rng.choice(node_ids), f"k{rng.randrange(40)}")
        for seq in rng.sample(range(1500), 700)
    ]

    reference_store = brute_force.Store(nodes, holdings)
    result = apply(nodes, holdings, writes, removals, chunk_rows=chunk_rows)
    assert_same_rows(result.refused, reference_store.apply_log(writes, removals))
    assert_same_rows(result.holdings, reference_store.rows())


def test_chunk_is_recomputed_only_when_its_initial_state_changes(apply, written):
    # Each chunk removes every key it writes, except the second-to-last, which leaves one key in place.
    writes = [(2 * n, "a", f"k{n}", "v") for n in range(50)]
    removals = [(2 * n + 1, "a", f"k{n}" if n != 44 else "absent") for n in range(50)]
    result = apply([("a", 1, [])], [], writes, removals, chunk_rows=10)
    assert_same_rows(result.refused, writes[45:])
    assert [
        table.n_rows for table in written if {"replay", "refused"} <= set(table.columns)
    ] == [100, 10]
