"""Tests for breadth-first search depth, bounds and early termination."""

from pathlib import Path

import pytest
from hopgraph.operators.graph.trails import find_shortest_paths
from hopgraph.operators.overlay.coverage import key_coverage
from hopgraph.operators.overlay.cut_nodes import find_cut_nodes
from tests import brute_force, made_up
from tests.helpers import assert_same_rows, make_ring_edges


def test_one_hop_paths_on_star_materialize_few_rows_and_release_frontiers(
    spark, graph, written
):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    n_before = len(list(scratch_dir.glob("hopgraph-scratch-*/*")))
    in_edges = [(leaf, 0) for leaf in range(1, 1001)]
    paths = find_shortest_paths(
        graph(in_edges + [(0, leaf) for leaf, _ in in_edges]), graph(in_edges)
    )
    assert_same_rows(paths, [(leaf, 0, 1, f"{leaf} 0") for leaf, _ in in_edges])
    assert sum(table.n_rows for table in written if "origin" in table.columns) <= 5000
    assert len(list(scratch_dir.glob("hopgraph-scratch-*/*"))) - n_before < len(written)


def test_cut_nodes_of_path_and_connected_cycles(frame):
    edges = [
        "ab",
        "bc",
        "cd",
        "de",
        "fg",
        "gh",
        "hi",
        "ij",
        "jf",
        "hk",
        "kl",
        "lm",
        "mh",
        "ln",
        "no",
        "op",
        "pn",
    ]
    nodes = [
        (node, 1, [dst for src, dst in edges if src == node])
        for node in "abcdefghijklmnopq"
    ]
    cut_stats = {
        "b": (2, 1),
        "c": (2, 2),
        "d": (2, 1),
        "h": (2, 4),
        "l": (2, 3),
        "n": (2, 2),
        "q": (0, 0),
    }
    expected = [
        (node, *cut_stats.get(node, (1, 0)), node in "bcdhln") for node, _, _ in nodes
    ]
    assert_same_rows(find_cut_nodes(frame(nodes, "overlay_nodes")), expected)


def test_shortest_path_search_terminates_early_on_large_ring(graph):
    paths = find_shortest_paths(
        graph(make_ring_edges(50_000)), graph([(0, 2), (49_999, 1), (-5, -5), (3, -5)])
    )
    assert_same_rows(
        paths,
        [
            (0, 2, 2, "0 1 2"),
            (49_999, 1, 2, "49999 0 1"),
            (-5, -5, 0, "-5"),
            (3, -5, None, None),
        ],
    )


@pytest.mark.parametrize("depot_words", [0, 3])
def test_key_coverage_is_independent_of_depot_count(frame, as_if_large, depot_words):
    nodes = made_up.nodes(seed=4)
    holdings = made_up.holdings(4, nodes)
    store = brute_force.Store(nodes, holdings)

    def count_keys(origin, radius):
        return len(
            {
                key
                for hops, node in store.by_distance(origin)
                if hops <= radius
                for key in store.entries[node]
            }
        )

    coverage = key_coverage(
        frame(nodes, "overlay_nodes"), frame(holdings, "holdings"), depot_words
    )
    assert_same_rows(
        coverage,
        [
            (node, count_keys(node, 0), count_keys(node, 2), count_keys(node, 4))
            for node, _, _ in nodes
        ],
    )
