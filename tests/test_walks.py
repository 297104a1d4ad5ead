"""Tests for adjacency matrix products, powers and transitive closure on graphs with known results."""

import itertools

import pytest

from hopgraph.operators.graph import basics, products
from hopgraph.operators.overlay.registry import adjacency_to_edges
from tests.helpers import assert_same_rows, make_ring_edges

TRIANGLE = [(1, 2), (2, 3), (3, 1)]
DIAMOND = [(0, 1), (0, 1), (0, 2), (1, 3), (2, 3)]
ALL_THREE_VERTEX_PAIRS = list(itertools.product(range(3), repeat=2))


@pytest.mark.parametrize(
    ("edges", "n_vertices"),
    [(TRIANGLE, 3), (make_ring_edges(4), 4), ([], 0), ([(1, None), (5, 5)], 1)],
)
def test_count_vertices(graph, edges, n_vertices):
    assert_same_rows(basics.count_vertices(graph(edges)), [(n_vertices,)])


@pytest.mark.parametrize(
    ("edges", "pairs"),
    [
        (TRIANGLE, [(1, 3), (2, 1), (3, 2)]),
        (make_ring_edges(4), [(0, 2), (1, 3), (2, 0), (3, 1)]),
        (DIAMOND, [(0, 3)]),
    ],
)
def test_two_hop(graph, edges, pairs):
    assert_same_rows(products.two_hop(graph(edges)), pairs)


def test_single_edge_joins_entire_matrix_row_or_column(graph):
    assert_same_rows(
        products.two_step_walks(graph([(1, 2)]), graph(ALL_THREE_VERTEX_PAIRS)),
        [(1, 2, k) for k in range(3)],
    )
    assert_same_rows(
        products.two_step_walks(graph(ALL_THREE_VERTEX_PAIRS), graph([(1, 2)])),
        [(k, 1, 2) for k in range(3)],
    )


def test_product_cell_is_one_only_if_row_and_column_share_an_index(graph):
    assert_same_rows(
        products.product_cells(graph([(1, 2)]), graph([(2, 3)]), graph([(1, 3)])),
        [(1, 3, 1)],
    )
    assert_same_rows(
        products.product_cells(graph([(2, 0)]), graph([(2, 0)]), graph([(2, 0)])),
        [(2, 0, 0)],
    )
