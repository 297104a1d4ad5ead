"""Tests for components, cycles, random walks and estimates on graphs of known topology."""

import itertools
import random

import pytest

from hopgraph.jobs.store_updates import connect_overlay
from hopgraph.operators.graph import (
    betweenness,
    components,
    cores,
    cycles,
    estimates,
    random_walks,
)
from tests import brute_force, made_up
from tests.helpers import assert_same_rows, make_ring_edges, tuples


def test_long_path_is_one_weak_component(graph):
    ids = random.Random(0).sample(range(3000), 3000)
    actual = components.weak_components(graph([*itertools.pairwise(ids), (-1, -1)]))
    assert_same_rows(actual, [(vertex, 0, 3000) for vertex in ids] + [(-1, -1, 1)])


def test_chained_rings_are_separate_strong_components(graph):
    sizes = {0: 30, **{100 * n: 1 + n % 4 for n in range(1, 400)}}
    rings = [
        (start + src, start + dst)
        for start, size in sizes.items()
        for src, dst in make_ring_edges(size)
    ]
    bridges = [(start, start + 100) for start in sizes if start % 400 != 300]
    expected = [
        (start + i, start, size, start % 400 == 300)
        for start, size in sizes.items()
        for i in range(size)
    ]
    assert_same_rows(components.strong_components(graph(rings + bridges)), expected)


def test_cycle_and_triangle_counts_of_complete_graph(graph):
    complete = graph(list(itertools.product(range(5), repeat=2)))
    assert_same_rows(
        cycles.short_cycle_counts(complete),
        [(v, 4, 4 * 3, 4 * 3 * 2) for v in range(5)],
    )
    assert_same_rows(
        cycles.triangle_counts(complete), [(v, 4, 6, 1.0) for v in range(5)]
    )


def test_cycle_and_triangle_counts_avoid_join_explosion_on_hub(spark):
    n = 100_000
    wheel = spark.range(n).selectExpr(
        f"stack(3, -1L, id, id, -1L, id, (id + 1) % {n}) AS (src, dst)"
    )
    assert_same_rows(
        cycles.short_cycle_counts(wheel).filter("id <= 0"),
        [(-1, n, n, n), (0, 1, 2, 3)],
    )
    assert_same_rows(
        cycles.triangle_counts(wheel).filter("id <= 0"),
        [(-1, n, n, 2 / (n - 1)), (0, 3, 2, 2 / 3)],
    )


def test_sampled_walks_depend_on_seed_but_not_row_order(graph):
    edges = made_up.generate_edges(seed=5)
    walks = tuples(random_walks.sample_walks(graph(edges), seed=1))
    assert_same_rows(
        random_walks.sample_walks(graph(edges[::-1]).repartition(3), seed=1), walks
    )
    assert set(tuples(random_walks.sample_walks(graph(edges), seed=2))) != set(walks)


def test_estimates_are_accurate_with_too_many_pairs_to_enumerate(spark):
    n = 20_000
    star = spark.range(n).selectExpr("stack(2, -1L, id, id, -1L) AS (src, dst)")
    (sizes,) = tuples(estimates.approx_graph_size(star))
    assert sizes == pytest.approx((n + 1, 2 * n, n * n + 1, n * n + 1), rel=0.06)
    hop_plot = dict(tuples(estimates.approx_hop_plot(star)))
    assert hop_plot == pytest.approx(
        {**dict.fromkeys(hop_plot, (n + 1) ** 2), 0: n + 1, 1: 3 * n + 1}, rel=0.06
    )
    assert 2 in hop_plot


def test_hub_has_same_core_number_as_its_leaves(graph):
    clique = list(itertools.combinations(range(-5, 0), 2))
    spokes = [(leaf, 0) for leaf in range(1, 2001)]
    expected = [
        (-1, 5, 4),
        *((vertex, 4, 4) for vertex in range(-5, -1)),
        (0, 2001, 1),
        (9999, 0, 0),
    ]
    actual = cores.core_numbers(
        graph([*clique, *spokes, (0, -1), (-1, 0), (9999, 9999)])
    )
    assert_same_rows(actual, expected + [(leaf, 1, 1) for leaf, _ in spokes])


def test_batched_betweenness_of_ring_and_parallel_paths(graph, as_if_large):
    fan = [
        (src, dst)
        for middle in (11, 12, 13)
        for src, dst in ((10, middle), (middle, 14))
    ] + [(14, 15)]
    expected = {
        **dict.fromkeys(range(4), 3.0),
        **dict.fromkeys((11, 12, 13), 2 / 3),
        10: 0.0,
        14: 4.0,
        15: 0.0,
    }
    assert_same_rows(
        betweenness.betweenness(graph(make_ring_edges(4) + fan), n_batches=2),
        expected.items(),
    )


def test_connect_overlay_links_source_reaching_no_matched_sink_and_rewrites_registry(
    spark, frame, tmp_path
):
    nodes = [
        ("a", 1, ["x", None, "y", "ghost"]),
        ("b", 2, ["y"]),
        ("x", 0, ["x"]),
        ("y", -1, []),
        ("alone", 1, []),
    ]
    links = tuples(connect_overlay(frame(nodes, "overlay_nodes"), str(tmp_path)))
    brute_force.assert_fewest_connecting_links(nodes, links)
    expected = [
        (node, capacity, peers + [dst for src, dst in links if src == node])
        for node, capacity, peers in nodes
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/nodes"), expected)
