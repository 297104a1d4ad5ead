"""Tests that shuffle counts and task sizes for large tables stay bounded, regardless of a job's iteration count."""

import itertools
from types import SimpleNamespace

import pytest

from hopgraph.jobs.four_hop_index import FourHopIndex
from hopgraph.models import embeddings
from hopgraph.operators import ordering, skew
from hopgraph.operators.graph import betweenness
from hopgraph.operators.graph.cores import core_numbers
from hopgraph.operators.graph.estimates import approx_hop_plot
from hopgraph.operators.graph.products import four_hop_walk_counts
from hopgraph.operators.store.maintenance import repair_replicas
from hopgraph.sources.folders import Folder
from hopgraph.sources.keyed_table import KeyedTable
from tests import brute_force, made_up
from tests.helpers import READS_SCHEMA, WRITES_SCHEMA, assert_same_rows, tuples


@pytest.fixture(autouse=True)
def always_sifted(monkeypatch):
    monkeypatch.setattr(skew, "SMALL_TABLE", 0)


def count_large_stages(min_rows, stage_rows):
    return sum(sum(task_rows) >= min_rows for task_rows in stage_rows)


def make_cliques(n_cliques, size):
    return [
        pair
        for i in range(n_cliques)
        for pair in itertools.permutations(range(i * size, (i + 1) * size), 2)
    ]


@pytest.fixture(scope="module")
def sites(frame):
    """Build 100 high-capacity sites that receive 5,000 replicas, and two origins that contend for one slot."""
    nodes = [
        (f"s{i}-{j}", 99, [f"s{i}-{k}" for k in range(1, 5) if not j])
        for i in range(100)
        for j in range(5)
    ]
    nodes += [("a", 0, ["c"]), ("b", 0, ["c"]), ("c", 1, [])]
    writes = [
        (seq, f"s{seq % 100}-0", f"k{seq % 997}", f"v{seq}") for seq in range(1000)
    ]
    writes += [
        (1000, "a", "x", "first"),
        (1001, "b", "y", "refused"),
        (1002, "b", "x", "second"),
    ]
    holdings = [
        ("s0-1", "k0", "old"),
        ("s5-1", "k0", "old"),
        ("s1-2", "k1", "old"),
        ("s1-2", "untouched", "old"),
    ]
    store = brute_force.Store(nodes, holdings)
    tables = (
        frame(nodes, "overlay_nodes"),
        frame(holdings, "holdings"),
        frame(writes, WRITES_SCHEMA),
    )
    return SimpleNamespace(
        nodes=nodes,
        tables=tables,
        replicas=store.replicate_all(writes),
        entries=store.rows(),
    )


@pytest.mark.parametrize(("n_words", "most_kept"), [(1, 1000), (2**18, 55)])
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, n_words, most_kept
):
    monkeypatch.setattr(skew, "SIEVE_WORDS", n_words)
    join_keys = spark.range(50).selectExpr("int(id) AS id")
    candidates, excluded = map(
        tuples, skew.JoinPrefilter(1000).split(spark.range(1000), join_keys, "id")
    )
    assert_same_rows(candidates + excluded, zip(range(1000)))
    assert min(excluded) >= (50,) and len(candidates) <= most_kept


def test_betweenness_does_not_shuffle_a_row_per_nearby_vertex_pair(graph, stages):
    star = [edge for leaf in range(1, 201) for edge in ((0, leaf), (leaf, 0))]
    with stages() as stage_rows:
        actual = tuples(betweenness.betweenness(graph(star)))
    assert_same_rows(
        actual, [(0, 200 * 199.0), *((leaf, 0.0) for leaf in range(1, 201))]
    )
    # Each of the eight partitions has one group of source vertices, which receives the edges once.
    assert max(map(sum, stage_rows)) <= 8 * len(star)


def test_betweenness_falls_back_to_joins_for_oversized_groups(
    graph, as_if_large, written, monkeypatch
):
    monkeypatch.setattr(betweenness, "EDGES_PER_TEAM", 25)
    monkeypatch.setattr(betweenness, "STEPS_PER_CHUNK", 30)
    fan = [edge for middle in range(2, 32) for edge in ((0, middle), (middle, 1))]
    edges = fan + [
        (n + src, n + dst)
        for n in range(100, 150, 10)
        for src, dst in ((0, 1), (0, 2), (1, 3), (2, 3))
    ]
    assert_same_rows(
        betweenness.betweenness(graph(edges), n_batches=2),
        brute_force.betweenness(edges),
    )
    assert [
        0 < table.n_rows < 4 for table in written if table.columns == ["team", "count"]
    ] == [True]


def test_core_numbers_does_not_reshuffle_converged_vertices(graph, stages):
    edges = make_cliques(100, 5) + list(itertools.pairwise(range(-7, 0)))
    with stages() as stage_rows:
        actual = core_numbers(graph(edges))
    assert_same_rows(actual, brute_force.core_numbers(edges))
    assert count_large_stages(2000, stage_rows) <= 6


def test_four_hop_index_scales_partitions_with_walk_count(
    spark, graph, tmp_path, written, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    index = FourHopIndex(spark, str(tmp_path))
    old_edges = make_cliques(100, 5)
    new_edges = [(0, 5), (7, 12), (0, 1)]
    assert index.add(graph(old_edges)).count() == 2500
    assert written[-1].n_rows == 2500 and written[-1].most_in_a_task < 200
    expected = set(brute_force.walk_pairs(old_edges + new_edges, 4)) - set(
        brute_force.walk_pairs(old_edges, 4)
    )
    assert_same_rows(index.add(graph(new_edges)), expected)


def test_walk_counting_scales_partitions_with_walk_count(graph, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    edges = make_cliques(100, 5)
    counts = four_hop_walk_counts(graph(edges))
    assert_same_rows(
        counts,
        [(*edge, 51) for edge in edges]
        + [(vertex, vertex, 52) for vertex in range(500)],
    )
    assert (
        counts.selectExpr("spark_partition_id()").distinct().count() == 100 * 5**3 / 500
    )


def test_uncontended_repairs_are_not_shuffled_during_assignment(frame, sites, stages):
    holdings = [(f"s{i % 100}-0", f"k{i}", "v") for i in range(1000)]
    with stages() as stage_rows:
        repair = repair_replicas(
            sites.tables[0], frame(holdings, "holdings"), frame([], "node_losses")
        )
    assert_same_rows(
        repair.new_copies, brute_force.Store(sites.nodes, holdings).repair()
    )
    # Three stages materialize candidates, assignments and new replicas; one joins assignments to their values.
    assert count_large_stages(4000, stage_rows) == 4


def test_embeddings_are_materialized_once_and_independent_of_partitioning(
    graph, written, monkeypatch
):
    edges = graph(made_up.generate_edges(seed=3))
    vectors = dict(tuples(embeddings.vertex_embeddings(edges, dimensions=4)))
    assert sum("vector" in table.columns for table in written) == 1
    monkeypatch.setattr(embeddings, "LARGEST_HOME", 2)
    with_hubs = sorted(tuples(embeddings.vertex_embeddings(edges, dimensions=4)))
    assert with_hubs == [
        (vertex, pytest.approx(vectors[vertex], abs=1e-6)) for vertex in sorted(vectors)
    ]


def test_hop_plot_does_not_reshuffle_edges_of_converged_vertices(graph, stages):
    edges = make_cliques(5, 30) + list(itertools.pairwise(range(-7, 0)))
    with stages() as stage_rows:
        hop_plot = approx_hop_plot(graph(edges))
    assert_same_rows(
        hop_plot, enumerate(itertools.accumulate([157, 5 * 30 * 29 + 6, 5, 4, 3, 2, 1]))
    )
    # The clique edges are deduplicated, materialized, and joined in the first job.
    assert count_large_stages(5 * 30 * 29, stage_rows) == 3


def make_star_sites(n_sites, capacity=lambda site, leaf: 99):
    """Build 30-node star sites in which the first node has bidirectional links to the others."""
    node_ids = [
        [f"s{site}-{leaf:02d}" for leaf in range(30)] for site in range(n_sites)
    ]
    return [
        (node, capacity(site, leaf), members[:1] if leaf else members[1:])
        for site, members in enumerate(node_ids)
        for leaf, node in enumerate(members)
    ]


def test_prefiltered_keyed_table_read_does_not_shuffle_other_keys(
    spark, tmp_path, stages
):
    table = KeyedTable(
        Folder(spark, str(tmp_path)) / "table", "id bigint, version int", ["id"]
    )
    table.seed(spark.range(2000).selectExpr("id", "0 AS version"))
    table.upsert(spark.range(2, 2002).selectExpr("id", "1 AS version"), 0)
    with stages() as stage_rows:
        assert_same_rows(
            table.read(among=spark.range(1, 3), sieve=skew.JoinPrefilter(2000)),
            [(1, 0), (2, 1)],
        )
    assert count_large_stages(2000, stage_rows) == 0


def test_repair_does_not_shuffle_fully_replicated_keys(frame, sites, stages):
    holdings = [
        (f"s{i % 100}-{j}", f"k{i}", "v") for i in range(1000) for j in range(5)
    ]
    with stages() as stage_rows:
        repair = repair_replicas(
            sites.tables[0],
            frame(holdings, "holdings"),
            frame([("s7-2",)], "node_id string"),
        )
        assert_same_rows(repair.holdings, holdings)
    assert_same_rows(
        repair.new_copies,
        [(f"k{i}", "s7-2", "v", "s7-0", 1) for i in range(7, 1000, 100)],
    )
    assert count_large_stages(4000, stage_rows) == 0


def test_nth_smallest_is_found_in_any_block(frame, monkeypatch):
    monkeypatch.setattr(ordering, "LARGE_GROUP", 10)
    values = [-12, -3, 0, 9, 10, 19, 20, 55]
    df = frame(
        [(n, value, n) for n in range(1, 10) for value in values],
        "id int, value bigint, n int",
    )
    assert_same_rows(
        ordering.nth_smallest(df, "id", "value", "n"), enumerate(values, 1)
    )
