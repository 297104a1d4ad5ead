"""Tests for store repair, rebalancing and key summaries."""

import itertools
import random

import pytest

from hopgraph.operators import skew
from hopgraph.operators.store import maintenance, summaries
from tests import brute_force, made_up
from tests.helpers import assert_same_rows, largest_partition_share, tuples


def test_repair_reports_holdings_and_under_replicated_keys(frame):
    nodes = made_up.nodes(seed=6)
    holdings = made_up.holdings(6, nodes)
    lost_nodes = [node for node, _, _ in nodes[::2]]
    store = brute_force.Store(nodes, holdings)
    store.lose(lost_nodes)
    repair = maintenance.repair_replicas(
        frame(nodes, "overlay_nodes"),
        frame(holdings, "holdings"),
        frame(zip(lost_nodes), "node_id string"),
        copies=3,
    )
    assert_same_rows(repair.new_copies, store.repair(copies=3))
    assert_same_rows(repair.holdings, [row[:3] for row in store.rows()])
    replica_counts = {key: len(store.holders()[key]) for _, key, _ in holdings}
    assert_same_rows(
        repair.shortfalls,
        [(key, count) for key, count in replica_counts.items() if count < 3],
    )


def test_rebalance_spreads_skewed_donor_join_across_tasks(
    spark, frame, as_if_large, written
):
    targets = [(f"t{n:02d}", 300, []) for n in range(30)]
    nodes = frame(
        [("donor", 1000, [node for node, _, _ in targets]), *targets], "overlay_nodes"
    )
    holdings = spark.range(10_000).selectExpr(
        "'donor' AS node_id", "string(id) AS entry_key", "'v' AS entry_value"
    )
    moves = maintenance.rebalance_holdings(nodes, holdings).moves
    assert_same_rows(
        moves.groupBy("to_node").count(), [target[:2] for target in targets]
    )
    candidate_moves = next(
        table
        for table in written
        if {"entry_key", "excess", "room"} <= set(table.columns)
    )
    assert candidate_moves.n_rows == 9000 and candidate_moves.most_in_a_task < 2000


def test_store_overlap_salts_join_for_skewed_node(spark, as_if_large, monkeypatch):
    joins = []

    def spy_fan_out_join(left, right, key):
        joins.append(skew.fan_out_join(left, right, key, rows_per_slice=500))
        return joins[-1]

    monkeypatch.setattr(summaries, "fan_out_join", spy_fan_out_join)
    shared = spark.range(11_000).selectExpr(
        "string(id DIV 1000) AS node_id", "string(id % 1000) AS entry_key"
    )
    unique = spark.range(1000, 11_000).selectExpr("string(id DIV 1000)", "string(id)")
    assert_same_rows(
        summaries.compute_store_overlap(shared.union(unique)),
        [("0", str(n), 0.5) for n in range(1, 11)],
    )
    assert largest_partition_share(joins[-1]) < 0.4


@pytest.mark.parametrize("min_overlap", [0.3, 0.5, 1.0])
def test_store_overlap_is_exact_at_any_threshold(frame, min_overlap):
    rng = random.Random(0)
    stores = {
        f"n{i:02d}": {0, *rng.sample(range(12), rng.randint(2, 11))} for i in range(60)
    }
    holdings = frame(
        [(node, f"k{key}", "v") for node, keys in stores.items() for key in keys],
        "holdings",
    )
    pairs = itertools.combinations(
        [node for node, keys in stores.items() if len(keys) >= 5], 2
    )
    overlaps = [
        (a, b, len(stores[a] & stores[b]) / len(stores[a] | stores[b]))
        for a, b in pairs
    ]
    assert_same_rows(
        summaries.compute_store_overlap(holdings, min_overlap),
        [row for row in overlaps if row[2] >= min_overlap],
    )


def test_keys_on_every_node_generate_no_candidate_pairs(spark):
    keys_expr = "array('everywhere', 'and this', 'this too', concat('a', id DIV 2), concat('b', id))"
    holdings = spark.range(60_000).selectExpr(
        "string(id) AS node_id", f"explode({keys_expr}) AS entry_key"
    )
    assert_same_rows(
        summaries.compute_store_overlap(holdings).groupBy("overlap").count(),
        [(4 / 6, 30_000)],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(100_000).selectExpr(
        "concat('key ', id) AS entry_key", "id < 50000 AS is_held"
    )
    probed = summaries.probe_bloom_filter(
        summaries.key_filter(keys.filter("is_held")), keys
    )
    positive_counts = dict(
        tuples(probed.filter("maybe_held").groupBy("is_held").count())
    )
    assert positive_counts[True] == 50_000 and positive_counts[False] < 500


def test_hot_keys_are_found_when_cardinality_far_exceeds_counters(spark):
    key_expr = "if(id % 1000 < 300, 'hot', if(id % 1000 < 305, 'warm', if(id % 1000 < 308, 'mild', string(id))))"
    requests = spark.range(1_000_000, numPartitions=5).selectExpr(
        "'RETRIEVE' AS message_type", f"{key_expr} AS payload"
    )
    assert dict(tuples(summaries.approx_hot_keys(requests))) == pytest.approx(
        {"hot": 300_000, "warm": 5000}, abs=500
    )
