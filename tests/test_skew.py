"""Tests for the skew-handling primitives that spread a hot key across tasks."""

import random

from pyspark.sql import functions as F

from hopgraph.operators import ordering, skew
from hopgraph.operators.graph.sliced_edges import SaltedEdges
from hopgraph.operators.overlay.coverage import key_coverage
from hopgraph.operators.store.copy_index import ReplicaIndex
from hopgraph.scratch import materialize
from tests.helpers import assert_same_rows, largest_partition_share, tuples


def test_fan_out_join_salts_hot_keys_on_either_side_without_changing_result(
    frame, as_if_large
):
    left = [("in", i) for i in range(400)] + [
        ("out", 0),
        ("out", 0),
        ("plain", 1),
        ("unmatched", 2),
        (None, 3),
    ]
    right = (
        [("in", i) for i in range(5)]
        + [("out", i) for i in range(300)]
        + [("plain", 7), (None, 8)]
    )
    input_dfs = frame(left, "via string, a int"), frame(right, "via string, b int")
    joined = skew.fan_out_join(*input_dfs, "via", rows_per_slice=20)
    assert_same_rows(
        joined,
        [
            (via, a, b)
            for via, a in left
            for right_via, b in right
            if via and via == right_via
        ],
    )
    assert largest_partition_share(joined) < 0.3


def test_salted_edges_spread_hub_traversal_across_tasks(frame, graph, as_if_large):
    edges = SaltedEdges(
        graph([(0, spoke) for spoke in range(1, 400)] + [(1, 2), (2, 3)])
    )
    df = frame(
        [(0, "hub", True), (0, "stays", False), (1, "plain", True)],
        "node_id bigint, tag string, go boolean",
    )
    propagated = edges.keep_and_send(df, "go").select("node_id", "tag", "moved")
    assert_same_rows(
        propagated.filter("moved"),
        [(spoke, "hub", True) for spoke in range(1, 400)] + [(2, "plain", True)],
    )
    assert_same_rows(
        propagated.filter("NOT moved").drop("moved").distinct(), tuples(df.drop("go"))
    )
    assert largest_partition_share(propagated) < 0.3


def test_join_summary_splits_skewed_partitions(spark, as_if_large, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(40_000, numPartitions=16).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    assert (
        largest_partition_share(skew.join_summary(df, df.groupBy("key").count(), "key"))
        < 0.2
    )


def test_hub_cells_are_expanded_from_lower_degree_endpoint(spark):
    n = 100_000
    left = spark.range(n).selectExpr("stack(2, -1L, id, id, id) AS (src, via)")
    right = spark.range(n).selectExpr("stack(2, id, -1L, id, id) AS (via, dst)")
    cells = spark.range(n).selectExpr("stack(2, -1L, id, id, -1L) AS (src, dst)")
    assert skew.join_from_smaller_side(cells, left, right).count() == 2 * n


def test_replica_lookup_avoids_join_explosion_on_hub_with_highly_replicated_keys(
    spark, as_if_large
):
    n = 20_000
    index = ReplicaIndex(
        spark.range(20 * n).selectExpr("id % 20 AS node_id", "id DIV 20 AS entry_key")
    )
    probes = index.answerable(
        spark.range(n).selectExpr("id AS origin", "id AS entry_key")
    )
    hits = index.in_reach(
        probes, spark.range(n).selectExpr("id AS origin", "0L AS node_id"), "origin"
    )
    assert hits.count() == n and largest_partition_share(hits) < 0.2


def test_key_coverage_counts_backbone_node_keys_once(spark, frame, settings, written):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    backbone = [f"b{n}" for n in range(20)]
    nodes = frame([(f"n{n}", 1, backbone) for n in range(1500)], "overlay_nodes")
    holdings = spark.range(100_000).selectExpr(
        "concat('b', id % 20) AS node_id", "string(id) AS entry_key"
    )
    assert_same_rows(
        key_coverage(nodes, holdings).drop("node_id").distinct(),
        [(0, 100_000, 100_000)],
    )
    join_stats = next(
        table for table in written if {"word", "depots"} <= set(table.columns)
    )
    assert (
        join_stats.n_rows < 1000
        and join_stats.most_in_a_task < 0.25 * join_stats.n_rows
    )


def test_prefilter_is_skipped_when_keys_exceed_broadcast_limit(spark):
    df, keys_df = spark.range(10), spark.range(3)
    assert skew.prefilter_by_keys(df, keys_df, "id", n_wanted=3).count() == 3
    assert (
        skew.prefilter_by_keys(df, keys_df, "id", n_wanted=skew.MAX_BROADCAST_KEYS + 1)
        is df
    )


def test_skewed_group_is_ranked_across_blocks(frame, as_if_large):
    groups = {"hot": list(range(900)), "a": [5, 6], "z": list(range(-50, 48))}
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = frame(random.Random(0).sample(rows, len(rows)), "key string, value int")
    expected = [
        (group, value, groups[group].index(value) + 1, len(groups[group]))
        for group, value in rows
    ]
    assert_same_rows(ordering.rank_within_groups(df, "key", "value"), expected)
    assert (
        ordering.assign_range_blocks(df, "key", "value")
        .groupBy("block")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 250
    )


def test_row_index_is_contiguous_across_blocks(frame, as_if_large):
    values = random.Random(0).sample(range(-(10**12), 10**12), 500)
    indexed = ordering.add_row_index(
        frame(zip(values), "value bigint"), "number", "value"
    )
    assert_same_rows(
        indexed, [(value, index) for index, value in enumerate(sorted(values))]
    )


def test_asof_join_forward_fills_across_blocks_without_events(frame, as_if_large):
    events = [("hot", 10), ("hot", 11), ("hot", 700), ("cold", 3)]
    probes = [("hot", seq) for seq in range(1000)] + [
        ("cold", 3),
        ("cold", 4),
        ("never", 5),
    ]
    actual = ordering.asof_join(
        *(frame(rows, "key string, seq bigint") for rows in (probes, events)), ["key"]
    )
    expected = [
        (key, seq, max((s for k, s in events if k == key and s < seq), default=None))
        for key, seq in probes
    ]
    assert_same_rows(materialize(actual), expected)
