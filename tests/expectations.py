"""Expected results for each named query on any dataset: reference SQL, a brute-force implementation or error bounds."""

import math
from collections import Counter
from datetime import timedelta
from itertools import accumulate, pairwise

from hopgraph.plans import durability, entries, estimates, overlay, streams, structure
from tests import brute_force
from tests.helpers import area_under_roc, assert_same_rows, tuples

REFERENCE_SQL = {
    structure.vertices: structure.VERTICES_SQL,
    structure.count_vertices: structure.COUNT_VERTICES_SQL,
    structure.dense_vertex_ids: structure.DENSE_VERTEX_IDS_SQL,
    structure.vertex_degrees: structure.VERTEX_DEGREES_SQL,
    structure.short_cycle_counts: structure.SHORT_CYCLE_COUNTS_SQL,
    structure.triangle_counts: structure.TRIANGLE_COUNTS_SQL,
    structure.weak_components: structure.WEAK_COMPONENTS_SQL,
    structure.strong_components: structure.STRONG_COMPONENTS_SQL,
    structure.vertex_rank: structure.VERTEX_RANK_SQL,
    overlay.merge_nodes: overlay.MERGE_NODES_SQL,
    overlay.replace_nodes: overlay.REPLACE_NODES_SQL,
    overlay.adjacency_to_edges: overlay.ADJACENCY_TO_EDGES_SQL,
    overlay.neighbours: overlay.NEIGHBOURS_SQL,
    overlay.bfs_distances: overlay.BFS_DISTANCES_SQL,
    overlay.overlay_link_audit: overlay.OVERLAY_LINK_AUDIT_SQL,
    overlay.overlay_eccentricity: overlay.OVERLAY_ECCENTRICITY_SQL,
    overlay.update_reach_impact: overlay.UPDATE_REACH_IMPACT_SQL,
    overlay.write_headroom: overlay.WRITE_HEADROOM_SQL,
    overlay.key_coverage: overlay.KEY_COVERAGE_SQL,
    entries.parse_pairs: entries.PARSE_PAIRS_SQL,
    entries.free_capacity: entries.FREE_CAPACITY_SQL,
    entries.lookup_local: entries.LOOKUP_LOCAL_SQL,
    entries.store_snapshot: entries.STORE_SNAPSHOT_SQL,
    entries.store_pages: entries.STORE_PAGES_SQL,
    entries.upsert_with_quota: entries.UPSERT_WITH_QUOTA_SQL,
    entries.delete_keys: entries.DELETE_KEYS_SQL,
    durability.surviving_holdings: durability.SURVIVING_HOLDINGS_SQL,
    durability.replica_audit: durability.REPLICA_AUDIT_SQL,
    durability.incident_impact: durability.INCIDENT_IMPACT_SQL,
    durability.node_criticality: durability.NODE_CRITICALITY_SQL,
    durability.reconcile_copies: durability.RECONCILE_COPIES_SQL,
    streams.stream_four_hop: streams.TIMED_FOUR_HOP_SQL,
    streams.stream_timed_walks: streams.TIMED_WALKS_SQL,
    streams.stream_vertex_count: streams.DAILY_COUNTS_SQL,
    streams.stream_node_registry: streams.NODE_REGISTRY_SQL,
    streams.stream_quota_upsert: streams.UPSERTED_HOLDINGS_SQL,
    streams.stream_read_hit_rate: streams.HOURLY_HIT_RATE_SQL,
    streams.stream_loss_alerts: streams.LOSS_ALERTS_SQL,
    estimates.approx_store_overlap: estimates.STORE_OVERLAP_SQL,
}
CHECKS = {}


def verify(query, tables, result):
    """Validate the Arrow table `result` of `query` on `tables` against its reference SQL and any registered check."""
    if query in REFERENCE_SQL:
        expected = tables.db.sql(REFERENCE_SQL[query])
        assert result.column_names == expected.columns
        assert_same_rows(result, expected.fetchall())
    if query in CHECKS or query not in REFERENCE_SQL:
        CHECKS[query](tables, tuples(result))


def register_check(query):
    return lambda check: CHECKS.setdefault(query, check)


def _simulate_responses(store, writes):
    for write in writes:
        n_replicas = len(store.replicate(*write))
        yield *write[:3], n_replicas, (
            "STORE_SUCCESS" if n_replicas == 5 else "STORE_FAILURE"
        )


@register_check(structure.vertex_communities)
def _check_vertex_communities(tables, rows):
    labels = brute_force.communities(tables["graph_edges"], iterations=10)
    sizes = Counter(labels.values())
    assert_same_rows(
        rows, [(vertex, label, sizes[label]) for vertex, label in labels.items()]
    )


@register_check(structure.vertex_core_numbers)
def _check_vertex_core_numbers(tables, rows):
    assert_same_rows(rows, brute_force.core_numbers(tables["graph_edges"]))


@register_check(structure.vertex_betweenness)
def _check_vertex_betweenness(tables, rows):
    assert_same_rows(rows, brute_force.betweenness(tables["graph_edges"]))


@register_check(overlay.connect_overlay_job)
def _check_connect_overlay_job(tables, rows):
    brute_force.assert_fewest_connecting_links(tables["overlay_nodes"], rows)


@register_check(overlay.overlay_cut_nodes)
def _check_overlay_cut_nodes(tables, rows):
    assert_same_rows(rows, brute_force.cut_nodes(tables["overlay_nodes"]))


@register_check(durability.maintenance_waves)
def _check_maintenance_waves(tables, rows):
    assert sorted(node for node, _ in rows) == sorted(
        {node for node, _, _ in tables["holdings"]}
    )
    wave_by_node, store = dict(rows), tables.store()
    holders = store.holders()
    for node, wave in rows:
        peer_waves = [
            {wave_by_node[peer] for peer in holders[key] - {node}}
            for key in store.entries[node]
        ]
        assert (
            wave >= 1
            and {wave} not in peer_waves
            and all({earlier} in peer_waves for earlier in range(1, wave))
        )


@register_check(streams.stream_replicated_store)
def _check_stream_replicated_store(tables, rows):
    store = tables.store()
    store.replicate_all(tables.writes)
    assert_same_rows(rows, store.rows())


@register_check(entries.apply_change_log)
def _check_apply_change_log(tables, rows):
    store = tables.store()
    store.apply_log(tables.writes, tables["key_removals"])
    assert_same_rows(rows, store.rows())


@register_check(durability.repair_replicas)
def _check_repair_replicas(tables, rows):
    store = tables.store()
    store.lose(tables.lost_nodes)
    assert_same_rows(rows, store.repair())


@register_check(durability.rebalance_holdings)
def _check_rebalance_holdings(tables, rows):
    brute_force.assert_complete_rebalance(
        tables["overlay_nodes"], tables["holdings"], rows
    )


def _compute_fanouts(tables, length):
    return {
        vertex: len(brute_force.walk_ends(tables.successors, vertex, length))
        for vertex in tables.successors
    }


@register_check(estimates.approx_graph_size)
def _check_approx_graph_size(tables, rows):
    (row,) = rows
    for estimate, length in zip(row, (0, 1, 2, 4), strict=True):
        exact = sum(_compute_fanouts(tables, length).values())
        assert abs(estimate - exact) <= 0.05 * exact


@register_check(estimates.approx_four_hop_fanout)
def _check_approx_four_hop_fanout(tables, rows):
    exact = _compute_fanouts(tables, 4)
    assert sorted(vertex for vertex, _ in rows) == sorted(exact)
    for vertex, fanout in rows:
        assert abs(fanout - exact[vertex]) <= max(0.1 * exact[vertex], 1) and (
            fanout == 0
        ) == (exact[vertex] == 0)


@register_check(estimates.approx_hop_plot)
def _check_approx_hop_plot(tables, rows):
    histogram = Counter(
        hops
        for v in tables.successors
        for hops in brute_force.distances(tables.successors, v).values()
    )
    cumulative_pairs = list(accumulate(histogram[hops] for hops in range(len(rows))))
    rows = sorted(rows)
    assert [hops for hops, _ in rows] == list(range(len(rows))) and bool(rows) == bool(
        histogram
    )
    assert all(
        abs(n_pairs - cumulative_pairs[hops]) <= 0.05 * cumulative_pairs[hops]
        for hops, n_pairs in rows
    )
    assert all(previous[1] <= current[1] for previous, current in pairwise(rows))
    assert not rows or cumulative_pairs[-1] >= 0.99 * histogram.total()


@register_check(estimates.approx_hot_keys)
def _check_approx_hot_keys(tables, rows):
    read_counts = Counter(
        key
        for _, _, kind, key, _ in tables["requests"]
        if kind == "RETRIEVE" and key is not None
    )
    total, reported = read_counts.total(), dict(rows)
    assert len(reported) == len(rows)
    assert all(
        key in reported
        for key, n_reads in read_counts.items()
        if n_reads >= 0.005 * total
    )
    assert all(
        read_counts[key] >= 0.004 * total
        and abs(n_reads - read_counts[key]) <= 0.001 * total
        for key, n_reads in rows
    )


@register_check(estimates.approx_key_presence)
def _check_approx_key_presence(tables, rows):
    stored_keys = {key for _, key, _ in tables["holdings"]}
    assert sorted(key for key, _ in rows) == sorted({key for _, _, key in tables.reads})
    assert all(maybe_present for key, maybe_present in rows if key in stored_keys)
    false_positive_flags = [
        maybe_present for key, maybe_present in rows if key not in stored_keys
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


@register_check(estimates.sample_four_hop_walks)
def _check_sample_four_hop_walks(tables, rows):
    successors = tables.successors
    assert sorted(walk[0] for walk in rows) == sorted(
        vertex for vertex in successors if successors[vertex]
    )
    for step in range(4):
        transitions = [(successors.get(walk[step]), walk[step + 1]) for walk in rows]
        assert all(
            chosen in candidates if candidates else chosen is None
            for candidates, chosen in transitions
        )
        probabilities = [
            1 / len(candidates) for candidates, _ in transitions if candidates
        ]
        for selector in (min, max):
            n_observed = sum(
                chosen == selector(candidates)
                for candidates, chosen in transitions
                if candidates
            )
            assert abs(n_observed - sum(probabilities)) <= 5 * math.sqrt(
                sum(p * (1 - p) for p in probabilities)
            )


@register_check(estimates.link_prediction)
def _check_link_prediction(tables, rows):
    arrivals = tables["edge_arrivals"]
    observed_edges = {(src, dst) for _, src, dst, _ in arrivals}
    pre_cutoff_edges = {
        (src, dst)
        for _, src, dst, seen_at in arrivals
        if seen_at < estimates.LINK_PREDICTION_CUTOFF.replace(tzinfo=None)
    }
    assert_same_rows(
        [row[:2] for row in rows],
        tables.probes - set(tables["graph_edges"]) - pre_cutoff_edges,
    )
    assert all(0 <= score <= 1 for _, _, score in rows)
    positive_scores, negative_scores = (
        [score for src, dst, score in rows if ((src, dst) in observed_edges) == label]
        for label in (True, False)
    )
    if min(len(positive_scores), len(negative_scores)) >= 100:
        assert area_under_roc(positive_scores, negative_scores) >= 0.62


@register_check(estimates.write_demand_forecast)
def _check_write_demand_forecast(tables, rows):
    assert sorted(node for node, _ in rows) == sorted(
        node for node, _, _ in tables["overlay_nodes"]
    )
    assert all(0 <= forecast < math.inf for _, forecast in rows)
    start = estimates.FORECAST_WEEK.replace(tzinfo=None)
    week_by_seq = {
        seq: (sent_at - start) // timedelta(days=7)
        for seq, *_, sent_at in tables["requests"]
        if sent_at
    }
    weekly_writes = Counter(
        (origin, week_by_seq.get(seq)) for seq, origin, _, _ in tables.writes
    )
    if sum(weekly_writes[node, 0] for node, _ in rows) >= 500:
        error = sum(abs(forecast - weekly_writes[node, 0]) for node, forecast in rows)
        assert error <= 0.95 * sum(
            abs(weekly_writes[node, -1] - weekly_writes[node, 0]) for node, _ in rows
        )


@register_check(estimates.vertex_embeddings)
def _check_vertex_embeddings(tables, rows):
    assert sorted(row[0] for row in rows) == sorted(tables.successors)
    assert all(
        math.isclose(math.hypot(*vector), 1, rel_tol=1e-5) for _, *vector in rows
    )
