"""Weakly and strongly connected components."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from hopgraph.operators.graph.basics import (
    explode_endpoints,
    distinct_edges,
    vertices,
    drop_null_edges,
    with_endpoint_values,
)
from hopgraph.operators.graph.sliced_edges import SaltedEdges
from hopgraph.operators.skew import join_summary
from hopgraph.scratch import materialize_and_count, materialize, release

CONTRACTION_HOPS = 3
LABEL_COLUMNS = ("label_a", "label_b", "label_c", "label_d")
HOPS_PER_JOB = 6
# Once at most this fraction of the labels is changing, only the changed rows are shuffled at each hop.
TAIL_FRACTION = 0.05


def weak_components(edges: DataFrame) -> DataFrame:
    """Return `(id, component, n_members)`, ignoring direction. A component is identified by its smallest vertex id.

    Each vertex is assigned to the cluster of a nearby vertex chosen by hash, and the clusters are contracted into
    the vertices of a graph several times smaller. The number of levels is therefore logarithmic, regardless of
    path length (Bögeholz et al., "In-database connected component analysis", ICDE 2020).
    """
    level_edges, n_edges = materialize_and_count(
        _to_undirected(drop_null_edges(edges), "src", "dst")
    )
    levels = []
    while n_edges:
        clusters = materialize(
            _find_cluster_representatives(level_edges, seed=len(levels))
        )
        levels.append(clusters)
        previous = level_edges
        level_edges, n_edges = materialize_and_count(
            _to_undirected(
                with_endpoint_values(previous, clusters, "tag"), "src_tag", "dst_tag"
            )
        )
        release(previous)

    def resolve_roots(coarse: DataFrame, fine: DataFrame) -> DataFrame:
        return fine.join(coarse.toDF("tag", "root"), "tag", "left").selectExpr(
            "id", "coalesce(root, tag) AS tag"
        )

    tagged = reduce(
        resolve_roots,
        [*reversed(levels), vertices(edges).selectExpr("id", "id AS tag")],
    )
    return _with_component_stats(materialize(tagged)).drop("tag")


def _to_undirected(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    non_loop_edges = edges.filter(f"{src_col} != {dst_col}")
    return non_loop_edges.selectExpr(
        f"least({src_col}, {dst_col}) AS src", f"greatest({src_col}, {dst_col}) AS dst"
    ).distinct()


def _find_cluster_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return `(id, tag)`, where `tag` is the vertex with the smallest hash within `CONTRACTION_HOPS` of `id`."""
    adjacency = explode_endpoints(edges)
    min_hash_tag = expr(f"min_by(tag, xxhash64({seed}, tag)) AS tag")
    representatives = (
        adjacency.selectExpr("id", "explode(array(id, other)) AS tag")
        .groupBy("id")
        .agg(min_hash_tag)
    )
    for _ in range(CONTRACTION_HOPS - 1):
        representatives = (
            join_summary(
                adjacency, representatives.withColumnRenamed("id", "other"), "other"
            )
            .groupBy("id")
            .agg(min_hash_tag)
        )
    return representatives


def strong_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected components as `(id, component, n_members, closed)`.

    A component is identified by its smallest vertex id, and is `closed` if it has no outgoing edge.

    Each vertex is assigned random labels, and the minimum labels are propagated forward and backward. A vertex
    whose forward and backward minimums match is in the same component as the vertex that label came from. An edge
    whose endpoints have different labels crosses components and is dropped. The process repeats on the remaining
    edges with new labels. The state is one row per vertex, so a giant component costs no more than its edges.
    """
    edges, n_edges = materialize_and_count(distinct_edges(edges), "src != dst")
    untagged = vertices(edges).selectExpr(
        "id", "CAST(NULL AS struct<phase: int, label: bigint>) AS found"
    )
    assignments = [untagged]
    remaining_edges = edges.filter("src != dst")
    for phase in count():
        if not n_edges:
            break
        labels = _compute_min_labels(remaining_edges, phase)
        assignments.append(
            labels.filter("label IS NOT NULL").selectExpr(
                "id", f"struct({phase} AS phase, label)"
            )
        )
        unresolved_edges = with_endpoint_values(
            remaining_edges, labels.filter("label IS NULL"), "learnt"
        )
        remaining_edges, n_edges = materialize_and_count(
            unresolved_edges.filter("src_learnt = dst_learnt").select("src", "dst")
        )

    # A vertex that was never assigned forms a singleton component.
    tagged = (
        reduce(DataFrame.union, assignments)
        .groupBy("id")
        .agg(F.max("found").alias("found"))
    )
    tagged = materialize(
        tagged.selectExpr(
            "id", "struct(found, if(found IS NULL, id, NULL) AS alone) AS tag"
        )
    )
    members = materialize(_with_component_stats(tagged).drop("tag"))
    cross_component_edges = with_endpoint_values(edges, members, "component").filter(
        "src_component != dst_component"
    )
    open_components = cross_component_edges.selectExpr(
        "src_component AS component", "false AS closed"
    ).distinct()
    flagged = join_summary(members, open_components, "component", "left")
    return flagged.selectExpr(
        "id", "component", "n_members", "coalesce(closed, true) AS closed"
    )


def _compute_min_labels(edges: DataFrame, phase: int) -> DataFrame:
    """Return `(id, learnt, label)` for vertices with both in- and out-edges; no other vertex can be on a cycle.

    `learnt` is a hash of the minimum forward and backward labels. `label` is one found in both directions, if any.
    """
    candidates = (
        explode_endpoints(edges)
        .groupBy("id")
        .agg(expr("min(is_out) != max(is_out) AS is_inner"))
        .filter("is_inner")
    )
    candidates, n_candidates = materialize_and_count(
        candidates.select("id", monotonically_increasing_id().alias("serial"))
    )

    # Process both directions as one graph: vertex n is node 2n on forward edges and node 2n + 1 on reversed edges.
    both_directions = "stack(2, 2 * src_serial, 2 * dst_serial, 2 * dst_serial + 1, 2 * src_serial + 1) AS (src, dst)"
    salted_edges = SaltedEdges(
        materialize(
            with_endpoint_values(edges, candidates, "serial").selectExpr(
                both_directions
            )
        )
    )
    # Hashing a single 64-bit integer is one-to-one, so labels are unique within a phase.
    label_exprs = [
        f"xxhash64((serial * {len(LABEL_COLUMNS)} + {i}) ^ xxhash64({phase})) AS {name}"
        for i, name in enumerate(LABEL_COLUMNS)
    ]
    initial_state = candidates.selectExpr(
        "explode(array(2 * serial, 2 * serial + 1)) AS node_id",
        *label_exprs,
        "true AS changed",
    )

    matching_labels = ", ".join(
        f"if(min({name}) = max({name}), min({name}), NULL)" for name in LABEL_COLUMNS
    )
    digest = f"bit_xor(xxhash64(node_id % 2, {', '.join(LABEL_COLUMNS)}))"
    min_labels = (
        _propagate_labels(initial_state, 2 * n_candidates, salted_edges)
        .groupBy(expr("node_id DIV 2 AS serial"))
        .agg(expr(f"{digest} AS learnt"), expr(f"coalesce({matching_labels}) AS label"))
    )
    return materialize(candidates.join(min_labels, "serial"))


def _propagate_labels(state: DataFrame, n_nodes: int, edges: SaltedEdges) -> DataFrame:
    """Propagate labels along `edges` until each node holds the minimum labels that can reach it."""
    n_changed = n_nodes
    while n_changed:
        in_tail = n_changed <= TAIL_FRACTION * n_nodes
        updates = state.filter("changed") if in_tail else state
        for _ in range(HOPS_PER_JOB):
            updates = _merge_labels(edges.keep_and_send(updates, "changed"))
        if in_tail:
            base_state = state.withColumns({"changed": lit(False), "moved": lit(False)})
            updates = _merge_labels(
                base_state.union(updates.withColumn("moved", lit(True)))
            )
        previous = state
        state, n_changed = materialize_and_count(updates, "changed")
        release(previous)
    return state


def _merge_labels(labels: DataFrame) -> DataFrame:
    """Return each node's minimum labels, setting `changed` if it received a changed row and any label decreased."""
    improved = " OR ".join(
        f"min({name}) < min(if(moved, NULL, {name}))" for name in LABEL_COLUMNS
    )
    return labels.groupBy("node_id").agg(
        *(expr(f"min({name}) AS {name}") for name in LABEL_COLUMNS),
        expr(f"any(changed AND moved) AND coalesce({improved}, true) AS changed"),
    )


def _with_component_stats(tagged: DataFrame) -> DataFrame:
    """Add each tag's smallest id (`component`) and vertex count (`n_members`) to `(id, tag)`."""
    stats = tagged.groupBy("tag").agg(
        F.min("id").alias("component"), F.count("*").alias("n_members")
    )
    return join_summary(tagged, stats, "tag")
