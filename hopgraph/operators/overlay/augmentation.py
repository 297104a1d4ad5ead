"""Find a minimum set of new links that makes the overlay strongly connected.

A *source* is a strongly connected component with no incoming links, and a *sink* is one with no outgoing links. Each
needs a new link, so max(sources, sinks) links are necessary, and also sufficient (Eswaran and Tarjan, "Augmentation
problems", 1976): match some sources to sinks they reach, chain the pairs into one cycle, and link the remaining sinks
to the remaining sources. Every source must reach a matched sink, and every sink must be reached by a matched source.

The matching is usually built with sequential depth-first searches. Here two rounds of label propagation find all
pairs in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, isnull, lit, sort_array

from hopgraph.operators.graph.basics import with_endpoint_values
from hopgraph.operators.graph.components import strong_components
from hopgraph.operators.graph.sliced_edges import SaltedEdges
from hopgraph.operators.ordering import add_row_index
from hopgraph.operators.overlay.registry import peer_links
from hopgraph.scratch import (
    union_materialized,
    materialize_and_count,
    materialize,
    materialize_all,
    release,
)


def find_augmenting_links(nodes: DataFrame) -> DataFrame:
    """Return `(src, dst)`: a minimum set of new links that makes the registered nodes strongly connected.

    Links to unregistered ids are ignored. New links connect the smallest ids of their components, and link counts
    differ by at most one among sources and among sinks. An empty or strongly connected overlay needs no links.
    """
    ids = nodes.selectExpr("node_id AS id")
    links = materialize(peer_links(nodes).join(ids, expr("dst = id"), "semi"))
    components = ids.join(strong_components(links), "id", "left").selectExpr(
        "id", "coalesce(component, id) AS group"
    )
    components, n_components = materialize_and_count(components, "id = group")
    if n_components <= 1:
        return links.limit(0)
    dag_edges = with_endpoint_values(links, components, "group").selectExpr(
        "src_group AS src", "dst_group AS dst"
    )
    dag_edges = materialize(dag_edges.filter("src != dst").distinct())
    dag_nodes = components.filter("id = group")
    sources, sinks = materialize_all(
        dag_nodes.selectExpr("id AS source").join(
            dag_edges.selectExpr("dst AS source").distinct(), "source", "anti"
        ),
        dag_nodes.selectExpr("id AS sink").join(
            dag_edges.selectExpr("src AS sink").distinct(), "sink", "anti"
        ),
    )
    pairs, n_pairs = materialize_and_count(
        _match_sources_to_sinks(sources, sinks, dag_edges)
    )
    n_sources = sources.count()
    n_sinks = sinks.count()

    def index_endpoints(df: DataFrame, id_col: str) -> DataFrame:
        """Index sources or sinks with the matched ones first, so both endpoints of a pair get the same index."""
        df = df.join(pairs.withColumn("is_paired", lit(True)), id_col, "left")
        df = add_row_index(
            df.withColumn("is_single", isnull("is_paired")),
            f"{id_col}_no",
            "is_single",
            "source",
            "sink",
        )
        return df.select(id_col, f"{id_col}_no")

    new_links = nodes.sparkSession.range(max(n_sources, n_sinks)).selectExpr(
        f"id % {n_sinks} AS sink_no",
        f"if(id < {n_pairs}, (id + 1) % {n_pairs}, id % {n_sources}) AS source_no",
    )
    new_links = new_links.join(index_endpoints(sinks, "sink"), "sink_no").join(
        index_endpoints(sources, "source"), "source_no"
    )
    return new_links.selectExpr("sink AS src", "source AS dst")


def append_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the registry with each `dst` in `links` appended to the neighbours of its `src`, in id order."""
    added = links.groupBy(col("src").alias("node_id")).agg(
        sort_array(collect_list("dst")).alias("_added")
    )
    merged_neighbours = expr(
        "if(_added IS NULL, neighbours, concat(coalesce(neighbours, array()), _added))"
    )
    return (
        nodes.join(added, "node_id", "left")
        .withColumn("neighbours", merged_neighbours)
        .select(nodes.columns)
    )


def _match_sources_to_sinks(
    sources: DataFrame, sinks: DataFrame, dag_edges: DataFrame
) -> DataFrame:
    """Return a one-to-one `(source, sink)` matching over the condensation DAG.

    Each sink is labelled with an upstream source, and each such source is matched to one of its sinks. Sources that
    reach no matched sink, and are therefore unmatched, then repeat the process in the reverse direction.
    """
    forward_edges = SaltedEdges(dag_edges)
    reverse_edges = SaltedEdges(dag_edges.selectExpr("dst AS src", "src AS dst"))
    candidates = (
        _labels(sources, forward_edges).toDF("sink", "source").join(sinks, "sink")
    )
    pairs = materialize(candidates.groupBy("source").agg(F.min("sink").alias("sink")))
    uncovered = sources.join(
        _labels(pairs.select("sink"), reverse_edges).toDF("source", "sink"),
        "source",
        "anti",
    )
    uncovered, n_uncovered = materialize_and_count(uncovered)
    if not n_uncovered:
        return pairs
    candidates = (
        _labels(sinks, reverse_edges).toDF("source", "sink").join(uncovered, "source")
    )
    return pairs.unionByName(
        candidates.groupBy("sink").agg(F.min("source").alias("source"))
    )


def _labels(seeds: DataFrame, edges: SaltedEdges) -> DataFrame:
    """Return `(node_id, label)`: each node reachable from `seeds` and its nearest seed, ties broken by smallest id."""
    levels = [materialize(seeds.toDF("node_id").withColumn("label", col("node_id")))]
    while True:
        candidates = (
            edges.send(levels[-1]).groupBy("node_id").agg(F.min("label").alias("label"))
        )
        frontier, n_new = materialize_and_count(
            candidates.join(union_materialized(levels), "node_id", "anti")
        )
        if not n_new:
            release(frontier)
            return union_materialized(levels)
        levels.append(frontier)
