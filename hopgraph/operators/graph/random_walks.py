"""PageRank and random walk sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from hopgraph.operators.graph.basics import explode_endpoints, distinct_edges
from hopgraph.operators.graph.sliced_edges import SaltedEdges
from hopgraph.operators.ordering import rank_within_groups
from hopgraph.scratch import materialize_and_count, materialize, measured, release


def compute_pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return PageRank as `(id, score)` after exactly `iterations` steps from uniform scores. The scores sum to 1.

    A walk follows a random out-edge with probability `damping`. Otherwise, and always at a vertex without
    out-edges, it teleports to a uniformly random vertex.
    """
    edges = materialize(distinct_edges(edges))
    degrees, n_vertices = materialize_and_count(
        explode_endpoints(edges)
        .groupBy(col("id").alias("src"))
        .agg(expr("count_if(is_out) AS out_degree"), expr("every(is_out) AS is_source"))
    )
    # Sinks link to a null vertex that collects their scores. Sources get a zero-weight self-loop to keep their row.
    edge_transitions = degrees.join(edges, "src").selectExpr(
        "src", "dst", "1 / out_degree AS share"
    )
    sink_transitions = degrees.filter("out_degree = 0").selectExpr("src", "NULL", "1D")
    source_self_loops = degrees.filter("is_source").selectExpr("src", "src", "0D")
    transitions = SaltedEdges(
        materialize(edge_transitions.union(sink_transitions).union(source_self_loops))
    )

    uniform_score = 1 / max(n_vertices, 1)
    contributions = scores = degrees.select(
        col("src").alias("node_id"), lit(uniform_score).alias("score")
    )
    with transitions.pinned():
        for _ in range(iterations if n_vertices else 0):
            previous = contributions
            contributions, dangling_mass = measured(
                transitions.send(scores)
                .groupBy("node_id")
                .agg(expr("sum(score * share) AS amount")),
                expr("sum(if(node_id IS NULL, amount, 0D))"),
            )
            release(previous)
            score = (
                1 - damping + damping * dangling_mass
            ) * uniform_score + damping * col("amount")
            scores = contributions.filter("node_id IS NOT NULL").select(
                "node_id", score.alias("score")
            )
    return scores.toDF("id", "score")


def sample_walks(edges: DataFrame, length: int = 4, seed: int = 0) -> DataFrame:
    """Sample one uniform random walk `(src, step1, ..., step<length>)` from each vertex that has an out-edge.

    Steps after reaching a sink are null. Each edge is chosen by hashing the seed, the step and the start vertex, so
    the result is deterministic regardless of row order or task retries. Out-edges are indexed once, so each step
    is a single lookup regardless of vertex degree.
    """
    ranked_edges = materialize(
        rank_within_groups(distinct_edges(edges), "src", "dst").withColumnRenamed(
            "src", "here"
        )
    )
    degrees = ranked_edges.filter("rank = 1").select("here", "group_size")
    walks = degrees.selectExpr("here AS src")
    for step in range(1, length + 1):
        sampled_rank = pmod(xxhash64(lit(seed), lit(step), "src"), "group_size") + 1
        walks = (
            walks.withColumn("here", col(walks.columns[-1]))
            .join(degrees, "here", "left")
            .withColumn("rank", sampled_rank)
            .join(ranked_edges.drop("group_size"), ["here", "rank"], "left")
            .select(*walks.columns, col("dst").alias(f"step{step}"))
        )
    return walks
