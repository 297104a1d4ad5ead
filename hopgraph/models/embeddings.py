"""Low-dimensional embeddings that place vertices with similar two-hop and four-hop walks close together."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array, expr, lit, zip_with

from hopgraph.operators.graph.basics import (
    explode_endpoints,
    distinct_edges,
    drop_null_edges,
    with_endpoint_values,
)
from hopgraph.scratch import materialize

DIMENSIONS = 32
WALK_LENGTHS = (2, 4)
# Vertices above this degree are hubs and cannot be anchors (`home`), which keeps each anchor's group small.
LARGEST_HOME = 1_000


def vertex_embeddings(
    edges: DataFrame, dimensions: int = DIMENSIONS, seed: int = 0
) -> DataFrame:
    """Return `(id, embedding)` with a unit vector for each vertex.

    The embedding is a random projection of the vertex's two-hop and four-hop transition probabilities (Chen et al.,
    "Fast and Accurate Network Embeddings via Very Sparse Random Projection", CIKM 2019). Each vertex starts with
    a random vector, scaled down for high degrees, and each iteration replaces it with the mean of its neighbours'
    vectors. No walks or pairs are enumerated, and no model has to fit on one machine. Edges are treated as
    undirected, so sinks also get an embedding.
    """
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    adjacency = materialize(
        explode_endpoints(drop_null_edges(edges)).select("id", "other").distinct()
    )
    degrees = materialize(adjacency.groupBy("id").count())
    anchors = materialize(_assign_anchor_vertices(adjacency, degrees))
    anchored_edges = materialize(
        adjacency.join(degrees.withColumnRenamed("id", "other"), "other").join(
            anchors, "id"
        )
    )
    random_exprs = (
        f"float(xxhash64({seed}L, {i}, other) / pow(2, 63) / sqrt(count))"
        for i in range(dimensions)
    )
    # Generate the random vectors where they are used, so the first iteration does not shuffle them.
    vectors = _average_vectors(anchored_edges, random_exprs)
    walk_vectors = None
    for length in range(2, max(WALK_LENGTHS) + 1):
        # The sort-merge join emits a vector's copies consecutively, so those shuffled to the same anchor compress
        # to little more than the size of one copy.
        neighbour_vectors = anchored_edges.join(
            vectors.withColumnRenamed("id", "other").hint("merge"), "other"
        )
        vectors = _average_vectors(
            neighbour_vectors, (f"vector[{i}]" for i in range(dimensions))
        )
        if length in WALK_LENGTHS:
            vectors = materialize(vectors) if length < max(WALK_LENGTHS) else vectors
            walk_vectors = (
                vectors if walk_vectors is None else walk_vectors.union(vectors)
            )
    walk_vectors = walk_vectors.repartition("id").selectExpr(
        "id", *(f"vector[{i}] AS {col}" for i, col in enumerate(dim_cols))
    )
    summed = (
        _l2_normalise(walk_vectors)
        .groupBy("id")
        .agg(*(expr(f"sum({col}) AS {col}") for col in dim_cols))
    )
    return _l2_normalise(summed).select(
        "id", array(*dim_cols).cast("array<float>").alias("embedding")
    )


def _assign_anchor_vertices(adjacency: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return `(id, home)`, where `home` is the anchor vertex used as the partition key.

    The anchor is the highest-degree non-hub among the vertex and its neighbours. Hubs have a null anchor.
    """
    non_hubs = degrees.filter(f"count <= {LARGEST_HOME}").selectExpr(
        "id AS other", "count"
    )
    candidates = adjacency.join(non_hubs, "other").unionByName(
        degrees.selectExpr("id", "id AS other", "count")
    )
    anchor_expr = f"if(max(count) > {LARGEST_HOME}, NULL, max_by(other, shiftleft(count, 32) + hash(other))) AS home"
    return candidates.groupBy("id").agg(expr(anchor_expr))


def _average_vectors(neighbours: DataFrame, entries: Iterable[str]) -> DataFrame:
    """Return `(id, vector)` with the per-vertex mean of each SQL expression in `entries`.

    Partial sums cost more to shuffle than a few vectors, so only hubs use map-side aggregation.
    """
    mean = array(*(expr(f"float(avg({entry}))") for entry in entries)).alias("vector")
    non_hub_means = (
        neighbours.filter("home IS NOT NULL")
        .repartition("home")
        .groupBy("home", "id")
        .agg(mean)
        .drop("home")
    )
    return non_hub_means.union(
        neighbours.filter("home IS NULL").groupBy("id").agg(mean)
    )


def _l2_normalise(vectors: DataFrame) -> DataFrame:
    dim_cols = vectors.columns[1:]
    sum_of_squares = " + ".join(f"double({col}) * {col}" for col in dim_cols)
    with_norm = vectors.selectExpr(
        "*", f"greatest(sqrt({sum_of_squares}), 1e-300D) AS norm"
    )
    return with_norm.selectExpr("id", *(f"{col} / norm AS {col}" for col in dim_cols))


def pair_similarity(embeddings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return `(src, dst, similarity)`: the cosine similarity (-1 to 1) of each distinct pair of embedded vertices."""
    vectors = with_endpoint_values(
        distinct_edges(pairs), materialize(embeddings), "embedding"
    )
    products = zip_with("src_embedding", "dst_embedding", lambda a, b: a * b)
    return vectors.select(
        "src",
        "dst",
        aggregate(products, lit(0.0), lambda acc, x: acc + x).alias("similarity"),
    )
