"""K-core decomposition: the core number of each vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from hopgraph.operators.graph.basics import adjacent_pairs
from hopgraph.operators.skew import JoinPrefilter
from hopgraph.scratch import materialize_and_count, materialize, release


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return `(id, n_adjacent, core_number)`, ignoring direction, duplicate edges and self-loops.

    The k-core is the largest subgraph in which every vertex has at least k neighbours, and a vertex's core number is
    the largest k whose core contains it. Each vertex's upper bound starts at its degree and is lowered until
    convergence to its h-index: the largest h such that h of its neighbours have a bound of at least h (Montresor,
    De Pellegrini and Miorandi, "Distributed k-core decomposition", 2013). All values of k converge together, and an
    iteration recomputes only the vertices with a neighbour whose bound just dropped below their own. A long path needs
    one iteration for every two of its vertices.
    """
    pairs, n_pairs = materialize_and_count(adjacent_pairs(edges).select("id", "other"))
    prefilter = JoinPrefilter(n_pairs)
    non_loop_pairs = pairs.filter("id != other")
    degrees = pairs.groupBy("id").agg(expr("count_if(id != other) AS n_adjacent"))
    bounds, n_changed = materialize_and_count(
        degrees.selectExpr("*", "n_adjacent AS core_number", f"{2**62} AS before")
    )
    while n_changed:
        affected = materialize(
            _find_affected_vertices(non_loop_pairs, bounds, prefilter)
        )
        to_update, unchanged = prefilter.split(bounds, affected, "id")
        updated = to_update.join(
            _compute_h_indexes(non_loop_pairs, bounds, affected, prefilter),
            "id",
            "left",
        )
        updated = updated.unionByName(unchanged, allowMissingColumns=True)
        updated = updated.selectExpr(
            "id", "n_adjacent", "least(h, core_number)", "core_number"
        ).toDF(*bounds.columns)
        previous, (bounds, n_changed) = bounds, materialize_and_count(
            updated, "core_number < before"
        )
        release(previous, affected)
    release(pairs)
    return bounds.drop("before")


def _find_affected_vertices(
    pairs: DataFrame, bounds: DataFrame, prefilter: JoinPrefilter
) -> DataFrame:
    """Return `(id, core_number)` for vertices with a neighbour whose bound just dropped below their own."""
    changed = bounds.filter("core_number < before").selectExpr(
        "id AS other", "core_number AS bound", "before"
    )
    pairs = prefilter.keep(pairs, changed, "other")
    candidates = pairs.join(changed, "other").join(
        prefilter.keep(bounds.select("id", "core_number"), pairs, "id"), "id"
    )
    return (
        candidates.filter("bound < core_number AND core_number <= before")
        .select("id", "core_number")
        .distinct()
    )


def _compute_h_indexes(
    pairs: DataFrame, bounds: DataFrame, affected: DataFrame, prefilter: JoinPrefilter
) -> DataFrame:
    """Return `(id, h)`: the h-index of each `affected` vertex's neighbour bounds, capped at its own bound.

    Neighbours are counted per bound before the window function, so a hub has only one row per distinct bound.
    """
    pairs = prefilter.keep(pairs, affected, "id")
    neighbour_bounds = prefilter.keep(
        bounds.selectExpr("id AS other", "core_number AS bound"), pairs, "other"
    )
    return (
        pairs.join(affected, "id")
        .join(neighbour_bounds, "other")
        .groupBy("id", least("bound", "core_number").alias("bound"))
        .count()
        .selectExpr(
            "id",
            "least(bound, sum(count) OVER (PARTITION BY id ORDER BY bound DESC)) AS h",
        )
        .groupBy("id")
        .agg(F.max("h").alias("h"))
    )
