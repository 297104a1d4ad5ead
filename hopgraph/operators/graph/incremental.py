"""Incremental squaring of a growing graph, processing only the walks that use changed rows.

Rows are `(src, dst, joined_at)`. A walk's completion time is the latest timestamp among its edges, and a pair's
`joined_at` is the earliest completion time among its walks. `existing` may also hold stale, later times for a pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.concurrency import run_concurrently
from hopgraph.operators.graph.products import join_edges, edge_join_size
from hopgraph.operators.skew import repartition_and_group, join_summary
from hopgraph.scratch import materialize


def find_upserts(
    candidates: DataFrame, n_candidates: float, existing: DataFrame
) -> DataFrame:
    """Return the earliest candidate for each pair that is new or has an earlier time than in `existing`.

    `n_candidates` is the approximate row count of `candidates`.
    """
    combined = candidates.unionByName(
        existing.toDF("src", "dst", "known_at"), allowMissingColumns=True
    )
    pairs = repartition_and_group(
        combined, n_candidates + existing.count(), "src", "dst"
    )
    earliest = pairs.agg(
        *(F.min(time_col).alias(time_col) for time_col in ("joined_at", "known_at"))
    )
    return earliest.filter("known_at IS NULL OR joined_at < known_at").drop("known_at")


def find_incremental_walks(
    changed: DataFrame, existing: DataFrame
) -> tuple[DataFrame, float]:
    """Return `(src, dst, joined_at)` for two-step walks over both tables that use a `changed` row, and their count."""

    def extend_forward() -> tuple[DataFrame, float]:
        following = join_summary(
            existing, changed.selectExpr("dst AS src").distinct(), "src", "semi"
        )
        return _join_timed_walks(changed, changed.unionByName(materialize(following)))

    def extend_backward() -> tuple[DataFrame, float]:
        preceding = join_summary(
            existing, changed.selectExpr("src AS dst").distinct(), "dst", "semi"
        )
        return _join_timed_walks(materialize(preceding), changed)

    walks, sizes = zip(
        *run_concurrently(changed.sparkSession, extend_forward, extend_backward)
    )
    return DataFrame.union(*walks), sum(sizes)


def _join_timed_walks(first: DataFrame, second: DataFrame) -> tuple[DataFrame, float]:
    walks = join_edges(
        first.withColumnRenamed("joined_at", "first_at"),
        second.withColumnRenamed("joined_at", "second_at"),
    )
    return walks.selectExpr(
        "src", "dst", "greatest(first_at, second_at) AS joined_at"
    ), edge_join_size(first, second)
