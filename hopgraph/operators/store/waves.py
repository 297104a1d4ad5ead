"""Rolling maintenance: group nodes into waves that can be taken offline together."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from hopgraph.operators.store import ENTRY_KEY_COLUMNS
from hopgraph.scratch import materialize_and_count, materialize_all, release


class MaintenancePlan(NamedTuple):
    """The `plan(node_id, wave)`, and the keys with a single replica as `unavailable(entry_key, node_id, wave)`."""

    plan: DataFrame
    unavailable: DataFrame


def plan_maintenance_waves(holdings: DataFrame) -> MaintenancePlan:
    """Assign nodes to waves numbered from 1, so that no wave contains all the replicas of a key with two or more.

    No node could move to an earlier wave. The result matches greedily assigning each node, in hash order, to the first
    safe wave. A key then constrains only its last holder, and only if all its other holders share a wave. All nodes are
    reassigned in parallel until convergence; the pseudorandom order keeps the dependency chains short.
    """
    entries = holdings.select(*ENTRY_KEY_COLUMNS)
    last_holder = expr("max(struct(xxhash64(node_id), node_id)).node_id AS last_holder")
    key_stats, plan = materialize_all(
        entries.groupBy("entry_key").agg(last_holder, count("*").alias("n_copies")),
        entries.select("node_id").distinct().withColumn("wave", lit(1)),
    )
    earlier_holders, n_changed = materialize_and_count(
        entries.join(key_stats, "entry_key").filter("node_id != last_holder")
    )
    first_safe_wave = expr(
        "array_min(array_except(sequence(1, max(wave) + 1), collect_set(wave))) AS first_safe"
    )
    while n_changed:
        safe_waves = (
            earlier_holders.join(plan, "node_id")
            .groupBy("entry_key", "last_holder")
            .agg(F.min("wave").alias("wave"), F.max("wave").alias("latest"))
            .filter("wave = latest")
            .groupBy(col("last_holder").alias("node_id"))
            .agg(first_safe_wave)
        )
        previous_plan = plan
        assignments = plan.selectExpr("node_id", "wave AS was").join(
            safe_waves, "node_id", "left"
        )
        plan, n_changed = materialize_and_count(
            assignments.withColumn("wave", coalesce("first_safe", lit(1))),
            "wave != was",
        )
        release(previous_plan)
    plan = plan.select("node_id", "wave")
    single_replica_keys = key_stats.filter("n_copies = 1").withColumnRenamed(
        "last_holder", "node_id"
    )
    return MaintenancePlan(
        plan,
        single_replica_keys.join(plan, "node_id").select(
            "entry_key", "node_id", "wave"
        ),
    )
