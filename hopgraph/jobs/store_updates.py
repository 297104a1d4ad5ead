"""Jobs that write the next version of the node registry or the holdings table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopgraph.operators.overlay import augmentation, registry
from hopgraph.operators.store import (
    REPLICATION_FACTOR,
    audits,
    change_log,
    local,
    maintenance,
    messages,
    replication,
    summaries,
)
from hopgraph.operators.store.waves import plan_maintenance_waves
from hopgraph.scratch import scope
from hopgraph.sources.folders import Folder


@scope()
def merge_registry(nodes: DataFrame, updates: DataFrame, output: str) -> DataFrame:
    """Upsert registrations into the `nodes` registry, and write invalid ones to `quarantine`.

    Returns the merged registry with each row's status.
    """
    merged, _ = Folder(nodes.sparkSession, output).write_tables(
        nodes=registry.merge_nodes(nodes, updates),
        quarantine=registry.get_invalid_updates(updates),
    )
    return merged


@scope()
def replace_nodes(
    nodes: DataFrame, updates: DataFrame, holdings: DataFrame, output: str
) -> DataFrame:
    """Re-register nodes, clearing their stores, and write the updated `nodes` and `holdings`.

    Returns `(entry_key, copies_before, copies_after, available)` for keys that lose a replica.
    """
    replaced = merge_registry(nodes, updates, output).filter("status = 'replaced'")
    _, affected_keys = Folder(nodes.sparkSession, output).write_tables(
        holdings=audits.surviving_holdings(holdings, replaced),
        affected_keys=audits.copies_before_and_after(holdings, replaced).filter(
            "copies_after < copies_before"
        ),
    )
    return affected_keys


@scope()
def connect_overlay(nodes: DataFrame, output: str) -> DataFrame:
    """Find the fewest links that make the overlay strongly connected, and write `new_links` and the updated `nodes`.

    Returns the new links.
    """
    folder = Folder(nodes.sparkSession, output)
    links = (folder / "new_links").write_table(
        augmentation.find_augmenting_links(nodes)
    )
    folder.write_tables(nodes=augmentation.append_links(nodes, links))
    return links


@scope()
def upsert_locally(
    nodes: DataFrame, holdings: DataFrame, requests: DataFrame, output: str
) -> DataFrame:
    """Upsert entries into each node's local store, subject to capacity, and write `holdings` and `outcomes`.

    Returns the outcomes.
    """
    result = local.upsert_with_quota(nodes, holdings, messages.writes(requests))
    outcomes, *_ = Folder(nodes.sparkSession, output).write_tables(
        outcomes=result.outcomes.drop("entry_value"),
        holdings=local.apply_changes(holdings, result.changes),
        quarantine=messages.get_malformed_requests(requests, messages.STORE),
    )
    return outcomes


@scope()
def delete_keys(holdings: DataFrame, removals: DataFrame, output: str) -> DataFrame:
    """Delete entries, and write the remaining `holdings` and the `outcomes`.

    Returns the outcomes.
    """
    _, outcomes = Folder(holdings.sparkSession, output).write_tables(
        **local.delete_keys(holdings, removals)._asdict()
    )
    return outcomes


@scope()
def apply_change_log(
    nodes: DataFrame,
    holdings: DataFrame,
    requests: DataFrame,
    removals: DataFrame,
    output: str,
) -> DataFrame:
    """Apply local writes and deletes in order, write the updated `holdings`, and record rejected writes in `refused`.

    Returns the updated holdings.
    """
    result = change_log.apply_change_log(
        nodes, holdings, messages.writes(requests), removals
    )
    new_holdings, *_ = Folder(nodes.sparkSession, output).write_tables(
        **result._asdict(),
        quarantine=messages.get_malformed_requests(requests, messages.STORE),
    )
    return new_holdings


@scope()
def replicate(
    nodes: DataFrame,
    holdings: DataFrame,
    requests: DataFrame,
    output: str,
    copies: int = REPLICATION_FACTOR,
) -> DataFrame:
    """Replicate each write to its nearest nodes, and write `placements` and the updated `holdings`.

    Returns the replica placements.
    """
    placement = replication.place_replicas(
        nodes, holdings, messages.writes(requests), copies
    )
    placements, *_ = Folder(nodes.sparkSession, output).write_tables(
        placements=placement.replicas(),
        holdings=placement.merged(holdings).select(holdings.columns),
        quarantine=messages.get_malformed_requests(requests, messages.STORE),
    )
    return placements


@scope()
def replicate_in_declared_order(
    nodes: DataFrame,
    holdings: DataFrame,
    requests: DataFrame,
    output: str,
    copies: int = REPLICATION_FACTOR,
) -> DataFrame:
    """Replicate each write by visiting peers in declared order, and write `responses` and the updated `holdings`.

    Returns the responses, each with its replica nodes and the number of peers visited.
    """
    placement = replication.place_replicas(
        nodes, holdings, messages.writes(requests), copies, in_declared_order=True
    )
    responses, *_ = Folder(nodes.sparkSession, output).write_tables(
        responses=placement.visits(),
        holdings=placement.merged(holdings).select(holdings.columns),
        quarantine=messages.get_malformed_requests(requests, messages.STORE),
    )
    return responses


@scope()
def plan_maintenance(holdings: DataFrame, output: str) -> DataFrame:
    """Group nodes into maintenance waves that can go offline together, and write the `plan` and `unavailable` keys.

    Returns the plan.
    """
    plan, _ = Folder(holdings.sparkSession, output).write_tables(
        **plan_maintenance_waves(holdings)._asdict()
    )
    return plan


@scope()
def repair(
    nodes: DataFrame,
    holdings: DataFrame,
    losses: DataFrame,
    output: str,
    copies: int = REPLICATION_FACTOR,
) -> DataFrame:
    """Restore replicas lost to node failures, and write `new_copies`, `holdings` and `shortfalls`.

    Returns the new replicas.
    """
    plan = maintenance.repair_replicas(nodes, holdings, losses, copies)
    new_replicas, *_ = Folder(nodes.sparkSession, output).write_tables(**plan._asdict())
    return new_replicas


@scope()
def reconcile(holdings: DataFrame, output: str) -> DataFrame:
    """Set all replicas of a key to its most common value, and write `corrections` and the updated `holdings`.

    Returns the corrections.
    """
    folder = Folder(holdings.sparkSession, output)
    corrections = (folder / "corrections").write_table(
        maintenance.reconcile_copies(holdings)
    )
    changes = corrections.withColumnRenamed("new_value", "entry_value")
    folder.write_tables(holdings=local.apply_changes(holdings, changes))
    return corrections


@scope()
def rebalance(nodes: DataFrame, holdings: DataFrame, output: str) -> DataFrame:
    """Move entries off over-capacity nodes, and write `moves`, the updated `holdings` and the nodes still `overfull`.

    Returns the moves.
    """
    plan = maintenance.rebalance_holdings(nodes, holdings)
    moves, *_ = Folder(nodes.sparkSession, output).write_tables(**plan._asdict())
    return moves


@scope()
def snapshot_stores(nodes: DataFrame, holdings: DataFrame, output: str) -> DataFrame:
    """Write and return the `stores` snapshot, with one key-value map per node."""
    return (Folder(nodes.sparkSession, output) / "stores").write_table(
        local.store_snapshot(nodes, holdings)
    )


@scope()
def screen_reads(holdings: DataFrame, requests: DataFrame, output: str) -> DataFrame:
    """Write a Bloom filter of the stored keys to `key_filter`, and probe it with the keys of all read requests.

    Returns `(entry_key, maybe_held)`, which is also written to `screened_keys`.
    """
    folder = Folder(holdings.sparkSession, output)
    bloom_filter = (folder / "key_filter").write_table(summaries.key_filter(holdings))
    keys = messages.reads(requests).select("entry_key").distinct()
    return (folder / "screened_keys").write_table(
        summaries.probe_bloom_filter(bloom_filter, keys)
    )
