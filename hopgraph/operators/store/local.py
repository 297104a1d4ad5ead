"""Reads, writes and removals that touch only the node they are sent to."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    expr,
    map_from_entries,
    max_by,
    size,
    sort_array,
    struct,
)

from hopgraph.operators.ordering import rank_within_groups
from hopgraph.operators.store import ENTRY_KEY_COLUMNS
from hopgraph.scratch import materialize, materialize_all

PAGE_ENTRIES = 1_000


class UpsertResult(NamedTuple):
    """`changes(node_id, entry_key, entry_value, last_seq, is_new)` are the upserted entries; see `apply_changes`.

    `outcomes(seq, origin, entry_key, entry_value, outcome, final_value)` has one row per write.
    """

    changes: DataFrame
    outcomes: DataFrame


class DeleteResult(NamedTuple):
    """The remaining `holdings`, and `outcomes(seq, node_id, entry_key, removed)` with one row per removal."""

    holdings: DataFrame
    outcomes: DataFrame


def free_capacity(nodes: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return `(node_id, used, free, has_space)` for each registered node. An entry takes one slot regardless of size."""
    return (
        nodes.join(holdings.groupBy("node_id").count(), "node_id", "left")
        .selectExpr("node_id", "capacity", "coalesce(count, 0L) AS used")
        .selectExpr(
            "node_id",
            "used",
            "greatest(capacity - used, 0L) AS free",
            "used < capacity AS has_space",
        )
    )


def lookup_local(holdings: DataFrame, reads: DataFrame) -> DataFrame:
    """Look up each read at its origin only, returning `(seq, origin, entry_key, found, entry_value)`."""
    joined = reads.join(
        holdings.withColumnRenamed("node_id", "origin"), ["origin", "entry_key"], "left"
    )
    return joined.selectExpr(
        "seq", "origin", "entry_key", "entry_value IS NOT NULL AS found", "entry_value"
    )


def store_snapshot(nodes: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return `(node_id, store)` with each registered node's entries as one map, empty if it has none.

    A node's record is as large as its store. For stores that do not fit in one task's memory, use `store_pages`.
    """
    entries_by_node = holdings.groupBy("node_id").agg(
        collect_list(struct("entry_key", "entry_value")).alias("entries")
    )
    stores = nodes.join(entries_by_node, "node_id", "left").select(
        "node_id", coalesce("entries", array()).alias("entries")
    )
    # Every map that a task builds costs as much as the largest before it, so build the large ones last.
    sorted_by_size = stores.sortWithinPartitions(size("entries"))
    return sorted_by_size.select(
        "node_id", map_from_entries(sort_array("entries")).alias("store")
    )


def store_pages(
    nodes: DataFrame, holdings: DataFrame, page_entries: int = PAGE_ENTRIES
) -> DataFrame:
    """Return `(node_id, page, store)` with each registered node's entries in key order, as maps of at most `page_entries`.

    Pages are numbered from 0, and a node without entries has one empty page. A large store is spread over many tasks.
    """
    if page_entries < 1:
        raise ValueError("page_entries must be at least 1")
    pages = (
        rank_within_groups(
            holdings.select(*ENTRY_KEY_COLUMNS, "entry_value"), "node_id", "entry_key"
        )
        .groupBy("node_id", expr(f"(rank - 1) DIV {page_entries} AS page"))
        .agg(
            expr("sort_array(collect_list(struct(entry_key, entry_value))) AS entries")
        )
    )
    empty_pages = nodes.join(
        holdings.select("node_id").distinct(), "node_id", "anti"
    ).selectExpr("node_id", "0L", "array()")
    all_pages = pages.join(nodes, "node_id", "semi").union(empty_pages)
    return all_pages.selectExpr("node_id", "page", "map_from_entries(entries) AS store")


def upsert_with_quota(
    nodes: DataFrame, holdings: DataFrame, writes: DataFrame
) -> UpsertResult:
    """Apply `writes` at their origins in `seq` order.

    An existing key is `overwritten`, even on a full node. A new key is `added` while the node has a free slot,
    and `refused` after that. `final_value` is what the origin stores for the key after the whole batch.
    """
    return upsert_into(free_capacity(nodes, holdings), holdings, writes)


def upsert_into(
    free_slots: DataFrame, existing_keys: DataFrame, writes: DataFrame
) -> UpsertResult:
    """Like `upsert_with_quota`, for callers that maintain `free_slots(node_id, free)` and `existing_keys(node_id, entry_key)`.

    Nothing is freed during a batch, so a node accepts exactly its first `free` new keys.
    """
    writes = materialize(
        writes.selectExpr("seq", "origin AS node_id", "entry_key", "entry_value")
    )
    targets = writes.groupBy(*ENTRY_KEY_COLUMNS).agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        max_by("entry_value", "seq").alias("final_value"),
    )
    targets, free_slots = materialize_all(
        targets.join(
            existing_keys.selectExpr(*ENTRY_KEY_COLUMNS, "true AS is_held"),
            ENTRY_KEY_COLUMNS,
            "left",
        ),
        free_slots.filter("free > 0").select("node_id", "free"),
    )
    ranked_inserts = rank_within_groups(
        targets.filter("is_held IS NULL").join(free_slots, "node_id"),
        "node_id",
        "first_seq",
    )
    accepted = materialize(
        targets.filter("is_held").union(
            ranked_inserts.filter("rank <= free").select(targets.columns)
        )
    )
    outcomes = writes.join(accepted, ENTRY_KEY_COLUMNS, "left").selectExpr(
        "seq",
        "node_id AS origin",
        "entry_key",
        "entry_value",
        "CASE WHEN first_seq IS NULL THEN 'refused' WHEN is_held OR seq > first_seq THEN 'overwritten'"
        " ELSE 'added' END AS outcome",
        "final_value",
    )
    changes = accepted.selectExpr(
        *ENTRY_KEY_COLUMNS,
        "final_value AS entry_value",
        "last_seq",
        "is_held IS NULL AS is_new",
    )
    return UpsertResult(changes, outcomes)


def apply_changes(holdings: DataFrame, changes: DataFrame) -> DataFrame:
    """Return `holdings` with the entries of `changes` upserted."""
    return holdings.join(changes, ENTRY_KEY_COLUMNS, "anti").unionByName(
        changes.select(holdings.columns)
    )


def delete_keys(holdings: DataFrame, removals: DataFrame) -> DeleteResult:
    """Apply `removals(seq, node_id, entry_key)`. Only the first removal of an existing entry reports `removed`."""
    removals = removals.select("seq", *ENTRY_KEY_COLUMNS).distinct()
    first_removals = (
        removals.dropna().groupBy(*ENTRY_KEY_COLUMNS).agg(F.min("seq").alias("seq"))
    )
    matched_removals = materialize(
        first_removals.join(holdings.select(*ENTRY_KEY_COLUMNS), ENTRY_KEY_COLUMNS)
    )
    outcomes = removals.join(
        matched_removals.selectExpr("seq", "true AS removed"), "seq", "left"
    ).fillna(False, ["removed"])
    return DeleteResult(
        holdings.join(matched_removals, ENTRY_KEY_COLUMNS, "anti"), outcomes
    )
