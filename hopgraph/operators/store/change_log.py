"""Apply an ordered log of local writes and removals, in which a removal frees a slot for later writes.

Whether a write fits depends on every earlier change at its node, so the log of a node that may reach capacity
has to be replayed in order. A long log is split into chunks that are replayed in parallel, each from an
estimated initial state. The estimates are then corrected from the final state of the preceding chunks, until
they converge. Every iteration finalizes at least one more chunk, and a node with a single chunk needs only one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lit
from pyspark.sql.types import StructType

from hopgraph.operators.ordering import rank_within_groups
from hopgraph.operators.store import ENTRY_KEY_COLUMNS
from hopgraph.scratch import (
    union_materialized,
    materialize_and_count,
    materialize,
    release,
)

CHUNK_ROWS = 100_000
_CHUNK_KEYS = ["node_id", "chunk"]
_STEP_COLUMNS = [*_CHUNK_KEYS, "seq", "is_removal", "entry_key", "is_held", "room"]


class ChangeLogResult(NamedTuple):
    """The final `holdings(node_id, entry_key, entry_value, last_seq)`, and the `refused` writes."""

    holdings: DataFrame
    refused: DataFrame


def apply_change_log(
    nodes: DataFrame,
    holdings: DataFrame,
    writes: DataFrame,
    removals: DataFrame,
    chunk_rows: int = CHUNK_ROWS,
) -> ChangeLogResult:
    """Apply `writes` and `removals(seq, node_id, entry_key)` in `seq` order, with the write first on a tie.

    An existing key is overwritten; a new key needs a free slot at that moment and is not retried. `last_seq` is
    the last write that set an entry, or null.
    """
    changes = materialize(
        writes.selectExpr(
            "seq",
            "origin AS node_id",
            "entry_key",
            "entry_value",
            "false AS is_removal",
        ).union(
            removals.select("seq", *ENTRY_KEY_COLUMNS)
            .dropna()
            .distinct()
            .selectExpr("*", "NULL", "true")
        )
    )
    refusals = _find_refused_writes(nodes, holdings, changes, chunk_rows).selectExpr(
        "seq", "is_removal", "refused"
    )
    flagged_changes = changes.join(refusals, ["seq", "is_removal"], "left")
    latest_changes = materialize(
        flagged_changes.filter("refused IS NULL")
        .groupBy(*ENTRY_KEY_COLUMNS)
        .agg(expr("max(struct(seq AS last_seq, is_removal, entry_value)) AS last"))
        .select(*ENTRY_KEY_COLUMNS, "last.*")
    )
    upserted = latest_changes.filter("NOT is_removal").select(
        *ENTRY_KEY_COLUMNS, "entry_value", "last_seq"
    )
    unchanged = holdings.join(latest_changes, ENTRY_KEY_COLUMNS, "anti").selectExpr(
        *ENTRY_KEY_COLUMNS, "entry_value", "NULL"
    )
    refused = flagged_changes.filter("refused").selectExpr(
        "seq", "node_id AS origin", "entry_key", "entry_value"
    )
    return ChangeLogResult(upserted.union(unchanged), refused)


def _find_refused_writes(
    nodes: DataFrame, holdings: DataFrame, changes: DataFrame, chunk_rows: int
) -> DataFrame:
    """Return the replayed rows of the writes that are refused because their node is full."""
    # `room` is capacity minus entries, and is negative on a node over capacity.
    constrained_nodes, n_multi_chunk_nodes = materialize_and_count(
        nodes.selectExpr(
            "node_id", "bigint(capacity) AS room", "0 AS n_writes", "0 AS n_changes"
        )
        .union(holdings.selectExpr("node_id", "-1", "0", "0"))
        .union(changes.selectExpr("node_id", "0", "int(NOT is_removal)", "1"))
        .groupBy("node_id")
        .agg(*(F.sum(name).alias(name) for name in ("room", "n_writes", "n_changes")))
        .filter("n_writes > greatest(room, 0L)"),
        f"n_changes > {chunk_rows}",
    )
    steps = (
        changes.drop("entry_value")
        .join(constrained_nodes, "node_id")
        .join(
            holdings.selectExpr(*ENTRY_KEY_COLUMNS, "true AS is_held"),
            ENTRY_KEY_COLUMNS,
            "left",
        )
        .fillna(False, ["is_held"])
    )
    initial_state = ("room AS room_in", "is_held AS held_in")
    is_multi_chunk = col("n_changes") > chunk_rows
    replayed = _replay_chunks(
        steps.filter(~is_multi_chunk)
        .withColumn("chunk", lit(0))
        .selectExpr(*_STEP_COLUMNS, *initial_state)
    )
    refused = materialize(replayed.filter("refused"))
    if not n_multi_chunk_nodes:
        return refused
    chunks = rank_within_groups(
        steps.filter(is_multi_chunk), "node_id", "seq", "is_removal"
    )
    chunks = chunks.withColumn("chunk", expr(f"(rank - 1) DIV {chunk_rows}"))
    return refused.unionByName(
        _replay_until_converged(chunks.selectExpr(*_STEP_COLUMNS, *initial_state))
    )


def _replay_until_converged(steps: DataFrame) -> DataFrame:
    """Return the refused writes. Replays are appended to a log, and a chunk is replayed again only if its initial state changed."""
    replay_log = []
    latest_replays = None
    intermediates = ()
    for iteration in count():
        replay_log.append(
            materialize(
                _replay_chunks(
                    steps.select(*_STEP_COLUMNS, "room_in", "held_in")
                ).withColumn("replay", lit(iteration))
            )
        )
        replays = replay_log[-1].select(*_CHUNK_KEYS, "replay")
        replays = replays if latest_replays is None else replays.union(latest_replays)
        latest_replays = materialize(
            replays.groupBy(*_CHUNK_KEYS).agg(F.max("replay").alias("replay"))
        )
        replayed = union_materialized(replay_log).join(
            latest_replays, [*_CHUNK_KEYS, "replay"], "semi"
        )
        capacities = materialize(_propagate_free_capacity(replayed))
        key_states = _propagate_key_state(replayed)
        stale_keys = materialize(
            key_states.filter("held_in != guess").selectExpr(
                *_CHUNK_KEYS, "entry_key", "true AS is_wrong"
            )
        )
        stale_capacities = capacities.filter("room_in != guess")
        stale_chunks, n_stale = materialize_and_count(
            stale_capacities.select(_CHUNK_KEYS)
            .union(stale_keys.select(_CHUNK_KEYS))
            .distinct()
        )
        release(*intermediates)
        intermediates = latest_replays, capacities, stale_keys, stale_chunks
        if not n_stale:
            refused = materialize(replayed.filter("refused").drop("replay"))
            release(*intermediates, *replay_log)
            return refused
        steps = (
            replayed.drop("room_in")
            .join(capacities.join(stale_chunks, _CHUNK_KEYS), _CHUNK_KEYS)
            .join(stale_keys, [*_CHUNK_KEYS, "entry_key"], "left")
            .withColumn("held_in", expr("held_in != (is_wrong IS TRUE)"))
        )


def _propagate_key_state(replayed: DataFrame) -> DataFrame:
    """Compute `held_in` per chunk and key from the key's previous chunk. `guess` is the estimate that the replay used."""
    previous_held_out = lag("held_out").over(
        Window.partitionBy(*ENTRY_KEY_COLUMNS).orderBy("chunk")
    )
    return (
        replayed.groupBy(
            *_CHUNK_KEYS, "entry_key", "is_held", col("held_in").alias("guess")
        )
        .agg(
            expr(
                "max_by(NOT is_removal AND NOT refused, struct(seq, is_removal)) AS held_out"
            )
        )
        .withColumn("held_in", coalesce(previous_held_out, "is_held"))
        .select(*_CHUNK_KEYS, "entry_key", "guess", "held_in")
    )


def _propagate_free_capacity(replayed: DataFrame) -> DataFrame:
    """Compute each chunk's initial free capacity, `room_in`. `guess` is the estimate that the replay used.

    A chunk is modelled as mapping free capacity `x` to `max(x + gain, floor)`: extra capacity would first go to the
    keys it refused, and less would matter only until the node is full. The model is exact for the capacity used in
    the replay, and such functions compose through a running sum and a running maximum.
    """
    running_window = Window.partitionBy("node_id").orderBy("chunk")
    return (
        replayed.groupBy(*_CHUNK_KEYS, "room", "room_in")
        .agg(
            expr("max_by(room_after, struct(seq, is_removal)) AS room_out"),
            expr("least(min(room_after), room_in) AS least_room"),
            expr("count(DISTINCT if(refused, entry_key, NULL)) AS n_refused"),
        )
        .withColumn(
            "gain_so_far",
            F.sum(expr("room_out - room_in - n_refused")).over(running_window),
        )
        .withColumn(
            "floor_so_far",
            F.max(expr("room_out - greatest(least_room, 0L) - gain_so_far")).over(
                running_window
            ),
        )
        .withColumn("room_out", expr("gain_so_far + greatest(room, floor_so_far)"))
        .withColumnRenamed("room_in", "guess")
        .select(
            *_CHUNK_KEYS,
            "guess",
            coalesce(lag("room_out").over(running_window), "room").alias("room_in"),
        )
    )


def _replay_chunks(steps: DataFrame) -> DataFrame:
    """Add `refused` and `room_after` by replaying each chunk in order from its `room_in` and its keys' `held_in`."""

    # Nested so that it is pickled by value, and the executors do not need this package installed.
    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_chunk, free_slots, key_state = None, 0, {}
        for batch in batches:
            refused, free_slots_after = [], []
            columns = batch.select(
                ["node_id", "chunk", "entry_key", "is_removal", "room_in", "held_in"]
            ).to_pydict()
            for (
                node,
                chunk,
                key,
                is_removal,
                initial_free_slots,
                initially_present,
            ) in zip(*columns.values()):
                if (node, chunk) != current_chunk:
                    current_chunk = (node, chunk)
                    free_slots = initial_free_slots
                    key_state = {}
                was_present = key_state.get(key, initially_present)
                is_present = key_state[key] = not is_removal and (
                    was_present or free_slots > 0
                )
                free_slots += was_present - is_present
                refused.append(not is_removal and not is_present)
                free_slots_after.append(free_slots)
            batch = batch.append_column("refused", pa.array(refused, pa.bool_()))
            yield batch.append_column(
                "room_after", pa.array(free_slots_after, pa.int64())
            )

    schema = (
        StructType(list(steps.schema))
        .add("refused", "boolean")
        .add("room_after", "long")
    )
    return (
        steps.repartition(*_CHUNK_KEYS)
        .sortWithinPartitions(*_CHUNK_KEYS, "seq", "is_removal")
        .mapInArrow(replay_partition, schema)
    )
