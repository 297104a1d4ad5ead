"""Data locality: count the distinct keys within a few hops of each node.

Each entry is joined to the bitmask words of origins (see `packing`) that have its node in range. This fan-out is too
large for a *hub* (`depots` in column names): a node in range of many words, such as a backbone node. Keys are therefore
counted once per set of hubs that stores them. Each origin sums the counts of the hub sets it reaches, plus any other
keys it finds on non-hub nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr, struct

from hopgraph.operators.overlay.reach import search_from_every_node
from hopgraph.operators.skew import fan_out_join
from hopgraph.operators.store import ENTRY_KEY_COLUMNS
from hopgraph.scratch import materialize, materialize_all

COVERAGE_HOP_LIMITS = {"keys_local": 0, "keys_within_two": 2, "keys_within_four": 4}
# Hub threshold: an entry on a non-hub node is joined to at most this many bitmask words.
DEPOT_WORDS = 8


def key_coverage(
    nodes: DataFrame, replicas: DataFrame, hub_threshold: int = DEPOT_WORDS
) -> DataFrame:
    """Return `(node_id, keys_local, keys_within_two, keys_within_four)`: distinct key counts within 0, 2 and 4 hops."""
    search = search_from_every_node(nodes, max(COVERAGE_HOP_LIMITS.values()))
    entries = replicas.select(*ENTRY_KEY_COLUMNS)
    in_range = materialize(
        search.all_rings()
        .groupBy("word", "node_id")
        .agg(
            *(
                expr(f"bit_or(if(hops <= {hops}, mask, 0L)) AS {name}")
                for name, hops in COVERAGE_HOP_LIMITS.items()
            )
        )
    )
    hubs = materialize(
        in_range.groupBy("node_id").count().filter(col("count") > hub_threshold)
    )
    hub_entries, non_hub_entries = (
        entries.join(hubs, "node_id", how) for how in ("semi", "anti")
    )

    # Identify each hub set by an order-independent 128-bit hash of its members.
    set_hash = expr(
        "struct(bit_xor(xxhash64(1, node_id)) AS high, bit_xor(xxhash64(2, node_id)) AS low) AS depots"
    )
    hub_set_by_key = materialize(hub_entries.groupBy("entry_key").agg(set_hash))
    set_members, set_key_counts = materialize_all(
        hub_entries.join(hub_set_by_key, "entry_key")
        .select("node_id", "depots")
        .distinct(),
        hub_set_by_key.groupBy("depots").count(),
    )
    masks = [bit_or(name).alias(name) for name in COVERAGE_HOP_LIMITS]
    reached_sets = materialize(
        fan_out_join(in_range, set_members, "node_id")
        .groupBy("word", "depots")
        .agg(*masks)
    )

    already_counted = reached_sets.select(
        "word", "depots", struct(*COVERAGE_HOP_LIMITS).alias("touched")
    )
    non_hub_counts = (
        in_range.join(
            non_hub_entries.join(hub_set_by_key, "entry_key", "left"), "node_id"
        )
        .groupBy("word", "entry_key", "depots")
        .agg(*masks)
        .join(already_counted, ["word", "depots"], "left")
        .groupBy(
            "word",
            *(
                expr(f"{name} & ~coalesce(touched.{name}, 0L) AS {name}")
                for name in COVERAGE_HOP_LIMITS
            ),
        )
        .count()
    )
    counts = (
        reached_sets.join(set_key_counts, "depots")
        .drop("depots")
        .unionByName(non_hub_counts)
    )
    per_origin = search.slots.join(counts, "word", "left").groupBy(
        col("origin").alias("node_id")
    )
    return per_origin.agg(
        *(
            expr(f"sum(if({name} & bit != 0, count, 0L)) AS {name}")
            for name in COVERAGE_HOP_LIMITS
        )
    )
