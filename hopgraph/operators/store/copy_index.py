"""Match key lookups to the replicas that they can reach."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopgraph.operators.skew import JoinPrefilter, aggregate_for_skew_join
from hopgraph.operators.store import ENTRY_KEY_COLUMNS

# Nodes are hashed into 64 buckets, so that a set of buckets fits in one 64-bit mask.
_NODE_BUCKET = "pmod(hash(node_id), 64)"
_NODE_BUCKET_MASK = f"bit_or(shiftleft(1L, {_NODE_BUCKET}))"


class ReplicaIndex:
    """An index for matching probes against `copies(node_id, entry_key, ...)`. Extra columns describe the replica."""

    # Per-key statistics that `answerable` adds to each probe.
    FIGURES = ("n_copies", "copy_lots")

    def __init__(self, copies: DataFrame):
        self.kind = [name for name in copies.columns if name not in ENTRY_KEY_COLUMNS]
        self.copies = copies

    def answerable(self, probes: DataFrame) -> DataFrame:
        """Return the probes whose key has a replica, with the `FIGURES` columns added. The others need no search."""
        key_stats = aggregate_for_skew_join(
            self.copies,
            "entry_key",
            "count(*) AS n_copies",
            f"{_NODE_BUCKET_MASK} AS copy_lots",
        )
        return probes.join(key_stats, "entry_key")

    def in_reach(
        self,
        probes: DataFrame,
        reached: DataFrame,
        source_column: str,
        prefilter: JoinPrefilter | None = None,
    ) -> DataFrame:
        """Join each `answerable` probe to its key's replicas on the nodes that `reached` lists for its `source_column`.

        A probe joins first to its key's replicas or to the reached nodes, whichever are fewer, and only in the buckets
        that contain both. The bucket salts the joins, spreading a widely replicated key or a large reachable set over many
        tasks. With a `prefilter`, each join order shuffles only the replicas and reached nodes that its own probes may need.
        """
        prefilter = prefilter or JoinPrefilter(0)
        reach_stats = aggregate_for_skew_join(
            reached,
            source_column,
            "count(*) AS n_reached",
            f"{_NODE_BUCKET_MASK} AS reached_lots",
        )
        candidates = probes.join(reach_stats, source_column).filter(
            "copy_lots & reached_lots != 0"
        )

        def build_join_inputs(condition: str) -> tuple[DataFrame, DataFrame, DataFrame]:
            selected_probes = candidates.filter(condition)
            salted_probes = selected_probes.selectExpr(
                "*", "explode(sequence(0, 63)) AS node_lot"
            )
            return (
                salted_probes.filter("bit_get(copy_lots & reached_lots, node_lot) = 1"),
                prefilter.keep(self.copies, selected_probes, "entry_key").selectExpr(
                    "*", f"{_NODE_BUCKET} AS node_lot"
                ),
                prefilter.keep(reached, selected_probes, source_column).selectExpr(
                    "*", f"{_NODE_BUCKET} AS node_lot"
                ),
            )

        salted_probes, replicas, nodes = build_join_inputs("n_copies <= n_reached")
        matches_via_replicas = salted_probes.join(replicas, ["entry_key", "node_lot"])
        matches_via_replicas = matches_via_replicas.join(
            nodes.drop("node_lot"), [source_column, "node_id"]
        )
        salted_probes, replicas, nodes = build_join_inputs("n_copies > n_reached")
        matches_via_nodes = salted_probes.join(nodes, [source_column, "node_lot"]).join(
            replicas.drop("node_lot"), ENTRY_KEY_COLUMNS
        )
        return matches_via_replicas.unionByName(matches_via_nodes)
