"""Graph reachability and replicated key-value data on Apache Spark.

The most commonly used operators are re-exported here. The rest are in `hopgraph.operators` and `hopgraph.models`.
"""

from hopgraph.operators.graph.basics import count_vertices, vertices
from hopgraph.operators.graph.products import product_cells, two_hop, two_step_walks
from hopgraph.operators.overlay.registry import (
    adjacency_to_edges,
    merge_nodes,
    neighbours,
)
from hopgraph.operators.store.local import (
    apply_changes,
    delete_keys,
    free_capacity,
    lookup_local,
    store_pages,
    store_snapshot,
    upsert_with_quota,
)
from hopgraph.operators.store.messages import parse_pairs
from hopgraph.session import get_session, tune
from hopgraph.sources.edge_lists import read_edge_list, write_edge_list
from hopgraph.sources.tables import SCHEMAS

__version__ = "0.1.0"

__all__ = [
    "SCHEMAS",
    "adjacency_to_edges",
    "apply_changes",
    "count_vertices",
    "delete_keys",
    "free_capacity",
    "get_session",
    "lookup_local",
    "merge_nodes",
    "neighbours",
    "parse_pairs",
    "store_pages",
    "store_snapshot",
    "tune",
    "upsert_with_quota",
    "vertices",
]
