"""Small synthetic tables and hand-computed expected rows for each query that has a SQL version."""

from datetime import datetime

TEN = datetime(2025, 3, 3, 10)
ELEVEN = datetime(2025, 3, 3, 11)
NEXT_DAY = datetime(2025, 3, 4, 12)
# A 3-cycle with one edge to a dangling vertex.
EDGES = [(1, 2), (2, 3), (3, 1), (3, 7)]
SURVIVING_HOLDINGS = [
    ("b", "k", "v2"),
    ("c", "k", "v2"),
    ("d", "k", "v2"),
    ("c", "m", "x"),
    ("d", "n", "y"),
]
SURVIVING_HOLDINGS += [(node, key, "") for node in "cd" for key in "pqr"]
LOST_HOLDINGS = [("a", "k", "v1"), ("ghost", "k", "v2"), ("ghost", "g", "z")]
MESSAGES = {
    "STORE": [
        (1, "a", "m->new"),
        (2, "a", "z->1->2"),
        (3, "b", "k->v3"),
        (4, "a", "bad->"),
    ],
    "RETRIEVE": [
        (5, "a", "k"),
        (6, "a", "m"),
        (6, "a", "m"),
        (7, "b", "g"),
        (8, "a", "n"),
    ],
    "GET_NEIGHBOURS": [(9, "b", None), (10, "ghost", None)],
}
TABLES = {
    "edge_lines": [(1, "5,6"), (2, ' 6,"+05",x'), (3, ""), (4, "src,dst")],
    "graph_edges": [*EDGES, (1, 2), (None, 9)],
    "edge_arrivals": [
        (1, 3, 8, TEN),
        (2, 8, 3, ELEVEN),
        (2, 8, 3, ELEVEN),
        (3, 3, 8, NEXT_DAY),
        (4, None, 3, TEN),
    ],
    "cell_probes": [(1, 2), (3, 7), (7, 1), (2, 8), (None, 1)],
    "overlay_lines": [(1, "a 9 c"), (2, "a 1 b"), (3, "b 1"), (4, "b x c")],
    "overlay_nodes": [
        ("a", 2, ["b", "b", "a"]),
        ("b", 1, ["c", "a"]),
        ("c", 6, ["ghost", None]),
        ("d", 5, []),
    ],
    "node_updates": [
        (1, "b", 3, ["a"]),
        (2, "b", 4, ["d", None]),
        (3, "e", 1, None),
        (4, "a", None, []),
    ],
    "node_losses": [
        (1, "a", TEN),
        (1, "ghost", ELEVEN),
        (2, "a", ELEVEN),
        (2, None, ELEVEN),
    ],
    "holdings": SURVIVING_HOLDINGS + LOST_HOLDINGS,
    "requests": [
        (seq, origin, msg_type, payload, TEN)
        for msg_type, rows in MESSAGES.items()
        for seq, origin, payload in rows
    ],
    "key_removals": [(20, "a", "k"), (21, "a", "k"), (22, "d", "m"), (23, None, "k")],
}


def _compute_expected_pagerank():
    rank_1 = rank_2 = rank_3 = rank_7 = 1 / 4
    for _ in range(20):
        base = (0.15 + 0.85 * rank_7) / 4
        rank_1, rank_2, rank_3, rank_7 = (
            base + 0.85 * contrib
            for contrib in (rank_3 / 2, rank_1, rank_2, rank_3 / 2)
        )
    return [(1, rank_1), (2, rank_2), (3, rank_3), (7, rank_7)]


_NULL_FIELDS = (None, None, None)
_REMOTE_READS = [(6, "a", "m"), (7, "b", "g"), (8, "a", "n")]
_STORES = [("a", 1, "k->v1"), ("b", 1, "k->v2")]
_STORES += [
    ("c", 5, "k->v2, m->x, p->, q->, r->"),
    ("d", 5, "k->v2, n->y, p->, q->, r->"),
]
_LINES = ["1,2", "1,2", "2,3", "3,1", "3,7"]
