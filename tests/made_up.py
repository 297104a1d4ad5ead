"""Generators for small random test tables. All IDs, keys, values and malformed text are synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from hopgraph.sources.tables import SCHEMAS
from tests.helpers import arrow_table

START = datetime(2025, 3, 3)
EDGE_CASE_VERTICES = [0, -1, 2**63 - 1, -(2**63), 2**40]
EDGE_CASE_NODES = [
    "N0",
    "n\xf6",
    "no\N{COMBINING DIAERESIS}",
    "n\N{FULLWIDTH TILDE}",
    "n\N{GRINNING FACE}",
    "o'neil",
]
EDGE_CASE_KEYS = [
    "",
    " ",
    "K0",
    "k0 ",
    "k\n",
    "k-",
    "k\N{FULLWIDTH TILDE}",
    "k\N{GRINNING FACE}",
    "k" * 300,
]
EDGE_CASE_VALUES = ["", " ", "a\nb", "v, w", ">", "v" * 5000]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "a",
    "a->",
    "->",
    "a->->",
    "a->b->c",
    "a->->c",
    "->v",
    "k--->>v",
]
EDGE_CASE_CSV_LINES = [
    None,
    "",
    " \t",
    "src,dst",
    "1,",
    "1;2",
    "1.5,2",
    f"{2**63},1",
    ' "1",2',
]
EDGE_CASE_CSV_LINES += ['" 1 ","+02",x', " 3 , -1 ,,"]
EDGE_CASE_OVERLAY_LINES = [
    None,
    "",
    "\t ",
    "n1",
    "n2 x n1",
    f"n3 {2**31}",
    "n4 1.0",
    "\tn5  +02\tn1 n1 ",
    "late -3 n0",
]


def generate_edges(seed, n_vertices=40, n_edges=70):
    """Generate a sparse graph with a hub, a cycle, a path, self-loops, duplicate edges and null endpoints."""
    rng = random.Random(seed)
    vertex_ids = [*EDGE_CASE_VERTICES, *range(1, n_vertices)]
    rows = [
        (rng.choice(vertex_ids), 0 if rng.random() < 0.3 else rng.choice(vertex_ids))
        for _ in range(n_edges)
    ]
    rows += [(dst, src) for src, dst in rows[:8]]
    rows += [(1000 + i, 1000 + (i + 1) % 4) for i in range(4)] + [
        (2000 + i, 2001 + i) for i in range(9)
    ]
    return (
        rows
        + rows[:10]
        + [(3, 3), (3000, 3000), (None, 4000), (4001, None), (None, None)]
    )


def nodes(seed, n_nodes=16, max_capacity=6):
    """Generate a low-capacity overlay with one-way, duplicate, self-referencing, null and unregistered neighbours."""
    rng = random.Random(seed)
    node_ids = [*EDGE_CASE_NODES, *(f"n{i}" for i in range(n_nodes))]
    peers = [*node_ids, None, "ghost"]
    return [
        (node, rng.randint(-1, max_capacity), rng.choices(peers, k=rng.randint(0, 4)))
        for node in node_ids
    ]


def keys(n_keys=20):
    return [*EDGE_CASE_KEYS, *(f"k{i}" for i in range(n_keys))]


def holdings(seed, overlay, n_rows=45):
    """Generate conflicting replicas, some on over-capacity or unregistered nodes, with one key on nearly every node."""
    rng = random.Random(seed)
    node_ids = [node for node, _, _ in overlay] + ["ghost"]
    entries = {(rng.choice(node_ids), rng.choice(keys(8))) for _ in range(n_rows)} | {
        (node, "k0") for node in node_ids[3:]
    }
    entries |= {(node, f"k{i}") for node in node_ids[-3:] for i in range(5)}
    return [
        (*entry, rng.choice(["v", "v", "w", *EDGE_CASE_VALUES]))
        for entry in sorted(entries)
    ]


def writes(seed, overlay, n_rows=80, n_keys=20):
    """Generate writes with even `seq` values, skewed so that about a third share one origin."""
    rng = random.Random(seed)
    node_ids = [node for node, _, _ in overlay] + ["ghost", "stranger"]
    origins = node_ids + [node_ids[7]] * (len(node_ids) // 2)
    return [
        (2 * i, rng.choice(origins), rng.choice(keys(n_keys)), f"v{i}")
        for i in range(n_rows)
    ]


def reads(seed, overlay, n_rows=120):
    """Generate reads with odd `seq` values."""
    return [
        (seq + 1, origin, key)
        for seq, origin, key, _ in writes(f"reads {seed}", overlay, n_rows, n_keys=24)
    ]


def tables(seed):
    """Generate rows for every standard table, keyed by table name."""
    rng = random.Random(seed)

    def generate_timestamp():
        return START + timedelta(
            days=rng.choice([0, 1, 8, 15, 22]), minutes=20 * rng.randrange(-4, 5)
        )

    def add_duplicates_and_shuffle(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    def inject_nulls(rows):
        return [
            (row[0], *(None if rng.random() < 0.05 else value for value in row[1:]))
            for row in rows
        ]

    def assign_line_numbers(lines):
        return list(zip(rng.sample(range(-50, 10_000), len(lines)), lines))

    graph, overlay = generate_edges(seed), nodes(seed)
    replicas = holdings(seed, overlay)
    node_ids = [node for node, _, _ in overlay] + ["ghost", None]
    vertices = [endpoint for edge in graph for endpoint in edge] + [77_777]
    declared_nodes = nodes(f"first {seed}") + nodes(f"second {seed}")[::2]
    requests = [
        (seq, origin, "STORE", f"{key}->{value}")
        for seq, origin, key, value in writes(seed, overlay)
    ]
    requests += [
        (seq, origin, "RETRIEVE", key) for seq, origin, key in reads(seed, overlay)
    ]
    requests += [
        (-1 - i, rng.choice(node_ids), "STORE", payload)
        for i, payload in enumerate(EDGE_CASE_PAYLOADS)
    ]
    requests += [
        (1000 + i, node, rng.choice(["GET_NEIGHBOURS"] * 3 + ["store"]), "a->b")
        for i, node in enumerate(node_ids)
    ]
    removal_candidates = [entry[:2] for entry in replicas] + [
        write[1:3] for write in writes(seed, overlay)
    ]
    return {
        "edge_lines": assign_line_numbers(
            [f"{src},{dst}" for src, dst in generate_edges(f"file {seed}")]
            + EDGE_CASE_CSV_LINES
        ),
        "graph_edges": graph,
        "edge_arrivals": add_duplicates_and_shuffle(
            [
                (i, *edge, generate_timestamp())
                for i, edge in enumerate(generate_edges(f"feed {seed}", 20))
            ]
        ),
        "cell_probes": add_duplicates_and_shuffle(
            [(rng.choice(vertices), rng.choice(vertices)) for _ in range(150)]
            + [(9999, 9999)]
        ),
        "overlay_lines": assign_line_numbers(
            [" ".join(map(str, (n, c, *peers))) for n, c, peers in declared_nodes]
            + EDGE_CASE_OVERLAY_LINES
        ),
        "overlay_nodes": overlay,
        "node_updates": add_duplicates_and_shuffle(
            inject_nulls(
                [
                    (i, rng.choice(node_ids[8:]), *row[1:])
                    for i, row in enumerate(declared_nodes)
                ]
            )
        ),
        "node_losses": add_duplicates_and_shuffle(
            [
                (rng.randrange(4), rng.choice(node_ids), generate_timestamp())
                for _ in range(12)
            ]
            + [(9, None, START)]
        ),
        "holdings": replicas,
        "requests": add_duplicates_and_shuffle(
            inject_nulls([(*request, generate_timestamp()) for request in requests])
        ),
        "key_removals": add_duplicates_and_shuffle(
            inject_nulls([(3 * i, *rng.choice(removal_candidates)) for i in range(60)])
        ),
    }


def write_tables(directory, rows_by_table):
    """Write every standard table to `directory` as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), schema),
            f"{directory}/{name}.parquet",
        )
    return directory
