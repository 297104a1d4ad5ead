"""Common table expressions (CTEs) and SQL fragments shared by several queries."""

from __future__ import annotations


def edge_set_sql(table: str) -> str:
    return f"(SELECT DISTINCT src, dst FROM {table} WHERE src IS NOT NULL AND dst IS NOT NULL)"


def walks_sql(edges: str, prefix: str, length: int) -> str:
    """Build CTEs `<prefix>1` to `<prefix><length>` of the pairs connected by walks of each length over `edges`."""
    multi_hop_ctes = (
        f"{prefix}{n} AS (SELECT DISTINCT w.src, e.dst FROM {prefix}{n - 1} w JOIN {edges} e ON e.src = w.dst)"
        for n in range(2, length + 1)
    )
    return ",\n".join([f"{prefix}1 AS (SELECT src, dst FROM {edges})", *multi_hop_ctes])


def reach_sql(nodes: str, name: str = "reach", more_origins: str = "") -> str:
    """Build a recursive CTE `<name>(origin, node_id, hops)` of BFS distances from `nodes` and `more_origins`."""
    return f"""
{name}_links AS (SELECT node_id AS src, unnest(neighbours) AS dst FROM {nodes}),
{name}(origin, node_id, hops) USING KEY (origin, node_id) AS (
    SELECT node_id, node_id, 0 FROM (SELECT node_id FROM {nodes} {more_origins}) WHERE node_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT r.origin, l.dst, r.hops + 1
    FROM {name} r JOIN {name}_links l ON l.src = r.node_id AND l.dst IS NOT NULL
    ANTI JOIN recurring.{name} seen ON seen.origin = r.origin AND seen.node_id = l.dst
)"""


def nearest_sql(holdings: str, name: str = "nearest") -> str:
    """Build a CTE `<name>(seq, holder, hops, entry_value)` of each read's nearest reachable replica in `holdings`.

    Requires the `reads` and `reach` CTEs. Reads with no reachable replica are omitted.
    """
    return f"""
{name} AS (
    SELECT seq, node_id AS holder, hops, entry_value
    FROM reads JOIN reach USING (origin) JOIN {holdings} USING (node_id, entry_key)
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY hops, node_id) = 1
)"""


EDGES = f"edges AS {edge_set_sql('graph_edges')}"
VERTICES = "vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)"
REQUEST_ORIGINS = "UNION SELECT origin FROM requests"
REQUEST_REACH = reach_sql("overlay_nodes", more_origins=REQUEST_ORIGINS)
NEIGHBOUR_TEXT = "coalesce(array_to_string(neighbours, ' '), '')"

READS = """
reads AS (
    SELECT DISTINCT seq, origin, payload AS entry_key, sent_at FROM requests
    WHERE message_type = 'RETRIEVE' AND origin IS NOT NULL AND payload IS NOT NULL
)"""

PAIRS = """
pairs AS (
    SELECT seq, origin, fields, coalesce(len(list_filter(fields[2:], lambda f: f <> '')) > 0, false) AS valid
    FROM (SELECT DISTINCT seq, origin, string_split(payload, '->') AS fields FROM requests WHERE message_type = 'STORE')
)"""

WRITES = f"""{PAIRS},
writes AS (
    SELECT seq, origin, fields[1] AS entry_key, fields[2] AS entry_value FROM pairs WHERE valid AND origin IS NOT NULL
)"""

ROOM = """
room AS (
    SELECT node_id, count(entry_key) AS used, greatest(capacity - count(entry_key), 0) AS free
    FROM overlay_nodes LEFT JOIN holdings USING (node_id) GROUP BY node_id, capacity
)"""

# CTEs for replica placement (`replicas`), entry history (`versions`) and the final holdings (`replicated`). A write's
# placement depends only on earlier writes, so iterating all writes to a fixed point matches sequential processing.
REPLICAS = f"""{REQUEST_REACH}, {WRITES}, {ROOM},
candidates AS MATERIALIZED (
    SELECT seq, node_id, entry_key, hops, coalesce(free, 0) AS n_free, holdings.entry_value IS NOT NULL AS held
    FROM writes JOIN reach USING (origin) LEFT JOIN room USING (node_id) LEFT JOIN holdings USING (node_id, entry_key)
    WHERE held OR n_free > 0
),
passes(pass, seq, node_id, entry_key, hops, held) AS (
    SELECT 0, NULL::BIGINT, NULL::VARCHAR, NULL::VARCHAR, NULL::INTEGER, true
    UNION ALL (
        WITH brought AS (
            SELECT node_id, entry_key, min(seq) AS since, rank() OVER (PARTITION BY node_id ORDER BY min(seq)) AS slot
            FROM passes WHERE NOT held GROUP BY node_id, entry_key
        ), chosen AS (
            SELECT c.seq, c.node_id, c.entry_key, c.hops, c.held
            FROM candidates c LEFT JOIN brought own ON own.node_id = c.node_id AND own.entry_key = c.entry_key
            LEFT JOIN brought filler ON filler.node_id = c.node_id AND filler.slot = c.n_free
            WHERE c.held OR own.slot <= c.n_free OR filler.since IS NULL OR c.seq <= filler.since
            QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY c.hops, c.node_id) <= 5
        )
        SELECT (SELECT max(pass) + 1 FROM passes), * FROM chosen
        WHERE (SELECT list((seq, node_id) ORDER BY seq, node_id) FROM chosen)
              IS DISTINCT FROM (SELECT list((seq, node_id) ORDER BY seq, node_id) FROM passes)
    )
),
replicas AS (
    SELECT seq, node_id, entry_key, entry_value, hops,
           NOT held AND seq = min(seq) OVER (PARTITION BY node_id, entry_key) AS is_new
    FROM (FROM passes QUALIFY pass = max(pass) OVER ()) JOIN writes USING (seq, entry_key)
),
versions AS (
    SELECT node_id, entry_key, entry_value, seq AS since FROM replicas
    UNION ALL SELECT node_id, entry_key, entry_value, NULL FROM holdings
),
replicated AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY node_id, entry_key ORDER BY since DESC NULLS LAST) = 1
)"""

SURVIVORS = (
    "survivors AS (SELECT * FROM holdings ANTI JOIN node_losses USING (node_id))"
)

WINNING_UPDATES = """
winners AS (
    SELECT *, count(*) OVER (PARTITION BY node_id) AS n_updates
    FROM (SELECT DISTINCT * FROM node_updates WHERE node_id IS NOT NULL AND capacity IS NOT NULL)
    QUALIFY update_id = max(update_id) OVER (PARTITION BY node_id)
)"""

# One row per written (node, key), flagging whether the node stores the key before (`held`) and after (`kept`).
LOCAL_TARGETS = f"""{WRITES}, {ROOM},
written AS (
    SELECT origin AS node_id, entry_key, min(seq) AS first_seq, max(seq) AS last_seq,
           arg_max(entry_value, seq) AS last_value
    FROM writes GROUP BY ALL
),
targets AS (
    SELECT written.*, entry_value IS NOT NULL AS held,
           held OR row_number() OVER (PARTITION BY node_id, held ORDER BY first_seq) <= coalesce(free, 0) AS kept
    FROM written LEFT JOIN holdings USING (node_id, entry_key) LEFT JOIN room USING (node_id)
)"""
