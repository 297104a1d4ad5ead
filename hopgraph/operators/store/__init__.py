"""Operators on key-value entries stored on the nodes of an overlay.

`holdings(node_id, entry_key, entry_value)` has one row per replica and is unique on node and key.
`writes(seq, origin, entry_key, entry_value)` and `reads(seq, origin, entry_key)` are unique on `seq`,
the sequence number that orders the operations.
"""

# A key must survive the loss of any four nodes, so it is replicated to five.
TOLERATED_LOSSES = 4
REPLICATION_FACTOR = TOLERATED_LOSSES + 1

ENTRY_KEY_COLUMNS = ["node_id", "entry_key"]
