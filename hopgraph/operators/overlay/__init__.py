"""Operators on an overlay network of storage nodes, represented as `nodes(node_id, capacity, neighbours)`.

Each non-null neighbour is a directed link. An id without a row is unregistered: it has no capacity or outgoing
links, but it can be reached, be queried and store entries. Hops measure the shortest-path distance between two ids.
"""
