"""Sequential, pure-Python reference implementations used to verify the Spark versions.

Nodes are `(node_id, capacity, neighbours)`, holdings `(node_id, key, value)`, writes `(seq, origin, key, value)`.
"""

import re
from collections import Counter, defaultdict
from functools import cache


def build_adjacency(edges):
    successors = defaultdict(set)
    for src, dst in edges:
        if src is not None and dst is not None:
            successors[src].add(dst)
            successors.setdefault(dst, set())
    return dict(successors)


def distances(successors, origin):
    """Return the hop count from `origin` to every reachable vertex, in breadth-first search (BFS) order."""
    hops, queue = {origin: 0}, [origin]
    for vertex in queue:
        for neighbour in successors.get(vertex, ()):
            if neighbour is not None and neighbour not in hops:
                hops[neighbour] = hops[vertex] + 1
                queue.append(neighbour)
    return hops


def walk_ends(successors, origin, length):
    frontier = {origin}
    for _ in range(length):
        frontier = {
            neighbour for vertex in frontier for neighbour in successors[vertex]
        }
    return frontier


def walk_pairs(edges, length):
    successors = build_adjacency(edges)
    return sorted(
        (src, dst) for src in successors for dst in walk_ends(successors, src, length)
    )


def communities(edges, iterations):
    """Return each vertex's label after label propagation."""
    adjacency = build_adjacency([*edges, *((dst, src) for src, dst in edges)])
    labels = {vertex: vertex for vertex in adjacency}
    for _ in range(iterations):
        votes = {
            vertex: Counter(labels[voter] for voter in adjacency[vertex] | {vertex})
            for vertex in adjacency
        }
        labels = {
            vertex: max(zip(counts.values(), counts))[1]
            for vertex, counts in votes.items()
        }
    return labels


def cut_nodes(nodes):
    """Yield `(node, n_components, n_disconnected, is_cut)` by removing each node and running BFS from its neighbours."""
    ids = {node for node, _, _ in nodes}
    links = [
        (node, peer)
        for node, _, peers in nodes
        for peer in peers
        if peer in ids and peer != node
    ]
    adjacency = build_adjacency([*links, *((dst, src) for src, dst in links)])
    for node in ids:
        pruned = adjacency | {node: ()}
        sizes = [
            len(component) - 1
            for component in {
                frozenset(distances(pruned, peer)) for peer in adjacency.get(node, ())
            }
        ]
        yield node, len(sizes), sum(sizes) - max(sizes, default=0), len(sizes) >= 2


def core_numbers(edges):
    """Yield `(vertex, degree, core_number)` by repeatedly removing a vertex of minimum remaining degree."""
    adjacency = build_adjacency([*edges, *((dst, src) for src, dst in edges)])
    remaining = {
        vertex: neighbours - {vertex} for vertex, neighbours in adjacency.items()
    }
    core = 0
    while remaining:
        vertex = min(remaining, key=lambda v: len(remaining[v]))
        core = max(core, len(remaining[vertex]))
        for neighbour in remaining.pop(vertex):
            remaining[neighbour].remove(vertex)
        yield vertex, len(adjacency[vertex] - {vertex}), core


def betweenness(edges):
    """Return `(vertex, betweenness)` pairs by summing over every `(src, via, dst)` with `via` on a shortest path."""
    successors = build_adjacency(edges)
    hops = {vertex: distances(successors, vertex) for vertex in successors}
    path_counts = {vertex: Counter([vertex]) for vertex in successors}
    centrality = dict.fromkeys(successors, 0.0)
    for src, hops_from_src in hops.items():
        for vertex in hops_from_src:
            next_level = [
                neighbour
                for neighbour in successors[vertex]
                if hops_from_src[neighbour] > hops_from_src[vertex]
            ]
            path_counts[src].update(dict.fromkeys(next_level, path_counts[src][vertex]))
    for src, hops_from_src in hops.items():
        for via in hops_from_src.keys() - {src}:
            for dst, remaining_hops in hops[via].items():
                if (
                    remaining_hops
                    and hops_from_src[via] + remaining_hops == hops_from_src[dst]
                ):
                    centrality[via] += (
                        path_counts[src][via]
                        * path_counts[via][dst]
                        / path_counts[src][dst]
                    )
    return centrality.items()


def assert_fewest_connecting_links(nodes, new_links):
    """Assert that `new_links` strongly connect the graph with the fewest links its source and sink components allow."""
    ids = {node for node, _, _ in nodes}
    links = [
        (node, peer)
        for node, _, peers in nodes
        for peer in [node, *peers]
        if peer in ids
    ]
    sink_source_counts = []
    for direction in (1, -1):
        before, after = (
            build_adjacency(link[::direction] for link in edges)
            for edges in (links, links + new_links)
        )
        assert all(distances(after, node).keys() == ids for node in sorted(ids)[:1])
        reach = {node: frozenset(distances(before, node)) for node in ids}
        sink_source_counts.append(
            len(
                {
                    reach[node]
                    for node in ids
                    if all(node in reach[other] for other in reach[node])
                }
            )
        )
    assert len(new_links) == (
        max(sink_source_counts)
        if any(reachable != ids for reachable in reach.values())
        else 0
    )


def nodes_from_lines(numbered_lines):
    nodes = {}
    for _, line in sorted(numbered_lines):
        fields = re.findall(r"[^ \t]+", line or "")
        if (
            len(fields) > 1
            and re.fullmatch(r"[+-]?[0-9]+", fields[1])
            and -(2**31) <= int(fields[1]) < 2**31
        ):
            nodes[fields[0]] = (fields[0], int(fields[1]), fields[2:])
    return list(nodes.values())


def parse_writes(requests):
    writes = {
        (seq, origin, *payload.split("->"))
        for seq, origin, payload in _filter_requests(requests, "STORE")
    }
    return sorted(write[:4] for write in writes if any(write[3:]))


def parse_reads(requests):
    return sorted(_filter_requests(requests, "RETRIEVE"))


def _filter_requests(requests, target_type):
    return {
        (seq, origin, payload)
        for seq, origin, message_type, payload, _ in requests
        if message_type == target_type and origin is not None and payload is not None
    }


class Store:
    """In-memory reference model of the key-value store. `entries[node][key]` holds `(value, last_seq)`."""

    def __init__(self, nodes, holdings=()):
        self.capacity = {node: capacity for node, capacity, _ in nodes}
        self.links = {node: neighbours for node, _, neighbours in nodes}
        self.entries = defaultdict(dict)
        self.filled_by = {}
        for node, key, value in holdings:
            self.entries[node][key] = (value, None)
        self.queue_order = cache(lambda origin: distances(self.links, origin))
        self.by_distance = cache(
            lambda origin: sorted(
                (h, node) for node, h in self.queue_order(origin).items()
            )
        )

    def room(self, node):
        return max(self.capacity.get(node, 0), 0) - len(self.entries[node])

    def put(self, seq, node, key, value):
        is_new = key not in self.entries[node]
        if is_new and self.room(node) <= 0:
            return False
        self.entries[node][key] = (value, seq)
        if is_new and self.room(node) == 0:
            self.filled_by[node] = seq
        return True

    def replicate(self, seq, origin, key, value, copies=5, max_hops=None):
        """Replicate a write to the nearest nodes that accept it and return `(seq, node, key, value, hops)` per replica."""
        replicas = []
        for hops, node in self.by_distance(origin):
            if len(replicas) == copies or (max_hops is not None and hops > max_hops):
                break
            if self.put(seq, node, key, value):
                replicas.append((seq, node, key, value, hops))
        return replicas

    def replicate_in_turn(self, seq, origin, key, value, copies=5):
        """Replicate by BFS in declared neighbour order. Return the accepting nodes and the number of peers contacted."""
        holders, n_contacted = [], -1
        for node in self.queue_order(origin):
            if len(holders) < copies:
                n_contacted += 1
                holders += [node] * self.put(seq, node, key, value)
        return holders, n_contacted

    def replicate_all(self, writes, **options):
        return [
            replica
            for write in sorted(writes)
            for replica in self.replicate(*write, **options)
        ]

    def nearest(self, origin, key):
        """Look up the nearest replica of `key` and return `(found, value, holder, hops)`."""
        for hops, node in self.by_distance(origin):
            if key in self.entries[node]:
                return True, self.entries[node][key][0], node, hops
        return False, None, None, None

    def ask_in_turn(self, origin, key):
        """Look up `key` by BFS in declared neighbour order and return `(found, value, holder, hops, n_contacted)`."""
        for n_contacted, (node, hops) in enumerate(self.queue_order(origin).items()):
            if key in self.entries[node]:
                return True, self.entries[node][key][0], node, hops, n_contacted
        return False, None, None, None, n_contacted

    def apply_log(self, writes, removals):
        """Apply local writes and `(seq, node, key)` removals, and return the rejected writes."""
        rejected = []
        for change in sorted(
            {*writes, *(r for r in removals if None not in r)},
            key=lambda c: (c[0], -len(c)),
        ):
            if len(change) == 3:
                self.entries[change[1]].pop(change[2], None)
            elif not self.put(*change):
                rejected.append(change)
        return rejected

    def lose(self, nodes):
        for node in nodes:
            self.entries.pop(node, None)

    def repair(self, copies=5):
        """Repair under-replicated keys and return `(key, node, value, source, hops)` for each new replica."""
        new_replicas = []
        for key, holders in sorted(self.holders().items()):
            source = min(holders)
            n_missing = copies - len(holders)
            value = self.entries[source][key][0]
            for hops, node in self.by_distance(source):
                if (
                    n_missing > 0
                    and node not in holders
                    and self.put(None, node, key, value)
                ):
                    new_replicas.append((key, node, value, source, hops))
                    n_missing -= 1
        return new_replicas

    def holders(self):
        holders = defaultdict(set)
        for node, key, *_ in self.rows():
            holders[key].add(node)
        return holders

    def rows(self):
        """Return `(node, key, value, last_seq)` for every entry."""
        return [
            (node, key, *entry)
            for node, entries in self.entries.items()
            for key, entry in entries.items()
        ]


def assert_complete_rebalance(nodes, holdings, moves):
    """Assert that every `(from_node, key, to_node, hops)` move is valid and that no valid move remains."""
    before = Store(nodes, holdings)
    after = Store(nodes, holdings)
    for source, key, target, hops in moves:
        assert before.queue_order(source)[target] == hops
        assert (
            before.room(target) > 0
            and after.room(source) < 0
            and key not in after.entries[target]
        )
        assert after.put(None, target, key, after.entries[source].pop(key)[0])
    for source in [node for node in after.entries if after.room(node) < 0]:
        for target in after.queue_order(source):
            assert (
                after.room(target) <= 0
                or after.entries[source].keys() <= after.entries[target].keys()
            )
    return after
