"""Queries on graph structure: vertices, connectivity and centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopgraph.jobs import graph
from hopgraph.operators.graph import (
    basics,
    betweenness,
    communities,
    components,
    cores,
    cycles,
    random_walks,
)
from hopgraph.plans.inputs import load_tables, resolve_output_path
from hopgraph.plans.shared_sql import EDGES, VERTICES
from hopgraph.plans.walks import CLOSURE

_ARCS = "arcs AS (FROM edges WHERE src <> dst)"
_ADJACENT = "adjacent AS (FROM arcs UNION SELECT dst, src FROM arcs)"


def vertices(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct vertices."""
    return basics.vertices(*load_tables(spark, tables, "graph_edges"))


VERTICES_SQL = f"WITH {EDGES}, {VERTICES} SELECT id FROM vertices"


def count_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """Return the exact vertex count."""
    return basics.count_vertices(*load_tables(spark, tables, "graph_edges"))


COUNT_VERTICES_SQL = (
    f"WITH {EDGES}, {VERTICES} SELECT count(*) AS n_vertices FROM vertices"
)


def dense_vertex_ids(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the edges with their vertices mapped to dense IDs from 0 to N-1."""
    return graph.renumber_graph(
        *load_tables(spark, tables, "graph_edges"), resolve_output_path(spark, output)
    )


DENSE_VERTEX_IDS_SQL = f"""
WITH {EDGES}, {VERTICES}, mapping AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS dense FROM vertices)
SELECT src, dst, s.dense AS dense_src, d.dense AS dense_dst
FROM edges JOIN mapping s ON s.id = src JOIN mapping d ON d.id = dst"""


def vertex_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each vertex's in- and out-degree, count the two-hop walks through it, and label sources and sinks."""
    return basics.vertex_degrees(*load_tables(spark, tables, "graph_edges"))


VERTEX_DEGREES_SQL = f"""
WITH {EDGES}, {VERTICES},
degrees AS (
    SELECT id, (SELECT count(*) FROM edges WHERE dst = id) AS in_degree,
           (SELECT count(*) FROM edges WHERE src = id) AS out_degree
    FROM vertices
)
SELECT *, in_degree * out_degree AS walks_through,
       if(in_degree = 0, 'source', if(out_degree = 0, 'sink', 'inner')) AS kind
FROM degrees"""


def short_cycle_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the directed cycles of length two, three and four through each vertex."""
    return cycles.short_cycle_counts(*load_tables(spark, tables, "graph_edges"))


SHORT_CYCLE_COUNTS_SQL = f"""
WITH {EDGES}, {_ARCS},
paths AS (SELECT a.src, a.dst AS via, b.dst FROM arcs a JOIN arcs b ON b.src = a.dst),
rings AS (
    SELECT src AS id, 2 AS length FROM paths WHERE src = dst
    UNION ALL SELECT p.src, 3 FROM paths p JOIN arcs a ON a.src = p.dst AND a.dst = p.src
    UNION ALL SELECT p.src, 4 FROM paths p JOIN paths q ON q.src = p.dst AND q.dst = p.src
              WHERE p.src <> p.dst AND p.via <> q.via
)
SELECT id, count(*) FILTER (length = 2) AS rings_two, count(*) FILTER (length = 3) AS rings_three,
       count(*) FILTER (length = 4) AS rings_four
FROM rings GROUP BY id"""


def triangle_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each vertex's triangle count and clustering coefficient, ignoring edge direction."""
    return cycles.triangle_counts(*load_tables(spark, tables, "graph_edges"))


TRIANGLE_COUNTS_SQL = f"""
WITH {EDGES}, {_ARCS}, {_ADJACENT}, rising AS (FROM adjacent WHERE src < dst),
corners AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS id
    FROM rising a JOIN rising b ON b.src = a.dst SEMI JOIN rising c ON c.src = a.src AND c.dst = b.dst
),
degrees AS (SELECT src AS id, count(*) AS n_adjacent FROM adjacent GROUP BY src)
SELECT degrees.id, n_adjacent, count(corners.id) AS n_triangles,
       if(n_adjacent = 1, 0, n_triangles / (n_adjacent * (n_adjacent - 1) / 2)) AS clustering
FROM degrees LEFT JOIN corners ON corners.id = degrees.id GROUP BY degrees.id, n_adjacent"""


def weak_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find the weakly connected components of the graph."""
    return components.weak_components(*load_tables(spark, tables, "graph_edges"))


WEAK_COMPONENTS_SQL = f"""
WITH RECURSIVE {EDGES}, {VERTICES}, {_ARCS}, {_ADJACENT},
labels(id, component) USING KEY (id) AS (
    SELECT id, id FROM vertices
    UNION ALL
    SELECT dst, min(labels.component)
    FROM labels JOIN adjacent ON src = labels.id JOIN recurring.labels known ON known.id = dst
    WHERE labels.component < known.component GROUP BY dst
)
SELECT id, component, count(*) OVER (PARTITION BY component) AS n_members FROM labels"""


def strong_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find the strongly connected components of the graph."""
    return components.strong_components(*load_tables(spark, tables, "graph_edges"))


STRONG_COMPONENTS_SQL = f"""
WITH RECURSIVE {EDGES}, {VERTICES}, {CLOSURE},
mutual AS ((FROM closure INTERSECT SELECT dst, src FROM closure) UNION SELECT id, id FROM vertices),
members AS (SELECT src AS id, min(dst) AS component FROM mutual GROUP BY src),
leaky AS (
    SELECT s.component FROM edges JOIN members s ON s.id = src JOIN members d ON d.id = dst
    WHERE s.component <> d.component
)
SELECT id, component, count(*) OVER (PARTITION BY component) AS n_members, component NOT IN (FROM leaky) AS closed
FROM members"""


def vertex_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each vertex's PageRank score using 20 iterations."""
    return random_walks.compute_pagerank(*load_tables(spark, tables, "graph_edges"))


VERTEX_RANK_SQL = f"""
WITH RECURSIVE {EDGES}, {VERTICES},
shares AS (SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM edges),
moves AS (FROM shares UNION ALL SELECT id, id, 0 FROM vertices),
scores(step, id, score) AS (
    SELECT 0, id, 1 / count(*) OVER () FROM vertices
    UNION ALL
    SELECT step + 1, dst, 0.85 * received + (1 - 0.85 * sum(received) OVER ()) / count(*) OVER ()
    FROM (SELECT step, dst, sum(score * share) AS received
          FROM scores JOIN moves ON src = id WHERE step < 20 GROUP BY ALL)
)
SELECT id, score FROM scores WHERE step = 20"""


def vertex_communities(
    spark: SparkSession, tables: str, iterations: int = 10
) -> DataFrame:
    """Detect communities using label propagation."""
    return communities.vertex_communities(
        *load_tables(spark, tables, "graph_edges"), iterations
    )


def vertex_core_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each vertex's neighbour count and core number (k-core decomposition)."""
    return cores.core_numbers(*load_tables(spark, tables, "graph_edges"))


def vertex_betweenness(
    spark: SparkSession, tables: str, n_batches: int = 1
) -> DataFrame:
    """Compute each vertex's betweenness centrality."""
    return betweenness.betweenness(
        *load_tables(spark, tables, "graph_edges"), n_batches
    )
