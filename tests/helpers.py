"""Test helpers for comparing results and reading a directory of tables without Spark."""

import math
from collections import Counter
from datetime import datetime
from functools import cached_property
from typing import NamedTuple
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopgraph.sources.folders import Folder
from hopgraph.sources.tables import SCHEMAS
from tests import brute_force

WRITES_SCHEMA = "seq bigint, origin string, entry_key string, entry_value string"
READS_SCHEMA = "seq bigint, origin string, entry_key string"


def arrow_table(rows, schema):
    """Build an Arrow table from tuples. Naive timestamps are treated as UTC."""
    schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def tuples(table):
    """Return the rows of a DataFrame or Arrow table as tuples, with timestamps as naive UTC."""
    table = table.toArrow() if hasattr(table, "toArrow") else table
    columns = (column.to_pylist() for column in table.columns)
    return [
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in zip(*columns)
    ]


def assert_same_rows(actual, expected):
    """Compare rows as multisets so that duplicates are detected. Floats are compared with a tolerance."""
    actual = actual if isinstance(actual, list) else tuples(actual)
    actual_counts, expected_counts = (
        Counter(tuple(_to_hashable(value) for value in row) for row in rows)
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted(rows.elements(), key=_non_float_key)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(missing) and all(
        map(_close, extra, missing)
    ), f"{len(extra)} unexpected rows such as {extra[:3]}; {len(missing)} missing such as {missing[:3]}"


def _to_hashable(value):
    return tuple(value) if isinstance(value, list) else value


def _non_float_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def _close(row, other):
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(row, other, strict=True)
    )


def largest_partition_share(df):
    sizes = Counter(
        row[-1] for row in tuples(df.withColumn("partition", spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


def make_ring_edges(size):
    return [(vertex, (vertex + 1) % size) for vertex in range(size)]


def make_star_overlay(n_leaves):
    """Build a star overlay with bidirectional links between a hub and the leaves "0", "1", and so on."""
    leaves = [str(leaf) for leaf in range(n_leaves)]
    return [("hub", 1, leaves), *((leaf, 1, ["hub"]) for leaf in leaves)]


class TableWriteStats(NamedTuple):
    """Columns, physical plan, total row count and maximum rows per task for a table write."""

    columns: list
    plan: str
    n_rows: int
    most_in_a_task: int


def fail_first_write(path_part):
    """Return a context manager that fails the first write to a table whose path contains `path_part`."""
    original_write_table = Folder.write_table
    failures = [OSError("made-up disk failure")]

    def flaky_write(folder, df, **options):
        if path_part in folder.path and failures:
            raise failures.pop()
        return original_write_table(folder, df, **options)

    return mock.patch.object(Folder, "write_table", flaky_write)


def area_under_roc(positive_scores, negative_scores):
    ranks = pd.Series([*positive_scores, *negative_scores]).rank()
    n = len(positive_scores)
    return (ranks[:n].sum() - n * (n + 1) / 2) / n / len(negative_scores)


class Tables:
    """DuckDB views over a directory of the standard tables. `tables["name"]` returns a table's rows."""

    def __init__(self, path):
        self.path = str(path)
        self.db = duckdb.connect()
        for name in SCHEMAS:
            self.db.read_parquet(f"{path}/{name}.parquet").create_view(name)

    def __getitem__(self, name):
        return tuples(self.db.table(name).to_arrow_table())

    @cached_property
    def successors(self):
        return brute_force.build_adjacency(self["graph_edges"])

    @cached_property
    def probes(self):
        return {pair for pair in self["cell_probes"] if None not in pair}

    @cached_property
    def writes(self):
        return brute_force.parse_writes(self["requests"])

    @cached_property
    def reads(self):
        return brute_force.parse_reads(self["requests"])

    @cached_property
    def lost_nodes(self):
        return {node for _, node, _ in self["node_losses"]}

    def store(self):
        """Build a reference store from the registered overlay nodes and their holdings."""
        return brute_force.Store(self["overlay_nodes"], self["holdings"])

    def empty_store(self):
        """Build an empty reference store from the overlay in the adjacency file."""
        return brute_force.Store(brute_force.nodes_from_lines(self["overlay_lines"]))
