"""Column expressions that format edges, neighbour lists and stores as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    map_entries,
    sort_array,
    transform,
)

from hopgraph.functions.parsing import PAIR_SEPARATOR


def format_edge(src: Column, dst: Column) -> Column:
    """Format an edge as `(src,dst)`."""
    return concat(lit("("), src.cast("string"), lit(","), dst.cast("string"), lit(")"))


def join_with_spaces(ids: Column) -> Column:
    """Join the non-null elements of an array with single spaces, preserving order."""
    return array_join(ids.cast("array<string>"), " ")


def format_map(map_col: Column) -> Column:
    """Format a map as `key->value, key->value`, sorted by key."""
    entries = sort_array(map_entries(map_col))
    return array_join(
        transform(entries, lambda e: concat(e["key"], lit(PAIR_SEPARATOR), e["value"])),
        ", ",
    )
