"""Column expressions that parse edge lines, adjacency lines and `key->value` payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    get,
    octet_length,
    regexp_extract,
    split,
    when,
)

PAIR_SEPARATOR = "->"

# Matches the first two CSV fields. Each is a signed integer, optionally space-padded and enclosed in double quotes.
_EDGE_LINE_PATTERN = r'^("?) *([+-]?[0-9]+) *\1,("?) *([+-]?[0-9]+) *\3(?:,|\z)'
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def has_content(line: Column) -> Column:
    """Check whether a line contains anything other than spaces and tabs. Returns null for a null line."""
    return line.rlike(r"[^ \t]")


def parse_edge_line(line: Column) -> tuple[Column, Column]:
    """Parse a CSV edge line into `(src, dst)`. At least one is null if the line is malformed or an id overflows."""
    src, dst = (
        regexp_extract(line, _EDGE_LINE_PATTERN, group).try_cast("bigint")
        for group in (2, 4)
    )
    return src, dst


def words(line: Column) -> Column:
    """Split a line on spaces and tabs, dropping empty tokens."""
    return array_remove(split(line, r"[ \t]+"), "")


def parse_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer. Returns null for any other input."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def split_pair_fields(payload: Column) -> Column:
    """Split a payload on `->`. Returns null unless at least one field after the first is non-empty."""
    fields = split(payload, PAIR_SEPARATOR)
    return when(
        octet_length(array_join(fields, "")) > octet_length(get(fields, 0)), fields
    )
