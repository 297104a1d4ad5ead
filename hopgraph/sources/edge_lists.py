"""Read and write edge lists as headerless CSV or `(src,dst)` text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hopgraph.functions.formatting import format_edge
from hopgraph.functions.parsing import parse_edge_line
from hopgraph.sources.lines import fail_on_rejects, read_lines

LAYOUTS = ("csv", "text")


def scan_edge_list(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Parse each non-blank line of headerless CSV files into `(src, dst, rejected_line)`.

    A valid line starts with two integer fields; extra fields are ignored. A malformed line is returned
    unchanged as `rejected_line`, or fails the job if `strict`. Spark's CSV reader is not used because it
    would parse a missing ID as null and reject the extra fields.
    """
    src, dst = parse_edge_line(col("line"))
    is_valid = col("src").isNotNull() & col("dst").isNotNull()
    parsed = (
        read_lines(spark, path)
        .select("line", src.alias("src"), dst.alias("dst"))
        .select(
            when(is_valid, col("src")).alias("src"),
            when(is_valid, col("dst")).alias("dst"),
            when(~is_valid, col("line")).alias("rejected_line"),
        )
    )
    return fail_on_rejects(parsed, "edge line") if strict else parsed


def read_edge_list(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read `(src, dst)` edges from CSV files, keeping duplicates. Malformed lines are skipped unless `strict`."""
    parsed = scan_edge_list(spark, path, strict).select("src", "dst")
    return parsed if strict else parsed.dropna()


def write_edge_list(
    edges: DataFrame, path: str, layout: str = "csv", mode: str = "errorifexists"
) -> None:
    """Write edges as `src,dst` (layout `csv`) or `(src,dst)` (layout `text`), dropping those with a null endpoint."""
    edges = edges.select("src", "dst").dropna()
    if layout == "csv":
        edges.write.mode(mode).csv(path)
    elif layout == "text":
        edges.select(format_edge(col("src"), col("dst"))).write.mode(mode).text(path)
    else:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")


def read_pair_text(spark: SparkSession, path: str) -> DataFrame:
    """Read `(src, dst)` edges from files in the `text` layout."""
    endpoints = spark.read.text(path).selectExpr(
        "split(btrim(value, '()'), ',') AS ends"
    )
    return endpoints.selectExpr("bigint(ends[0]) AS src", "bigint(ends[1]) AS dst")
