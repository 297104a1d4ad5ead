"""Input loading and output path resolution for the named queries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hopgraph.scratch import new_scratch_path, get_shared_folder
from hopgraph.sources.lines import write_lines
from hopgraph.sources.tables import read_table


def load_tables(
    spark: SparkSession, tables_dir: str, *table_names: str
) -> list[DataFrame]:
    """Load the named Parquet tables from `tables_dir`."""
    return [
        read_table(spark, f"{tables_dir}/{name}.parquet", name) for name in table_names
    ]


def restore_text_files(spark: SparkSession, tables_dir: str, table_name: str) -> str:
    """Restore the original text files from a table of archived lines and return their directory."""
    path = new_scratch_path(spark)
    write_lines(*load_tables(spark, tables_dir, table_name), path)
    return path


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    """Return `output` if set, otherwise a unique path in the shared checkpoint directory."""
    return output or f"{get_shared_folder(spark)}/hopgraph-output/{uuid.uuid4().hex}"
