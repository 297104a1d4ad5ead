"""Tests for predicate pushdown and column pruning in physical plans."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from hopgraph.cli import QUERIES


@pytest.fixture
def plans_of(spark, data_dir, capsys, monkeypatch):
    """Run a named query and return the physical plans of every table it writes and of its result."""
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain("formatted")
        write_parquet(writer, *args, **options)

    def capture_plans(query_name):
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        QUERIES[query_name](spark, str(data_dir / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return capture_plans


def test_scan_pushes_down_message_type_filter_and_prunes_columns(plans_of):
    plans = plans_of("parse_pairs")
    assert "EqualTo(message_type,STORE)" in plans
    assert "ReadSchema: struct<seq:bigint,message_type:string,payload:string>" in plans


@pytest.mark.parametrize("name", ["free_capacity", "incident_impact", "key_coverage"])
def test_key_only_queries_prune_value_column(plans_of, name):
    assert not re.search("ReadSchema: .*entry_value", plans_of(name))
