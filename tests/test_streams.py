"""Tests for streams under duplicate and out-of-order input, failures and restarts."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, input_file_name

from hopgraph.functions.formatting import join_with_spaces
from hopgraph.plans import streams
from hopgraph.sources.tables import SCHEMAS
from hopgraph.streaming.graph import TimedWalkStream, VertexCountStream
from hopgraph.streaming.monitors import (
    LossAlertStream,
    NodeRegistryStream,
    ReadHitRateStream,
)
from hopgraph.streaming.writes import QuotaUpsertStream, ReplicatedStoreStream
from tests import made_up
from tests.expectations import verify
from tests.helpers import Tables, arrow_table, assert_same_rows, fail_first_write


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return Tables(
        made_up.write_tables(tmp_path_factory.mktemp("tables"), made_up.tables(seed=11))
    )


@pytest.fixture
def deliver(tmp_path):
    """Write rows to a new file in the input directory and run a stream on all available input."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_process(stream, rows):
        if rows:
            pq.write_table(
                arrow_table(rows, SCHEMAS[stream.source]),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        stream.catch_up(str(input_dir))

    return write_and_process


@pytest.fixture
def bumpy_run(spark, frame, tables, tmp_path, deliver):
    """Stream a table in three batches with duplicates, with a restart and an optional write failure in the second."""

    def run_stream(
        stream_cls, *static_tables, failing_table=None, in_order=False, **options
    ):
        def create_stream():
            return stream_cls(
                spark,
                str(tmp_path / "out"),
                *(frame(tables[name], name) for name in static_tables),
                **options,
            )

        rng = random.Random(0)
        rows = tables[stream_cls.source]
        rows = (
            sorted(rows, key=lambda row: row[0])
            if in_order
            else rng.sample(rows, len(rows))
        )
        batch_size = len(rows) // 3
        deliver(create_stream(), rows[:batch_size])
        second_batch = rows[batch_size : 2 * batch_size] + rows[:batch_size:2]
        if failing_table:
            with fail_first_write(f"/{failing_table}/changes"), pytest.raises(
                StreamingQueryException, match="disk"
            ):
                deliver(create_stream(), second_batch)
        stream = create_stream()
        deliver(stream, [] if failing_table else second_batch)
        deliver(stream, rows[2 * batch_size :] + rows[::3])
        return stream

    return run_stream


def test_timed_walks_with_salting(bumpy_run, tables):
    verify(
        streams.stream_timed_walks,
        tables,
        bumpy_run(TimedWalkStream, slices=3).result().toArrow(),
    )


def test_timed_walks_recover_from_failed_batch_without_state_store(
    bumpy_run, tables, tmp_path
):
    verify(
        streams.stream_timed_walks,
        tables,
        bumpy_run(TimedWalkStream, failing_table="arrivals").result().toArrow(),
    )
    assert not list(tmp_path.glob("out/checkpoint/state/*"))


def test_timed_walks_with_bounded_lateness(spark, tmp_path, deliver):
    stream = TimedWalkStream(spark, str(tmp_path / "out"), lateness="1 day")
    hours = [made_up.START + timedelta(hours=n) for n in range(100)]
    deliver(
        stream, [(1, 10, 11, hours[0]), (2, 20, 21, hours[80]), (3, 30, 31, hours[99])]
    )
    deliver(
        stream, [(4, 11, 12, hours[1]), (5, 21, 22, hours[81]), (2, 20, 21, hours[80])]
    )
    assert_same_rows(stream.result(), [(2, 5, 20, 21, 22, hours[81])])


def test_daily_counts(bumpy_run, tables):
    verify(
        streams.stream_vertex_count,
        tables,
        bumpy_run(VertexCountStream, failing_table="days").result().toArrow(),
    )


def test_node_registry(bumpy_run, tables, spark, tmp_path):
    nodes = bumpy_run(NodeRegistryStream, failing_table="nodes").result()
    verify(
        streams.stream_node_registry,
        tables,
        nodes.withColumn("neighbours", join_with_spaces(col("neighbours"))).toArrow(),
    )
    invalid_ids = {(row[0],) for row in tables["node_updates"] if None in row[1:3]}
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")).select("update_id"),
        invalid_ids,
    )


def test_read_hit_rate(bumpy_run, tables):
    stream = bumpy_run(
        ReadHitRateStream, "overlay_nodes", "holdings", failing_table="hours"
    )
    verify(streams.stream_read_hit_rate, tables, stream.result().toArrow())


def test_loss_alerts(bumpy_run, tables):
    stream = bumpy_run(LossAlertStream, "holdings", failing_table="alerts")
    verify(streams.stream_loss_alerts, tables, stream.result().toArrow())


def test_quota_upsert(bumpy_run, tables, spark, tmp_path):
    stream = bumpy_run(
        QuotaUpsertStream,
        "overlay_nodes",
        "holdings",
        failing_table="holdings",
        in_order=True,
    )
    verify(streams.stream_quota_upsert, tables, stream.result().toArrow())
    rejected = spark.read.parquet(str(tmp_path / "out/refused")).drop("batch")
    assert_same_rows(rejected, tables.store().apply_log(tables.writes, []))
    invalid_seqs = {row[0] for row in tables["requests"] if row[2] == "STORE"} - {
        write[0] for write in tables.writes
    }
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")).select("seq"),
        zip(invalid_seqs),
    )


def test_out_of_order_write_fails_batch_and_leaves_state_unchanged(
    spark, frame, tmp_path, deliver
):
    nodes = frame([("a", 1, [])], "overlay_nodes")
    empty_holdings = frame([], "holdings")
    stream = QuotaUpsertStream(spark, str(tmp_path / "out"), nodes, empty_holdings)
    deliver(stream, [(2, "a", "STORE", "k->newer", None)])
    with pytest.raises(StreamingQueryException, match="seq 1 is out of order"):
        deliver(
            stream,
            [(1, "a", "STORE", "k->older", None), (3, "a", "STORE", "k->newest", None)],
        )
    assert_same_rows(stream.result(), [("a", "k", "newer", 2)])


@pytest.mark.parametrize("kind", [QuotaUpsertStream, ReplicatedStoreStream])
def test_multi_file_input_is_fully_stored_and_cannot_be_split_into_batches(
    spark, frame, tmp_path, kind
):
    input_dir = str(tmp_path / "inbox")
    rows = [(seq, "a", "STORE", f"k{seq}->v", None) for seq in range(100)]
    frame(rows, "requests").repartition(2).write.parquet(input_dir)
    stream = kind(
        spark,
        str(tmp_path / "out"),
        frame([("a", 100, [])], "overlay_nodes"),
        frame([], "holdings"),
    )
    with pytest.raises(ValueError, match="files_per_batch"):
        stream.catch_up(input_dir, files_per_batch=1)
    stream.catch_up(input_dir)
    assert stream.result().count() == 100


def test_timed_walks_for_hot_vertex_and_hour_are_spread_across_tasks(
    spark, tmp_path, deliver
):
    stream = TimedWalkStream(spark, str(tmp_path / "out"))
    deliver(
        stream,
        [(n, n * (n % 2), n * (1 - n % 2), made_up.START) for n in range(1, 201)],
    )
    rows_per_file = [
        count
        for _, count in stream.result().groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 100 * 100 and max(rows_per_file) < 0.4 * sum(
        rows_per_file
    )


def test_replicated_store(bumpy_run, tables, spark, tmp_path):
    stream = bumpy_run(
        ReplicatedStoreStream,
        "overlay_nodes",
        "holdings",
        failing_table="room",
        in_order=True,
    )
    verify(streams.stream_replicated_store, tables, stream.result().toArrow())
    store = tables.store()
    responses = spark.read.parquet(str(tmp_path / "out/responses")).selectExpr(
        "seq", "response = 'STORE_SUCCESS'"
    )
    assert_same_rows(
        responses,
        [(write[0], len(store.replicate(*write)) == 5) for write in tables.writes],
    )
