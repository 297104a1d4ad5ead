import json
import os
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from hopgraph.operators import ordering, skew
from hopgraph.operators.graph import sliced_edges
from hopgraph.session import get_session
from hopgraph.sources.tables import SCHEMAS
from tests.helpers import TableWriteStats, arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "hopgraph-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tune the JVM for thousands of small jobs, each of which generates new code.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xmn1500m",
            "spark.sql.shuffle.partitions": "8",
            # Use a fractional-hour UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and either a schema or a table name in `SCHEMAS`."""

    def create_df(rows, schema):
        schema = SCHEMAS.get(schema, schema)
        return spark.createDataFrame(arrow_table(rows, schema), schema)

    return create_df


@pytest.fixture(scope="session")
def graph(frame):
    """Return a factory that builds an edge DataFrame from `(src, dst)` tuples."""
    return lambda edges: frame(edges, "graph_edges")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL config for the duration of one test."""
    originals = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            originals.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in originals.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Force large-table code paths on small inputs: disable broadcasts and partition coalescing, and split groups."""
    monkeypatch.setattr(ordering, "LARGE_GROUP", 10)
    monkeypatch.setattr(sliced_edges, "EDGES_PER_SLICE", 2)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(skew, "SMALL_TABLE", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def written(monkeypatch):
    """Return a list that collects a `TableWriteStats` for every Parquet table written during the test."""
    write_stats = []
    write_parquet = DataFrameWriter.parquet

    def write_and_record_stats(writer, path, **options):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        write_parquet(writer, path, **options)
        row_counts = [
            pq.read_metadata(file).num_rows
            for file in Path(path).rglob("part-*.parquet")
        ]
        write_stats.append(
            TableWriteStats(
                writer._df.columns, plan, sum(row_counts), max(row_counts, default=0)
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_stats)
    return write_stats


@pytest.fixture
def stages(spark, settings, tmp_path_factory):
    """Force large-table query plans and return a context manager that captures task metrics.

    On exit, the yielded list holds the number of rows written by each task, grouped by stage.
    """
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    jvm, sc = spark._jvm, spark._jsc.sc()

    @contextmanager
    def capture_task_metrics():
        log_dir = tmp_path_factory.mktemp("events")
        row_counts = []
        conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener_args = (
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *listener_args, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield row_counts
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        by_stage = defaultdict(list)
        for line in (log_dir / "events").read_text().splitlines():
            if line.startswith(
                '{"Event":"SparkListenerTaskEnd"'
            ) and "Task Metrics" in (event := json.loads(line)):
                shuffle, output = (
                    event["Task Metrics"][name]
                    for name in ("Shuffle Write Metrics", "Output Metrics")
                )
                by_stage[event["Stage ID"]].append(
                    shuffle["Shuffle Records Written"] + output["Records Written"]
                )
        row_counts += by_stage.values()

    return capture_task_metrics
