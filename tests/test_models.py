"""Tests for held-out model accuracy and the absence of temporal data leakage."""

import json
import random

import pytest
from pyspark.sql.functions import col

from hopgraph.jobs import learning
from hopgraph.models import embeddings
from hopgraph.plans import estimates
from hopgraph.plans.inputs import load_tables
from tests.expectations import verify
from tests.helpers import Tables, area_under_roc, tuples


@pytest.fixture(scope="module")
def tables(data_dir):
    return Tables(data_dir / "sf0.01")


def read_report(output_dir):
    return json.loads(next((output_dir / "report").glob("part-*")).read_text())


def collect_by_key(predictions):
    return {row[:-1]: row[-1] for row in tuples(predictions)}


def test_link_prediction_ranks_future_edges_higher_without_leakage(
    spark, tables, tmp_path
):
    scores = estimates.link_prediction(spark, tables.path, str(tmp_path / "all"))
    verify(estimates.link_prediction, tables, scores.toArrow())
    report = read_report(tmp_path / "all")
    assert report["n_positive"] >= 100 and report["area_under_roc"] >= 0.62

    edges, pairs, arrivals = load_tables(
        spark, tables.path, "graph_edges", "cell_probes", "edge_arrivals"
    )
    history = arrivals.filter(col("seen_at") < estimates.LINK_PREDICTION_CUTOFF)
    leak_free = learning.predict_links(
        edges, pairs, history, estimates.LINK_PREDICTION_CUTOFF, str(tmp_path / "early")
    )
    assert collect_by_key(leak_free) == pytest.approx(collect_by_key(scores))


def test_forecast_beats_previous_week_baseline_without_leakage(spark, tables, tmp_path):
    forecasts = estimates.write_demand_forecast(
        spark, tables.path, str(tmp_path / "all")
    )
    verify(estimates.write_demand_forecast, tables, forecasts.toArrow())
    report = read_report(tmp_path / "all")
    assert (
        report["n_writes"] >= 500
        and report["model_error"] <= 0.95 * report["previous_week_error"]
    )

    nodes, requests = load_tables(spark, tables.path, "overlay_nodes", "requests")
    history = requests.filter(col("sent_at") < estimates.FORECAST_WEEK)
    leak_free = learning.forecast_writes(
        nodes, history, estimates.FORECAST_WEEK, str(tmp_path / "early")
    )
    assert collect_by_key(leak_free) == collect_by_key(forecasts)


def test_embeddings_separate_held_out_edges_from_cross_community_pairs(graph):
    rng = random.Random(0)
    intra_edges = list(
        {
            (50 * c + rng.randrange(20), 50 * c + rng.randrange(20))
            for c in range(30)
            for _ in range(70)
        }
    )
    rng.shuffle(intra_edges)
    held_out = intra_edges[:200]
    train_edges = intra_edges[200:]
    hub_edges = [(src, -1) for src, _ in train_edges[::3]]
    cross_pairs = [
        (src, (dst + 50 * rng.randint(1, 29)) % 1500) for src, dst in held_out
    ]

    vectors = embeddings.vertex_embeddings(graph(train_edges + hub_edges))
    similarity = collect_by_key(
        embeddings.pair_similarity(vectors, graph(held_out + cross_pairs))
    )
    pos_scores, neg_scores = (
        [similarity[pair] for pair in pairs if pair in similarity]
        for pairs in (held_out, cross_pairs)
    )
    assert area_under_roc(pos_scores, neg_scores) > 0.95
