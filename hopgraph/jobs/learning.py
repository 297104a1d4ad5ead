"""Jobs that train and save a model, predict with the saved model and report evaluation metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from hopgraph.models import link_prediction, write_demand
from hopgraph.operators.store import messages
from hopgraph.scratch import materialize, scope
from hopgraph.sources.folders import Folder


@scope()
def predict_links(
    edges: DataFrame, pairs: DataFrame, arrivals: DataFrame, cut: datetime, output: str
) -> DataFrame:
    """Train a link prediction model on edge arrivals before the cutoff, and write `scores` for the remaining pairs.

    Arrivals at or after `cut` are used only for the evaluation `report`. Returns `(src, dst, score)`.
    """
    folder = Folder(edges.sparkSession, output)
    first_seen = arrivals.groupBy("src", "dst").agg(F.min("seen_at").alias("seen_at"))
    candidates = materialize(
        link_prediction.candidate_features(edges, pairs).join(
            first_seen, ["src", "dst"], "left"
        )
    )
    seen_before_cutoff = coalesce(col("seen_at") < lit(cut), lit(False))
    model = _save_and_reload(
        link_prediction.fit(candidates.withColumn("label", seen_before_cutoff)), folder
    )
    scored = link_prediction.score_candidates(
        model, candidates.filter(~seen_before_cutoff)
    )
    metrics = link_prediction.evaluate_ranking(
        scored.withColumn("label", isnotnull("seen_at"))
    )
    (folder / "report").write_report(**metrics)
    return (folder / "scores").write_table(scored.select("src", "dst", "score"))


@scope()
def forecast_writes(
    nodes: DataFrame,
    requests: DataFrame,
    target_week: datetime,
    output: str,
    history_weeks: int = write_demand.HISTORY_WEEKS,
) -> DataFrame:
    """Forecast each node's write count for the seven days starting at `target_week`, and write `forecasts`.

    Writes at or after `target_week` are used only for the evaluation `report`. Returns `(node_id, forecast)`.
    """
    folder = Folder(nodes.sparkSession, output)
    writes = messages.writes(requests, "sent_at")
    counts = materialize(
        write_demand.weekly_counts(nodes, writes, target_week, history_weeks)
    )
    forecasts = write_demand.forecast(
        _save_and_reload(write_demand.fit(counts), folder), counts
    )
    (folder / "report").write_report(**write_demand.evaluate_forecasts(forecasts))
    return (folder / "forecasts").write_table(forecasts.select("node_id", "forecast"))


def _save_and_reload(model: PipelineModel, folder: Folder) -> PipelineModel:
    path = (folder / "model").claim()
    model.write().overwrite().save(path)
    return PipelineModel.load(path)
