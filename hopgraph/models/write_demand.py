"""Forecast next week's write count for each node."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, expr

from hopgraph.functions.time import period_index

WEEK = timedelta(days=7)
HISTORY_WEEKS = 3
FEATURES = ["level", "swing"]


def weekly_counts(
    nodes: DataFrame,
    writes: DataFrame,
    target_week: datetime,
    history_weeks: int = HISTORY_WEEKS,
) -> DataFrame:
    """Aggregate `writes(origin, sent_at)` into `(node_id, history, actual)` for each node.

    `history` holds the weekly write counts before `target_week`, most recent first. `actual` is the count for
    the week starting at `target_week`, and is used only to evaluate forecasts.
    """
    if history_weeks < 2:
        raise ValueError("history_weeks must be at least 2")
    week = period_index(col("sent_at"), WEEK, start=target_week)
    writes_by_week = writes.select(col("origin").alias("node_id"), week.alias("week"))
    history = array(
        *(count_if(col("week") == -lag) for lag in range(1, history_weeks + 1))
    )
    counts = writes_by_week.groupBy("node_id").agg(
        history.alias("history"), expr("count_if(week = 0) AS actual")
    )
    return nodes.join(counts, "node_id", "left").selectExpr(
        "node_id",
        f"coalesce(history, array_repeat(0L, {history_weeks})) AS history",
        "coalesce(actual, 0L) AS actual",
    )


def _with_features(counts: DataFrame) -> DataFrame:
    """Add `level`, the mean of `history`, and `swing`, the latest week's deviation from that mean."""
    level = expr("aggregate(history, 0D, (total, n) -> total + n) / size(history)")
    return counts.withColumns({"level": level, "swing": col("history")[0] - level})


def fit(counts: DataFrame) -> PipelineModel:
    """Fit a linear regression that predicts the latest week of `history` from the preceding weeks.

    The variance of a count grows with its level, so rows use inverse-variance weights; otherwise the busiest
    node would dominate the fit.
    """
    lagged = counts.selectExpr(
        "double(history[0]) AS label", "slice(history, 2, size(history)) AS history"
    )
    examples = _with_features(lagged).selectExpr(
        "label", *FEATURES, "1 / (1 + level) AS weight"
    )
    # Three low-weight examples with label = level act as a prior, keeping the fit defined with little or no history.
    prior = counts.sparkSession.sql(
        "VALUES (0D, 0D, 0D, 0.1D), (1D, 1D, 0D, 0.1D), (1D, 1D, 1D, 0.1D)"
    )
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(weightCol="weight", solver="normal"),
    ]
    return Pipeline(stages=stages).fit(examples.union(prior))


def forecast(model: PipelineModel, counts: DataFrame) -> DataFrame:
    """Add `forecast`: the median of a Poisson distribution with the predicted mean, which minimises absolute error."""
    predicted = model.transform(_with_features(counts))
    return predicted.selectExpr(
        *counts.columns, "double(greatest(floor(prediction + 1 / 3), 0)) AS forecast"
    )


def evaluate_forecasts(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the total write count and the total absolute errors of the model and a naive previous-week baseline."""
    totals = forecasts.selectExpr(
        "sum(actual) AS n_writes",
        "sum(abs(actual - forecast)) AS model_error",
        "sum(abs(actual - history[0])) AS previous_week_error",
    )
    return totals.first().asDict()
