"""Predict which candidate pairs will become edges, based on the short walks between their endpoints."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from hopgraph.operators.graph.basics import adjacent_pairs, distinct_edges
from hopgraph.operators.skew import join_from_smaller_side
from hopgraph.scratch import materialize

WALK_FEATURES = {
    "walks_ahead": "count_if(src_out AND dst_in)",
    "walks_back": "count_if(src_in AND dst_out)",
    "shared_successors": "count_if(src_out AND dst_out)",
    "shared_predecessors": "count_if(src_in AND dst_in)",
}
DEGREE_FEATURES = ["src_out_degree", "src_in_degree", "dst_out_degree", "dst_in_degree"]
COUNT_COLUMNS = [*WALK_FEATURES, *DEGREE_FEATURES]
FLAG_COLUMNS = [*COUNT_COLUMNS, "edge_back", "equal_ends"]
FEATURES = [
    *(f"log_{name}" for name in COUNT_COLUMNS),
    *(f"has_{name}" for name in FLAG_COLUMNS),
]
REGULARISATION = 0.01


def candidate_features(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return `(src, dst, <FEATURES>)` for the distinct `pairs` that are not already edges."""
    adjacency = materialize(adjacent_pairs(edges))
    degrees = materialize(
        adjacency.groupBy("id").agg(
            count_if("forth").alias("out_degree"), count_if("back").alias("in_degree")
        )
    )
    candidates = materialize(
        distinct_edges(pairs)
        .join(
            adjacency.toDF("src", "dst", "is_edge", "edge_back"), ["src", "dst"], "left"
        )
        .filter("is_edge IS NOT TRUE")
        .selectExpr(
            "src", "dst", "int(edge_back) AS edge_back", "int(src = dst) AS equal_ends"
        )
    )
    src_neighbours = adjacency.toDF("src", "via", "src_out", "src_in")
    dst_neighbours = adjacency.toDF("dst", "via", "dst_out", "dst_in")
    walk_counts = (
        join_from_smaller_side(
            candidates.filter("src != dst").select("src", "dst"),
            src_neighbours,
            dst_neighbours,
        )
        .groupBy("src", "dst")
        .agg(
            *(
                expr(count_expr).alias(name)
                for name, count_expr in WALK_FEATURES.items()
            )
        )
    )
    features = candidates.join(walk_counts, ["src", "dst"], "left")
    for endpoint in ("src", "dst"):
        features = features.join(
            degrees.toDF(endpoint, f"{endpoint}_out_degree", f"{endpoint}_in_degree"),
            endpoint,
            "left",
        )
    return features.selectExpr(
        "src",
        "dst",
        *(f"log1p(coalesce({name}, 0)) AS log_{name}" for name in COUNT_COLUMNS),
        *(f"if({name} > 0, 1D, 0D) AS has_{name}" for name in FLAG_COLUMNS),
    )


def fit(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression to `candidate_features` with a boolean `label`."""
    # One all-zero example per class acts as a weak prior, keeping the fit well-defined when a class is missing.
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "id", *("0D" for _ in FEATURES)
    )
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(regParam=REGULARISATION, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        examples.selectExpr("double(label) AS label", *FEATURES).union(prior)
    )


def score_candidates(model: PipelineModel, candidates: DataFrame) -> DataFrame:
    """Add `score`, the predicted link probability from 0 to 1, to the output of `candidate_features`."""
    return model.transform(candidates).select(
        *candidates.columns, vector_to_array("probability")[1].alias("score")
    )


def evaluate_ranking(scored: DataFrame) -> dict[str, float | None]:
    """Return the class counts and ROC AUC for rows with a `score` and a boolean `label`."""
    n_positive, n_negative = scored.selectExpr(
        "count_if(label)", "count_if(NOT label)"
    ).first()
    auc = None
    if n_positive and n_negative:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        auc = evaluator.evaluate(scored.selectExpr("score", "double(label) AS label"))
    return {"n_positive": n_positive, "n_negative": n_negative, "area_under_roc": auc}
