"""Allow or block URLs by rule, falling back to a classifier for URLs that match no rule.

Two character-level models are trained on URLs labelled by the rules or the caller; see `url_models`. Their
per-character log-likelihood ratio is converted to a probability by a logistic curve fitted on held-out URLs (Platt,
"Probabilistic outputs for support vector machines", 1999). No Python code runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exp,
    explode,
    expr,
    lit,
    md5,
    pmod,
    regexp_extract,
    translate,
    unhex,
    when,
    xxhash64,
)

from hopgraph.llm.documents import materialise_table, temp_column_name, clean_utf8
from hopgraph.llm.url_models import MarkovModels, ngrams
from hopgraph.scratch import release

ALLOW, BLOCK = "allow", "block"
CALIBRATION_FOLDS = 5
# Bin width in nats for calibrating log ratios. Their range does not grow with the URLs, so there are few bins.
RATIO_STEP = 0.005
_HOST_AND_PATH_PATTERN = "://([^/?#]*+)([^?#]*+)"


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`. `host` must be lowercase."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule's verdict is {ALLOW!r} or {BLOCK!r}")

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlFilter:
    """URL `rules` with optional fallback `models` for unmatched URLs, calibrated by `slope` and `offset`."""

    rules: Sequence[UrlRule]
    models: MarkovModels | None = None
    slope: float = 1.0
    offset: float = 0.0

    def judge(self, pages: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Classify each `url`, adding the `apply_rules` columns and the full URL's `log_ratio` and `block_chance`.

        If no rule matches, the `verdict` is to block when `block_chance` exceeds `threshold`. Without models, both
        scores are null and unmatched URLs are allowed. Null URLs are treated as empty. Duplicate URLs are scored once.
        """
        classified = apply_rules(pages, self.rules).drop("log_ratio")
        if self.models is None:
            classified = classified.withColumn("log_ratio", lit(None).cast("double"))
        else:
            key = temp_column_name()
            urls = pages.select(clean_utf8("url").alias("url")).distinct()
            ratios = self.models.log_ratios(urls.withColumn("key", _key()))
            classified = (
                classified.withColumn(key, _key())
                .join(ratios.withColumnRenamed("key", key), key, "left")
                .drop(key)
            )
        probability = 1 / (1 + exp(-self.slope * col("log_ratio") - self.offset))
        verdict = coalesce(
            "verdict", when(probability > threshold, BLOCK).otherwise(ALLOW)
        )
        return classified.withColumns({"block_chance": probability, "verdict": verdict})


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the `host` and `path` of each `url`, and the longest matching `rule` and its `verdict` (null if unmatched).

    The host follows the first "://", with ASCII letters lowercased. The path excludes the query and fragment. Both are
    empty if the URL is null or has no "://". Ties on rule length prefer block rules, then the first rule listed.
    """
    host, path = (
        regexp_extract(clean_utf8("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    url_columns = {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }
    dotted_host = concat(lit("."), "host")
    null_string = lit(None).cast("string")
    rules = sorted(rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK))
    conditions = [
        (
            rule,
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
        )
        for rule in rules
    ]
    rule_columns = {
        "rule": coalesce(
            *(when(is_match, str(rule)) for rule, is_match in conditions), null_string
        ),
        "verdict": coalesce(
            *(when(is_match, rule.verdict) for rule, is_match in conditions),
            null_string,
        ),
    }
    return pages.withColumns(url_columns).withColumns(rule_columns)


def fit_url_filter(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    labels: DataFrame | None = None,
    max_order: int = 4,
    min_context: int = 3,
) -> UrlFilter:
    """Train a filter on each distinct `url` in `pages` that matches a rule, plus optional `labels(url, verdict)`.

    Contexts have up to `max_order` characters and need at least `min_context` occurrences. Calibration uses a 20%
    holdout, scored by models trained on the rest; the final models use all examples. If either class is missing, the
    filter has no models.
    """
    if max_order < 0 or min_context < 1:
        raise ValueError(
            "max_order must not be negative, and min_context must be at least 1"
        )
    examples = apply_rules(pages.select("url"), rules).select("url", "verdict")
    if labels is not None:
        examples = examples.union(labels.select("url", "verdict"))
    examples = materialise_table(
        examples.filter(col("verdict").isin(ALLOW, BLOCK))
        .select(
            clean_utf8("url").alias("url"),
            (col("verdict") == BLOCK).alias("is_blocked"),
        )
        .distinct()
        .withColumn("held_back", pmod(xxhash64("url"), lit(CALIBRATION_FOLDS)) == 0)
    )
    class_aggs = expr("count_if(NOT is_blocked) AS accepted"), expr(
        "count_if(is_blocked) AS rejected"
    )
    if not all(examples.agg(*class_aggs).first()):
        release(examples)
        return UrlFilter(rules)
    grams = examples.withColumn("gram", explode(ngrams(col("url"), max_order)))
    counts = materialise_table(grams.groupBy("gram", "held_back").agg(*class_aggs))
    holdout = examples.filter("held_back").withColumn("key", _key())
    ratios = MarkovModels(
        counts.filter("NOT held_back"), max_order, min_context
    ).log_ratios(holdout)
    histogram = (
        holdout.join(ratios, "key")
        .groupBy(F.round(col("log_ratio") / RATIO_STEP))
        .agg(*class_aggs)
        .collect()
    )
    release(examples, ratios)
    bins, n_accepted, n_rejected = np.array(sorted(histogram), float).reshape(-1, 3).T
    calibration = fit_platt_scaling(RATIO_STEP * bins, n_accepted, n_rejected)
    return UrlFilter(rules, MarkovModels(counts, max_order, min_context), *calibration)


def fit_platt_scaling(
    ratios: np.ndarray, n_accepted: np.ndarray, n_rejected: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and offset of the rejection log-odds, given the per-class URL counts for each of the `ratios`.

    Label smoothing keeps the slope finite even if the classes are perfectly separable. If a class is missing or the
    fitted slope is not positive, returns the identity calibration, which uses the ratio directly as the log-odds.
    """
    if not (n_accepted.any() and n_rejected.any()):
        return 1.0, 0.0
    n = n_accepted + n_rejected
    targets = n_rejected * (1 - 1 / (n_rejected.sum() + 2)) + n_accepted / (
        n_accepted.sum() + 2
    )
    features, params = np.column_stack([ratios, np.ones_like(ratios)]), np.zeros(2)

    def log_loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        return np.sum(n * np.logaddexp(0, log_odds) - targets * log_odds)

    for _ in range(50):
        probabilities = np.exp(-np.logaddexp(0, -features @ params))
        hessian = features.T * (
            n * probabilities * (1 - probabilities)
        ) @ features + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(
            hessian, features.T @ (targets - n * probabilities)
        )
        params = min(
            (params + newton_step / 2**halvings for halvings in range(10)), key=log_loss
        )
    return tuple(params.tolist()) if params[0] > 0 else (1.0, 0.0)


def _key() -> Column:
    """Hash the URL into a join key, so that a long URL is not copied into each of its n-gram rows."""
    return unhex(md5(clean_utf8("url")))
