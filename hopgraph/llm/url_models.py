"""Character-level variable-order Markov models of accepted and rejected URLs, using built-in Spark functions.

Each order is interpolated with the next lower order using Witten-Bell smoothing. The models back off from rare
contexts, so the effective order varies by position. See Begleiter, El-Yaniv and Yona, "On prediction using
variable order Markov models", 2004.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    left,
    lit,
    lower,
    regexp_extract_all,
    right,
    translate,
    try_divide,
    when,
)

from hopgraph.llm.documents import materialise_table
from hopgraph.scratch import release

CLASSES = ("accepted", "rejected")
# Below order 0, both models back off to a uniform distribution over this many characters.
ALPHABET_SIZE = 256
# Broadcast the ratios of up to this many of the most frequent n-grams. The rest use a regular join.
MAX_BROADCAST_NGRAMS = 100_000
_START, _END = "\x02", "\x03"


def ngrams(url: Column, max_order: int) -> Column:
    """Return an n-gram for each character of `url` and for the end marker, with `max_order` characters of context.

    The URL is lowercased and every digit is replaced with 0.
    """
    symbols = concat(
        lit(_START * max_order), translate(lower(url), "123456789", "0" * 9), lit(_END)
    )
    return regexp_extract_all(symbols, lit(f"(?s)(?=(.{{{max_order + 1}}}))."), 1)


@dataclass(frozen=True)
class MarkovModels:
    """The accepted and rejected URL models, stored as `counts(gram, accepted, rejected)` of their `ngrams`.

    A model uses a context only if it occurs at least `min_context` times in that model's training data.
    """

    counts: DataFrame
    max_order: int
    min_context: int

    def log_ratios(self, urls: DataFrame) -> DataFrame:
        """Score `urls(key, url)` and return a materialised `(key, log_ratio)` table.

        `log_ratio` is the log-likelihood ratio of the rejected model to the accepted model, in nats per character.
        Rows with the same `key` must have the same `url`.
        """
        grams = urls.select(
            "key", explode(ngrams(col("url"), self.max_order)).alias("gram")
        )
        ratios = self._gram_ratios(
            grams.groupBy("gram").agg(count("*").alias("n_uses"))
        )
        frequent_grams = (
            ratios.orderBy(desc("n_uses"), "gram")
            .limit(MAX_BROADCAST_NGRAMS)
            .select("gram", "ratio")
        )
        # Pre-aggregate the frequent n-grams into one row per URL, with a placeholder join key that matches no n-gram.
        join_key = expr(
            f"if(ratio IS NULL, gram, concat(repeat('#', {self.max_order + 1}), hash(key))) AS gram"
        )
        partial_sums = (
            grams.join(broadcast(frequent_grams), "gram", "left")
            .groupBy("key", join_key)
            .agg(F.sum("ratio").alias("known"), count("*").alias("n"))
        )
        mean = expr("sum(coalesce(known, n * ratio)) / sum(n) / 1e9 AS log_ratio")
        result = materialise_table(
            partial_sums.join(ratios, "gram", "left").groupBy("key").agg(mean)
        )
        release(ratios)
        return result

    def _gram_ratios(self, query_grams: DataFrame) -> DataFrame:
        """Materialise `query_grams(gram, n_uses)` with the log `ratio` of each n-gram's last character.

        Ratios are scaled by 1e9 and stored as integers so that sums are exact. Every window partition and join key has
        at most one row per character of the alphabet.
        """
        totals = [
            coalesce(F.sum(name), lit(0)).alias(name) for name in (*CLASSES, "n_uses")
        ]
        max_order_counts = materialise_table(
            self.counts.unionByName(query_grams, allowMissingColumns=True)
            .groupBy("gram")
            .agg(*totals)
        )
        lower_order = None
        for order in range(self.max_order + 1):
            grams = max_order_counts.groupBy(
                right("gram", lit(order + 1)).alias("gram")
            ).agg(*totals)
            if lower_order is None:
                grams = grams.withColumns(
                    {f"below_{name}": lit(1 / ALPHABET_SIZE) for name in CLASSES}
                )
            else:
                grams = grams.join(
                    lower_order, right("gram", lit(order)) == col("suffix")
                )
            grams = grams.select(
                "gram",
                "n_uses",
                *(self._chance(name, order).alias(name) for name in CLASSES),
            )
            lower_order = grams.selectExpr(
                "gram AS suffix", *(f"{name} AS below_{name}" for name in CLASSES)
            )
        ratio = "bigint(round(1e9 * ln(rejected / accepted))) AS ratio"
        ratios = materialise_table(
            grams.filter("n_uses > 0").selectExpr("gram", "n_uses", ratio)
        )
        release(max_order_counts)
        return ratios

    def _chance(self, label: str, order: int) -> Column:
        window = Window.partitionBy(left("gram", lit(order)))
        backoff_prob = col(f"below_{label}")
        context_count = F.sum(label).over(window)
        n_continuations = count_if(col(label) > 0).over(window)
        interpolated = try_divide(
            col(label) + n_continuations * backoff_prob, context_count + n_continuations
        )
        return when(context_count >= self.min_context, interpolated).otherwise(
            backoff_prob
        )
