"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is modelled as a Gaussian. Its covariance is shrunk toward the pooled covariance and toward a diagonal
(Friedman, "Regularized discriminant analysis", 1989), so that it stays invertible for small or degenerate classes.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from hopgraph.llm.batches import (
    to_code_points,
    map_characters,
    offsets_to_segment_ids,
    hash_ranges,
    mix64,
    split_words,
    text_udf,
)
from hopgraph.llm.documents import clean_utf8

# Size of the broadcast Bloom filter of labelled ids, in 64-bit words. Affects the cost of fitting, not the result.
FILTER_WORDS = 1 << 18
STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "logit_capitals",
    "logit_digits",
    "logit_punctuation",
    "logit_symbols",
    "logit_short_words",
    "logit_distinct_words",
    "logit_top_word",
    "logit_repeated_triples",
)
_LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _SPACE, _NEWLINE = _CLASSES = range(7)


@dataclass(frozen=True)
class ClassDensity:
    """Gaussian density of one class. Stores the inverse Cholesky factor so the covariance is factored only once."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> ClassDensity:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        """Return the log density plus the log prior, up to a constant shared by all classes."""
        squared_mahalanobis = np.square(
            (statistics - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier defined by the class densities of poor and good documents."""

    poor: ClassDensity
    good: ClassDensity

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `score`, the probability that the text is good, and `predicted`: 1 if `score >= threshold`, else 0.

        Only the text column is read. Statistics are smoothed, so empty text is scored like any other.
        """
        scored = docs.withColumn(
            "score", text_udf(self._chances, "double")(clean_utf8())
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def _chances(self, texts: pa.Array) -> pa.Array:
        statistics = _compute_statistics(texts)
        log_odds = self.good.log_density(statistics) - self.poor.log_density(statistics)
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> QualityModel:
    """Fit the model on all `docs` with a row in `labels(doc_id, quality)`, using moments aggregated in Spark.

    `pooling` and `shrinkage` are the weights of the pooled covariance and of the diagonal. Labels other than 0 and 1
    are ignored, duplicate labels count once, and a document with both labels belongs to both classes. If either class
    is empty, the model scores every text with the smoothed fraction of good labels.
    """
    n_features = len(STATISTICS)
    index_pairs = list(combinations_with_replacement(range(n_features), 2))
    labels = (
        labels.selectExpr("doc_id", "int(quality) AS quality")
        .filter("quality IN (0, 1)")
        .distinct()
    )
    # Compute the statistics before the join to avoid shuffling the text.
    features = _prefilter_labelled(docs, labels).select(
        "doc_id", text_statistics(clean_utf8()).alias("x")
    )
    labelled = features.join(labels, "doc_id")
    moments = labelled.groupBy("quality").agg(
        F.count("*"),
        expr(f"array({', '.join(f'avg(x[{i}])' for i in range(n_features))})"),
        expr(f"array({', '.join(f'avg(x[{i}] * x[{j}])' for i, j in index_pairs)})"),
    )
    counts = np.zeros(2)
    means = np.zeros((2, n_features))
    covariances = np.zeros((2, n_features, n_features))
    rows, columns = zip(*index_pairs)
    for label, count, mean, second_moments in moments.collect():
        counts[label], means[label] = count, mean
        covariances[label, rows, columns] = covariances[label, columns, rows] = (
            second_moments
        )
        covariances[label] -= np.outer(mean, mean)

    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel(
            *(
                ClassDensity.of(np.zeros(n_features), np.eye(n_features), prior)
                for prior in priors
            )
        )
    pooled_covariance = np.average(covariances, axis=0, weights=counts)
    covariances = (1 - pooling) * covariances + pooling * pooled_covariance
    covariances = (1 - shrinkage) * covariances + np.diag(
        shrinkage * pooled_covariance.diagonal() + 1e-6
    )
    return QualityModel(*map(ClassDensity.of, means, covariances, priors))


def _prefilter_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `(doc_id, text)` rows passing a single-hash Bloom filter of labelled ids, false positives included."""
    id_hash = xxhash64(col("doc_id").cast("string"))
    word_index = pmod(shiftright(id_hash, 6), lit(FILTER_WORDS)).alias("word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(id_hash, lit(64)).cast("int")
    )
    bloom_filter = labels.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    probed = docs.select("doc_id", "text", word_index).join(
        broadcast(bloom_filter), "word"
    )
    return probed.filter(col("bits").bitwiseAND(bit_mask) != 0).select("doc_id", "text")


def text_statistics(text: Column) -> Column:
    """Return the `STATISTICS` of a non-null text as an array column."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            len(STATISTICS) * np.arange(len(texts) + 1),
            _compute_statistics(texts).ravel(),
        )

    return text_udf(compute_batch, "array<double>")(text)


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    """Compute log sizes and smoothed logits of ratios, which are closer to Gaussian than the raw values."""
    n_texts = len(texts)
    code_points, offsets = to_code_points(texts.to_pylist())
    bin_ids = offsets_to_segment_ids(offsets) * len(_CLASSES) + map_characters(
        code_points, _character_class, np.uint8
    )
    char_counts = (
        np.bincount(bin_ids, minlength=n_texts * len(_CLASSES)).reshape(n_texts, -1).T
    )
    n_visible = char_counts[:_SPACE].sum(axis=0)

    words, offsets = split_words(texts)
    text_ids = offsets_to_segment_ids(offsets)
    n_words = np.diff(offsets)
    n_short = np.bincount(
        text_ids[pc.utf8_length(words).to_numpy() <= 3], minlength=n_texts
    )
    text_word_keys = text_ids << 32 | words.dictionary_encode().indices.to_numpy()
    unique_keys, key_counts = np.unique(text_word_keys, return_counts=True)
    n_top = np.zeros(n_texts, np.int64)
    np.maximum.at(n_top, unique_keys >> 32, key_counts)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigram_hashes = pa.array(
        hash_ranges(mix64(text_word_keys.view(np.uint64)), starts, starts + 3)
    )
    trigram_ids = trigram_hashes.dictionary_encode().indices.to_numpy()
    n_repeated = np.bincount(
        text_ids[starts[np.bincount(trigram_ids)[trigram_ids] > 1]], minlength=n_texts
    )

    def logit(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        # Smoothing stops a tiny ratio in a long text from producing an extreme value.
        ratio = count / np.maximum(total, 1)
        return np.log((ratio + 0.01) / (1.01 - ratio))

    return np.column_stack(
        [
            np.log1p(n_words),
            np.log((n_visible + 1) / (n_words + 1)),
            np.log((n_words + 1) / (char_counts[_NEWLINE] + 1)),
            *(
                logit(char_counts[char_class], n_visible)
                for char_class in (_CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL)
            ),
            *(
                logit(n, n_words)
                for n in (
                    n_short,
                    np.bincount(unique_keys >> 32, minlength=n_texts),
                    n_top,
                    n_repeated,
                )
            ),
        ]
    )


def _character_class(character: str) -> int:
    if character.isspace():
        return _NEWLINE if character == "\n" else _SPACE
    if character.isalpha():
        return _CAPITAL if character.isupper() else _LETTER
    if character.isdigit():
        return _DIGIT
    return _PUNCTUATION if character in ".,;:?'\"()-" else _SYMBOL
