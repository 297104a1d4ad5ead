"""Sample documents that resemble a target dataset, using importance resampling on hashed n-grams.

The corpus and the target are each modelled as a distribution over n-gram buckets. A document's weight is its
log-likelihood ratio between the two. Adding Gumbel noise and taking the top k scores samples without replacement, in
proportion to the likelihood ratio. See Xie et al., "Data selection for language models via importance resampling", 2023.

Weights and scores are integers in thousandths of a nat, so sums do not depend on aggregation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    expr,
    floor,
    lit,
    log,
    sha2,
    substring,
)

from hopgraph.llm.batches import make_struct_array, slice_by_bytes, text_udf
from hopgraph.llm.documents import (
    join_on_doc_key,
    doc_key,
    materialise_table,
    clean_utf8,
    with_struct_fields,
)
from hopgraph.llm.ngram_table import NgramTable
from hopgraph.operators.ordering import add_row_index
from hopgraph.scratch import release

UNITS_PER_NAT = 1000
# Bytes of text per `NgramTable`, chosen so that the table fits in a CPU core's cache.
TABLE_BYTES = 1 << 18


@dataclass(frozen=True)
class ImportanceWeights:
    """Per-bucket target-to-corpus log-likelihood ratios (`gains`) for n-grams of up to `max_words` words."""

    gains: np.ndarray
    max_words: int

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Add `n_words`, `n_features` and `weight`, computed over the full text. All are 0 for text without words."""
        weight_udf = text_udf(
            partial(_compute_weights, self.gains, self.max_words),
            "n_words long, n_features long, weight long",
        )
        return with_struct_fields(docs, weight_udf(clean_utf8()))

    def resample(
        self,
        docs: DataFrame,
        share: float | Fraction,
        min_words: int = 20,
        seed: int = 42,
    ) -> DataFrame:
        """Add the `weigh` columns, the noisy `score`, and a 1-based `rank` for the sampled documents.

        Samples the fraction `share` of documents with at least `min_words` words, rounding the count down; all others
        get a null rank. Ties go to the smaller `doc_id`. The noise depends only on `seed` and the id, with a null id
        treated as an empty string. Duplicate rows count as one document and get the same rank. Ranks are assigned per
        range partition rather than in a single task.
        """
        if not 0 <= share <= 1:
            raise ValueError("share must lie between 0 and 1")
        weighted = self.weigh(
            docs.select(doc_key().alias("doc"), _gumbel(seed).alias("noise"), "text")
        )
        scored = materialise_table(
            weighted.withColumn("score", expr("weight + noise"))
            .drop("text", "noise")
            .distinct()
        )
        candidates = scored.filter(col("n_words") >= min_words).selectExpr(
            "doc", "-score AS deficit"
        )
        sample_size = math.floor(Fraction(str(share)) * candidates.count())
        sampled = add_row_index(candidates, "n_ahead", "deficit", "doc").filter(
            col("n_ahead") < sample_size
        )
        ranked = materialise_table(
            scored.join(sampled.selectExpr("doc", "n_ahead + 1 AS rank"), "doc", "left")
        )
        release(scored)
        return join_on_doc_key(docs, ranked)


def fit_importance_weights(
    docs: DataFrame, target: DataFrame, max_words: int = 3, n_buckets: int = 10_000
) -> ImportanceWeights:
    """Fit weights from add-one smoothed n-gram counts over the full `text` of every row in `docs` and `target`.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An n-gram's bucket comes from the
    CRC-32 of its space-joined words. Rows are not deduplicated. A table without words yields the uniform distribution.
    """
    if max_words < 1 or n_buckets < 1:
        raise ValueError("max_words and n_buckets must be at least 1")
    corpus_counts, target_counts = (
        _count_buckets(df, max_words, n_buckets) + 1 for df in (docs, target)
    )
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return ImportanceWeights(
        np.array([math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]),
        max_words,
    )


def _count_buckets(df: DataFrame, max_words: int, n_buckets: int) -> np.ndarray:
    count_fn = partial(_count_partition, max_words, n_buckets)
    partial_counts = df.select(clean_utf8().alias("text")).mapInArrow(
        count_fn, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _count_partition(
    max_words: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_buckets, np.int64)
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], TABLE_BYTES):
            counts += NgramTable(
                batch["text"][chunk], max_words, n_buckets
            ).bucket_counts()
    yield pa.record_batch({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})


def _compute_weights(gains: np.ndarray, max_words: int, texts: pa.Array) -> pa.Array:
    tables = (
        NgramTable(texts[chunk], max_words, len(gains))
        for chunk in slice_by_bytes(texts, TABLE_BYTES)
    )
    return pa.concat_arrays(
        make_struct_array(
            n_words=table.n_words,
            n_features=np.diff(table.offsets),
            weight=table.totals(gains),
        )
        for table in tables
    )


def _gumbel(seed: int) -> Column:
    hash_key = concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit("")))
    uniform = (
        conv(substring(sha2(hash_key, 256), 1, 8), 16, 10).cast("double") + 0.5
    ) / 2.0**32
    return floor(-UNITS_PER_NAT * log(-log(uniform)))
