"""Compact summaries of read traffic and of stored keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from hopgraph.operators.ordering import rank_within_groups
from hopgraph.operators.skew import fan_out_join, join_summary
from hopgraph.operators.store import ENTRY_KEY_COLUMNS
from hopgraph.operators.store.messages import RETRIEVE, filter_by_type
from hopgraph.scratch import materialize

# Counters per reportable key. This keeps the sketch's error below 5% of the reporting threshold.
COUNTERS_PER_HOT_KEY = 60
SKETCH_MERGE_GROUPS = 256

# Four keys per 64-bit word and six bits per key give a false positive rate of about 0.5%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6


def approx_hot_keys(requests: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return `(entry_key, n_reads)` for the keys with at least `min_share` of all RETRIEVE rows, duplicates included.

    Keys down to 0.8 times that share may also be returned, and the error in `n_reads` is under a tenth of that
    share. A single pass builds fixed-size frequent-item sketches, so no key is shuffled.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError("min_share must be from 0.0001 to 1")
    n_counters = math.ceil(COUNTERS_PER_HOT_KEY / min_share)
    n_reportable = math.ceil(1 / (0.8 * min_share))
    return (
        filter_by_type(requests, RETRIEVE)
        .filter("payload IS NOT NULL")
        .withColumn("merge_group", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(payload, {n_counters}) AS sketch"),
            count("*").alias("n_rows"),
        )
        .groupBy(expr("n_rows > 0"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
            F.sum("n_rows").alias("n_rows"),
        )
        .selectExpr(
            "n_rows",
            f"inline(approx_top_k_estimate(sketch, {n_reportable})) AS (entry_key, n_reads)",
        )
        .filter(col("n_reads") >= 0.9 * min_share * col("n_rows"))
        .drop("n_rows")
    )


def key_filter(holdings: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter `(n_words, word, bits)` of the stored keys, using two bytes of bitmap per key.

    The filter is a table with one row per 64-bit word, so it does not have to fit on one machine.
    """
    n_keys = holdings.agg(approx_count_distinct("entry_key")).first()[0]
    n_words = lit(n_keys // KEYS_PER_WORD + 1).cast("bigint")
    words = holdings.groupBy(n_words.alias("n_words"), _word(n_words).alias("word"))
    return words.agg(bit_or(_build_bloom_mask()).alias("bits"))


def probe_bloom_filter(bloom_filter: DataFrame, keys: DataFrame) -> DataFrame:
    """Add `maybe_held` to `keys(entry_key, ...)` by probing a `key_filter`. False positives are possible; false negatives are not."""
    header = bloom_filter.select("n_words").first()
    hashed_keys = keys.withColumn("word", _word(lit(header.n_words if header else 1)))
    maybe_held = (
        col("bits").bitwiseAND(_build_bloom_mask()).eqNullSafe(_build_bloom_mask())
    )
    return hashed_keys.join(bloom_filter, "word", "left").select(
        *keys.columns, maybe_held.alias("maybe_held")
    )


def _word(n_words: Column) -> Column:
    return pmod(xxhash64("entry_key"), n_words)


def _build_bloom_mask() -> Column:
    positions = (
        f"int(shiftright(xxhash64(1, entry_key), {6 * i}) & 63)"
        for i in range(BITS_PER_KEY)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))


def compute_store_overlap(
    holdings: DataFrame, min_overlap: float = 0.5, min_entries: int = 5
) -> DataFrame:
    """Return `(node_a, node_b, overlap)` for node pairs whose key sets have a Jaccard similarity of at least `min_overlap`.

    Uses prefix filtering: two such sets must share one of the rarest keys of each, so only those keys generate
    candidate pairs, and a key stored nearly everywhere generates none (Bayardo et al., "Scaling Up All Pairs
    Similarity Search", WWW 2007). Every candidate is then verified over all its keys, so the result is exact.
    """
    if not 0 < min_overlap <= 1:
        raise ValueError("min_overlap must be above 0 and at most 1")
    entries = holdings.select(*ENTRY_KEY_COLUMNS)
    entries_with_counts = join_summary(
        entries,
        entries.groupBy("entry_key").agg(count("*").alias("n_copies")),
        "entry_key",
    )
    ranked_entries = materialize(
        rank_within_groups(
            entries_with_counts, "node_id", "n_copies", "entry_key"
        ).filter(f"group_size >= {min_entries} AND n_copies > 1")
    )

    # `n_left` counts a node's keys from this one on. If this is the pair's rarest shared key, that is an upper
    # bound on their intersection. The smaller set must share a larger fraction of its keys, so its prefix is shorter.
    min_shared_ratio = (min_overlap - 1e-9) / (1 + min_overlap)
    ranked_entries = ranked_entries.selectExpr(
        *ENTRY_KEY_COLUMNS, "group_size AS size", "group_size - rank + 1 AS n_left"
    )
    short_prefixes = ranked_entries.filter(
        f"n_left >= {2 * min_shared_ratio} * size"
    ).toDF("one", "entry_key", "size_one", "left_one")
    long_prefixes = ranked_entries.filter(
        f"n_left >= {min_shared_ratio * (1 + min_overlap)} * size"
    )
    candidates = materialize(
        fan_out_join(
            short_prefixes,
            long_prefixes.toDF("other", "entry_key", "size_other", "left_other"),
            "entry_key",
        )
        .filter("size_one < size_other OR size_one = size_other AND one < other")
        .filter(
            f"least(left_one, left_other) >= {min_shared_ratio} * (size_one + size_other)"
        )
        .selectExpr("one", "other", "size_one + size_other AS size_both")
        .distinct()
    )
    return (
        fan_out_join(
            candidates, ranked_entries.selectExpr("node_id AS one", "entry_key"), "one"
        )
        .join(
            ranked_entries.selectExpr("node_id AS other", "entry_key"),
            ["other", "entry_key"],
        )
        .groupBy("one", "other", "size_both")
        .count()
        .withColumn("overlap", expr("count / (size_both - count)"))
        .selectExpr(
            "least(one, other) AS node_a", "greatest(one, other) AS node_b", "overlap"
        )
        .filter(col("overlap") >= min_overlap)
    )
