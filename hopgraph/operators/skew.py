"""Join helpers for skewed data, where one key has a large share of the rows."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from hopgraph.scratch import materialize, materialize_all

# Number of rows of ids that one task can group or sort in a few hundred MB.
ROWS_PER_TASK = 2_000_000
ROWS_PER_SALT = 100_000
MAX_SALT_BUCKETS = 10_000
# Caps the broadcast list of hot keys. A key beyond the cap produces under 1/MAX_HOT_KEYS of the join's output.
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_KEYS = 100_000
# Maximum size of a `JoinPrefilter`'s broadcast bitmap, in 64-bit words.
SIEVE_WORDS = 2**18
# Up to this many rows, shuffling the whole table is faster than prefiltering it.
SMALL_TABLE = 20_000


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: str) -> DataFrame:
    """Compute the SQL `aggregates` per `key`, keeping a later join on `key` eligible for skew splitting.

    Also grouping by a hash of the key leaves the groups unchanged, but forces the join to reshuffle the result.
    """
    return (
        df.groupBy(key, F.hash(key).alias("_hash"))
        .agg(*map(expr, aggregates))
        .drop("_hash")
    )


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate that has one row per key.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, which an
    aggregate on the join key does not. Materializing the aggregate first gives the join that plan shape.
    """
    return df.join(materialize(summary), on, how)


def prepare_join_side(summary: DataFrame, bound: int) -> DataFrame:
    """Prepare an aggregate for a skewed join: broadcast it if its measured row `bound` allows, else materialize it."""
    return broadcast(summary) if bound <= MAX_BROADCAST_KEYS else materialize(summary)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, n_wanted: int
) -> DataFrame:
    """Drop rows whose `key` is not in `keys_df` ahead of a shuffle, using a broadcast semi join.

    `n_wanted` is a measured upper bound on the rows in `keys_df`. Above the broadcast limit, `df` is returned as is.
    """
    if n_wanted > MAX_BROADCAST_KEYS:
        return df
    return df.join(broadcast(keys_df.select(key)), key, "semi")


class JoinPrefilter:
    """Bloom-style filter that drops non-matching rows before a join's shuffle, for tables of about `n_rows` rows.

    Late iterations touch few keys and should not shuffle whole tables. The join keys are hashed into a
    bounded-size bitmap, which is broadcast. There are no false negatives, but false positives are possible,
    so the exact join is still required.
    """

    def __init__(self, n_rows: float):
        self.is_idle = n_rows <= SMALL_TABLE

    def keep(self, df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
        """Return the rows whose `keys` may be in `keys_df`."""
        return df if self.is_idle else self.split(df, keys_df, *keys)[0]

    def split(
        self, df: DataFrame, keys_df: DataFrame, *keys: str
    ) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose `keys` may be in `keys_df` and rows that cannot match."""
        if self.is_idle:
            return df, df.limit(0)
        key_hash = xxhash64(
            *(col(key).cast(df.schema[key].dataType) for key in keys)
        ).alias("_code")
        word_index = expr(f"pmod(shiftright(_code, 6), {SIEVE_WORDS})")
        bit_mask = "shiftleft(1L, int(_code & 63))"
        bitmap = (
            keys_df.select(key_hash)
            .groupBy(word_index.alias("_word"))
            .agg(expr(f"bit_or({bit_mask}) AS _bits"))
        )
        probed = (
            df.select("*", key_hash)
            .withColumn("_word", word_index)
            .join(broadcast(bitmap), "_word", "left")
        )
        return tuple(
            probed.filter(f"coalesce(_bits, 0) & {bit_mask} {op} 0").select(df.columns)
            for op in ("!=", "=")
        )


def find_hot_keys(
    key_stats: DataFrame, size: str, threshold: int, *columns: str
) -> DataFrame | None:
    """Select the SQL `columns` for up to `MAX_HOT_KEYS` of the largest keys whose `size` exceeds `threshold`.

    Returns a DataFrame marked for broadcast, or None if there are no hot keys.
    """
    hot_keys = (
        key_stats.filter(col(size) > threshold)
        .orderBy(desc(size))
        .limit(MAX_HOT_KEYS)
        .selectExpr(*columns)
        .toArrow()
    )
    return (
        broadcast(key_stats.sparkSession.createDataFrame(hot_keys))
        if hot_keys.num_rows
        else None
    )


def choose_partition_count(df: DataFrame, n_rows: float) -> int:
    """Return the larger of the session's shuffle partition count and the count needed for `n_rows`."""
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ceil(n_rows / ROWS_PER_TASK),
    )


def repartition_and_group(df: DataFrame, n_rows: float, *keys: str) -> GroupedData:
    """Group about `n_rows` rows by `keys`, repartitioning first if needed to limit task size.

    By default, Spark partially aggregates a join's output in the join's own tasks, which are sized by their input.
    Range partitioning colocates rows with the same first key, so they compress well, while still splitting hot keys.
    """
    if n_rows > ROWS_PER_TASK:
        df = df.repartitionByRange(choose_partition_count(df, n_rows), *keys)
    return df.groupBy(*keys)


def compute_join_size(left: DataFrame, right: DataFrame, key: str) -> float:
    """Return the number of rows an inner join on `key` would produce."""
    return _count_rows_per_key(left, right, key).agg(F.sum("n_rows")).first()[0] or 0


def _count_rows_per_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    return (
        left.selectExpr(key, "true AS is_left")
        .union(right.selectExpr(key, "false AS is_left"))
        .groupBy(key)
        .agg(
            expr("count_if(is_left) AS n_left"),
            expr("count_if(NOT is_left) AS n_right"),
        )
        .withColumn("n_rows", expr("double(n_left) * n_right"))
    )


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_slice: int = ROWS_PER_SALT
) -> DataFrame:
    """Run a many-to-many inner join, salting the keys that produce the most output rows.

    AQE only sees a join's input size in bytes, so it misses hot keys whose modest inputs multiply into
    a huge output. For each hot key, the larger side is hashed into salt buckets and the smaller side is
    replicated to every bucket. Both inputs are read twice, so pass materialized DataFrames.
    """
    key_counts = _count_rows_per_key(left, right, key)
    n_salts_sql = f"int(ceil(least(n_rows / {rows_per_slice}, greatest(n_left, n_right), {MAX_SALT_BUCKETS}))) AS n_slices"
    hot_keys = find_hot_keys(
        key_counts,
        "n_rows",
        rows_per_slice,
        key,
        "n_left >= n_right AS deal_left",
        n_salts_sql,
    )
    if hot_keys is None:
        return left.join(right, key)

    def add_salt(df: DataFrame, is_left: bool) -> DataFrame:
        salts = (
            when(col("n_slices").isNull(), array(lit(0)))
            .when(
                col("deal_left") == is_left,
                array(pmod(xxhash64(*df.columns), "n_slices").cast("int")),
            )
            .otherwise(sequence(lit(0), col("n_slices") - 1))
        )
        return df.join(hot_keys, key, "left").select(
            *df.columns, explode(salts).alias("slice")
        )

    # Force a sort-merge join: a broadcast join would leave a hot key's rows in their input partitions.
    return (
        add_salt(left, True)
        .join(add_salt(right, False).hint("merge"), [key, "slice"])
        .drop("slice")
    )


def join_from_smaller_side(
    pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Join `pairs(src, dst)` to every matching combination of `left(src, via, ...)` and `right(via, dst, ...)`.

    Each pair is joined first to the side with fewer matching rows and then to the other, so the cost of a pair
    with a hot key is bounded by its other endpoint. `left` and `right` are read three times.
    """
    left_sizes, right_sizes = materialize_all(
        left.groupBy("src").agg(count("*").alias("n_left")),
        right.groupBy("dst").agg(count("*").alias("n_right")),
    )
    pairs_with_sizes = materialize(
        pairs.join(left_sizes, "src").join(right_sizes, "dst")
    )
    from_left = (
        pairs_with_sizes.filter("n_left <= n_right")
        .join(left, "src")
        .join(right, ["via", "dst"])
    )
    from_right = (
        pairs_with_sizes.filter("n_left > n_right")
        .join(right, "dst")
        .join(left, ["src", "via"])
    )
    return from_left.unionByName(from_right).drop("n_left", "n_right")
