"""Skew-safe ranking and as-of joins that never sort a large group in a single task.

A window partitioned by a key sends all of that key's rows to one task. To avoid this, large groups are first split
into blocks: contiguous ranges of the sort order, each about one partition in size. Windows then run within
each block, and only one summary row per group and block is exchanged between blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from hopgraph.operators.skew import prepare_join_side
from hopgraph.scratch import materialize_and_count, materialize

# Groups with more rows than this are split across tasks.
LARGE_GROUP = 50_000


def split_by_size(
    df: DataFrame, *group_cols: str, bound: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into the rows of small groups and the rows of large groups (None if there are no large groups).

    Counting is skipped if `bound`, a known upper bound on group size, is at most `LARGE_GROUP`.
    """
    if bound is None or bound > LARGE_GROUP:
        df, bound = materialize_and_count(df)
    if bound > LARGE_GROUP:
        large_keys, n_large = materialize_and_count(
            df.groupBy(*group_cols).count().filter(col("count") > LARGE_GROUP)
        )
        if n_large:
            return tuple(
                df.join(large_keys, list(group_cols), how).select(df.columns)
                for how in ("anti", "semi")
            )
    return df, None


def split_by_known_size(
    df: DataFrame, group_col: str, sizes: DataFrame, max_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split like `split_by_size`, without materializing or shuffling `df`.

    Takes the materialized group counts `sizes(group_col, count)` and their maximum, `max_size`.
    """
    if max_size <= LARGE_GROUP:
        return df, None
    large_keys = prepare_join_side(
        *materialize_and_count(
            sizes.filter(col("count") > LARGE_GROUP).select(group_col)
        )
    )
    return tuple(
        df.join(large_keys, group_col, how).select(df.columns)
        for how in ("anti", "semi")
    )


def apply_per_group(
    df: DataFrame, group_col: str, func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `func` to `df`. Its windows and aggregations must not span `group_col` values. `df` is read twice.

    Small groups are repartitioned once for all of these operations. Large groups are shuffled once per operation.
    """
    large_keys, n_large = materialize_and_count(
        df.groupBy(group_col).count().filter(col("count") > LARGE_GROUP)
    )
    if not n_large:
        return func(df.repartition(group_col))
    large_keys = prepare_join_side(large_keys, n_large)
    return func(
        df.join(large_keys, group_col, "anti").repartition(group_col)
    ).unionByName(func(df.join(large_keys, group_col, "semi")))


def assign_range_blocks(df: DataFrame, *order_cols: str) -> DataFrame:
    """Add `block`, a range partition id that is non-decreasing in `order_cols`.

    The result is materialized because range boundaries are sampled and could change on recomputation.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn("block", spark_partition_id())
    )


def rank_within_groups(
    df: DataFrame, group_col: str, *order_cols: str, bound: int | None = None
) -> DataFrame:
    """Add `rank`, the 1-based row number within each group by `order_cols`, and `group_size`.

    `group_col` must be non-null. `bound` is an optional upper bound on group size.
    """
    small_df, large_df = split_by_size(df, group_col, bound=bound)
    group_window = Window.partitionBy(group_col).orderBy(*order_cols)
    small_df = small_df.select(
        "*",
        row_number().over(group_window).cast("bigint").alias("rank"),
        count("*").over(_with_unbounded_frame(group_window)).alias("group_size"),
    )
    return (
        small_df
        if large_df is None
        else small_df.unionByName(rank_large_groups(large_df, group_col, *order_cols))
    )


def rank_large_groups(df: DataFrame, group_col: str, *order_cols: str) -> DataFrame:
    """Rank rows like `rank_within_groups`, for groups already known to be large."""
    blocked_df = assign_range_blocks(df, group_col, *order_cols)
    block_window = Window.partitionBy(group_col).orderBy("block")
    offsets = (
        blocked_df.groupBy(group_col, "block")
        .count()
        .select(
            group_col,
            "block",
            (F.sum("count").over(block_window) - col("count")).alias("n_before"),
            F.sum("count")
            .over(_with_unbounded_frame(block_window))
            .alias("group_size"),
        )
    )
    return (
        blocked_df.withColumn(
            "rank",
            row_number().over(
                Window.partitionBy(group_col, "block").orderBy(*order_cols)
            ),
        )
        .join(offsets, [group_col, "block"])
        .withColumn("rank", col("rank") + col("n_before"))
        .drop("n_before", "block")
    )


def nth_smallest(df: DataFrame, group_col: str, value: str, n: str) -> DataFrame:
    """Return `(group_col, value)`: the `n`-th smallest value of each group that has at least `n` values.

    Within a group, values must be distinct whole numbers and the column `n` must be constant. Values are counted per
    block, and only the block containing the target rank is shuffled. `df` is read twice.
    """
    blocked_df = df.withColumn("block", expr(f"{value} DIV {LARGE_GROUP}"))
    n_before = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("block")
    ) - col("count")
    block_counts = (
        blocked_df.groupBy(group_col, n, "block")
        .count()
        .withColumn("wanted_rank", col(n) - n_before)
    )
    target_blocks = block_counts.filter("wanted_rank BETWEEN 1 AND count").select(
        group_col, "block", "wanted_rank"
    )
    return (
        blocked_df.join(
            prepare_join_side(*materialize_and_count(target_blocks)),
            [group_col, "block"],
        )
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy(group_col, "block").orderBy(value)),
        )
        .filter("rank = wanted_rank")
        .select(group_col, value)
    )


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def add_row_index(df: DataFrame, index_col: str, *order_cols: str) -> DataFrame:
    """Add `index_col`, a consecutive 0-based index over all rows sorted by `order_cols`."""
    sorted_df = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {"block": spark_partition_id(), index_col: monotonically_increasing_id()}
        )
    )
    # Safe to collect: one row per partition, regardless of data size.
    blocks = sorted(
        sorted_df.groupBy("block")
        .agg(count("*").alias("size"), F.min(index_col).alias("first"))
        .collect()
    )
    starts = accumulate((block.size for block in blocks), initial=0)
    offsets = {block.block: start - block.first for block, start in zip(blocks, starts)}
    offsets_sql = ", ".join(
        f"{offsets.get(block, 0)}L" for block in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        index_col, expr(f"{index_col} + array({offsets_sql})[block]")
    ).drop("block")


def asof_join(probes: DataFrame, events: DataFrame, keys: list[str]) -> DataFrame:
    """Add `event_seq` to each probe: the `seq` of the latest strictly earlier event with the same `keys`, or null."""
    timeline = assign_range_blocks(
        probes.withColumn("is_event", lit(False)).unionByName(
            events.selectExpr(*keys, "seq", "seq AS event_seq", "true AS is_event"),
            allowMissingColumns=True,
        ),
        *keys,
        "seq",
    )
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_seqs = (
        timeline.groupBy(*keys, "block")
        .agg(F.max("event_seq").alias("last_seq"))
        .select(
            *keys,
            "block",
            F.max("last_seq").over(prior_blocks_window).alias("carried_seq"),
        )
        .dropna()
    )
    running_window = Window.partitionBy(*keys, "block").orderBy("seq", "is_event")
    return (
        timeline.withColumn("event_seq", F.max("event_seq").over(running_window))
        .filter("NOT is_event")
        .join(prior_seqs, [*keys, "block"], "left")
        .select(
            *probes.columns, coalesce("event_seq", "carried_seq").alias("event_seq")
        )
    )
