"""Interpolated Kneser-Ney character models, estimated with Spark and stored as shards of sorted hash arrays.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1999. An n-gram is a row of
code points ending in the predicted character. In a DataFrame, the code points are packed into one binary value.

A model has one row per observed string, keyed by the string's hash. Each shard is a file in the shared directory that
covers one hash range. Tasks read shards directly into a bounded cache, so neither the models nor the texts pass through
the driver or a shuffle, regardless of size.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    expr,
    length,
    lit,
    shiftright,
    xxhash64,
)

from hopgraph.llm.batches import get_bytes_and_offsets, hash_ranges
from hopgraph.llm.documents import materialise_table
from hopgraph.scratch import release

# Approximate number of Unicode letters. Unigrams back off to a uniform distribution over them.
ALPHABET_SIZE = 140_000
CODE_POINT_BYTES = 4
# Per-task shard cache size, shared by all models. Shards that do not fit are re-read on demand.
HELD_BYTES = 128 << 20
# Number of distinct n-grams scored in one pass over the shards.
GRAMS_PER_SWEEP = 1 << 18

# Per-string statistics: its count as an n-gram and, as a context, its total and distinct follower counts.
_FIGURES = ["n", "n_after", "n_followers"]


@dataclass(frozen=True)
class CharacterModel:
    """Model metadata: the files of each shard, the discount for each order starting at 1, and the alphabet size."""

    shards: tuple[tuple[str, ...], ...]
    discounts: tuple[float, ...]
    n_characters: int


def estimate_models(
    counts_df: DataFrame, order: int, shard_size: int
) -> dict[tuple, CharacterModel]:
    """Estimate one model per value of the `model` struct in `counts_df(model, gram, n)`.

    Counts must be positive and all n-grams must have length `order`. Each shard holds about `shard_size` n-grams.
    Only one row per model and order is collected to the driver.
    """
    order_dfs = [counts_df.select("model", "gram", "n")]
    for _ in range(order - 1):
        # Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
        by_suffix = order_dfs[-1].groupBy(
            "model", expr(f"substring(gram, {CODE_POINT_BYTES + 1}) AS gram")
        )
        order_dfs.append(by_suffix.agg(F.count("*").alias("n")))
    ngrams_df = materialise_table(
        reduce(DataFrame.union, order_dfs).withColumn("code", xxhash64("model"))
    )
    order_stats = ngrams_df.groupBy("model", "code", length("gram"))
    order_stats = order_stats.agg(
        *map(expr, ["count(*)", "count_if(n = 1)", "count_if(n = 2)"])
    )
    names = {}
    sizes = defaultdict(list)
    discounts = defaultdict(list)
    for model, model_id, _, size, n_singletons, n_doubletons in sorted(
        order_stats.collect()
    ):
        names[model_id] = tuple(model)
        sizes[model_id].append(size)
        discounts[model_id].append(
            min(
                max((n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2), 0.1),
                0.9,
            )
        )
    n_shards = {model_id: -(-sum(sizes[model_id]) // shard_size) for model_id in names}
    shards = _write_shards(ngrams_df, n_shards) if names else {}
    release(ngrams_df)
    return {
        name: CharacterModel(
            shards[model_id], tuple(discounts[model_id]), sizes[model_id][0]
        )
        for model_id, name in names.items()
    }


def _write_shards(
    ngrams_df: DataFrame, n_shards: dict[int, int]
) -> dict[int, tuple[tuple[str, ...], ...]]:
    """Write the `_FIGURES` statistics for every string and return each model's shard files."""

    def hash_strings(strings: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(strings)
        return pa.array(
            _keys(
                data.view(np.uint32),
                offsets[:-1] // CODE_POINT_BYTES,
                offsets[1:] // CODE_POINT_BYTES,
            )
        )

    context_expr = f"substring(gram, 1, length(gram) - {CODE_POINT_BYTES})"
    stacked_df = ngrams_df.selectExpr(
        "code", f"stack(2, gram, n, 0L, 0L, {context_expr}, 0L, n, 1L)"
    ).toDF("code", "part", *_FIGURES)
    shard_counts = create_map(
        *(lit(value).cast("long") for value in chain(*n_shards.items()))
    )
    stats_df = (
        stacked_df.groupBy("code", "part")
        .agg(*(F.sum(name).alias(name) for name in _FIGURES))
        .select(
            arrow_udf(hash_strings, "long").asNondeterministic()("part").alias("key"),
            *_FIGURES,
            "code",
        )
        .withColumn(
            "shard", shiftright(shiftright("key", 31) * shard_counts[col("code")], 32)
        )
    )
    partition_cols = ["code", "shard"]
    files = defaultdict(tuple)
    for file in sorted(
        materialise_table(
            stats_df.repartition(*partition_cols).sortWithinPartitions(
                *partition_cols, "key"
            ),
            partition_cols,
        ).inputFiles()
    ):
        model_id, shard = re.findall(r"/code=(-?\d+)/shard=(\d+)/", file)[-1]
        files[int(model_id), int(shard)] += (file,)
    return {
        model_id: tuple(files[model_id, shard] for shard in range(count))
        for model_id, count in n_shards.items()
    }


class NgramScorer:
    """Scores n-grams inside a task. The shared directory's file system must be readable by Arrow."""

    def __init__(self):
        self._room = HELD_BYTES
        self._held: dict[tuple[str, ...], np.ndarray] = {}

    def bits(self, models: Sequence[CharacterModel], ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal of each n-gram's last character given its context, with one row per model."""
        bits = np.empty((len(models), len(ngrams)))
        for start in range(0, len(ngrams), GRAMS_PER_SWEEP):
            chunk = slice(start, start + GRAMS_PER_SWEEP)
            keys, suffixes, contexts = _build_lookup_keys(ngrams[chunk])
            for row, model in zip(bits, models):
                n, n_after, n_followers = self._look_up(model, keys)
                probability = np.full(suffixes.shape[1], 1 / ALPHABET_SIZE)
                for suffix, context, discount in zip(
                    suffixes, contexts, model.discounts
                ):
                    smoothed_count = (
                        np.maximum(n[suffix] - discount, 0)
                        + discount * n_followers[context] * probability
                    )
                    np.divide(
                        smoothed_count,
                        n_after[context],
                        out=probability,
                        where=n_after[context] > 0,
                    )
                row[chunk] = -np.log2(probability)
        return bits

    def _look_up(self, model: CharacterModel, keys: np.ndarray) -> np.ndarray:
        """Look up the `_FIGURES` statistics for sorted `keys` by binary search in each shard. Unseen keys get 0."""
        stats = np.zeros((len(_FIGURES), len(keys)))
        n_shards = len(model.shards)
        bounds = np.searchsorted((keys >> 31) * n_shards >> 32, np.arange(n_shards + 1))
        for files, (start, end) in zip(model.shards, pairwise(bounds)):
            if files and start < end:
                shard = self._shard(files)
                query_keys = keys[start:end]
                candidates = shard.take(
                    np.searchsorted(shard[0], query_keys), axis=1, mode="clip"
                )
                stats[:, start:end] = candidates[1:] * (candidates[0] == query_keys)
        return stats

    def _shard(self, files: tuple[str, ...]) -> np.ndarray:
        """Load a shard and cache it if it fits. Access is cyclic, so eviction would not improve the hit rate."""
        if files in self._held:
            return self._held[files]
        shard = np.hstack([_read(file) for file in files])
        if shard.nbytes <= self._room:
            self._held[files], self._room = shard, self._room - shard.nbytes
        return shard


def _read(uri: str) -> np.ndarray:
    filesystem, path = FileSystem.from_uri(uri)
    with pq.ParquetFile(path, filesystem=filesystem) as reader:
        return np.array(
            [
                column.to_numpy()
                for column in reader.read(["key", *_FIGURES], use_threads=False).columns
            ]
        )


def _build_lookup_keys(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted lookup keys for `ngrams`, and the key indices of their suffixes and contexts at each order."""
    order = ngrams.shape[1]
    ends = order * np.arange(1, len(ngrams) + 1)
    starts = ends - np.arange(1, order + 1)[:, None]
    keys, inverse = np.unique(
        _keys(ngrams.ravel(), starts, np.array([[ends], [ends - 1]])),
        return_inverse=True,
    )
    return keys, *inverse.reshape(2, order, -1)


def _keys(code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return 63-bit hashes, which sort the same signed or unsigned. Adding 1 makes U+0000 affect the hash."""
    return (hash_ranges(code_points + 1, starts, ends) >> 1).view(np.int64)
