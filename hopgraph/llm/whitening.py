"""PCA whitening: project embeddings onto their leading principal components and scale each to unit variance.

The covariance matrix is never built. Spark multiplies it by a few vectors at a time, as a sum over the centred rows,
and `jacobi_davidson` finds the components from these products. Each pass costs rows x dimensions x components, and only
dimensions x components values leave a task or reach the driver. Quantised vectors are packed for rereading into the
narrowest type that fits their range, regardless of their declared type.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    forall,
    posexplode,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegralType

from hopgraph.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from hopgraph.llm.documents import materialise_table
from hopgraph.llm.jacobi_davidson import largest_eigenpairs
from hopgraph.scratch import release

# Variances at or below this fraction of the largest are rounding noise and cannot be scaled to 1.
VARIANCE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Centre:
    """The mean of `n` vectors, stored as per-dimension `sums` that are exact for integer vectors."""

    n: int
    sums: tuple[Fraction, ...]

    def subtracted_from(self, values: np.ndarray) -> np.ndarray:
        """Reshape flat `values` into centred rows. Subtracting in two parts preserves precision for large means."""
        means = [total / self.n for total in self.sums]
        rows = values.reshape(-1, len(means)) - np.array(means, float)
        rows -= np.array([mean - Fraction(float(mean)) for mean in means], float)
        return rows


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform.

    The columns of `components` are unit vectors, ordered by descending `variances`. `total_variance` covers all input
    dimensions. `identity_error` is the measured maximum absolute difference between the covariance of the whitened
    training vectors and the identity matrix.
    """

    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / self.total_variance).tolist()

    def whiten(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add a `whitened` column with one value per component, or null for vectors that fitting would exclude."""
        vector = when(
            _is_valid_vector(col(column)) & (F.size(column) == len(self.centre.sums)),
            col(column),
        )
        return df.withColumn(
            "whitened",
            arrow_udf(self._whiten, "array<double>").asNondeterministic()(vector),
        )

    def project(self, centred: np.ndarray) -> np.ndarray:
        """Whiten centred rows. Identical rows give identical results regardless of their position in the batch."""
        return np.einsum(
            "ij,jk->ik", centred, self.components / np.sqrt(self.variances)
        )

    def _whiten(self, vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        values = vectors.flatten().to_numpy()
        whitened = (
            self.project(self.centre.subtracted_from(values)).ravel()
            if is_valid.any()
            else np.empty(0)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_valid * len(self.variances)),
            whitened,
            mask=vectors.is_null(),
        )


def fit_whitening(
    df: DataFrame, n_components: int = 16, column: str = "embedding"
) -> Whitening:
    """Fit a whitening transform to the vectors in `column`, using the population covariance (divisor n).

    Vectors are deduplicated so that duplicates do not bias the fit. Null and empty vectors are excluded, as are those
    with a null or non-finite element or a length other than the most common one (ties prefer the longer length).

    Returns fewer than `n_components` if the centred data has lower rank, and no components for an empty table or a
    single vector. Components with equal variance form an arbitrary orthonormal basis of their eigenspace. The
    largest-magnitude element of each component is positive.
    """
    if n_components < 1:
        raise ValueError("n_components must be at least 1")
    # A filter here would be pushed down into `df` and would recompute a derived vector for each predicate.
    distinct = df.select(col(column).alias("x")).distinct()
    distinct = materialise_table(
        distinct.withColumn("size", when(_is_valid_vector(col("x")), F.size("x")))
    )
    size_counts = distinct.where("size IS NOT NULL").groupBy("size").count()
    n, size = size_counts.agg(F.max(struct("count", "size"))).first()[0] or (0, 0)
    vectors = distinct.where(col("size") == size)
    dimensions = _compute_dimension_stats(vectors)
    centre = Centre(n, tuple(Fraction(dimension.total) for dimension in dimensions))
    whitening = Whitening(centre, np.empty((size, 0)), np.empty(0))
    if n > 1:
        whitening = _fit(
            _PackedVectors(vectors, centre, dimensions),
            centre,
            min(n_components, size, n - 1),
        )
    release(distinct)
    return whitening


def _fit(packed: _PackedVectors, centre: Centre, n_components: int) -> Whitening:
    def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
        return packed.mean_of(lambda centred: centred.T @ (centred @ block)).reshape(
            block.shape
        )

    variances, components = largest_eigenpairs(
        multiply_by_covariance, len(centre.sums), n_components
    )
    rank = int(np.sum(variances > VARIANCE_TOLERANCE * variances[0]))
    signs = np.sign(components[np.abs(components).argmax(axis=0), range(n_components)])
    whitening = Whitening(centre, (components * signs)[:, :rank], variances[:rank])

    def sum_moments(centred: np.ndarray) -> np.ndarray:
        whitened = whitening.project(centred)
        return np.concatenate(
            [
                [np.square(centred).sum()],
                whitened.sum(axis=0),
                (whitened.T @ whitened).ravel(),
            ]
        )

    (total_variance,), means, second_moments = np.split(
        packed.mean_of(sum_moments), [1, 1 + rank]
    )
    release(packed.table)
    error = np.abs(
        second_moments.reshape(rank, rank) - np.outer(means, means) - np.eye(rank)
    ).max(initial=0)
    return replace(
        whitening, total_variance=float(total_variance), identity_error=float(error)
    )


class _PackedVectors:
    """Training `vectors(x)` packed into a `table` of binary values, to avoid per-element conversion on each pass.

    Integers are stored as offsets from the minimum of their dimension, in the narrowest type that fits all offsets.
    """

    def __init__(self, vectors: DataFrame, centre: Centre, dimensions: list[Row]):
        dtype, mins = to_arrow_type(
            vectors.schema["x"].dataType.elementType
        ).to_pandas_dtype(), [0] * len(dimensions)
        if _has_integers(vectors):
            mins = [dimension.low for dimension in dimensions]
            dtype = np.min_scalar_type(
                max(dimension.high - dimension.low for dimension in dimensions)
            )

        def pack(batch: pa.Array) -> pa.Array:
            values = batch.flatten().to_numpy().reshape(-1, len(mins)) - np.array(
                mins, np.int64
            )
            return to_binary_array(
                values.astype(dtype).ravel(), np.arange(len(batch) + 1) * len(mins)
            )

        self.table = materialise_table(
            vectors.select(arrow_udf(pack, "binary")("x").alias("x"))
        )
        self._centre = Centre(
            centre.n,
            tuple(
                total - centre.n * minimum for total, minimum in zip(centre.sums, mins)
            ),
        )
        self._dtype = dtype

    def mean_of(self, sum_batch: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return the flattened mean of a statistic over all vectors. `sum_batch` sums it over one centred batch."""
        centre, dtype = self._centre, self._dtype

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            centred = (
                centre.subtracted_from(get_bytes_and_offsets(batch["x"])[0].view(dtype))
                for batch in batches
            )
            total = np.ravel(sum(map(sum_batch, centred), 0.0))
            yield pa.record_batch({"cell": np.arange(len(total)), "part": total})

        partial_sums = self.table.mapInArrow(sum_partition, "cell long, part double")
        totals = partial_sums.groupBy("cell").agg(F.sum("part").alias("total"))
        return totals.toArrow().sort_by("cell")["total"].to_numpy() / centre.n


def _compute_dimension_stats(vectors: DataFrame) -> list[Row]:
    """Return the sum (`total`), minimum (`low`) and maximum (`high`) of each dimension.

    Each task sums the upper and lower 32 bits of integers separately to avoid overflow.
    """
    exact_sum = "cast(sum(shiftright(bigint(col), 32)) AS decimal(19, 0)) * 4294967296 + sum(bigint(col) & 4294967295)"
    total = expr(exact_sum if _has_integers(vectors) else "sum(double(col))").alias(
        "total"
    )
    elements = vectors.select(spark_partition_id().alias("task"), "x").select(
        "task", posexplode("x")
    )
    partition_stats = elements.groupBy("pos", "task").agg(
        total, F.min("col").alias("low"), F.max("col").alias("high")
    )
    agg_exprs = "sum(total) AS total", "min(low) AS low", "max(high) AS high"
    return sorted(partition_stats.groupBy("pos").agg(*map(expr, agg_exprs)).collect())


def _has_integers(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["x"].dataType.elementType, IntegralType)


def _is_valid_vector(vector: Column) -> Column:
    def is_finite(element: Column) -> Column:
        return element.isNotNull() & (F.abs(element.cast("double")) < float("inf"))

    return (F.size(vector) > 0) & forall(vector, is_finite)
