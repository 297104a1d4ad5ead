from math import floor, inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import lit

from hopgraph.llm import queries
from hopgraph.llm.jacobi_davidson import largest_eigenpairs, minres
from hopgraph.llm.whitening import fit_whitening

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
SPECTRA = {
    "falling": 1 / np.arange(1, 301),
    "nearly flat": np.linspace(1.2, 0.8, 300),
    "steep": 0.3 ** np.arange(300),
    "tied": np.repeat([5.0, 2.0, 1.0], [3, 30, 267]),
    "low rank": np.pad([3.0, 2.0], (0, 298)),
}


def make_symmetric_matrix(eigenvalues):
    rotation, _ = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues), len(eigenvalues)))
    )
    return rotation * eigenvalues @ rotation.T


def test_minres_solves_separate_shifted_system_per_column():
    matrix = make_symmetric_matrix(np.arange(12.0))
    shifts = np.array([-1.0, 4.5, 20.0, 0.5])
    rhs = np.random.default_rng(0).normal(size=(12, 4)) * [1, 1, 1, 0]
    solution = minres(
        lambda vectors: matrix @ vectors - vectors * shifts, rhs, 40, 1e-12
    )
    assert matrix @ solution - solution * shifts == pytest.approx(rhs, abs=1e-10)


@pytest.mark.parametrize("spectrum", SPECTRA)
def test_eigenpairs_reach_double_precision_when_dimension_exceeds_search_space(
    spectrum,
):
    matrix = make_symmetric_matrix(SPECTRA[spectrum])
    eigenvalues, eigenvectors = largest_eigenpairs(
        lambda block: matrix @ block, 300, 12
    )
    assert eigenvalues == pytest.approx(
        SPECTRA[spectrum][:12], abs=1e-13 * eigenvalues[0]
    )
    assert (
        np.linalg.norm(matrix @ eigenvectors - eigenvectors * eigenvalues, axis=0).max()
        < 1e-12 * eigenvalues[0]
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(np.eye(12), abs=1e-13)


def test_eigensolver_raises_on_non_convergence():
    matrix = make_symmetric_matrix(SPECTRA["nearly flat"])
    with pytest.raises(ArithmeticError):
        largest_eigenpairs(lambda block: matrix @ block, 300, 4, max_iterations=2)


def test_query_matches_dense_eigendecomposition(spark, frame, sample, tmp_path):
    rows = [(row["vec_id"], row["embedding"], 0) for row in sample("embeddings")]
    rows += [(-i, rows[0][1], 0) for i in range(1, 200)]
    invalid_rows = [
        (-1000, None, 0),
        *((-1000, [value, *rows[1][1][1:]], 0) for value in (None, nan, inf, -inf)),
    ]
    frame(rows + invalid_rows, queries.SCHEMAS["embeddings"]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = (
        queries.embedding_whitening(spark, str(tmp_path))
        .toPandas()
        .sort_values(["vec_id", "component"])
    )

    x = np.array(
        [
            [floor(64 * entry) + 10**6 for entry in vector]
            for _, vector, _ in sorted(rows)
        ]
    )
    distinct = np.unique(x, axis=0)
    n = len(distinct)
    scaled_deviations = len(distinct) * x - distinct.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T - 10**6, bias=True))
    expected = (
        scaled_deviations / n @ eigenvectors[:, :-17:-1] / np.sqrt(eigenvalues[:-17:-1])
    )
    whitened = actual.whitened.to_numpy().reshape(len(rows), 16)
    assert np.abs(whitened * np.sign(whitened[0] * expected[0]) - expected).max() < 1e-9
    assert (
        actual.deviation.tolist()
        == np.repeat(np.square(scaled_deviations).sum(axis=1), 16).tolist()
    )
    assert actual.explained[:16].tolist() == pytest.approx(
        eigenvalues[:-17:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert set(actual.n) == {n} and actual.component[:16].tolist() == list(range(1, 17))
    assert actual.identity_error.max() < 1e-12


def test_whitens_collinear_vectors_with_invalid_rows_and_column_name_collisions(frame):
    rows = [
        (1, [0.0, 0.0, 7.0]),
        (1, [0.0, 0.0, 7.0]),
        (None, [3.0, 4.0, 7.0]),
        (3, [6.0, 8.0, 7.0]),
    ]
    rows += [
        (4, None),
        (5, []),
        (6, [1.0]),
        (7, [1.0, None, 1.0]),
        (8, [nan, 1.0, 1.0]),
        (9, [0.5] * 100_000),
    ]
    vectors_df = frame(rows, VECTORS_SCHEMA).withColumns(
        dict.fromkeys(["x", "size", "whitened"], lit("mine"))
    )
    whitening = fit_whitening(vectors_df)
    assert whitening.components.T.tolist() == [pytest.approx([0.6, 0.8, 0])]
    assert whitening.explained == pytest.approx([1])
    actual = whitening.whiten(vectors_df).collect()
    expected = [pytest.approx([step * 1.5**0.5]) for step in (-1, -1, 0, 1)] + [
        None
    ] * 6
    assert [row.whitened for row in actual] == expected
    assert {(row.x, row.size) for row in actual} == {("mine", "mine")}


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, None)], [None]), ([(1, [2.0])] * 2, [[], []])],
)
def test_zero_variance_input_has_no_components(frame, rows, expected):
    vectors_df = frame(rows, VECTORS_SCHEMA)
    assert [
        row.whitened for row in fit_whitening(vectors_df).whiten(vectors_df).collect()
    ] == expected


def test_query_returns_no_rows_for_empty_input(spark, frame, tmp_path):
    frame([], queries.SCHEMAS["embeddings"]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert queries.embedding_whitening(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("kind", ["tinyint", "float"])
def test_narrow_numeric_types_are_fitted_in_double_precision(frame, kind):
    vectors = np.array([[1, -7], [100, 3], [-128, 127], [5, 5]])
    whitening = fit_whitening(
        frame([(row,) for row in vectors.tolist()], f"embedding array<{kind}>")
    )
    assert whitening.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1], rel=1e-12
    )


@pytest.mark.parametrize(
    ("low", "span"),
    [(2**62, 256), (-(2**63), 2**64 - 1)],
    ids=["just over a byte", "all longs"],
)
def test_preserves_exact_sums_and_accurate_variance_across_bigint_range(
    frame, low, span
):
    offsets = [[0, span // 3], [span, span // 2], [span // 5, span], [span // 7, 0]]
    rows = [([low + offset for offset in vector],) for vector in offsets]
    whitening = fit_whitening(frame(rows, "embedding array<bigint>"))
    assert whitening.centre.sums == tuple(
        len(offsets) * low + sum(dimension) for dimension in zip(*offsets)
    )
    expected = np.linalg.eigvalsh(np.cov(np.array(offsets, float).T, bias=True))[::-1]
    assert whitening.variances == pytest.approx(expected, rel=1e-12)
