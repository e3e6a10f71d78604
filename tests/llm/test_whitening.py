"""Whitened vectors against plain linear algebra, on made-up vectors."""

import numpy as np
import pytest

from quaylake.llm.whitening import orthogonal_columns, pivoted_cholesky, principal_components, whiten

NOT_A_VECTOR = [None, [], [1.0, None, 2.0], [float("nan"), 0.0, 0.0], [float("inf"), 0.0, 0.0], [1.0, 2.0]]


def table(spark, vectors):
    rows = [(place % 7, vector, "x") for place, vector in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string")


@pytest.mark.parametrize("rank, size", [(1, 1), (3, 3), (6, 6), (4, 7), (0, 3), (33, 64)])
def test_components_are_the_eigenvectors(rank, size):
    some = np.random.default_rng(size)
    points = some.normal(size=(500, rank)) * 10.0 ** -np.arange(rank).clip(max=5) @ some.normal(size=(rank, size))
    matrix = points.T @ points
    factor = pivoted_cholesky(matrix)
    assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, matrix)
    columns = orthogonal_columns(factor)
    assert np.allclose(columns @ columns.T, matrix)
    values, vectors = principal_components(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank])
    assert np.allclose(vectors.T @ vectors, np.eye(rank)) and np.allclose(matrix @ vectors, vectors * values)


@pytest.mark.parametrize("size", [3, 12])
def test_whitened_vectors(spark, size):
    some = np.random.default_rng(size)
    vectors = (some.normal(size=(300, size)) * np.arange(1, size + 1) + 5).astype(np.float32)
    vectors[100:200] = vectors[0]
    rows = whiten(table(spark, vectors.tolist() + NOT_A_VECTOR[: 5 if size == 3 else 6])).collect()
    grid = np.floor(1024 * vectors.astype(float)).astype(int) + 100_000
    centred = [[len(grid) * int(x) - int(s) for x, s in zip(row, grid.sum(axis=0))] for row in grid]
    count = min(size, 8)
    assert len(rows) == 300 * count and {row.n for row in rows} == {300}
    assert sorted(int(row.deviation) for row in rows if row.component == 1) == sorted(sum(c * c for c in row) for row in centred)
    found = np.array([[row.whitened for row in rows if row.component == k + 1] for k in range(count)])
    assert np.allclose(np.cov(found, bias=True), np.eye(count), atol=1e-9)
    assert rows[0].identity_error < 1e-9
    values, directions = np.linalg.eigh(np.cov(grid.T, bias=True))
    expected = (grid - grid.mean(axis=0)) @ directions[:, ::-1][:, :count] / np.sqrt(values[::-1][:count])
    assert np.allclose(np.sort(np.abs(found)), np.sort(np.abs(expected.T)))
    shares = {row.component: row.explained for row in rows}
    assert np.allclose([shares[k + 1] for k in range(count)], values[::-1][:count] / values.sum())


def test_deviations_beyond_64_bits(spark):
    """The first entry lies beyond the largest that counts, 2**38."""
    rows = whiten(table(spark, [[1e30, 0.0], [-(2.0**37), 1.0], [0.0, 2.0]])).collect()
    grid = [(2**48, 0), (-(2**47), 1024), (0, 2048)]
    sums = [sum(column) for column in zip(*grid)]
    expected = [sum((3 * x - s) ** 2 for x, s in zip(row, sums)) for row in grid]
    assert sorted(int(row.deviation) for row in rows if row.component == 1) == sorted(expected)


@pytest.mark.parametrize("vectors", [[], NOT_A_VECTOR[:5], [[1.0, 2.0]] * 4, [[3.0]]])
def test_nothing_varies(spark, vectors):
    assert whiten(table(spark, vectors)).count() == 0
