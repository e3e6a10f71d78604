"""Whitening of embeddings: principal components of unit variance.

Vectors are first put on a grid of integers, so that counts, sums and distances
from the mean are exact.  Spark sums the scatter matrix of the centred vectors;
only that matrix, whose size is the vectors' length squared, reaches the driver.
There it is factored by Cholesky's method with pivots, and one-sided Jacobi
rotations make the columns of the triangular factor orthogonal.  A column's squared
length is then an eigenvalue, and the column made a unit vector its component.
Small eigenvalues come out as precisely as large ones this way.

Vectors that are null, empty, or hold null or non-finite entries are dropped, and
so are those whose length isn't the commonest one (of equally common ones, the
longest), as they have no place in the same space.  Rows that repeat an id count
each.  Components without variance are left out: equal vectors have none, and give
no rows.  Entries beyond 2**38 in size count as 2**38.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.tables import read, stored

SCALE, SHIFT, LARGEST = 1024, 100_000, 2.0**38
COMPONENTS = 8


def finite(vector: Column) -> Column:
    """Whether a vector has entries and all are finite."""
    return (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def fit_list(vectors: DataFrame) -> DataFrame:
    """The usable rows of ``vectors`` (vec_id, embedding)."""
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).filter(finite(F.col("vector")))
    size = F.size("vector")
    commonest = usable.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return usable.filter(size == (commonest["size"] if commonest else 0))


def on_grid(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of integers."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.floor(SCALE * np.clip(values, -LARGEST, LARGEST)).astype(np.int64) + SHIFT


class Moments:
    """Count and sums of the fit list, to centre vectors without rounding."""

    def __init__(self, n: int, sums: list[int], reach: int):
        self.n = n
        # Python's integers where products with the largest entry could pass 64 bits.
        self.exact = np.int64 if 2 * n * reach < 2**62 else object
        self.sums = np.array(sums, self.exact)

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """n times each vector's distance from the mean."""
        return grid.astype(self.exact) * self.n - self.sums

    def deviation(self, centred: np.ndarray) -> list[int]:
        """The exact squared length of each centred vector."""
        largest = max(int(np.abs(centred).max(initial=0)), 1)
        exact = self.exact if centred.shape[1] * largest**2 < 2**63 else object
        return (centred.astype(exact) ** 2).sum(axis=1).tolist()


def moments(fit: DataFrame) -> Moments | None:
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                grid = on_grid(batch["vector"])
                reach = np.abs(grid).max(axis=0)
                places, counts = np.arange(grid.shape[1], dtype=np.int32), np.full(grid.shape[1], len(grid))
                yield pa.RecordBatch.from_pydict({"place": places, "n": counts, "total": grid.sum(axis=0), "reach": reach})

    parts = fit.select("vector").mapInArrow(sums, "place int, n long, total long, reach long").groupBy("place")
    rows = sorted(parts.agg(F.sum("n"), F.sum(F.col("total").cast("decimal(38,0)")), F.max("reach")).collect())
    return Moments(rows[0][1], [int(row[2]) for row in rows], max(row[3] for row in rows)) if rows else None


def covariance(fit: DataFrame, known: Moments) -> np.ndarray:
    """The covariance matrix, each task's share summed before it moves."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                centred = known.centred(on_grid(batch["vector"])).astype(float) / known.n
                total = total + centred.T @ centred
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "part": total.ravel()})

    cells = fit.select("vector").mapInArrow(scatter, "cell long, part double").groupBy("cell").agg(F.sum("part")).collect()
    matrix = np.empty(len(known.sums) ** 2)
    for cell, value in cells:
        matrix[cell] = value / known.n
    return matrix.reshape(len(known.sums), -1)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T equal to the matrix: triangular but for the order of its rows, largest pivots first.

    It has as many columns as the matrix has rank.
    """
    left, columns = matrix.copy(), []
    least = len(matrix) * np.finfo(float).eps * np.diag(matrix).max(initial=0)
    for _ in range(len(matrix)):
        pivot = int(np.argmax(np.diag(left)))
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        left[pivot], left[:, pivot] = 0, 0
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(matrix)).T


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor times a rotation that makes its columns orthogonal, by one-sided Jacobi.

    Each step rotates disjoint pairs of columns at once; a sweep's steps meet all pairs.
    """
    columns = np.hstack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    count, tolerance = columns.shape[1], len(factor) * np.finfo(float).eps
    for _ in range(sweeps):
        order, worst = np.arange(count), 0.0
        for _ in range(count - 1):
            one, two = order[: count // 2], order[: count // 2 - 1 : -1]
            a, b = columns[:, one], columns[:, two]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            turn = np.abs(ab) > tolerance * np.sqrt(aa * bb)
            worst = max(worst, turn.sum())
            ratio = (bb - aa) / np.where(turn, 2 * ab, 1)
            tangent = np.where(turn, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, one], columns[:, two] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not worst:
            break
    return columns


def principal_components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues over zero, falling, and their unit eigenvectors as columns."""
    columns = orthogonal_columns(pivoted_cholesky(matrix))
    values = (columns**2).sum(axis=0)
    order = np.argsort(-values, kind="stable")[: np.count_nonzero(values)]
    return values[order], columns[:, order] / np.sqrt(values[order])


def identity_error(whitened: DataFrame, count: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most, over all its cells."""
    entry = [F.col("whitened")[place] for place in range(count)]
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    found = whitened.agg(F.count("*"), *(F.covar_pop(entry[i], entry[j]) for i, j in pairs)).first()[1:]
    return max((abs(value - (i == j)) for value, (i, j) in zip(found, pairs)), default=0.0)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per usable row of ``vectors`` (vec_id, embedding) and component, from 1: the vector's whitened coordinate.

    ``n`` is the number of usable vectors, ``deviation`` the exact squared length
    of n times the vector less the sum of all, ``explained`` the component's share
    of the variance.
    """
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    fit = fit_list(vectors)
    known = moments(fit)
    matrix = covariance(fit, known) if known else np.zeros((0, 0))
    values, directions = principal_components(matrix)
    values, directions = values[:components], directions[:, :components]
    scaled = directions / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                centred = known.centred(on_grid(batch["vector"]))
                coordinates = (centred.astype(float) / known.n) @ scaled
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], pa.array(known.deviation(centred), pa.decimal128(38)), pa.array(list(coordinates))],
                    ["vec_id", "deviation", "whitened"],
                )

    whitened = stored(fit.mapInArrow(project, f"vec_id {id_type}, deviation decimal(38,0), whitened array<double>"))
    shares = F.array(*map(F.lit, (values / np.trace(matrix)).tolist())) if len(values) else F.array().cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(known.n if known else 0).cast("long").alias("n"), "deviation",
        "whitened", shares[F.col("place")].alias("explained"), F.lit(identity_error(whitened, len(values))).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All embeddings on their first eight components; a deviation that 64 bits can't hold is null."""
    return whiten(read(spark, lake_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
