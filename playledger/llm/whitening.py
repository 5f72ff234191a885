"""Whitened embeddings: independent components of unit variance, the strongest first.

The covariance of the distinct vectors is factored by a Cholesky decomposition that takes
the largest remaining variance first. One-sided Jacobi rotations then make the factor's
columns orthogonal: their squared lengths are the eigenvalues of the covariance and their
directions its eigenvectors. Working on the factor instead of the covariance keeps small
eigenvalues exact, too.

Spark adds up sums and scatter matrices; only one matrix of dimensions x dimensions, the
same size for any number of rows, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playledger.llm.groups import chunk
from playledger.llm.vectors import integer_vectors
from playledger.session import materialize

#: A component of an embedding becomes floor(SCALE * component) + SHIFT.
SCALE = 64
SHIFT = 1_000_000
#: Vectors with a component from this on are left out; their integers would lose digits.
TOO_LARGE = 2.0**40
COMPONENTS = 16
#: Tasks that add up partial sums before the driver does.
ADDERS = 16

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


@dataclass
class Whitening:
    """Mean and components of n distinct vectors; column k of ``axes`` is a unit vector."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x minus the mean, rounded once: the difference is taken in whole numbers."""
        base = self.sums // self.n
        return (x - base) - (self.sums - base * self.n) / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.axes / np.sqrt(self.eigenvalues)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T = matrix and one column for each independent dimension."""
    rest, columns = matrix.copy(), []
    smallest = np.finfo(float).eps * len(matrix) * max(np.diag(matrix).max(initial=0), 0)
    for _ in range(len(matrix)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= smallest:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest -= np.outer(column, column)
        rest[pivot] = rest[:, pivot] = 0
    return np.array(columns).T.reshape(len(matrix), len(columns))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor's columns after Jacobi rotations, all orthogonal, the longest first.

    Each step rotates disjoint pairs of columns at once; a sweep meets every pair.
    """
    n = factor.shape[1]
    columns = np.hstack([factor, np.zeros((len(factor), n % 2))])
    ring = np.arange(columns.shape[1])
    half, limit = len(ring) // 2, np.finfo(float).eps * max(len(factor), 1)
    turned = n > 1
    while turned:
        turned = False
        for _ in range(len(ring) - 1):
            i, j = ring[:half], ring[half:][::-1]
            a, b = columns[:, i], columns[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            turn = np.abs(ab) > limit * np.sqrt(aa * bb)
            if turn.any():
                turned = True
                i, j, a, b, aa, bb, ab = i[turn], j[turn], a[:, turn], b[:, turn], aa[turn], bb[turn], ab[turn]
                z = (bb - aa) / (2 * ab)
                tan = np.where(z < 0, -1, 1) / (np.abs(z) + np.hypot(1, z))
                cos = 1 / np.hypot(1, tan)
                columns[:, i], columns[:, j] = cos * (a - tan * b), cos * (b + tan * a)
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
    lengths = (columns * columns).sum(0)
    return columns[:, np.argsort(-lengths, kind="stable")[:n]]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum over all batches of what ``part`` gives for a matrix of vectors; None without rows."""
    schema = f"sum array<{kind}>"

    def add(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        whole = None
        for x in arrays:
            whole = x if whole is None else whole + x
        if whole is not None:
            yield pa.record_batch([pa.array([whole])], names=["sum"])

    def first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(part(_matrix(b.column(0))).ravel() for b in batches if b.num_rows)

    def again(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(row for b in batches if b.num_rows for row in _matrix(b.column(0)))

    sums = vectors.select("x").mapInArrow(first, schema).repartition(ADDERS).mapInArrow(again, schema).toArrow()
    return _matrix(chunk(sums["sum"])).sum(0) if sums.num_rows else None


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of distinct vectors; None if there are none.

    There are fewer components than asked for if the vectors vary in fewer dimensions.
    """
    sums = total(vectors, lambda x: np.append(x.sum(0), len(x)), "long")
    if sums is None:
        return None
    n, size = int(sums[-1]), len(sums) - 1
    found = Whitening(n, sums[:-1], np.zeros((size, 0)), np.zeros(0), np.zeros(0))

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = found.centred(x)
        return centred.T @ centred

    covariance = total(vectors, scatter, "double").reshape(size, size) / n
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    eigenvalues = (columns * columns).sum(0)
    found.explained = (eigenvalues / max(np.trace(covariance), np.finfo(float).tiny))[:components]
    found.eigenvalues = eigenvalues[:components]
    found.axes = columns[:, :components] / np.sqrt(found.eigenvalues)
    return found


def identity_error(vectors: DataFrame, found: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    def products(x: np.ndarray) -> np.ndarray:
        white = found.project(x)
        return white.T @ white

    k = len(found.eigenvalues)
    return float(np.abs(total(vectors, products, "double").reshape(k, k) / found.n - np.eye(k)).max()) if k else 0.0


def _deviations(x: np.ndarray, found: Whitening) -> pa.Array:
    """The exact sum of (n * x - sums)**2 for each vector; null where a long can't hold it."""
    base = found.sums // found.n
    away = x - base
    largest = found.n * (int(np.abs(away).max(initial=0)) + 1)
    if largest**2 * x.shape[1] < 2**63:
        return pa.array(((away * found.n - (found.sums - base * found.n))**2).sum(1))
    exact = ((x.astype(object) * found.n - found.sums.astype(object))**2).sum(1)
    return pa.array([v if v < 2**63 else None for v in exact], pa.int64())


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, numbered from 1 by falling eigenvalue.

    ``whitened`` is the coordinate, ``explained`` the component's share of all variance,
    ``deviation`` the squared distance from the mean times n squared, and
    ``identity_error`` the largest error of the whitened covariance. Vectors that are null
    or empty, or hold null, non-finite or huge entries, give no rows. Equal vectors count
    once for the components and are all returned. Vectors without any variance, or an
    empty table, give no rows; other columns are ignored.
    """
    vectors = integer_vectors(embeddings, SCALE, SHIFT, TOO_LARGE).select("vec_id", "x")
    vectors = materialize(vectors, "integer-vectors")
    distinct = materialize(vectors.select("x").distinct(), "distinct-vectors")
    found = fit(distinct, components)
    if found is None:
        return embeddings.sparkSession.createDataFrame([], RESULT)
    error, k = identity_error(distinct, found), len(found.eigenvalues)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            each = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.record_batch(
                [batch.column(0).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), found.n)), _deviations(x, found).take(each),
                 pa.array(found.project(x).ravel()), pa.array(np.tile(found.explained, len(x))),
                 pa.array(np.full(len(each), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, RESULT)


def corpus_whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest components of all embeddings."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
