"""Whitening of embeddings: leading principal components, each scaled to variance one.

The covariance is summed over all tasks from vectors centred on whole numbers, so its sums are exact and don't depend on
how rows are dealt. The driver holds only that matrix. It is brought to tridiagonal form by Householder reflections; the
leading eigenvalues are found by bisection on Sturm counts, their vectors by inverse iteration, where vectors of close
eigenvalues are kept orthogonal. Tasks then project the vectors on the few components.

Entries count as whole numbers, floor(1024 * entry) + 100000. Rows are left out if the vector is null, holds a null or a
number that isn't finite or is over a thousand million, or has another length than most vectors. Without rows the result is empty. Components without
variance are left out. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.tables import field_type, read_table

LARGEST = 1e9
CLUSTER = 1e-3  # eigenvalues closer than this share of the largest get orthogonal vectors explicitly


def whole_vectors(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be used, and their entries as whole numbers, one row per vector."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), length), False)
    kept = np.flatnonzero(fits.to_numpy(zero_copy_only=False))
    entries = column.take(pa.array(kept)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
    usable = (np.abs(entries) <= LARGEST).all(axis=1)  # false for NaN, which stands for nulls too
    return kept[usable], np.floor(1024 * entries[usable]).astype(np.int64) + 100_000


def _summed(vectors: DataFrame, length: int, sums: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``sums`` of every batch of vectors, a flat array, added up over all tasks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = sums(whole_vectors(batch.column(0), length)[1])
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.astype(np.float64))], ["place", "part"])

    rows = vectors.mapInArrow(add, "place bigint, part double").groupBy("place").agg(F.sum("part").alias("total")).collect()
    result = np.zeros(len(rows))
    for row in rows:
        result[row.place] = row.total
    return result


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal matrix q with q.T @ matrix @ q tridiagonal, by Householder reflections."""
    a, q = matrix.copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        if not np.any(v[1:]):
            continue
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        v /= np.linalg.norm(v)
        a[k + 1:, :] -= 2 * np.outer(v, v @ a[k + 1:, :])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, most: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix, falling, by bisection on the number of eigenvalues below a value."""
    size = len(diagonal)
    reach = np.abs(np.concatenate([beside, [0]])) + np.abs(np.concatenate([[0], beside]))
    low, high = np.full(most, (diagonal - reach).min()), np.full(most, (diagonal + reach).max())
    tiny = np.finfo(float).tiny
    wanted = size - 1 - np.arange(most)  # so many eigenvalues are smaller
    for _ in range(200):
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            break
        below, pivot = np.zeros(most, int), np.ones(most)
        for k in range(size):
            pivot = diagonal[k] - middle - (beside[k - 1] ** 2 / pivot if k else 0)
            pivot = np.where(np.abs(pivot) < tiny ** 0.5, -(tiny ** 0.5), pivot)
            below += pivot < 0
        low, high = np.where(below <= wanted, middle, low), np.where(below <= wanted, high, middle)
    return (low + high) / 2


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors as columns, by inverse iteration; those of close eigenvalues are made orthogonal in every step."""
    size, scale = len(diagonal), max(np.abs(values).max(), np.finfo(float).tiny)
    matrix = np.diag(diagonal) + np.diag(beside, -1) + np.diag(beside, 1)
    starts = np.random.default_rng(0)
    found = np.zeros((size, len(values)))
    for k, value in enumerate(values):
        close = found[:, :k][:, np.abs(values[:k] - value) < CLUSTER * scale]
        vector = starts.standard_normal(size)
        shifted = matrix - (value + (k + 1) * 4 * np.finfo(float).eps * scale) * np.eye(size)  # off the eigenvalue by a hair, so it can be solved
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector)
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector -= close @ (close.T @ vector)
            vector /= np.linalg.norm(vector)
        found[:, k] = vector
    return found


def principal_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading eigenvalues, falling, and their unit eigenvectors as columns; those without variance are left out."""
    diagonal, beside, turned = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, beside, min(most, len(covariance)))
    values = values[values > np.trace(covariance) * 1e-12]
    return values, turned @ eigenvectors(diagonal, beside, values) if len(values) else np.zeros((len(covariance), 0))


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 8) -> DataFrame:
    """Rows (id, component, n, deviation, whitened, explained, identity_error) for every usable vector and component.

    ``deviation`` is n squared times the vector's squared distance from the mean, exact; NULL where that exceeds 64 bits.
    ``explained`` is the component's share of all variance, ``identity_error`` how far the covariance of all whitened values is from the identity.
    """
    schema = f"id {field_type(vectors, id_column)}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    only = vectors.select(F.col(vector_column).alias("vector"))
    lengths = only.where(F.size("vector") > 0).groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths.length if lengths else 0
    # Sums stay exact in doubles up to 2^53; high and low digits apart keep them far below.
    totals = _summed(only, length, lambda x: np.concatenate([[len(x)], (x >> 20).sum(axis=0), (x & (2**20 - 1)).sum(axis=0)])) if length else np.zeros(0)
    n = int(totals[0]) if len(totals) else 0
    if not n:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    sums = [int(high) * 2**20 + int(low) for high, low in zip(totals[1:length + 1], totals[length + 1:])]
    centre = np.array([round(s / n) for s in sums])
    rest = np.array([(s - n * int(c)) / n for s, c in zip(sums, centre)])  # what the whole-number centre lacks to the mean

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - centre).astype(np.float64)
        return (y.T @ y).ravel()

    covariance = _summed(only, length, products).reshape(length, length) / n - np.outer(rest, rest)
    values, axes = principal_components(covariance, components)
    scaled = axes / np.sqrt(values)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - rest) @ scaled

    def moments(x: np.ndarray) -> np.ndarray:
        w = project(x)
        return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])

    found = len(values)
    if not found:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    measured = _summed(only, length, moments) / n
    error = float(np.abs(measured[found:].reshape(found, found) - np.outer(measured[:found], measured[:found]) - np.eye(found)).max())
    explained = values / np.trace(covariance)
    exact_sums = np.array(sums)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, x = whole_vectors(batch.column(1), length)
            away = n * x - exact_sums
            fits = (away.astype(np.float64) ** 2).sum(axis=1) < 2**63 * (1 - 1e-9)
            deviation = pa.array((away * away).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(kept)), found))
            count = len(each)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(kept)).take(each), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(kept))),
                 pa.repeat(pa.scalar(n, pa.int64()), count), deviation.take(each), pa.array(project(x).ravel()),
                 pa.array(np.tile(explained, len(kept))), pa.repeat(pa.scalar(error), count)],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(F.col(id_column), F.col(vector_column)).mapInArrow(rows, schema).withColumnRenamed("id", id_column)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's embeddings on their eight leading components."""
    return whiten(read_table(spark, folder, "embeddings"))
