"""Whitening of embeddings: projections on the leading principal components, scaled to unit variance.

Entries are first rounded down to whole 256ths, so that sums are exact and equal vectors are
recognised; copies count once in every statistic. Tasks add up centred products, and only the
covariance matrix reaches the driver. Its leading eigenvectors come from Householder
tridiagonalisation, bisection by Sturm counts and inverse iteration; they are broadcast, and each
vector is projected where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.llm.stored import stored

STEPS = 256
ADDED = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reflections of a symmetric matrix: diagonal, side diagonal and basis (matrix = basis T basis')."""
    a, basis = matrix.copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size > 0:
            v /= size
            a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
            basis[:, k + 1 :] -= 2 * np.outer(basis[:, k + 1 :] @ v, v)
    return a.diagonal().copy(), a.diagonal(1).copy(), basis


def count_below(diagonal: np.ndarray, side: np.ndarray, x: float) -> int:
    """Sturm count: how many eigenvalues of the tridiagonal matrix are less than x."""
    count, pivot = 0, 1.0
    for d, s in zip(diagonal.tolist(), [0.0, *(side**2).tolist()], strict=True):
        pivot = d - x - s / pivot
        if pivot == 0:
            pivot = 1e-300
        count += pivot < 0
    return count


def leading_eigenvectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows; those that are zero but for rounding are left out."""
    diagonal, side, basis = tridiagonal(matrix)
    dense = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    reach = np.abs(dense).sum(axis=1).max(initial=0)
    noise = len(matrix) * np.finfo(float).eps * reach
    values, vectors = [], []
    start = np.random.default_rng(0)
    for place in range(len(matrix) - 1, max(len(matrix) - 1 - most, -1), -1):
        low, high = -reach - noise, reach + noise
        while low < (middle := (low + high) / 2) < high:
            low, high = (low, middle) if count_below(diagonal, side, middle) > place else (middle, high)
        if low <= noise:
            break
        near = [v for e, v in zip(values, vectors, strict=True) if e - low <= 1e-3 * reach]
        shifted = dense - (low + noise / len(matrix)) * np.eye(len(matrix))
        vector = start.normal(size=len(matrix))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):  # the second time removes what rounding left
                for other in near:
                    vector -= (vector @ other) * other
        values.append(low)
        vectors.append(vector / np.linalg.norm(vector))
    return np.array(values), np.array(vectors).reshape(-1, len(matrix)) @ basis.T


def matrix_of(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Equally long vectors as the rows of a matrix."""
    values = column.flatten().to_numpy()
    width = len(values) // len(column) if width is None else width
    if not (np.diff(column.offsets.to_numpy()) == width).all():
        raise ValueError("vectors differ in length")
    return values.reshape(len(column), width)


def added_up(vectors: DataFrame, measure: Callable[[pa.Array], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``measure`` over all vectors. Each task adds up its own; the places of the sum are then reduced apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(batch.column(0)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    sums = vectors.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sums.orderBy("place").collect()])


def whiten(rows: DataFrame, column: str = "embedding", components: int = 4) -> DataFrame:
    """Each row once for each component, with its whitened coordinate.

    Adds ``component`` (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (n^2 times the
    squared distance from the mean, exact), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error`` (how far the covariance of the whitened vectors is from the identity). The other
    columns pass through, ``column`` excepted; those named like an added one are replaced.

    Rows whose vector is null or holds a null or non-finite entry are left out. There are fewer components if the
    vectors vary in fewer directions, and none, so no rows, for an empty table or a single distinct vector. Vectors
    of unequal length raise an error.
    """
    spark = rows.sparkSession
    added = [part.split()[0] for part in ADDED.split(", ")]
    kept = [c for c in rows.columns if c not in (*added, column)]
    usable = f"`{column}` IS NOT NULL AND NOT exists(`{column}`, c -> c IS NULL OR isnan(c) OR abs(c) = double('inf'))"
    whole = F.transform(column, lambda c: F.floor(F.lit(STEPS) * c.cast("double")).cast("long"))
    rows = rows.where(usable).select(whole.alias("_vector"), *kept)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[1:]), ADDED])
    fitted = stored(rows.select("_vector").distinct(), "distinct-vectors")

    totals = added_up(fitted, lambda x: np.concatenate([[len(x)], matrix_of(x).sum(axis=0)]), "long")
    if not len(totals):
        return spark.createDataFrame([], schema)
    n, sums = int(totals[0]), totals[1:]
    width, mean = len(sums), sums / n

    def products(x: pa.Array) -> np.ndarray:
        centred = matrix_of(x, width) - mean
        return centred.T @ centred

    covariance = added_up(fitted, products, "double").reshape(width, width) / n
    values, vectors = leading_eigenvectors((covariance + covariance.T) / 2, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    project = spark.sparkContext.broadcast(vectors.T / np.sqrt(values))

    def whitened_products(x: pa.Array) -> np.ndarray:
        white = (matrix_of(x, width) - mean) @ project.value
        return white.T @ white

    white = added_up(fitted, whitened_products, "double").reshape(len(values), -1) / n
    error = float(np.abs(white - np.eye(len(values))).max())
    explained = values / np.trace(covariance)
    squares = sum(int(s) ** 2 for s in sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix_of(batch.column(0), width)
            # The sum of (n x - sums)^2, multiplied out in integers of any size.
            own, mixed = (x**2).sum(axis=1).astype(object), (x.astype(object) @ sums.astype(object))
            deviation = pa.array((n * n * own - 2 * n * mixed + squares).tolist(), pa.decimal128(38, 0))
            row = np.repeat(np.arange(len(x)), k)
            columns = [c.take(pa.array(row)) for c in batch.columns[1:]]
            columns += [pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(row), n))]
            columns += [deviation.take(pa.array(row)), pa.array(((x - mean) @ project.value).ravel())]
            columns += [pa.array(np.tile(explained, len(x))), pa.array(np.full(len(row), error))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[1:], *added])

    return rows.mapInArrow(run, schema)
