"""Whitening of embeddings along their leading directions.

Whitened vectors have variance one in every direction and no correlation, so
no single direction rules their distances. The directions are the leading
eigenvectors of the vectors' covariance, which Spark gathers in two passes. They
are found by slicing the spectrum: the signs in an LDL^T factorization of the
shifted covariance count the eigenvalues above the shift, bisection on these
counts parts each eigenvalue from the others, Rayleigh quotient iteration then
closes in on it, and two more counts prove its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Leading components that are kept.
COMPONENTS = 8
_PIVOT = (1 + 17**0.5) / 8
_EPS = float(np.finfo(float).eps)


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are above ``shift``: the positive ones of D in LDL^T.

    Pivots are chosen by Bunch and Kaufman's rule. A pair of rows taken as one pivot has one positive eigenvalue.
    """
    a, above = matrix - shift * np.eye(len(matrix)), 0

    def to_front(at: int, row: int) -> None:
        a[[at, row]] = a[[row, at]]
        a[:, [at, row]] = a[:, [row, at]]

    while len(a):
        size, pair = abs(a[0, 0]), False
        if len(a) > 1:
            row = 1 + int(np.argmax(abs(a[1:, 0])))
            most = abs(a[row, 0])
            if size < _PIVOT * most:
                others = np.delete(abs(a[row]), row).max()
                if size * others < _PIVOT * most**2:
                    pair = abs(a[row, row]) < _PIVOT * others
                    to_front(int(pair), row)
        if pair:
            above += 1
            a = a[2:, 2:] - a[2:, :2] @ np.linalg.solve(a[:2, :2], a[:2, 2:])
        else:
            above += a[0, 0] > 0
            a = a[1:, 1:] - np.outer(a[1:, 0], a[0, 1:] / a[0, 0]) if a[0, 0] else a[1:, 1:]
    return int(above)


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a positive semidefinite matrix, falling, and their unit eigenvectors as rows.

    Eigenvalues that rounding can't tell from zero are left out. Equal ones have any orthonormal vectors of their space.
    """
    size = len(matrix)
    top = float(abs(matrix).sum(axis=1).max()) if size else 0.0
    least = 4 * size * _EPS * top
    counts: dict[float, int] = {top * (1 + 1e-9) + least: 0}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_above(matrix, shift)
        return counts[shift]

    values, vectors, rng = [], np.zeros((0, size)), np.random.default_rng(1)
    for number in range(1, min(wanted, above(least)) + 1 if top else 1):
        while True:
            high = min(s for s, n in counts.items() if n < number)
            low = max(s for s, n in counts.items() if n >= number)
            alone = counts[low] == number and counts[high] == number - 1
            if high - low <= least or alone and high - low <= 1e-3 * high:
                break
            above((high + low) / 2)
        value, vector = (high + low) / 2, rng.standard_normal(size)
        for step in range(40):
            vector -= vectors.T @ (vectors @ vector)
            vector /= np.linalg.norm(vector)
            if step >= 3:  # the first steps keep the middle of the slice as their shift
                value = float(vector @ matrix @ vector)
                if np.linalg.norm(matrix @ vector - value * vector) <= least:
                    break
            shifted = matrix - value * np.eye(size)
            try:
                vector = np.linalg.solve(shifted, vector)
            except np.linalg.LinAlgError:
                vector = np.linalg.solve(shifted + least * np.eye(size), vector)
        if above(value - 2 * least) < number or above(value + 2 * least) >= number:
            raise ArithmeticError(f"eigenvalue {number} of the covariance did not converge")
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: the number and sums of the fitted vectors, and the leading directions."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Differences from the mean, times the number of vectors: exact for whole numbers."""
        return vectors * self.sums.dtype.type(self.count) - self.sums

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) / self.count @ self.directions.T / np.sqrt(self.variances)


def _kind(rows: DataFrame, column: str) -> type:
    return np.float64 if dict(rows.dtypes)[column] in ("array<double>", "array<float>") else np.int64


def _vectors(column: pa.Array, kind: type, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, length)


def _sums(rows: DataFrame, column: str, kind: type, length: int, measure: Callable[[np.ndarray], np.ndarray], result: str = "double") -> np.ndarray:
    """Add up an array of numbers that ``measure`` makes from each batch of vectors; its size may not depend on their number."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = measure(_vectors(batch.column(0), kind, length)).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "part"])

    parts = rows.select(column).mapInArrow(partial, f"place long, part {result}")
    return np.array([r["part"] for r in parts.groupBy("place").agg(F.sum("part").alias("part")).orderBy("place").collect()])


def complete_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is not null and has only finite entries."""
    def finite(x):
        return x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))

    return rows.where(F.col(column).isNotNull() & (F.size(column) > 0) & F.forall(column, finite))


def fit_whitening(rows: DataFrame, column: str, length: int, components: int = COMPONENTS) -> Whitening:
    """Fit a whitening to all rows, whose vectors are complete and have ``length`` entries.

    Only sums over the dimensions and their pairs reach the driver.
    """
    kind = _kind(rows, column)
    *sums, count = _sums(rows, column, kind, length, lambda v: np.append(v.sum(axis=0), kind(len(v))), "long" if kind is np.int64 else "double")
    means = Whitening(int(count), np.array(sums), np.zeros(0), np.zeros(0), 0.0)

    def products(vectors: np.ndarray) -> np.ndarray:
        centred = means.centred(vectors) / means.count
        return centred.T @ centred

    covariance = _sums(rows, column, kind, length, products).reshape(length, length) / means.count
    variances, directions = leading_eigenpairs((covariance + covariance.T) / 2, components)
    return Whitening(means.count, means.sums, variances, directions, float(np.trace(covariance)))


def whitened_components(rows: DataFrame, key: str, column: str, components: int = COMPONENTS) -> DataFrame:
    """Whiten vectors along their leading components.

    Returns for each row and component, numbered from 1 by falling variance:
    the key; ``component``; ``n``, the number of vectors fitted; ``deviation``,
    the squared distance from the mean times n², exact for vectors of whole
    numbers and null where it exceeds a long; ``whitened``; ``explained``, the
    component's share of the variance; and ``identity_error``, how far the
    covariance of the whitened vectors is from the identity. Rows whose vector
    is null or empty, has null or non-finite entries, or has another length than
    most are left out. Components without variance are left out too, so equal
    vectors, or a single one, give no rows. Null keys and repeated rows are kept.
    """
    rows = complete_vectors(rows.select(F.col(key).alias("key"), F.col(column).alias("vector")), "vector")
    number = _kind(rows, "vector")
    schema = f"key {dict(rows.dtypes)['key']}, component int, deviation {'long' if number is np.int64 else 'double'}, whitened double"
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = usual["length"] if usual else 0
    rows = rows.where(F.size("vector") == length)
    fitted = fit_whitening(rows, "vector", length, components) if usual else None
    if fitted is None or not len(fitted.variances):
        return _named(rows.sparkSession.createDataFrame([], schema), key, 0, F.lit(None).cast("double"), 0.0)
    size = len(fitted.variances)

    def moments(vectors: np.ndarray) -> np.ndarray:
        white = fitted.apply(vectors)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    *products, means = _sums(rows, "vector", number, length, moments).reshape(size + 1, size) / fitted.count
    error = float(abs(np.array(products) - np.outer(means, means) - np.eye(size)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(batch.column(1), number, length)
            apart = fitted.centred(vectors)
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviations = pa.array((np.where(fits[:, None], apart, 0) ** 2).sum(axis=1), mask=None if number is np.float64 else ~fits)
            nth = np.repeat(np.arange(len(batch)), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(nth)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(batch))),
                 deviations.take(pa.array(nth)), pa.array(fitted.apply(vectors).ravel())], ["key", "component", "deviation", "whitened"])

    shares = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances])
    found = rows.mapInArrow(project, schema)
    return _named(found, key, fitted.count, F.element_at(shares, F.col("component")), error)


def _named(found: DataFrame, key: str, count: int, explained, error: float) -> DataFrame:
    return found.select(F.col("key").alias(key), "component", F.lit(count).cast("long").alias("n"), "deviation", "whitened",
                        explained.alias("explained"), F.lit(error).alias("identity_error"))
