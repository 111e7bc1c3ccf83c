"""Whiten vectors along the leading eigenvectors of their covariance.

Components become integers in steps of 1/``STEPS``, so sums over all rows are exact
and don't depend on how the table is partitioned. The covariance comes from two
such sums: of the vectors, and of the products of vectors centred on the
rounded mean.

Spectrum slicing finds its leading eigenvalues one by one. The inertia of the
shifted covariance (the signs in its LDLᵀ factorisation) counts the eigenvalues
above a shift; halving an interval isolates one of them, Rayleigh quotient
iteration converges to it cubically, and two more counts certify its number.
The covariance has one row for each component, which bounds what the driver holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.texts import read_documents, written
from rivulet.llm.vectors import as_matrix, is_finite, most_components
from rivulet.session import ship_code

STEPS = 1024
ORIGIN = 100_000            # added to every component
LARGEST = 2.0 ** 40         # components beyond this many steps count as this many
COMPONENTS = 8
NEGLIGIBLE = 1e-12          # share of the largest eigenvalue below which one counts as zero


def positive_count(matrix: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix are above zero, by an LDLᵀ factorisation.

    Pivots are the largest entry on the diagonal, or a two-by-two block around
    the largest other entry (one eigenvalue of each sign) where the diagonal is small.
    """
    left, count = matrix.copy(), 0
    while len(left):
        size = np.abs(left)
        diagonal = int(np.argmax(size.diagonal()))
        np.fill_diagonal(size, 0)
        i, j = np.unravel_index(np.argmax(size), size.shape)
        if max(abs(left[diagonal, diagonal]), size[i, j]) == 0:
            break
        if abs(left[diagonal, diagonal]) >= 0.64 * size[i, j]:
            pivot = [diagonal]
            count += left[diagonal, diagonal] > 0
        else:
            pivot = [i, j]
            count += 1
        rest = np.delete(np.arange(len(left)), pivot)
        across = left[np.ix_(rest, pivot)]
        left = left[np.ix_(rest, rest)] - across @ np.linalg.solve(left[np.ix_(pivot, pivot)], across.T)
        left = (left + left.T) / 2
    return int(count)


def _above(matrix: np.ndarray, shift: float) -> int:
    return positive_count(matrix - shift * np.eye(len(matrix)))


def _converge(matrix: np.ndarray, shift: float, found: np.ndarray, scale: float, start: int) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, orthogonal to those found."""
    vector = np.random.default_rng(start).normal(size=len(matrix))
    value = shift
    for step in range(60):
        vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        if step > 2:    # a few steps at the fixed shift lead to the vector meant
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= 4e-16 * len(matrix) * scale:
                break
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + 1e-15 * scale) * np.eye(len(matrix)), vector)
    vector /= np.linalg.norm(vector)
    return float(vector @ matrix @ vector), vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues above zero, falling, and their unit vectors as rows.

    Equal eigenvalues get orthogonal vectors of their common space.
    """
    values, vectors = [], np.empty((0, len(matrix)))
    scale = float(np.abs(matrix).sum(axis=1).max()) if len(matrix) else 0.0
    for number in range(1, min(count, len(matrix)) + 1):
        low, high = NEGLIGIBLE * scale, 1.001 * scale
        above_low, above_high = _above(matrix, low), 0
        if above_low < number:
            break
        while True:
            # Halve until ``number`` is alone in the interval, or the interval has no width left.
            while (above_high, above_low) != (number - 1, number) or high - low > 0.1 * high:
                middle = (low + high) / 2
                if high - low <= 1e-14 * scale:
                    break
                above = _above(matrix, middle)
                if above >= number:
                    low, above_low = middle, above
                else:
                    high, above_high = middle, above
            value, vector = _converge(matrix, (low + high) / 2, vectors, scale, number)
            margin = 1e-13 * scale
            if _above(matrix, value - margin) >= number > _above(matrix, value + margin):
                break
            if high - low <= 1e-14 * scale:
                raise ArithmeticError(f"eigenvalue {number} can't be told from its neighbours")
            middle = (low + high) / 2
            above = _above(matrix, middle)
            low, high, above_low, above_high = (middle, high, above, above_high) if above >= number else (
                low, middle, above_low, above)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _steps(column: pa.Array, components: int) -> np.ndarray:
    return np.clip(np.floor(STEPS * as_matrix(column, components)), -LARGEST, LARGEST) + ORIGIN


def _sums(source: DataFrame, per_batch) -> np.ndarray:
    """The sum over all rows of the arrays that ``per_batch`` gives for each batch of vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(per_batch(batch.column(0)) for batch in batches if len(batch))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "part"])

    # Whole numbers are added as such, so that the order of partitions doesn't matter.
    parts = source.mapInArrow(run, "at long, part double").groupBy("at")
    whole = parts.agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("whole"), F.sum("part").alias("total"))
    return np.array([[int(r.whole), r.total] for r in whole.orderBy("at").collect()], dtype=object).reshape(-1, 2)


def _squared_distances(steps: np.ndarray, rows: int, sums: list[int]) -> pa.Array:
    """The sum over dimensions of (rows * x - S)², exact; null where it exceeds 64 bits.

    Arithmetic modulo 2**64 gives every sum that fits; an estimate tells which do.
    """
    low_bits = np.array([(s + 2 ** 63) % 2 ** 64 - 2 ** 63 for s in sums], dtype="i8")
    off = steps.astype("i8") * rows - low_bits
    exact = (off * off).sum(axis=1)
    estimate = ((steps * rows - np.array(sums, dtype=float)) ** 2).sum(axis=1)
    return pa.array(exact, mask=(exact < 0) | (estimate > 1.5 * 2.0 ** 63))


def whiten_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                   count: int = COMPONENTS) -> DataFrame:
    """One row for each vector and leading component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``n`` is the number of vectors, ``deviation`` the sum over dimensions of
    (n * x - S)² for a vector x in steps and the sum S of all of them (null where it
    exceeds 64 bits), ``whitened`` the vector's distance from the mean along the
    component in standard deviations, ``explained`` the component's share of the
    variance, and ``identity_error`` how far the covariance of all whitened vectors
    is from the identity matrix, at most.

    Vectors that are null or hold null or non-finite components are left out;
    short ones end in zeros. Null and repeated ids are treated like others.
    Components without variance don't exist: equal vectors, a single one or an
    empty table give no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    source = written(vectors.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{vector}`").alias("vector")).where(
        is_finite("vector")), "whitening")
    size, rows, only = most_components(source, "vector"), source.count(), source.select("vector")
    schema = (f"vec_id {source.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if not size:
        return spark.createDataFrame([], schema)
    sums = _sums(only, lambda v: _steps(v, size).sum(axis=0))[:, 0]
    near = np.array([round(s / rows) for s in sums], dtype=float)

    def products(column: pa.Array) -> np.ndarray:
        x = _steps(column, size) - near
        return (x.T @ x).ravel()

    offset = np.array([int(s) - rows * int(m) for s, m in zip(sums, near)], dtype=object)
    squares = _sums(only, products)[:, 0].reshape(size, size)
    covariance = ((rows * squares - np.outer(offset, offset)) / rows ** 2).astype(float)
    values, axes = leading_eigenpairs(covariance, count)
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled = (axes / np.sqrt(values)[:, None]).T
    rest = (offset / rows).astype(float)

    def project(column: pa.Array) -> np.ndarray:
        return (_steps(column, size) - near - rest) @ scaled

    def moments(column: pa.Array) -> np.ndarray:
        x = project(column)
        return np.concatenate([x.sum(axis=0), (x.T @ x).ravel()])

    found = _sums(only, moments)[:, 1].astype(float) / rows
    mean, second = found[:len(values)], found[len(values):].reshape(len(values), -1)
    error = float(np.abs(second - np.outer(mean, mean) - np.eye(len(values))).max())
    explained = values / np.trace(covariance)
    totals = [int(s) for s in sums]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            each = pa.array(np.repeat(np.arange(len(batch)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(each),
                pa.array(np.tile(np.arange(1, k + 1, dtype="i4"), len(batch))),
                pa.array(np.full(k * len(batch), rows)),
                _squared_distances(_steps(batch.column(1), size), rows, totals).take(each),
                pa.array(project(batch.column(1)).ravel()),
                pa.array(np.tile(explained, len(batch))),
                pa.array(np.full(k * len(batch), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return source.mapInArrow(describe, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings of a data folder."""
    return whiten_vectors(read_documents(spark, folder, "embeddings"))
