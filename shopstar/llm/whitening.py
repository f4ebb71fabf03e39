"""Whiten embeddings: project them on their leading principal components, each with variance 1.

The covariance is summed up in parallel over the distinct vectors. Its leading
eigenvalues and eigenvectors come from a Householder reduction to tridiagonal
form, bisection by Sturm counts, and inverse iteration in which vectors of close
eigenvalues are kept orthogonal. Only these small matrices stand on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.tables import read
from shopstar.session import ScratchTables

COMPONENTS = 4
#: Entries are rounded down to multiples of 1 / STEPS.
STEPS = 256
#: Eigenvalues closer than this share of the largest form a cluster.
CLUSTER = 1e-3
#: A component with less than this share of the largest eigenvalue is rounding noise.
NOISE = 1e-12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the Householder vectors that lead there."""
    a, reflectors = matrix.astype(float), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            below = a[k + 1:, k + 1:]
            p = below @ v
            p -= (v @ p) * v
            below -= 2 * (np.outer(v, p) + np.outer(p, v))
            a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        reflectors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflectors


def eigenvalues_below(diagonal: np.ndarray, beside: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each of ``x``: the negative terms of the Sturm sequence."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    count, q = np.zeros(len(x), int), np.ones(len(x))
    for a, b in zip(diagonal, np.r_[0.0, beside], strict=True):
        with np.errstate(over="ignore"):  # an infinite term counts by its sign
            q = a - x - b * b / q
        q = np.where(np.abs(q) < least, -least, q)
        count += q < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, largest first, each bisected until no double lies between its bounds."""
    radius = np.r_[0.0, np.abs(beside)] + np.r_[np.abs(beside), 0.0]
    low, high = np.full(k, (diagonal - radius).min()), np.full(k, np.nextafter((diagonal + radius).max(), np.inf))
    wanted = len(diagonal) - np.arange(k)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = eigenvalues_below(diagonal, beside, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, largest first, and unit eigenvectors as columns.

    The sign makes each vector's largest entry positive.
    """
    diagonal, beside, reflectors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, k)
    whole = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    scale = max(np.abs(values).max(), 1e-100)
    vectors, cluster = np.empty((len(matrix), k)), 0
    for j in range(k):
        if j and values[j - 1] - values[j] > CLUSTER * scale:
            cluster = j
        # A shift by some units in the last place, different for equal values, keeps the system solvable.
        shifted = whole - (values[j] + (j - cluster + 1) * 4 * np.finfo(float).eps * scale) * np.eye(len(matrix))
        v = np.random.default_rng(j).standard_normal(len(matrix))
        for _ in range(5):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            v /= np.linalg.norm(v)
            near = vectors[:, cluster:j]
            for _ in range(2):
                v -= near @ (near.T @ v)
        vectors[:, j] = v / np.linalg.norm(v)
    for at in reversed(range(len(reflectors))):
        below = vectors[at + 1:]
        below -= 2 * np.outer(reflectors[at], reflectors[at] @ below)
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(k)])


def in_steps(vector: Column | str) -> Column:
    """A vector's entries as whole multiples of 1 / STEPS, rounded down; null if one is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, size: int, add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``add(x)`` over batches of vectors ``x``; each task gives one such array, and their sum comes to the driver."""
    like = add(np.zeros((1, size), np.int64))
    shape, kind = like.shape, like.dtype

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            if batch.num_rows:
                total += add(_matrix(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "v"])

    sums = rows.select("x").mapInArrow(partial, f"at long, v {'long' if kind == np.int64 else 'double'}").groupBy("at").agg(
        F.sum("v").alias("v")).toArrow()
    out = np.zeros(int(np.prod(shape)), kind)
    out[sums["at"].to_numpy()] = sums["v"].to_numpy()
    return out.reshape(shape)


class Whitening(NamedTuple):
    """What was learned from ``n`` distinct vectors.

    ``sums`` of their entries; ``values`` (variances) and ``components`` (as
    columns); ``explained``, each component's share of the whole variance; and
    ``identity_error``, the largest difference between the covariance of the
    whitened vectors, as measured on them, and the identity matrix.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(vectors: DataFrame, k: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening from the distinct vectors ``x`` (arrays of whole numbers, all of one length).

    Gives fewer than ``k`` components if the vectors vary in fewer directions,
    and None without any variation.
    """
    first = vectors.first()
    if first is None or not len(first.x):
        return None
    n, size = vectors.count(), len(first.x)
    sums = _summed(vectors, size, lambda x: x.sum(axis=0))
    mean = sums / n
    covariance = _summed(vectors, size, lambda x: (x - mean).T @ (x - mean)) / n
    values, components = leading_components(covariance, min(k, size))
    real = values > NOISE * np.trace(covariance)
    values, components = values[real], components[:, real]
    if not len(values):
        return None
    project = components / np.sqrt(values)

    def moments(x: np.ndarray) -> np.ndarray:
        whitened = np.c_[np.ones(len(x)), (x - mean) @ project]
        return whitened.T @ whitened

    found = _summed(vectors, size, moments) / n
    error = np.abs(found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:]) - np.eye(len(values))).max()
    return Whitening(n, sums, values, components, values / np.trace(covariance), float(error))


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """For each vector the exact sum of ``(n * x - sums) ** 2``; None beyond 64 bits."""
    rough = ((n * x.astype(float) - sums) ** 2).sum(axis=1)
    quick = ((n * x - sums) ** 2).sum(axis=1)  # may overflow only where the rough sum is large
    exact = lambda row: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums, strict=True))
    found = [int(q) if r < 2**62 else exact(row) for q, r, row in zip(quick, rough, x, strict=True)]
    return [f if f < 2**63 else None for f in found]


def whiten(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = COMPONENTS) -> DataFrame:
    """Each vector's coordinates on up to ``k`` leading components, one row each.

    The key, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors learned from), ``deviation`` (sum of squared differences from the
    mean, times ``n`` squared; null beyond 64 bits), ``whitened``,
    ``explained`` and ``identity_error``. Rows whose vector is null, or holds a
    null or an entry that isn't finite, are left out, and so are vectors of
    another length than most distinct ones have (the longer of equally common
    ones). Copies count once for the fit, but each row is returned. Vectors
    that don't vary have no components, and so no rows.
    """
    scratch = ScratchTables(embeddings.sparkSession, "whitening")
    rows = embeddings.select(F.col(key), in_steps(vector).alias("x")).where("x is not null")
    vectors = scratch.put(rows.select("x").distinct(), "vectors")
    length = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    kind = embeddings.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    learned = fit(vectors.where(F.size("x") == length.length), k) if length else None
    if learned is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    n, sums, values, components, explained, error = learned
    project, mean, found = components / np.sqrt(values), sums / n, len(values)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            each = np.repeat(np.arange(len(x)), found)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)), pa.array(deviations(x, n, sums), pa.int64()).take(pa.array(each)),
                pa.array(((x - mean) @ project).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error)),
            ], [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.where(F.size("x") == length.length).mapInArrow(transform, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their four leading components, each with variance 1."""
    return whiten(read(spark, data_dir, "embeddings"))
