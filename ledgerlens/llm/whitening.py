"""Whiten embeddings: project them on the leading directions of their covariance
and scale each to unit variance.

Spark sums the vectors, then the products of their centred entries, one partial
sum per task.  The covariance matrix has only as many rows as a vector has
entries, so its eigenvectors are found in one place: Householder reflections make
it tridiagonal, bisection with Sturm counts finds the leading eigenvalues, and
inverse iteration finds their vectors, made orthogonal within clusters of close
eigenvalues.  The components are then sent to all tasks for the projection.

Entries are counted in 64ths, shifted by a constant, so that all sums are exact
integers and do not depend on how rows are dealt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STEPS, SHIFT = 64, 1_000_000
#: Tasks that merge the partial sums of all others.
MERGERS = 32
_SMALL = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the unit
    vectors of the Householder reflections that lead to it."""
    a, reflections = matrix.astype(float).copy(), []
    for k in range(len(a) - 2):
        v = np.zeros(len(a))
        v[k + 1:] = a[k + 1:, k]
        v[k + 1] += np.copysign(np.linalg.norm(v), v[k + 1])
        size = np.linalg.norm(v)
        if size > 0:
            v /= size
            w = a @ v
            w -= (v @ w) * v
            a -= 2 * (np.outer(v, w) + np.outer(w, v))
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflections


def sturm_counts(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each value."""
    floor = _SMALL ** 2 * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) + np.finfo(float).tiny
    q, below = diagonal[0] - at, np.zeros(len(at), int)
    for i in range(len(diagonal)):
        if i:
            q = diagonal[i] - at - off[i - 1] ** 2 / q
        q = np.where(np.abs(q) < floor, -floor, q)
        below += q < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues, falling, each bisected until its interval cannot shrink."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.insert(off, 0, 0))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(count)  # so many eigenvalues are not above the sought one
    for _ in range(200):
        middle = (low + high) / 2
        if ((middle == low) | (middle == high)).all():
            break
        above = sturm_counts(diagonal, off, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    return (low + high) / 2


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns.

    Directions without variance, up to rounding, are left out.
    """
    diagonal, off, reflections = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, min(count, len(matrix)))
    scale = np.abs(values).max(initial=0)
    values = values[values > len(matrix) * _SMALL * scale]
    tri = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    vectors, rng = np.zeros((len(matrix), len(values))), np.random.default_rng(5)
    cluster = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * scale:
            cluster = i
        # A shift off the eigenvalue by rounding keeps the system solvable.
        shifted = tri - (value + (i - cluster + 1) * 4 * _SMALL * scale) * np.eye(len(tri))
        v = rng.standard_normal(len(tri))
        for _ in range(4):
            v = np.linalg.solve(shifted, v)
            for _ in range(2):
                v -= vectors[:, cluster:i] @ (vectors[:, cluster:i].T @ v)
                v /= np.linalg.norm(v)
        vectors[:, i] = v
    for v in reversed(reflections):
        vectors -= 2 * np.outer(v, v @ vectors)
    return values, vectors


def _fixed_point(batch: pa.RecordBatch) -> np.ndarray:
    """Vectors of a batch as rows of integers."""
    if not batch.num_rows:
        return np.zeros((0, 0), np.int64)
    entries = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    return np.floor(STEPS * entries).astype(np.int64) + SHIFT


def _deviations(x: np.ndarray, count: int, sums: list[int]) -> np.ndarray:
    """count * x - sums, exactly; Python integers where 64 bits could overflow."""
    if count * int(np.abs(x).max(initial=0)) >= 1 << 62:
        return x.astype(object) * count - np.array(sums, object)
    return x * count - np.array(sums, np.int64)


def _square_sums(deviations: np.ndarray) -> list[int | None]:
    """Exact sums of squares per row; None beyond 38 digits."""
    most = int(np.abs(deviations).max(initial=0))
    if most ** 2 * deviations.shape[1] >= 1 << 62:
        deviations = deviations.astype(object)
    return [total if total < 10 ** 38 else None for total in (deviations * deviations).sum(axis=1).tolist()]


def covariance(vectors: DataFrame, rows: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """Covariance, divisor n, of the ``size`` figures that ``rows`` gives for every vector.

    Each task centres its rows on their own mean before it multiplies them; the
    means of the tasks, centred on the mean of all, add what lies between tasks.
    """
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, mean, products = 0, np.zeros(size), np.zeros((size, size))
        for batch in batches:
            if not batch.num_rows:
                continue
            own = rows(batch)
            centre = own.mean(axis=0)
            own, step, total = own - centre, centre - mean, count + len(own)
            products += own.T @ own + np.outer(step, step) * (count * len(own) / total)
            mean, count = mean + step * (len(own) / total), total
        if count:
            yield pa.RecordBatch.from_pydict({"n": [count], "mean": [mean.tolist()], "products": [products.ravel().tolist()]})

    parts = vectors.mapInArrow(scatter, "n long, mean array<double>, products array<double>")

    def merge(rows: Iterator[tuple[int, list[float], list[float]]]) -> tuple[int, np.ndarray, np.ndarray]:
        count, mean, products = 0, np.zeros(size), np.zeros(size * size)
        for n, own, own_products in rows:
            step, total = np.asarray(own) - mean, count + n
            products = products + np.asarray(own_products) + np.outer(step, step).ravel() * (count * n / total)
            mean, count = mean + step * (n / total), total
        return count, mean, products

    # A fixed number of tasks merges the partial sums, and what they give is merged here.
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, mean, products = merge((r["n"], r["mean"], r["products"]) for b in batches for r in b.to_pylist())
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n], "mean": [mean.tolist()], "products": [products.tolist()]})

    groups = parts.repartition(MERGERS).mapInArrow(merged, parts.schema)
    n, _, products = merge((r["n"], r["mean"], r["products"]) for r in groups.collect())
    return products.reshape(size, size) / max(n, 1)


def usable_vectors(embeddings: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Id and vector, as doubles, of rows whose vector has entries, all of them finite
    and within 64 bits when counted in steps."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float(2 ** 62 // STEPS)))
    return (embeddings.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
            .select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("vector")))


def whiten(embeddings: DataFrame, components: int = 32, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Whitened coordinates of every vector on the leading components.

    One row per vector and component: the id, component (from 1, by falling
    variance), n (vectors), deviation (sum over entries of (n * x - sum of x)^2, exact,
    where x is an entry in 64ths), whitened, explained (the component's share
    of the variance) and identity_error (how far the covariance of the whitened
    coordinates is from the identity, at most).

    Vectors that are null or empty, or hold null or non-finite entries (or ones of
    10^16 and more, which count as such), are left out.
    Repeated rows count as often as they occur; a null id stays null; other columns are not
    read.  Directions without variance have no component, so that an empty table,
    one vector or equal ones give no rows.  Vectors of different lengths are refused.
    """
    usable = usable_vectors(embeddings, id_column, vector)
    id_type = embeddings.schema[id_column].dataType
    sizes = usable.agg(F.min(F.size("vector")), F.max(F.size("vector")), F.count(F.lit(1))).first()
    schema = T.StructType([T.StructField(id_column, id_type), T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType()),
                           T.StructField("deviation", T.DecimalType(38, 0)), *[T.StructField(c, T.DoubleType()) for c in ("whitened", "explained", "identity_error")]])
    if not sizes[2]:
        return embeddings.sparkSession.createDataFrame([], schema)
    if sizes[0] != sizes[1]:
        raise ValueError(f"vectors have from {sizes[0]} to {sizes[1]} entries")
    size, count = sizes[1], sizes[2]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, object)
        for batch in batches:
            if batch.num_rows:
                x = _fixed_point(batch)
                total += (x if len(x) * int(np.abs(x).max()) < 1 << 62 else x.astype(object)).sum(axis=0).astype(object)
        yield pa.RecordBatch.from_pydict({"entry": pa.array(range(size), pa.int32()), "total": pa.array([str(t) for t in total])})

    totals = (usable.select("vector").mapInArrow(add, "entry int, total string")
              .groupBy("entry").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    sums = [int(r["total"]) for r in sorted(totals)]

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return (_deviations(_fixed_point(batch), count, sums) / count).astype(float)

    matrix = covariance(usable.select("vector"), centred, size)
    values, vectors = leading_components(matrix, components)
    if not len(values):
        return embeddings.sparkSession.createDataFrame([], schema)
    projection, explained = vectors / np.sqrt(values), values / np.trace(matrix)

    identity = covariance(usable.select("vector"), lambda batch: centred(batch) @ projection, len(values))
    error = float(np.abs(identity - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            deviations = _deviations(_fixed_point(batch), count, sums)
            whitened = (deviations / count).astype(float) @ projection
            rows, k = whitened.shape
            of_row = pa.array(np.repeat(np.arange(rows), k))
            squares = pa.array(_square_sums(deviations), pa.decimal128(38, 0)) if rows else None
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(of_row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, count)),
                 squares.take(of_row), pa.array(whitened.ravel()), pa.array(np.tile(explained, rows)), pa.array(np.full(rows * k, error))], names=schema.names)

    return usable.mapInArrow(project, schema)
