"""Whitening embeddings by spectral divide and conquer.

Tasks add up the vectors' sums and then their covariance; both have the size
of the vectors' dimensions, however many vectors there are.  The covariance is
taken apart on Spark's driver: the polar factor of the matrix less a shift is
its sign, which projects onto the eigenvectors above the shift.  Each of the
two subspaces has a smaller matrix of its own, which is split in turn until
single components are left.  The table of components goes to every task, which
projects its vectors.

Vectors are fixed-point numbers.  Their sums are exact in whatever order tasks
finish, and a large common offset costs no precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.common import Scratch

EPS = float(np.finfo(float).eps)
#: Larger numbers are cut to this before they become fixed-point ones.
LARGEST = 2.0 ** 40
_ROWS = 4096


def fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """``floor(scale * entry) + offset`` for each entry; null for a vector that
    is null or has an entry that is null, infinite or not a number."""
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(whole, F.transform(vector, lambda c: F.floor(
        F.greatest(F.least(c.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))) + offset))


def polar_sign(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, which has the same
    eigenvectors and the signs of the eigenvalues.

    Dynamically weighted Halley iterations: ``low`` bounds the singular values
    from below, and each step takes the weights that raise that bound most.
    Six or seven steps do for any matrix."""
    eye = np.eye(len(a))
    x, low = a / np.linalg.norm(a), EPS
    while 1 - low > 4 * EPS:
        square = low * low
        root = np.sqrt(1 + (4 * (1 - square) / square ** 2) ** (1 / 3))
        weight = root + np.sqrt(8 - 4 * (root * root - 1) + 8 * (2 - square) / (square * root)) / 2
        over = (weight - 1) ** 2 / 4
        under = weight + over - 1
        low = min(1.0, low * (weight + over * square) / (1 + under * square))
        if under > 100:  # badly conditioned: by QR
            q, _ = np.linalg.qr(np.vstack([np.sqrt(under) * x, eye]))
            x = over / under * x + (weight - over / under) / np.sqrt(under) * q[:len(a)] @ q[len(a):].T
        else:
            x = over / under * x + (weight - over / under) * np.linalg.solve(eye + under * x @ x, x)
        x = (x + x.T) / 2
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the subspaces of larger and smaller eigenvalues."""
    size, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    start = np.random.default_rng(size).normal(size=(size, size))
    for way in (0, 0.2, -0.2, 0.5, -0.5, 0.05, -0.05):  # a shift on an eigenvalue gives it no sign
        projector = (polar_sign(a - (mean + way * spread) * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size and np.linalg.norm(projector @ projector - projector) < 1e-10 * size:
            basis, _ = np.linalg.qr(projector @ start[:, :rank])
            basis, _ = np.linalg.qr(projector @ basis, mode="complete")
            return basis[:, :rank], basis[:, rank:]
    return None


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit eigenvectors as columns."""
    scale = np.linalg.norm(covariance)
    parts, found = [np.eye(len(covariance))], []
    while parts:
        basis = parts.pop()
        own = basis.T @ covariance @ basis
        own = (own + own.T) / 2
        even = np.linalg.norm(own - np.trace(own) / len(own) * np.eye(len(own))) <= 4 * EPS * scale
        halves = None if len(own) == 1 or even else _halves(own)
        if halves:
            parts += [basis @ half for half in halves]
        else:  # one component, or several that rounding cannot tell apart
            found.append(basis)
    vectors = np.hstack(found)
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ik,kj->j", vectors, covariance, vectors, optimize=True)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _matrices(column: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    """The vectors of a column as matrices of bounded height."""
    for row in range(0, len(column), _ROWS):
        some = column.slice(row, _ROWS)
        yield slice(row, row + len(some)), some.flatten().to_numpy(zero_copy_only=False).reshape(len(some), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for _, x in _matrices(batch.column(0)):
            total = x.sum(0) if total is None else total + x.sum(0)
    if total is not None:
        yield pa.record_batch({"entry": pa.array(range(len(total)), pa.int32()), "total": pa.array(total, pa.int64())})


def _products(centre: Callable[[np.ndarray], np.ndarray]):
    """Rows of the sum of each centred vector times itself."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, x in _matrices(batch.column(0)):
                y = centre(x)
                total = y.T @ y if total is None else total + y.T @ y
        if total is not None:
            yield pa.record_batch({"entry": pa.array(range(len(total)), pa.int32()), "row": pa.array(list(total), pa.list_(pa.float64()))})
    return products


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for entry, row in zip(batch.column(0).to_pylist(), batch.column(1)):
            totals[entry] = totals.get(entry, 0) + row.values.to_numpy()
    yield pa.record_batch({"entry": pa.array(totals, pa.int32()), "row": pa.array(list(totals.values()), pa.list_(pa.float64()))})


def covariance(vectors: DataFrame, count: int, centre: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The covariance of a table's only column, with divisor ``count``.  Each
    task sends one matrix; its rows are added up apart from each other."""
    shape = "entry int, row array<double>"
    rows = vectors.mapInArrow(_products(centre), shape).repartition("entry").mapInArrow(_added, shape)
    return np.array([r.row for r in sorted(rows.collect())]) / count


class _Centre:
    """Vectors less their mean; whole numbers until the last division."""

    def __init__(self, count: int, sums: np.ndarray) -> None:
        self.count = count
        self._whole, self._rest = np.divmod(sums, count)

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """``count * x - sums``."""
        return (x - self._whole) * self.count - self._rest

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self.scaled(x) / self.count


def _deviations(y: np.ndarray) -> list[int | None]:
    """Exact sums of squares; null where one passes 64 bits."""
    rough = np.square(y.astype(float)).sum(1)
    exact = np.square(y).sum(1).tolist()
    for i in np.flatnonzero(rough > 2.0 ** 62):
        square = sum(v * v for v in y[i].tolist())
        exact[i] = square if square < 1 << 63 else None
    return exact


def _whitener(model):
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, projection = model.value
        for batch in batches:
            for rows, x in _matrices(batch.column(1)):
                yield pa.record_batch({
                    "id": batch.column(0)[rows], "deviation": pa.array(_deviations(centre.scaled(x)), pa.int64()),
                    "whitened": pa.array(list(centre(x) @ projection), pa.list_(pa.float64()))})
    return whiten


def whiten(rows: DataFrame, id_col: str, vector_col: str, components: int = 32) -> DataFrame:
    """One row per vector and component: id, ``component`` (from 1, by falling
    variance), ``n`` vectors in all, ``deviation`` (the squared distance from
    the mean, times n squared), ``whitened`` (the vector's coordinate, with
    mean 0 and variance 1), ``explained`` (the component's share of all
    variance) and ``identity_error``, the largest difference between the
    covariance of the whitened coordinates and the identity matrix.

    ``vector_col`` has whole numbers, see ``fixed_point``.  Null and empty
    vectors are dropped, and so are vectors whose length is not the most
    frequent one.  Repeated rows and null ids each give their rows.  Where the
    vectors do not vary, as with a single one, there is nothing to scale:
    ``whitened`` is null in such components and they count for no error.  A
    ``deviation`` beyond 64 bits is null."""
    spark = rows.sparkSession
    kind = rows.schema[id_col].dataType.simpleString()
    vectors = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("x")).where("size(x) > 0")
    common = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    shape = f"id {kind}, deviation long, whitened array<double>"
    if common is None:
        projected, count, values, error = spark.createDataFrame([], shape), 0, np.zeros(0), None
    else:
        length, count = common
        vectors = vectors.where(F.size("x") == length)
        sums = vectors.select("x").mapInArrow(_sums, "entry int, total long").groupBy("entry").agg(F.sum("total")).collect()
        centre = _Centre(count, np.array([total for _, total in sorted(sums)]))
        values, basis = principal_components(covariance(vectors.select("x"), count, centre))
        varied = int((values[:components] > len(values) * EPS * max(values[0], 0)).sum())
        model = spark.sparkContext.broadcast((centre, basis[:, :varied] / np.sqrt(values[:varied])))
        projected = Scratch(spark, "whitening").save(vectors.mapInArrow(_whitener(model), shape))
        error = None
        if varied:  # the coordinates are centred already
            error = float(np.abs(covariance(projected.select("whitened"), count, np.asarray) - np.eye(varied)).max())
    total = values.sum()
    shares = [(i + 1, float(v / total) if total > 0 else None) for i, v in enumerate(values[:components])]
    parts = F.array(*[F.struct(F.lit(i).alias("component"), F.lit(share).cast("double").alias("explained")) for i, share in shares])
    if not shares:
        parts = F.array().cast("array<struct<component: int, explained: double>>")
    return projected.withColumn("part", F.explode(parts)).select(
        F.col("id").alias(id_col), "part.component", F.lit(count).cast("long").alias("n"), "deviation",
        F.get("whitened", F.col("part.component") - 1).alias("whitened"), "part.explained",
        F.lit(error).cast("double").alias("identity_error"))
