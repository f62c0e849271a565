"""Whitening of embeddings: uncorrelated components of equal variance, by slicing the spectrum.

The covariance is added up in the tasks; only the matrix itself, whose size is that of
one vector squared, reaches Spark's driver. There the number of eigenvalues above a
shift is read from the signs of an LDLᵀ factorisation of the shifted matrix. Halving
intervals by these counts isolates each leading eigenvalue. Rayleigh quotient
iteration, which converges cubically, then gives it to full precision with its
eigenvector, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Components are rounded to this share of one, as integers above OFFSET.
SCALE = 64
OFFSET = 1_000_000
PRODUCTS = "i int, j int, total double"
WHITENED = "id long, deviation decimal(38,0), whitened array<double>"
EPSILON = np.finfo(np.float64).eps


def whiten(vectors: DataFrame, components: int = 32, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Every vector's leading principal components, scaled to variance one.

    One row per vector and component: the id, ``component`` from 1 by falling
    variance, ``n`` (vectors taken part), ``deviation`` (exact; the vector's squared
    distance from the mean, times ``n`` squared), ``whitened``, ``explained`` (the
    component's share of the total variance) and ``identity_error`` (how far the
    covariance of all ``whitened`` is from the identity, at most).

    Vectors are first rounded down to multiples of 1/64. Null vectors and those with
    null or non-finite entries are left out. So are vectors of another length than
    the most common one (the longer, if two are equally common), and empty ones.
    Repeated rows count as often as they occur. Components without variance, as when
    all vectors are equal, have null ``whitened``. Entries of 10^15 and more raise an
    error, as they can't be rounded exactly.
    """
    rows = _rounded(vectors, id_column, vector_column)
    sizes = rows.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = sizes or (0, 0)
    rows = rows.where(F.col("size") == size).select("id", "x")
    sums = np.zeros(size, np.int64)
    for i, total in rows.mapInArrow(_sums, "i int, total long").groupBy("i").agg(F.sum("total")).collect():
        sums[i] = total
    centre = sums / max(n, 1)
    covariance = _covariance(rows, centre, lambda x: x)
    values, axes = leading_eigenpairs(covariance, min(components, size))
    trace = float(np.trace(covariance))
    # Below this a variance is only the rounding of the others.
    some = values > size * EPSILON * trace
    scaled = axes[:, some] / np.sqrt(values[some])
    error = 0.0
    if some.any():
        error = float(np.abs(_covariance(rows, centre, lambda x: x @ scaled) - np.eye(some.sum())).max())
    explained = (values / trace).tolist() if trace else [0.0] * len(values)

    found = rows.mapInArrow(lambda batches: _whiten(batches, n, sums, centre, scaled, len(values)), WHITENED)
    # One value per component, then one row per component.
    parts = F.arrays_zip("whitened", F.lit(explained).cast("array<double>").alias("explained"))
    return found.select("id", "deviation", F.posexplode(parts).alias("at", "part")).select(
        F.col("id").alias(id_column),
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "part.whitened",
        "part.explained",
        F.lit(error).alias("identity_error"),
    )


def _rounded(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id``, ``size`` and the rounded vector ``x`` of all usable vectors."""
    vector: Column = F.col(vector_column).cast("array<double>")
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    small = F.forall("vector", lambda c: F.abs(c) < 1e15)
    return (
        vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
        .where(F.col("vector").isNotNull() & (F.size("vector") > 0))
        .where(finite)
        .withColumn("vector", F.when(small, F.col("vector")).otherwise(F.raise_error(F.lit("an entry is too large"))))
        .select("id", F.size("vector").alias("size"), F.transform("vector", lambda c: F.floor(c * SCALE) + OFFSET).alias("x"))
    )


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(len(batch), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        if len(batch):
            total = total + _matrix(batch).sum(0)
    if np.ndim(total):
        yield pa.record_batch({"i": np.arange(len(total), dtype=np.int32), "total": total})


def _covariance(rows: DataFrame, centre: np.ndarray, image) -> np.ndarray:
    """The covariance of ``image(x - centre)``, a linear function, over all rows; divisor n.

    Each task adds up its products; they are summed by place in the matrix. A last
    column of ones gives the number of rows and what rounding left of the mean.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                y = np.column_stack([image(_matrix(batch) - centre), np.ones(len(batch))])
                total = total + y.T @ y
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.record_batch({"i": i.astype(np.int32), "j": j.astype(np.int32), "total": total[i, j]})

    cells = rows.mapInArrow(products, PRODUCTS).groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas()
    if cells.empty:
        return np.zeros((len(centre), len(centre)))
    size = int(cells["j"].max()) + 1
    total = np.zeros((size, size))
    total[cells["i"], cells["j"]] = total[cells["j"], cells["i"]] = cells["total"]
    mean = total[-1, :-1] / total[-1, -1]
    return total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean)


def _whiten(
    batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, centre: np.ndarray, scaled: np.ndarray, components: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        x = _matrix(batch)
        apart = n * x - sums
        if len(sums) * float(np.abs(apart).max()) ** 2 >= 2.0**63:
            apart = apart.astype(object)  # integers of any size
        deviation = pa.array([int(d) for d in (apart * apart).sum(1)], pa.decimal128(38, 0))
        values = np.full((len(x), components), np.nan)
        values[:, : scaled.shape[1]] = (x - centre) @ scaled
        flat = pa.array(values.ravel(), pa.float64(), from_pandas=True)  # NaN becomes null
        lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, components, dtype=np.int32), flat)
        yield pa.record_batch({"id": batch["id"], "deviation": deviation, "whitened": lists})


def leading_eigenpairs(matrix: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``number`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Equal eigenvalues get orthogonal eigenvectors. Raises ArithmeticError if the
    counts don't confirm an eigenvalue's number.
    """
    size = len(matrix)
    values, axes = np.zeros(number), np.zeros((size, number))
    norm = float(np.abs(matrix).sum(1).max()) if size else 0.0
    if not norm:
        return values, np.eye(size, number)
    spectrum = Spectrum(matrix / norm)
    low, high = spectrum.slices(number)
    start = np.random.default_rng(0).standard_normal((size, number))
    for k in range(number):
        values[k], axes[:, k] = _refine(matrix / norm, low[k], high[k], start[:, k], axes[:, :k])
    order = np.argsort(-values, kind="stable")
    values, axes = values[order], axes[:, order]
    slack = 64 * size * EPSILON
    if (spectrum.above(values + slack) > np.arange(number)).any() or (spectrum.above(values - slack) <= np.arange(number)).any():
        raise ArithmeticError("an eigenvalue was missed")
    return values * norm, axes


class Spectrum:
    """Counts of a symmetric matrix's eigenvalues above any shift.

    The matrix is made tridiagonal once by reflections, which keeps its eigenvalues.
    The LDLᵀ factorisation of a shifted tridiagonal matrix is stable without
    pivoting, and one pass over the rows serves many shifts.
    """

    def __init__(self, matrix: np.ndarray):
        a = matrix.copy()
        for k in range(len(a) - 2):
            x = a[k + 1 :, k]
            mirror = x.copy()
            mirror[0] += np.copysign(np.linalg.norm(x), x[0])
            length = np.linalg.norm(mirror)
            if length:
                mirror /= length
                a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
                a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
        self.diagonal, self.beside = np.diag(a).copy(), np.append(0.0, np.diag(a, -1) ** 2)

    def above(self, shifts: np.ndarray) -> np.ndarray:
        """How many eigenvalues are above each shift: the positive pivots (inertia)."""
        count = np.zeros(len(shifts), int)
        pivot = np.ones(len(shifts))
        for diagonal, beside in zip(self.diagonal, self.beside):
            pivot = diagonal - shifts - beside / pivot
            pivot = np.where(np.abs(pivot) < EPSILON**2, -(EPSILON**2), pivot)
            count += pivot > 0
        return count

    def slices(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """An interval around each leading eigenvalue, apart from its neighbours unless they are all but equal."""
        low, high, k = np.full(number, -1.1), np.full(number, 1.1), np.arange(number)
        while True:
            inside = self.above(low) - self.above(high)
            # Narrow enough to tell neighbours apart, and for the iteration to start close by.
            wide = (high - low > 16 * EPSILON) & ((inside > 1) | (high - low > 1e-3 * np.abs(high)))
            if not wide.any():
                return low, high
            middle = (low + high) / 2
            more = self.above(middle) > k
            low, high = np.where(wide & more, middle, low), np.where(wide & ~more, middle, high)


def _refine(matrix: np.ndarray, low: float, high: float, vector: np.ndarray, before: np.ndarray) -> tuple[float, np.ndarray]:
    """The eigenvalue between ``low`` and ``high`` and its eigenvector, by Rayleigh quotient iteration.

    The vector is kept at right angles to those found before, for equal eigenvalues.
    """
    size = len(matrix)
    slack = 16 * size * EPSILON

    def apart(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - before @ (before.T @ v)
        return v / np.linalg.norm(v)

    vector, shift = apart(vector), (low + high) / 2
    best, least = (shift, vector), np.inf
    for step in range(30):
        try:
            vector = apart(np.linalg.solve(matrix - shift * np.eye(size), vector))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += EPSILON
            continue
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        near = low - slack <= value <= high + slack
        if near and error < least:
            best, least = (value, vector), error
        elif near and step > 3:
            break
        # The quotient is the next shift once it is in the interval; until then the middle stays.
        shift = value if near and step else (low + high) / 2
    return best
