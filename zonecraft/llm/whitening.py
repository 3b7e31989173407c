"""Whiten vectors: centred, uncorrelated and of unit variance, strongest directions first.

Two passes over the vectors gather sums that every task forms by itself: first
the mean of each dimension, then the scatter of the centred vectors.  The
scatter is as large as a vector is long, squared, however many vectors there
are.  Its pivoted Cholesky factor L (scatter = L Lᵀ) is turned by one-sided
Jacobi rotations until its columns are orthogonal.  Their squared lengths are
then the eigenvalues of the scatter and their directions its eigenvectors, found
without squaring the factor again, which keeps small eigenvalues exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

LARGEST = 2**63 - 1


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """L with ``scatter = L Lᵀ``, triangular once its rows are sorted by pivot, as many columns as the rank."""
    left = scatter.diagonal().copy()
    enough = left.max(initial=0.0) * len(left) * np.finfo(float).eps
    factor = np.zeros((len(left), 0))
    used = np.zeros(len(left), bool)
    while not used.all():
        pivot = int(np.argmax(np.where(used, -1.0, left)))
        if left[pivot] <= enough:
            break
        column = (scatter[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[used] = 0.0
        factor = np.column_stack([factor, column])
        left -= column**2
        used[pivot] = True
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are orthogonal, longest first.

    Each round turns disjoint pairs together; a sweep meets every pair once.
    """
    turned = factor.copy()
    n = turned.shape[1]
    seats = np.arange(n + n % 2)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(seats) - 1):
            a, b = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            real = (a < n) & (b < n)
            a, b = a[real], b[real]
            x, y = turned[:, a], turned[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            cosine = np.abs(xy) / np.sqrt(xx * yy)
            worst = max(worst, float(cosine.max(initial=0.0)))
            turn = cosine > 1e-16
            zeta = (yy - xx) / np.where(turn, 2 * xy, 1.0)
            tangent = np.where(turn, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.sqrt(1 + zeta**2)), 0.0)
            cos = 1 / np.sqrt(1 + tangent**2)
            sin = cos * tangent
            turned[:, a], turned[:, b] = cos * x - sin * y, sin * x + cos * y
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst < 1e-15 * max(n, 1):
            break
    return turned[:, np.argsort(-(turned**2).sum(0), kind="stable")]


@dataclass(frozen=True)
class Whitening:
    """What a list of vectors looks like: enough to whiten any vector of the same length."""

    n: int
    sums: list[int | float]
    components: np.ndarray  # one unit eigenvector a row
    eigenvalues: np.ndarray
    trace: float

    @property
    def size(self) -> int:
        return len(self.sums)


def usable(vector: str | Column) -> Column:
    """True for vectors that are neither null nor hold null, infinite or undefined entries."""
    column = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce(~bad & (F.size(column) > 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added(vectors: DataFrame, part, number: str) -> dict[int, list]:
    """The sum over all tasks of the rows ``i, values`` that ``part`` makes of a matrix of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], ["i", "parts"])

    rows = vectors.mapInArrow(run, f"i int, parts array<{number}>").select("i", F.posexplode("parts").alias("j", "value"))
    wide = "decimal(38,0)" if number == "bigint" else number
    table: dict[int, list] = {}
    for r in rows.groupBy("i", "j").agg(F.sum(F.col("value").cast(wide)).alias("value")).orderBy("i", "j").toLocalIterator():
        table.setdefault(r["i"], []).append(int(r["value"]) if number == "bigint" else r["value"])
    return table


def _scatter(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    def part(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    table = _added(vectors, part, "double")
    return np.array([table[i] for i in range(len(mean))])


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening | None:
    """Fit to all usable vectors of ``column``; None if there are none.

    Where lengths differ, only vectors of the commonest length count (of the
    greater one in a tie). Sums of whole numbers are exact. There are fewer than
    ``components`` where the vectors vary in fewer directions.
    """
    vectors = vectors.where(usable(column))
    lengths = vectors.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return None
    size, n = lengths["size"], lengths["count"]
    vectors = vectors.where(F.size(column) == size).select(column)
    whole = vectors.schema[0].dataType.elementType.typeName() in ("long", "integer", "short", "byte")
    sums = _added(vectors, lambda x: x.sum(0, keepdims=True), "bigint" if whole else "double")[0]
    scatter = _scatter(vectors, np.array([s / n for s in sums]))
    turned = orthogonal_columns(pivoted_cholesky(scatter))[:, :components]
    norms = np.sqrt((turned**2).sum(0))
    return Whitening(n, sums, (turned / norms).T, norms**2 / n, float(scatter.trace()) / n)


def _deviation(x: np.ndarray, fit: Whitening) -> list[int | None]:
    """Per vector, the sum of (n x - S)² in whole numbers; null where a 64-bit integer can't hold it."""
    sums = np.array(fit.sums, object)
    reach = max(fit.n * int(v) - s for v, s in zip(x.max(0), fit.sums)), max(s - fit.n * int(v) for v, s in zip(x.min(0), fit.sums))
    if max(reach) ** 2 * fit.size <= LARGEST and max(map(abs, fit.sums)) <= LARGEST:
        return ((fit.n * x - sums.astype(np.int64)) ** 2).sum(1).tolist()
    exact = ((fit.n * x.astype(object) - sums) ** 2).sum(1)
    return [int(v) if v <= LARGEST else None for v in exact]


def whitened(vector: str | Column, fit: Whitening) -> Column:
    """A struct of a usable vector's ``values`` along the components and its ``deviation``.

    ``deviation`` is n² times its squared distance from the mean, exact for vectors
    of whole numbers and null for others. Other vectors give null.
    """
    column = F.col(vector) if isinstance(vector, str) else vector
    mean = np.array([s / fit.n for s in fit.sums])
    scaled = fit.components.T / np.sqrt(fit.eigenvalues)

    @F.arrow_udf("struct<values: array<double>, deviation: long>")
    def project(batch: pa.Array) -> pa.Array:
        present = batch.is_valid()
        x = _matrix(batch.filter(present)) if present.true_count else np.zeros((0, fit.size), np.int64)
        values = pa.array(list((x - mean) @ scaled), pa.list_(pa.float64()))
        whole = len(x) > 0 and np.issubdtype(x.dtype, np.integer)
        deviation = pa.array(_deviation(x, fit) if whole else [None] * len(x), pa.int64())
        found = pa.StructArray.from_arrays([values, deviation], ["values", "deviation"])
        place = np.where(present.to_numpy(zero_copy_only=False), np.cumsum(present.to_numpy(zero_copy_only=False)) - 1, -1)
        return found.take(pa.array(place, mask=place < 0))

    return project(F.when(usable(column) & (F.size(column) == fit.size), column))


def identity_error(values: DataFrame, column: str, n: int) -> float:
    """The largest entry, sign aside, of the covariance of whitened vectors minus the identity."""
    first = values.select(F.size(column)).first()
    centre = _added(values.select(column), lambda x: x.sum(0, keepdims=True), "double")[0]
    covariance = _scatter(values.select(column), np.array(centre) / n) / n
    return float(np.abs(covariance - np.eye(first[0])).max())


SCORES = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def component_scores(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whiten ``embedding`` and return one row per vector and component.

    Columns: ``vec_id``, ``component`` (from 1, strongest first), ``n`` (vectors
    fitted), ``deviation``, the ``whitened`` value, the share of all variance that the
    component ``explained``, and the ``identity_error`` of the whole table. Vectors
    that are null, hold null or non-finite entries or are of an uncommon length give
    no rows, nor do tables whose vectors are all equal. Repeated rows all count.
    """
    fit = fit_whitening(vectors, "embedding", components)
    if fit is None or not len(fit.eigenvalues):
        return vectors.sparkSession.createDataFrame([], SCORES)
    rows = vectors.select("vec_id", whitened("embedding", fit).alias("found")).where("found is not null")
    rows = stored(rows.select("vec_id", "found.*"), "whitened")
    share = F.array(*[F.lit(float(e / fit.trace)) for e in fit.eigenvalues])
    return rows.select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(share, F.col("at") + 1).alias("explained"),
        F.lit(identity_error(rows, "values", fit.n)).alias("identity_error"),
    )
