"""Embedding whitening: leading principal components found by spectrum slicing.

Every entry c of a vector counts as floor(GRID * c), so all sums are sums of whole numbers and do not depend on
how the rows are spread (as long as they stay below 2 ** 53). A fixed offset of the entries would cancel in
everything returned. The covariance is that of the distinct vectors, so a vector that is stored many times
weighs as much as any other; products are formed of entries less those of a vector of the table.

The eigenvalues of the covariance are isolated by slicing its spectrum: the number of negative pivots in the
LDL' factors of the matrix less a shift tells how many eigenvalues lie below the shift. Rayleigh quotient
iteration then converges to each, and two more counts certify that it is the one of that number. The counts
are taken on the tridiagonal form, where they are stable and cost one pass over the diagonal.

Vectors that are null, hold a null or non-finite entry or have another length than most of the table's (of
equally frequent lengths the longest) are left out. Components without variance cannot be whitened and are
left out, so a table of n distinct vectors has fewer than n components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID = 64
COMPONENTS = 16
_EPS = np.finfo(float).eps


@dataclass
class Whitening:
    """What whitens a vector: less `origin` and `mean`, times each row of `axes`, by the root of its variance."""

    vectors: int
    origin: np.ndarray
    sums: np.ndarray  # of the entries less `origin`, over the distinct vectors
    variances: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and next diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one (Householder)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def eigenvalues_below(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each shift: negative pivots of the shifted matrix's LDL' factors."""
    tiny = _EPS**2 * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), 1e-200)
    pivot = np.full(len(shifts), np.inf)
    below = np.zeros(len(shifts), int)
    for d, square in zip(diagonal, np.append(0, beside) ** 2):
        pivot = d - shifts - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def _sliced(diagonal: np.ndarray, beside: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds around each of the `count` largest eigenvalues; where eigenvalues differ, its neighbours lie at least
    four times the bounds' width beyond them, so that any shift within the bounds is by far the nearest to it."""
    reach = np.abs(diagonal) + np.append(0, np.abs(beside)) + np.append(np.abs(beside), 0)
    limit = reach.max() * (1 + 1e-9) + 1e-300
    number = len(diagonal) - 1 - np.arange(count)  # eigenvalues below the one sought
    low, high = np.full(count, -limit), np.full(count, limit)
    while True:
        apart = 4 * (high - low)
        alone = (eigenvalues_below(diagonal, beside, low - apart) == number) & (eigenvalues_below(diagonal, beside, high + apart) == number + 1)
        wide = high - low > np.where(alone, 1e-3 * np.abs(low + high), 4 * _EPS * limit)
        if not wide.any():
            return low, high
        middle = (low + high) / 2
        above = eigenvalues_below(diagonal, beside, middle) <= number
        low, high = np.where(wide & above, middle, low), np.where(wide & ~above, middle, high)


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues, falling, and their unit eigenvectors as rows; fewer if some are zero.

    Eigenvectors of equal eigenvalues are any orthogonal ones. The largest entry of each is positive.
    """
    diagonal, beside = tridiagonal(covariance)
    scale = np.abs(diagonal).max(initial=0)
    values, axes = [], np.zeros((0, len(covariance)))
    start = np.random.default_rng(5).normal(size=(count, len(covariance)))
    for low, high, vector in zip(*_sliced(diagonal, beside, min(count, len(covariance))), start):
        if high <= max(len(covariance) * _EPS * scale * 8, 1e-200):
            break
        shift = (low + high) / 2
        for step in range(40):
            try:
                vector = np.linalg.solve(covariance - shift * np.eye(len(covariance)), vector)
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                shift += _EPS * scale
                continue
            vector -= axes.T @ (axes @ vector)
            vector -= axes.T @ (axes @ vector)
            vector /= np.linalg.norm(vector)
            value = vector @ covariance @ vector
            residual = np.linalg.norm(covariance @ vector - value * vector)
            if residual <= 8 * _EPS * scale * len(covariance) ** 0.5 and step >= 3:
                break
            # An eigenvalue lies within the residual of the quotient; once that can only be this one, the quotient is the shift.
            if low <= value <= high and residual <= 2 * (high - low):
                shift = value
        slack = 64 * len(covariance) * _EPS * scale
        above, below = len(covariance) - eigenvalues_below(diagonal, beside, np.array([value + slack, value - slack]))
        if not above <= len(values) < below:
            raise ArithmeticError(f"eigenvalue {value} is not number {len(values) + 1}")
        vector *= np.sign(vector[np.abs(vector).argmax()])
        values, axes = [*values, value], np.vstack((axes, vector))
    return np.array(values), axes


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length, none null, as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _usable(embedding: Column) -> Column:
    return embedding.isNotNull() & ~F.exists(embedding, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))


def on_grid(embedding: Column) -> Column:
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * GRID))


def fit(vectors: DataFrame, origin: list[int], components: int = COMPONENTS) -> Whitening:
    """Learn the whitening from the distinct vectors of a table with one column, arrays as long as `origin`."""
    start = np.array(origin, float)
    size = len(start) + 1

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                centred = np.hstack((_matrix(batch.column(0)) - start, np.ones((batch.num_rows, 1))))
                total += centred.T @ centred
        if total[-1, -1]:
            cells = np.flatnonzero(np.triu(np.ones_like(total)))
            yield pa.record_batch([pa.array(cells), pa.array(total.reshape(-1)[cells])], names=["cell", "total"])

    sums = vectors.distinct().mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(size * size)
    total[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    total = total.reshape(size, size)
    total = np.triu(total) + np.triu(total, 1).T
    # In Python's own integers, so that nothing cancels: n * sum(xy) - sum(x) * sum(y), over n squared.
    exact = np.array([[int(x) for x in row] for row in total], object)
    count, sums = exact[-1, -1], exact[:-1, -1]
    covariance = ((count * exact[:-1, :-1] - np.outer(sums, sums)) / count**2).astype(float)
    values, axes = leading_components(covariance, components)
    scaled = axes / np.sqrt(values)[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(values))).max(initial=0)
    return Whitening(int(count), start, sums.astype(float), values, axes, values / max(np.trace(covariance), 1e-300), float(error))


def whitened(vector: Column, model: Whitening) -> Column:
    """(deviation, whitened) of each vector on the grid: n squared times its squared distance from the mean, exact
    (null if beyond a long), and its coordinate along every component."""
    scaled = (model.axes / np.sqrt(model.variances)[:, None]).T

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def project(vectors: pa.Array) -> pa.Array:
        centred = _matrix(vectors) - model.origin if len(vectors) else np.zeros((0, len(model.origin)))
        rough = ((centred * model.vectors - model.sums) ** 2).sum(axis=1)
        fits = rough < 2.0**62
        whole = np.where(fits[:, None], centred, 0).astype(np.int64) * model.vectors - model.sums.astype(np.int64)
        along = (centred - model.sums / model.vectors) @ scaled
        offsets = np.arange(len(along) + 1, dtype=np.int32) * along.shape[1]
        return pa.StructArray.from_arrays([
            pa.array((whole**2).sum(axis=1), mask=~fits), pa.ListArray.from_arrays(pa.array(offsets), pa.array(along.reshape(-1)))], ["deviation", "whitened"])

    return project(vector)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per vector and component, from 1 by falling variance: vec_id, component, n (distinct vectors), deviation,
    whitened, explained (the component's share of all variance) and identity_error (the largest entry by which the
    covariance of the whitened vectors differs from the identity)."""
    usable = embeddings.select("vec_id", "embedding").where(_usable(F.col("embedding")))
    lengths = usable.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("rows"), F.first(on_grid(F.col("embedding"))).alias("origin"))
    usual = lengths.where("length > 0").orderBy(F.desc("rows"), F.desc("length")).first()
    if usual is None:
        return _explained(usable.limit(0).select("vec_id", F.lit(None).cast("struct<deviation: long, whitened: array<double>>").alias("w")), 0, [], 0.0)
    vectors = usable.where(F.size("embedding") == usual["length"]).select("vec_id", on_grid(F.col("embedding")).alias("vector"))
    model = fit(vectors.select("vector"), usual["origin"], components)
    return _explained(vectors.select("vec_id", whitened(F.col("vector"), model).alias("w")), model.vectors, model.explained.tolist(), model.identity_error)


def _explained(rows: DataFrame, count: int, explained: list[float], error: float) -> DataFrame:
    rows = rows.select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("place", "whitened"))
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
