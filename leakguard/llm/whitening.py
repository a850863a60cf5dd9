"""Whiten embeddings along the directions in which they vary most.

Vectors are put on a grid of 1/256, so equal vectors are found exactly and sums
are whole numbers.  Each distinct vector counts once in the statistics, however
often it occurs.  Spark adds up the moments of the distinct vectors; the
covariance has one entry per pair of dimensions, whatever the number of rows.

Its leading eigenvectors come from contour integration (FEAST): solving with the
covariance shifted by points on a circle around an interval, and adding up the
solutions, projects a random subspace onto the eigenvectors whose eigenvalues
lie in the interval; the Rayleigh-Ritz step then tells them apart.  The intervals
are found, and their eigenvalues counted, by the inertia of the shifted matrix,
so none can be missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakguard.llm.stored import stored

GRID = 256
COMPONENTS = 4
LOW_BITS = 20  # sums of grid values are carried in two parts, so that none overflows
QUADRATURE_POINTS = 12
MOST_TURNS = 40
TINY = 1e-300
SAME = 1e-6  # eigenvalues this close, as shares of the total variance, share an interval
NO_VARIANCE = 1e-14
SUMMED_GROUPS = 64


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the fitted vectors; ``directions`` has one column per component."""

    n: int
    sums: tuple[int, ...]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - mean(self.n, self.sums)) @ self.directions / np.sqrt(self.variances)


def mean(n: int, sums: tuple[int, ...]) -> np.ndarray:
    return np.array([s / n for s in sums])


def on_grid(embedding: Column) -> Column:
    """Entries as whole 256ths, rounded down; null if the vector or an entry is null or not finite."""
    limit = F.lit(float("inf"))
    whole = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < limit))
    return F.when(whole, F.transform(embedding, lambda c: F.floor(c.cast("double") * GRID)))


def added_up(vectors: DataFrame, terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all ``vectors`` (one column of equally long arrays) of ``terms``, which sums up a matrix of rows.

    Each task makes one small array.  These are added up in groups first, so
    the Spark driver gets SUMMED_GROUPS arrays at most.
    """
    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = terms(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1))
                total = part if total is None else total + part
        if total is not None:
            group = TaskContext.get().partitionId() % SUMMED_GROUPS
            yield pa.RecordBatch.from_pydict({"part": [group], "kind": [total.dtype.str], "shape": [list(total.shape)], "total": [total.tobytes()]})

    def opened(row) -> np.ndarray:
        return np.frombuffer(row.total, row.kind).reshape(row.shape)

    def in_group(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(opened(row) for row in parts.itertuples())
        return pd.DataFrame({"part": parts["part"][:1], "kind": [total.dtype.str], "shape": [list(total.shape)], "total": [total.tobytes()]})

    schema = "part long, kind string, shape array<bigint>, total binary"
    grouped = vectors.mapInArrow(in_task, schema).groupBy("part").applyInPandas(in_group, schema)
    return sum(opened(row) for row in grouped.collect())


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the eigenvalues of the symmetric ``matrix``."""
    a = matrix.copy()
    off = np.zeros(max(len(a) - 1, 0))
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        off[k] = np.linalg.norm(x)
        if off[k] == 0:
            continue
        x[0] += np.copysign(off[k], x[0])
        x /= np.linalg.norm(x)
        rest = a[k + 1 :, k + 1 :]
        p = rest @ x
        p -= (x @ p) * x
        rest -= 2 * (np.outer(x, p) + np.outer(p, x))
    if len(off):
        off[-1] = a[-1, -2]
    return np.diag(a).copy(), off**2


def count_above(shape: tuple[np.ndarray, np.ndarray], value: float) -> int:
    """Eigenvalues above ``value``: the positive pivots of the matrix shifted by it (law of inertia)."""
    above, pivot = 0, float("inf")
    for d, s in zip(shape[0].tolist(), [0.0, *shape[1].tolist()], strict=True):
        pivot = d - value - s / pivot
        if abs(pivot) < TINY:
            pivot = -TINY
        above += pivot > 0
    return above


def nth_largest(shape: tuple[np.ndarray, np.ndarray], n: int) -> float:
    """The ``n``-th largest eigenvalue, all of which lie in (-1, 2): halve that until the count above it is settled."""
    low, high = -1.0, 2.0
    while high - low > 1e-15:
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(shape, middle) >= n else (low, middle)
    return (low + high) / 2


def intervals(shape: tuple[np.ndarray, np.ndarray], most: int) -> list[tuple[float, float, int]]:
    """(low, high, eigenvalues inside) from above, until ``most`` eigenvalues or all with any variance are covered.

    Equal eigenvalues share an interval, and the next one outside is about as
    far from an interval's end as the end is from its eigenvalues.
    """
    size, found = len(shape[0]), []
    n, above = 1, 2.0
    value = nth_largest(shape, 1)
    while n <= min(most, size) and value > NO_VARIANCE * size:
        first, last = value, value
        while n < size and last - (value := nth_largest(shape, n + 1)) < SAME:
            n, last = n + 1, value
        gap = min(above - first, last - value if n < size else 1.0) / 2
        low, high = last - gap, first + gap
        found.append((low, high, count_above(shape, low) - count_above(shape, high)))
        n, above = n + 1, last
    return found


def project_interval(v: np.ndarray, low: float, high: float, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenvalues of ``v`` between ``low`` and ``high``, largest first, and their eigenvectors."""
    size = len(v)
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_POINTS)
    around = (high - low) / 2 * np.exp(0.5j * np.pi * (nodes + 1))
    basis = np.random.default_rng(1).standard_normal((size, min(size, inside + 4)))
    left = np.inf
    for _ in range(MOST_TURNS):
        # The lower half of the circle gives the conjugate of the upper half.
        projected = np.zeros_like(basis)
        for z, weight in zip(around, weights, strict=True):
            projected += weight / 2 * (z * np.linalg.solve(((low + high) / 2 + z) * np.eye(size) - v, basis)).real
        q, _ = np.linalg.qr(projected)
        ritz, rotation = np.linalg.eigh(q.T @ v @ q)
        basis = q @ rotation
        found = np.flatnonzero((ritz > low) & (ritz < high))[::-1]
        residual = v @ basis[:, found] - basis[:, found] * ritz[found]
        before, left = left, np.abs(residual).max() if len(found) == inside else np.inf
        if left < 1e-14 and left >= before / 2:  # as precise as it gets
            return ritz[found], basis[:, found]
    raise ArithmeticError(f"{len(found)} of {inside} components found to full precision")


def leading_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns), largest first, of up to ``most`` components with any variance.

    Each eigenvector has the sign that makes its largest entry positive.
    """
    scale = float(np.trace(covariance))
    if not scale > 0:
        return np.empty(0), np.empty((len(covariance), 0))
    parts = [project_interval(covariance / scale, *interval) for interval in intervals(tridiagonal(covariance / scale), most)]
    variances, vectors = (np.concatenate(part, axis=-1)[..., :most] for part in zip(*parts, strict=True))
    largest = np.abs(vectors).argmax(axis=0)
    return variances * scale, vectors * np.sign(vectors[largest, range(len(largest))])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct vector of ``vectors`` (column ``x``, from ``on_grid``) once; None if there are none.

    Vectors should have one length; of several, the most frequent among
    distinct vectors counts.
    """
    distinct = stored(vectors.where(F.size("x") > 0).select("x").distinct())
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return None
    distinct, n = distinct.where(F.size("x") == lengths["size"]), lengths["count"]
    high, low = added_up(distinct, lambda x: np.stack([(x >> LOW_BITS).sum(axis=0), (x & ((1 << LOW_BITS) - 1)).sum(axis=0)])).tolist()
    sums = tuple((h << LOW_BITS) + s for h, s in zip(high, low, strict=True))
    centre = mean(n, sums)

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - centre
        return centred.T @ centred

    covariance = added_up(distinct, products) / n
    variances, directions = leading_components(covariance, components)
    fitted = Whitening(n, sums, directions, variances, float(np.trace(covariance)), 0.0)
    if not len(variances):
        return fitted

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = fitted.project(x)
        return white.T @ white

    error = np.abs(added_up(distinct, whitened_products) / n - np.eye(len(variances))).max()
    return Whitening(n, sums, directions, variances, fitted.total_variance, float(error))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vectors`` of the fitted length with ``whitened``: one number per component, uncorrelated and of variance 1."""
    @F.pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        return pd.Series(list(fitted.project(np.stack(x))) if len(x) else [], dtype=object)

    return vectors.where(F.size("x") == len(fitted.sums)).withColumn("whitened", project("x"))


def squared_deviation(x: Column, fitted: Whitening) -> Column:
    """Sum over dimensions of (n x - sum)^2, exactly; null where that exceeds a long."""
    sums = F.array(*[F.lit(s).cast("long") for s in fitted.sums])
    apart = F.zip_with(x, sums, lambda value, total: F.try_subtract(F.try_multiply(value, F.lit(fitted.n).cast("long")), total))
    return F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))


def whitening_listing(rows: DataFrame) -> DataFrame:
    """One row per usable vector and component: its whitened value, and figures of the fit.

    ``rows`` has vec_id and embedding.  Vectors that are null, empty, of
    another length than the others, or hold a null or non-finite entry are
    left out.  There are fewer than four components where the vectors vary in
    fewer directions, and none for a single distinct vector.
    """
    vectors = rows.select("vec_id", on_grid(F.col("embedding")).alias("x")).where("x is not null")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fitted = fit_whitening(vectors)
    if fitted is None or not len(fitted.variances):
        return rows.sparkSession.createDataFrame([], schema)
    shares = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances])
    listed = whiten(vectors, fitted).select("vec_id", squared_deviation(F.col("x"), fitted).alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return listed.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "at").alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
