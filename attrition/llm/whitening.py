"""Whiten embeddings: uncorrelated components of unit variance, the strongest first.

Vectors are whole numbers, so their sums and products are added up exactly and do
not depend on the order of the tasks. The covariance matrix is the only thing that
reaches the driver; its leading eigenvectors are found there and sent back to
project every vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.top_matches import quantise
from attrition.session import cut_lineage
from attrition.sources.tables import read_table

COMPONENTS = 4
ROWS = 4_096                      # vectors multiplied at once
PRECISION = np.finfo(float).eps
SMALLEST = 1e-290                 # stands for zero where a pivot divides


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and neighbouring diagonal of Q'AQ for a symmetric A, and Q, by Householder reflections."""
    a = np.array(matrix, float)
    n = len(a)
    q = np.eye(n)
    for k in range(n - 2):
        x = a[k + 1:, k].copy()
        size = np.linalg.norm(x)
        if size == 0 or not np.any(x[1:]):
            continue
        x[0] += np.copysign(size, x[0])
        x /= np.linalg.norm(x)
        a[k + 1:] -= 2 * np.outer(x, x @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ x, x)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ x, x)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each value, by its Sturm sequence."""
    below = np.zeros(len(values), int)
    pivot = np.ones(len(values))
    for d, b in zip(diagonal, np.append(0, beside)):
        pivot = d - values - b * b / pivot
        pivot = np.where(np.abs(pivot) < SMALLEST, -SMALLEST, pivot)
        below += pivot < 0
    return below


def leading_values(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues, falling, each narrowed down by halving its interval."""
    n = len(diagonal)
    around = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low = np.full(k, (diagonal - around).min())
    high = np.full(k, (diagonal + around).max())
    margin = PRECISION * max(np.abs([low[0], high[0]]).max(), SMALLEST)
    low, high = low - n * margin, high + n * margin
    wanted = n - 1 - np.arange(k)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= margin)):
            return middle
        above = count_below(diagonal, beside, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, value: float, right: np.ndarray) -> np.ndarray:
    """x with (T - value) x = right, by elimination with row exchanges; a zero pivot counts as a tiny one."""
    n = len(diagonal)
    tiny = max(PRECISION * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0)), SMALLEST)
    x = right.copy()
    rows = np.zeros((n, 3))  # what is left of each row: its pivot and the two entries after it
    here = [diagonal[0] - value, beside[0] if n > 1 else 0.0, 0.0]
    for i in range(n - 1):
        below = [beside[i], diagonal[i + 1] - value, beside[i + 1] if i + 2 < n else 0.0]
        if abs(below[0]) > abs(here[0]):
            here, below = below, here
            x[i], x[i + 1] = x[i + 1], x[i]
        here[0] = here[0] or tiny
        factor = below[0] / here[0]
        rows[i] = here
        x[i + 1] -= factor * x[i]
        here = [below[1] - factor * here[1], below[2] - factor * here[2], 0.0]
    rows[-1] = here
    if abs(rows[-1, 0]) < tiny:
        rows[-1, 0] = tiny
    for i in range(n - 1, -1, -1):
        x[i] = (x[i] - rows[i, 1:1 + min(2, n - 1 - i)] @ x[i + 1:i + 3]) / rows[i, 0]
        if abs(x[i]) > 1e100:
            x /= abs(x[i])
    return x


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix and their unit eigenvectors, as columns.

    Eigenvectors come from inverse iteration. Those of values that lie close
    together are kept at right angles to each other in every step.
    """
    size = np.abs(matrix).max() or 1.0
    diagonal, beside, q = tridiagonal(matrix / size)
    values = leading_values(diagonal, beside, k)
    close = 1e-3 * (np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0))
    draw = np.random.default_rng(0)
    found, cluster = np.zeros((len(diagonal), k)), 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > close:
            cluster = i
        x = draw.standard_normal(len(diagonal))
        for _ in range(5):
            x = _solve(diagonal, beside, value, x / np.linalg.norm(x))
            for _ in range(2):
                x /= np.linalg.norm(x)
                x -= found[:, cluster:i] @ (found[:, cluster:i].T @ x)
        found[:, i] = x / np.linalg.norm(x)
    return values * size, np.linalg.qr(q @ found)[0]


@dataclass
class Whitening:
    """What is known of the vectors that a whitening was fitted on."""

    n: int                   # different vectors
    sums: list[int]          # of each dimension
    trace: float             # sum of all variances
    variances: np.ndarray    # of the components, falling
    components: np.ndarray   # unit vectors, as columns


def _dense(column: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _totals(vectors: DataFrame, width: int, of) -> dict[int, list[int]]:
    """Row sums, over all vectors, of the matrix that ``of`` makes of a block of them."""
    def add(batches):
        total = 0
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                total = total + of(_dense(batch.column(0).slice(start, ROWS), width))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(total)), width)), pa.array(np.tile(np.arange(width), len(total))),
                 pa.array(total.ravel())], ["i", "j", "total"])

    parts = vectors.select("vector").mapInArrow(add, "i long, j long, total long")
    out: dict[int, list[int]] = {}
    for i, j, total in parts.groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        out.setdefault(i, [0] * width)[j] = int(total)
    return out


def _centre(sums: list[int], n: int) -> tuple[np.ndarray, list[int]]:
    """Whole numbers next to the means, and what all vectors' deviations from them add up to."""
    centre = [round(s / n) for s in sums]
    return np.array(centre, np.int64), [s - n * c for s, c in zip(sums, centre)]


def fit_whitening(vectors: DataFrame, k: int = COMPONENTS) -> Whitening:
    """Fit on each different ``vector`` once (arrays of whole numbers; shorter ones end in zeros).

    Products are exact while the squares of a block's deviations stay under 2^63.
    Components without variance are left out, so there may be fewer than k.
    """
    distinct = cut_lineage(vectors.select("vector").distinct())
    n, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = width or 0
    if not width:
        return Whitening(n, [], 0.0, np.zeros(0), np.zeros((0, 0)))
    sums = _totals(distinct, width, lambda x: x.sum(0, keepdims=True))[0]
    centre, rest = _centre(sums, n)
    products = _totals(distinct, width, lambda x: (x - centre).T @ (x - centre))
    covariance = np.array([[(n * products[i][j] - rest[i] * rest[j]) / (n * n) for j in range(width)] for i in range(width)])
    trace = float(np.trace(covariance))
    values, components = leading_components(covariance, min(k, width))
    # A variance as small as the rounding is none.
    real = values > width * PRECISION * trace
    return Whitening(n, sums, trace, values[real], components[:, real])


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """Every row's components: ``vec_id``, ``whitened`` (array) and ``deviation``.

    ``deviation`` is the sum over all dimensions of (n x - sum)^2, exact: n^2 times the
    squared distance from the mean. Rows repeated under one id are all returned.
    """
    width = len(fitted.sums)
    centre, rest = _centre(fitted.sums, fitted.n)
    n, beyond = fitted.n, np.array([r / fitted.n for r in rest])
    scaled = fitted.components / np.sqrt(fitted.variances) if width else fitted.components

    def project(batches):
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                x = _dense(part.column(1), width)
                x -= centre
                # (n x - rest)^2, summed over the dimensions.
                square, cross = ((x * x).sum(1).astype(object), (x @ np.array(rest, np.int64)).astype(object))
                exact = n * n * square - 2 * n * cross + sum(r * r for r in rest)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(list((x - beyond) @ scaled), pa.list_(pa.float64())),
                     pa.array([str(v) for v in exact])], ["vec_id", "whitened", "deviation"])

    rows = vectors.select(F.col("vec_id").cast("long"), "vector")
    return rows.mapInArrow(project, "vec_id long, whitened array<double>, deviation string").withColumn(
        "deviation", F.col("deviation").cast("decimal(38,0)"))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened fitting vectors is from the identity, at most."""
    k = len(fitted.variances)
    distinct = vectors.select("vector").distinct().withColumn("vec_id", F.lit(0))
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    if not pairs:
        return 0.0
    found = whiten(distinct, fitted).agg(*[
        F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))


def whitened_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, with the fit's own quality."""
    vectors = quantise(read_table(spark, tables_dir, "embeddings"))
    fitted = fit_whitening(vectors)
    share = F.array(*[F.lit(float(v / fitted.trace)) for v in fitted.variances]).cast("array<double>")
    rows = whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", share[F.col("at")].alias("explained"),
        F.lit(identity_error(vectors, fitted)).alias("identity_error"))
