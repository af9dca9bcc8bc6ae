"""Whitening of embeddings by spectral divide and conquer.

Whitened vectors have uncorrelated components of equal variance. Sums and the
covariance are added up by Spark; only matrices as large as the square of a vector's
length reach the driver. There the covariance is split again and again: the QDWH
iteration gives the polar factor of the matrix shifted by its mean eigenvalue, which
is the projector on the eigenvectors above the shift, and each side is split further
until single components are left. Their vectors are then sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.session import write_intermediate
from linecraft.sources.tables import read_table

EPS = np.finfo(np.float64).eps
OUTPUT = (
    "vec_id long, component int, n long, deviation decimal(38,0), "
    "whitened double, explained double, identity_error double"
)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of the symmetric matrix ``a``: its eigenvalues become 1
    or -1. Dynamically weighted Halley steps, in their QR form, reach it in about six
    steps whatever the condition of ``a``."""
    n = len(a)
    x, low = a / np.linalg.norm(a), EPS / n
    for _ in range(20):
        square = low * low
        d = np.cbrt(4 * (1 - square) / (square * square))
        root = np.sqrt(1 + d)
        p = root + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root))
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis, _ = np.linalg.qr(np.concatenate((np.sqrt(r) * x, np.eye(n))))
        after = q / r * x + (p - q / r) / np.sqrt(r) * basis[:n] @ basis[n:].T
        after = (after + after.T) / 2
        low = min(1.0, low * (p + q * square) / (1 + r * square))
        moved, x = np.linalg.norm(after - x), after
        if moved < np.cbrt(EPS) and 1 - low < 10 * EPS:
            break
    return x


def split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces of the symmetric matrix ``a``, the
    one with the larger eigenvalues first; None if all eigenvalues are equal."""
    n = len(a)
    middle = np.trace(a) / n
    spread = np.linalg.norm(a - middle * np.eye(n)) / np.sqrt(n)
    if spread <= n * EPS * np.linalg.norm(a):
        return None
    rng = np.random.default_rng(0)
    best = None
    # A shift that hits an eigenvalue gives no projector, so others are tried, too.
    for step in (0, 0.1, -0.1, 0.23, -0.23, 0.37, -0.37):
        projector = (polar_factor(a - (middle + step * spread) * np.eye(n)) + np.eye(n)) / 2
        above = round(np.trace(projector))
        if not 0 < above < n:
            continue
        # A second pass leaves only rounding errors of the first outside the subspace.
        basis, _ = np.linalg.qr(projector @ rng.standard_normal((n, above)))
        basis, _ = np.linalg.qr(projector @ basis)
        whole, _ = np.linalg.qr(np.concatenate((basis, rng.standard_normal((n, n - above))), axis=1))
        upper, lower = whole[:, :above], whole[:, above:]
        left = np.linalg.norm(lower.T @ a @ upper)
        if best is None or left < best[0]:
            best = (left, upper, lower)
        if left <= 10 * n * EPS * np.linalg.norm(a):
            break
    return best and best[1:]


def principal_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of the symmetric matrix ``a``, falling, and
    their unit eigenvectors as columns."""
    parts: list[np.ndarray] = []
    waiting = [np.eye(len(a))]
    while waiting and sum(p.shape[1] for p in parts) < count:
        basis = waiting.pop()
        inner = basis.T @ a @ basis
        halves = split((inner + inner.T) / 2) if basis.shape[1] > 1 else None
        if halves is None:
            parts.append(basis)
        else:
            waiting += [basis @ halves[1], basis @ halves[0]]
    vectors = np.concatenate(parts, axis=1) if parts else np.zeros((len(a), 0))
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")[:count]
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Sums:
    """``n`` vectors of whole numbers and their sum per dimension, split into the whole
    part of the mean and the rest: ``total = n * whole + rest``."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n


def whole_entries(vec_col: str, scale: int, offset: int) -> Column:
    """Entries as ``floor(scale * c) + offset``."""
    return F.transform(F.col(vec_col), lambda v: F.floor(v.cast("double") * scale).cast("long") + offset)


def covariance(rows: DataFrame, size: int, points: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance, with the number of rows as divisor, of what ``points`` makes of the
    vectors in column ``x``. Each task sends one matrix, and Spark adds them up.

    ``points`` must return centred values; the little that rounding leaves of their
    mean is taken off as well.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            p = points(matrix(batch["x"], size))
            p = np.concatenate((p, np.ones((len(p), 1))), axis=1)
            total = p.T @ p if total is None else total + p.T @ p
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.record_batch([i.astype(np.int32), j.astype(np.int32), total[i, j]], names=["i", "j", "value"])

    sums = rows.select("x").mapInArrow(add, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    entries = sums.collect()
    total = np.zeros((1 + max(r["j"] for r in entries),) * 2)
    for r in entries:
        total[r["i"], r["j"]] = total[r["j"], r["i"]] = r["value"]
    mean = total[-1, :-1] / total[-1, -1]
    return total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean)


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def whiten(
    vectors: DataFrame,
    components: int = 8,
    id_col: str = "vec_id",
    vec_col: str = "embedding",
    scale: int = 1024,
    offset: int = 100_000,
) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``, one
    row for each vector and each of the first ``components`` components.

    Entries become whole numbers ``floor(scale * c) + offset`` first, so that ``n`` and
    the sums are exact. ``deviation`` is the exact sum over dimensions of
    ``(n * x - total)^2``; ``explained`` is the component's share of the variance;
    ``identity_error`` is how far the covariance of the whitened vectors is from the
    identity at most. Components are numbered from 1 by falling variance.

    Vectors that are null, empty or hold a null or non-finite entry are left out, and
    so are those whose length is not the most frequent one (of equally frequent ones,
    the largest). Repeated rows and rows without an id count like any other.
    Components without variance cannot be whitened and are left out; equal vectors
    only, or none, give an empty result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    x = F.col(vec_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    # Only finite entries fit whole numbers, so the rest must not even be tried.
    whole = F.when((F.size(x) > 0) & finite, whole_entries(vec_col, scale, offset))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), whole.alias("x")).where("x IS NOT NULL")
    totals = rows.select(F.size("x").alias("size"), F.posexplode("x").alias("dimension", "value"))
    totals = totals.groupBy("size", "dimension").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
    totals = write_intermediate(totals, "vector-sums")
    most = totals.where("dimension = 0").orderBy(F.desc("n"), F.desc("size")).first()
    if most is None:
        return spark.createDataFrame([], OUTPUT)
    size, n = most["size"], most["n"]
    rows = rows.where(F.size("x") == size)
    total = [r["total"] for r in totals.where(F.col("size") == size).orderBy("dimension").collect()]
    sums = Sums(n, np.array([t // n for t in total]), np.array([t % n for t in total]))

    spread = covariance(rows, size, sums.centred)
    trace = float(np.trace(spread))
    values, basis = principal_components(spread, components)
    found = values > size * EPS * trace
    values, basis = values[found], basis[:, found]
    if not len(values):
        return spark.createDataFrame([], OUTPUT)
    weights = basis / np.sqrt(values)
    error = covariance(rows, size, lambda x: sums.centred(x) @ weights) - np.eye(len(values))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"], size)
            away = x - sums.whole
            white = sums.centred(x) @ weights
            offsets = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            yield pa.record_batch(
                [batch["vec_id"], (away * away).sum(axis=1), away @ sums.rest, pa.ListArray.from_arrays(offsets, white.ravel())],
                names=["vec_id", "squares", "products", "white"],
            )

    # With x = whole + away, n * x - total is n * away - rest; its squares may pass 64 bits.
    exact = lambda number: F.lit(Decimal(int(number))).cast("decimal(38,0)")
    deviation = exact(n * n) * F.col("squares") - exact(2 * n) * F.col("products") + exact(sum(int(r) ** 2 for r in sums.rest))
    white = rows.mapInArrow(project, "vec_id long, squares long, products long, white array<double>")
    white = white.withColumn("deviation", deviation.cast("decimal(38,0)"))
    share = F.array(*[F.lit(float(v / trace)) for v in values])
    return white.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(share, F.col("at")).alias("explained"),
        F.lit(float(np.abs(error).max())).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding. ``deviation`` is null
    where it passes 64 bits; ``exact_deviation`` always holds it."""
    found = whiten(read_table(spark, tables_dir, "embeddings", ("vec_id", "embedding")))
    columns = [F.expr("try_cast(deviation AS long)").alias("deviation") if c == "deviation" else F.col(c) for c in found.columns]
    return found.select(*columns, F.col("deviation").alias("exact_deviation"))
