"""Embeddings whitened on the leading components of their covariance.

The covariance matrix is never built.  Jacobi-Davidson finds its leading
eigenvectors from products with a few vectors at a time, each one Spark job
over the centred rows: Rayleigh-Ritz on a growing subspace gives the current
pairs, MINRES solves their projected correction equations side by side, and
pairs whose residuals have reached double precision are locked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.tables import materialise, release

INNER_STEPS = 2  # MINRES steps per correction equation
MOST_ROUNDS = 100
LARGEST = 2.0**40  # scaled entries beyond this, either way, count as this

OUTPUT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def fixed_point(vectors: DataFrame, column: str = "embedding", scale: int = 1024, offset: int = 100_000) -> DataFrame:
    """(vec_id, x): entries as whole numbers ``floor(scale * entry) + offset``.

    Rows whose vector is null or has a null, NaN or infinite entry are left out.
    """
    finite = F.forall(column, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")))
    whole = lambda v: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), v.cast("double") * scale))) + offset
    return vectors.filter(F.col(column).isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(column, whole).cast("array<long>").alias("x"))


@dataclass
class Centre:
    """Number of vectors and the exact sum of each dimension."""

    n: int
    sums: list[int]

    def spread(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums without rounding: 64-bit integers where all of them fit, else Python's."""
        fits = max(self.n * int(np.abs(x).max(initial=0)), *map(abs, self.sums)) < 2**62
        kind = np.int64 if fits else object
        return x.astype(kind) * self.n - np.array(self.sums, kind)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.spread(x).astype(float) / self.n

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Squared length of each ``spread`` row; null beyond 64 bits."""
        spread = self.spread(x)
        if float(np.abs(spread).max(initial=0)) ** 2 * len(self.sums) >= 2**62:
            spread = spread.astype(object)
        return [v if v < 2**63 else None for v in (spread * spread).sum(axis=1).tolist()]


@dataclass
class Components:
    """Unit eigenvectors (columns) of the covariance by falling eigenvalue, and their residuals."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def _matrix(x: pa.ListArray, d: int) -> np.ndarray:
    return x.flatten().to_numpy(zero_copy_only=False).reshape(-1, d)


def _add_up(table: DataFrame, d: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(x)`` over all blocks of rows: first within each task, then by Spark entry by entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            block = part(_matrix(batch["x"], d)).ravel()
            total = block if total is None else total + block
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    rows = table.select("x").mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(rows.collect())])


def _centre(table: DataFrame) -> Centre:
    sums = (table.select(F.posexplode("x").alias("at", "value")).groupBy("at")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("value").cast("decimal(20,0)")).alias("total")))
    rows = sorted(sums.collect())
    return Centre(rows[0].n, [int(r.total) for r in rows]) if rows else Centre(0, [])


def _minres(product: Callable[[np.ndarray], np.ndarray], b: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one per column; a step takes one product for all."""
    norm = lambda v: np.maximum(np.linalg.norm(v, axis=0), np.finfo(float).tiny)
    x, v_before, w, w_before = (np.zeros_like(b) for _ in range(4))
    beta = eta = norm(b)
    v, c, c_before, s, s_before = b / beta, 1.0, 1.0, 0.0, 0.0
    for _ in range(steps):
        u = product(v)
        alpha = (u * v).sum(axis=0)
        u = u - alpha * v - beta * v_before
        beta_next = norm(u)
        turned, above, top = c * alpha - c_before * s * beta, s * alpha + c_before * c * beta, s_before * beta
        length = np.hypot(turned, beta_next)
        w, w_before = (v - top * w_before - above * w) / length, w
        c_before, s_before, c, s = c, s, turned / length, beta_next / length
        x = x + c * eta * w
        eta = -s * eta
        v, v_before, beta = u / beta_next, v, beta_next
    return x


def leading_components(product: Callable[[np.ndarray], np.ndarray], d: int, k: int = 8) -> Components:
    """The ``k`` largest eigenpairs of a symmetric d x d operator known by its ``product`` with a block of columns.

    The search ends when every residual is within rounding of the largest eigenvalue.
    """
    k, most = min(k, d), min(d, 8 * k)
    basis = np.linalg.qr(np.random.default_rng(12).normal(size=(d, k)))[0]
    image = product(basis)
    for _ in range(MOST_ROUNDS):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        ritz, ritz_image = basis @ turn[:, :k], image @ turn[:, :k]
        residual = ritz_image - ritz * values[:k]
        sizes = np.linalg.norm(residual, axis=0)
        open_ = np.flatnonzero(sizes > 32 * np.finfo(float).eps * values[0])
        if not len(open_) or basis.shape[1] == d:
            break
        if basis.shape[1] + len(open_) > most and most < d:  # start again from the best half
            keep = turn[:, :most // 2]
            basis, image = basis @ keep, image @ keep
        shift, outside = values[open_], lambda v: v - ritz @ (ritz.T @ v)
        step = _minres(lambda v: outside(product(outside(v)) - shift * v), -outside(residual[:, open_]), INNER_STEPS)
        step = step / np.maximum(np.linalg.norm(step, axis=0), np.finfo(float).tiny)
        for _ in range(2):  # twice, so that rounding leaves nothing of the old subspace
            step = np.linalg.qr(step - basis @ (basis.T @ step))[0]
        step = step[:, :d - basis.shape[1]]
        basis, image = np.hstack([basis, step]), np.hstack([image, product(step)])
    return Components(values[:k], ritz, sizes)


def whiten(vectors: DataFrame, k: int = 8) -> DataFrame:
    """One row per vector and component, at most ``k``, of ``vectors`` (vec_id, x array<long>).

    ``n`` counts the vectors; ``deviation`` is the squared length of n * x less
    the sums of all x, null beyond 64 bits; ``whitened`` is the centred vector
    along the component, over the root of its eigenvalue; ``explained`` is the
    component's part of all variance; ``identity_error`` the largest entry of the
    whitened covariance less the identity.  Components without any variance are
    left out, so an empty table, one vector or equal ones give no rows.  Where
    vectors differ in length, only those of the most frequent length count (of
    two as frequent, the longer).  Repeated rows count and return each time.
    """
    spark = vectors.sparkSession
    table = materialise(vectors.select("vec_id", "x"), "vectors")
    length = table.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if length is None or length.d < 1:
        return spark.createDataFrame([], OUTPUT)
    d, table_d = length.d, table.filter(F.size("x") == length.d)
    centre = _centre(table_d)

    def covariance(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            z = centre.centred(x)
            return z.T @ (z @ block)
        return _add_up(table_d, d, part).reshape(block.shape) / centre.n

    found = leading_components(covariance, d, k)
    varied = found.values > 1e-13 * max(found.values[0], 0)
    if not varied.any():
        release(table)
        return spark.createDataFrame([], OUTPUT)
    values, scaled = found.values[varied], found.vectors[:, varied] / np.sqrt(found.values[varied])
    m = len(values)

    def moments(x: np.ndarray) -> np.ndarray:
        z = centre.centred(x)
        w = z @ scaled
        return np.concatenate([[(z * z).sum()], w.sum(axis=0), (w.T @ w).ravel()])

    total = _add_up(table_d, d, moments) / centre.n
    mean, second = total[1:m + 1], total[m + 1:].reshape(m, m)
    error = float(np.abs(second - np.outer(mean, mean) - np.eye(m)).max())
    explained = values / total[0]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], d)
            at, size = np.repeat(np.arange(len(x)), m), len(x) * m
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(at)), pa.array(np.tile(np.arange(1, m + 1), len(x)), pa.int32()),
                 pa.array(np.full(size, centre.n)), pa.array(centre.deviation(x), pa.int64()).take(pa.array(at)),
                 pa.array((centre.centred(x) @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(size, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return table_d.mapInArrow(rows, OUTPUT)
