"""Whitening of embeddings by their leading principal components.

The covariance is never formed. Eigenvectors come from the Jacobi-Davidson method:
the current subspace gives the best approximations (Rayleigh-Ritz); each one is
improved by the solution of a correction equation, projected away from everything
found so far and solved by a few MINRES steps; the corrections widen the subspace.
Eigenpairs whose residual has reached double precision are locked. The method only
needs products of the covariance with a few vectors, and each of these is one Spark
job that sums centred products over all distinct vectors. Corrections for all wanted
components advance together, so that one job serves them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm.tables import read_table, written

COMPONENTS = 16
#: Components become floor(SCALE * x) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
MINRES_STEPS = 4
#: Residual at which an eigenpair is final, relative to the largest eigenvalue.
PRECISION = 64 * np.finfo(float).eps
MAX_ROUNDS = 200


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _partial_sum(batches: Iterator[pa.RecordBatch], part: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            own = part(_matrix(batch.column(0))).ravel()
            total = own if total is None else total + own
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``part`` over all rows: each task adds up its own, and Spark the tasks' sums."""
    cells = rows.mapInArrow(partial(_partial_sum, part=part), f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([value for _, value in sorted(cells.collect())])


def _centred(x: np.ndarray, base: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Vectors less their mean ``base + rest``; the whole part is taken off exactly."""
    return (x - base) - rest


def _count_and_sum(x: np.ndarray) -> np.ndarray:
    return np.append(len(x), x.sum(axis=0))


def _covariance_times(x: np.ndarray, base: np.ndarray, rest: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    c = _centred(x, base, rest)
    return c.T @ (c @ vectors)


def _squares(x: np.ndarray, base: np.ndarray, rest: np.ndarray) -> np.ndarray:
    return (_centred(x, base, rest) ** 2).sum()


def _outer_products(x: np.ndarray, base: np.ndarray, rest: np.ndarray, directions: np.ndarray) -> np.ndarray:
    z = _centred(x, base, rest) @ directions
    return np.vstack([z.T @ z, z.sum(axis=0)])


def _away_from(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
    return vectors


def _corrections(times: Callable[[np.ndarray], np.ndarray], known: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """MINRES solutions t of P (A - value) P t = -residual for every column, where P
    projects away from the ``known`` vectors. All columns take their steps together."""
    start = _away_from(known, -residuals)
    size = np.linalg.norm(start, axis=0)
    lanczos, alphas, betas = [start / np.where(size > 0, size, 1)], [], [np.zeros(len(values))]
    for _ in range(MINRES_STEPS):
        v = lanczos[-1]
        w = _away_from(known, times(v) - v * values)
        alphas.append((v * w).sum(axis=0))
        w = w - v * alphas[-1] - (lanczos[-2] * betas[-1] if len(lanczos) > 1 else 0)
        betas.append(np.linalg.norm(w, axis=0))
        lanczos.append(w / np.where(betas[-1] > 0, betas[-1], 1))
    out = np.zeros_like(start)
    for i in range(len(values)):
        # The Lanczos relation turns the least residual into a small least-squares problem.
        small = np.zeros((MINRES_STEPS + 1, MINRES_STEPS))
        for j in range(MINRES_STEPS):
            small[j, j], small[j + 1, j] = alphas[j][i], betas[j + 1][i]
            if j:
                small[j - 1, j] = betas[j][i]
        goal = np.zeros(MINRES_STEPS + 1)
        goal[0] = size[i]
        steps = np.linalg.lstsq(small, goal, rcond=None)[0]
        out[:, i] = sum(step * v[:, i] for step, v in zip(steps, lanczos))
    return out


def _new_directions(known: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Orthonormal vectors for what ``vectors`` add to the span of ``known``."""
    size = np.linalg.norm(vectors, axis=0)
    vectors = _away_from(known, vectors[:, size > 0] / size[size > 0])
    basis, weight, _ = np.linalg.svd(vectors, full_matrices=False)
    return np.linalg.qr(_away_from(known, basis[:, weight > 1e-10]))[0]


def leading_eigenpairs(times: Callable[[np.ndarray], np.ndarray], dim: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and unit eigenvectors (columns) of a
    symmetric positive semidefinite operator given by its products with vectors."""
    k = min(k, dim)
    locked, values = np.zeros((dim, 0)), np.zeros(0)
    space = np.linalg.qr(np.random.default_rng(0).standard_normal((dim, min(dim, 2 * k))))[0]
    image = times(space)
    for _ in range(MAX_ROUNDS):
        small = space.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        want = k - len(values)
        residuals = image[:, :want] - space[:, :want] * ritz[:want]
        scale = max(values.max(initial=0), ritz[0])
        final = np.linalg.norm(residuals, axis=0) <= PRECISION * scale
        full = locked.shape[1] + space.shape[1] == dim
        n = want if final.all() or full else int(final.argmin())
        locked, values = np.hstack([locked, space[:, :n]]), np.append(values, ritz[:n])
        if len(values) == k:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        # Restart from the best approximations once the subspace is wide.
        keep = slice(n, n + 2 * k if space.shape[1] > 6 * k else None)
        ritz, residuals = ritz[n:want], residuals[:, n:]
        space, image = space[:, keep], image[:, keep]
        known = np.hstack([locked, space[:, : len(ritz)]])
        added = _new_directions(np.hstack([locked, space]), _corrections(times, known, ritz, residuals))
        space, image = np.hstack([space, added]), np.hstack([image, times(added)])
    raise ArithmeticError(f"eigenvectors have not converged after {MAX_ROUNDS} rounds")


def _whitened_rows(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, base: np.ndarray, rest: np.ndarray, directions: np.ndarray, explained: np.ndarray, error: float) -> Iterator[pa.RecordBatch]:
    k = directions.shape[1]
    for batch in batches:
        if not batch.num_rows:
            continue
        x = _matrix(batch.column(1))
        apart = n * x - sums
        if float(np.abs(apart).max()) ** 2 * x.shape[1] >= 2**63:
            apart = apart.astype(object)
        deviation = pa.array((apart**2).sum(axis=1).tolist(), pa.int64())
        row = pa.array(np.repeat(np.arange(len(x)), k))
        many = len(x) * k
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(row),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(many, n)),
                deviation.take(row),
                pa.array((_centred(x, base, rest) @ directions).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(many, error)),
            ],
            ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
        )


def whitened_vectors(vectors: DataFrame, k: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector's coordinates on the ``k`` leading components, scaled to unit variance.

    Returns, per vector and component: ``id_col``, component (from 1, by falling
    variance), n (distinct vectors fitted), deviation (squared distance from the mean,
    times n squared, exact), whitened, explained (the component's share of the total
    variance) and identity_error (largest difference between the covariance of all
    whitened vectors and the identity).

    Equal vectors count once in the fit. Vectors that are null or empty, or hold null
    or non-finite components, take no part; nor do those of another length than most.
    Components without variance are left out, so equal vectors alone give no rows.
    """
    x = F.col(vector_col).cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & (F.size(x) > 0)
    whole = written(vectors.where(sound).select(F.col(id_col).alias("id"), F.transform(x, lambda v: F.floor(v * SCALE) + OFFSET).alias("x")), "whole-vectors")
    kind = whole.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = whole.groupBy(F.size("x").alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    whole = whole.where(F.size("x") == lengths.dim)
    fit = written(whole.select("x").distinct(), "distinct-vectors").persist(StorageLevel.MEMORY_ONLY)
    try:
        totals = _summed(fit, _count_and_sum, "long")
        n, sums = int(totals[0]), totals[1:]
        base = sums // n
        mean = {"base": base, "rest": (sums - n * base) / n}
        variance = float(_summed(fit, partial(_squares, **mean))[0]) / n
        if variance == 0:
            return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)

        def times(w: np.ndarray) -> np.ndarray:
            return _summed(fit, partial(_covariance_times, vectors=w, **mean)).reshape(w.shape) / n if w.size else w

        values, components = leading_eigenpairs(times, lengths.dim, k)
        some = values > PRECISION * lengths.dim * values[0]
        values, directions = values[some], components[:, some] / np.sqrt(values[some])
        moments = _summed(fit, partial(_outer_products, directions=directions, **mean)).reshape(-1, len(values)) / n
        error = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(len(values))).max())
    finally:
        fit.unpersist()
    rows = partial(_whitened_rows, n=n, sums=sums, directions=directions, explained=values / variance, error=error, **mean)
    return whole.mapInArrow(rows, schema).withColumnRenamed("id", id_col)


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their sixteen leading components, with unit variance."""
    return whitened_vectors(read_table(spark, data_dir, "embeddings"))
