"""Whitening of embeddings by a distributed Jacobi-Davidson eigensolver.

The covariance matrix is never formed. Spark multiplies it with a narrow block
of vectors in one pass over the centred rows; everything else is algebra on
blocks as wide as the number of components. For every wanted pair the solver
extracts an estimate from a small subspace (Rayleigh-Ritz), solves a projected
correction equation by some MINRES steps, and adds the correction to the
subspace. The equations of all pairs advance together, so a step costs one
pass, whatever the number of pairs. A pair is locked once its residual
reaches double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.llm.scratch import Scratch

#: A residual counts as zero below this share of the largest eigenvalue.
PRECISION = 64 * np.finfo(float).eps
INNER_STEPS = 6
MOST_PASSES = 5000


class Whitening(NamedTuple):
    """A fitted transform. ``components`` has a unit eigenvector per column, by falling eigenvalue.

    The mean is ``pivot + shift``; subtracting one after the other keeps all
    digits when the vectors lie far from the origin.
    """

    n: int
    pivot: np.ndarray
    shift: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float
    identity_error: float


def usable(vector: Column) -> Column:
    """True for a vector without null, NaN and infinite entries."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf"))), F.lit(False))


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _total(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over all batches of rows: within each task first, then entry by entry in Spark."""

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_rows(batch.column("vector"), size)) for batch in batches if batch.num_rows)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    summed = vectors.mapInArrow(within, "at long, value double").groupBy("at").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(summed)])


def _minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Some steps of MINRES for every column of ``right``, all in one product a step."""

    def norm(x: np.ndarray) -> np.ndarray:
        return np.maximum(np.sqrt((x * x).sum(0)), np.finfo(float).tiny)

    beta = norm(right)
    v, v_before, eta = right / beta, np.zeros_like(right), beta.copy()
    w = w_before = x = np.zeros_like(right)
    cosine = cosine_before = np.ones_like(beta)
    sine = sine_before = np.zeros_like(beta)
    coupling = np.zeros_like(beta)
    for _ in range(steps):
        p = product(v)
        alpha = (v * p).sum(0)
        p = p - alpha * v - coupling * v_before
        following = norm(p)
        diagonal = cosine * alpha - cosine_before * sine * coupling
        pivot = np.hypot(diagonal, following)
        above = sine * alpha + cosine_before * cosine * coupling
        direction = (v - sine_before * coupling * w_before - above * w) / pivot
        cosine_before, sine_before, cosine, sine = cosine, sine, diagonal / pivot, following / pivot
        x = x + cosine * eta * direction
        eta = -sine * eta
        w_before, w, v_before, v, coupling = w, direction, v, p / following, following
    return x


def _orthonormal(block: np.ndarray, *against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the others; columns that add nothing are left out."""
    block = block / np.maximum(np.linalg.norm(block, axis=0), np.finfo(float).tiny)
    for _ in range(3):
        for other in against:
            block = block - other @ (other.T @ block)
        left, size, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, size > 1e-10]
    return block


def largest_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric positive matrix known by its products with blocks."""
    fresh = np.random.default_rng(seed)
    wanted = min(wanted, size)
    widest = max(4 * wanted, 20)
    locked, values = np.empty((size, 0)), np.empty(0)
    basis = _orthonormal(fresh.standard_normal((size, min(size, wanted + 4))))
    image = product(basis)
    passes = 1
    while True:
        # Rayleigh-Ritz in the subspace.
        small = basis.T @ image
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        open_pairs = wanted - locked.shape[1]
        scale = max(theta[0], values[0] if len(values) else 0, np.finfo(float).tiny)
        ritz, ritz_image = basis @ turn, image @ turn
        residual = ritz_image - ritz * theta
        if locked.shape[1]:
            residual -= locked @ (locked.T @ residual)
        whole = locked.shape[1] + basis.shape[1] >= size  # nothing is left to add
        done = 0
        while done < open_pairs and (whole or np.linalg.norm(residual[:, done]) <= PRECISION * scale):
            done += 1
        if done:
            locked, values = np.hstack([locked, ritz[:, :done]]), np.append(values, theta[:done])
        if done == open_pairs:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        if passes > MOST_PASSES:
            raise RuntimeError(f"{open_pairs - done} eigenpairs did not converge")
        keep = ritz.shape[1] if ritz.shape[1] - done + open_pairs <= widest else done + 2 * open_pairs
        basis, image = ritz[:, done:keep], ritz_image[:, done:keep]
        # Corrections of all open pairs, orthogonal to what is locked and to their estimates.
        aim = slice(done, open_pairs)
        shift, fixed = theta[aim], np.hstack([locked, ritz[:, aim]])

        def projected(t: np.ndarray) -> np.ndarray:
            t = t - fixed @ (fixed.T @ t)
            t = product(t) - shift * t
            return t - fixed @ (fixed.T @ t)

        right = residual[:, aim]
        added = _orthonormal(_minres(projected, -(right - fixed @ (fixed.T @ right)), INNER_STEPS), locked, basis)
        if not added.shape[1]:
            added = _orthonormal(fresh.standard_normal((size, 1)), locked, basis)
        basis, image = np.hstack([basis, added]), np.hstack([image, product(added)])
        passes += INNER_STEPS + 1


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 16) -> Whitening:
    """Fit to the distinct vectors of ``vector_col``.

    Copies of a vector count once. Vectors with a null, NaN or infinite entry
    are left out, and so are those of another length than most have (of
    equally frequent lengths the longest counts). Directions in which the
    vectors do not vary get no component, so an empty table gives none.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    rows = vectors.where(usable(F.col(vector_col))).select(F.col(vector_col).cast("array<double>").alias("vector"))
    rows = scratch.save(rows.distinct(), "distinct")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = sizes or (0, 0)
    if not size:
        return Whitening(n, np.empty(0), np.empty(0), np.empty((0, 0)), np.empty(0), 0.0, 0.0)
    rows = rows.where(F.size("vector") == size)
    pivot = _total(rows, size, lambda x: x.sum(0)) / n
    moments = _total(rows, size, lambda x: np.append((x - pivot).sum(0), ((x - pivot) ** 2).sum())) / n
    shift, variance = moments[:-1], float(moments[-1] - (moments[:-1] ** 2).sum())

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - pivot - shift
            return centred.T @ (centred @ block)

        return _total(rows, size, part).reshape(block.shape) / n

    if variance <= 0:
        return Whitening(n, pivot, shift, np.empty((size, 0)), np.empty(0), 0.0, 0.0)
    values, found = largest_eigenpairs(product, size, components)
    varies = values > size * np.finfo(float).eps * values[0]
    values, found = values[varies], found[:, varies]
    scaled = found / np.sqrt(values)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())
    scratch.drop("distinct")
    return Whitening(n, pivot, shift, found, values, variance, error)


def whiten(vectors: DataFrame, fitted: Whitening, vector_col: str = "embedding", output: str = "whitened") -> DataFrame:
    """``vectors`` with the whitened vector in ``output``; null where the vector is unusable or of another length."""
    size, scaled = len(fitted.pivot), fitted.components / np.sqrt(fitted.eigenvalues)
    fits = usable(F.col(vector_col)) & (F.size(vector_col) == size)
    pivot, shift, width = fitted.pivot, fitted.shift, scaled.shape[1]

    @F.pandas_udf("array<double>")
    def project(column):
        given = column.notna()
        x = np.concatenate([np.empty(0), *column[given]]).reshape(-1, size)
        found = iter((x - pivot - shift) @ scaled)
        return column.map(lambda v: next(found), na_action="ignore")

    if not width:
        return vectors.withColumn(output, F.when(fits, F.array().cast("array<double>")))
    return vectors.withColumn(output, project(F.when(fits, F.col(vector_col).cast("array<double>"))))
