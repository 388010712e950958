"""Whitening of quantised embeddings: uncorrelated components of equal variance.

The leading eigenvectors of the covariance are found by a block
Jacobi-Davidson method that never forms the covariance.  It only asks for
products of the covariance with a few vectors, and one pass over the table
gives the products for all of them.  Each round takes the best approximations
from the search space, keeps those whose residuals have reached double
precision, and widens the space by corrections for the others, which a few
steps of MINRES solve approximately.

Vectors hold whole numbers, so their mean and every distance from it are known
exactly before anything is rounded.  Spark's driver holds some blocks of
``width`` x ``components`` numbers, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.tables import written

COMPONENTS = 32

# Residual, as a share of the largest eigenvalue, at which a pair counts as exact.
EXACT = 1e-13

INNER_STEPS = 4
MOST_ROUNDS = 200

RESULT = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")

Multiply = Callable[[np.ndarray], np.ndarray]


def minres(multiply: Multiply, wanted: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``multiply(x) = wanted``, a system per column, all in step.

    ``multiply`` stands for a symmetric matrix per column.
    """
    length = lambda block: np.sqrt((block * block).sum(axis=0))
    divided = lambda block, by: np.divide(block, by, out=np.zeros_like(block), where=by > 0)
    rest = length(wanted)
    now, before = divided(wanted, rest), np.zeros_like(wanted)
    way, way_before, found = np.zeros_like(wanted), np.zeros_like(wanted), np.zeros_like(wanted)
    beta, sine, sine_before = np.zeros((3, wanted.shape[1]))
    cosine, cosine_before = np.ones((2, wanted.shape[1]))
    for _ in range(steps):
        image = multiply(now) - beta * before
        alpha = (now * image).sum(axis=0)
        image -= alpha * now
        next_beta = length(image)
        # The new column of the tridiagonal matrix under the last two rotations, then its own.
        outer, inner = sine_before * beta, cosine_before * beta
        upper, corner = cosine * inner + sine * alpha, cosine * alpha - sine * inner
        size = np.hypot(corner, next_beta)
        way, way_before = divided(now - upper * way - outer * way_before, size), way
        cosine_before, sine_before = cosine, sine
        cosine, sine = divided(corner, size), divided(next_beta, size)
        found += cosine * rest * way
        rest = -sine * rest
        now, before, beta = divided(image, next_beta), now, next_beta
    return found


def _orthonormal(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit vectors for what the block adds to an orthonormal basis."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
        size = np.linalg.norm(block, axis=0)
        block = block[:, size > 0] / size[size > 0]
        left, spread, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, spread > 1e-8]
    return block


def leading_eigenpairs(multiply: Multiply, width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors.

    ``multiply`` gives the products of a symmetric positive matrix of ``width``
    rows with a block of vectors.
    """
    count = min(count, width)
    most = min(width, 4 * count)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((width, count)))[0]
    image = multiply(basis)
    for _ in range(MOST_ROUNDS):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors, images = basis @ turn, image @ turn
        best, value = vectors[:, :count], values[:count]
        residuals = images[:, :count] - best * value
        locked = np.linalg.norm(residuals, axis=0) <= EXACT * max(value[0], 0)
        if locked.all():
            return value, best
        if basis.shape[1] == width or basis.shape[1] + (~locked).sum() > most:  # start anew from the best, with fresh products
            basis = np.linalg.qr(vectors[:, :min(2 * count, width)])[0]
            image = multiply(basis)
            if basis.shape[1] == width:
                continue
        outside = lambda block: block - best @ (best.T @ block)
        shift = value[~locked]
        corrections = minres(lambda block: outside(multiply(outside(block)) - shift * outside(block)), -outside(residuals[:, ~locked]), INNER_STEPS)
        added = _orthonormal(corrections, basis)[:, :width - basis.shape[1]]
        basis, image = np.hstack([basis, added]), np.hstack([image, multiply(added)])
    raise ArithmeticError(f"eigenvectors not exact after {MOST_ROUNDS} rounds")


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(-1, width)


def _sum_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Exact sums of each dimension and of its squares."""
    total, squares = [0] * width, [0] * width
    for batch in batches:
        for i, column in enumerate(_matrix(batch, width).T):
            high, low = column >> 20, column & 0xFFFFF
            total[i] += int(column.sum())
            squares[i] += (int((high * high).sum()) << 40) + (int((high * low).sum()) << 21) + int((low * low).sum())
    exact = pa.decimal128(38, 0)
    yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), *(pa.array(map(Decimal, v), exact) for v in (total, squares))],
                                     names=["dim", "total", "squares"])


def _distances(batch: pa.RecordBatch, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times each vector's distance from the mean, exact."""
    return n * _matrix(batch, len(sums)) - sums


def _multiply_batches(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, block: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros(block.shape)
    for batch in batches:
        centred = _distances(batch, n, sums) / n
        total += centred.T @ (centred @ block)
    yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), *map(pa.array, total.T.copy())],
                                     names=["dim", *(f"c{i}" for i in range(block.shape[1]))])


def covariance_products(vectors: DataFrame, n: int, sums: np.ndarray) -> Multiply:
    """Products of the vectors' covariance with a block, by one pass over them."""

    def multiply(block: np.ndarray) -> np.ndarray:
        names = [f"c{i}" for i in range(block.shape[1])]
        parts = vectors.select("vector").mapInArrow(partial(_multiply_batches, n=n, sums=sums, block=block),
                                                    ", ".join(["dim int", *(f"{c} double" for c in names)]))
        rows = parts.groupBy("dim").agg(*(F.sum(c) for c in names)).collect()
        return np.array([row[1:] for row in sorted(rows)]) / n

    return multiply


def _project(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, weights: np.ndarray, explained: np.ndarray,
             error: float) -> Iterator[pa.RecordBatch]:
    count = weights.shape[1]
    for batch in batches:
        apart = _distances(batch, n, sums)
        if len(apart) and float(np.abs(apart).max()) ** 2 * len(sums) >= 2 ** 63:
            raise OverflowError("squared distances from the mean exceed 64 bits")
        rows = len(apart) * count
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch["vec_id"].to_numpy(zero_copy_only=False), count), pa.int64(), from_pandas=True),
             pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(apart))), pa.array(np.full(rows, n)),
             pa.array(np.repeat((apart * apart).sum(axis=1), count)), pa.array((apart / n @ weights).ravel()),
             pa.array(np.tile(explained, len(apart))), pa.array(np.full(rows, error))], names=[c.split()[0] for c in RESULT.split(", ")])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's whitened components, by falling share of the variance.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers.  Returned
    are, for each of them and each ``component`` from 1, ``n`` vectors in all,
    the exact ``deviation`` (sum of squares of ``n`` times the distance from the
    mean), the ``whitened`` value, the component's ``explained`` share of all
    variance and ``identity_error``, the largest difference between the
    covariance of the whitened values and the identity.

    Left out are vectors that are null or hold nulls, those of another length
    than the most common one, and components without variance: equal vectors
    alone give no rows, like an empty table.  Repeated rows count as often as
    they occur; other columns are ignored.
    """
    usable = vectors.where("vector is not null and not exists(vector, x -> x is null)").select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>"))
    usable = written(usable, "vectors")
    nothing = usable.sparkSession.createDataFrame([], RESULT)
    lengths = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if not lengths or not lengths["width"]:
        return nothing
    width, n = lengths
    usable = usable.where(F.size("vector") == width)
    rows = sorted(usable.select("vector").mapInArrow(partial(_sum_batches, width=width), "dim int, total decimal(38,0), squares decimal(38,0)")
                  .groupBy("dim").agg(F.sum("total"), F.sum("squares")).collect())
    sums = np.array([int(row[1]) for row in rows])
    spread = sum(n * int(row[2]) - int(row[1]) ** 2 for row in rows) / n ** 2
    if not spread:
        return nothing
    multiply = covariance_products(usable, n, sums)
    values, directions = leading_eigenpairs(multiply, width, components)
    varied = values > width * np.finfo(float).eps * values[0]
    values, directions = values[varied], directions[:, varied]
    weights = directions / np.sqrt(values)
    error = float(np.abs(weights.T @ multiply(weights) - np.eye(len(values))).max())
    return usable.mapInArrow(partial(_project, n=n, sums=sums, weights=weights, explained=values / spread, error=error), RESULT)
