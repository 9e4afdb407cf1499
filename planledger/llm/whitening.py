"""Whitening of embeddings: their strongest directions, each with variance one and unrelated to the others.

The directions are the leading eigenvectors of the covariance, found without
building it.  A block of directions is multiplied by the covariance in passes
over the vectors; a Chebyshev polynomial of such products damps everything
between the smallest variance and that of the block's weakest direction.  The block is then made orthonormal, and a
small eigenproblem within it gives the directions, until their residuals show
that they hold to double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.llm.vectors import matrix, summed, whole_vectors

#: Added to every component, in steps of 1/1024; the covariance does not depend on it.
OFFSET = 100_000
#: Directions carried along beyond those asked for; more of them need fewer passes.
SPARE = 40
#: Passes between two eigenproblems at most.
DEGREE = 8
#: Steps that estimate the smallest variance; they take part in the first passes.
LANCZOS_STEPS = 8
#: Residuals, as a share of the largest eigenvalue: always good enough, and good enough once they stop falling.
EXACT, GOOD = 1e-14, 1e-11


@dataclass
class Whitening:
    """Directions (columns of ``axes``) with their variances, strongest first."""

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x + OFFSET - self.sums / max(self.rows, 1)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.axes / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Squared distance from the mean times the squared number of rows, exactly."""
        apart = (x.astype(np.int64) + OFFSET) * self.rows - self.sums
        if (apart.astype(np.float64) ** 2).sum(axis=1).max() < 2.0**62:
            return pa.array((apart**2).sum(axis=1)).cast(pa.decimal128(38, 0))
        return pa.array([Decimal(int(v)) for v in (apart.astype(object) ** 2).sum(axis=1)], pa.decimal128(38, 0))


class LowestVariance:
    """Estimates from below the smallest variance in any direction, by Lanczos steps.

    ``column`` is multiplied by the covariance along with the block, so that the
    steps need no passes of their own.
    """

    def __init__(self, length: int):
        start = np.random.default_rng(7).normal(size=length)
        self.basis, self.diagonal, self.beside = [start / np.linalg.norm(start)], [], []
        self.bound = 0.0

    @property
    def column(self) -> np.ndarray:
        return self.basis[-1]

    def take(self, image: np.ndarray) -> None:
        self.diagonal.append(self.basis[-1] @ image)
        known = np.array(self.basis)
        rest = image - known.T @ (known @ image)
        rest -= known.T @ (known @ rest)
        size = np.linalg.norm(rest)
        inner = np.diag(self.diagonal) + np.diag(self.beside, 1) + np.diag(self.beside, -1)
        self.bound = max(0.0, np.linalg.eigvalsh(inner)[0] - size)
        self.beside.append(size)
        self.basis.append(rest / max(size, np.finfo(float).tiny))


def damped(product, block: np.ndarray, image: np.ndarray, strongest: float, weakest: float, lowest: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``: small on all variances from ``lowest`` to ``weakest``.

    ``image`` is the covariance times ``block``.  The degree stops where the
    strongest direction would drown the others in rounding.
    """
    middle, half = (weakest + lowest) / 2, (weakest - lowest) / 2
    outside = (strongest - middle) / half
    degree = int(np.clip(np.log(1e10) / np.arccosh(max(outside, 1 + 1e-9)), 1, DEGREE))
    first = scale = 1 / outside
    before, now = block, (image - middle * block) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, 2 * following / half * (product(now) - middle * now) - scale * following * before
        scale = following
    return now


def fit_whitening(whole: DataFrame, components: int = 8) -> Whitening:
    """The ``components`` strongest directions of a table of ``whole_vectors``; fewer if the vectors vary in fewer."""
    moments = summed(whole, lambda x: np.column_stack([(x.astype(np.int64) + OFFSET).sum(0), np.full(x.shape[1], len(x))]), 2, "long")
    if moments is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums, rows = moments[:, 0], int(moments[0, 1])
    found = Whitening(rows, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    size = min(len(sums), components + SPARE)
    lowest = LowestVariance(len(sums))

    def product(block: np.ndarray) -> np.ndarray:
        riding = len(lowest.diagonal) < min(LANCZOS_STEPS, len(sums) - 1)
        block = np.column_stack([block, lowest.column]) if riding else block

        def part(x: np.ndarray) -> np.ndarray:
            centred = found.centred(x)
            return np.column_stack([centred.T @ (centred @ block), (centred**2).sum(0)])

        total = summed(whole, part, block.shape[1] + 1) / rows
        found.total_variance = total[:, -1].sum()
        if riding:
            lowest.take(total[:, -2])
        return total[:, :size]

    block = np.linalg.qr(np.random.default_rng(5).normal(size=(len(sums), size)))[0]
    last = np.inf
    while True:
        image = product(block)
        inner = block.T @ image
        variances, turn = np.linalg.eigh((inner + inner.T) / 2)
        variances, turn = variances[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        wanted = slice(0, components)
        strongest = max(variances[0], np.finfo(float).tiny)
        residual = np.linalg.norm(image[:, wanted] - block[:, wanted] * variances[wanted], axis=0).max() / strongest
        if residual <= EXACT or residual <= GOOD and residual > last / 2:
            break
        last = residual
        weakest = max(variances[-1], 1e-12 * strongest)
        block = np.linalg.qr(damped(product, block, image, strongest, weakest, min(lowest.bound, 0.99 * weakest)))[0]
    some = variances[wanted] > 1e-12 * found.total_variance
    found.axes, found.variances = block[:, wanted][:, some], variances[wanted][some]
    return found


def whitened_vectors(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and direction, numbered from 1 by falling variance.

    Columns: id_col, component, n (number of vectors), deviation (squared
    distance from the mean times n squared, in steps of 1/1024), whitened (the
    vector's place along the direction; over all vectors it has mean 0 and
    variance 1), explained (the direction's share of the whole variance) and
    identity_error (how far the covariance of the whitened vectors is from the
    identity at most).

    ``whole_vectors`` says which vectors are usable; the others have no row.
    Repeated rows count each time.  Directions in which the vectors do not vary
    are left out, so equal vectors or a single one give no rows, like an empty
    table.
    """
    whole = whole_vectors(vectors, id_col, vector_col)
    model = fit_whitening(whole, components)
    number = len(model.variances)
    covariance = summed(whole, lambda x: model.whitened(x).T @ model.whitened(x), number) if number else None
    error = 0.0 if covariance is None else float(np.abs(covariance / model.rows - np.eye(number)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and number:
                x = matrix(batch.column(1), batch.num_rows)
                row = pa.array(np.repeat(np.arange(len(x)), number))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), pa.array(np.tile(np.arange(1, number + 1, dtype=np.int32), len(x))),
                     model.deviations(x).take(row), pa.array(model.whitened(x).ravel()),
                     pa.array(np.tile(model.variances / model.total_variance, len(x)))],
                    ["id", "component", "deviation", "whitened", "explained"])

    kind = whole.schema["id"].dataType.simpleString()
    return whole.select("id", "x").mapInArrow(
        run, f"id {kind}, component int, deviation decimal(38,0), whitened double, explained double").select(
        F.col("id").alias(id_col), "component", F.lit(model.rows).cast("long").alias("n"), "deviation",
        "whitened", "explained", F.lit(error).alias("identity_error"))
