"""What the vector operators share: usable vectors as whole numbers, and sums of arrays over all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.llm.tables import written

#: Components are whole multiples of 1/1024, and count as this at most; squared distances then stay exact.
STEPS, LARGEST = 1024, 8192


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, *more: str) -> DataFrame:
    """Written table of id, ``more`` (numbered columns) and x: floor(1024 * component) of every usable vector.

    Not usable are vectors that are null or empty, hold a null or a number that
    is not finite, or differ in length from most of the usable ones (on a tie,
    from the longer ones).
    """
    largest = float(LARGEST)
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    whole = lambda c: F.floor(F.greatest(F.lit(-largest), F.least(F.lit(largest), c.cast("double"))) * STEPS)
    vector = F.col(vector_col)
    rows = vectors.where(vector.isNotNull() & (F.size(vector) > 0)).where(F.forall(vector, finite)).select(
        F.col(id_col).alias("id"), *(F.col(name).alias(str(k)) for k, name in enumerate(more)),
        F.transform(vector, whole).alias("x"))
    rows = written(rows, "whole-vectors")
    lengths = rows.groupBy(F.size("x").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("x") == (usual["length"] if usual else 0))


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    """An Arrow column of equally long lists, one row each."""
    return np.asarray(column.flatten()).reshape(rows, -1)


def lists(rows: np.ndarray) -> pa.Array:
    """A matrix as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int, kind: str = "double") -> np.ndarray | None:
    """Sum over all vectors of ``part(x)``, a matrix of fixed shape made for each batch; None without vectors.

    Every task adds up its own batches; Spark adds up the tasks' matrices line
    by line, so that the driver receives a single one however many tasks ran.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(matrix(batch.column(0), batch.num_rows))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), lists(total)], ["line", "part"])

    sums = rows.select("x").mapInArrow(run, f"line long, part array<{kind}>").groupBy("line").agg(
        F.array(*(F.sum(F.get("part", F.lit(k))) for k in range(width))).alias("total")).collect()
    return np.array([row["total"] for row in sorted(sums, key=lambda row: row["line"])]) if sums else None
