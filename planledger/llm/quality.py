"""Text quality by kernel ridge scores: random Fourier features over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.llm.learning import STATISTICS, isotonic, scored, statistics_of, vectors, with_labels
from planledger.llm.tables import written

FEATURES = 300
BANDWIDTH = 4.0
RIDGE = 1e-3


@dataclass
class QualityModel:
    """Scores between 0 and 1; higher means that label 1 is likelier.

    Without ``learned`` no label decided the scores, which are all 0.5.
    """

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray]
    learned: bool = True

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(fourier((statistics - self.center) / self.scale) @ self.weights, *self.knots)


def fourier(x: np.ndarray) -> np.ndarray:
    """Features whose inner products approximate a Gaussian kernel, and a constant."""
    random = np.random.default_rng(11)
    directions = random.normal(size=(STATISTICS, FEATURES)) / BANDWIDTH
    waves = np.cos(x @ directions + random.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
    return np.column_stack([waves, np.ones(len(x))])


def _summed(rows: DataFrame, parts) -> np.ndarray:
    """Sum over all rows of ``parts(features, labels)``, an array of fixed size made by each partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = np.asarray(batch.column(1).flatten()).reshape(batch.num_rows, -1)
                total = total + parts(x, np.asarray(batch.column(0)))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    found = [np.frombuffer(row[0]) for row in rows.select("label", "features").coalesce(16).mapInArrow(run, "part binary").collect()]
    return sum(found) if found else np.zeros(0)


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label: str = "quality",
                  most_rows: int = 40_000) -> QualityModel:
    """Fits ridge weights and their calibration on at most about ``most_rows`` labelled documents.

    Each partition sums its normal equations, whose size does not depend on the
    rows.  Labels other than 0 and 1 and labels without a document are left
    out; without any labels, or with so few that none is left to calibrate
    with, every document scores 0.5.
    """
    rows = written(scored(with_labels(docs, labels, id_col, label, most_rows), "features array<double>",
                          lambda texts: [vectors(statistics_of(texts))], "id", "text", ("label",)), "quality-features")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(4)))
    moments = _summed(rows, lambda x, y: np.concatenate([[len(x)], x.sum(0), (x**2).sum(0)]))
    if not len(moments):
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + 1), (np.zeros(1), np.full(1, 0.5)), learned=False)
    center = moments[1: STATISTICS + 1] / moments[0]
    scale = np.sqrt(np.maximum(moments[STATISTICS + 1:] / moments[0] - center**2, 1e-8))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = fourier((x - center) / scale)
        return np.column_stack([z.T @ z, z.T @ y]).ravel()

    fitted = rows.where("part > 0")
    size = FEATURES + 1
    sums = _summed(fitted, equations)
    sums = (sums if len(sums) else np.zeros(size * (size + 1))).reshape(size, size + 1)
    weights = np.linalg.solve(sums[:, :-1] + RIDGE * max(1.0, sums[-1, -2]) / size * np.eye(size), sums[:, -1])
    model = QualityModel(center, scale, weights, (np.zeros(1), np.zeros(1)))
    kept = rows.where("part = 0").select("features", "label").collect()  # a quarter of the bounded sample
    raw = fourier((np.array([r[0] for r in kept]).reshape(-1, STATISTICS) - center) / scale) @ weights
    model.knots, model.learned = isotonic(raw, np.array([r[1] for r in kept])), bool(kept)
    return model


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns id_col and score for every whole text; null counts as empty."""
    return scored(docs, "score double", lambda texts: [model.score(statistics_of(texts))], id_col, text_col)
