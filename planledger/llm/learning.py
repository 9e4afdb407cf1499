"""What the classifiers share: bounded samples of labelled rows, text statistics, isotonic calibration."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.llm.textops import text_slices, words

#: Classes of ASCII bytes: 0 other sign, 1 lower case, 2 capital, 3 digit, 4 space, 5 line end, 6 punctuation.
_CLASS = np.zeros(256, np.int64)
_CLASS[[*range(97, 123), *range(128, 256)]] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_CLASS[[32, 9, 11, 12]] = 4
_CLASS[[10, 13]] = 5
_CLASS[[*b".,;:'\"()-?"]] = 6
STATISTICS = 14


def sampled(rows: DataFrame, id_col: str, most: int, by: str | None = None) -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of their id; all rows of a smaller table.

    With ``by``, each of its few values gets an equal part.
    """
    place = F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1_000_000))
    if by is None:
        total = rows.count()
        return rows if total <= most else rows.where(place < int(1e6 * most / total))
    totals = rows.groupBy(by).count().collect()
    share = {row[by]: min(1_000_000, math.ceil(1e6 * most / len(totals) / row["count"])) for row in totals}
    return rows.where(place < F.create_map(*(F.lit(x) for pair in share.items() for x in pair))[F.col(by)])


def with_labels(docs: DataFrame, labels: DataFrame, id_col: str, label: str, most: int,
                text_col: str = "text") -> DataFrame:
    """Columns id, text, label of a bounded sample of labelled documents; the sample is small enough to broadcast."""
    chosen = sampled(labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull())
                     .groupBy(F.col(id_col).alias("id")).agg(F.max(label).cast("double").alias("label")), "id", most)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "id")


def by_document(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of numbers per document: sizes, kinds of characters, word lengths and repetition."""
    docs, size = len(offsets) - 1, np.diff(offsets)
    owner = np.repeat(np.arange(docs), size)
    kinds = np.bincount(owner * 7 + _CLASS[data], minlength=7 * docs).reshape(docs, 7)
    hashes, starts, bounds = words(data, offsets)
    count = np.diff(bounds)
    word_owner = np.repeat(np.arange(docs), count)
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (word_owner[1:] == word_owner[:-1])
    # Distinct words by a hash that keeps documents apart.
    keyed = np.sort((hashes >> np.uint64(24)) | (word_owner.astype(np.uint64) << np.uint64(40)))
    fresh = np.ones(len(keyed), bool)
    fresh[1:] = keyed[1:] != keyed[:-1]
    distinct = np.bincount((keyed[fresh] >> np.uint64(40)).astype(np.int64), minlength=docs)
    first = _CLASS[data[starts]]
    letters = np.isin(first, (1, 2))
    size, count = np.maximum(size, 1), np.maximum(count, 1)
    per_word = lambda x: np.bincount(word_owner, x, minlength=docs) / count
    return np.column_stack([
        np.log1p(np.diff(offsets)), kinds / size[:, None], size / count / 10, distinct / count,
        distinct / np.sqrt(count) / 10, per_word(again), per_word(~letters), per_word(first == 2)])


def scored(docs: DataFrame, columns: str, score: Callable[..., list[np.ndarray]],
           id_col: str = "doc_id", text_col: str = "text", more: tuple[str, ...] = (),
           beside: tuple[str, ...] = ()) -> DataFrame:
    """Runs ``score`` over the whole texts; it returns one array (or Arrow array) per new column.

    It also gets the columns ``beside`` the texts; id_col and ``more`` are kept.
    """
    kinds = {name: docs.schema[name].dataType.simpleString() for name in (id_col, *more)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = score(*batch.columns[len(kinds):])
                kept = batch.columns[:len(kinds)]
                yield pa.RecordBatch.from_arrays(
                    [*kept, *(x if isinstance(x, pa.Array) else pa.array(x) for x in found)],
                    [str(k) for k in range(len(kept) + len(found))])

    # The names that mapInArrow declares are matched by position of the numbered columns.
    schema = ", ".join(f"`{k}` {kind}" for k, kind in enumerate([*kinds.values(), *(c.split()[1] for c in columns.split(", "))]))
    return docs.select(*kinds, F.coalesce(F.col(text_col).cast("string"), F.lit("")), *beside) \
        .mapInArrow(run, schema).toDF(*kinds, *(c.split()[0] for c in columns.split(", ")))


def statistics_of(column: pa.Array) -> np.ndarray:
    """``text_statistics`` of a whole Arrow column."""
    parts = [text_statistics(data, offsets) for _, _, data, offsets in text_slices(column)]
    return np.concatenate(parts) if parts else np.zeros((0, STATISTICS))


def vectors(rows: np.ndarray) -> pa.Array:
    """Rows of numbers as an Arrow list column."""
    bounds = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
    return pa.ListArray.from_arrays(bounds, pa.array(rows.astype(np.float64).ravel()))


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the non-decreasing step-free curve from score to chance of label 1 (pool adjacent violators).

    Each step leans towards the overall share by the weight of one row, so a
    step of few rows decides little.
    """
    order = np.argsort(scores, kind="stable")
    x = np.concatenate([[scores.min()], scores[order], [scores.max()]]) if len(scores) else np.array([0.0, 1.0])
    y = np.concatenate([[labels.mean()], labels[order], [labels.mean()]]) if len(scores) else np.array([0.5, 0.5])
    blocks: list[list[float]] = []  # sum of labels, rows, sum of scores
    for at, value in zip(x.tolist(), y.tolist(), strict=True):
        blocks.append([value, 1.0, at])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    total = np.array(blocks)
    chance = np.maximum.accumulate((total[:, 0] + y.mean()) / (total[:, 1] + 1))
    return total[:, 2] / total[:, 1], chance
