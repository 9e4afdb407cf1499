"""Vector compression: each vector becomes a few bytes, the numbers of the codebook entries nearest to its parts.

The nearest entry is found by Orchard search.  Every entry has a list of the
other entries, nearest first.  A part follows the list of its best entry so far
and moves on to the list of any better one.  An entry further from the best one
than twice the part's own distance cannot be nearer to the part, so the list is
left there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.llm.tables import join_groups, written
from planledger.llm.vectors import lists, matrix, summed, whole_vectors

#: Entries of a neighbour list that are compared at once.
STRIDE = 64


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between all rows of ``a`` and of ``b``; exact for whole numbers of bounded size."""
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest entry, squared distance) of each point; the lower number wins a tie."""
    between = squared_distances(entries, entries)
    neighbours = np.argsort(between, axis=1, kind="stable")
    reach = np.take_along_axis(between, neighbours, axis=1)
    best = np.zeros(len(points), np.int64)
    least = squared_distances(points, entries[:1])[:, 0]
    visited = np.zeros((len(points), len(entries)), bool)
    moved = np.arange(len(points))
    while len(moved):
        moved = moved[np.argsort(best[moved], kind="stable")]
        found = []
        for here in np.split(moved, np.flatnonzero(np.diff(best[moved])) + 1):
            entry = best[here[0]]
            for low in range(0, len(entries), STRIDE):
                here = here[reach[entry, low] <= 4 * least[here]]
                near = neighbours[entry, low: low + STRIDE]
                fresh = here[~visited[here[:, None], near].all(axis=1)]
                if len(fresh):
                    distance = squared_distances(points[fresh], entries[near])
                    visited[fresh[:, None], near] = True
                    lowest = distance.min(axis=1)
                    number = np.where(distance == lowest[:, None], near, len(entries)).min(axis=1)
                    better = (lowest < least[fresh]) | (lowest == least[fresh]) & (number < entry)
                    best[fresh[better]], least[fresh[better]] = number[better], lowest[better]
                    found.append(fresh[better])
                    here = here[best[here] == entry]
                if not len(here):
                    break
        moved = np.concatenate(found) if found else moved[:0]
    return best, least


@dataclass
class Codebooks:
    """Entries by part, number and place within the part, in steps of 1/1024."""

    entries: np.ndarray

    def split(self, x: np.ndarray) -> np.ndarray:
        """Vectors cut into their parts: part, vector, place.  Zeros fill up a last part that is too short."""
        parts, _, width = self.entries.shape
        x = np.pad(x.astype(np.float64), ((0, 0), (0, parts * width - x.shape[1])))
        return x.reshape(len(x), parts, width).swapaxes(0, 1)

    def codes(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry number of each vector's parts, squared distances summed over the parts)."""
        found = [nearest_entries(part, book) for part, book in zip(self.split(x), self.entries.astype(np.float64), strict=True)]
        return np.column_stack([number for number, _ in found]), sum(distance for _, distance in found)

    def vectors(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that codes stand for."""
        return np.concatenate([book[code] for book, code in zip(self.entries, codes.T, strict=True)], axis=1) / 1024


def train_codebooks(whole: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> Codebooks:
    """Codebooks of a table of ``whole_vectors``, improved in ``rounds`` passes over all its rows.

    The first entries are the parts of the vectors with the smallest ids.  Each
    pass gives every part to its nearest entry and puts the entry in the middle
    of its parts, rounded down; an entry without parts stays.
    """
    first = whole.orderBy(F.asc_nulls_last("id"), "x").select("x").limit(entries).collect()
    length = len(first[0]["x"]) if first else 0
    width = -(-length // parts)
    books = Codebooks(np.zeros((parts, len(first), width), np.int64))
    if not first:
        return books
    books.entries = books.split(np.array([row["x"] for row in first])).astype(np.int64)
    for _ in range(rounds):

        def shares(x: np.ndarray) -> np.ndarray:
            codes, split = books.codes(x)[0], books.split(x).astype(np.int64)
            total = np.zeros((parts, len(first), width + 1), np.int64)
            for part in range(parts):
                np.add.at(total[part, :, :-1], codes[:, part], split[part])
                total[part, :, -1] = np.bincount(codes[:, part], minlength=len(first))
            return total.reshape(-1, width + 1)

        total = summed(whole, shares, width + 1, "long").reshape(parts, len(first), width + 1)
        count = total[:, :, -1:]
        books.entries = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books.entries)
    return books


def compressed_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
                       parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, Codebooks]:
    """Codes of every usable vector, and the codebooks that turn them back into vectors.

    Columns: id_col, codes (one entry number a part), error (squared distance
    between vector and entries, in steps of 1/1024) and group_error, the errors
    of all vectors with the same ``group_col`` added up, null being a group too.

    ``whole_vectors`` says which vectors are usable; the others have no row.
    Repeated rows count each time; of vectors with the same id, the smaller
    comes first.  With fewer vectors than ``entries`` there are as many entries
    as vectors, and an empty table gives an empty result.
    """
    whole = whole_vectors(vectors, id_col, vector_col, group_col)
    books = train_codebooks(whole, parts, entries, rounds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, error = books.codes(matrix(batch.column(2), batch.num_rows))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists(codes), pa.array(error.astype(np.int64))],
                                                 ["id", "group", "codes", "error"])

    kinds = whole.schema["id"].dataType.simpleString()
    coded = whole.select("id", F.to_json(F.struct("0")).alias("group"), "x") \
        .mapInArrow(run, f"id {kinds}, group string, codes array<long>, error long")
    coded = written(coded, "vector-codes")
    groups = coded.groupBy("group").agg(F.sum("error").alias("group_error"), F.count(F.lit(1)).alias("_rows"))
    return join_groups(coded, groups, ["group"], "_rows").select(F.col("id").alias(id_col), "codes", "error", "group_error"), books
