"""Language of a text by sparse logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.llm.learning import sampled, scored
from planledger.llm.tables import written
from planledger.llm.textops import mix, text_slices

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
#: Shards of the training sample, each learned by one task; their weights are averaged.
SHARDS = 8
#: Follow-the-regularised-leader: step sizes, and the elastic net's two penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
UNKNOWN = "und"

_letters = [c.lower() if (c := chr(i)).isalpha() and len(c.lower()) == 1 else " " for i in range(0xD800)]
#: Letter in lower case by code point; other characters are 32.
_LETTER = np.fromiter(map(ord, _letters), np.uint32, len(_letters))


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(lower-case letters as code points, with 32 for the rest, bounds of the documents)."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    rare = points >= len(_LETTER)
    found = _LETTER[np.where(rare, 0, points)]
    if rare.any():
        found[rare] = [ord(c) if (c := chr(p)).isalpha() else 32 for p in points[rare].tolist()]
    return found, bounds


def ngrams(points: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, the bucket of the n-gram that starts at each character; BUCKETS where there is none.

    An n-gram may begin or end with one space, which marks a word's edge, and never runs into the next text.
    """
    points = points.astype(np.uint64)
    padded = np.concatenate([points, np.full(4, 32, np.uint64)])
    last = np.zeros(len(points) + 4, bool)
    last[bounds[1:][bounds[1:] > 0] - 1] = True
    total, good = points + np.uint64(1), np.ones(len(points), bool)
    for n in range(1, max(ORDERS) + 1):
        if n > 1:
            after = padded[n - 1: n - 1 + len(points)]
            good &= ~last[n - 2: n - 2 + len(points)]
            if n > 2:  # no space inside
                good &= padded[n - 2: n - 2 + len(points)] != 32
            total = total * np.uint64(1_000_003) + after
        if n in ORDERS:
            bucket = (mix(total) >> np.uint64(48)).astype(np.int64)
            plain = good & (points != 32) if n == 1 else good & ~((points == 32) & (padded[n - 1: n - 1 + len(points)] == 32))
            yield np.where(plain, bucket, BUCKETS)


@dataclass
class LanguageModel:
    """Weights by bucket and language (IDF included), with a last row of zeros for places without n-gram."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def margins(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(a margin for each text and language, whether the text has a letter)."""
        margins, known = [np.zeros((0, len(self.languages)))], [np.zeros(0, bool)]
        for _, _, data, offsets in text_slices(column):
            points, bounds = letters(data, offsets)
            starts = bounds[:-1]
            filled = starts < bounds[1:]
            total, count = np.zeros((len(starts), len(self.languages))), 0
            for buckets in ngrams(points, bounds):
                if len(buckets):
                    total[filled] += np.add.reduceat(np.take(self.weights, buckets, axis=0), starts[filled], axis=0, dtype=np.float64)
                places = np.concatenate([[0], np.cumsum(buckets < BUCKETS)])
                count = count + places[bounds[1:]] - places[bounds[:-1]]
            seen = np.concatenate([[0], np.cumsum(points != 32)])
            margins.append(total / np.maximum(count, 1)[:, None] + self.bias)
            known.append(seen[bounds[1:]] > seen[bounds[:-1]])
        return np.concatenate(margins), np.concatenate(known)


def _softmax(margins: np.ndarray) -> np.ndarray:
    chance = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return chance / chance.sum(axis=-1, keepdims=True)


def _document_frequencies(docs: DataFrame, text_col: str) -> np.ndarray:
    """Number of documents with each bucket; the last entry is that of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                points, bounds = letters(data, offsets)
                grams = [*ngrams(points, bounds)]
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    here = np.zeros(BUCKETS + 1, bool)
                    for buckets in grams:
                        here[buckets[a:b]] = True
                    here[BUCKETS] = True
                    seen += here
        # One row for a slice of the table, so that sums of many partitions meet in many tasks.
        step = 4096
        for at in range(0, BUCKETS + 1, step):
            part = seen[at: at + step]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(at, at + len(part), dtype=np.int32)), pa.array(part)], ["b", "n"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = docs.select(text).mapInArrow(count, "b int, n long").groupBy("b").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(BUCKETS + 1)
    seen[found["b"]] = found["n"]
    return seen


def _learn(rows: list[tuple[np.ndarray, np.ndarray, int]], languages: int) -> np.ndarray:
    """One pass of follow-the-regularised-leader over (buckets, values, language) rows."""
    z = np.zeros((BUCKETS + 1, languages))
    n = np.zeros((BUCKETS + 1, languages))

    def current(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for buckets, values, language in rows:
        weights = current(buckets)
        chance = _softmax(values @ weights)
        chance[language] -= 1
        slope = values[:, None] * chance
        more = slope**2
        z[buckets] += slope - (np.sqrt(n[buckets] + more) - np.sqrt(n[buckets])) / ALPHA * weights
        n[buckets] += more
    return current(slice(None))


def train_language_id(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
                      id_col: str = "doc_id", most_rows: int = 20_000) -> LanguageModel:
    """Learns weights from a sample of ``docs`` and document frequencies from all of them.

    The sample has at most about ``most_rows`` rows, an equal part for each
    language, so that a rare language is learned too.  Rows without a language
    have no part in the sample.  Repeated rows count each time.  If no row has a
    language, the model knows none.
    """
    labelled = docs.where(F.col(lang_col).isNotNull())
    languages = sorted(row[0] for row in labelled.select(lang_col).distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0)), np.zeros(0), 1.0)
    training = sampled(labelled, id_col, most_rows, by=lang_col)
    frequency = _document_frequencies(docs, text_col)
    idf = np.log((1 + frequency[-1]) / (1 + frequency)) + 0.1
    idf[BUCKETS] = 1.0  # the constant feature
    place = {name: k for k, name in enumerate(languages)}

    def examples(texts: pa.Array, names: list[str]) -> list[tuple[np.ndarray, np.ndarray, int]]:
        rows = []
        for low, high, data, offsets in text_slices(texts):
            points, bounds = letters(data, offsets)
            grams = [*ngrams(points, bounds)]
            for row in range(high - low):
                found = np.concatenate([x[bounds[row]: bounds[row + 1]] for x in grams])
                buckets, counts = np.unique(found[found < BUCKETS], return_counts=True)
                values = SCALE * counts / max(1, counts.sum()) * idf[buckets]
                rows.append((np.append(buckets, BUCKETS), np.append(values, 1.0), place[names[low + row]]))
        return rows

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [x for batch in batches for x in examples(batch.column(0), batch.column(1).to_pylist())]
        if rows:
            order = np.random.default_rng(5).permutation(len(rows))
            found = _learn([rows[k] for k in order] * max(1, min(5, 4000 // len(rows))), len(languages)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], ["part"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    held = F.pmod(F.xxhash64(id_col, F.lit("part")), F.lit(10)) == 0
    rows = written(training.select(text, F.col(lang_col).alias("lang"), held.alias("held")), "language-sample")
    parts = [np.frombuffer(r[0], np.float32) for r in rows.where("not held").select("text", "lang").repartition(SHARDS)
             .mapInArrow(shard, "part binary").collect()]
    weights = (sum(parts) / len(parts)).reshape(BUCKETS + 1, -1) if parts else np.zeros((BUCKETS + 1, len(languages)))
    scaled = SCALE * weights * idf[:, None]
    scaled[BUCKETS] = 0
    model = LanguageModel(languages, scaled.astype(np.float32), weights[BUCKETS], 1.0)
    # Temperature: the one under which the rows left out are likeliest.
    left = scored(rows.where("held").limit(2000), "margins array<double>", lambda texts: [_lists(model.margins(texts)[0])], "lang").collect()
    if left:
        margins, truth = np.array([r[1] for r in left]), np.array([place[r[0]] for r in left])
        loss = lambda t: -np.log(_softmax(margins / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        model.temperature = min((math.exp(k / 4) for k in range(-12, 13)), key=loss)
    return model


#: Lifts the shares of n-grams in a text to about 1.
SCALE = 30.0


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns id_col, lang_pred and score (its calibrated chance) for every whole text.

    A text that is null or has no letter is ``und`` with score 1.
    """

    def predict(texts: pa.Array) -> list:
        margins, known = model.margins(texts)
        if not model.languages:
            return [np.full(len(texts), UNKNOWN), np.ones(len(texts))]
        chance = _softmax(margins / model.temperature)
        names = np.where(known, np.array(model.languages)[chance.argmax(axis=1)], UNKNOWN)
        return [pa.array(names.tolist(), pa.string()), np.where(known, chance.max(axis=1), 1.0)]

    return scored(docs, "lang_pred string, score double", predict, id_col, text_col)
