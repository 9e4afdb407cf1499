"""Toxicity by gradient-boosted trees over dense text features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.llm.learning import by_document, isotonic, scored, vectors, with_labels
from planledger.llm.tables import written
from planledger.llm.textops import segment_hashes, text_slices

#: Words that address a reader, in the languages of the corpus.
SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine ihr euch sie ihnen tu te toi ton ta tes vous votre vos "
                 "tú ti tus usted ustedes vosotros").split()
#: A lexicon word counts as aimed at the reader within so many words.
NEAR = 5
STEM_BYTES = 5
LEXICON_MOST = 5000

_TOKEN = np.zeros(256, bool)
_TOKEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), *b"@$"]] = True
#: Bytes folded to lower case, with signs that stand for letters read as those letters.
_FOLD = np.arange(256)
_FOLD[65:91] += 32
for _sign, _letter in zip(b"013457@$", b"oieastas", strict=True):
    _FOLD[_sign] = _letter
_CODES = np.random.default_rng(77).integers(1, 2**63, 256, dtype=np.uint64)[_FOLD]
_CODES[~_TOKEN] = 0
_STAND_IN = np.isin(np.arange(256), [*b"013457@$"])


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each token, hash of its first bytes, starts, bounds by document)."""
    inside = _TOKEN[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    begins[rows] = inside[rows]
    starts = np.flatnonzero(begins)
    codes = _CODES[data]
    stems, alive = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    padded, again = np.append(codes, np.zeros(STEM_BYTES, np.uint64)), np.append(begins, np.zeros(STEM_BYTES, bool))
    for k in range(STEM_BYTES):
        here = padded[starts + k]
        alive &= (here != 0) & ((k == 0) | ~again[starts + k])
        stems = stems * np.uint64(0x9E3779B97F4A7C15) + np.where(alive, here, np.uint64(0))
    return segment_hashes(codes, starts), stems | np.uint64(1), starts, np.searchsorted(starts, offsets)


def _hashes_of(names: list[str]) -> np.ndarray:
    raw = [name.encode() for name in names]
    return np.sort(tokens(np.frombuffer(b" ".join(raw), np.uint8), np.array([0, sum(map(len, raw)) + len(raw) - 1]))[0])


_READER = _hashes_of(SECOND_PERSON)


def _inside(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place of each value in the keys, whether it is there)."""
    if not len(sorted_keys):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return at, sorted_keys[at] == values


@dataclass
class Lexicon:
    """Hashes of words and stems that mark toxic texts, sorted, with their weights."""

    keys: np.ndarray
    weights: np.ndarray

    def features(self, column: pa.Array) -> np.ndarray:
        """Per text: lexicon densities, nearness to the reader, capitals, punctuation, obfuscation."""
        rows = [np.zeros((0, 11))]
        for _, _, data, offsets in text_slices(column):
            hashes, stems, starts, bounds = tokens(data, offsets)
            at, word = _inside(self.keys, hashes)
            stem_at, stem = _inside(self.keys, stems)
            weight = np.maximum(np.where(word, self.weights[at], 0), np.where(stem, self.weights[stem_at], 0)) \
                if len(self.keys) else np.zeros(len(hashes))
            reader = _inside(_READER, hashes)[1]
            around = np.concatenate([[0], np.cumsum(reader)])
            place = np.arange(len(hashes))
            low = np.maximum(place - NEAR, np.repeat(bounds[:-1], np.diff(bounds)))
            high = np.minimum(place + NEAR + 1, np.repeat(bounds[1:], np.diff(bounds)))
            aimed = (weight > 0) & (around[high] > around[low])
            first = data[starts]
            nearby = np.append(data, [0, 0])
            stand_in = np.isin(nearby[starts + 1], np.flatnonzero(_STAND_IN)) & (first > 64)
            marks = np.concatenate([[0], np.cumsum((data == 33) | (data == 63))])
            signs = np.concatenate([[0], np.cumsum((data > 32) & ~_TOKEN[data])])
            capital = np.concatenate([[0], np.cumsum((data > 64) & (data < 91))])
            count, size = np.maximum(np.diff(bounds), 1), np.maximum(np.diff(offsets), 1)
            between = lambda x: (x[offsets[1:]] - x[offsets[:-1]]) / size
            hits = by_document((weight > 0).astype(float), bounds)
            rows.append(np.column_stack([
                hits, hits / count, by_document(weight, bounds) / count, by_document(word.astype(float), bounds) / count,
                by_document(aimed.astype(float), bounds) / count, by_document(reader.astype(float), bounds) / count,
                between(marks), between(signs), between(capital), by_document(stand_in.astype(float), bounds) / count,
                np.log1p(np.diff(bounds))]))
        return np.concatenate(rows)


def learn_lexicon(rows: DataFrame) -> Lexicon:
    """Words and stems much more frequent in toxic texts, from rows (text, label)."""

    def counted(wanted: np.ndarray | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, _, data, offsets in text_slices(batch.column(0)):
                    hashes, stems, _, bounds = tokens(data, offsets)
                    found = []
                    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                        both = np.concatenate([hashes[a:b], stems[a:b]])
                        found.append(np.unique(both if wanted is None else both[_inside(wanted, both)[1]]))
                    keys, n = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["k", "n"])
        return run

    texts = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    sizes = {label: n for label, n in rows.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1.0, 0), sizes.get(0.0, 0)
    often = rows.where("label = 1").select(texts).mapInArrow(counted(None), "k long, n long").groupBy("k").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= max(3, toxic // 100)).orderBy(F.desc("n"), "k").limit(LEXICON_MOST * 4).toPandas()
    keys = np.sort(often["k"].to_numpy(np.int64).view(np.uint64))
    seen = dict(zip(often["k"], often["n"], strict=True))
    other = dict(rows.where("label = 0").select(texts).mapInArrow(counted(keys), "k long, n long").groupBy("k").agg(F.sum("n")).collect())
    names = keys.view(np.int64).tolist()
    odds = np.array([np.log((seen[k] + 0.1) / (toxic + 1)) - np.log((other.get(k, 0) + 0.1) / (clean + 1)) for k in names])
    enough = odds > np.log(12)
    return Lexicon(keys[enough], odds[enough])


@dataclass
class ToxicityModel:
    """Trees over the lexicon's features and the calibration of their chances."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    knots: tuple[np.ndarray, np.ndarray]


def _features(rows: DataFrame, lexicon: Lexicon, id_col: str, text_col: str, more: tuple[str, ...] = ()) -> DataFrame:
    return scored(rows, "dense array<double>", lambda texts: [vectors(lexicon.features(texts))], id_col, text_col, more)


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label: str = "toxic",
                   most_rows: int = 40_000) -> ToxicityModel:
    """Learns the lexicon, the trees and their calibration from at most about ``most_rows`` labelled documents.

    Labels other than 0 and 1 are left out.  Without both labels there is
    nothing to tell apart: every document gets the share of label 1, or 0.
    """
    rows = written(with_labels(docs, labels, id_col, label, most_rows), "toxicity-sample")
    lexicon = learn_lexicon(rows)
    dense = written(_features(rows, lexicon, "id", "text", ("label",)), "toxicity-features")
    shares = [r[0] for r in dense.groupBy("label").count().collect()]
    if len(shares) < 2:
        return ToxicityModel(lexicon, None, (np.zeros(1), np.full(1, float(shares[0]) if shares else 0.0)))
    dense = dense.withColumn("features", array_to_vector("dense")) \
        .withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(4)))
    trees = GBTClassifier(labelCol="label", featuresCol="features", maxIter=15, maxDepth=3, seed=3).fit(dense.where("part > 0"))
    left = trees.transform(dense.where("part = 0")).select(vector_to_array("probability")[1], "label").toPandas().to_numpy(float)
    return ToxicityModel(lexicon, trees, isotonic(left[:, 0], left[:, 1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns id_col and score (0 to 1) for every whole text; null counts as empty."""
    if model.trees is None:
        return docs.select(id_col, F.lit(float(model.knots[1][0])).alias("score"))
    dense = _features(docs, model.lexicon, id_col, text_col).withColumn("features", array_to_vector("dense"))
    return model.trees.transform(dense).select(id_col, calibrated(vector_to_array("probability")[1], *model.knots).alias("score"))


def calibrated(raw, x: np.ndarray, y: np.ndarray):
    """The curve through the knots (x, y) at column ``raw``."""
    knots = F.array(*(F.struct(F.lit(float(a)).alias("x"), F.lit(float(b)).alias("y")) for a, b in zip(x, y, strict=True)))
    below = F.try_element_at(F.filter(knots, lambda k: k["x"] <= raw), F.lit(-1))
    above = F.try_element_at(F.filter(knots, lambda k: k["x"] > raw), F.lit(1))
    slope = (raw - below["x"]) / (above["x"] - below["x"])
    return F.coalesce(below["y"] + slope * (above["y"] - below["y"]), below["y"], above["y"])
