"""Documents that hold benchmark items, found by fingerprints of item-sized windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from planledger.llm.learning import scored
from planledger.llm.ngram_join import shingle_sets
from planledger.llm.tables import join_groups, written
from planledger.llm.textops import shingles, text_slices, words

SHINGLE_WORDS = 5
#: Fingerprints of 64 bits differ in more bits than this for about one in a thousand pairs just at 0.8 similarity.
RADIUS = 23
BLOCKS = 8
#: Benchmark text that one pass over the documents compares with; a larger benchmark takes more passes.
PASS_BYTES = 8_000_000
#: Shingles whose frequency among the items every worker holds; texts bring the frequencies of their other ones.
COMMON = 500_000

#: Sorted shingles and the number of items with each.
Frequencies = tuple[np.ndarray, np.ndarray]
_NONE: Frequencies = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
_BITS_SET = np.array([bin(x).count("1") for x in range(256)], np.uint8)


def fingerprint(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """SimHash: the sign of each bit's weighted vote, as 8 bytes."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float64) * 2 - 1
    return np.packbits((weights @ bits) > 0)


class BenchmarkIndex:
    """Items by shingle, and by the blocks of their fingerprints.

    Of two fingerprints within RADIUS bits, one of the BLOCKS bytes differs in
    at most RADIUS // BLOCKS bits, so items whose byte is that close to a
    window's in any block are all that can be within the radius.
    """

    def __init__(self, items: list[str], common: Frequencies, rarer: Frequencies, total: int):
        """``common`` and ``rarer`` say how many of the whole benchmark's ``total`` items hold a shingle, if several do.

        ``rarer`` has the shingles of ``items`` that ``common`` lacks.
        """
        self.common, self.total = common, total
        column = pa.array(items, pa.large_string())
        self.size, self.runs, self.short = [], [], {}
        for _, _, data, offsets in text_slices(column):
            hashes, _, bounds = words(data, offsets)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                length = min(SHINGLE_WORDS, b - a)
                run = shingles(hashes[a:b], np.array([0, b - a]), max(1, length))[0]
                if 0 < length < SHINGLE_WORDS:
                    self.short.setdefault(length, {}).setdefault(int(run[0]), len(self.size))
                    run = run[:0]
                self.size.append(b - a)
                self.runs.append(run)
        every = np.concatenate(self.runs) if self.runs else np.zeros(0, np.uint64)
        item = np.repeat(np.arange(len(self.runs)), [len(r) for r in self.runs])
        place = np.concatenate([np.arange(len(r)) for r in self.runs]) if self.runs else item
        order = np.argsort(every, kind="stable")
        self.keys, self.items, self.places = every[order], item[order], place[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(every >> np.uint64(44)).astype(np.int64)] = True
        prints = [fingerprint(r, self.weights(r, rarer)) if len(r) else np.zeros(8, np.uint8) for r in self.runs]
        self.sets = [(r, self.weights(r, rarer).sum()) for r in map(np.unique, self.runs)]
        self.prints = np.stack(prints) if prints else np.zeros((0, 8), np.uint8)
        close = _BITS_SET[np.arange(256)[:, None] ^ np.arange(256)[None, :]] <= RADIUS // BLOCKS
        used = np.array([len(r) > 0 for r in self.runs], bool)
        self.near = [close[:, self.prints[:, k]] & used for k in range(BLOCKS)]

    def weights(self, run: np.ndarray, rarer: Frequencies) -> np.ndarray:
        """A shingle weighs more the fewer items hold it."""
        count = np.ones(len(run), np.int64)
        for shingle, items in (self.common, rarer):
            if len(shingle):
                at = np.minimum(np.searchsorted(shingle, run), len(shingle) - 1)
                count = np.where(shingle[at] == run, items[at], count)
        return np.log1p(self.total / count)

    def similarity(self, run: np.ndarray, weights: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity of a window and an item."""
        a, first = np.unique(run, return_index=True)
        b, own = self.sets[item]
        both = weights[first][np.isin(a, b, assume_unique=True)].sum()
        return both / (weights[first].sum() + own - both)

    def found(self, run: np.ndarray, rarer: Frequencies, threshold: float) -> dict[int, tuple[float, int, int]]:
        """item -> (similarity, first word, words) of the best window of a document's shingles.

        A window can only be similar if it shares a shingle with an item, so
        windows of an item's size are laid where such a shingle puts the item.
        ``rarer`` has the document's shared shingles that are not common.
        """
        hits = np.flatnonzero(self.maybe[(run >> np.uint64(44)).astype(np.int64)])
        low, high = np.searchsorted(self.keys, run[hits], "left"), np.searchsorted(self.keys, run[hits], "right")
        windows = set()
        for at, a, b in zip(hits.tolist(), low.tolist(), high.tolist(), strict=True):
            for k in range(a, b):
                start = at - int(self.places[k])
                windows.add((max(0, start), start + len(self.runs[self.items[k]])))
        best: dict[int, tuple[float, int, int]] = {}
        weights = self.weights(run, rarer) if windows else None
        for start, end in windows:
            inside, weight = run[start:end], weights[start:end]
            own = fingerprint(inside, weight)
            near = np.flatnonzero(np.logical_or.reduce([self.near[k][own[k]] for k in range(BLOCKS)]))
            for item in near[_BITS_SET[self.prints[near] ^ own].sum(axis=1) <= RADIUS].tolist():
                likeness = self.similarity(inside, weight, item)
                if likeness >= threshold and likeness > best.get(item, (0,))[0]:
                    best[item] = (float(likeness), start, len(inside) + SHINGLE_WORDS - 1)
        return best


def _frequencies(shingle: pa.Array | pa.ChunkedArray, count: pa.Array | pa.ChunkedArray) -> Frequencies:
    hashes = shingle.to_numpy(zero_copy_only=False).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], count.to_numpy(zero_copy_only=False)[order]


def _shared_shingles(items: DataFrame) -> tuple[Frequencies, DataFrame | None]:
    """Number of items with a shingle, if several have it: the COMMON most frequent ones, and a table of any others."""
    sets = scored(items, "found array<long>", lambda texts: [_shingle_lists(texts)], "item")
    often = sets.select(F.explode("found").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("items")).where("items > 1")
    found = often.orderBy(F.desc("items"), "shingle").limit(COMMON + 1).toArrow()
    common = _frequencies(*found.slice(0, COMMON).columns)
    if len(found) <= COMMON:
        return common, None
    shingle, least = (column[COMMON].as_py() for column in found.columns)
    others = (F.col("items") < least) | (F.col("items") == least) & (F.col("shingle") >= shingle)
    return common, written(often.where(others), "rarer-shingles")


def _with_rarer(texts: DataFrame, rarer: DataFrame) -> DataFrame:
    """``texts`` with the column ``rarer``: those rows of the table ``rarer`` whose shingle the text holds.

    They are looked up by a hash of the text, so copies share them.  Different
    texts with one hash do too, which adds only true frequencies.
    """
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    sets = scored(texts, "found array<long>", lambda column: [_shingle_lists(column)], "text_hash", "text")
    held = sets.select("text_hash", F.explode("found").alias("shingle")).join(rarer, "shingle") \
        .groupBy("text_hash").agg(F.collect_set(F.struct("shingle", "items")).alias("rarer"))
    copies = texts.groupBy("text_hash").agg(F.count(F.lit(1)).alias("copies"))
    groups = written(copies.join(held, "text_hash", "left"), "shingles-of-texts")
    return written(join_groups(texts, groups, ["text_hash"], "copies").drop("text_hash", "copies"), "texts-with-shingles")


def _shingle_lists(texts: pa.Array) -> pa.Array:
    sets = [(hashes.view(np.int64), count) for hashes, count in shingle_sets(texts, SHINGLE_WORDS)]
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([count for _, count in sets]))])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate([hashes for hashes, _ in sets])))


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each benchmark item that a document holds, wholly or with small changes.

    A window of the item's size must share five-word shingles with it, weighted
    by their rarity in the benchmark, up to ``threshold`` of Jaccard similarity.
    An item of fewer than five words must occur word for word; one without words
    is in no document.  Benchmarks are compared in passes of bounded size, which
    all weigh shingles by the whole benchmark.

    Repeated documents are each compared; of equal items the one with the
    smallest id counts where they are shorter than five words, else all do.  A
    null item id is kept as it is.  An empty table gives an empty result.

    Columns: id_col, item_col, similarity, first_word, n_words.
    """
    items = benchmark.where(F.col(item_text_col).isNotNull()).select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = int(total // PASS_BYTES) + 1
    kind = benchmark.schema[item_col].dataType.simpleString()
    (common, rest), number = _shared_shingles(items), items.count()
    documents = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    if rest is not None:
        items, documents = _with_rarer(items, rest), _with_rarer(documents, rest)
    item_type = to_arrow_type(benchmark.schema[item_col].dataType)
    result = None
    for part in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == part)
        rows = chosen.select("item", "text").orderBy("item").collect()
        names, texts = [r[0] for r in rows], [r[1] for r in rows]
        rarer = _NONE if rest is None else _frequencies(*chosen.select(F.inline("rarer")).distinct().toArrow().columns)
        index: list[BenchmarkIndex] = []  # built once by each worker

        def search(column: pa.Array, held: pa.Array | None = None, *, names=names, texts=texts, rarer=rarer, index=index) -> list:
            if not index:
                index.append(BenchmarkIndex(texts, common, rarer, number))
            known, out = index[0], []
            for first, _, data, offsets in text_slices(column):
                hashes, _, bounds = words(data, offsets)
                runs, ends = shingles(hashes, bounds, SHINGLE_WORDS)
                hit = np.concatenate([[0], np.cumsum(known.maybe[(runs >> np.uint64(44)).astype(np.int64)])])[ends]
                exact = [(length, *shingles(hashes, bounds, length), table) for length, table in known.short.items()]
                for row in range(len(offsets) - 1):
                    best = {}
                    if hit[row + 1] > hit[row]:
                        own = held[first + row].values if held is not None else None
                        others = _frequencies(*own.flatten()) if own else _NONE
                        best = known.found(runs[ends[row]: ends[row + 1]], others, threshold)
                    for length, short, at, table in exact:
                        here = short[at[row]: at[row + 1]]
                        for place in np.flatnonzero(np.isin(here, np.fromiter(table, np.uint64, len(table)))).tolist():
                            best.setdefault(table[int(here[place])], (1.0, place, length))
                    out.append([{"item": names[k], "similarity": s, "first_word": a, "n_words": n} for k, (s, a, n) in sorted(best.items())])
            fields = pa.struct([("item", item_type), ("similarity", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())])
            return [pa.array(out, pa.list_(fields))]

        found = scored(documents, f"found array<struct<item:{kind},similarity:double,first_word:bigint,n_words:bigint>>", search,
                       "id", "text", beside=() if rest is None else ("rarer",))
        found = found.select(F.col("id").alias(id_col), F.inline("found")).withColumnRenamed("item", item_col)
        result = found if result is None else result.unionByName(found)
    return result
