"""Best-fit packing of token documents into training sequences by a grouping genetic algorithm."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.llm.tables import written
from planledger.llm.tokens import byte_level_ids, tokenizer_folder

#: Rests of documents that one population packs; each block can lose a part of one sequence.
BLOCK_ITEMS = 20_000
#: Packings of a block that evolve apart before they meet.
ISLANDS = 2
GENERATIONS = 12
POPULATION = 4


def token_pieces(docs: DataFrame, capacity: int, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Token ids of each text and a closing ``end_id``, cut into pieces of ``capacity``; the first may be shorter.

    Columns: id_col, piece (from 0), start, length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit numbers).  A null text counts as empty.
    """
    folder = folder or tokenizer_folder()
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_ids(folder)
        closing = np.asarray([end_id], "<u4")
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, ids in enumerate(encoder.encode(batch.column(1))):
                ids = np.concatenate([ids, closing]).astype("<u4", copy=False)
                raw, end = memoryview(ids.tobytes()), (len(ids) - 1) % capacity + 1
                start = piece = 0
                while start < len(ids):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(raw[4 * start: 4 * end]))
                    start, end, piece = end, end + capacity, piece + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int32())), pa.array(pieces, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))],
                ["id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")) \
        .mapInArrow(cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long") \
        .withColumnRenamed("id", id_col)


def best_fit(sizes: np.ndarray, items: np.ndarray, bins: np.ndarray, fill: list[int], capacity: int) -> None:
    """Put ``items``, largest first, each into the fullest bin that takes it, or a new one; changes bins and fill."""
    open_bins: dict[int, list[int]] = {}
    free = 0  # bit s is set while some bin has s tokens of space
    for b, used in enumerate(fill):
        if 0 < used < capacity:
            open_bins.setdefault(capacity - used, []).append(b)
            free |= 1 << (capacity - used)
    order = items[np.argsort(-sizes[items], kind="stable")]
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        fitting = free >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            stack = open_bins[space]
            b = stack.pop()
            if not stack:
                free ^= 1 << space
        else:
            b, space = len(fill), capacity
            fill.append(0)
        bins[item] = b
        fill[b] += size
        left = space - size
        if left:
            stack = open_bins.setdefault(left, [])
            if not stack:
                free |= 1 << left
            stack.append(b)


def _bins_of(sizes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Bins numbered from 0 without gaps."""
    return np.unique(bins, return_inverse=True)[1]


def _fitness(sizes: np.ndarray, bins: np.ndarray) -> tuple[int, float]:
    fill = np.bincount(bins, sizes)
    return -len(fill), float((fill**2).sum())


def crossover(sizes: np.ndarray, mother: np.ndarray, father: np.ndarray, capacity: int,
              random: np.random.Generator) -> np.ndarray:
    """Whole well-filled bins of ``father`` go into ``mother``; bins holding the same items go, the rest is refitted."""
    fill = np.bincount(father, sizes)
    share = random.uniform(0.1, 0.5)
    injected = (fill >= np.quantile(fill, 1 - share)) & (random.random(len(fill)) < 0.8)
    from_father = injected[father]
    broken = np.zeros(mother.max() + 1, bool)
    broken[mother[from_father]] = True
    displaced = np.flatnonzero(broken[mother] & ~from_father)
    child = np.where(from_father, father + len(broken), mother)
    child[displaced] = -1
    settled = child >= 0
    child[settled] = _bins_of(sizes, child[settled])
    left = np.bincount(child[settled], sizes[settled]).astype(int).tolist() if settled.any() else []
    best_fit(sizes, displaced, child, left, capacity)
    return _bins_of(sizes, child)


def evolve(sizes: np.ndarray, population: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best packing found; it stops at the fewest bins that the sum of sizes allows."""
    random = np.random.default_rng(seed)
    least = -(-int(sizes.sum()) // capacity)
    population = list(population)
    if not population:
        first = np.full(len(sizes), -1)
        best_fit(sizes, np.arange(len(sizes)), first, [], capacity)
        population.append(first)
    best = max(population, key=lambda bins: _fitness(sizes, bins))
    if -_fitness(sizes, best)[0] == least:
        return best
    while len(population) < POPULATION:  # the same sizes put in another order, in parts
        part = random.random(len(sizes)) < random.uniform(0.3, 0.9)
        bins, fill = np.full(len(sizes), -1), []
        best_fit(sizes, np.flatnonzero(part), bins, fill, capacity)
        best_fit(sizes, np.flatnonzero(~part), bins, fill, capacity)
        population.append(bins)
    for _ in range(GENERATIONS):
        a, b = random.choice(len(population), 2, replace=False)
        child = crossover(sizes, population[a], population[b], capacity, random)
        worst = min(range(len(population)), key=lambda k: _fitness(sizes, population[k]))
        if _fitness(sizes, child) > _fitness(sizes, population[worst]):
            population[worst] = child
        best = max(population, key=lambda bins: _fitness(sizes, bins))
        if -_fitness(sizes, best)[0] == least:
            break
    return best


def _packed(items: DataFrame, group: list[str], capacity: int) -> DataFrame:
    """One round: each group evolves the packings its rows bring in column bins (one per island, or none)."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("item", kind="stable")
        known = np.stack(rows["bins"].to_list()) if len(rows["bins"].iloc[0]) else np.zeros((len(rows), 0), int)
        island = int(rows["island"].iloc[0])
        bins = evolve(rows["length"].to_numpy(), [_bins_of(None, known[:, k]) for k in range(known.shape[1])],
                      capacity, seed=island)
        rows = rows.assign(bin=bins)
        rows["offset"] = rows.groupby("bin")["length"].cumsum() - rows["length"]
        rows["filled"] = rows.groupby("bin")["length"].transform("sum")
        return rows.drop(columns="bins")

    return items.groupBy(*group).applyInPandas(
        run, "item long, length long, block long, island int, bin long, offset long, filled long")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds sequence_id and offset: pieces share sequences of at most ``capacity`` tokens, as few as found.

    A full piece is a sequence of its own.  The others are dealt into blocks;
    each block is packed on several islands, whose best packings then migrate
    to one last population.  Sequences that are not full at the end are packed
    once more together with those of other blocks.  ``pieces`` (with column
    length, from 1 to capacity) must be a written table, since its rows are
    numbered.  An empty table gives an empty result.
    """
    numbered = written(pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    rests = numbered.where(F.col("length") < capacity).select("item", "length")
    blocks = max(1, math.ceil(rests.count() / BLOCK_ITEMS))
    no_bins = F.array().cast("array<long>").alias("bins")
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    islands = F.explode(F.array(*(F.lit(k) for k in range(ISLANDS))))
    first = _packed(rests.select("item", "length", block.alias("block"), islands.alias("island"), no_bins),
                    ["block", "island"], capacity)
    met = first.groupBy("item", "length", "block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("island", "bin"))), lambda x: x["bin"]).alias("bins"))
    settled = written(_packed(met.withColumn("island", F.lit(ISLANDS)), ["block"], capacity), "packed-blocks")
    # Sequences with room left meet those of other blocks.
    room = capacity // 100
    loose = settled.where(F.col("filled") < capacity - room)
    groups = F.lit(max(1, math.ceil(loose.count() / BLOCK_ITEMS)))
    again = _packed(loose.select(
        "item", "length", F.pmod(F.xxhash64("item", F.lit("again")), groups).alias("block"), F.lit(0).alias("island"), no_bins),
        ["block"], capacity)
    wide = F.lit(1 << 32)
    places = settled.where(F.col("filled") >= capacity - room) \
        .select("item", (F.col("block") * wide + F.col("bin")).alias("sequence_id"), "offset") \
        .unionByName(again.select(
            "item", ((F.col("block") + blocks) * wide + F.col("bin")).alias("sequence_id"), "offset"))
    full = numbered.where(F.col("length") >= capacity) \
        .select("*", (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return full.unionByName(numbered.where(F.col("length") < capacity).join(places, "item")).drop("item")
