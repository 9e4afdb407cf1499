"""Near-duplicate documents by SimHash fingerprints and an inverted index on their bytes.

Fingerprints that differ in few bits differ in no more bytes, so a pair shares
a guaranteed number of bytes at the same positions.  The index lists the
fingerprints that hold the same bytes at several positions at once; positions
are combined in such a way that every pair that can link meets in a list.  For
each pair in a list the shared positional bytes are tallied, and only pairs that
reach the guaranteed number have their bits compared.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.llm.components import connected_components
from planledger.llm.learning import scored
from planledger.llm.tables import join_groups, written

BYTES = 8
#: Lists with more fingerprints are replaced by lists of those that share more bytes.
LONG_LIST = 2000
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.float64)


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``size`` words, repeats included; a shorter text is one run."""
    words = text.lower().split()  # of bytes: A-Z only, and words end at spaces and the controls 9 to 13
    if not words:
        return np.zeros(0, np.uint64)
    runs = max(1, len(words) - size + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:runs - 1]]).tolist()
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a: b - 1], 42) for a, b in zip(starts, ends[-runs:].tolist(), strict=True)), np.uint64, runs)


def fingerprints(texts: pa.Array, size: int) -> np.ndarray:
    """SimHash of each text: a bit is 1 if more than half of its shingle hashes have it."""
    found = np.zeros(len(texts), np.uint64)
    for low in range(0, len(texts), 256):
        hashes = [shingle_hashes(text, size) for text in texts[low: low + 256].cast(pa.binary()).to_pylist()]
        count = np.array([len(h) for h in hashes])
        owner = np.repeat(np.arange(len(hashes)) * 256, count)
        data = np.concatenate(hashes).view(np.uint8).reshape(-1, BYTES)
        for place in range(BYTES):
            seen = np.bincount(owner + data[:, place], minlength=256 * len(hashes)).reshape(-1, 256)
            most = 2 * (seen @ _BITS) > count[:, None]
            byte = np.packbits(most, axis=1, bitorder="little")[:, 0].astype(np.uint64)
            found[low: low + len(hashes)] |= byte << np.uint64(8 * place)
    return found


def index_positions(shared: int) -> list[tuple[int, ...]]:
    """Combinations of byte positions, one of which lies within any ``shared`` of the eight positions.

    Positions are taken in blocks, one more than the bytes that may differ would
    touch; pairs of blocks keep lists short where the number of blocks allows it.
    """
    differ = BYTES - shared
    blocks = [tuple(part) for part in np.array_split(np.arange(BYTES), min(BYTES, differ + 2))]
    return [tuple(int(p) for block in chosen for p in block) for chosen in combinations(blocks, len(blocks) - differ)]


def _byte(fingerprint: Column, place: int) -> Column:
    return F.shiftrightunsigned(fingerprint, 8 * place).bitwiseAND(F.lit(255))


def _masked(fingerprint: Column, places: tuple[int, ...]) -> Column:
    """The bytes at ``places``, all others zero."""
    mask = int(np.uint64(sum(255 << (8 * place) for place in places)).astype(np.int64))
    return fingerprint.bitwiseAND(F.lit(mask))


def _lists(prints: DataFrame, positions: list[tuple[int, ...]]) -> DataFrame:
    """Index entries: one per fingerprint and combination of positions."""
    keys = F.array(*(F.struct(F.lit(number).alias("places"), _masked(F.col("print"), places).alias("held"))
                     for number, places in enumerate(positions)))
    return prints.select("print", F.explode(keys).alias("key")).select("print", "key.places", "key.held")


def near_prints(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Pairs a < b of distinct fingerprints (column print) that differ in at most ``bits`` bits."""
    shared = BYTES - bits
    positions = index_positions(shared)
    entries = _lists(prints, positions)
    long = written(entries.groupBy("places", "held").count().where(F.col("count") > LONG_LIST).drop("count"), "long-lists")
    keys = ["places", "held"]
    # All members of a long list share its bytes; pairs that can link share still more, whichever those are.
    closer = [tuple(p) for p in combinations(range(BYTES), shared)]
    crowded = entries.join(long, keys, "left_semi").select("print").distinct()
    finer = _lists(crowded, closer).withColumn("places", F.col("places") + len(positions))
    index = entries.join(long, keys, "left_anti").unionByName(finer)
    tally = reduce(lambda a, b: a + b, ((_byte(F.col("a"), p) == _byte(F.col("b"), p)).cast("int") for p in range(BYTES)))
    return index.withColumnRenamed("print", "a").join(index.withColumnRenamed("print", "b"), keys) \
        .where(F.col("a") < F.col("b")).where(tally >= shared) \
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits).select("a", "b").distinct()


def documents_by_fingerprint(docs: DataFrame, size: int = 5, bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its fingerprint and the smallest id that it is linked to over any way.

    Documents link when their fingerprints differ in at most ``bits`` bits (0 to
    6).  Fingerprints are made of runs of ``size`` words, repeats included, with
    A-Z as a-z.  A text that is null or has no word has fingerprint zero and
    links like any other.  Ids must be long; repeated rows count each time, and
    rows with a null id are left out.  An empty table gives an empty result.

    Columns: id_col, fingerprint (long), component_id.
    """
    if not 0 <= bits < BYTES - 1:
        raise ValueError("bits must be between 0 and 6")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marked = written(scored(texts, "print long", lambda column: [fingerprints(column, size).view(np.int64)], "id"), "fingerprints")
    first = written(marked.groupBy("print").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-fingerprints")
    # Ids stand for their fingerprints from here on, so that a component is named by its smallest id.
    links = near_prints(first.select("print"), bits)
    named = links.join(first.select(F.col("print").alias("a"), F.col("first").alias("x")), "a") \
        .join(first.select(F.col("print").alias("b"), F.col("first").alias("y")), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    joined = connected_components(named).withColumnRenamed("node", "first")
    classes = written(first.join(joined, "first", "left").select("print", "copies", F.coalesce("component", "first").alias("component_id")), "fingerprint-classes")
    return join_groups(marked, classes, ["print"], "copies").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")
