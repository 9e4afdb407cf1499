"""Exact Jaccard join of documents on word shingles through a token-group matrix.

Documents are partitioned into groups of similar ones.  The matrix tells which
tokens a group holds; a document opens another group only if enough of its own
tokens are there, and only then are sets compared.

Comparing all shingles with all groups would move the whole corpus many times.
The matrix therefore has one token for each *segment* of a set: shingles are
dealt into so many segments that two sets similar enough must agree on several
whole segments (they differ in fewer shingles than there are segments).  An
opened group then applies the same bound with the union of its real shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.llm.components import connected_components
from planledger.llm.learning import scored
from planledger.llm.tables import HOT_GROUPS, join_groups, written
from planledger.llm.textops import mix, shingles, text_slices, words

#: A group holds about so many sets and shingles at most, so that one task compares any two groups in memory.
GROUP_SETS, GROUP_SHINGLES = 2048, 1 << 19
#: Sets are segmented alike within a class of sizes; each class reaches this many times its smallest size.
CLASS_RATIO = 1.4


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For consecutive documents: their distinct shingle hashes in a row, and the number of each."""
    for _, _, data, offsets in text_slices(column):
        hashes, _, bounds = words(data, offsets)
        runs, ends = shingles(hashes, bounds, size)
        at = ends.tolist()
        sets = [np.unique(runs[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
        yield np.concatenate(sets), np.fromiter(map(len, sets), np.int64, len(sets))


def size_classes(percent: int) -> np.ndarray:
    """Smallest size of each class; smaller sets are similar enough only when equal."""
    sizes = [-(-percent // (100 - percent))]
    while sizes[-1] < 1 << 40:
        sizes.append(max(sizes[-1] + 1, int(sizes[-1] * CLASS_RATIO)))
    return np.array(sizes)


def segment_plan(kind: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For size classes: (number of segments, tokens that two similar sets share at least).

    Two sets, the smaller of size a, differ in at most a * (100 - percent) / percent
    shingles and so in as many segments.  All other segments are equal; one of
    them may be empty and have no token.
    """
    differ = (size_classes(percent)[kind + 1] - 1) * (100 - percent) // percent
    spare = 2 + differ // 5
    return differ + spare, spare - 1


def segment_tokens(hashes: np.ndarray, count: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Matrix tokens of each set in a row, and the number of each.

    Segments that are empty have a token only in a set that has several.  A set
    also takes part in the class below its own if a similar smaller set can be there.
    """
    classes = size_classes(percent)
    owners, tokens = [], []
    own = np.searchsorted(classes, count, "right") - 1
    below = np.searchsorted(classes, -(-count * percent // 100), "right") - 1
    for chosen, kind in ((own >= 0, own), ((below >= 0) & (below < own) | (own > 0) & (below < own) & (below >= 0), below)):
        rows = np.flatnonzero(chosen)
        if not len(rows):
            continue
        of = kind[rows]
        segments = segment_plan(of, percent)[0]
        first = np.concatenate([[0], np.cumsum(segments)])
        place = np.full(len(count), -1)
        place[rows] = np.arange(len(rows))
        owner = np.repeat(place, count)
        values, owner = hashes[owner >= 0], owner[owner >= 0]
        segment = first[owner] + (mix(values) % segments[owner].astype(np.uint64)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        segment, values = segment[order], values[order]
        starts = np.flatnonzero(np.diff(segment, prepend=-1))
        total = np.zeros(first[-1], np.uint64)
        total[segment[starts]] = np.add.reduceat(mix(values + np.uint64(1)), starts)
        filled = np.zeros(first[-1], bool)
        filled[segment[starts]] = True
        of_segment = np.repeat(np.arange(len(rows)), segments)
        empty = np.bincount(of_segment[~filled], minlength=len(rows))
        shown = filled | (empty > 1)[of_segment]
        name = (np.arange(first[-1]) - first[of_segment]) * 64 + of[of_segment]
        owners.append(rows[of_segment[shown]])
        tokens.append(mix(total + mix(name.astype(np.uint64) + np.uint64(7)))[shown])
    if not owners:
        return np.zeros(0, np.uint64), np.zeros(len(count), np.int64)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(tokens)[order], np.bincount(owner, minlength=len(count))


def least_shared(count: np.ndarray, percent: int) -> np.ndarray:
    """Tokens that a set of each size shares at least with any similar set."""
    lowest = np.searchsorted(size_classes(percent), -(-count * percent // 100), "right") - 1
    return segment_plan(np.maximum(lowest, 0), percent)[1]


def cell_links(sets: list[np.ndarray], copies: np.ndarray, visitor: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Within one opened group: (place of each set's smallest linked companion or itself, number of rows it links with).

    With visitors, only visitors and members are compared with each other.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, token, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Bound by the group's union: shingles that no other set here holds cannot be shared.
    shared = np.bincount(owner[seen[token] > 1], minlength=len(sets))
    open_ = np.flatnonzero(100 * shared >= percent * size)
    parent, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    if len(open_) < 2:
        return parent, links
    place = np.full(len(sets), -1)
    place[open_] = np.arange(len(open_))
    token, owner = token[place[owner] >= 0], place[owner[place[owner] >= 0]]
    seen = np.bincount(token)
    count = np.zeros((len(open_), len(open_)), np.float32)
    often = np.flatnonzero(seen > max(8, len(open_) // 16))
    column = np.full(len(seen), -1)
    column[often] = np.arange(len(often))
    for low in range(0, len(often), 2048):
        here = (column[token] >= low) & (column[token] < low + 2048)
        matrix = np.zeros((len(open_), min(2048, len(often) - low)), np.float32)
        matrix[owner[here], column[token[here]] - low] = 1
        count += matrix @ matrix.T
    rare = (seen[token] > 1) & (column[token] < 0)
    order = np.argsort(token[rare], kind="stable")
    token, owner = token[rare][order], owner[rare][order]
    # Each token's sets in pairs: the entry so many places further on is of the same token or is not counted.
    for step in range(1, int(seen[token].max()) if len(token) else 0):
        same = token[step:] == token[:-step]
        np.add.at(count, (owner[:-step][same], owner[step:][same]), 1)
        np.add.at(count, (owner[step:][same], owner[:-step][same]), 1)
    size = size[open_]
    linked = 100 * count >= percent * (size[:, None] + size[None, :] - count)
    np.fill_diagonal(linked, False)
    if visitor.any():
        linked &= visitor[open_][:, None] != visitor[open_][None, :]
    links[open_] = linked @ copies[open_]
    fresh = np.ones(len(open_), bool)
    for root in range(len(open_)):
        if fresh[root]:
            front = np.array([root])
            while len(front):
                fresh[front] = False
                parent[open_[front]] = open_[root]
                front = np.flatnonzero(linked[front].any(axis=0) & fresh)
    return parent, links


def _opened(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Columns a, b and links: a spanning link and the number of linked rows for each set in each opened cell."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []

        def close() -> Iterator[pa.RecordBatch]:
            # Members alone meet in part 0; in the other parts they only wait for visitors.
            if len(held) > 1 and (key[1] == 0 or any(row[2] for row in held)):
                ids, copies, visitor, found = (list(x) for x in zip(*held, strict=True))
                parent, links = cell_links(found, np.array(copies), np.array(visitor), percent)
                ids = np.array(ids)
                some = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, ids[parent], links)], ["a", "b", "links"])

        for batch in batches:
            sets = []
            for hashes, count in shingle_sets(batch.column(5), size):
                sets += np.split(hashes, np.cumsum(count)[:-1])
            for group, part, *row in zip(*(batch.column(k).to_pylist() for k in range(5)), sets, strict=True):
                if (group, part) != key:
                    yield from close()
                    key, held = (group, part), []
                held.append(row)
        yield from close()

    # Texts travel instead of their sets, which take more room.
    return rows.select(F.explode("cells").alias("cell"), "id", "copies", "text") \
        .select("cell.group", "cell.part", "id", "copies", "cell.visitor", "text") \
        .repartition("group", "part").sortWithinPartitions("group", "part") \
        .mapInArrow(cells, "a long, b long, links long")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its number of distinct shingles, its links and the smallest id it is linked to over any way.

    Two documents link when their sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` % or more; a shorter text is one shingle.  A text
    that is null or has no word links with nothing.  Equal sets are compared
    once and count as links.  Ids must be long and different; rows with a null
    id are left out.  An empty table gives an empty result.  ``percent`` must be
    from 75 to 99: sets that are less alike share too few segments.

    Columns: id_col, n_shingles, component_id, n_links.
    """
    if not 75 <= percent < 100:
        raise ValueError("percent must be from 75 to 99")

    def outline(texts: pa.Array) -> list:
        sizes, keys, tokens, numbers = [], [], [], []
        for hashes, count in shingle_sets(texts, size):
            total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(3)), dtype=np.uint64)])
            ends = np.concatenate([[0], np.cumsum(count)])
            keys.append(mix(total[ends[1:]] - total[ends[:-1]] + count.astype(np.uint64)))
            sizes.append(count)
            found, number = segment_tokens(hashes, count, percent)
            tokens.append(found)
            numbers.append(number)
        bounds = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(numbers))]), pa.int32())
        lists = pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(tokens).view(np.int64)))
        count = np.concatenate(sizes)
        return [count, np.concatenate(keys).view(np.int64), least_shared(count, percent), lists]

    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = written(scored(texts, "n long, set long, needed long, tokens array<long>", outline, "id"), "shingle-sets")
    first = written(sets.where("n > 0").groupBy("set").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-sets")
    # One row speaks for all copies of a set that has very many; copies of the others fall together below.
    many = first.where(F.col("copies") * HOT_GROUPS > sets.count()).select("set", F.col("id").alias("speaker"))
    speakers = sets.join(F.broadcast(many), "set", "left").where("speaker is null or speaker = id")
    # Tokens move once: counting them and finding the shared ones use the same partitions.
    exploded = speakers.select("set", F.explode("tokens").alias("token")).repartition("token")
    shared = exploded.groupBy("token").agg(F.min("set").alias("home"), F.max("set").alias("last")).where("home < last").drop("last")
    near = written(exploded.join(shared, "token").distinct(), "shared-tokens")
    sizes = sets.select("set", "n", "needed").distinct()
    enough = near.groupBy("set").agg(F.count(F.lit(1)).alias("tokens")).join(sizes, "set").where("tokens >= needed")
    near = near.join(enough.drop("tokens"), "set")

    # Groups: sets whose tokens lead to the same home, in blocks of bounded size.
    homes = near.groupBy("set").agg(F.min("home").alias("home"), F.max("n").alias("n"))
    blocks = homes.groupBy("home").agg(F.count(F.lit(1)).alias("rows"), F.greatest(
        F.ceil(F.count(F.lit(1)) / GROUP_SETS), F.ceil(F.sum("n") / GROUP_SHINGLES)).alias("blocks"))
    grouped = written(join_groups(written(homes, "set-homes"), blocks, ["home"], "rows").select(
        "set", "n", F.xxhash64("home", F.pmod(F.xxhash64("set"), F.col("blocks"))).alias("group")), "set-groups")

    # The matrix, and the groups where enough of a set's tokens are held by others.
    entries = written(near.select("token", "set", "needed").join(grouped, "set"), "token-groups")
    matrix = entries.groupBy("token", F.col("group").alias("other")).agg(F.count(F.lit(1)).alias("holders"))
    opens = entries.join(matrix, "token").where("group < other or (group = other and holders > 1)") \
        .groupBy("set", "group", "other").agg(F.count(F.lit(1)).alias("tokens"), F.max("needed").alias("needed")) \
        .where("tokens >= needed").select("set", "group", "other")
    opens = written(opens, "opened-groups")
    visits, home = opens.where("group < other"), opens.where("group = other").select("set", "group")
    # A group's visitors come in parts of bounded size, and its members are there for each part.
    callers = visits.join(grouped.select("set", "n"), "set")
    parts = callers.groupBy("other").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / GROUP_SETS), F.ceil(F.sum("n") / GROUP_SHINGLES)).alias("parts"))
    hosts = parts.join(grouped.select("set", F.col("group").alias("other")), "other") \
        .select("set", "other", F.explode(F.sequence(F.lit(1).cast("long"), "parts")).alias("part"))
    callers = callers.join(parts, "other").select("set", "other", (F.pmod(F.xxhash64("set", F.lit("part")), "parts") + 1).alias("part"))

    def cell(rows: DataFrame, visitor: bool, group: str, part: Column) -> DataFrame:
        return rows.select("set", F.struct(F.col(group).alias("group"), part.alias("part"), F.lit(visitor).alias("visitor")).alias("cell"))

    cells = cell(home, False, "group", F.lit(0).cast("long")).unionByName(cell(hosts, False, "other", F.col("part"))) \
        .unionByName(cell(callers, True, "other", F.col("part"))).groupBy("set").agg(F.collect_list("cell").alias("cells"))

    opened = texts.join(cells.join(first, "set"), "id")
    found = written(_opened(opened, size, percent), "links-found")
    joined = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    classes = first.join(joined.withColumnRenamed("node", "id"), "id", "left").join(links, "id", "left").select(
        "set", F.coalesce("component", "id").alias("component_id"), "copies",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    told = join_groups(sets.select("id", "n", "set"), written(classes, "set-classes"), ["set"], "copies")
    alone = F.col("n") == 0
    return told.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(alone, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(alone, F.lit(0)).otherwise(F.col("n_links")).alias("n_links"))
