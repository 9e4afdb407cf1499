"""Fingerprints, vector compression and whitening against plain Python; all rows here are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from planledger.llm import simhash_join
from planledger.llm.codebooks import compressed_vectors, nearest_entries
from planledger.llm.simhash_join import documents_by_fingerprint, near_prints
from planledger.llm.whitening import whitened_vectors


def fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k: k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, bits):
    """id -> smallest id reachable, by comparing all pairs."""
    found = {}
    for start in sorted(prints):
        front = [] if start in found else [start]
        while front:
            found[front[-1]] = start
            here = prints[front.pop()]
            front += [k for k, p in prints.items() if k not in found and k not in front and (p ^ here).bit_count() <= bits]
    return found


def near_copies():
    choose = random.Random(5)
    texts = ["", None, " \t\n", "One", "one", "one two", "ÄRGER im Büro heute", "Ärger im büro heute", "x " * 30_000]
    for _ in range(30):
        base = [f"w{choose.randrange(300)}" for _ in range(choose.choice([5, 20, 200, 900]))]
        for _ in range(choose.randint(1, 8)):
            copy = list(base)
            copy[choose.randrange(len(copy))] = f"v{choose.randrange(9)}"
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("size, bits", [(3, 2), (5, 3), (2, 0)])
def test_fingerprint_links_equal_all_pairs(spark, size, bits):
    texts = near_copies()
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, id string, print int")
    found = {r["doc_id"]: r for r in documents_by_fingerprint(docs, size, bits).collect()}
    prints = {k: fingerprint(t, size) for k, t in enumerate(texts)}
    assert {k: r["fingerprint"] % 2**64 for k, r in found.items()} == prints
    assert {k: r["component_id"] for k, r in found.items()} == components(prints, bits)
    assert documents_by_fingerprint(docs.limit(0), size, bits).count() == 0


def test_repeated_rows_and_missing_ids_of_fingerprints(spark):
    docs = spark.createDataFrame([(7, "a b c"), (7, "a b c"), (None, "a b c"), (3, None)], "doc_id long, text string")
    found = documents_by_fingerprint(docs).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(3, 3), (7, 7), (7, 7)]
    with pytest.raises(ValueError):
        documents_by_fingerprint(docs, bits=7)


def test_long_index_lists_lose_no_pair(spark, monkeypatch):
    choose = random.Random(2)
    base = choose.getrandbits(64)
    prints = {base}
    while len(prints) < 400:  # a crowd within few bits of each other
        prints.add(choose.choice(sorted(prints)) ^ 1 << choose.randrange(64))
    prints |= {choose.getrandbits(64) for _ in range(50)}
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2}
    rows = spark.createDataFrame([(p,) for p in signed], "print long")
    for limit in (10_000, 20):
        monkeypatch.setattr(simhash_join, "LONG_LIST", limit)
        assert {(r["a"], r["b"]) for r in near_prints(rows, 2).collect()} == expected


def test_neighbour_lists_lead_to_the_nearest_entry():
    choose = np.random.default_rng(3)
    entries = np.concatenate([choose.integers(-9, 9, (150, 3)), np.zeros((4, 3))]).astype(float)  # with equal entries and ties
    points = choose.integers(-12, 12, (900, 3)).astype(float)
    distance = ((points[:, None] - entries) ** 2).sum(2)
    number, least = nearest_entries(points, entries)
    assert (number == distance.argmin(1)).all() and (least == distance.min(1)).all()


def vector_rows(spark, rows=700, length=8):
    choose = np.random.default_rng(1)
    found = [(k, v.tolist(), int(k) % 3 or None, "x") for k, v in enumerate(choose.normal(size=(rows, length)) * np.arange(1, length + 1))]
    odd = [(900, None, 1, "x"), (901, [1.0, None] * 4, 1, "x"), (902, [float("nan")] * 8, 1, "x"), (903, [float("inf")] * 8, 1, "x"),
           (904, [], 1, "x"), (905, [1.0] * 7, 1, "x"), found[0]]
    return spark.createDataFrame(found + odd, "vec_id long, embedding array<double>, label int, id string").repartition(5), \
        [*found, found[0]]


def test_compressed_vectors_equal_plain_rounds(spark):
    table, rows = vector_rows(spark)
    rows.sort(key=lambda row: row[0])
    x = np.floor(np.array([r[1] for r in rows]) * 1024).astype(np.int64).reshape(len(rows), 4, 2)
    books, codes, error = [], [], 0
    for part in range(4):
        book = x[:50, part].copy()
        for step in range(5):
            distance = ((x[:, part, None] - book) ** 2).sum(2)
            code = distance.argmin(1)
            if step < 4:
                book = np.array([x[code == k, part].sum(0) // (code == k).sum() if (code == k).any() else book[k] for k in range(len(book))])
        books.append(book)
        codes.append(code)
        error = error + distance.min(1)
    coded, found = compressed_vectors(table, entries=50)
    assert (found.entries == np.array(books)).all()
    by_label = {label: sum(e for e, r in zip(error.tolist(), rows, strict=True) if r[2] == label) for label in (None, 1, 2)}
    expected = sorted((r[0], c, e, by_label[r[2]]) for r, c, e in zip(rows, np.array(codes).T.tolist(), error.tolist(), strict=True))
    assert sorted(map(tuple, coded.collect())) == expected
    restored = found.vectors(np.array([row[1] for row in expected]))
    assert np.abs(restored - np.array([r[1] for r in rows])).mean() < 1


def test_whitened_vectors_equal_an_eigenproblem(spark):
    table, rows = vector_rows(spark, length=40)
    table = table.where(F.size("embedding") == 40)
    x = np.floor(np.array([r[1] for r in rows]) * 1024).astype(np.int64) + 100_000
    centred = x - x.sum(0) / len(x)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ axes[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    found = whitened_vectors(table).orderBy("component", "vec_id").collect()
    values = np.array([r["whitened"] for r in found]).reshape(8, -1).T
    order = np.argsort([r[0] for r in rows], kind="stable")
    assert np.allclose(np.abs(values), np.abs(expected[order]), atol=1e-9)
    deviation = [int(v) for v in ((x.astype(object) * len(x) - x.sum(0)) ** 2).sum(1)[order]]
    assert [int(r["deviation"]) for r in found[:len(x)]] == deviation
    assert np.allclose([r["explained"] for r in found[::len(x)]], (variances / variances.sum())[::-1][:8], rtol=1e-10)
    assert {r["n"] for r in found} == {len(x)} and found[0]["identity_error"] < 1e-10


def test_vectors_that_do_not_vary_or_are_missing(spark):
    same = spark.createDataFrame([(k, [1.0, 2.0, 3.0, 4.0, 5.0], None) for k in range(9)], "vec_id long, embedding array<float>, label string")
    assert whitened_vectors(same).count() == whitened_vectors(same.limit(0)).count() == 0
    coded, _ = compressed_vectors(same)
    assert {tuple(r["codes"]) + (r["error"], r["group_error"]) for r in coded.collect()} == {(0, 0, 0, 0, 0, 0)}
    assert compressed_vectors(same.limit(0))[0].count() == 0
    line = spark.createDataFrame([(k, [float(k), 0.0, 1e30]) for k in range(9)], "vec_id long, embedding array<double>")
    assert {r["component"] for r in whitened_vectors(line).collect()} == {1}
