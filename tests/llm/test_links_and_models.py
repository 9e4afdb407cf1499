"""Joins against brute force and classifiers on held-out rows; all texts here are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from planledger.llm import decontaminate, jobs, ngram_join
from planledger.llm.components import connected_components
from planledger.llm.decontaminate import contaminated
from planledger.llm.language_id import identify_language, train_language_id
from planledger.llm.ngram_join import similar_documents
from planledger.llm.quality import score_quality, train_quality
from planledger.llm.toxicity import score_toxicity, train_toxicity


def docs_of(spark, texts):
    return spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts, 1)], "doc_id long, text string, id string, n int")


def linked(texts, size, percent):
    """doc_id -> (shingles, smallest id reachable, links), by comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
        sets.append({tuple(words[i: i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    near = {a: [b for b in range(len(sets)) if b != a and sets[a] and sets[b]
                and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])] for a in range(len(sets))}
    found = {}
    for a in near:
        seen, front = {a}, [a]
        while front:
            front = [c for b in front for c in near[b] if c not in seen and not seen.add(c)]
        found[a + 1] = (len(sets[a]), min(seen) + 1, len(near[a]))
    return found


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_all_pairs(spark, size, percent):
    choose = random.Random(3)
    texts = ["", None, " \n", "one", "One", "one two", "a b c d", "x " * 500, "x " * 700]
    for _ in range(25):
        base = [f"w{choose.randrange(400)}" for _ in range(choose.choice([6, 11, 14, 40, 150, 600]))]
        for _ in range(choose.randint(1, 12)):
            copy = list(base)
            for _ in range(choose.randint(0, max(1, len(base) // 40))):
                copy[choose.randrange(len(copy))] = f"v{choose.randrange(99)}"
            texts.append(" ".join(copy))
    found = similar_documents(docs_of(spark, texts), size, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in found} == linked(texts, size, percent)


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 130)] + [(5, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 10 for k in range(10, 41)} | {k: 100 for k in range(100, 130)}


def test_items_are_found_with_small_changes_and_not_in_parts(spark):
    choose = random.Random(8)
    word = lambda: "".join(choose.choices("abcdefgh", k=6))
    item = [word() for _ in range(40)]
    changed = [*item[:20], "other", *item[21:]]
    around = lambda inside: " ".join([word() for _ in range(30)] + inside + [word() for _ in range(30)])
    texts = [around(item), around(changed).upper(), around(item[:12]), around([]), None, "", " ".join(item), "two words", "has two words in it"]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "two words"), (3, None), (4, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contaminated(docs_of(spark, texts), benchmark, threshold=0.7).collect()}
    assert found == {(1, 1), (2, 1), (7, 1), (8, 2), (9, 2)}
    assert contaminated(docs_of(spark, texts), benchmark.limit(0)).count() == 0


def test_matches_do_not_depend_on_the_size_of_the_benchmark(spark, monkeypatch):
    choose = random.Random(9)
    word = lambda: "".join(choose.choices("abcdefgh", k=6))
    common = [word() for _ in range(24)]  # most items begin alike
    items = [common + [word() for _ in range(24)] for _ in range(30)]
    texts = []
    for item in items:
        changed = list(item)
        for _ in range(choose.randint(0, 2)):
            changed[choose.randrange(len(item))] = word()
        texts.append(" ".join([word() for _ in range(9)] + changed))
    benchmark = spark.createDataFrame([(f"i{k}", " ".join(item)) for k, item in enumerate(items)], "item_id string, text string")
    found = []
    for size in (decontaminate.PASS_BYTES, 2500):
        monkeypatch.setattr(decontaminate, "PASS_BYTES", size)
        found.append(sorted(map(tuple, contaminated(docs_of(spark, texts), benchmark, threshold=0.6).collect())))
    assert found[0] == found[1] and len(found[0]) > 20
    assert contaminated(docs_of(spark, texts).limit(0), benchmark).count() == 0


def test_every_shingle_weighs_by_the_items_that_hold_it(spark, monkeypatch):
    choose = random.Random(10)
    word = lambda: "".join(choose.choices("abcdefgh", k=6))
    openings = [[word() for _ in range(24)] for _ in range(6)]  # five items begin with each
    items = [openings[k % 6] + [word() for _ in range(24)] for k in range(30)]
    texts = [" ".join([word() for _ in range(9)] + item[:k % 24] + [word()] + item[k % 24 + 1:]) for k, item in enumerate(items)]
    docs = docs_of(spark, [*texts, *texts[:3], *[texts[5]] * 40, None, "", "two words"])
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") % 7 > 0, F.col("doc_id")))
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)] + [(99, "two words")], "item_id long, text string")
    found = []
    for common, size in ((decontaminate.COMMON, decontaminate.PASS_BYTES), (25, decontaminate.PASS_BYTES), (25, 2500)):
        monkeypatch.setattr(decontaminate, "COMMON", common)
        monkeypatch.setattr(decontaminate, "PASS_BYTES", size)
        found.append(sorted(map(repr, contaminated(docs, benchmark, threshold=0.6).collect())))
    assert found[0] == found[1] == found[2] and len(found[0]) > 60


def test_links_are_counted_once_in_large_groups(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "GROUP_SETS", 8)
    base = [f"w{k}" for k in range(400)]
    texts = [" ".join([*base[:k], f"v{k}", *base[k + 1:]]) for k in range(150)]
    found = similar_documents(docs_of(spark, texts)).collect()
    assert {(r["component_id"], r["n_links"]) for r in found} == {(1, 149)}
    with pytest.raises(ValueError):
        similar_documents(docs_of(spark, texts), percent=50)


def test_texts_left_out_change_no_other_prediction(spark, work_dir):
    rows = [(k, lang, f"{words} {k}") for k, (lang, words) in enumerate([("en", "the cat and dog"), ("de", "der hund und katze")] * 60)]
    found = []
    for name, other in (("as-is", None), ("changed", "qqq www the der zzz")):
        docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
        left_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
        if other:
            docs = docs.withColumn("text", F.when(left_out, other).otherwise(F.col("text")))
        docs.write.parquet(f"{work_dir}/{name}/documents.parquet")
        found.append(sorted(map(tuple, jobs.document_languages(spark, f"{work_dir}/{name}").where("not held_out").collect())))
    assert [r[:3] for r in found[0]] == [r[:3] for r in found[1]]
    assert [r[3] for r in found[0]] == pytest.approx([r[3] for r in found[1]])


def test_rare_languages_are_learned(spark):
    common = {"en": "the cat and the dog", "de": "der hund und die katze", "rare": "zzyx qwrt"}
    rows = [(k, lang, f"{common[lang]} {k}") for k, lang in enumerate(["en", "de"] * 200 + ["rare"] * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = train_language_id(docs, most_rows=60)
    assert model.languages == ["de", "en", "rare"]
    found = identify_language(docs, model).join(docs, "doc_id")
    assert found.where("lang_pred <> lang").count() == 0


def test_languages_are_told_apart_on_rows_left_out(spark, mid_dir):
    found = jobs.document_languages(spark, mid_dir).join(jobs.table(spark, mid_dir, "documents"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_quality_and_toxicity_hold_on_rows_left_out(spark, mid_dir):
    mid_dir = os.path.join(os.path.dirname(mid_dir), "sf0.1")  # toxic texts are too few in the smaller tables
    labels = jobs.table(spark, mid_dir, "labels")
    for job, label in ((jobs.document_quality, "quality"), (jobs.document_toxicity, "toxic")):
        found = job(spark, mid_dir).join(labels, "doc_id").where("held_out")
        assert found.agg(F.avg((F.col(label) == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_models_without_labels_or_texts_give_defined_scores(spark):
    texts = docs_of(spark, ["plain words here", None, "", "12 34"])
    labels = spark.createDataFrame([(1, None, None), (9, 1, 1)], "doc_id long, quality int, toxic int")
    assert {r["score"] for r in score_quality(texts, train_quality(texts, labels)).collect()} == {0.5}
    assert {r["score"] for r in score_toxicity(texts, train_toxicity(texts, labels)).collect()} == {0.0}
    learned = train_language_id(texts.withColumn("lang", F.lit("en")))
    assert [r["lang_pred"] for r in identify_language(texts, learned).orderBy("doc_id").collect()] == ["en", "und", "und", "und"]
    unlearned = train_language_id(texts.withColumn("lang", F.lit(None).cast("string")))
    assert {r["lang_pred"] for r in identify_language(texts, unlearned).collect()} == {"und"}
