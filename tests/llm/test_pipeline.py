"""Stages of the corpus pipeline on small tables whose ids repeat or are missing."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline
from planledger.llm.quality import QualityModel
from planledger.session import checkpoint_root


def passage(seed, words=60):
    choose = random.Random(seed)
    return " ".join("".join(choose.choices("abcdefgh", k=6)) for _ in range(words))


def kept(spark, stage, rows, data_dir=""):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = stage(spark, docs, data_dir)
    assert left.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=str)


def test_one_row_of_equal_texts_stays_whatever_its_id(spark):
    a, b, c = map(passage, range(3))
    rows = [(1, a, "x"), (1, a, "x"), (2, a, "x"), (2, b, "x"), (None, b, "x"), (None, c, "x"), (None, c, "y")]
    assert kept(spark, pipeline.one_of_equal, rows) == sorted([(1, a), (2, b), (None, c)], key=str)


def test_one_row_of_similar_texts_stays_whatever_its_id(spark):
    a, b, c = map(passage, range(3))
    rows = [(1, a, "x"), (1, a, "x"), (2, a + " end", "x"), (2, b, "x"), (None, b + " end", "x"), (None, c, "x"), (None, c, "y")]
    assert kept(spark, pipeline.one_of_similar, rows) == sorted([(1, a), (2, b), (None, c)], key=str)


def test_benchmark_items_go_whatever_the_id(spark, work_dir):
    item, clean = passage(1), passage(2)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    rows = [(1, item, "x"), (1, clean, "x"), (None, item, "x"), (None, clean, "x")]
    assert kept(spark, pipeline.free_of_benchmarks, rows, work_dir) == sorted([(1, clean), (None, clean)], key=str)


def test_poor_texts_go_whatever_the_id(spark, work_dir, monkeypatch):
    class LongIsGood(QualityModel):
        def score(self, statistics):
            return (statistics[:, 0] > 3).astype(float)

    monkeypatch.setattr(pipeline, "train_quality", lambda docs, labels: LongIsGood(None, None, None, None))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{work_dir}/labels.parquet")
    good = passage(1)
    rows = [(1, "bad", "x"), (1, good, "x"), (None, "bad", "x"), (None, good, "x")]
    assert kept(spark, pipeline.good_quality, rows, work_dir) == sorted([(1, good), (None, good)], key=str)


@pytest.mark.parametrize("labels", [[], [(9, 1), (9, 0)], [(1, None)]])
def test_all_documents_stay_without_usable_labels(spark, work_dir, labels):
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{work_dir}/labels.parquet")
    rows = [(1, passage(1), "x"), (2, "short", "x"), (None, None, "x")]
    assert kept(spark, pipeline.good_quality, rows, work_dir) == sorted([r[:2] for r in rows], key=str)


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "a b c", 5, 6), (2, "a b c", 7, 8)], "doc_id long, text string, _row int, row_key0 int")
    assert [tuple(r) for r in pipeline.one_of_equal(spark, docs, "").collect()] == [(1, "a b c", 5, 6)]


def test_a_whole_run_packs_what_every_stage_kept(spark, work_dir):
    item, texts = passage(1), [passage(k) for k in range(2, 9)]
    rows = list(enumerate([item + " and more", texts[0], texts[0], texts[1], texts[1] + " end", *texts[2:], None]))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{work_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{work_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    folder = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    found = pipeline.run(spark, work_dir).collect()
    assert {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before if "-" in name and "rdd" not in name} == {
        f"stage-{k}" for k in range(5)}
    assert sorted({r["doc_id"] for r in found}) == [1, 3, *range(5, 11)]
    assert len({(r["sequence_id"], r["offset"]) for r in found if r["length"]}) == sum(r["length"] > 0 for r in found)
