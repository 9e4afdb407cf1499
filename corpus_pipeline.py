"""From raw documents to packed training sequences, one written table per stage.

Each stage takes (spark, docs, data_dir) and works on all documents that the one
before it kept.  All but the last return documents with the columns they came with.
Each row is judged by its own text: ids may repeat or be missing.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from planledger.llm.decontaminate import contaminated
from planledger.llm.exact_dedup import exact_duplicates
from planledger.llm.ngram_join import similar_documents
from planledger.llm.packing import pack, token_pieces
from planledger.llm.quality import score_quality, train_quality
from planledger.llm.tables import ship_library, temporary_tables, written
from planledger.session import scratch_path

QUALITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 2048


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels of these documents.

    All documents stay if it could learn from no label.
    """
    ship_library(spark)
    model = train_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    if not model.learned:
        return docs
    rows, key = _keyed(docs)
    return _without(rows, key, score_quality(rows, model, key).where(F.col("score") < QUALITY_THRESHOLD))


def one_of_equal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of equal texts."""
    rows, key = _keyed(docs)
    return _without(rows, key, exact_duplicates(rows, key).where("not kept"))


def one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by five-word shingles with a similarity of 0.8 or more."""
    ship_library(spark)
    rows, key = _keyed(docs)
    return _without(rows, key, similar_documents(rows, id_col=key).where(F.col(key) != F.col("component_id")))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    ship_library(spark)
    rows, key = _keyed(docs)
    return _without(rows, key, contaminated(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_col=key))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    ship_library(spark)
    return pack(token_pieces(docs, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", good_quality),
    ("exact duplicates", one_of_equal),
    ("near duplicates", one_of_similar),
    ("benchmark items", free_of_benchmarks),
    ("packing", packed),
]


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a new column that tells rows apart, in the order of their ids, missing ones last; and its name.

    Ids that are there and differ are the keys; otherwise rows are numbered and
    written, so that every later read finds the same keys.
    """
    taken = {name.lower() for name in docs.columns}
    key = next(name for name in (f"row_key{k}" for k in itertools.count()) if name not in taken)
    unclear = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1 or doc_id is null")
    if docs.schema["doc_id"].dataType == LongType() and unclear.isEmpty():
        return docs.withColumn(key, F.col("doc_id")), key
    # The first number only spreads rows with equal ids over the sorted parts.
    numbered = docs.withColumn(key, F.monotonically_increasing_id()).orderBy(F.col("doc_id").asc_nulls_last(), key)
    return written(numbered.withColumn(key, F.monotonically_increasing_id()), "keyed-rows"), key


def _without(rows: DataFrame, key: str, rejected: DataFrame) -> DataFrame:
    """``rows`` without those whose key is rejected, and without the key."""
    gone = written(rejected.select(key).distinct(), "rejected")
    return rows.join(gone, key, "left_anti").select(*(c for c in rows.columns if c != key))


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each stage's table is written before the next one starts.

    The tables that a stage needed on its way are removed after it.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage-{number}")
        with temporary_tables(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
