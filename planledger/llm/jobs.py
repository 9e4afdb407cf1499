"""Ready-to-run jobs on the text tables of a data folder: each a function of (spark, data_dir)."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.llm.chat_format import maximal_conversations
from planledger.llm.codebooks import compressed_vectors
from planledger.llm.decontaminate import contaminated
from planledger.llm.exact_dedup import exact_duplicates
from planledger.llm.language_id import identify_language, train_language_id
from planledger.llm.ngram_join import similar_documents
from planledger.llm.packing import pack, token_pieces
from planledger.llm.pii import PATTERNS, personal_data, shown_spans
from planledger.llm.quality import score_quality, train_quality
from planledger.llm.simhash_join import documents_by_fingerprint
from planledger.llm.tables import ship_library
from planledger.llm.token_counts import prefix_token_counts, total_tokens
from planledger.llm.toxicity import score_toxicity, train_toxicity
from planledger.llm.whitening import whitened_vectors

CONTEXT_TOKENS = 2048
TOKEN_LIMIT = 4096


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_library(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the row that stays of its group of equal texts (the largest doc_id)."""
    return exact_duplicates(table(spark, data_dir, "documents"), keep="largest")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences of at most 2048 tokens."""
    return pack(token_pieces(table(spark, data_dir, "documents"), CONTEXT_TOKENS), CONTEXT_TOKENS)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every whole document, and whether it is over the limit."""
    counts = prefix_token_counts(table(spark, data_dir, "documents"))
    return counts.select("doc_id", "n_bytes", total_tokens(F.col("tokens")).alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def _left_out(parts: int, part: int) -> Column:
    """Rows kept out of training, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = table(spark, data_dir, "documents")
    model = train_language_id(docs.where(~_left_out(5, 0)))
    return identify_language(docs, model).select("doc_id", _left_out(5, 0).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs = table(spark, data_dir, "documents")
    model = train_quality(docs, table(spark, data_dir, "labels").where(~_left_out(4, 2)))
    return score_quality(docs, model).select(
        "doc_id", _left_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs = table(spark, data_dir, "documents")
    model = train_toxicity(docs, table(spark, data_dir, "labels").where(~_left_out(5, 0)))
    return score_toxicity(docs, model).select(
        "doc_id", _left_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as one training text."""
    return maximal_conversations(table(spark, data_dir, "conversations"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(shown_spans(*PATTERNS), 256).alias("base_sha256"), shown_spans(*PATTERNS, "id").alias("spans"),
        sum((F.size(kind) for kind in (*PATTERNS, "id")), F.lit(0)).cast("long").alias("n_found"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 90 % or more of their three-word shingles."""
    return similar_documents(table(spark, data_dir, "documents"), size=3, percent=90)


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and the likeness."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def documents_with_near_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by SimHash fingerprints of three-word shingles that differ in two bits at most."""
    found = documents_by_fingerprint(table(spark, data_dir, "documents"), size=3, bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as four bytes, with its error, and a digest of the codebooks that they refer to."""
    coded, books = compressed_vectors(table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return coded.select("vec_id", code.alias("code"), "error", F.col("group_error").alias("label_error"),
                        F.lit(digest).alias("codebooks_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight directions in which embeddings vary most."""
    found = whitened_vectors(table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
