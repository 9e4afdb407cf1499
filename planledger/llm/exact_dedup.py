"""Exact duplicates: one row of each group of equal texts stays."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.llm.tables import join_groups, written


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs``: its id, the id of the row that stays, its group's size and the text's hash.

    Texts are equal when they are the same after lower-casing A-Z.  Rows are
    grouped by a 128-bit hash; only groups of several rows read their texts
    again and compare them byte by byte, so texts whose hashes collide stay
    apart.  ``keep`` is ``smallest`` or ``largest`` id.  A null text equals an
    empty one; a row repeated with its id counts each time; a null id is never
    kept if its group has another.  An empty table gives an empty result.

    Columns: id_col, keep_id, group_size, kept, text_sha256.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select(F.col(id_col).alias("_id"), fold_ascii(F.col(text_col)).alias("_text"))
    hashed = written(texts.select("_id", F.unhex(F.md5("_text")).alias("_key"),
                                  F.unhex(F.sha2("_text", 256)).alias("_sha")), "text-hashes")
    repeated = hashed.groupBy("_key").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    # Each text is read again only where its hash repeats, and copies meet before the shuffle.
    members = join_groups(hashed, repeated, ["_key"], "_rows").where("_rows > 1").select("_id").distinct()
    same = (texts.join(members, texts["_id"].eqNullSafe(members["_id"]), "left_semi")
            .groupBy(F.unhex(F.md5("_text")).alias("_key"), "_text")
            .agg(chosen("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    groups = written(same.where("group_size > 1").select(
        "_key", F.unhex(F.sha2("_text", 256)).alias("_sha"), "keep_id", "group_size"), "equal-texts")
    found = join_groups(hashed, groups, ["_key", "_sha"], "group_size")
    keep_id = F.when(F.col("group_size").isNull(), F.col("_id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("_id").alias(id_col), keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("_id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("_sha")).alias("text_sha256"))
