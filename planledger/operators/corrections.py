"""Codes that were probably meant where a staged row names an unknown one."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _folded(code: Column) -> Column:
    """Without spaces at both ends, A-Z as a-z."""
    return F.translate(F.trim(code), string.ascii_uppercase, string.ascii_lowercase)


def _shortened(text: Column) -> Column:
    """The text itself and everything that is left of it without one character."""
    without = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text))), lambda at: F.concat(
        F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), without))


def suggest_codes(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """The known code nearest to each unknown one, if it differs in one character at most.

    Both tables have kind and code, each once; codes are compared within a
    kind, without spaces at both ends and with A-Z as a-z.  Two codes one
    insertion, deletion or replacement apart become equal when each loses one
    character at most, so they meet in an equi-join and not by trying all pairs.

    Columns: kind, code, distance, candidate_count and suggested_code, which is
    null unless exactly one known code is nearest.
    """
    known = known.select("kind", F.col("code").alias("candidate"), _folded(F.col("code")).alias("_known"))
    longest = known.agg(F.max(F.length("_known"))).first()[0] or 0
    asked = unknown.select("kind", "code", _folded(F.col("code")).alias("_asked"))
    pairs = (asked.where(F.length("_asked") <= longest + 1).withColumn("_piece", F.explode(_shortened(F.col("_asked"))))
             .join(known.withColumn("_piece", F.explode(_shortened(F.col("_known")))), ["kind", "_piece"]))
    near = pairs.withColumn("distance", F.levenshtein("_asked", "_known")).where("distance <= 1")
    # The nearest distance has its candidates counted; a pair can meet in several pieces.
    counted = near.select("kind", "code", "candidate", "distance").distinct().groupBy("kind", "code", "distance").agg(
        F.count(F.lit(1)).alias("candidate_count"), F.min("candidate").alias("candidate"))
    best = counted.groupBy("kind", "code").agg(F.min_by(F.struct("distance", "candidate_count", "candidate"), "distance").alias("best"))
    return unknown.join(best, ["kind", "code"], "left").select(
        *unknown.columns, F.col("best.distance").cast("int").alias("distance"),
        F.coalesce("best.candidate_count", F.lit(0)).cast("long").alias("candidate_count"),
        F.when(F.col("best.candidate_count") == 1, F.col("best.candidate")).alias("suggested_code"))


def unknown_codes(staged: DataFrame, accounts: DataFrame, cost_centers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(codes of staged rows without an id that no table has, with their number of rows; all known codes)."""
    kinds = (("ACCOUNT", "gl_account_id", "account_number", accounts), ("COST_CENTER", "cost_center_id", "cost_center_code", cost_centers))
    named = [staged.where(F.col(key).isNull() & F.col(code).isNotNull()).select(F.lit(kind).alias("kind"), F.col(code).alias("code"), "row_id")
             for kind, key, code, _ in kinds]
    known = [table.where(F.col(code).isNotNull()).select(F.lit(kind).alias("kind"), F.col(code).alias("code")) for kind, _, code, table in kinds]
    known = known[0].unionByName(known[1]).distinct()
    counted = named[0].unionByName(named[1]).groupBy("kind", "code").agg(F.countDistinct("row_id").alias("row_count"))
    return counted.join(known, ["kind", "code"], "left_anti"), known
