"""Joins of texts with LIKE patterns that do not try every pattern on every text.

A pattern can only match texts that hold its literal pieces.  Each pattern is
looked up by the start of one piece, each text by everything a pattern could
ask for, and LIKE runs on the texts found that way.  Only a pattern without any
literal character meets every text, which it also (nearly) always matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths at which literal pieces are looked up.
PIECES = (1, 3, 6, 10)


def like(text: Column, pattern: Column) -> Column:
    """Case-sensitive LIKE whose only special signs are ``%`` and ``_``; null does not match."""
    return F.coalesce(F.like(text, pattern, F.lit("\0")), F.lit(False))


def _cut(piece: Column) -> Column:
    """The piece up to the longest length in PIECES that it fills."""
    size = F.lit(0)
    for length in PIECES:
        size = F.when(F.length(piece) >= length, length).otherwise(size)
    return F.substring(piece, F.lit(1), size)


def _pattern_key(pattern: Column) -> Column:
    """What to look for: a text's start if the pattern fixes it well enough, else a piece anywhere."""
    pieces = F.split(pattern, "[%_]+")
    start, longest = pieces[0], F.array_max(F.transform(pieces, lambda p: F.struct(F.length(p), p.alias("piece"))))["piece"]
    at_start = (start != "") & (F.length(_cut(start)) >= F.length(_cut(longest)) / 2)
    return F.concat(F.when(at_start, "^").otherwise("~"), _cut(F.when(at_start, start).otherwise(longest)))


def _pieces(text: Column, length: int) -> Column:
    """Every piece of the text with this length."""
    places = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text) - length + 1))
    found = F.transform(places, lambda at: F.concat(F.lit("~"), F.substring(text, at, F.lit(length))))
    return F.when(F.length(text) >= length, found).otherwise(F.array().cast("array<string>"))


def _text_keys(text: Column) -> Column:
    starts = F.array(*(F.concat(F.lit("^"), F.substring(text, 1, k)) for k in PIECES))
    return F.array_distinct(F.concat(F.array(F.lit("~")), starts, *(_pieces(text, k) for k in PIECES)))


def join_like(texts: DataFrame, text: str, patterns: DataFrame, pattern: str) -> DataFrame:
    """Inner join of both tables where the text matches the pattern; column names must differ."""
    keyed = texts.where(F.col(text).isNotNull()).withColumn("_key", F.explode(_text_keys(F.col(text))))
    asked = patterns.where(F.col(pattern).isNotNull()).withColumn("_key", _pattern_key(F.col(pattern)))
    return keyed.join(asked, "_key").where(like(F.col(text), F.col(pattern))).drop("_key")
