"""Top-k per group that stays parallel when one group is huge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], k: int,
                    rank_name: str = "rank", salt_of: Column | None = None,
                    salt_buckets: int = 16) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_by`` order, numbered from 1.

    The rows are first cut to ``k`` per (group, salt) slice, so a group that
    holds a large share of the rows is ranked by many tasks; the final
    ranking then sees at most ``k * salt_buckets`` rows per group.  ``order_by``
    must be a total order for a repeatable result.
    """
    salt = F.pmod(F.xxhash64(salt_of if salt_of is not None else F.to_json(F.struct(*df.columns))),
                  F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    first = Window.partitionBy(*group_by, "_salt").orderBy(*order_by)
    survivors = salted.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k)
    final = Window.partitionBy(*group_by).orderBy(*order_by)
    return (survivors.withColumn(rank_name, F.row_number().over(final).cast("int"))
            .filter(F.col(rank_name) <= k).drop("_salt", "_r"))
