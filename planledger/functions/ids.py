"""Repeatable dense numbering without funnelling rows through one task.

``row_number()`` over a window with no partition (a global order) or over one
huge partition runs in a single task.  ``number_rows`` instead range-partitions
the rows on the grouping and ordering columns, so even a group holding a third
of all rows is spread over many tasks; each task numbers its sorted slice, and
a small table of per-slice counts (one row per slice and group, bounded by the
partition count times the groups that straddle slices) turns local positions
into global ones.  With a total order (the ordering columns end in a unique
key) the result is the same on every run and for any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planledger.session import checkpoint_root

_LOW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_rows(df: DataFrame, order_by: Sequence[str], name: str = "seq",
                partition_by: Sequence[str] = (), start: int = 1,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` numbering rows from ``start`` within each group, in ``order_by`` order."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*partition_by, *order_by]
    ordered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("long"), _LOW_BITS))
    )
    # Materialise once so the counts below and the rows agree on every slice.
    ordered = ordered.checkpoint(eager=True)
    group_cols = list(partition_by)
    counts = ordered.groupBy("_slice", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    if group_cols:
        # A group's rows are contiguous within a slice: local index = _pos - _first.
        renamed = offsets.select(F.col("_slice").alias("_s2"), "_offset", "_first",
                                 *[F.col(c).alias(f"_k_{i}") for i, c in enumerate(group_cols)])
        cond = [F.col("_slice") == F.col("_s2")] + [
            F.col(c).eqNullSafe(F.col(f"_k_{i}")) for i, c in enumerate(group_cols)]
        joined = ordered.join(renamed, cond).drop("_s2").drop(
            *[f"_k_{i}" for i in range(len(group_cols))])
        number = F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(start)
    else:
        offsets = offsets.drop("_first")
        joined = ordered.join(F.broadcast(offsets), ["_slice"])
        number = F.col("_offset") + F.col("_pos") + F.lit(start)
    return joined.withColumn(name, number.cast("long")).drop("_slice", "_pos", "_offset", "_first")
