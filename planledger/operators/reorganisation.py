"""What moves of cost centers did to the totals of an organisation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.money import MONEY, final_amount
from planledger.operators.hierarchy import parent_chains
from planledger.operators.maintenance import versions_at


def subtree_totals(trees: DataFrame, lines: DataFrame) -> DataFrame:
    """Total of each node and everything below it, for several trees in one walk.

    ``trees`` has tree (which one), cost_center_id and parent_cost_center_id.  A
    node counts once for each of its ancestors in its own tree, also where
    parents lead round in a cycle.  Lines are summed per cost center before they
    meet the trees.  Columns: tree, cost_center_id, parent_cost_center_id, total.
    """
    node = lambda column: F.struct("tree", F.col(column).alias("id"))
    chains = parent_chains(trees.select(node("cost_center_id").alias("node"), node("parent_cost_center_id").alias("parent")), "node", "parent")
    own = lines.groupBy("cost_center_id").agg(F.sum(final_amount()).alias("_own"))
    totals = (chains.select(F.col("node_id.id").alias("cost_center_id"), F.explode("chain.id").alias("above"))
              .join(own, "cost_center_id").groupBy("above.tree", F.col("above.id").alias("cost_center_id"))
              .agg(F.sum("_own").alias("_total")))
    return trees.join(totals, ["tree", "cost_center_id"], "left").select(
        "tree", "cost_center_id", "parent_cost_center_id", F.coalesce("_total", F.lit(0)).cast(MONEY).alias("total"))


def reorganisation_impact(versions: DataFrame, lines: DataFrame, before: dt.datetime, after: dt.datetime) -> DataFrame:
    """Each cost center's subtree total under the organisation at two instants, and whether it moved.

    The lines are the same both times, so a difference comes from moves alone.
    A cost center that did not exist at an instant has no amount there, which
    counts as 0 in the difference.  Inactive cost centers take part.  One that
    has no parent at one instant and one at the other has moved.
    """
    at = lambda tree, instant: versions_at(versions, instant).select(F.lit(tree).alias("tree"), "cost_center_id", "parent_cost_center_id")
    found = subtree_totals(at("before", before).unionByName(at("after", after)), lines)
    side = lambda tree, column: F.max(F.when(F.col("tree") == tree, F.col(column)))
    both = found.groupBy("cost_center_id").agg(
        side("before", "total").alias("before_amount"), side("after", "total").alias("after_amount"),
        side("before", "parent_cost_center_id").alias("_old"), side("after", "parent_cost_center_id").alias("_new"))
    known = F.col("before_amount").isNotNull() & F.col("after_amount").isNotNull()
    return both.select(
        "cost_center_id", "before_amount", "after_amount",
        (F.coalesce("after_amount", F.lit(0)) - F.coalesce("before_amount", F.lit(0))).cast(MONEY).alias("difference"),
        (known & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("has_moved"))
