"""Consolidation: roll-up along the forest, intercompany elimination, finalisation.

Lines are summed per cell before they meet the hierarchy, so the closure join
multiplies cells (not lines) by tree depth.  Positive and negative sums are
kept apart in that first aggregate, which lets netting eliminations ride in
the same pass as the roll-up.  The closure is joined by a shuffle on cost
center; adaptive execution broadcasts it when it is measured small and splits
the partition of a cost center that holds an outsized share of cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.ids import number_rows
from planledger.functions.money import MONEY, final_amount, sum_money

CELL = ["gl_account_id", "cost_center_id", "fiscal_period_id"]


def intercompany_accounts(accounts: DataFrame) -> DataFrame:
    """Ids of accounts flagged intercompany (a small, fixed set)."""
    return accounts.filter(F.coalesce(F.col("intercompany_flag"), F.lit(False))).select("gl_account_id")


def cell_sums(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per cell: total, line count, and for intercompany accounts the positive and negative sums."""
    amount = final_amount()
    ic = intercompany_accounts(accounts).withColumn("_ic", F.lit(True))
    return (lines.join(F.broadcast(ic), "gl_account_id", "left")
            .groupBy(*CELL)
            .agg(F.sum(amount).alias("_total"), F.count(F.lit(1)).alias("_count"),
                 F.sum(F.when(F.col("_ic") & (amount > 0), amount)).alias("_pos"),
                 F.sum(F.when(F.col("_ic") & (amount < 0), amount)).alias("_neg"),
                 F.max(F.col("_ic")).alias("_ic")))


def roll_up(cells: DataFrame, closure: DataFrame) -> DataFrame:
    """Re-aggregate cell sums to every ancestor (a node is its own ancestor)."""
    anc = closure.select(F.col("descendant_id").alias("cost_center_id"), "ancestor_id")
    return (cells.join(anc, "cost_center_id")
            .groupBy("gl_account_id", F.col("ancestor_id").alias("cost_center_id"), "fiscal_period_id")
            .agg(F.sum("_total").alias("_total"), F.sum("_count").alias("_count"),
                 F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"), F.max("_ic").alias("_ic")))


def consolidate_rollup(lines: DataFrame, accounts: DataFrame, closure: DataFrame) -> DataFrame:
    """Roll a budget's lines up to every ancestor cost center, with netting eliminations.

    consolidated_amount and line_count per (account, ancestor, period);
    elimination_amount for intercompany accounts where the lines under the
    node include both signs: least(positive sum, -negative sum).
    final_amount = consolidated - elimination, which subtracts the offset
    from an already net sum (kept as the planning system defines it; it is
    doubtful accounting).  Zero rows stay; lines on unknown cost centers drop.
    """
    rolled = roll_up(cell_sums(lines, accounts), closure)
    elim = F.when(F.col("_pos").isNotNull() & F.col("_neg").isNotNull(),
                  F.least(F.col("_pos"), -F.col("_neg"))).otherwise(F.lit(0))
    return rolled.select(
        "gl_account_id", "cost_center_id", "fiscal_period_id",
        F.col("_total").cast(MONEY).alias("consolidated_amount"),
        elim.cast(MONEY).alias("elimination_amount"),
        (F.col("_total") - elim).cast(MONEY).alias("final_amount"),
        F.col("_count").cast("long").alias("line_count"))


def eliminate_netting(lines: DataFrame, accounts: DataFrame, closure: DataFrame) -> DataFrame:
    """Netting eliminations at every ancestor for intercompany cells with both signs."""
    ic = intercompany_accounts(accounts)
    ic_lines = lines.join(F.broadcast(ic), "gl_account_id", "left_semi")
    rolled = roll_up(cell_sums(ic_lines, accounts), closure)
    return (rolled.filter(F.col("_pos").isNotNull() & F.col("_neg").isNotNull())
            .select("cost_center_id", "gl_account_id", "fiscal_period_id",
                    F.col("_pos").cast(MONEY).alias("positive_amount"),
                    F.col("_neg").cast(MONEY).alias("negative_amount"),
                    F.least(F.col("_pos"), -F.col("_neg")).cast(MONEY).alias("elimination_amount")))


def eliminate_adjacent(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Pairs of adjacent, exactly offsetting intercompany lines.

    Lines are numbered in (account, cost center, period, line id) order.  A
    non-zero line whose next line carries exactly its negation is a
    candidate; in each run of consecutive candidates the 1st, 3rd, ... start
    pairs, so no line is in two pairs.  The elimination is booked on the
    second line's account and cost center.  Numbering, neighbours and runs
    are computed with range-partitioned numbering and equi-joins, never with a
    window over the whole budget.
    """
    ic = intercompany_accounts(accounts)
    ic_lines = (lines.join(F.broadcast(ic), "gl_account_id", "left_semi")
                .select("budget_line_item_id", *CELL, final_amount().alias("amount")))
    seq = number_rows(ic_lines, ["gl_account_id", "cost_center_id", "fiscal_period_id", "budget_line_item_id"])
    nxt = seq.select(F.col("seq").alias("_nseq"), F.col("budget_line_item_id").alias("second_line_id"),
                     F.col("amount").alias("_namount"), F.col("gl_account_id").alias("_nacct"),
                     F.col("cost_center_id").alias("_ncc"))
    candidates = (seq.join(nxt, F.col("_nseq") == F.col("seq") + 1)
                  .filter((F.col("amount") != 0) & (F.col("_namount") == -F.col("amount")))
                  .select(F.col("budget_line_item_id").alias("first_line_id"), "second_line_id",
                          F.col("seq").alias("first_seq"), F.col("_nseq").alias("second_seq"),
                          "amount", F.col("_nacct").alias("gl_account_id"),
                          F.col("_ncc").alias("cost_center_id")))
    # Gaps and islands: within a run, seq minus the candidate's rank is constant.
    ranked = number_rows(candidates, ["first_seq"], name="_rank")
    ranked = ranked.withColumn("_island", F.col("first_seq") - F.col("_rank"))
    starts = ranked.groupBy("_island").agg(F.min("first_seq").alias("_run_start"))
    return (ranked.join(starts, "_island")
            .filter(((F.col("first_seq") - F.col("_run_start")) % 2) == 0)
            .select("first_line_id", "second_line_id", F.col("first_seq").cast("long"),
                    F.col("second_seq").cast("long"), F.col("amount").cast(MONEY), "gl_account_id",
                    "cost_center_id"))


def consolidate_own(lines: DataFrame, accounts: DataFrame, tree: DataFrame) -> DataFrame:
    """Own-node consolidation for the active tree with adjacent-pair elimination.

    Cells of lines on tree nodes get their sum and count (amounts do not move
    to parents).  Each adjacent pair adds its first amount to the elimination
    of every cell, in any period, of the second line's (account, cost
    center).  final = consolidated - elimination; cells where both are 0 drop.
    """
    nodes = tree.select("cost_center_id")
    cells = (lines.join(nodes, "cost_center_id", "left_semi")
             .groupBy(*CELL).agg(sum_money(final_amount()).alias("consolidated_amount"),
                                 F.count(F.lit(1)).alias("line_count")))
    pairs = eliminate_adjacent(lines, accounts)
    per_series = pairs.groupBy("gl_account_id", "cost_center_id").agg(
        F.sum("amount").alias("_elim"))
    out = (cells.join(per_series, ["gl_account_id", "cost_center_id"], "left")
           .withColumn("elimination_amount", F.coalesce(F.col("_elim"), F.lit(0)).cast(MONEY))
           .withColumn("final_amount", (F.col("consolidated_amount") - F.col("elimination_amount")).cast(MONEY)))
    return (out.filter((F.col("consolidated_amount") != 0) | (F.col("elimination_amount") != 0))
            .select(*CELL, "consolidated_amount", "elimination_amount", "final_amount",
                    F.col("line_count").cast("long")))


def finalize_amounts(amounts: DataFrame, include_zero: bool = True, precision: int | None = None) -> DataFrame:
    """Optionally round final amounts and drop cells with neither an amount nor an elimination."""
    out = amounts
    if precision is not None:
        out = out.withColumn("final_amount", F.round(F.col("final_amount"), precision).cast(MONEY))
    if not include_zero:
        out = out.filter((F.col("consolidated_amount") != 0) | (F.col("elimination_amount") != 0))
    return out


def variance_by_hierarchy(lines: DataFrame, accounts: DataFrame, periods: DataFrame, closure: DataFrame,
                          base_id: int, comparison_id: int) -> DataFrame:
    """Variance of two budgets rolled up to every ancestor, by account type and fiscal quarter."""
    amount = final_amount()
    budget = F.col("budget_header_id")
    per_cc = (lines.filter(budget.isin(base_id, comparison_id))
              .join(F.broadcast(accounts.select("gl_account_id", "account_type")), "gl_account_id")
              .join(F.broadcast(periods.select("fiscal_period_id", "fiscal_year", "fiscal_quarter")),
                    "fiscal_period_id")
              .groupBy("cost_center_id", "account_type", "fiscal_year", "fiscal_quarter")
              .agg(F.sum(F.when(budget == base_id, amount)).alias("_base"),
                   F.sum(F.when(budget == comparison_id, amount)).alias("_cmp")))
    anc = closure.select(F.col("descendant_id").alias("cost_center_id"), "ancestor_id")
    rolled = (per_cc.join(anc, "cost_center_id")
              .groupBy(F.col("ancestor_id").alias("cost_center_id"), "account_type", "fiscal_year",
                       "fiscal_quarter")
              .agg(sum_money("_base").alias("base_amount"), sum_money("_cmp").alias("comparison_amount")))
    return rolled.withColumn("variance", (F.col("comparison_amount") - F.col("base_amount")).cast(MONEY))
