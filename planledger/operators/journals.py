"""Journals: totals, trial balance, line numbering, reversals and their effect on budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.ids import number_rows
from planledger.functions.money import MONEY, final_amount, sum_money


def journal_totals(journals: DataFrame, lines: DataFrame) -> DataFrame:
    """Total debits and credits, line count and balance flag per journal.

    Lines are summed per journal before the join, so the join sees one row per
    journal; lines of unknown journals fall away in the join.
    """
    sums = lines.groupBy("journal_id").agg(
        sum_money("debit_amount").alias("total_debits"),
        sum_money("credit_amount").alias("total_credits"),
        F.count(F.lit(1)).alias("line_count"),
    )
    return (journals.select("journal_id").join(sums, "journal_id", "left")
            .select("journal_id",
                    F.coalesce(F.col("total_debits"), F.lit(0)).cast(MONEY).alias("total_debits"),
                    F.coalesce(F.col("total_credits"), F.lit(0)).cast(MONEY).alias("total_credits"),
                    F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"))
            .withColumn("is_balanced", F.col("total_debits") == F.col("total_credits"))
            .select("journal_id", "total_debits", "total_credits", "is_balanced", "line_count"))


def trial_balance(journals: DataFrame, lines: DataFrame, status: str = "POSTED") -> DataFrame:
    """Journal activity per (account, cost center, journal period) for journals in one status."""
    posted = journals.filter(F.col("status_code") == status).select("journal_id", "fiscal_period_id")
    return (lines.join(posted, "journal_id")
            .groupBy("gl_account_id", "cost_center_id", "fiscal_period_id")
            .agg(sum_money("debit_amount").alias("debit_total"),
                 sum_money("credit_amount").alias("credit_total"),
                 F.countDistinct("journal_id").alias("journal_count"))
            .withColumn("net", (F.col("debit_total") - F.col("credit_total")).cast(MONEY))
            .select("gl_account_id", "cost_center_id", "fiscal_period_id", "debit_total",
                    "credit_total", "net", "journal_count"))


def renumber_journal_lines(lines: DataFrame) -> DataFrame:
    """Dense line numbers from 1 within each journal, in (line_number, journal_line_id) order."""
    numbered = number_rows(lines.select("journal_line_id", "journal_id", "line_number"),
                           order_by=["line_number", "journal_line_id"], name="new_line_number",
                           partition_by=["journal_id"])
    return numbered.select("journal_line_id", "journal_id", F.col("new_line_number").cast("int"))


def budget_after_journals(budget_lines: DataFrame, journals: DataFrame, journal_lines: DataFrame,
                          accounts: DataFrame) -> DataFrame:
    """Budget, posted journal and final amount per (budget, account, cost center, period).

    A journal line counts in its journal's budget and period: debit - credit on
    accounts with a debit balance, credit - debit on the others.  Both kinds of
    lines are stacked and summed in one shuffle; lines on unknown accounts and
    of unknown journals fall away.
    """
    cell = ["budget_header_id", "gl_account_id", "cost_center_id", "fiscal_period_id"]
    known = F.broadcast(accounts.select("gl_account_id", "normal_balance"))
    posted = journals.filter(F.col("status_code") == "POSTED").select("journal_id", "budget_header_id",
                                                                       "fiscal_period_id")
    net = F.col("debit_amount") - F.col("credit_amount")
    nothing = F.lit(0).cast(MONEY)
    moved = (journal_lines.select("journal_id", "gl_account_id", "cost_center_id", "debit_amount", "credit_amount")
             .join(posted, "journal_id").join(known, "gl_account_id")
             .select(*cell, nothing.alias("_budget"),
                     F.when(F.col("normal_balance") == "D", net).when(F.col("normal_balance") == "C", -net)
                     .cast(MONEY).alias("_journal"), F.lit(1).alias("_lines")))
    planned = (budget_lines.select(*cell, final_amount().alias("_budget")).join(known, "gl_account_id")
               .select(*cell, "_budget", nothing.alias("_journal"), F.lit(0).alias("_lines")))
    return (planned.unionByName(moved).groupBy(*cell)
            .agg(sum_money("_budget").alias("budget_amount"), sum_money("_journal").alias("journal_amount"),
                 F.sum("_lines").alias("journal_lines"))
            .withColumn("final_amount", (F.col("budget_amount") + F.col("journal_amount")).cast(MONEY))
            .select(*cell, "budget_amount", "journal_amount", "final_amount", "journal_lines"))


def reversal_lines(journals: DataFrame, lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Lines that undo posted auto-reversing journals in their reversal period, with debit and credit swapped.

    Journals marked as reversed or named by a reversing journal are not due.
    status is NO_PERIOD without a known reversal period, PERIOD_CLOSED when that
    period is closed, else REVERSED.
    """
    done = (journals.filter(F.col("reversed_from_journal_id").isNotNull())
            .select(F.col("reversed_from_journal_id").alias("journal_id")).distinct())
    calendar = periods.select(F.col("fiscal_period_id").alias("_period"), "period_start_date", "is_closed")
    status = (F.when(F.col("_period").isNull(), "NO_PERIOD").when(F.col("is_closed"), "PERIOD_CLOSED")
              .otherwise("REVERSED"))
    due = (journals.filter((F.col("status_code") == "POSTED") & F.col("is_auto_reverse") & ~F.col("is_reversed"))
           .join(done, "journal_id", "left_anti")
           .join(F.broadcast(calendar), F.col("reversal_period_id") == F.col("_period"), "left")
           .select("journal_id", F.col("reversal_period_id").alias("fiscal_period_id"),
                   F.col("period_start_date").alias("posting_date"), status.alias("status")))
    return lines.join(due, "journal_id").select(
        "journal_line_id", "journal_id", "fiscal_period_id", "posting_date", "gl_account_id", "cost_center_id",
        F.col("credit_amount").alias("debit_amount"), F.col("debit_amount").alias("credit_amount"), "status")


def posting_verdicts(journals: DataFrame, lines: DataFrame, periods: DataFrame, accounts: DataFrame,
                     cost_centers: DataFrame) -> DataFrame:
    """Totals and problems of every APPROVED journal, and the status it gets when journals are posted.

    problems: NO_LINES, UNBALANCED, DEBIT_CREDIT (a line with a negative amount
    or with both), ACCOUNT (unknown or not postable), COSTCENTER (unknown) and
    PERIOD (unknown or closed), in this order.  Only journals without any are
    POSTED.
    """
    approved = journals.filter(F.col("status_code") == "APPROVED").select("journal_id", "fiscal_period_id")
    postable = accounts.select("gl_account_id", F.col("is_postable").alias("_postable"))
    known = cost_centers.select("cost_center_id", F.lit(True).alias("_known"))
    debit, credit = F.col("debit_amount"), F.col("credit_amount")
    some = lambda wrong: F.max(F.coalesce(wrong, F.lit(False)))
    checked = (lines.join(approved.select("journal_id"), "journal_id", "left_semi")
               .join(F.broadcast(postable), "gl_account_id", "left").join(known, "cost_center_id", "left")
               .groupBy("journal_id").agg(
                   F.sum(debit).alias("_debits"), F.sum(credit).alias("_credits"),
                   some((debit < 0) | (credit < 0) | ((debit > 0) & (credit > 0))).alias("_sides"),
                   some(~F.coalesce("_postable", F.lit(False))).alias("_account"), some(F.col("_known").isNull()).alias("_center")))
    open_ = periods.select("fiscal_period_id", (~F.col("is_closed")).alias("_open"))
    found = approved.join(checked, "journal_id", "left").join(F.broadcast(open_), "fiscal_period_id", "left")
    rules = {"NO_LINES": F.col("_sides").isNull(), "UNBALANCED": F.col("_debits") != F.col("_credits"), "DEBIT_CREDIT": F.col("_sides"),
             "ACCOUNT": F.col("_account"), "COSTCENTER": F.col("_center"), "PERIOD": ~F.coalesce("_open", F.lit(False))}
    problems = F.array_compact(F.array(*(F.when(broken, code) for code, broken in rules.items())))
    return found.select("journal_id", F.coalesce("_debits", F.lit(0)).cast(MONEY).alias("total_debits"),
                        F.coalesce("_credits", F.lit(0)).cast(MONEY).alias("total_credits"), problems.alias("problems")) \
        .withColumn("new_status", F.when(F.size("problems") == 0, "POSTED").otherwise("APPROVED"))
