"""Consolidate a budget into a new CONSOLIDATED budget and write it."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.ids import number_rows
from planledger.functions.money import MONEY
from planledger.functions.text import ntz
from planledger.operators import budgets as bu
from planledger.operators import close as cl
from planledger.operators import consolidation as co
from planledger.operators import hierarchy as hi
from planledger.plans.store import PlanningStore


class ConsolidationRefused(RuntimeError):
    """The source budget may not be consolidated (not approved, unknown or already consolidated)."""


@dataclass
class ConsolidationOutcome:
    budget_header_id: int
    line_count: int
    amounts: DataFrame


def consolidation_amounts(store: PlanningStore, source_id: int, mode: str = "rollup",
                          as_of: dt.date = dt.date(2026, 12, 31), max_depth: int = 10,
                          include_zero: bool = True, precision: int | None = None,
                          eliminations: bool = True) -> DataFrame:
    """Consolidated cells of a budget: roll-up with netting, or own-node with adjacent eliminations.

    With ``eliminations`` off, elimination_amount is 0 and final equals consolidated.
    """
    lines = store.read("budget_line").filter(F.col("budget_header_id") == source_id)
    accounts, cost_centers = store.read("gl_account"), store.read("cost_center")
    if mode == "rollup":
        amounts = co.consolidate_rollup(lines, accounts, hi.hierarchy_closure(cost_centers))
    elif mode == "own":
        amounts = co.consolidate_own(lines, accounts, hi.active_tree(cost_centers, as_of, max_depth))
    else:
        raise ValueError(f"unknown consolidation mode {mode!r}")
    if not eliminations:
        amounts = amounts.withColumns({"elimination_amount": F.lit(0).cast("decimal(19,4)"),
                                       "final_amount": F.col("consolidated_amount")})
    return co.finalize_amounts(amounts, include_zero=include_zero, precision=precision)


def consolidate_budget(store: PlanningStore, source_id: int, run_time: dt.datetime, mode: str = "rollup",
                       as_of: dt.date = dt.date(2026, 12, 31), include_zero: bool = True,
                       precision: int | None = None, eliminations: bool = True,
                       dry_run: bool = False) -> ConsolidationOutcome:
    """Check eligibility, derive the DRAFT CONSOLIDATED header, and write the consolidated lines.

    Lines are written before the header.  A second run for the same source is
    refused, because the first run's header makes the source ineligible.
    Each line stores original = consolidated and adjusted = -elimination, so
    final = consolidated - elimination.
    """
    headers = store.read("budget_header")
    verdict = cl.consolidation_eligibility(headers).filter(F.col("budget_header_id") == source_id).collect()
    if not verdict:
        raise ConsolidationRefused(f"budget {source_id} does not exist")
    if not verdict[0]["eligible"]:
        raise ConsolidationRefused(f"budget {source_id}: {verdict[0]['reason']}")
    ids = headers.agg(F.max("budget_header_id").alias("h")).collect()[0]
    new_id = int(ids["h"] or 0) + 1
    amounts = consolidation_amounts(store, source_id, mode, as_of, include_zero=include_zero, precision=precision,
                                    eliminations=eliminations)
    all_lines = store.read("budget_line")
    first = all_lines.agg(F.max("budget_line_item_id").alias("m")).collect()[0]["m"] or 0
    numbered = number_rows(amounts, ["gl_account_id", "cost_center_id", "fiscal_period_id"], name="_n")
    ts = ntz(run_time)
    lines = numbered.select(
        (F.col("_n") + F.lit(int(first))).cast("long").alias("budget_line_item_id"),
        F.lit(new_id).cast("long").alias("budget_header_id"), "gl_account_id", "cost_center_id",
        "fiscal_period_id", F.col("consolidated_amount").cast(MONEY).alias("original_amount"),
        (-F.col("elimination_amount")).cast(MONEY).alias("adjusted_amount"),
        F.lit("CONSOLIDATION").alias("source_system"),
        F.concat(F.lit(f"CONSOLIDATION OF {source_id}: "), F.col("line_count").cast("string"),
                 F.lit(" LINES")).alias("source_reference"),
        F.lit(False).alias("is_allocated"), ts.alias("last_modified_date_time"))
    header = (bu.derive_consolidated_header(headers, source_id).drop("kind")
              .withColumns({"budget_header_id": F.lit(new_id).cast("long"), "created_date_time": ts,
                            "modified_date_time": ts}))
    header = header.withColumn("extended_properties", F.to_json(F.struct(
        F.lit(source_id).alias("sourceBudgetId"), F.lit(mode).alias("mode"))))
    if dry_run:
        return ConsolidationOutcome(new_id, lines.count(), amounts)
    filled = store.conform("budget_line", lines)
    store.replace_slices(filled)
    store.append("budget_header", store.conform("budget_header", header))
    return ConsolidationOutcome(new_id, store.read("budget_line").filter(F.col("budget_header_id") == new_id).count(),
                                amounts)
