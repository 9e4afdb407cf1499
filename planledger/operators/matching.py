"""Intercompany lines matched one to one with the lines of the trading partner that they name.

A matching line offsets the other: same pair of entities and accounts, opposite
sides, opposite amounts.  Equal amounts are told apart by a number on each side,
and line k of one side takes line k of the other, so a thousand equal lines on
each side give a thousand matches and not a million.  Each step is one
numbering and one aggregate; no line meets more than one candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.ids import number_rows
from planledger.functions.money import MONEY
from planledger.operators.intercompany import TOL_AMOUNT, TOL_PCT, TRADE, balances_of_trades

#: Matched lines in one document of the reconciliation report at most.
DOCUMENT_LINES = 500


def _paired(lines: DataFrame, cell: Column, order: Column, tolerance: float) -> DataFrame:
    """Both sides' lines of each trade and cell, put together by their number in ``order``.

    A line without a partner within ``tolerance`` gets a row of its own.
    """
    numbered = number_rows(lines.withColumns({"_cell": cell, "_order": order}), ["_order", "line_id"], name="_number",
                           partition_by=[*TRADE, "side", "_cell"])
    line = F.struct("line_id", "amount", "value")
    both = numbered.groupBy(*TRADE, "_cell", "_number").agg(
        F.max(F.when(F.col("side") == 1, line)).alias("one"), F.max(F.when(F.col("side") == 2, line)).alias("two"))
    close = F.coalesce(F.abs(F.col("one.value") - F.col("two.value")) <= F.lit(tolerance), F.lit(False))
    none = F.lit(None).cast(both.schema["one"].dataType)
    sides = F.when(close, F.array(F.struct("one", "two"))).otherwise(
        F.array(F.struct("one", none.alias("two")), F.struct(none.alias("one"), "two")))
    return both.select(*TRADE, F.explode(sides).alias("pair")).select(*TRADE, "pair.one", "pair.two") \
        .where("one is not null or two is not null")


def _left_over(paired: DataFrame) -> DataFrame:
    """Lines that found no partner, ready for another step."""
    line = F.coalesce("one", "two")
    return paired.where("one is null or two is null").select(
        *TRADE, F.when(F.col("one").isNotNull(), 1).otherwise(2).alias("side"), line["line_id"].alias("line_id"),
        line["amount"].alias("amount"), line["value"].alias("value"))


def match_lines(traded: DataFrame, tol_amount: float = TOL_AMOUNT) -> DataFrame:
    """Every line of ``traded_lines`` once: with the line it offsets, or alone.

    match_type: EXACT when the amounts cancel out; TOLERANCE when they do up to
    ``tol_amount``; else UNMATCHED, with one side null.  No two lines that could
    match within tolerance are both left over.  match_score is 1 for EXACT, else
    1 less the difference as a share of side 1's amount, not below 0; null for
    lines alone.

    Within tolerance, amounts are looked up in cells as wide as the tolerance:
    first in the same cell, then in the cells next to it, nearest amounts first.
    """
    # Cost centers of one entity may book both sides on the same account; there the sign tells the sides apart.
    inside = F.col("entity1_code") == F.col("entity2_code")
    side = F.when(inside, F.when(F.col("amount") < 0, 2).otherwise(1)).otherwise(F.col("side"))
    lines = traded.select(*TRADE, side.alias("side"), F.col("budget_line_item_id").alias("line_id"), "amount") \
        .withColumn("value", F.when(F.col("side") == 1, F.col("amount")).otherwise(-F.col("amount")))
    alone = lines.where(F.col("entity2_code").isNull())
    paired = _paired(lines.where(F.col("entity2_code").isNotNull()), F.col("value"), F.lit(0), 0.0)
    found = [paired.where("one is not null and two is not null")]
    rest = _left_over(paired)
    first = F.col("side") == 1
    for apart in (0, 1, -1) if tol_amount > 0 else ():
        # Side 1 looks in the cell ``apart`` cells further on; both sides begin at the border between the two.
        cell = F.floor(F.col("value") / F.lit(str(tol_amount)).cast("decimal(12,6)")).cast("long")
        away = F.when(first, F.lit(-apart)).otherwise(F.lit(apart))
        order = F.when(away == 0, F.col("value")).otherwise(F.col("value") * away)
        paired = _paired(rest, F.when(first, cell + apart).otherwise(cell), order, tol_amount)
        found.append(paired.where("one is not null and two is not null"))
        rest = _left_over(paired)
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    gap = F.abs(F.col("one.value") - F.col("two.value"))
    matched = rows.select(
        *TRADE, F.col("one.line_id").alias("line1_id"), F.col("two.line_id").alias("line2_id"),
        F.col("one.amount").alias("amount1"), F.col("two.amount").alias("amount2"),
        F.when(gap == 0, "EXACT").otherwise("TOLERANCE").alias("match_type"),
        F.when(gap == 0, 1.0).when(F.col("one.amount") == 0, 0.0).otherwise(
            F.greatest(F.lit(0.0), 1 - gap.cast("double") / F.abs(F.col("one.amount")).cast("double"))).alias("match_score"))
    single = rest.unionByName(alone)
    return matched.unionByName(single.select(
        *TRADE, F.when(first, F.col("line_id")).alias("line1_id"), F.when(~first, F.col("line_id")).alias("line2_id"),
        F.when(first, F.col("amount")).alias("amount1"), F.when(~first, F.col("amount")).alias("amount2"),
        F.lit("UNMATCHED").alias("match_type"), F.lit(None).cast("double").alias("match_score")))


def reconciled_pairs(traded: DataFrame, matches: DataFrame, tol_amount: float = TOL_AMOUNT, tol_pct: float = TOL_PCT) -> DataFrame:
    """``balances_of_trades`` with what the lines show.

    Adds exact_matches, tolerance_matches, unmatched_lines and a line_status:
    MATCHED when every line found its partner, PARTIAL_MATCH when some did, else
    UNMATCHED.
    """
    count = lambda kind: F.count(F.when(F.col("match_type") == kind, 1))
    evidence = matches.groupBy(*TRADE).agg(
        count("EXACT").alias("exact_matches"), count("TOLERANCE").alias("tolerance_matches"), count("UNMATCHED").alias("unmatched_lines"))
    # Lines without a partner have no second entity, so the keys are compared with nulls as equal.
    pairs, other = balances_of_trades(traded, tol_amount, tol_pct), evidence.toDF(*(f"_{c}" for c in TRADE), *evidence.columns[len(TRADE):])
    same = [pairs[c].eqNullSafe(other[f"_{c}"]) for c in TRADE]
    some = F.col("exact_matches") + F.col("tolerance_matches") > 0
    return pairs.join(other, same).drop(*(f"_{c}" for c in TRADE)).withColumn(
        "line_status", F.when(F.col("unmatched_lines") == 0, "MATCHED").when(some, "PARTIAL_MATCH").otherwise("UNMATCHED"))


def reconciliation_documents(pairs: DataFrame, matches: DataFrame, most_lines: int = DOCUMENT_LINES) -> DataFrame:
    """The reconciliation report: XML documents that hold each pair's figures and its lines as evidence.

    A pair with more than ``most_lines`` matches goes over several documents,
    numbered by document_part; every match and every unmatched line is in
    exactly one.  report_rank puts unreconciled pairs first, each group by
    falling variance.
    """
    rank = number_rows(pairs.withColumns({"_late": F.when(F.col("status") == "RECONCILED", 1).otherwise(0),
                                          "_small": -F.abs(F.col("variance"))}), ["_late", "_small", *TRADE], name="report_rank")
    rank = rank.drop("_late", "_small").checkpoint()
    keys = rank.select("report_rank", *(F.col(c).alias(f"_{c}") for c in TRADE))
    found = matches.join(keys, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in TRADE])
    found = number_rows(found.select("report_rank", "line1_id", "line2_id", "amount1", "amount2", "match_type", "match_score"),
                        ["match_type", "line1_id", "line2_id"], name="_line", partition_by=["report_rank"])
    part = F.floor((F.col("_line") - 1) / most_lines).cast("int") + 1
    line = F.struct(F.col("_line").alias("_Number"), F.col("match_type").alias("_Type"), F.col("line1_id").alias("_Line1"),
                    F.col("line2_id").alias("_Line2"), F.col("amount1").alias("_Amount1"), F.col("amount2").alias("_Amount2"),
                    F.col("match_score").alias("_Score"))
    parts = found.groupBy("report_rank", part.alias("document_part")).agg(
        F.sort_array(F.collect_list(line)).alias("Line"), F.count(F.lit(1)).alias("document_lines"))
    document = F.to_xml(F.struct(
        F.col("entity1_code").alias("_Entity1"), F.col("account1_id").alias("_Account1"), F.col("entity2_code").alias("_Entity2"),
        F.col("account2_id").alias("_Account2"), F.col("document_part").alias("_Part"), F.col("status").alias("Status"),
        F.col("line_status").alias("LineStatus"), F.col("amount1").cast(MONEY).alias("Amount1"),
        F.col("amount2").cast(MONEY).alias("Amount2"), F.col("variance").alias("Variance"), F.col("Line").alias("Line")), {"rowTag": "Pair"})
    return rank.join(parts, "report_rank").select("report_rank", "document_part", *TRADE, "status", "line_status", "variance",
                                                  "document_lines", document.alias("document"))
