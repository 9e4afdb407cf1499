"""Reconcile intercompany balances and write the adjustment journal."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.ids import number_rows
from planledger.functions.money import MONEY
from planledger.functions.text import ntz
from planledger.operators import close as cl
from planledger.operators import intercompany as ic
from planledger.operators import matching as mg
from planledger.plans.store import PlanningStore
from planledger.session import checkpoint_root


@dataclass
class ReconciliationOutcome:
    pairs: DataFrame
    stats: DataFrame
    journal_id: int | None
    journal_number: str | None
    adjustment_lines: int
    unreconciled: int
    unreconciled_variance: Decimal


def reconcile_intercompany(store: PlanningStore, budget_id: int, on: dt.date, run_id: str | None = None,
                           entities: DataFrame | None = None, tol_amount: float = ic.TOL_AMOUNT,
                           tol_pct: float = ic.TOL_PCT, auto_adjust: bool = True, match: bool = False,
                           run_time: dt.datetime | None = None) -> ReconciliationOutcome:
    """Compare what trading partners booked with each other and, with ``auto_adjust``, write an adjustment journal.

    Partners are those that the lines name, so the work grows with the pairs
    that trade.  ``match`` also matches their lines one to one and adds what
    that shows to the pairs.  ``entities`` (see ``entity_list``) limits the
    pairs to those with a listed entity on either side.

    Unreconciled is every pair outside tolerance, also one that only one side
    has booked or whose lines name no partner.  The journal is DRAFT
    ELIMINATION, numbered ICR-yyyyMMdd- plus 8 characters of the run id, in
    the period holding ``on``; it is written only when it has lines, lines
    before header.
    """
    run_id = run_id or uuid.uuid4().hex
    checkpoint_root(store.spark)
    lines = store.read("budget_line").filter(F.col("budget_header_id") == budget_id)
    cost_centers, periods = store.read("cost_center"), store.read("fiscal_period")
    traded = ic.traded_lines(lines, store.read("gl_account"), cost_centers, store.read("intercompany_partner"))
    if entities is not None:
        traded = ic.trades_of(traded, entities)
    if match:
        traded = traded.checkpoint()
        pairs = mg.reconciled_pairs(traded, mg.match_lines(traded, tol_amount), tol_amount, tol_pct)
    else:
        pairs = ic.balances_of_trades(traded, tol_amount, tol_pct)
    outside = (F.col("status") != "RECONCILED") & (F.abs(F.col("variance")) > tol_amount)
    pairs = pairs.withColumn("is_open", outside).checkpoint()
    sides = pairs.withColumn("status", F.when(F.col("is_open"), "UNRECONCILED").otherwise("RECONCILED"))
    stats = ic.reconciliation_stats(sides, tol_amount)
    total = pairs.filter("is_open").agg(F.count(F.lit(1)), F.coalesce(F.sum(F.abs(F.col("variance"))), F.lit(0)).cast(MONEY)).first()
    outcome = ReconciliationOutcome(pairs, stats, None, None, 0, *total)
    if not auto_adjust:
        return outcome
    day = store.spark.createDataFrame([(on,)], "posting_date date")
    period = cl.period_for_date(day, "posting_date", periods, out_col="fiscal_period_id")
    adj = ic.adjustment_lines(sides.withColumnRenamed("account1_id", "gl_account_id"), cost_centers, period, tol_amount)
    numbered = number_rows(adj, ["entity1_code", "gl_account_id", "entity2_code"], name="line_number").checkpoint()
    n = numbered.count()
    if n == 0:
        return outcome
    journals = store.read("journal")
    journal_id = int(journals.agg(F.max("journal_id")).collect()[0][0] or 0) + 1
    first_line = int(store.read("journal_line").agg(F.max("journal_line_id")).collect()[0][0] or 0)
    number = ic.journal_number(on, run_id)
    stamp = ntz(run_time or dt.datetime.combine(on, dt.time()))
    lines = numbered.select(
        (F.col("line_number") + F.lit(first_line)).cast("long").alias("journal_line_id"),
        F.lit(journal_id).cast("long").alias("journal_id"), F.col("line_number").cast("int"), "gl_account_id",
        "cost_center_id", "debit_amount", "credit_amount", F.lit("USD").alias("local_currency_code"),
        F.concat(F.lit("Intercompany adjustment "), F.col("entity1_code"), F.lit(" / "),
                 F.coalesce(F.col("entity2_code"), F.lit("(none)"))).alias("description"),
        F.col("entity2_code").alias("partner_entity_code"), stamp.alias("created_date_time"))
    period_id = period.collect()[0]["fiscal_period_id"]
    header = store.spark.createDataFrame(
        [(journal_id, number, "ELIMINATION", budget_id, period_id, on, "DRAFT",
          f"Intercompany reconciliation {on.isoformat()}", False, False)],
        "journal_id bigint, journal_number string, journal_type string, budget_header_id bigint, "
        "fiscal_period_id bigint, posting_date date, status_code string, description string, "
        "is_auto_reverse boolean, is_reversed boolean")
    store.append("journal_line", store.conform("journal_line", lines))
    store.append("journal", store.conform("journal", header))
    return replace(outcome, journal_id=journal_id, journal_number=number, adjustment_lines=n)
