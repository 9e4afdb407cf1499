"""Period close and table upkeep workflows."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from planledger.functions.ids import number_rows
from planledger.functions.text import ntz
from planledger.operators import budgets as bu
from planledger.operators import close as cl
from planledger.operators import journals as jr
from planledger.operators import maintenance as mt
from planledger.operators import reporting as rep
from planledger.plans.allocation import AllocationRefused, allocate_costs
from planledger.plans.consolidation import ConsolidationRefused, consolidate_budget
from planledger.plans.reconciliation import reconcile_intercompany
from planledger.session import checkpoint_root
from planledger.sources.tables import SCHEMAS


def lock_period(store, period_id: int, user_id: int, at: dt.datetime) -> DataFrame:
    """Close a period and lock every APPROVED budget spanning it; rewrites the calendar and headers."""
    periods = cl.close_period(store.fiscal_period, period_id, user_id, at)
    headers = cl.lock_budgets(store.budget_header, period_id, at).withColumn(
        "modified_date_time", F.when(F.col("locked_date_time") == ntz(at),
                                     ntz(at)).otherwise(F.col("modified_date_time")))
    store.replace("fiscal_period", periods)
    store.replace("budget_header", headers.drop("is_locked"))
    return store.budget_header.withColumn("is_locked", F.col("locked_date_time").isNotNull())


def purge_derived_budgets(store) -> int:
    """Remove consolidated and forecast budgets with their lines (lines first); returns headers removed.

    Only those budgets' lines are touched.
    """
    headers = store.budget_header
    derived = headers.filter(bu.is_derived()).select("budget_header_id")
    removed = derived.count()
    lines = store.budget_line
    store.replace_slices(lines.limit(0), emptied=lines.join(F.broadcast(derived), "budget_header_id", "left_semi"))
    store.replace("budget_header", headers.filter(~bu.is_derived()))
    return removed


def purge_journals(store, condition) -> int:
    """Remove journals matching ``condition`` (a Column over journal columns) and their lines, lines first."""
    journals = store.journal
    doomed = journals.filter(condition).select("journal_id")
    removed = doomed.count()
    store.replace("journal_line", store.journal_line.join(doomed, "journal_id", "left_anti"))
    store.replace("journal", journals.join(doomed, "journal_id", "left_anti"))
    return removed


def post_journals(store, user_id: int, run_time: dt.datetime) -> DataFrame:
    """Post the approved journals that have no problem; returns the verdict on each approved one.

    Posted journals are no longer approved, so a second run posts nothing again.
    """
    checkpoint_root(store.spark)
    journals = store.journal
    verdicts = jr.posting_verdicts(journals, store.journal_line, store.fiscal_period, store.gl_account, store.cost_center).checkpoint()
    posted = verdicts.filter(F.col("new_status") == "POSTED").select("journal_id", F.lit(True).alias("_posted"))
    if not posted.isEmpty():
        new = {"status_code": F.lit("POSTED"), "posted_by_user_id": F.lit(user_id), "posted_date_time": ntz(run_time)}
        marked = journals.join(posted, "journal_id", "left").withColumns(
            {name: F.when(F.col("_posted"), value).otherwise(F.col(name)) for name, value in new.items()})
        store.replace("journal", marked)
    return verdicts


def reverse_journals(store, run_time: dt.datetime) -> int:
    """Write a reversing journal for each due one and mark the originals as reversed; returns journals written.

    Lines are written before headers.  A reversing journal names its original,
    so a second run finds nothing due.
    """
    checkpoint_root(store.spark)
    journals = store.journal
    lines = (jr.reversal_lines(journals, store.journal_line, store.fiscal_period)
             .filter(F.col("status") == "REVERSED").checkpoint(eager=True))
    heads = lines.select("journal_id", "fiscal_period_id", "posting_date").distinct()
    last_journal = journals.agg(F.max("journal_id")).collect()[0][0] or 0
    last_line = store.journal_line.agg(F.max("journal_line_id")).collect()[0][0] or 0
    heads = (number_rows(heads, ["journal_id"], name="_new", start=last_journal + 1)
             .withColumnRenamed("journal_id", "_old").checkpoint(eager=True))
    written = heads.count()
    if not written:
        return 0
    numbers = store.journal_line.select("journal_line_id", "line_number", "local_currency_code")
    new_lines = (number_rows(lines, ["journal_id", "journal_line_id"], name="_line", start=last_line + 1)
                 .join(numbers, "journal_line_id")
                 .join(heads.select("_old", "_new"), F.col("journal_id") == F.col("_old"))
                 .select(F.col("_line").alias("journal_line_id"), F.col("_new").alias("journal_id"), "line_number",
                         "gl_account_id", "cost_center_id", "debit_amount", "credit_amount", "local_currency_code",
                         F.lit("Automatic reversal").alias("description"), ntz(run_time).alias("created_date_time")))
    originals = journals.select(F.col("journal_id").alias("_old"), "journal_number", "journal_type", "budget_header_id")
    new_heads = heads.join(originals, "_old").select(
        F.col("_new").alias("journal_id"), F.concat("journal_number", F.lit("-REV")).alias("journal_number"),
        "journal_type", "budget_header_id", "fiscal_period_id", "posting_date",
        F.lit("Automatic reversal").alias("description"), F.lit("POSTED").alias("status_code"),
        F.lit(False).alias("is_auto_reverse"), F.lit(False).alias("is_reversed"),
        F.col("_old").alias("reversed_from_journal_id"), ntz(run_time).alias("posted_date_time"))
    marked = (journals.join(heads.select(F.col("_old").alias("journal_id"), F.lit(True).alias("_hit")), "journal_id", "left")
              .withColumn("is_reversed", F.col("is_reversed") | F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit"))
    store.append("journal_line", store.conform("journal_line", new_lines))
    store.replace("journal", store.conform("journal", marked).unionByName(store.conform("journal", new_heads)))
    return written


def refresh_budget_summary(store, summary_path: str, since: dt.datetime) -> DataFrame:
    """Recompute the stored summary only for budgets whose lines changed since ``since``.

    The summary is partitioned by budget, and only the changed budgets'
    partitions are overwritten.  Returns the rows written.
    """
    changed = rep.changed_budgets(store.budget_line, ntz(since))
    lines = store.budget_line.join(F.broadcast(changed), "budget_header_id", "left_semi")
    rows = rep.budget_summary(lines, store.budget_header, store.gl_account, store.cost_center, store.fiscal_period)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("budget_header_id").parquet(summary_path))
    return rows


def write_cost_center_history(store, history_path: str) -> DataFrame:
    """Rebuild the versioned cost-center history and write it to ``history_path``."""
    versions = mt.version_cost_centers(store.cost_center, store.cost_center_change)
    versions.write.mode("overwrite").parquet(history_path)
    return versions


@dataclass
class Step:
    step: int
    name: str
    status: str
    rows: int
    message: str
    milliseconds: int


@dataclass
class CloseOutcome:
    """How a close went.  The unreconciled figures are None when it did not get as far as reconciling."""

    period_id: int
    close_type: str
    period_name: str | None = None
    status: str = "COMPLETED"
    steps: list[Step] = field(default_factory=list)
    findings: list[str] = field(default_factory=list)
    unreconciled: int | None = None
    unreconciled_variance: Decimal | None = None

    def blocking(self) -> list[str]:
        """The findings that stop the close; pending journals only stop a FINAL one."""
        return [code for code in self.findings if code != "PENDING_JOURNALS" or self.close_type == "FINAL"]


class CloseEnded(RuntimeError):
    """A step that this type of close cannot go on without has failed."""


def store_snapshot(store, period_id: int, at: dt.datetime) -> int:
    """Keep the active cost centers as they stand at ``at`` in the store, by period; returns their number.

    The rows are counted while they are written.
    """
    snapshot = mt.cost_centers_as_of(mt.version_cost_centers(store.cost_center, store.cost_center_change), at)
    seen = Observation()
    snapshot.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
        f"{store.path('cost_center_snapshot')}/fiscal_period_id={period_id}")
    return seen.get["rows"]


def financial_close(store, period_id: int, user_id: int, run_time: dt.datetime, close_type: str = "SOFT",
                    force: bool = False, consolidate: bool = True, allocate: bool = True,
                    reconcile: bool = True) -> CloseOutcome:
    """Close a fiscal period: readiness, snapshot, consolidation, allocation, reconciliation, locking.

    A step's status is COMPLETED, WARNING (done in part, or refused because
    there was nothing to do), SKIPPED or FAILED.  SOFT and HARD closes go on
    after a failed step and write adjustment journals; a FINAL close writes no
    adjustments and ends at the first failure, an unreconciled pair included.
    A period that cannot be locked ends any close.  Later steps use the
    period's consolidated budget when there is one.

    Every step is one or more Spark jobs; only verdicts and counts reach the
    driver.  The outcome is COMPLETED, VALIDATION_FAILED or FAILED.
    """
    out = CloseOutcome(period_id, close_type)
    final = close_type == "FINAL"

    def step(name: str, work: Callable[[], tuple[str, int, str]], needed: bool = final) -> None:
        """Run ``work``, which returns (status, rows, message), and log it."""
        started = time.monotonic()
        try:
            status, rows, message = work()
        except (ConsolidationRefused, AllocationRefused) as refused:
            status, rows, message = "WARNING", 0, str(refused)
        except Exception as broken:  # whatever breaks a step is a result of the close
            status, rows, message = "FAILED", 0, str(broken)
        out.steps.append(Step(len(out.steps) + 1, name, status, rows, message, round(1000 * (time.monotonic() - started))))
        if status == "FAILED" and needed:
            raise CloseEnded(name)

    def validate() -> tuple[str, int, str]:
        request = store.spark.createDataFrame(
            [(0, period_id, close_type, force, user_id, run_time, None)], SCHEMAS["close_request"])
        out.findings = list(cl.close_readiness(request, store.fiscal_period, store.journal).first()["findings"])
        return "FAILED" if out.blocking() else "COMPLETED", len(out.findings), ", ".join(out.findings)

    period = store.fiscal_period.filter(F.col("fiscal_period_id") == period_id).first()
    out.period_name = period["period_name"] if period else None
    budget = cl.active_budget(store.budget_header, store.fiscal_period).filter(F.col("fiscal_period_id") == period_id).first()
    budget_id = budget["budget_header_id"] if budget else None

    def consolidated() -> tuple[str, int, str]:
        nonlocal budget_id
        existing = store.budget_header.filter((F.col("budget_type") == "CONSOLIDATED")
                                              & (F.col("base_budget_header_id") == budget_id)).agg(F.max("budget_header_id")).first()[0]
        if existing:
            budget_id = existing
            return "SKIPPED", 0, f"budget {existing} is consolidated already"
        done = consolidate_budget(store, budget_id, run_time, mode="own", as_of=period["period_end_date"])
        budget_id = done.budget_header_id
        return "COMPLETED", done.line_count, f"budget {budget_id}"

    def allocated() -> tuple[str, int, str]:
        done = allocate_costs(store, budget_id, period["period_end_date"], run_time, period_id=period_id)
        return "COMPLETED", done.posted_lines, ""

    def reconciled() -> tuple[str, int, str]:
        # Consolidated lines are sums that name no trading partner, so partners are compared in the budget itself.
        done = reconcile_intercompany(store, budget["budget_header_id"], period["period_end_date"], auto_adjust=not final, run_time=run_time)
        out.unreconciled, out.unreconciled_variance = done.unreconciled, done.unreconciled_variance
        status = "COMPLETED" if not done.unreconciled else "FAILED" if final else "WARNING"
        return status, done.unreconciled, f"{done.unreconciled} unreconciled pairs, {done.adjustment_lines} adjustment lines"

    def locked() -> tuple[str, int, str]:
        headers = lock_period(store, period_id, user_id, run_time)
        return "COMPLETED", headers.filter(F.col("locked_date_time") == ntz(run_time)).count(), ""

    try:
        step("Period Validation", validate, needed=True)
    except CloseEnded:
        out.status = "VALIDATION_FAILED"
        return out
    steps = [("Create Snapshot", lambda: ("COMPLETED", store_snapshot(store, period_id, run_time), ""), True),
             ("Budget Consolidation", consolidated, consolidate), ("Cost Allocations", allocated, allocate),
             ("Intercompany Reconciliation", reconciled, reconcile)]
    try:
        for name, work, wanted in steps:
            if wanted and (budget or name == "Create Snapshot"):
                step(name, work)
            elif wanted:
                step(name, lambda: ("SKIPPED", 0, "the period has no approved budget"))
        step("Lock Period", locked, needed=True)
    except CloseEnded:
        out.status = "FAILED"
    return out


def close_steps(spark: SparkSession, outcomes: list[CloseOutcome]) -> DataFrame:
    """The step log of closes: one row per step, with the close's final status on every row."""
    rows = [(o.period_id, o.close_type, s.step, s.name, s.status, s.rows, s.message, s.milliseconds, o.status)
            for o in outcomes for s in o.steps]
    return spark.createDataFrame(rows, "fiscal_period_id bigint, close_type string, step int, step_name string, status string, "
                                       "rows_affected bigint, message string, duration_ms bigint, close_status string")


def close_summary(spark: SparkSession, outcomes: list[CloseOutcome]) -> DataFrame:
    """One row per close: its outcome, its steps by status, the rows they processed and what stayed unreconciled."""
    def row(o: CloseOutcome) -> tuple:
        count = lambda status: sum(s.status == status for s in o.steps)
        return (o.close_type, o.period_name, o.status, count("COMPLETED"), count("WARNING"), count("FAILED"),
                sum(s.rows for s in o.steps), o.blocking(), o.unreconciled, o.unreconciled_variance, sum(s.milliseconds for s in o.steps))

    return spark.createDataFrame(
        [row(o) for o in outcomes],
        "close_type string, period_name string, close_status string, completed_steps bigint, warning_steps bigint, "
        "failed_steps bigint, total_rows bigint, blocking_codes array<string>, unreconciled_count bigint, "
        "unreconciled_variance decimal(19,4), total_duration_ms bigint")


def apply_cost_center_changes(store, current: DataFrame, run_time: dt.datetime) -> int:
    """Rewrite the store's cost centers from the current state of the change feed.

    ``current`` is ``streaming.jobs.current_cost_centers`` output: changed
    attributes replace the snapshot's, new cost centers are added with their
    attributes, deleted ones are gone.  Returns the number of cost centers.
    """
    attrs = ["cost_center_code", "cost_center_name", "parent_cost_center_id", "is_active", "allocation_weight"]
    snapshot = store.cost_center
    changed = current.select("cost_center_id", *[F.col(c).alias(f"_n_{c}") for c in attrs], "last_changed")
    merged = (changed.join(snapshot, "cost_center_id", "left")
              .withColumns({c: F.col(f"_n_{c}") for c in attrs})
              .withColumn("valid_from", F.coalesce(F.col("last_changed"), F.col("valid_from"), ntz(run_time)))
              .drop(*[f"_n_{c}" for c in attrs], "last_changed"))
    store.replace("cost_center", store.conform("cost_center", merged))
    return store.cost_center.count()
