"""Period closes: which steps run, what ends them, and what they leave behind."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from planledger.plans import close as close_plan
from planledger.plans.store import WorkingStore

RUN = dt.datetime(2026, 11, 5, 18, 0, 0)
STEPS = ["Period Validation", "Create Snapshot", "Budget Consolidation", "Cost Allocations", "Intercompany Reconciliation", "Lock Period"]


@pytest.fixture()
def store(spark, mid_dir, work_dir):
    return WorkingStore(spark, mid_dir, os.path.join(work_dir, "close"))


def ready(store):
    """No earlier month is open and no journal is pending."""
    store.replace("fiscal_period", store.fiscal_period.withColumn("is_closed", F.col("fiscal_period_id") < 202610))
    store.replace("journal", store.journal.withColumn("status_code", F.lit("POSTED")))


def steps(outcome):
    return [(s.name, s.status) for s in outcome.steps]


def test_a_soft_close_runs_every_step(spark, store, mid_dir):
    out = close_plan.financial_close(store, 202610, 7005, RUN)
    assert steps(out) == list(zip(STEPS, ["COMPLETED"] * 4 + ["WARNING", "COMPLETED"], strict=True))
    assert out.status == "COMPLETED" and out.findings == ["PENDING_JOURNALS"] and out.blocking() == []
    assert all(out.steps[k].rows > 0 for k in (0, 1, 2, 5))
    assert store.fiscal_period.filter("fiscal_period_id = 202610").first()["is_closed"]
    kept = spark.read.parquet(store.path("cost_center_snapshot"))
    assert kept.filter("fiscal_period_id = 202610").count() == out.steps[1].rows
    assert out.unreconciled == out.steps[4].rows and out.unreconciled_variance > 0
    summary = close_plan.close_summary(spark, [out]).first()
    assert summary[:9] == ("SOFT", "FY2026 P10", "COMPLETED", 5, 1, 0, sum(s.rows for s in out.steps), [], out.unreconciled)
    assert summary["total_duration_ms"] == sum(s.milliseconds for s in out.steps) > 0
    assert close_plan.close_steps(spark, [out]).count() == 6


def test_open_months_and_pending_journals_stop_a_close(spark, store):
    hard = close_plan.financial_close(store, 202610, 7005, RUN, "HARD")
    final = close_plan.financial_close(store, 202610, 7005, RUN, "FINAL")
    unknown = close_plan.financial_close(store, 209901, 7005, RUN)
    assert steps(hard) == steps(final) == steps(unknown) == [("Period Validation", "FAILED")]
    rows = [tuple(r)[:10] for r in close_plan.close_summary(spark, [hard, final, unknown]).collect()]
    assert rows == [("HARD", "FY2026 P10", "VALIDATION_FAILED", 0, 0, 1, 2, ["PRIOR_OPEN"], None, None),
                    ("FINAL", "FY2026 P10", "VALIDATION_FAILED", 0, 0, 1, 2, ["PRIOR_OPEN", "PENDING_JOURNALS"], None, None),
                    ("SOFT", None, "VALIDATION_FAILED", 0, 0, 1, 1, ["INVALID_PERIOD"], None, None)]


def test_a_final_close_ends_at_unreconciled_pairs(store):
    ready(store)
    journals = store.journal.count()
    out = close_plan.financial_close(store, 202610, 7005, RUN, "FINAL", consolidate=False, allocate=False)
    assert out.status == "FAILED" and steps(out)[-1] == ("Intercompany Reconciliation", "FAILED")
    assert out.unreconciled > 0 and store.journal.count() == journals
    assert not store.fiscal_period.filter("fiscal_period_id = 202610").first()["is_closed"]


def test_a_working_store_writes_only_changed_slices(spark, store, mid_dir):
    before = store.budget_line.count()
    slice_ = (F.col("budget_header_id") == 1007) & (F.col("fiscal_period_id") == 202603)
    inside = store.budget_line.filter(slice_)
    store.replace_slices(inside.limit(3))
    assert store.budget_line.filter(slice_).count() == 3
    assert store.budget_line.count() == before - spark.read.parquet(f"{mid_dir}/budget_line.parquet").filter(slice_).count() + 3
    assert os.listdir(store.path("budget_line") + "/budget_header_id=1007") == ["fiscal_period_id=202603"]
    store.replace_slices(store.budget_line.limit(0), emptied=store.budget_line.filter("budget_header_id = 1014"))
    assert store.budget_line.filter("budget_header_id = 1014").count() == 0
