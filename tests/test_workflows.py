"""Workflows that write: consolidation, forecast posting, reconciliation, imports, locking, purge, close."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from planledger.plans import close as close_plan
from planledger.plans.allocation import allocate_costs
from planledger.plans.consolidation import ConsolidationRefused, consolidate_budget
from planledger.plans.forecasting import rolling_forecast
from planledger.plans.importing import import_staged, import_upload
from planledger.plans.store import PlanningStore

RUN = dt.datetime(2026, 11, 30, 12, 0, 0)


@pytest.fixture()
def store(spark, small_dir, work_dir):
    return PlanningStore.create_from(spark, small_dir, os.path.join(work_dir, "store"))


def test_consolidation_writes_lines_and_refuses_a_second_run(spark, store):
    before = store.budget_line.count()
    out = consolidate_budget(store, 1007, RUN)
    header = store.budget_header.filter(F.col("budget_header_id") == out.budget_header_id).collect()[0]
    assert (header.budget_type, header.status_code, header.base_budget_header_id) == ("CONSOLIDATED", "DRAFT", 1007)
    assert header.budget_code.endswith("_CONSOL")
    lines = store.budget_line.filter(F.col("budget_header_id") == out.budget_header_id)
    assert lines.count() == out.line_count == out.amounts.count() > 0
    assert store.budget_line.count() == before + out.line_count
    assert {r.source_system for r in lines.select("source_system").distinct().collect()} == {"CONSOLIDATION"}
    assert lines.select("budget_line_item_id").distinct().count() == out.line_count
    with pytest.raises(ConsolidationRefused):
        consolidate_budget(store, 1007, RUN)


def test_consolidation_refuses_an_unapproved_budget(store):
    with pytest.raises(ConsolidationRefused, match="NOT_APPROVED"):
        consolidate_budget(store, 1008, RUN)


def test_forecast_posts_rounded_lines_under_a_new_header(spark, store):
    out = rolling_forecast(store, 1010, dt.date(2026, 11, 30), growth=0.03)
    header = store.budget_header.filter(F.col("budget_header_id") == out.budget_header_id).collect()[0]
    assert header.budget_code.endswith("_FORECAST_20261130") and header.budget_type == "ROLLING"
    posted = store.budget_line.filter(F.col("budget_header_id") == out.budget_header_id)
    assert posted.count() == out.posted_lines == out.rows.filter(F.col("forecast_amount").isNotNull()).count()
    assert out.metrics["forecast_points"] == out.rows.count()


def test_staged_import_updates_existing_cells_and_is_repeatable(spark, store):
    staged = store.budget_staging
    first = import_staged(store, staged, RUN, duplicates="UPDATE")
    assert sum(first.counts.values()) == staged.select("row_id").distinct().count()
    lines_after = store.budget_line.count()
    second = import_staged(store, staged, RUN, duplicates="UPDATE")
    # Cells inserted by the first run exist now, so the second run only updates them.
    assert second.counts.get("INSERTED", 0) == 0
    assert store.budget_line.count() == lines_after
    assert store.read("import_error").count() > 0


def test_upload_import_quarantines_malformed_lines_and_appends(spark, store):
    before = store.budget_line.filter(F.col("budget_header_id") == 1008).count()
    out = import_upload(store, store.budget_upload, 1008, RUN)
    imported = out.counts.get("IMPORTED", 0)
    assert store.budget_line.filter(F.col("budget_header_id") == 1008).count() == before + imported
    assert store.read("upload_quarantine").count() == out.counts["MALFORMED"]
    strict = import_upload(store, store.budget_upload, 1008, RUN, max_malformed=0)
    assert strict.failed_files and strict.counts.get("IMPORTED", 0) <= imported


def test_lock_period_and_purge(spark, store):
    headers = close_plan.lock_period(store, 202610, 7005, dt.datetime(2026, 11, 5, 18))
    period = store.fiscal_period.filter(F.col("fiscal_period_id") == 202610).collect()[0]
    assert period.is_closed and period.closed_by_user_id == 7005
    locked = {r.budget_header_id for r in headers.filter(F.col("locked_date_time") == dt.datetime(2026, 11, 5, 18))
              .collect()}
    spanning = {r.budget_header_id for r in headers.filter((F.col("start_period_id") <= 202610)
                                                           & (F.col("end_period_id") >= 202610)
                                                           & (F.col("status_code") == "LOCKED")).collect()}
    assert locked and locked <= spanning
    removed = close_plan.purge_derived_budgets(store)
    assert removed >= 2
    left = store.budget_header
    assert left.filter((F.col("budget_type") == "CONSOLIDATED") | F.col("budget_code").contains("_FORECAST_")).count() == 0
    assert store.budget_line.join(left, "budget_header_id", "left_anti").filter(
        F.col("budget_header_id").isin(1014, 1015)).count() == 0


@pytest.fixture()
def mid_store(spark, mid_dir, work_dir):
    return PlanningStore.create_from(spark, mid_dir, os.path.join(work_dir, "mid-store"),
                                     tables=("fiscal_period", "gl_account", "budget_header", "cost_center",
                                             "budget_line", "allocation_rule"))


def test_allocation_refuses_a_budget_without_matches(store):
    from planledger.plans.allocation import AllocationRefused
    with pytest.raises(AllocationRefused):
        allocate_costs(store, 424242, dt.date(2026, 6, 30), RUN)


def test_allocation_posting_flags_sources(spark, mid_store):
    store = mid_store
    out = allocate_costs(store, 1007, dt.date(2026, 6, 30), RUN, dry_run=True)
    rows = out.results.select("budget_line_item_id").collect()
    results, source_ids = len(rows), sorted({r.budget_line_item_id for r in rows})
    posted = allocate_costs(store, 1007, dt.date(2026, 6, 30), RUN)
    assert posted.posted_lines == results
    new = store.budget_line.filter((F.col("source_system") == "ALLOCATION")
                                   & (F.col("last_modified_date_time") == RUN))
    assert new.count() == results and new.filter(~F.col("is_allocated")).count() == 0
    flagged = store.budget_line.filter(F.col("budget_line_item_id").isin(source_ids))
    assert flagged.count() == len(source_ids) and flagged.filter(~F.col("is_allocated")).count() == 0


def test_refresh_summary_overwrites_only_changed_budgets(spark, store, work_dir):
    path = os.path.join(work_dir, "summary")
    everything = close_plan.refresh_budget_summary(store, path, dt.datetime(1900, 1, 1)).count()
    changed = close_plan.refresh_budget_summary(store, path, dt.datetime(2026, 10, 1)).count()
    assert changed <= everything
    assert spark.read.parquet(path).count() == everything


def test_purge_journals_removes_lines_first(spark, store):
    drafts = store.journal.filter(F.col("status_code") == "DRAFT").select("journal_id")
    ids = {r.journal_id for r in drafts.collect()}
    removed = close_plan.purge_journals(store, F.col("status_code") == "DRAFT")
    assert removed == len(ids)
    assert store.journal.filter(F.col("journal_id").isin(list(ids) or [-1])).count() == 0
    assert store.journal_line.filter(F.col("journal_id").isin(list(ids) or [-1])).count() == 0


def test_stream_results_merge_into_the_store(spark, store, small_dir, work_dir):
    from planledger.plans.importing import merge_upserts
    from planledger.sources.tables import PlanningTables
    from planledger.streaming import jobs as sj
    t = PlanningTables(spark, small_dir)
    log, _ = sj.budget_upsert_stream(spark, small_dir, t, sj.StreamPaths(os.path.join(work_dir, "upsert")))
    upserts = sj.current_upserts(spark, log)
    n = upserts.count()
    before = store.budget_line.count()
    counts = merge_upserts(store, upserts, RUN)
    assert sum(counts.values()) == n
    assert store.budget_line.count() == before + counts.get("INSERTED", 0)
    cc_log = sj.cost_center_changes_stream(spark, small_dir, t.cost_center, sj.StreamPaths(os.path.join(work_dir, "cc")))
    current = sj.current_cost_centers(spark, cc_log, t.cost_center)
    assert close_plan.apply_cost_center_changes(store, current, RUN) == current.count()


def test_consolidation_without_eliminations(spark, store):
    from planledger.plans.consolidation import consolidation_amounts
    amounts = consolidation_amounts(store, 1007, eliminations=False)
    assert amounts.filter(F.col("elimination_amount") != 0).count() == 0
    assert amounts.filter(F.col("final_amount") != F.col("consolidated_amount")).count() == 0
    with_netting = consolidation_amounts(store, 1007)
    assert with_netting.count() == amounts.count()


def test_reversed_journals_sum_to_zero_and_are_reversed_once(spark, mid_dir, work_dir):
    store = PlanningStore.create_from(spark, mid_dir, os.path.join(work_dir, "reversals"),
                                      tables=("journal", "journal_line", "fiscal_period"))
    before = store.journal.count()
    written = close_plan.reverse_journals(store, RUN)
    journals = store.journal
    assert written > 0 and journals.count() == before + written
    pairs = journals.filter(F.col("reversed_from_journal_id").isNotNull()
                            & (F.col("posted_date_time") == F.lit(RUN.isoformat(sep=" ")).cast("timestamp_ntz")))
    assert pairs.count() == written
    either = pairs.select(F.explode(F.array("journal_id", "reversed_from_journal_id")).alias("journal_id"),
                          F.col("reversed_from_journal_id").alias("original"))
    left_over = (store.journal_line.join(either, "journal_id").groupBy("original", "gl_account_id", "cost_center_id")
                 .agg(F.sum(F.col("debit_amount") - F.col("credit_amount")).alias("net")).filter("net <> 0"))
    assert left_over.count() == 0
    assert close_plan.reverse_journals(store, RUN) == 0
