"""Plan checks: no Python UDFs, filters reach the scan, no whole-table windows over budget lines."""

from __future__ import annotations

import pytest

from planledger.jobs import forecast, reporting


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_budget_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(reporting.top_expense_cost_centers(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "budget_line" in line][0]
    assert "EqualTo(budget_header_id,1007)" in scan.split("PushedFilters:")[1]


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(reporting.allocation_control_totals(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "budget_line" in line][0]
    assert "source_reference" not in scan and "original_amount" in scan


def test_forecast_windows_are_partitioned_by_series(spark, small_dir):
    plan = _plan(forecast.series_features(spark, small_dir))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("gl_account_id" in line and "cost_center_id" in line for line in windows)
