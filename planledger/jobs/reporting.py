"""Ready-to-run budget reports over a folder of planning tables.

Each job takes (spark, data_dir) and returns a DataFrame; nothing is
collected.  The ``*_SQL`` constants state the same results in plain SQL over
tables registered under their names, as an independent check of the jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.functions.text import ntz
from planledger.operators import reporting as rep
from planledger.sources.tables import PlanningTables

PLAN_BUDGET = 1007        # the approved operating plan
REVISED_BUDGET = 1008     # its submitted revision
SUMMARY_CHANGED_SINCE = dt.datetime(2026, 10, 1)


def budget_line_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final amount and allocation-source flag of every budget line."""
    t = PlanningTables(spark, data_dir)
    return rep.with_derived_columns(t.budget_line).select(
        "budget_line_item_id", "final_amount", "has_allocation_source")


BUDGET_LINE_DERIVED_COLUMNS_SQL = """
SELECT budget_line_item_id,
       CAST(original_amount + adjusted_amount AS DECIMAL(19,4)) AS final_amount,
       allocation_source_line_id IS NOT NULL AS has_allocation_source
FROM budget_line
"""


def budget_line_row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content hash of every budget line for change detection."""
    t = PlanningTables(spark, data_dir)
    return rep.with_row_hash(t.budget_line).select("budget_line_item_id", "row_hash")


BUDGET_LINE_ROW_HASH_SQL = """
SELECT budget_line_item_id,
       sha256(CAST(gl_account_id AS VARCHAR) || '|' || CAST(cost_center_id AS VARCHAR) || '|'
              || CAST(fiscal_period_id AS VARCHAR) || '|'
              || CAST(CAST(original_amount + adjusted_amount AS DECIMAL(19,4)) AS VARCHAR)) AS row_hash
FROM budget_line
"""


def budget_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts per budget, account, cost center and period with descriptive attributes."""
    t = PlanningTables(spark, data_dir)
    return rep.budget_summary(t.budget_line, t.budget_header, t.gl_account, t.cost_center, t.fiscal_period)


BUDGET_SUMMARY_SQL = """
SELECT l.budget_header_id, l.gl_account_id, l.cost_center_id, l.fiscal_period_id,
       h.budget_code, a.account_number, a.account_type, c.cost_center_code, p.fiscal_year, p.fiscal_month,
       CAST(SUM(l.original_amount) AS DECIMAL(19,4)) AS original_amount,
       CAST(SUM(l.adjusted_amount) AS DECIMAL(19,4)) AS adjusted_amount,
       CAST(SUM(l.original_amount + l.adjusted_amount) AS DECIMAL(19,4)) AS final_amount,
       CAST(COALESCE(SUM(l.local_currency_amount), 0) AS DECIMAL(19,4)) AS local_amount,
       CAST(COALESCE(SUM(l.reporting_currency_amount), 0) AS DECIMAL(19,4)) AS reporting_amount,
       COUNT(*) AS line_count
FROM budget_line l
JOIN budget_header h USING (budget_header_id)
JOIN gl_account a USING (gl_account_id)
JOIN cost_center c USING (cost_center_id)
JOIN fiscal_period p USING (fiscal_period_id)
GROUP BY ALL
"""


def refresh_budget_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows of the budgets whose lines changed since 2026-10-01, to overwrite in a stored summary."""
    t = PlanningTables(spark, data_dir)
    changed = rep.changed_budgets(t.budget_line, ntz(SUMMARY_CHANGED_SINCE))
    lines = t.budget_line.join(F.broadcast(changed), "budget_header_id", "left_semi")
    return rep.budget_summary(lines, t.budget_header, t.gl_account, t.cost_center, t.fiscal_period).select(
        "budget_header_id", "gl_account_id", "cost_center_id", "fiscal_period_id", "final_amount", "line_count")


REFRESH_BUDGET_SUMMARY_SQL = """
SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id, final_amount, line_count
FROM (""" + BUDGET_SUMMARY_SQL + """) s
WHERE budget_header_id IN (SELECT budget_header_id FROM budget_line
                           WHERE last_modified_date_time >= TIMESTAMP '2026-10-01 00:00:00')
"""


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance of the revised plan (1008) against the plan (1007) per cell."""
    t = PlanningTables(spark, data_dir)
    return rep.budget_variance(t.budget_line, base_id=PLAN_BUDGET, comparison_id=REVISED_BUDGET)


BUDGET_VARIANCE_SQL = """
WITH c AS (
  SELECT gl_account_id, cost_center_id, fiscal_period_id,
         CAST(COALESCE(SUM(CASE WHEN budget_header_id = 1007 THEN original_amount + adjusted_amount END), 0) AS DECIMAL(19,4)) AS base_amount,
         CAST(COALESCE(SUM(CASE WHEN budget_header_id = 1008 THEN original_amount + adjusted_amount END), 0) AS DECIMAL(19,4)) AS comparison_amount
  FROM budget_line WHERE budget_header_id IN (1007, 1008)
  GROUP BY ALL)
SELECT *, CAST(comparison_amount - base_amount AS DECIMAL(19,4)) AS variance,
       CASE WHEN base_amount <> 0 THEN CAST(comparison_amount - base_amount AS DOUBLE) / CAST(base_amount AS DOUBLE) * 100 END AS variance_pct,
       CASE WHEN comparison_amount > base_amount THEN 'FAVORABLE' WHEN comparison_amount < base_amount THEN 'UNFAVORABLE' ELSE 'ON_TARGET' END AS direction,
       COALESCE(abs(CASE WHEN base_amount <> 0 THEN CAST(comparison_amount - base_amount AS DOUBLE) / CAST(base_amount AS DOUBLE) * 100 END) > 100, false) AS flagged
FROM c
"""


def budget_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Added, removed, changed and unchanged cells between consecutive versions of each budget code."""
    t = PlanningTables(spark, data_dir)
    return rep.budget_version_changes(t.budget_line, t.budget_header)


BUDGET_VERSION_CHANGES_SQL = """
WITH pairs AS (
  SELECT budget_code, version_number, budget_header_id AS new_id,
         LAG(budget_header_id) OVER (PARTITION BY budget_code ORDER BY version_number, budget_header_id) AS old_id
  FROM budget_header),
cells AS (
  SELECT budget_header_id, gl_account_id, cost_center_id, fiscal_period_id,
         SUM(original_amount + adjusted_amount) AS total
  FROM budget_line GROUP BY ALL)
SELECT p.budget_code, p.version_number,
       COUNT(*) FILTER (WHERE nt IS NOT NULL AND ot IS NULL) AS added_cells,
       COUNT(*) FILTER (WHERE nt IS NULL AND ot IS NOT NULL) AS removed_cells,
       COUNT(*) FILTER (WHERE nt IS NOT NULL AND ot IS NOT NULL AND nt <> ot) AS changed_cells,
       COUNT(*) FILTER (WHERE nt IS NOT NULL AND ot IS NOT NULL AND nt = ot) AS unchanged_cells,
       CAST(COALESCE(SUM(nt), 0) - COALESCE(SUM(ot), 0) AS DECIMAL(19,4)) AS net_change
FROM pairs p LEFT JOIN (
  SELECT budget_code, version_number, nt, ot FROM (
    SELECT COALESCE(n.bc, o.bc) AS budget_code, COALESCE(n.vn, o.vn) AS version_number, n.total AS nt, o.total AS ot
    FROM (SELECT c.*, p2.budget_code AS bc, p2.version_number AS vn FROM cells c JOIN pairs p2 ON c.budget_header_id = p2.new_id WHERE p2.old_id IS NOT NULL) n
    FULL JOIN (SELECT c.*, p3.budget_code AS bc, p3.version_number AS vn FROM cells c JOIN pairs p3 ON c.budget_header_id = p3.old_id) o
      ON o.bc = n.bc AND o.vn = n.vn AND o.gl_account_id = n.gl_account_id
         AND o.cost_center_id = n.cost_center_id AND o.fiscal_period_id = n.fiscal_period_id)) x
  USING (budget_code, version_number)
WHERE p.old_id IS NOT NULL
GROUP BY p.budget_code, p.version_number
"""


def allocation_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per budget, final amounts of lines flagged as allocated and of the rest."""
    t = PlanningTables(spark, data_dir)
    return rep.allocation_control_totals(t.budget_line)


ALLOCATION_CONTROL_TOTALS_SQL = """
SELECT budget_header_id,
       CAST(COALESCE(SUM(CASE WHEN is_allocated THEN original_amount + adjusted_amount END), 0) AS DECIMAL(19,4)) AS allocated_total,
       CAST(COALESCE(SUM(CASE WHEN NOT is_allocated THEN original_amount + adjusted_amount END), 0) AS DECIMAL(19,4)) AS unallocated_total
FROM budget_line GROUP BY budget_header_id
"""


def top_expense_cost_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten cost centers with the largest expense per entity in the plan."""
    t = PlanningTables(spark, data_dir)
    return rep.top_expense_cost_centers(t.budget_line, t.gl_account, t.cost_center, PLAN_BUDGET, k=10)


TOP_EXPENSE_COST_CENTERS_SQL = """
WITH e AS (
  SELECT l.cost_center_id, split_part(c.cost_center_code, '-', 1) AS entity_code,
         CAST(SUM(l.original_amount + l.adjusted_amount) AS DECIMAL(19,4)) AS expense
  FROM budget_line l JOIN gl_account a USING (gl_account_id) JOIN cost_center c USING (cost_center_id)
  WHERE l.budget_header_id = 1007 AND a.account_type = 'X'
  GROUP BY ALL),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY entity_code ORDER BY expense DESC, cost_center_id) AS INTEGER) AS rank FROM e)
SELECT entity_code, rank, cost_center_id, expense FROM r WHERE rank <= 10
"""


def missing_budget_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active leaf cost centers with no line in the revised plan, with their line count in the plan."""
    t = PlanningTables(spark, data_dir)
    return rep.missing_budget_submissions(t.budget_line, t.cost_center, REVISED_BUDGET, PLAN_BUDGET) \
        .withColumnRenamed("reference_lines", "lines_in_1007")


MISSING_BUDGET_SUBMISSIONS_SQL = """
SELECT c.cost_center_id, c.cost_center_code,
       (SELECT COUNT(*) FROM budget_line l WHERE l.budget_header_id = 1007 AND l.cost_center_id = c.cost_center_id) AS lines_in_1007
FROM cost_center c
WHERE c.is_active
  AND NOT EXISTS (SELECT 1 FROM cost_center k WHERE k.parent_cost_center_id = c.cost_center_id)
  AND NOT EXISTS (SELECT 1 FROM budget_line l WHERE l.budget_header_id = 1008 AND l.cost_center_id = c.cost_center_id)
"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of final amounts by budget and account type."""
    t = PlanningTables(spark, data_dir)
    return rep.approx_amount_quantiles(t.budget_line, t.gl_account)


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit sample of plan lines with probability proportional to amount (interval 250,000)."""
    t = PlanningTables(spark, data_dir)
    return rep.monetary_unit_sample(t.budget_line, PLAN_BUDGET, interval=250000.0)


def account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final amounts and line counts of every budget rolled up the chart-of-accounts tree."""
    t = PlanningTables(spark, data_dir)
    return rep.account_rollup(t.budget_line, t.gl_account)


ACCOUNT_ROLLUP_SQL = """
WITH RECURSIVE up(gl_account_id, ancestor_id, path) AS (
  SELECT gl_account_id, gl_account_id, [gl_account_id] FROM gl_account
  UNION ALL
  SELECT u.gl_account_id, a.parent_account_id, list_append(u.path, a.parent_account_id)
  FROM up u JOIN gl_account a ON a.gl_account_id = u.ancestor_id
  JOIN gl_account p ON p.gl_account_id = a.parent_account_id
  WHERE NOT list_contains(u.path, a.parent_account_id))
SELECT l.budget_header_id, up.ancestor_id AS gl_account_id, a.account_number, CAST(a.account_level AS INTEGER) AS account_level,
       CAST(SUM(l.original_amount + l.adjusted_amount) AS DECIMAL(19,4)) AS final_amount, COUNT(*) AS line_count
FROM budget_line l JOIN up USING (gl_account_id) JOIN gl_account a ON a.gl_account_id = up.ancestor_id
GROUP BY ALL
"""
