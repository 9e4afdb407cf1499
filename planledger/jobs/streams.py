"""Streaming jobs run to completion over a folder of planning tables.

Each job starts its Structured Streaming query on the folder with an
available-now trigger (process everything present, then stop), keeps its
checkpoint and change log in a new folder under the session's shared work
folder, and returns the current result.  Run again with the same paths, a
job resumes from its checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planledger.jobs.ingest import VALIDATED_ROWS_CTE
from planledger.session import scratch_path
from planledger.sources.tables import PlanningTables
from planledger.streaming import jobs as sj


def stream_journal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal totals maintained from journal lines read as a stream."""
    t = PlanningTables(spark, data_dir)
    log = sj.journal_totals_stream(spark, data_dir, sj.StreamPaths(scratch_path(spark, "journal-totals")))
    return sj.current_journal_totals(spark, log, t.journal)


STREAM_JOURNAL_TOTALS_SQL = """
SELECT l.journal_id, CAST(SUM(debit_amount) AS DECIMAL(19,4)) AS total_debits,
       CAST(SUM(credit_amount) AS DECIMAL(19,4)) AS total_credits, COUNT(*) AS line_count,
       SUM(debit_amount) = SUM(credit_amount) AS is_balanced, MAX(l.created_date_time) AS last_line_at
FROM journal_line l WHERE l.journal_id IN (SELECT journal_id FROM journal)
GROUP BY l.journal_id
"""


def stream_cost_center_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cost centers after applying the change feed read as a stream."""
    t = PlanningTables(spark, data_dir)
    log = sj.cost_center_changes_stream(spark, data_dir, t.cost_center,
                                        sj.StreamPaths(scratch_path(spark, "cost-center-changes")))
    return sj.current_cost_centers(spark, log, t.cost_center)


STREAM_COST_CENTER_CHANGES_SQL = """
WITH ev AS (
  SELECT e.* FROM cost_center_change e LEFT JOIN cost_center s USING (cost_center_id)
  WHERE s.cost_center_id IS NULL OR e.changed_date_time > s.valid_from
  QUALIFY ROW_NUMBER() OVER (PARTITION BY e.cost_center_id ORDER BY e.changed_date_time DESC, e.change_id DESC) = 1)
SELECT COALESCE(s.cost_center_id, ev.cost_center_id) AS cost_center_id,
       CASE WHEN ev.cost_center_id IS NOT NULL THEN ev.cost_center_code ELSE s.cost_center_code END AS cost_center_code,
       CASE WHEN ev.cost_center_id IS NOT NULL THEN ev.cost_center_name ELSE s.cost_center_name END AS cost_center_name,
       CASE WHEN ev.cost_center_id IS NOT NULL THEN ev.parent_cost_center_id ELSE s.parent_cost_center_id END AS parent_cost_center_id,
       CASE WHEN ev.cost_center_id IS NOT NULL THEN ev.is_active ELSE s.is_active END AS is_active,
       CASE WHEN ev.cost_center_id IS NOT NULL THEN ev.allocation_weight ELSE s.allocation_weight END AS allocation_weight,
       ev.changed_date_time AS last_changed
FROM cost_center s FULL JOIN ev USING (cost_center_id)
WHERE ev.change_type IS DISTINCT FROM 'DELETE'
"""


def late_change_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of budget-line changes made after their period closed, from lines read as a stream."""
    t = PlanningTables(spark, data_dir)
    log = sj.late_change_stream(spark, data_dir, t.fiscal_period, sj.StreamPaths(scratch_path(spark, "late-changes")))
    return sj.current_late_changes(spark, log)


LATE_CHANGE_MONITOR_SQL = """
SELECT CAST(l.last_modified_date_time AS DATE) AS change_day, l.budget_header_id, COUNT(*) AS late_lines,
       CAST(SUM(l.original_amount + l.adjusted_amount) AS DECIMAL(19,4)) AS late_amount
FROM budget_line l JOIN fiscal_period p USING (fiscal_period_id)
WHERE p.is_closed AND l.last_modified_date_time > p.closed_date_time
GROUP BY ALL
"""


def stream_import_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per import batch row counts of staged rows validated as a stream."""
    t = PlanningTables(spark, data_dir)
    partials, _ = sj.import_validation_stream(spark, data_dir, t, sj.StreamPaths(scratch_path(spark, "import-check")))
    return sj.import_batch_counts(spark, partials)


def stream_budget_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning staged row per budget cell after upserting staged rows read as a stream."""
    t = PlanningTables(spark, data_dir)
    log, _ = sj.budget_upsert_stream(spark, data_dir, t, sj.StreamPaths(scratch_path(spark, "budget-upsert")))
    return sj.current_upserts(spark, log).select(
        "budget_header_id", "gl_account_id", "cost_center_id", "fiscal_period_id", "original_amount",
        "adjusted_amount", "row_id")


_ACCEPT_SQL = """
WITH s AS (SELECT * FROM budget_staging QUALIFY ROW_NUMBER() OVER (PARTITION BY row_id) = 1),
r AS (
  SELECT s.*,
    CASE WHEN s.gl_account_id IS NOT NULL THEN (SELECT a.gl_account_id FROM gl_account a WHERE a.gl_account_id = s.gl_account_id)
         ELSE (SELECT MIN(a.gl_account_id) FROM gl_account a WHERE a.account_number = s.account_number) END AS acct,
    CASE WHEN s.cost_center_id IS NOT NULL THEN (SELECT c.cost_center_id FROM cost_center c WHERE c.cost_center_id = s.cost_center_id)
         ELSE (SELECT MIN(c.cost_center_id) FROM cost_center c WHERE c.cost_center_code = s.cost_center_code) END AS cc,
    CASE WHEN s.fiscal_period_id IS NOT NULL THEN (SELECT p.fiscal_period_id FROM fiscal_period p WHERE p.fiscal_period_id = s.fiscal_period_id)
         ELSE (SELECT MIN(p.fiscal_period_id) FROM fiscal_period p WHERE p.fiscal_year = s.fiscal_year AND p.fiscal_month = s.fiscal_month) END AS per
  FROM s)
"""

STREAM_BUDGET_UPSERT_SQL = _ACCEPT_SQL + """
SELECT r.budget_header_id, acct AS gl_account_id, cc AS cost_center_id, per AS fiscal_period_id,
       r.original_amount, CAST(COALESCE(r.adjusted_amount, 0) AS DECIMAL(19,4)) AS adjusted_amount, r.row_id
FROM r JOIN cost_center c ON c.cost_center_id = r.cc JOIN fiscal_period p ON p.fiscal_period_id = r.per
WHERE r.acct IS NOT NULL AND r.original_amount IS NOT NULL AND c.is_active AND NOT p.is_closed
QUALIFY ROW_NUMBER() OVER (PARTITION BY r.budget_header_id, acct, cc, per ORDER BY r.loaded_date_time DESC, r.row_id DESC) = 1
"""

STREAM_IMPORT_VALIDATION_SQL = VALIDATED_ROWS_CTE.replace("@EXISTS_SEVERITY@", "ERROR") + """,
v AS (SELECT row_id, import_batch_id, len(list_filter(findings, lambda x: x.sev = 'ERROR')) = 0 AS ok FROM f),
t AS (SELECT row_id, loaded_date_time FROM budget_staging QUALIFY ROW_NUMBER() OVER (PARTITION BY row_id) = 1)
SELECT import_batch_id, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE ok) AS valid_rows,
       COUNT(*) FILTER (WHERE NOT ok) AS invalid_rows, MIN(loaded_date_time) AS first_loaded,
       MAX(loaded_date_time) AS last_loaded
FROM v JOIN t USING (row_id) GROUP BY import_batch_id
"""
