"""Cost-center history and constraint audits over a folder of planning tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.operators import maintenance as mt
from planledger.operators import reorganisation as reorg
from planledger.sources.tables import PlanningTables

SNAPSHOT_INSTANT = dt.datetime(2026, 6, 30, 0, 0, 0)
PLAN_BUDGET = 1007
YEAR_START, YEAR_END = dt.datetime(2026, 1, 1), dt.datetime(2026, 12, 31)


def version_cost_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost-center history as dated versions from the snapshot and the change feed."""
    t = PlanningTables(spark, data_dir)
    return mt.version_cost_centers(t.cost_center, t.cost_center_change)


VERSION_COST_CENTERS_SQL = """
WITH ev AS (SELECT * FROM cost_center_change QUALIFY ROW_NUMBER() OVER (PARTITION BY change_id) = 1),
h AS (
  SELECT cost_center_id, valid_from AS t, -1 AS o, 'SNAPSHOT' AS typ, cost_center_code, cost_center_name,
         parent_cost_center_id, is_active, allocation_weight FROM cost_center
  UNION ALL
  SELECT e.cost_center_id, e.changed_date_time, e.change_id, e.change_type, e.cost_center_code, e.cost_center_name,
         e.parent_cost_center_id, e.is_active, e.allocation_weight
  FROM ev e LEFT JOIN cost_center s USING (cost_center_id)
  WHERE s.cost_center_id IS NULL OR e.changed_date_time > s.valid_from),
v AS (
  SELECT *, SUM(CASE WHEN typ <> 'DELETE' THEN 1 ELSE 0 END) OVER (PARTITION BY cost_center_id ORDER BY t, o
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version,
         LEAD(t) OVER (PARTITION BY cost_center_id ORDER BY t, o) AS valid_to
  FROM h)
SELECT cost_center_id, CAST(version AS INTEGER) AS version, t AS valid_from, valid_to, cost_center_code,
       cost_center_name, parent_cost_center_id, is_active, allocation_weight, valid_to IS NULL AS is_current
FROM v WHERE typ <> 'DELETE'
"""


def cost_centers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active cost centers as they stood at 2026-06-30 00:00:00."""
    t = PlanningTables(spark, data_dir)
    return mt.cost_centers_as_of(mt.version_cost_centers(t.cost_center, t.cost_center_change), SNAPSHOT_INSTANT)


COST_CENTERS_AS_OF_SQL = """
SELECT cost_center_id, cost_center_code, cost_center_name, parent_cost_center_id, allocation_weight
FROM (""" + VERSION_COST_CENTERS_SQL + """) v
WHERE valid_from <= TIMESTAMP '2026-06-30 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-06-30 00:00:00') AND is_active
"""


def reorganisation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How moves of cost centers during 2026 shifted the plan between parts of the organisation."""
    t = PlanningTables(spark, data_dir)
    versions = mt.version_cost_centers(t.cost_center, t.cost_center_change)
    return reorg.reorganisation_impact(versions, t.budget_line.filter(F.col("budget_header_id") == PLAN_BUDGET),
                                       YEAR_START, YEAR_END)


REORGANISATION_IMPACT_SQL = """
WITH RECURSIVE v AS (""" + VERSION_COST_CENTERS_SQL + """),
n AS (SELECT i.k, v.cost_center_id AS id, v.parent_cost_center_id AS p
      FROM v JOIN (VALUES (1, TIMESTAMP '2026-01-01 00:00:00'), (2, TIMESTAMP '2026-12-31 00:00:00')) i(k, t)
        ON v.valid_from <= i.t AND (v.valid_to IS NULL OR v.valid_to > i.t)),
c(k, a, d) AS (SELECT k, id, id FROM n
               UNION SELECT c.k, up.id, c.d FROM c JOIN n ON n.k = c.k AND n.id = c.a JOIN n up ON up.k = c.k AND up.id = n.p),
own AS (SELECT cost_center_id AS d, SUM(original_amount + adjusted_amount) AS x FROM budget_line WHERE budget_header_id = 1007 GROUP BY 1),
s AS (SELECT c.k, c.a, COALESCE(SUM(x), 0) AS x FROM c LEFT JOIN own USING (d) GROUP BY c.k, c.a)
SELECT COALESCE(b.id, a.id) AS cost_center_id, CAST(sb.x AS DECIMAL(19,4)) AS before_amount, CAST(sa.x AS DECIMAL(19,4)) AS after_amount,
       CAST(COALESCE(sa.x, 0) - COALESCE(sb.x, 0) AS DECIMAL(19,4)) AS difference,
       b.id IS NOT NULL AND a.id IS NOT NULL AND b.p IS DISTINCT FROM a.p AS has_moved
FROM (SELECT * FROM n WHERE k = 1) b FULL JOIN (SELECT * FROM n WHERE k = 2) a ON a.id = b.id
LEFT JOIN s sb ON sb.k = 1 AND sb.a = b.id LEFT JOIN s sa ON sa.k = 2 AND sa.a = a.id
"""


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of declared keys, references and checks across the planning tables."""
    t = PlanningTables(spark, data_dir)
    return mt.audit_constraints(t.fiscal_period, t.gl_account, t.budget_header, t.budget_line, t.cost_center,
                                t.allocation_rule, t.journal, t.journal_line)


AUDIT_CONSTRAINTS_SQL = """
SELECT 'cost_center' AS table_name, 'WEIGHT_RANGE' AS rule, CAST(cost_center_id AS VARCHAR) AS row_key
FROM cost_center WHERE allocation_weight < 0 OR allocation_weight > 1
UNION ALL SELECT 'cost_center', 'PARENT_FK', CAST(cost_center_id AS VARCHAR) FROM cost_center c
WHERE parent_cost_center_id IS NOT NULL AND parent_cost_center_id NOT IN (SELECT cost_center_id FROM cost_center)
UNION ALL SELECT 'budget_header', 'STATUS', CAST(budget_header_id AS VARCHAR) FROM budget_header
WHERE status_code NOT IN ('DRAFT', 'SUBMITTED', 'APPROVED', 'REJECTED', 'LOCKED', 'ARCHIVED')
UNION ALL SELECT 'budget_header', 'DUP_CODE_VERSION', CAST(budget_header_id AS VARCHAR) FROM budget_header
QUALIFY COUNT(*) OVER (PARTITION BY budget_code, fiscal_year, version_number) > 1
UNION ALL SELECT 'budget_line', 'BUDGET_FK', CAST(budget_line_item_id AS VARCHAR) FROM budget_line
WHERE budget_header_id NOT IN (SELECT budget_header_id FROM budget_header)
UNION ALL SELECT 'budget_line', 'ACCOUNT_FK', CAST(budget_line_item_id AS VARCHAR) FROM budget_line
WHERE gl_account_id NOT IN (SELECT gl_account_id FROM gl_account)
UNION ALL SELECT 'budget_line', 'COSTCENTER_FK', CAST(budget_line_item_id AS VARCHAR) FROM budget_line
WHERE cost_center_id NOT IN (SELECT cost_center_id FROM cost_center)
UNION ALL SELECT 'budget_line', 'PERIOD_FK', CAST(budget_line_item_id AS VARCHAR) FROM budget_line
WHERE fiscal_period_id NOT IN (SELECT fiscal_period_id FROM fiscal_period)
UNION ALL SELECT 'budget_line', 'DUP_CELL', CAST(budget_line_item_id AS VARCHAR) FROM budget_line
WHERE allocation_source_line_id IS NULL
QUALIFY COUNT(*) OVER (PARTITION BY budget_header_id, gl_account_id, cost_center_id, fiscal_period_id) > 1
UNION ALL SELECT 'allocation_rule', 'RULE_TYPE', CAST(allocation_rule_id AS VARCHAR) FROM allocation_rule
WHERE rule_type NOT IN ('DIRECT', 'STEP_DOWN', 'RECIPROCAL', 'ACTIVITY_BASED')
UNION ALL SELECT 'allocation_rule', 'ROUNDING', CAST(allocation_rule_id AS VARCHAR) FROM allocation_rule
WHERE rounding_method NOT IN ('NEAREST', 'UP', 'DOWN', 'NONE')
UNION ALL SELECT 'journal_line', 'JOURNAL_FK', CAST(journal_line_id AS VARCHAR) FROM journal_line
WHERE journal_id NOT IN (SELECT journal_id FROM journal)
UNION ALL SELECT 'journal_line', 'COSTCENTER_FK', CAST(journal_line_id AS VARCHAR) FROM journal_line
WHERE cost_center_id NOT IN (SELECT cost_center_id FROM cost_center)
UNION ALL SELECT 'journal_line', 'DEBIT_CREDIT', CAST(journal_line_id AS VARCHAR) FROM journal_line
WHERE debit_amount < 0 OR credit_amount < 0 OR (debit_amount > 0 AND credit_amount > 0)
UNION ALL SELECT 'fiscal_period', 'DATE_RANGE', CAST(fiscal_period_id AS VARCHAR) FROM fiscal_period
WHERE period_end_date < period_start_date
"""
