"""Cost-center hierarchy and consolidation reports over a folder of planning tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.functions.money import final_amount
from planledger.operators import consolidation as co
from planledger.operators import hierarchy as hi
from planledger.sources.tables import PlanningTables

PLAN_BUDGET = 1007
REVISED_BUDGET = 1008
TREE_DATE = dt.date(2026, 12, 31)   # the forest as it stands at the end of the plan year
MAX_DEPTH = 10


def hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ancestor-descendant pairs of the cost-center forest, with distance."""
    return hi.hierarchy_closure(PlanningTables(spark, data_dir).cost_center)


HIERARCHY_CLOSURE_SQL = """
WITH RECURSIVE walk(descendant_id, ancestor_id, distance, visited) AS (
  SELECT cost_center_id, cost_center_id, 0, [cost_center_id] FROM cost_center
  UNION ALL
  SELECT w.descendant_id, c.parent_cost_center_id, w.distance + 1, list_append(w.visited, c.parent_cost_center_id)
  FROM walk w JOIN cost_center c ON c.cost_center_id = w.ancestor_id
  JOIN cost_center p ON p.cost_center_id = c.parent_cost_center_id
  WHERE NOT list_contains(w.visited, c.parent_cost_center_id))
SELECT ancestor_id, descendant_id, CAST(MIN(distance) AS INTEGER) AS distance FROM walk GROUP BY ALL
"""

_ACTIVE_TREE_SQL = """
WITH RECURSIVE ok AS (
  SELECT * FROM cost_center
  WHERE is_active AND (effective_from_date IS NULL OR effective_from_date <= DATE '2026-12-31')
    AND (effective_to_date IS NULL OR effective_to_date >= DATE '2026-12-31')),
tree(cost_center_id, parent_cost_center_id, level, name_path, sort_path, cumulative_weight) AS (
  SELECT cost_center_id, parent_cost_center_id, 0, cost_center_name,
         lpad(CAST(cost_center_id AS VARCHAR), 10, '0'),
         CAST(round(CAST(allocation_weight AS DECIMAL(13,6)), 10) AS DECIMAL(24,10))
  FROM ok WHERE parent_cost_center_id IS NULL
  UNION ALL
  SELECT o.cost_center_id, o.parent_cost_center_id, t.level + 1, t.name_path || ' > ' || o.cost_center_name,
         t.sort_path || '/' || lpad(CAST(o.cost_center_id AS VARCHAR), 10, '0'),
         CAST(round(CAST(t.cumulative_weight AS DECIMAL(24,10)) * CAST(o.allocation_weight AS DECIMAL(13,6)), 10) AS DECIMAL(24,10))
  FROM tree t JOIN ok o ON o.parent_cost_center_id = t.cost_center_id
  WHERE t.level < 10)
"""


def explode_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active, in-date forest at 2026-12-31, at most 10 levels deep, with paths and weights."""
    cc = PlanningTables(spark, data_dir).cost_center
    return hi.explode_hierarchy(cc, TREE_DATE, MAX_DEPTH).drop("path_ids")


EXPLODE_HIERARCHY_SQL = _ACTIVE_TREE_SQL + """
SELECT t.cost_center_id, t.parent_cost_center_id, CAST(t.level AS INTEGER) AS level, t.name_path, t.sort_path,
       CAST(t.cumulative_weight AS DECIMAL(38,10)) AS cumulative_weight,
       (SELECT COUNT(*) FROM tree k WHERE k.parent_cost_center_id = t.cost_center_id) AS child_count,
       NOT EXISTS (SELECT 1 FROM cost_center c WHERE c.is_active AND c.parent_cost_center_id = t.cost_center_id) AS is_leaf
FROM tree t
"""


def flatten_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level, name path and leaf flag of every cost center reachable from a root, no filters."""
    return hi.flatten_hierarchy(PlanningTables(spark, data_dir).cost_center)


FLATTEN_HIERARCHY_SQL = """
WITH RECURSIVE tree(cost_center_id, level, name_path) AS (
  SELECT cost_center_id, 0, cost_center_name FROM cost_center WHERE parent_cost_center_id IS NULL
  UNION ALL
  SELECT c.cost_center_id, t.level + 1, t.name_path || ' > ' || c.cost_center_name
  FROM tree t JOIN cost_center c ON c.parent_cost_center_id = t.cost_center_id)
SELECT cost_center_id, CAST(level AS INTEGER) AS level, name_path,
       NOT EXISTS (SELECT 1 FROM cost_center c WHERE c.parent_cost_center_id = t.cost_center_id) AS is_leaf
FROM tree t
"""


def hierarchy_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root-first name path of each cost center used by budget or journal lines."""
    t = PlanningTables(spark, data_dir)
    used = t.budget_line.select("cost_center_id").unionByName(t.journal_line.select("cost_center_id"))
    return hi.hierarchy_path(t.cost_center, used, max_nodes=20)


HIERARCHY_PATH_SQL = """
WITH RECURSIVE ids AS (
  SELECT DISTINCT cost_center_id FROM (SELECT cost_center_id FROM budget_line UNION ALL SELECT cost_center_id FROM journal_line)),
walk(start_id, node_id, taken, names) AS (
  SELECT c.cost_center_id, c.parent_cost_center_id, 1, [c.cost_center_name]
  FROM cost_center c JOIN ids USING (cost_center_id)
  UNION ALL
  SELECT w.start_id, c.parent_cost_center_id, w.taken + 1, list_prepend(c.cost_center_name, w.names)
  FROM walk w JOIN cost_center c ON c.cost_center_id = w.node_id
  WHERE w.taken < 20)
SELECT ids.cost_center_id, array_to_string(arg_max(w.names, w.taken), ' > ') AS path
FROM ids LEFT JOIN walk w ON w.start_id = ids.cost_center_id
GROUP BY ids.cost_center_id
"""


def hierarchy_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphans, cycles, unreachable and too-deep nodes of the cost-center forest."""
    return hi.hierarchy_integrity(PlanningTables(spark, data_dir).cost_center, max_depth=MAX_DEPTH)


HIERARCHY_INTEGRITY_SQL = """
WITH RECURSIVE walk(descendant_id, ancestor_id, distance, visited) AS (
  SELECT cost_center_id, cost_center_id, 0, [cost_center_id] FROM cost_center
  UNION ALL
  SELECT w.descendant_id, c.parent_cost_center_id, w.distance + 1, list_append(w.visited, c.parent_cost_center_id)
  FROM walk w JOIN cost_center c ON c.cost_center_id = w.ancestor_id
  JOIN cost_center p ON p.cost_center_id = c.parent_cost_center_id
  WHERE NOT list_contains(w.visited, c.parent_cost_center_id)),
depth AS (
  SELECT w.descendant_id AS cost_center_id, w.distance FROM walk w
  JOIN cost_center r ON r.cost_center_id = w.ancestor_id AND r.parent_cost_center_id IS NULL)
SELECT cost_center_id, 'ORPHAN_PARENT' AS problem FROM cost_center c
WHERE parent_cost_center_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cost_center p WHERE p.cost_center_id = c.parent_cost_center_id)
UNION ALL
SELECT c.cost_center_id, 'CYCLE' FROM cost_center c
WHERE EXISTS (SELECT 1 FROM walk w WHERE w.descendant_id = c.parent_cost_center_id AND w.ancestor_id = c.cost_center_id)
UNION ALL
SELECT cost_center_id, 'UNREACHABLE' FROM cost_center WHERE cost_center_id NOT IN (SELECT cost_center_id FROM depth)
UNION ALL
SELECT cost_center_id, 'TOO_DEEP' FROM depth WHERE distance > 10
"""


def hierarchy_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active cost center, the plan total of its own node and of its whole subtree."""
    t = PlanningTables(spark, data_dir)
    tree = hi.active_tree(t.cost_center, TREE_DATE, MAX_DEPTH)
    amounts = (t.budget_line.filter(F.col("budget_header_id") == PLAN_BUDGET)
               .groupBy("cost_center_id").agg(F.sum(final_amount()).alias("amount")))
    return hi.hierarchy_subtotals(amounts, tree)


HIERARCHY_SUBTOTALS_SQL = _ACTIVE_TREE_SQL + """,
own AS (
  SELECT cost_center_id, SUM(original_amount + adjusted_amount) AS amount FROM budget_line
  WHERE budget_header_id = 1007 GROUP BY cost_center_id),
paths AS (SELECT cost_center_id, string_split(sort_path, '/') AS ids, level FROM tree)
SELECT p.cost_center_id, CAST(p.level AS INTEGER) AS level,
       CAST(COALESCE(o.amount, 0) AS DECIMAL(19,4)) AS own_amount,
       CAST(COALESCE((SELECT SUM(o2.amount) FROM paths d JOIN own o2 ON o2.cost_center_id = d.cost_center_id
                      WHERE list_contains(d.ids, lpad(CAST(p.cost_center_id AS VARCHAR), 10, '0'))), 0) AS DECIMAL(19,4)) AS subtotal_amount
FROM paths p LEFT JOIN own o USING (cost_center_id)
"""


def consolidate_budget_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan rolled up the cost-center forest with intercompany netting."""
    t = PlanningTables(spark, data_dir)
    closure = hi.hierarchy_closure(t.cost_center)
    lines = t.budget_line.filter(F.col("budget_header_id") == PLAN_BUDGET)
    return co.consolidate_rollup(lines, t.gl_account, closure)


_CLOSURE_CTE = """
WITH RECURSIVE walk(descendant_id, ancestor_id, distance, visited) AS (
  SELECT cost_center_id, cost_center_id, 0, [cost_center_id] FROM cost_center
  UNION ALL
  SELECT w.descendant_id, c.parent_cost_center_id, w.distance + 1, list_append(w.visited, c.parent_cost_center_id)
  FROM walk w JOIN cost_center c ON c.cost_center_id = w.ancestor_id
  JOIN cost_center p ON p.cost_center_id = c.parent_cost_center_id
  WHERE NOT list_contains(w.visited, c.parent_cost_center_id))
"""

CONSOLIDATE_BUDGET_ROLLUP_SQL = _CLOSURE_CTE + """,
x AS (
  SELECT l.gl_account_id, w.ancestor_id AS cost_center_id, l.fiscal_period_id,
         SUM(l.original_amount + l.adjusted_amount) AS total, COUNT(*) AS n,
         SUM(CASE WHEN a.intercompany_flag AND l.original_amount + l.adjusted_amount > 0 THEN l.original_amount + l.adjusted_amount END) AS pos,
         SUM(CASE WHEN a.intercompany_flag AND l.original_amount + l.adjusted_amount < 0 THEN l.original_amount + l.adjusted_amount END) AS neg
  FROM budget_line l JOIN walk w ON w.descendant_id = l.cost_center_id
  LEFT JOIN gl_account a USING (gl_account_id)
  WHERE l.budget_header_id = 1007
  GROUP BY ALL)
SELECT gl_account_id, cost_center_id, fiscal_period_id,
       CAST(total AS DECIMAL(19,4)) AS consolidated_amount,
       CAST(CASE WHEN pos IS NOT NULL AND neg IS NOT NULL THEN least(pos, -neg) ELSE 0 END AS DECIMAL(19,4)) AS elimination_amount,
       CAST(total - CASE WHEN pos IS NOT NULL AND neg IS NOT NULL THEN least(pos, -neg) ELSE 0 END AS DECIMAL(19,4)) AS final_amount,
       n AS line_count
FROM x
"""


def eliminate_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercompany netting eliminations of the plan at every ancestor cost center."""
    t = PlanningTables(spark, data_dir)
    closure = hi.hierarchy_closure(t.cost_center)
    lines = t.budget_line.filter(F.col("budget_header_id") == PLAN_BUDGET)
    return co.eliminate_netting(lines, t.gl_account, closure)


ELIMINATE_NETTING_SQL = _CLOSURE_CTE + """,
x AS (
  SELECT w.ancestor_id AS cost_center_id, l.gl_account_id, l.fiscal_period_id,
         SUM(CASE WHEN l.original_amount + l.adjusted_amount > 0 THEN l.original_amount + l.adjusted_amount END) AS pos,
         SUM(CASE WHEN l.original_amount + l.adjusted_amount < 0 THEN l.original_amount + l.adjusted_amount END) AS neg
  FROM budget_line l JOIN walk w ON w.descendant_id = l.cost_center_id
  JOIN gl_account a USING (gl_account_id)
  WHERE l.budget_header_id = 1007 AND a.intercompany_flag
  GROUP BY ALL)
SELECT cost_center_id, gl_account_id, fiscal_period_id, CAST(pos AS DECIMAL(19,4)) AS positive_amount,
       CAST(neg AS DECIMAL(19,4)) AS negative_amount, CAST(least(pos, -neg) AS DECIMAL(19,4)) AS elimination_amount
FROM x WHERE pos IS NOT NULL AND neg IS NOT NULL
"""


def eliminate_adjacent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of adjacent exactly offsetting intercompany lines in the plan."""
    t = PlanningTables(spark, data_dir)
    lines = t.budget_line.filter(F.col("budget_header_id") == PLAN_BUDGET)
    return co.eliminate_adjacent(lines, t.gl_account)


_ADJACENT_CTE = """
WITH s AS (
  SELECT l.budget_line_item_id, l.gl_account_id, l.cost_center_id, l.original_amount + l.adjusted_amount AS amount,
         ROW_NUMBER() OVER (ORDER BY l.gl_account_id, l.cost_center_id, l.fiscal_period_id, l.budget_line_item_id) AS seq
  FROM budget_line l JOIN gl_account a USING (gl_account_id)
  WHERE l.budget_header_id = 1007 AND a.intercompany_flag),
c AS (
  SELECT s.budget_line_item_id AS first_line_id, n.budget_line_item_id AS second_line_id, s.seq AS first_seq,
         n.seq AS second_seq, s.amount, n.gl_account_id, n.cost_center_id
  FROM s JOIN s n ON n.seq = s.seq + 1 WHERE s.amount <> 0 AND n.amount = -s.amount),
r AS (SELECT *, first_seq - ROW_NUMBER() OVER (ORDER BY first_seq) AS island FROM c),
pairs AS (
  SELECT first_line_id, second_line_id, first_seq, second_seq, CAST(amount AS DECIMAL(19,4)) AS amount,
         gl_account_id, cost_center_id
  FROM (SELECT *, first_seq - MIN(first_seq) OVER (PARTITION BY island) AS pos FROM r) WHERE pos % 2 = 0)
"""

ELIMINATE_ADJACENT_SQL = _ADJACENT_CTE + "SELECT * FROM pairs"


def consolidate_budget_own(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own-node consolidation of the plan for the active tree, with adjacent-pair elimination."""
    t = PlanningTables(spark, data_dir)
    tree = hi.active_tree(t.cost_center, TREE_DATE, MAX_DEPTH)
    lines = t.budget_line.filter(F.col("budget_header_id") == PLAN_BUDGET)
    return co.consolidate_own(lines, t.gl_account, tree)


CONSOLIDATE_BUDGET_OWN_SQL = _ACTIVE_TREE_SQL + """,
cells AS (
  SELECT gl_account_id, cost_center_id, fiscal_period_id,
         SUM(original_amount + adjusted_amount) AS consolidated_amount, COUNT(*) AS line_count
  FROM budget_line WHERE budget_header_id = 1007 AND cost_center_id IN (SELECT cost_center_id FROM tree)
  GROUP BY ALL),
s AS (
  SELECT l.budget_line_item_id, l.gl_account_id, l.cost_center_id, l.original_amount + l.adjusted_amount AS amount,
         ROW_NUMBER() OVER (ORDER BY l.gl_account_id, l.cost_center_id, l.fiscal_period_id, l.budget_line_item_id) AS seq
  FROM budget_line l JOIN gl_account a USING (gl_account_id)
  WHERE l.budget_header_id = 1007 AND a.intercompany_flag),
c AS (
  SELECT s.seq AS first_seq, s.amount, n.gl_account_id, n.cost_center_id
  FROM s JOIN s n ON n.seq = s.seq + 1 WHERE s.amount <> 0 AND n.amount = -s.amount),
r AS (SELECT *, first_seq - ROW_NUMBER() OVER (ORDER BY first_seq) AS island FROM c),
e AS (
  SELECT gl_account_id, cost_center_id, SUM(amount) AS elim
  FROM (SELECT *, first_seq - MIN(first_seq) OVER (PARTITION BY island) AS pos FROM r) WHERE pos % 2 = 0
  GROUP BY ALL)
SELECT gl_account_id, cost_center_id, fiscal_period_id,
       CAST(consolidated_amount AS DECIMAL(19,4)) AS consolidated_amount,
       CAST(COALESCE(elim, 0) AS DECIMAL(19,4)) AS elimination_amount,
       CAST(consolidated_amount - COALESCE(elim, 0) AS DECIMAL(19,4)) AS final_amount, line_count
FROM cells LEFT JOIN e USING (gl_account_id, cost_center_id)
WHERE consolidated_amount <> 0 OR COALESCE(elim, 0) <> 0
"""


def variance_by_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance of the revised plan against the plan at every ancestor, by account type and quarter."""
    t = PlanningTables(spark, data_dir)
    closure = hi.hierarchy_closure(t.cost_center)
    return co.variance_by_hierarchy(t.budget_line, t.gl_account, t.fiscal_period, closure,
                                    PLAN_BUDGET, REVISED_BUDGET)


VARIANCE_BY_HIERARCHY_SQL = _CLOSURE_CTE + """
SELECT w.ancestor_id AS cost_center_id, a.account_type, p.fiscal_year, p.fiscal_quarter,
       CAST(COALESCE(SUM(CASE WHEN l.budget_header_id = 1007 THEN l.original_amount + l.adjusted_amount END), 0) AS DECIMAL(19,4)) AS base_amount,
       CAST(COALESCE(SUM(CASE WHEN l.budget_header_id = 1008 THEN l.original_amount + l.adjusted_amount END), 0) AS DECIMAL(19,4)) AS comparison_amount,
       CAST(COALESCE(SUM(CASE WHEN l.budget_header_id = 1008 THEN l.original_amount + l.adjusted_amount END), 0)
          - COALESCE(SUM(CASE WHEN l.budget_header_id = 1007 THEN l.original_amount + l.adjusted_amount END), 0) AS DECIMAL(19,4)) AS variance
FROM budget_line l JOIN walk w ON w.descendant_id = l.cost_center_id
JOIN gl_account a USING (gl_account_id) JOIN fiscal_period p USING (fiscal_period_id)
WHERE l.budget_header_id IN (1007, 1008)
GROUP BY ALL
"""
