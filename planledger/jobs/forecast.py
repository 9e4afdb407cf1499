"""Rolling-forecast reports from the rolling plan (budget 1010) over a folder of planning tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.operators import budgets as bu
from planledger.operators import forecast as fc
from planledger.sources.tables import PlanningTables

ROLLING_BUDGET = 1010
PLAN_2027 = 1011
CONSOLIDATION_SOURCE = 1007
FORECAST_RUN_DATE = dt.date(2026, 11, 30)
GROWTH = 0.03
SEASONAL_GROWTH = 0.06
# Monthly seasonal factors for fiscal months 1-12 used by the seasonal forecast.
SEASONAL_FACTORS = (0.90, 0.92, 0.95, 0.98, 1.00, 1.02, 1.03, 1.04, 1.05, 1.06, 1.10, 0.95)


def _history(spark: SparkSession, data_dir: str, seasonality=None) -> tuple[PlanningTables, DataFrame]:
    t = PlanningTables(spark, data_dir)
    return t, fc.forecast_history(t.budget_line, t.budget_header, t.fiscal_period, ROLLING_BUDGET,
                                  seasonality=seasonality)


def _rows(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    t = PlanningTables(spark, data_dir)
    return fc.forecast(t.budget_line, t.budget_header, t.fiscal_period, ROLLING_BUDGET, **kw)


def forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows of the rolling plan with sequence, decay weight and seasonal factor."""
    _, h = _history(spark, data_dir)
    return h.select("budget_line_item_id", *fc.SERIES, "fiscal_period_id", "seq", "amount", "weight",
                    "seasonal_factor")


_HISTORY_CTE = """
WITH h AS (
  SELECT l.budget_line_item_id, l.gl_account_id, l.cost_center_id, l.fiscal_period_id, p.fiscal_year, p.fiscal_month,
         CAST(l.original_amount + l.adjusted_amount AS DOUBLE) AS amount,
         CAST(ROW_NUMBER() OVER (PARTITION BY l.gl_account_id, l.cost_center_id
                                 ORDER BY p.fiscal_year, p.fiscal_month, l.budget_line_item_id) AS INTEGER) AS seq
  FROM budget_line l JOIN fiscal_period p USING (fiscal_period_id)
  WHERE l.budget_header_id = 1010
    AND p.fiscal_year >= (SELECT fiscal_year - 1 FROM budget_header WHERE budget_header_id = 1010)),
hw AS (SELECT *, pow(0.9, 12 - seq) AS weight FROM h),
t AS (
  SELECT *, COUNT(*) OVER s AS n_all, SUM(seq) OVER s AS sx, SUM(amount) OVER s AS sy,
         SUM(seq * amount) OVER s AS sxy, SUM(seq * seq) OVER s AS sxx
  FROM hw WINDOW s AS (PARTITION BY gl_account_id, cost_center_id)),
tr AS (
  SELECT *,
    CASE WHEN seq > 1 AND seq * sxx - sx * sx <> 0 THEN (seq * sxy - sx * sy) / (seq * sxx - sx * sx) ELSE 0 END AS trend,
    CASE WHEN n_all > 1 AND n_all * sxx - sx * sx <> 0 THEN (n_all * sxy - sx * sy) / (n_all * sxx - sx * sx) ELSE 0 END AS ols_slope
  FROM t),
b AS (
  SELECT gl_account_id, cost_center_id, CAST(COUNT(*) AS INTEGER) AS n,
         SUM(amount * weight) / SUM(weight) AS weighted_average, AVG(trend) AS avg_trend,
         ANY_VALUE(ols_slope) AS ols_slope, stddev_samp(amount) AS std_dev
  FROM tr GROUP BY ALL),
f AS (
  SELECT fiscal_period_id, fiscal_year, fiscal_quarter, fiscal_month, period_name,
         CAST(ROW_NUMBER() OVER (ORDER BY fiscal_period_id) AS INTEGER) AS horizon
  FROM fiscal_period WHERE NOT is_closed AND fiscal_period_id > (SELECT MAX(fiscal_period_id) FROM h)
  QUALIFY horizon <= 12),
g AS (SELECT * FROM b CROSS JOIN f)
"""

FORECAST_HISTORY_SQL = _HISTORY_CTE + """
SELECT budget_line_item_id, gl_account_id, cost_center_id, fiscal_period_id, seq, amount, weight,
       1.0 AS seasonal_factor FROM hw
"""


def series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages, lags, cyclical change and residual per history row."""
    _, h = _history(spark, data_dir)
    return fc.series_features(h).select("budget_line_item_id", "seq", "ma3", "ma6", "ma12", "lag1", "lag12",
                                        "cyclical", "residual")


SERIES_FEATURES_SQL = _HISTORY_CTE + """,
x AS (
  SELECT budget_line_item_id, seq, amount,
    AVG(amount) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma3,
    AVG(amount) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ma6,
    AVG(amount) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS ma12,
    COALESCE(LAG(amount, 1) OVER w, 0) AS lag1,
    LAG(amount, 12) OVER w AS lag12
  FROM hw WINDOW w AS (PARTITION BY gl_account_id, cost_center_id ORDER BY seq))
SELECT budget_line_item_id, seq, ma3, ma6, ma12, lag1, lag12,
       CASE WHEN lag12 IS NOT NULL AND lag12 <> 0 THEN (amount - lag12) / lag12 ELSE 0 END AS cyclical,
       amount - ma12 AS residual
FROM x
"""


def series_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated median and 95% / 5% percentiles of amount per history series."""
    _, h = _history(spark, data_dir)
    return fc.series_percentiles(h, 0.95)


SERIES_PERCENTILES_SQL = _HISTORY_CTE + """
SELECT gl_account_id, cost_center_id, quantile_cont(amount, 0.5) AS median_amount,
       quantile_cont(amount, 0.95) AS upper_percentile, quantile_cont(amount, 0.05) AS lower_percentile
FROM hw GROUP BY ALL
"""


def series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running-count trend per history row and the least-squares slope of its series."""
    _, h = _history(spark, data_dir)
    return fc.series_trend(h).select("budget_line_item_id", *fc.SERIES, "seq", "trend", "ols_slope")


SERIES_TREND_SQL = _HISTORY_CTE + """
SELECT budget_line_item_id, gl_account_id, cost_center_id, seq, trend, ols_slope FROM tr
"""


def baseline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series n, weighted average, mean trend and sample deviation."""
    _, h = _history(spark, data_dir)
    return fc.baseline_stats(fc.series_trend(h)).select(*fc.SERIES, "n", "weighted_average", "avg_trend",
                                                        "std_dev")


BASELINE_STATS_SQL = _HISTORY_CTE + """
SELECT gl_account_id, cost_center_id, n, weighted_average, avg_trend, std_dev FROM b
"""


def rolling_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted-average rolling forecast (3% growth) for the next 12 open periods."""
    return _rows(spark, data_dir, method="WEIGHTED_AVERAGE", growth=GROWTH).select(*fc.FORECAST_COLUMNS)


ROLLING_FORECAST_SQL = _HISTORY_CTE + """
SELECT gl_account_id, cost_center_id, fiscal_period_id, horizon,
       weighted_average * pow(1.03, horizon) AS forecast_amount,
       weighted_average - 1.96 * std_dev * sqrt(horizon) AS lower_bound,
       weighted_average + 1.96 * std_dev * sqrt(horizon) AS upper_bound
FROM g
"""


def forecast_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear-trend forecast using the mean running trend."""
    return _rows(spark, data_dir, method="LINEAR_TREND").select(*fc.FORECAST_COLUMNS)


FORECAST_LINEAR_TREND_SQL = _HISTORY_CTE + """
SELECT gl_account_id, cost_center_id, fiscal_period_id, horizon,
       weighted_average + avg_trend * (n + horizon) AS forecast_amount,
       0.8 * weighted_average AS lower_bound, 1.2 * weighted_average AS upper_bound
FROM g
"""


def forecast_linear_trend_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear-trend forecast using each series' least-squares slope."""
    return _rows(spark, data_dir, method="LINEAR_TREND", trend="ols").select(*fc.FORECAST_COLUMNS)


FORECAST_LINEAR_TREND_OLS_SQL = _HISTORY_CTE + """
SELECT gl_account_id, cost_center_id, fiscal_period_id, horizon,
       weighted_average + ols_slope * (n + horizon) AS forecast_amount,
       0.8 * weighted_average AS lower_bound, 1.2 * weighted_average AS upper_bound
FROM g
"""


def forecast_exponential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential-growth forecast with the default 2% growth."""
    return _rows(spark, data_dir, method="EXPONENTIAL").select(*fc.FORECAST_COLUMNS)


FORECAST_EXPONENTIAL_SQL = _HISTORY_CTE + """
SELECT gl_account_id, cost_center_id, fiscal_period_id, horizon,
       weighted_average * pow(1.02, horizon) AS forecast_amount,
       0.8 * weighted_average AS lower_bound, 1.2 * weighted_average AS upper_bound
FROM g
"""


def forecast_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal forecast with monthly factors and 6% annual growth."""
    return _rows(spark, data_dir, method="SEASONAL", growth=SEASONAL_GROWTH,
                 seasonality=SEASONAL_FACTORS).select(*fc.FORECAST_COLUMNS)


FORECAST_SEASONAL_SQL = _HISTORY_CTE + """
SELECT gl_account_id, cost_center_id, fiscal_period_id, horizon,
       weighted_average * ([0.90, 0.92, 0.95, 0.98, 1.00, 1.02, 1.03, 1.04, 1.05, 1.06, 1.10, 0.95][fiscal_month])
         * (1 + 0.06 * horizon / 12) AS forecast_amount,
       0.8 * weighted_average AS lower_bound, 1.2 * weighted_average AS upper_bound
FROM g
"""


def forecast_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted-average forecast with one row per series and one column per forecast period name."""
    t, h = _history(spark, data_dir)
    future = fc.future_periods(h, t.fiscal_period, 12)
    names = [r["period_name"] for r in future.select("period_name").collect()]  # at most 12 column names
    rows = _rows(spark, data_dir, method="WEIGHTED_AVERAGE", growth=GROWTH)
    return fc.forecast_pivot(rows, names)


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted-average forecast and bounds by account type, fiscal year and quarter."""
    t = PlanningTables(spark, data_dir)
    rows = _rows(spark, data_dir, method="WEIGHTED_AVERAGE", growth=GROWTH)
    return fc.forecast_summary(rows, t.gl_account)


FORECAST_SUMMARY_SQL = _HISTORY_CTE + """
SELECT a.account_type, g.fiscal_year, g.fiscal_quarter,
       SUM(weighted_average * pow(1.03, horizon)) AS forecast_total,
       SUM(weighted_average - 1.96 * std_dev * sqrt(horizon)) AS lower_total,
       SUM(weighted_average + 1.96 * std_dev * sqrt(horizon)) AS upper_total,
       COUNT(*) AS row_count
FROM g JOIN gl_account a USING (gl_account_id)
GROUP BY ALL
"""


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run metrics of the weighted-average forecast."""
    _, h = _history(spark, data_dir)
    rows = _rows(spark, data_dir, method="WEIGHTED_AVERAGE", growth=GROWTH)
    return fc.forecast_metrics(fc.series_features(h), rows)


FORECAST_METRICS_SQL = _HISTORY_CTE + """,
x AS (SELECT amount - AVG(amount) OVER (PARTITION BY gl_account_id, cost_center_id ORDER BY seq
                                        ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS residual, amount FROM hw)
SELECT (SELECT COUNT(*) FROM hw) AS history_points, (SELECT COUNT(*) FROM g) AS forecast_points,
       (SELECT COUNT(*) FROM b) AS series_count, (SELECT AVG(abs(residual)) FROM x) AS mean_abs_residual,
       (SELECT stddev_samp(amount) FROM hw) AS overall_std_dev
"""


def forecast_vs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted-average forecast against the 2027 plan (budget 1011) per cell."""
    t = PlanningTables(spark, data_dir)
    rows = _rows(spark, data_dir, method="WEIGHTED_AVERAGE", growth=GROWTH)
    return fc.forecast_vs_plan(rows, t.budget_line, PLAN_2027)


FORECAST_VS_PLAN_SQL = _HISTORY_CTE + """,
fr AS (SELECT gl_account_id, cost_center_id, fiscal_period_id, weighted_average * pow(1.03, horizon) AS fa FROM g),
pl AS (SELECT gl_account_id, cost_center_id, fiscal_period_id, CAST(SUM(original_amount + adjusted_amount) AS DOUBLE) AS pa
       FROM budget_line WHERE budget_header_id = 1011 AND fiscal_period_id IN (SELECT fiscal_period_id FROM f)
       GROUP BY ALL)
SELECT COALESCE(fr.gl_account_id, pl.gl_account_id) AS gl_account_id,
       COALESCE(fr.cost_center_id, pl.cost_center_id) AS cost_center_id,
       COALESCE(fr.fiscal_period_id, pl.fiscal_period_id) AS fiscal_period_id,
       COALESCE(fa, 0) AS forecast_amount, COALESCE(pa, 0) AS plan_amount, COALESCE(pa, 0) - COALESCE(fa, 0) AS gap
FROM fr FULL JOIN pl ON fr.gl_account_id = pl.gl_account_id AND fr.cost_center_id = pl.cost_center_id
  AND fr.fiscal_period_id = pl.fiscal_period_id
"""


def derive_budget_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived DRAFT headers for consolidating the plan and forecasting from the rolling plan on 2026-11-30."""
    t, h = _history(spark, data_dir)
    end = fc.future_periods(h, t.fiscal_period, 12).agg(F.max("fiscal_period_id").alias("end_period_id"))
    cons = bu.derive_consolidated_header(t.budget_header, CONSOLIDATION_SOURCE)
    fcst = bu.derive_forecast_header(t.budget_header, ROLLING_BUDGET, FORECAST_RUN_DATE, end)
    return cons.unionByName(fcst)


def purge_derived_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget lines that remain once consolidated and forecast budgets are removed."""
    t = PlanningTables(spark, data_dir)
    _, lines = bu.purge_derived(t.budget_header, t.budget_line)
    return lines.select("budget_line_item_id", "budget_header_id")


PURGE_DERIVED_BUDGETS_SQL = """
SELECT budget_line_item_id, budget_header_id FROM budget_line
WHERE budget_header_id NOT IN (SELECT budget_header_id FROM budget_header
                               WHERE budget_type = 'CONSOLIDATED' OR budget_code LIKE '%\\_FORECAST\\_%' ESCAPE '\\')
"""


DERIVE_BUDGET_HEADERS_SQL = _HISTORY_CTE + """
SELECT 'CONSOLIDATED' AS kind, budget_code || '_CONSOL' AS budget_code, budget_name || ' - Consolidated' AS budget_name,
       'CONSOLIDATED' AS budget_type, scenario_type, fiscal_year, start_period_id, end_period_id,
       budget_header_id AS base_budget_header_id, 'DRAFT' AS status_code, version_number + 1 AS version_number
FROM budget_header WHERE budget_header_id = 1007
UNION ALL
SELECT 'FORECAST', budget_code || '_FORECAST_20261130', budget_name || ' - Rolling Forecast', 'ROLLING', 'FORECAST',
       fiscal_year, start_period_id, (SELECT MAX(fiscal_period_id) FROM f), budget_header_id, 'DRAFT', 1
FROM budget_header WHERE budget_header_id = 1010
"""


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which method would have forecast the rolling plan's 2026 amounts best from 2025, per account type."""
    t = PlanningTables(spark, data_dir)
    return fc.forecast_backtest(t.budget_line, t.budget_header, t.fiscal_period, t.gl_account, ROLLING_BUDGET, 2026, {
        "WEIGHTED_AVERAGE": {"growth": GROWTH}, "LINEAR_TREND": {}, "EXPONENTIAL": {},
        "SEASONAL": {"growth": SEASONAL_GROWTH, "seasonality": SEASONAL_FACTORS}})


FORECAST_BACKTEST_SQL = _HISTORY_CTE.replace(
    "AND p.fiscal_year >= (SELECT fiscal_year - 1 FROM budget_header WHERE budget_header_id = 1010)",
    "AND p.fiscal_year = 2025") + """,
m AS (SELECT fiscal_period_id, fiscal_month AS h FROM fiscal_period WHERE fiscal_year = 2026 AND fiscal_month <= 12),
act AS (
  SELECT gl_account_id, cost_center_id, fiscal_period_id, h,
         CAST(SUM(original_amount + adjusted_amount) AS DOUBLE) AS actual
  FROM budget_line JOIN m USING (fiscal_period_id) WHERE budget_header_id = 1010 GROUP BY ALL),
c AS (SELECT b.*, act.h, act.actual, a.account_type
      FROM b JOIN act USING (gl_account_id, cost_center_id) JOIN gl_account a USING (gl_account_id)),
r AS (
  SELECT 'WEIGHTED_AVERAGE' AS method, account_type, actual, weighted_average * pow(1.03, h) - actual AS error FROM c
  UNION ALL SELECT 'LINEAR_TREND', account_type, actual, weighted_average + avg_trend * (n + h) - actual FROM c
  UNION ALL SELECT 'EXPONENTIAL', account_type, actual, weighted_average * pow(1.02, h) - actual FROM c
  UNION ALL SELECT 'SEASONAL', account_type, actual, weighted_average * (1 + 0.06 * h / 12)
    * [0.90, 0.92, 0.95, 0.98, 1.00, 1.02, 1.03, 1.04, 1.05, 1.06, 1.10, 0.95][h] - actual FROM c),
s AS (
  SELECT method, account_type, COUNT(*) AS cell_count, AVG(abs(error)) AS mean_abs_error, AVG(error) AS mean_error,
         CASE WHEN SUM(abs(actual)) <> 0 THEN SUM(abs(error)) / SUM(abs(actual)) END AS error_ratio
  FROM r WHERE error IS NOT NULL GROUP BY ALL)
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY account_type ORDER BY mean_abs_error, method) AS INTEGER) AS error_rank FROM s
"""
