"""Post a rolling forecast as a new budget."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.ids import number_rows
from planledger.functions.money import MONEY
from planledger.functions.text import ntz
from planledger.operators import budgets as bu
from planledger.operators import forecast as fc
from planledger.plans.store import PlanningStore


@dataclass
class ForecastOutcome:
    budget_header_id: int
    rows: DataFrame
    posted_lines: int
    metrics: dict


def rolling_forecast(store: PlanningStore, base_id: int, run_date: dt.date, method: str = "WEIGHTED_AVERAGE",
                     growth: float | None = None, seasonality: Sequence[float] | None = None,
                     historical_periods: int = 12, forecast_periods: int = 12, trend: str = "running",
                     output: str = "DETAIL", dry_run: bool = False) -> ForecastOutcome:
    """Forecast the base budget, create the DRAFT forecast header and post non-NULL forecasts as its lines.

    Lines are rounded to 4 decimals and stamped source system FORECAST.
    ``output`` picks the returned rows: DETAIL (one per series and period),
    SUMMARY (by account type, year and quarter) or PIVOT (a column per period).
    The run metrics (points, series, residual and deviation) are returned as
    a JSON-ready dict.
    """
    headers, periods = store.read("budget_header"), store.read("fiscal_period")
    lines = store.read("budget_line")
    history = fc.forecast_history(lines, headers, periods, base_id, historical_periods, seasonality)
    base = fc.baseline_stats(fc.series_trend(history))
    future = fc.future_periods(history, periods, forecast_periods)
    rows = fc.forecast_amounts(fc.forecast_grid(base, future), method, growth, seasonality, trend).persist()
    metrics_row = fc.forecast_metrics(fc.series_features(history), rows).collect()[0].asDict()
    metrics = {"method": method, "growth": growth, "historical_periods": historical_periods,
               "forecast_periods": forecast_periods, **metrics_row}
    if output == "SUMMARY":
        shown = fc.forecast_summary(rows, store.read("gl_account"))
    elif output == "PIVOT":
        names = [r["period_name"] for r in future.select("period_name").collect()]  # at most forecast_periods
        shown = fc.forecast_pivot(rows, names)
    else:
        shown = rows.select(*fc.FORECAST_COLUMNS)
    new_id = int(headers.agg(F.max("budget_header_id")).collect()[0][0] or 0) + 1
    if dry_run:
        return ForecastOutcome(new_id, shown, 0, metrics)
    first = lines.agg(F.max("budget_line_item_id")).collect()[0][0] or 0
    ts = ntz(dt.datetime.combine(run_date, dt.time()))
    posted = number_rows(rows.filter(F.col("forecast_amount").isNotNull()),
                         ["gl_account_id", "cost_center_id", "fiscal_period_id"], name="_n")
    new_lines = posted.select(
        (F.col("_n") + F.lit(int(first))).cast("long").alias("budget_line_item_id"),
        F.lit(new_id).cast("long").alias("budget_header_id"), "gl_account_id", "cost_center_id", "fiscal_period_id",
        F.round(F.col("forecast_amount"), 4).cast(MONEY).alias("original_amount"),
        F.lit(0).cast(MONEY).alias("adjusted_amount"), F.lit("FORECAST").alias("source_system"),
        F.lit(f"FORECAST OF {base_id} BY {method}").alias("source_reference"),
        F.lit(False).alias("is_allocated"), ts.alias("last_modified_date_time"))
    end = future.agg(F.max("fiscal_period_id").alias("end_period_id"))
    header = (bu.derive_forecast_header(headers, base_id, run_date, end).drop("kind")
              .withColumns({"budget_header_id": F.lit(new_id).cast("long"), "created_date_time": ts,
                            "modified_date_time": ts,
                            "extended_properties": F.lit(json.dumps(metrics, default=str))}))
    store.replace_slices(store.conform("budget_line", new_lines))
    store.append("budget_header", store.conform("budget_header", header))
    count = store.read("budget_line").filter(F.col("budget_header_id") == new_id).count()
    rows.unpersist()
    return ForecastOutcome(new_id, shown, count, metrics)
