"""Budget headers derived from a source budget, and purging derived budgets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_COLUMNS = ["budget_code", "budget_name", "budget_type", "scenario_type", "fiscal_year",
                  "start_period_id", "end_period_id", "base_budget_header_id", "status_code", "version_number"]


def derive_consolidated_header(headers: DataFrame, source_id: int) -> DataFrame:
    """DRAFT CONSOLIDATED child of a budget: code + '_CONSOL', next version, same periods."""
    return (headers.filter(F.col("budget_header_id") == source_id)
            .select(F.lit("CONSOLIDATED").alias("kind"),
                    F.concat(F.col("budget_code"), F.lit("_CONSOL")).alias("budget_code"),
                    F.concat(F.col("budget_name"), F.lit(" - Consolidated")).alias("budget_name"),
                    F.lit("CONSOLIDATED").alias("budget_type"), "scenario_type", "fiscal_year",
                    "start_period_id", "end_period_id",
                    F.col("budget_header_id").alias("base_budget_header_id"),
                    F.lit("DRAFT").alias("status_code"),
                    (F.col("version_number") + 1).cast("int").alias("version_number")))


def derive_forecast_header(headers: DataFrame, source_id: int, run_date: dt.date,
                           end_period: DataFrame) -> DataFrame:
    """DRAFT ROLLING forecast child: code + '_FORECAST_yyyyMMdd', version 1, ending at the last forecast period.

    ``end_period`` is a one-row DataFrame with column end_period_id.
    """
    stamp = run_date.strftime("%Y%m%d")
    return (headers.filter(F.col("budget_header_id") == source_id)
            .crossJoin(F.broadcast(end_period.select(F.col("end_period_id").alias("_end"))))
            .select(F.lit("FORECAST").alias("kind"),
                    F.concat(F.col("budget_code"), F.lit(f"_FORECAST_{stamp}")).alias("budget_code"),
                    F.concat(F.col("budget_name"), F.lit(" - Rolling Forecast")).alias("budget_name"),
                    F.lit("ROLLING").alias("budget_type"), F.lit("FORECAST").alias("scenario_type"),
                    "fiscal_year", "start_period_id", F.col("_end").cast("long").alias("end_period_id"),
                    F.col("budget_header_id").alias("base_budget_header_id"),
                    F.lit("DRAFT").alias("status_code"), F.lit(1).cast("int").alias("version_number")))


def is_derived() -> Column:
    """A derived budget: CONSOLIDATED, or a code containing '_FORECAST_'."""
    return (F.col("budget_type") == "CONSOLIDATED") | F.col("budget_code").contains("_FORECAST_")


def purge_derived(headers: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headers and lines without derived budgets (and without those budgets' lines)."""
    derived = headers.filter(is_derived()).select("budget_header_id")
    kept_headers = headers.filter(~is_derived())
    kept_lines = lines.join(F.broadcast(derived), "budget_header_id", "left_anti")
    return kept_headers, kept_lines
