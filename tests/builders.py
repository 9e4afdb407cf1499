"""Small planning tables built row by row for exact test cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from planledger.sources.tables import SCHEMAS

DEFAULTS = {
    "cost_center": {"is_active": True, "allocation_weight": Decimal("1"), "valid_from": dt.datetime(2020, 1, 1)},
    "budget_line": {"adjusted_amount": Decimal("0"), "is_allocated": False,
                    "last_modified_date_time": dt.datetime(2026, 1, 1)},
    "gl_account": {"is_budgetable": True, "is_active": True, "intercompany_flag": False, "account_level": 1},
    "fiscal_period": {"is_closed": False, "is_adjustment_period": False},
}


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A DataFrame with the table's schema; columns not given are defaults or NULL."""
    schema = spark.createDataFrame([], SCHEMAS[table]).schema
    full = []
    for row in rows:
        values = {**DEFAULTS.get(table, {}), **row}
        for f in schema.fields:
            v = values.get(f.name)
            if v is not None and f.dataType.typeName() == "decimal" and not isinstance(v, Decimal):
                values[f.name] = Decimal(str(v))
        full.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def calendar(spark: SparkSession, year: int = 2026, closed_months: tuple[int, ...] = ()) -> DataFrame:
    """Months 1-12 of one fiscal year plus the adjustment period 13."""
    rows = []
    for m in range(1, 14):
        start = dt.date(year, m, 1) if m < 13 else dt.date(year, 12, 31)
        end = (dt.date(year + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)) if m < 13 else dt.date(year, 12, 31)
        rows.append({"fiscal_period_id": year * 100 + m, "fiscal_year": year, "fiscal_quarter": min((m - 1) // 3 + 1, 4),
                     "fiscal_month": m, "period_name": f"FY{year} P{m:02d}" if m < 13 else f"FY{year} ADJ",
                     "period_start_date": start, "period_end_date": end, "is_closed": m in closed_months,
                     "closed_date_time": dt.datetime(year, m if m < 13 else 12, 28) if m in closed_months else None,
                     "is_adjustment_period": m == 13,
                     "created_date_time": dt.datetime(2020, 1, 1), "modified_date_time": dt.datetime(2020, 1, 1)})
    return frame(spark, "fiscal_period", rows)
