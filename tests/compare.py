"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

PLANNING_TABLES = ("fiscal_period", "gl_account", "budget_header", "close_request", "cost_center",
                   "cost_center_change", "budget_line", "allocation_rule", "journal", "journal_line",
                   "budget_staging", "budget_upload", "intercompany_partner", "lineitem", "part", "supplier")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in PLANNING_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value, places: int):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        value = round(value, places) + 0.0
        return int(value) if value.is_integer() else value
    if isinstance(value, decimal.Decimal):
        return _norm(float(value), 10)
    if isinstance(value, np.generic):
        return _norm(value.item(), places)
    if isinstance(value, np.ndarray):
        return tuple(_norm(v, places) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, datetime.date):
        return datetime.datetime(value.year, value.month, value.day)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item(), places)
    return value


def rows_of(frame: pd.DataFrame, columns: list[str], places: int) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, places) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, sql: str, data_dir: str, places: int = 6, rel: float = 1e-9):
    """The Spark DataFrame and the SQL return the same bag of rows (columns by name)."""
    expected = duckdb_result(sql, data_dir)
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    a = rows_of(got, columns, places)
    b = rows_of(expected, columns, places)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            for u, v in zip(x, y):
                if isinstance(u, float) and isinstance(v, float):
                    assert math.isclose(u, v, rel_tol=rel, abs_tol=10 ** -places), (x, y)
                else:
                    assert u == v, (x, y)
