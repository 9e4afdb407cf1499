"""Checks that have no SQL statement: quantile rank error, sample size, CSV parsing against Python's csv."""

from __future__ import annotations

import csv
import decimal
import math
import re

import duckdb
import pytest

from planledger.jobs import reporting
from planledger.sources.tables import table_path


def test_approx_quantiles_are_within_one_percent_in_rank(spark, mid_dir):
    got = {(r.budget_header_id, r.account_type): r for r in reporting.approx_amount_quantiles(spark, mid_dir).collect()}
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT l.budget_header_id, a.account_type, list(l.original_amount + l.adjusted_amount ORDER BY 1) AS v
        FROM read_parquet('{table_path(mid_dir, "budget_line")}') l
        JOIN read_parquet('{table_path(mid_dir, "gl_account")}') a USING (gl_account_id) GROUP BY ALL""").fetchall()
    assert len(rows) == len(got)
    for budget, kind, values in rows:
        values = sorted(values)
        n = len(values)
        r = got[(budget, kind)]
        assert r.line_count == n
        for p, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for v in values if v < q)
            hi = sum(1 for v in values if v <= q)
            target = p * n
            # Some rank holding the value lies within 1% of n of the exact rank.
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_monetary_unit_sample_size_is_within_four_deviations(spark, mid_dir):
    rows = reporting.monetary_unit_sample(spark, mid_dir).collect()
    con = duckdb.connect()
    amounts = [a for (a,) in con.execute(f"""SELECT original_amount + adjusted_amount FROM
        read_parquet('{table_path(mid_dir, "budget_line")}') WHERE budget_header_id = 1007""").fetchall()]
    big = sum(1 for a in amounts if abs(a) >= 250000)
    probs = [float(abs(a)) / 250000 for a in amounts if a != 0 and abs(a) < 250000]
    expected, var = sum(probs), sum(p * (1 - p) for p in probs)
    small = sum(1 for r in rows if abs(r.final_amount) < 250000)
    assert sum(1 for r in rows if abs(r.final_amount) >= 250000) == big
    assert abs(small - expected) <= 4 * math.sqrt(var) + 1
    assert all(r.final_amount != 0 for r in rows)
    again = {r.budget_line_item_id for r in reporting.monetary_unit_sample(spark, mid_dir).collect()}
    assert again == {r.budget_line_item_id for r in rows}


def test_reading_csv_files_numbers_lines_per_file(spark, work_dir):
    import os as _os
    from planledger.sources.upload import parse_upload_lines, read_upload_files
    header = "AccountNumber,CostCenterCode,FiscalYear,FiscalMonth,OriginalAmount,AdjustedAmount,SpreadMethodCode,Notes"
    # Made-up upload files for the test.
    files = {"a.csv": ["\ufeff" + header, '6110,NA-1,2026,3,10.50,,EVEN,"x, ""y"""', "", "bad,line"],
             "b.csv": [header, "6110,NA-2,2026,4,1,2,,\r"]}
    folder = _os.path.join(work_dir, "uploads")
    _os.makedirs(folder)
    for name, rows in files.items():
        with open(_os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(rows))
    lines = read_upload_files(spark, folder)
    got = {(r.file_name, r.line_number): r.line_text for r in lines.collect()}
    assert got[("a.csv", 2)].startswith("6110,NA-1") and got[("b.csv", 2)].startswith("6110,NA-2")
    parsed = {(r.file_name, r.line_number): r for r in parse_upload_lines(lines).collect()}
    assert set(parsed) == {("a.csv", 2), ("a.csv", 4), ("b.csv", 2)}
    assert parsed[("a.csv", 2)].notes == 'x, "y"' and parsed[("a.csv", 4)].is_malformed
    assert parsed[("b.csv", 2)].adjusted_amount == decimal.Decimal("2")
    swapped = ["cost_center_code", "account_number", "fiscal_year", "fiscal_month", "original_amount",
               "adjusted_amount", "spread_method_code", "notes"]
    row = {(r.file_name, r.line_number): r for r in parse_upload_lines(lines, swapped).collect()}[("b.csv", 2)]
    assert (row.account_number, row.cost_center_code) == ("NA-2", "6110")
