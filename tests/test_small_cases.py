"""Small exact cases: hand-built tables whose expected results are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import calendar, frame
from planledger.functions.money import round_at
from planledger.operators import consolidation as co
from planledger.operators import forecast as fc
from planledger.operators import hierarchy as hi
from planledger.operators import reporting as rep

D = Decimal


@pytest.fixture(scope="module")
def company(spark):
    rows = [(1, None, "Company"), (2, 1, "Finance"), (3, 1, "HR"), (4, 2, "Payroll"), (5, 3, "Recruiting")]
    return frame(spark, "cost_center", [{"cost_center_id": i, "parent_cost_center_id": p, "cost_center_name": n,
                                         "cost_center_code": f"CC00{i}"} for i, p, n in rows])


def test_tree_levels_leaves_closure_and_paths(spark, company):
    flat = {r.cost_center_id: r for r in hi.flatten_hierarchy(company).collect()}
    assert {k: v.level for k, v in flat.items()} == {1: 0, 2: 1, 3: 1, 4: 2, 5: 2}
    assert sorted(k for k, v in flat.items() if v.is_leaf) == [4, 5]
    assert hi.hierarchy_closure(company).count() == 11
    ids = spark.createDataFrame([(1,), (4,), (5,), (999,)], "cost_center_id bigint")
    paths = {r.cost_center_id: r.path for r in hi.hierarchy_path(company, ids).collect()}
    assert paths == {1: "Company", 4: "Company > Finance > Payroll", 5: "Company > HR > Recruiting", 999: None}


def test_closure_on_a_cycle_and_below_it(spark):
    cc = frame(spark, "cost_center", [{"cost_center_id": 7, "parent_cost_center_id": 8, "cost_center_name": "a"},
                                      {"cost_center_id": 8, "parent_cost_center_id": 7, "cost_center_name": "b"},
                                      {"cost_center_id": 9, "parent_cost_center_id": 7, "cost_center_name": "c"},
                                      {"cost_center_id": 10, "parent_cost_center_id": 404, "cost_center_name": "d"}])
    pairs = {(r.ancestor_id, r.descendant_id): r.distance for r in hi.hierarchy_closure(cc).collect()}
    assert pairs == {(7, 7): 0, (8, 8): 0, (9, 9): 0, (10, 10): 0, (8, 7): 1, (7, 8): 1, (7, 9): 1, (8, 9): 2}
    faults = {(r.cost_center_id, r.problem) for r in hi.hierarchy_integrity(cc).collect()}
    assert faults == {(7, "CYCLE"), (8, "CYCLE"), (7, "UNREACHABLE"), (8, "UNREACHABLE"), (9, "UNREACHABLE"),
                      (10, "ORPHAN_PARENT"), (10, "UNREACHABLE")}


def test_deep_chain_is_pruned_at_ten_levels_and_flagged(spark):
    rows = [{"cost_center_id": i, "parent_cost_center_id": i - 1 if i > 0 else None, "cost_center_name": f"n{i}",
             "allocation_weight": D("0.5")} for i in range(14)]
    cc = frame(spark, "cost_center", rows)
    tree = hi.explode_hierarchy(cc, dt.date(2026, 12, 31), max_depth=10).collect()
    assert sorted(r.level for r in tree) == list(range(11))
    deepest = max(tree, key=lambda r: r.level)
    assert deepest.cumulative_weight == D("0.0004882813")  # 0.5^11 rounded to 10 places at the last level
    too_deep = {r.cost_center_id for r in hi.hierarchy_integrity(cc).collect() if r.problem == "TOO_DEEP"}
    assert too_deep == {11, 12, 13}


def test_inactive_node_prunes_its_subtree(spark, company):
    cc = company.withColumn("is_active", F.col("cost_center_id") != 2)
    ids = {r.cost_center_id for r in hi.explode_hierarchy(cc, dt.date(2026, 12, 31)).collect()}
    assert ids == {1, 3, 5}


@pytest.fixture(scope="module")
def seed(spark):
    """Budget 10000: cost centers 100 (root) and 110, 120, 130 with weights 10, 30, 60."""
    cc = frame(spark, "cost_center", [
        {"cost_center_id": 100, "cost_center_code": "CC100", "cost_center_name": "Corporate", "allocation_weight": 1},
        {"cost_center_id": 110, "parent_cost_center_id": 100, "cost_center_code": "CC110", "cost_center_name": "Finance",
         "allocation_weight": 10},
        {"cost_center_id": 120, "parent_cost_center_id": 100, "cost_center_code": "CC120", "cost_center_name": "HR",
         "allocation_weight": 30},
        {"cost_center_id": 130, "parent_cost_center_id": 100, "cost_center_code": "CC130", "cost_center_name": "IT",
         "allocation_weight": 60}])
    accounts = frame(spark, "gl_account", [
        {"gl_account_id": 1000, "account_number": "4000", "account_type": "R"},
        {"gl_account_id": 2000, "account_number": "5000", "account_type": "X"}])
    amounts = [(100, 100, 50), (110, 200, 150), (120, 300, 250), (130, 400, 550)]
    lines = []
    for i, (cc_id, rev, exp) in enumerate(amounts):
        lines.append({"budget_line_item_id": i + 1, "budget_header_id": 10000, "gl_account_id": 1000,
                      "cost_center_id": cc_id, "fiscal_period_id": 202601, "original_amount": rev})
        lines.append({"budget_line_item_id": i + 5, "budget_header_id": 10000, "gl_account_id": 2000,
                      "cost_center_id": cc_id, "fiscal_period_id": 202601, "original_amount": exp})
    return cc, accounts, frame(spark, "budget_line", lines)


def _rule(rid, basis, source, targets, **kw):
    spec = "[" + ",".join(f'{{"CostCenterID":{t}}}' for t in targets) + "]"
    return {"allocation_rule_id": rid, "rule_code": f"R{rid}", "rule_name": f"rule {rid}", "rule_type": "DIRECT",
            "allocation_method": "PERCENT", "source_cost_center_id": source, "target_specification": spec,
            "allocation_basis": basis, "rounding_method": "NEAREST", "rounding_precision": 2,
            "execution_sequence": 100, "effective_from_date": dt.date(2020, 1, 1), "is_active": True, **kw}


def test_rounding_methods_at_two_places(spark):
    values = spark.createDataFrame([(D("100.01"),), (D("-100.01"),)], "a decimal(19,4)")
    product = F.col("a") * F.lit(D("0.333333")).cast("decimal(8,6)")

    def rounded(method):
        return sorted(r[0] for r in values.select(round_at(product, F.lit(2), F.lit(method))).collect())

    assert rounded("UP") == [D("-33.33"), D("33.34")]
    assert rounded("DOWN") == [D("-33.34"), D("33.33")]
    assert rounded("NEAREST") == [D("-33.34"), D("33.34")]
    assert rounded("NONE") == [D("-33.34"), D("33.34")]


def test_rollup_and_netting(spark, seed):
    cc, accounts, lines = seed
    closure = hi.hierarchy_closure(cc)
    rolled = {(r.gl_account_id, r.cost_center_id): r for r in co.consolidate_rollup(lines, accounts, closure).collect()}
    assert len(rolled) == 8
    assert rolled[(1000, 100)].consolidated_amount == D("1000") and rolled[(1000, 100)].line_count == 4
    assert rolled[(2000, 100)].consolidated_amount == D("1000")
    ic_accounts = frame(spark, "gl_account", [{"gl_account_id": 1810, "account_number": "1810", "account_type": "A",
                                               "intercompany_flag": True}])
    ic_lines = frame(spark, "budget_line", [
        {"budget_line_item_id": 1, "budget_header_id": 1, "gl_account_id": 1810, "cost_center_id": 110,
         "fiscal_period_id": 202601, "original_amount": 100},
        {"budget_line_item_id": 2, "budget_header_id": 1, "gl_account_id": 1810, "cost_center_id": 120,
         "fiscal_period_id": 202601, "original_amount": -80}])
    out = {r.cost_center_id: r for r in co.consolidate_rollup(ic_lines, ic_accounts, closure).collect()}
    assert (out[100].consolidated_amount, out[100].elimination_amount, out[100].final_amount) == \
        (D("20"), D("80"), D("-60"))
    assert out[110].elimination_amount == 0 and out[120].final_amount == D("-80")


def test_adjacent_offsets_pair_first_third_and_so_on(spark):
    accounts = frame(spark, "gl_account", [{"gl_account_id": 1810, "account_number": "1810", "account_type": "A",
                                            "intercompany_flag": True}])
    amounts = [5, -5, 5, -5, 0, 0, 7, 3, -3]
    lines = frame(spark, "budget_line", [
        {"budget_line_item_id": 100 + i, "budget_header_id": 1, "gl_account_id": 1810, "cost_center_id": 10,
         "fiscal_period_id": 202601 + i, "original_amount": a} for i, a in enumerate(amounts)])
    pairs = sorted((r.first_seq, r.second_seq) for r in co.eliminate_adjacent(lines, accounts).collect())
    assert pairs == [(1, 2), (3, 4), (8, 9)]


def test_variance_cases(spark):
    def line(i, budget, cell, amount):
        return {"budget_line_item_id": i, "budget_header_id": budget, "gl_account_id": 1, "cost_center_id": cell,
                "fiscal_period_id": 202601, "original_amount": amount}
    lines = frame(spark, "budget_line", [line(1, 1, 1, 100), line(2, 2, 1, 250), line(3, 1, 2, 0), line(4, 2, 2, 40),
                                         line(5, 1, 3, -100), line(6, 2, 3, -50), line(7, 1, 4, 80)])
    got = {r.cost_center_id: (r.variance, r.variance_pct, r.flagged)
           for r in rep.budget_variance(lines, 1, 2).collect()}
    assert got == {1: (D("150"), 150.0, True), 2: (D("40"), None, False), 3: (D("50"), -50.0, False),
                   4: (D("-80"), -100.0, False)}
    swapped = {r.cost_center_id: r.variance for r in rep.budget_variance(lines, 2, 1).collect()}
    assert all(swapped[k] == -v[0] for k, v in got.items())


def test_forecast_series_statistics_and_methods(spark):
    periods = calendar(spark, 2025).unionByName(calendar(spark, 2026))
    headers = frame(spark, "budget_header", [{"budget_header_id": 1, "budget_code": "B", "budget_name": "B",
                                              "budget_type": "ROLLING", "scenario_type": "BASE", "fiscal_year": 2026,
                                              "start_period_id": 202501, "end_period_id": 202612,
                                              "status_code": "APPROVED", "version_number": 1}])
    lines = frame(spark, "budget_line", [
        {"budget_line_item_id": i, "budget_header_id": 1, "gl_account_id": 1, "cost_center_id": 1,
         "fiscal_period_id": 202501 + i, "original_amount": a} for i, a in enumerate([100, 110, 120])])
    history = fc.forecast_history(lines, headers, periods, 1)
    trends = sorted((r.seq, r.trend) for r in fc.series_trend(history).collect())
    assert [round(t, 4) for _, t in trends] == [0.0, 77.5, 10.0]
    base = fc.baseline_stats(fc.series_trend(history)).collect()[0]
    assert round(base.weighted_average, 4) == 110.7011 and round(base.avg_trend, 4) == 29.1667
    assert base.ols_slope == pytest.approx(10.0) and base.std_dev == pytest.approx(10.0)

    def first(method, **kw):
        rows = fc.forecast(lines, headers, periods, 1, method=method, **kw).filter(F.col("horizon") == 1).collect()
        return round(rows[0].forecast_amount, 4)

    assert first("LINEAR_TREND") == 227.3678
    assert first("LINEAR_TREND", trend="ols") == 150.7011
    assert first("EXPONENTIAL") == 112.9151


def _ic_setup(spark, eu_amount):
    cc = frame(spark, "cost_center", [{"cost_center_id": 1, "cost_center_code": "US-1", "cost_center_name": "us"},
                                      {"cost_center_id": 2, "cost_center_code": "EU-1", "cost_center_name": "eu"}])
    accounts = frame(spark, "gl_account", [
        {"gl_account_id": 10, "account_number": "1810", "account_type": "A", "intercompany_flag": True,
         "consolidation_account_id": 20},
        {"gl_account_id": 20, "account_number": "2810", "account_type": "L", "intercompany_flag": True,
         "consolidation_account_id": 10}])
    lines = frame(spark, "budget_line", [
        {"budget_line_item_id": 1, "budget_header_id": 1, "gl_account_id": 10, "cost_center_id": 1,
         "fiscal_period_id": 202601, "original_amount": 1000},
        {"budget_line_item_id": 2, "budget_header_id": 1, "gl_account_id": 20, "cost_center_id": 2,
         "fiscal_period_id": 202601, "original_amount": eu_amount}])
    return cc, accounts, lines


def test_variance_filters(spark):
    lines = frame(spark, "budget_line", [
        {"budget_line_item_id": i, "budget_header_id": b, "gl_account_id": 1, "cost_center_id": c,
         "fiscal_period_id": p, "original_amount": 10 * i} for i, (b, c, p) in enumerate(
            [(1, 1, 202601), (2, 1, 202601), (1, 2, 202501), (2, 2, 202501)], 1)])
    periods = calendar(spark, 2026).unionByName(calendar(spark, 2025))
    only_2026 = rep.budget_variance(lines, 1, 2, fiscal_year=2026, periods=periods).collect()
    assert [(r.cost_center_id, r.variance) for r in only_2026] == [(1, D("10"))]
    assert rep.budget_variance(lines, 1, 2, cost_center_id=2).count() == 1


def test_forecast_pivot_has_a_column_for_each_period(spark):
    rows = spark.createDataFrame(
        [(1, 10, "FY2027 P01", 5.0), (1, 10, "FY2027 P02", 6.0), (2, 10, "FY2027 P02", 7.0)],
        "gl_account_id long, cost_center_id long, period_name string, forecast_amount double")
    found = fc.forecast_pivot(rows, ["FY2027 P02", "FY2027 P01", "FY2027 P03"]).orderBy("gl_account_id")
    assert found.columns == ["gl_account_id", "cost_center_id", "FY2027 P01", "FY2027 P02", "FY2027 P03"]
    assert [tuple(r) for r in found.collect()] == [(1, 10, 5.0, 6.0, None), (2, 10, None, 7.0, None)]


def test_zero_results_of_a_consolidation_stay_if_something_was_eliminated(spark):
    amounts = spark.createDataFrame([(1, D(5), D(5), D(0)), (2, D(0), D(0), D(0)), (3, D(0), D(-1), D(1))],
                                    "id int, consolidated_amount decimal(19,4), elimination_amount decimal(19,4), final_amount decimal(19,4)")
    assert [r.id for r in co.finalize_amounts(amounts, include_zero=False).collect()] == [1, 3]
