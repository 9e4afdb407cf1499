"""Properties that hold for any input: numbering, roll-ups and variance symmetry."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import frame
from planledger.functions.ids import number_rows
from planledger.operators import consolidation as co
from planledger.operators import hierarchy as hi
from planledger.operators import reporting as rep

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(groups=st.lists(st.integers(0, 3), min_size=1, max_size=40), parts=st.integers(1, 6))
def test_number_rows_matches_a_sequential_count(spark, groups, parts):
    rows = [(i, g, (i * 7) % 5) for i, g in enumerate(groups)]
    df = spark.createDataFrame(rows, "id long, g long, k long")
    got = {r.id: r.n for r in number_rows(df, ["k", "id"], name="n", partition_by=["g"],
                                           num_partitions=parts).collect()}
    want = {}
    for g in set(groups):
        members = sorted((k, i) for i, gg, k in rows if gg == g)
        want.update({i: n for n, (_, i) in enumerate(members, 1)})
    assert got == want
    glob = {r.id: r.n for r in number_rows(df, ["g", "id"], name="n", num_partitions=parts).collect()}
    assert sorted(glob.values()) == list(range(1, len(rows) + 1))


@SETTINGS
@given(parents=st.lists(st.integers(-1, 10), min_size=2, max_size=12),
       amounts=st.lists(st.integers(-50, 50), min_size=1, max_size=12))
def test_root_rollup_equals_its_tree_total(spark, parents, amounts):
    # Node i's parent is parents[i] when it is a smaller node id, so the forest has no cycles.
    cc_rows = [{"cost_center_id": i, "parent_cost_center_id": p if 0 <= p < i else None, "cost_center_name": f"n{i}"}
               for i, p in enumerate(parents)]
    cc = frame(spark, "cost_center", cc_rows)
    accounts = frame(spark, "gl_account", [{"gl_account_id": 1, "account_number": "1", "account_type": "A"}])
    lines = frame(spark, "budget_line", [
        {"budget_line_item_id": j, "budget_header_id": 1, "gl_account_id": 1, "cost_center_id": j % len(parents),
         "fiscal_period_id": 202601, "original_amount": a} for j, a in enumerate(amounts)])
    rolled = {r.cost_center_id: r.consolidated_amount for r in
              co.consolidate_rollup(lines, accounts, hi.hierarchy_closure(cc)).collect()}
    roots = [r["cost_center_id"] for r in cc_rows if r["parent_cost_center_id"] is None]
    total = sum((rolled.get(r, Decimal(0)) for r in roots), Decimal(0))
    assert total == Decimal(sum(amounts))


@SETTINGS
@given(a=st.lists(st.integers(-100, 100), min_size=1, max_size=10),
       b=st.lists(st.integers(-100, 100), min_size=1, max_size=10))
def test_swapping_budgets_negates_variance(spark, a, b):
    rows = [{"budget_line_item_id": i, "budget_header_id": 1, "gl_account_id": 1, "cost_center_id": i % 3,
             "fiscal_period_id": 202601, "original_amount": v} for i, v in enumerate(a)]
    rows += [{"budget_line_item_id": 100 + i, "budget_header_id": 2, "gl_account_id": 1, "cost_center_id": i % 4,
              "fiscal_period_id": 202601, "original_amount": v} for i, v in enumerate(b)]
    lines = frame(spark, "budget_line", rows)
    one = {r.cost_center_id: r.variance for r in rep.budget_variance(lines, 1, 2).collect()}
    two = {r.cost_center_id: r.variance for r in rep.budget_variance(lines, 2, 1).collect()}
    assert one.keys() == two.keys() and all(one[k] == -two[k] for k in one)
    assert lines.filter(F.col("budget_header_id") == 1).count() == len(a)
