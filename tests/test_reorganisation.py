"""Subtree totals before and after moves, and budgets seeded from others."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from builders import calendar, frame
from planledger.operators.reorganisation import reorganisation_impact
from planledger.plans.importing import seed_budget
from planledger.plans.store import PlanningStore


def test_moves_deletions_and_cycles(spark):
    jan, jun = dt.datetime(2026, 1, 1), dt.datetime(2026, 6, 1)
    always = [(1, None), (2, 1), (3, 1), (7, 8), (8, 7)]  # 7 and 8 are each other's parent
    rows = [(i, jan, None, p) for i, p in always]
    rows += [(4, jan, jun, 2), (4, jun, None, 3), (5, jan, jun, 2), (6, jun, None, None), (9, jan, jun, 99), (9, jun, None, 7)]
    versions = spark.createDataFrame(rows, "cost_center_id long, valid_from timestamp_ntz, valid_to timestamp_ntz, parent_cost_center_id long")
    lines = frame(spark, "budget_line", [{"budget_line_item_id": i, "cost_center_id": i, "original_amount": 10**(i - 1)} for i in range(1, 10)])
    found = {r[0]: tuple(r)[1:] for r in reorganisation_impact(versions, lines, jan, dt.datetime(2026, 12, 31)).collect()}
    expected = {1: (11111, 1111 + 0, -10000, False), 2: (11010, 10, -11000, False), 3: (100, 1100, 1000, False), 4: (1000, 1000, 0, True),
                5: (10000, None, -10000, False), 6: (None, 100000, 100000, False), 7: (11000000, 111000000, 100000000, False),
                8: (11000000, 111000000, 100000000, False), 9: (100000000, 100000000, 0, True)}
    assert found == {k: tuple(D(v) if isinstance(v, int) and not isinstance(v, bool) else v for v in row) for k, row in expected.items()}


def test_a_seeded_budget_is_filled_once(spark, work_dir):
    store = PlanningStore(spark, os.path.join(work_dir, "seed"))
    line = {"budget_header_id": 1, "gl_account_id": 5, "cost_center_id": 6, "fiscal_period_id": 202604, "original_amount": 7}
    lines = [{**line, "budget_line_item_id": 1}, {**line, "budget_line_item_id": 2}, {**line, "budget_line_item_id": 3, "cost_center_id": 77},
             {**line, "budget_line_item_id": 4, "fiscal_period_id": 202601}, {**line, "budget_line_item_id": 5, "allocation_source_line_id": 1},
             {**line, "budget_line_item_id": 6, "fiscal_period_id": 202605, "adjusted_amount": 2}]
    store.replace("budget_line", frame(spark, "budget_line", lines))
    store.replace("fiscal_period", calendar(spark, closed_months=(1,)))
    store.replace("gl_account", frame(spark, "gl_account", [{"gl_account_id": 5, "account_number": "5", "account_type": "X"}]))
    store.replace("cost_center", frame(spark, "cost_center", [{"cost_center_id": 6, "cost_center_code": "6", "cost_center_name": "six"}]))
    for _ in range(2):
        out = seed_budget(store, 1, 2, dt.datetime(2026, 1, 1))
        found = {r.row_id: (r.status, r.codes) for r in out.statuses.collect()}
        assert found == {1: ("IMPORTED", []), 2: ("SKIPPED", ["DUPLICATE_IN_BATCH"]), 3: ("REJECTED", ["MISSING_COSTCENTER"]),
                         4: ("REJECTED", ["CLOSED_PERIOD"]), 6: ("IMPORTED", [])}
        assert out.counts == {"IMPORTED": 2, "SKIPPED": 1, "REJECTED": 2}
        new = store.budget_line.filter("budget_header_id = 2").orderBy("budget_line_item_id")
        assert [(r.budget_line_item_id, r.fiscal_period_id, r.original_amount, r.adjusted_amount, r.source_system) for r in new.collect()] == [
            (7, 202604, 7, 0, "BULK_IMPORT"), (8, 202605, 7, 2, "BULK_IMPORT")]
        assert store.budget_line.filter(F.col("budget_header_id") == 1).count() == 6
