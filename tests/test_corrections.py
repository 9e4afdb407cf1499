"""Suggested codes, postings and loaded costs on small tables."""

from __future__ import annotations

import datetime as dt
import os
import random

from builders import calendar, frame
from planledger.operators.corrections import suggest_codes
from planledger.plans.close import post_journals
from planledger.plans.store import PlanningStore


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_trying_all_pairs(spark):
    choose = random.Random(6)
    code = lambda: "".join(choose.choices("aB1-é", k=choose.randint(0, 5)))
    known, asked = {code() for _ in range(60)}, {" A1 ", "x" * 4000, *(code() for _ in range(60))}
    fold = lambda text: "".join(c.lower() if c.isascii() else c for c in text.strip(" "))
    expected = {}
    for text in asked:
        near = {k: distance(fold(text)[:9], fold(k)) for k in known}
        least = min(near.values())
        best = [k for k, d in near.items() if d == least <= 1]
        expected[text] = (least if best else None, len(best), best[0] if len(best) == 1 else None)
    table = lambda codes: spark.createDataFrame([("K", c) for c in codes], "kind string, code string")
    assert {r.code: tuple(r)[2:] for r in suggest_codes(table(asked), table(known)).collect()} == expected


def test_faulty_journals_are_held_back_and_others_posted_once(spark, work_dir):
    store = PlanningStore(spark, os.path.join(work_dir, "posting"))
    store.replace("fiscal_period", calendar(spark, closed_months=(1,)))
    store.replace("gl_account", frame(spark, "gl_account", [{"gl_account_id": 5, "account_type": "X", "is_postable": True},
                                                            {"gl_account_id": 6, "account_type": "X", "is_postable": False}]))
    store.replace("cost_center", frame(spark, "cost_center", [{"cost_center_id": 9, "cost_center_code": "9"}]))
    lines = {1: [(5, 9, 3, 0), (5, 9, 0, 3)], 2: [(6, 9, 3, 3), (5, 8, 1, 0)], 3: [], 4: [(5, 9, 1, 0), (5, 9, 0, 1)]}
    store.replace("journal", frame(spark, "journal", [{"journal_id": k, "status_code": "APPROVED" if k < 4 else "DRAFT",
                                                       "fiscal_period_id": 202601 if k == 2 else 202602} for k in lines]))
    store.replace("journal_line", frame(spark, "journal_line", [
        {"journal_line_id": 10 * k + n, "journal_id": k, "gl_account_id": a, "cost_center_id": c, "debit_amount": d, "credit_amount": e}
        for k, found in lines.items() for n, (a, c, d, e) in enumerate(found)]))
    at = dt.datetime(2026, 11, 5)
    held = {2: ["UNBALANCED", "DEBIT_CREDIT", "ACCOUNT", "COSTCENTER", "PERIOD"], 3: ["NO_LINES"]}
    assert {r.journal_id: r.problems for r in post_journals(store, 7, at).collect()} == {1: [], **held}
    assert {r.journal_id: r.problems for r in post_journals(store, 8, at).collect()} == held
    found = {r.journal_id: (r.status_code, r.posted_by_user_id, r.posted_date_time) for r in store.journal.collect()}
    assert found == {1: ("POSTED", 7, at), 2: ("APPROVED", None, None), 3: ("APPROVED", None, None), 4: ("DRAFT", None, None)}
