"""Intercompany lines matched one to one, and the report that shows them."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from planledger.operators import matching as mg

SCHEMA = ("budget_line_item_id long, amount decimal(19,4), side int, entity1_code string, account1_id long, "
          "entity2_code string, account2_id long")


def traded(spark, one, two, entities=("EU", "US"), start=1):
    """Lines of one trade from the amounts on each side."""
    rows = [(start + k, D(a), side, entities[0], 10, entities[1], 20) for k, (a, side) in
            enumerate([(a, 1) for a in one] + [(a, 2) for a in two])]
    return spark.createDataFrame(rows, SCHEMA)


def test_equal_lines_match_one_to_one(spark):
    lines = traded(spark, ["25"] * 1000 + ["7"], ["-25"] * 1001)
    found = mg.match_lines(lines).collect()
    assert Counter(r.match_type for r in found) == {"EXACT": 1000, "UNMATCHED": 2}
    assert len({r.line1_id for r in found if r.line1_id}) == 1001 and len({r.line2_id for r in found if r.line2_id}) == 1001


@pytest.mark.parametrize("seed", [1, 2])
def test_no_two_lines_that_could_match_are_left_over(spark, seed):
    choose = random.Random(seed)
    amounts = lambda sign: [D(sign * choose.randrange(-300, 3000)) / choose.choice([100, 1000, 10000]) for _ in range(400)]
    one, two = amounts(1), amounts(-1)
    found = mg.match_lines(traded(spark, one, two)).collect()
    assert sorted(r.line1_id for r in found if r.line1_id) == list(range(1, 401))
    assert sorted(r.line2_id for r in found if r.line2_id) == list(range(401, 801))
    exact = sum((Counter(one) & Counter(-b for b in two)).values())
    assert sum(r.match_type == "EXACT" for r in found) == exact
    near = [r for r in found if r.match_type == "TOLERANCE"]
    assert near and all(0 < abs(r.amount1 + r.amount2) <= D("0.01") and 0 <= r.match_score < 1 for r in near)
    left = [r for r in found if r.match_type == "UNMATCHED"]
    assert not any(abs(a.amount1 + b.amount2) <= D("0.01") for a in left if a.line1_id for b in left if b.line2_id)


def test_lines_match_only_their_named_partner(spark):
    lines = (traded(spark, ["5"], []).union(traded(spark, [], ["-5"], ("EU", "JP"), 10))
             .union(traded(spark, ["9"], [], ("EU", None), 20)).union(traded(spark, ["4", "-4", "-3"], [], ("EU", "EU"), 30)))
    found = {(r.line1_id, r.line2_id, r.match_type) for r in mg.match_lines(lines).collect()}
    # Both lines of a booking inside one entity are on the same account.
    assert found == {(1, None, "UNMATCHED"), (None, 10, "UNMATCHED"), (20, None, "UNMATCHED"), (30, 31, "EXACT"), (None, 32, "UNMATCHED")}
    status = {(r.entity2_code, r.line_status, r.unmatched_lines) for r in mg.reconciled_pairs(lines, mg.match_lines(lines)).collect()}
    assert status == {("US", "UNMATCHED", 1), ("JP", "UNMATCHED", 1), (None, "UNMATCHED", 1), ("EU", "PARTIAL_MATCH", 1)}


def test_every_line_is_in_one_document(spark):
    lines = traded(spark, ["3"] * 25, ["-3"] * 20).union(traded(spark, ["8"], ["-8"], ("EU", "JP"), 100))
    matches = mg.match_lines(lines)
    report = mg.reconciliation_documents(mg.reconciled_pairs(lines, matches), matches, most_lines=10).orderBy("report_rank", "document_part")
    found = report.collect()
    assert [(r.report_rank, r.document_part, r.entity2_code, r.status, r.document_lines) for r in found] == [
        (1, 1, "US", "UNRECONCILED", 10), (1, 2, "US", "UNRECONCILED", 10), (1, 3, "US", "UNRECONCILED", 5), (2, 1, "JP", "RECONCILED", 1)]
    shown = report.select(F.explode(F.from_xml("document", "Line array<struct<_Line1:long,_Line2:long>>")["Line"]).alias("line")).select("line.*")
    assert Counter(map(tuple, shown.collect())) == Counter((r.line1_id, r.line2_id) for r in matches.collect())
