"""Hand-worked cases: upload parsing, streams over folders, dependency gates, imports of one cell from two files."""

from __future__ import annotations

from decimal import Decimal

import pytest
from planledger.plans.importing import _one_per_cell
from planledger.sources.upload import UPLOAD_FIELDS, parse_upload_lines, read_upload_files
from planledger.streaming import jobs as sj


def parsed(spark, *lines):
    rows = [("f.csv", k, text) for k, text in enumerate(["header", *lines], 1)]
    return parse_upload_lines(spark.createDataFrame(rows, "file_name string, line_number long, line_text string")) \
        .orderBy("line_number").collect()


def test_an_empty_first_field_is_null_and_not_malformed(spark):
    row, short = parsed(spark, ",CC-1,2026,1,10,1,,", "A,CC-1,2026,1,10,1,")
    assert not row["is_malformed"] and row["account_number"] is None and row["cost_center_code"] == "CC-1"
    assert short["is_malformed"]


def test_a_quoted_note_may_be_of_any_length(spark):
    note = 'say ""yes"", ' * 10_000
    (row,) = parsed(spark, f'A,CC-1,2026,1,10,1,,"{note}"')
    assert row["notes"] == note.replace('""', '"')


def test_lines_are_numbered_when_several_tasks_read_a_file(spark, work_dir):
    lines = [",".join(UPLOAD_FIELDS), *(f"A{k},CC,2026,1,{k},,," for k in range(3000))]
    with open(f"{work_dir}/many.csv", "w") as out:
        out.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        read = read_upload_files(spark, work_dir)
        found = {r["line_number"]: r["line_text"] for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == dict(enumerate(lines, 1))


def test_streams_read_a_table_kept_as_a_folder(spark, small_dir, work_dir):
    spark.read.parquet(f"{small_dir}/journal_line.parquet").repartition(3).write.parquet(f"{work_dir}/journal_line.parquet")
    totals = [{tuple(r) for r in sj.journal_totals_stream(spark, source, sj.StreamPaths(f"{work_dir}/{name}"))
               .latest(spark).collect()} for name, source in (("file", small_dir), ("folder", work_dir))]
    assert totals[0] and totals[0] == totals[1]


def rules_of(spark, depends):
    return spark.createDataFrame([(r, p, r) for r, p in depends.items()],
                                 "allocation_rule_id long, depends_on_rule_id long, execution_sequence int")


def test_one_accepted_row_per_cell_stays_imported(spark):
    rows = [("b.csv", 2, 1, "IMPORTED"), ("a.csv", 9, 1, "IMPORTED"), ("a.csv", 3, 2, "IMPORTED"), ("b.csv", 4, 1, "REJECTED")]
    statused = spark.createDataFrame([(f, n, 1, 1, c, 202601, s) for f, n, c, s in rows],
                                     "import_batch_id string, line_number long, budget_header_id long, gl_account_id long, "
                                     "cost_center_id long, fiscal_period_id long, status string")
    found = {(r["import_batch_id"], r["line_number"]): r["status"] for r in _one_per_cell(statused, "import_batch_id", "line_number").collect()}
    assert found == {("b.csv", 2): "IMPORTED", ("a.csv", 9): "SUPERSEDED", ("a.csv", 3): "IMPORTED", ("b.csv", 4): "REJECTED"}
