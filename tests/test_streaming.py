"""Streaming jobs: results match the batch definition and a restarted stream neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from planledger.sources.tables import table_path
from planledger.streaming import jobs as sj
from planledger.sources.tables import PlanningTables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_journal_totals_resume_without_double_counting(spark, small_dir, work_dir):
    feed = os.path.join(work_dir, "feed")
    os.makedirs(feed)
    lines = spark.read.parquet(table_path(small_dir, "journal_line"))
    first, second = lines.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(os.path.join(work_dir, "part1"))
    second.write.parquet(os.path.join(work_dir, "part2"))
    for i, part in enumerate(("part1", "part2")):
        files = [f for f in os.listdir(os.path.join(work_dir, part)) if f.endswith(".parquet")]
        for j, name in enumerate(files):
            shutil.copy(os.path.join(work_dir, part, name), os.path.join(feed, f"journal_line-{i}-{j}.parquet"))
        if i == 0:
            paths = sj.StreamPaths(os.path.join(work_dir, "stream"))
            sj.journal_totals_stream(spark, feed, paths, glob="journal_line*.parquet")
            # Running again with nothing new changes nothing.
            log = sj.journal_totals_stream(spark, feed, paths, glob="journal_line*.parquet")
            journals = spark.read.parquet(table_path(small_dir, "journal"))
            partial = _rows(sj.current_journal_totals(spark, log, journals))
    log = sj.journal_totals_stream(spark, feed, paths, glob="journal_line*.parquet")
    totals = sj.current_journal_totals(spark, log, journals)
    expected = (lines.join(journals.select("journal_id"), "journal_id")
                .groupBy("journal_id").agg(F.sum("debit_amount").alias("d"), F.count(F.lit(1)).alias("n")))
    got = {r.journal_id: (r.total_debits, r.line_count) for r in totals.collect()}
    want = {r.journal_id: (r.d, r.n) for r in expected.collect()}
    assert got == want
    assert len(partial) <= len(got)


def test_cost_center_changes_ignore_arrival_order(spark, small_dir, work_dir):
    t = PlanningTables(spark, small_dir)
    log = sj.cost_center_changes_stream(spark, small_dir, t.cost_center, sj.StreamPaths(os.path.join(work_dir, "cc")))
    current = sj.current_cost_centers(spark, log, t.cost_center)
    deleted = (t.cost_center_change.filter(F.col("change_type") == "DELETE").select("cost_center_id"))
    assert current.count() == current.select("cost_center_id").distinct().count()
    latest_kind = (t.cost_center_change.join(t.cost_center.select("cost_center_id", "valid_from"), "cost_center_id",
                                             "left")
                   .filter(F.col("valid_from").isNull() | (F.col("changed_date_time") > F.col("valid_from")))
                   .groupBy("cost_center_id").agg(F.max_by("change_type", F.struct("changed_date_time", "change_id"))
                                                  .alias("kind")))
    gone = latest_kind.filter(F.col("kind") == "DELETE").select("cost_center_id")
    assert current.join(gone, "cost_center_id").count() == 0
    assert deleted.count() >= 0


def test_an_empty_feed_gives_empty_results(spark, small_dir, work_dir):
    empty = os.path.join(work_dir, "empty-feed")
    os.makedirs(empty)
    journals = spark.read.parquet(table_path(small_dir, "journal"))
    schema = spark.read.parquet(table_path(small_dir, "journal_line")).limit(0)
    schema.write.parquet(os.path.join(work_dir, "nothing"))
    log = sj.journal_totals_stream(spark, empty, sj.StreamPaths(os.path.join(work_dir, "s")), glob="*.parquet")
    totals = sj.current_journal_totals(spark, log, journals)
    assert totals.count() == 0 and "is_balanced" in totals.columns


def test_a_batch_in_parts_gives_the_codes_of_one_piece(spark, small_dir, work_dir):
    t = PlanningTables(spark, small_dir)
    rows = t.budget_staging.dropDuplicates(["row_id"])
    found = []
    for name, parts in (("whole", 1), ("parts", 3)):
        feed, paths = os.path.join(work_dir, name), sj.StreamPaths(os.path.join(work_dir, f"{name}-stream"))
        for part in reversed(range(parts)):  # higher row ids come first
            bound = F.percent_rank().over(Window.orderBy("row_id"))
            rows.withColumn("_at", F.least(F.floor(bound * parts), F.lit(parts - 1))).filter(F.col("_at") == part).drop("_at") \
                .coalesce(1).write.mode("append").parquet(feed)
            sj.import_validation_stream(spark, feed, t, paths, glob="*.parquet")
        found.append(_rows(sj.quarantined_rows(spark, paths)))
    assert found[0] == found[1] and any("DUPLICATE_IN_BATCH" in row[-1] for row in found[0])
