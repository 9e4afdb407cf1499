"""Streaming jobs over change feeds, budget lines, journal lines and staged imports.

Every job reads its source table as a file stream, keeps its running state
either in Spark's state store (stateful aggregations in update mode) or in a
per-batch change log, and writes each micro-batch through ``ChangeLog`` so
that a replayed batch overwrites itself.  Results never depend on arrival
order: the latest row per key is chosen by event time and id, not by when it
arrived, so late rows are applied where they belong and nothing is dropped.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from planledger.functions.money import MONEY, final_amount
from planledger.operators import ingest as ing
from planledger.operators.maintenance import VERSION_ATTRS
from planledger.sources.tables import PlanningTables
from planledger.streaming.changelog import ChangeLog, run_to_completion, table_stream


@dataclass
class StreamPaths:
    """Where one streaming job keeps its checkpoint and outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    def table(self, name: str) -> str:
        return os.path.join(self.root, name)


def journal_totals_stream(spark: SparkSession, source_dir: str, paths: StreamPaths,
                          available_now: bool = True, glob: str | None = None) -> ChangeLog:
    """Running debit and credit totals, line count and last line time per journal.

    A stateful aggregation keyed by journal: each micro-batch emits the
    journals it touched with their new totals.
    """
    lines = table_stream(spark, source_dir, "journal_line", glob)
    totals = lines.groupBy("journal_id").agg(
        F.sum("debit_amount").alias("total_debits"), F.sum("credit_amount").alias("total_credits"),
        F.count(F.lit(1)).alias("line_count"), F.max("created_date_time").alias("last_line_at"))
    log = ChangeLog(paths.table("journal_totals_log"), ["journal_id"], totals.schema)
    run_to_completion(totals, paths.checkpoint, log.write, "update", available_now)
    return log


def current_journal_totals(spark: SparkSession, log: ChangeLog, journals: DataFrame) -> DataFrame:
    """Current totals of journals that exist, with the balance flag."""
    return (log.latest(spark).join(journals.select("journal_id"), "journal_id", "left_semi")
            .select("journal_id", F.col("total_debits").cast(MONEY), F.col("total_credits").cast(MONEY),
                    F.col("line_count").cast("long"),
                    (F.col("total_debits") == F.col("total_credits")).alias("is_balanced"), "last_line_at"))


def cost_center_changes_stream(spark: SparkSession, source_dir: str, snapshot: DataFrame, paths: StreamPaths,
                               available_now: bool = True, glob: str | None = None) -> ChangeLog:
    """The latest applicable change per cost center, by (changed_date_time, change_id).

    An event applies only when it is later than the snapshot version's
    valid_from; repeats of a change_id and late arrivals cannot move the
    result, because the aggregate keeps the maximum by event time and id.
    """
    events = table_stream(spark, source_dir, "cost_center_change", glob)
    starts = snapshot.select("cost_center_id", F.col("valid_from").alias("_snap_from"))
    applicable = (events.join(starts, "cost_center_id", "left")
                  .filter(F.col("_snap_from").isNull() | (F.col("changed_date_time") > F.col("_snap_from"))))
    order = F.struct(F.col("changed_date_time"), F.col("change_id"))
    latest = applicable.groupBy("cost_center_id").agg(
        F.max_by(F.struct("change_type", "changed_date_time", "change_id", *VERSION_ATTRS), order).alias("e"))
    flat = latest.select("cost_center_id", *[F.col(f"e.{c}").alias(c) for c in
                                             ("change_type", "changed_date_time", "change_id", *VERSION_ATTRS)])
    log = ChangeLog(paths.table("cost_center_change_log"), ["cost_center_id"], flat.schema)
    run_to_completion(flat, paths.checkpoint, log.write, "update", available_now)
    return log


def current_cost_centers(spark: SparkSession, log: ChangeLog, snapshot: DataFrame) -> DataFrame:
    """The snapshot with the latest applicable change applied; deleted cost centers removed."""
    ordered = F.struct(F.col("changed_date_time"), F.col("change_id"))
    latest = log.latest(spark, ordered)
    ev = latest.select("cost_center_id", "change_type", F.col("changed_date_time").alias("last_changed"),
                       *[F.col(c).alias(f"_e_{c}") for c in VERSION_ATTRS])
    joined = snapshot.select("cost_center_id", *VERSION_ATTRS).join(ev, "cost_center_id", "full")
    changed = F.col("change_type").isNotNull()
    return (joined.filter(~F.coalesce(F.col("change_type") == "DELETE", F.lit(False)))
            .select("cost_center_id",
                    *[F.when(changed, F.col(f"_e_{c}")).otherwise(F.col(c)).alias(c) for c in VERSION_ATTRS],
                    F.col("last_changed").cast("timestamp_ntz").alias("last_changed")))


def late_change_stream(spark: SparkSession, source_dir: str, periods: DataFrame, paths: StreamPaths,
                       available_now: bool = True, glob: str | None = None,
                       watermark: str | None = None) -> ChangeLog:
    """Daily counts and amounts of budget-line changes made after their period closed.

    Lines join the (static, small) calendar and are counted per event-time
    day of last_modified_date_time (the day is the stream's event-time column,
    taken from the wall-clock date, so it does not depend on the session time
    zone).  By default the query runs in update mode: a day's row is
    re-emitted whenever late lines for it arrive, so nothing is dropped.  With
    a ``watermark`` (for example "2 days") it runs in append mode and emits
    each day once the watermark passes it; lines later than the watermark are
    then not counted.
    """
    lines = (table_stream(spark, source_dir, "budget_line", glob)
             .withColumn("_day", F.to_date("last_modified_date_time").cast("timestamp")))
    if watermark is not None:
        lines = lines.withWatermark("_day", watermark)
    closed = periods.filter(F.col("is_closed")).select("fiscal_period_id", "closed_date_time")
    late = (lines.join(F.broadcast(closed), "fiscal_period_id")
            .filter(F.col("last_modified_date_time") > F.col("closed_date_time")))
    daily = (late.groupBy("_day", "budget_header_id")
             .agg(F.count(F.lit(1)).alias("late_lines"), F.sum(final_amount()).alias("late_amount"))
             .select(F.to_date("_day").alias("change_day"), "budget_header_id", "late_lines", "late_amount"))
    log = ChangeLog(paths.table("late_change_log"), ["change_day", "budget_header_id"], daily.schema)
    mode = "update" if watermark is None else "append"
    run_to_completion(daily, paths.checkpoint, log.write, mode, available_now)
    return log


def current_late_changes(spark: SparkSession, log: ChangeLog) -> DataFrame:
    return log.latest(spark).select("change_day", "budget_header_id", F.col("late_lines").cast("long"),
                                    F.col("late_amount").cast(MONEY))


def _first_rows(paths: StreamPaths) -> ChangeLog:
    """The lowest row id of each cell of an import batch, as far as each micro-batch saw it."""
    keys = ["import_batch_id", "budget_header_id", *ing.CELL_IDS]
    return ChangeLog(paths.table("import_first_rows"), keys, StructType.fromDDL(
        "import_batch_id string, " + "".join(f"{key} bigint, " for key in keys[1:]) + "row_id bigint"))


def quarantined_rows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Invalid staged rows with the codes that they get if their import batch arrives in one piece."""
    rows = spark.read.option("basePath", paths.table("import_quarantine")).parquet(os.path.join(paths.table("import_quarantine"), "batch_id=*"))
    log = _first_rows(paths)
    first = log.read(spark).groupBy(*log.keys).agg(F.min("row_id").alias("_first"))
    repeated = F.coalesce(F.col("row_id") > F.col("_first"), F.lit(False))
    codes = F.filter(F.array(*map(F.lit, ing.CHECK_ORDER)), lambda code: F.when(
        code == "DUPLICATE_IN_BATCH", repeated).otherwise(F.array_contains("codes", code)))
    return rows.join(first, log.keys, "left").select(
        "row_id", "import_batch_id", "budget_header_id", "loaded_date_time", codes.alias("codes"))


def import_validation_stream(spark: SparkSession, source_dir: str, t: PlanningTables, paths: StreamPaths,
                             available_now: bool = True, glob: str | None = None) -> tuple[ChangeLog, str]:
    """Validate staged rows as they arrive; keep per-batch partial counts and quarantine invalid rows.

    Repeated row ids are dropped by the stream's de-duplication state, so a
    row counts once however late it repeats.  Validity depends only on the
    row and reference tables, so counting per micro-batch and summing later
    gives the same totals in any arrival order.  Which row of a cell is the first
    of its import batch can change with every arrival, so the lowest row id per
    cell is logged, and ``quarantined_rows`` judges DUPLICATE_IN_BATCH by it.
    """
    staged = table_stream(spark, source_dir, "budget_staging", glob).dropDuplicates(["row_id"])
    partials = ChangeLog(paths.table("import_batch_partials"), ["import_batch_id", "batch_id"], StructType.fromDDL(
        "import_batch_id string, total_rows bigint, valid_rows bigint, invalid_rows bigint, "
        "first_loaded timestamp_ntz, last_loaded timestamp_ntz"))
    quarantine, firsts = paths.table("import_quarantine"), _first_rows(paths)

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        resolved = ing.resolve_keys(rows, t.gl_account, t.cost_center, t.fiscal_period)
        verdicts = ing.validate_rows(resolved, t.budget_line, "STRICT", "REJECT").persist()
        verdicts.groupBy("import_batch_id").agg(
            F.count(F.lit(1)).alias("total_rows"), F.count(F.when(F.col("is_valid"), 1)).alias("valid_rows"),
            F.count(F.when(~F.col("is_valid"), 1)).alias("invalid_rows"),
            F.min("loaded_date_time").alias("first_loaded"), F.max("loaded_date_time").alias("last_loaded"),
        ).write.mode("overwrite").parquet(partials.batch_folder(batch_id))
        firsts.write(verdicts.dropna(subset=ing.CELL_IDS).groupBy(*firsts.keys).agg(F.min("row_id").alias("row_id")), batch_id)
        (verdicts.filter(~F.col("is_valid"))
         .select("row_id", "import_batch_id", "budget_header_id", *ing.CELL_IDS, "loaded_date_time", "codes")
         .write.mode("overwrite").parquet(os.path.join(quarantine, f"batch_id={batch_id}")))
        verdicts.unpersist()

    run_to_completion(staged, paths.checkpoint, on_batch, "append", available_now)
    return partials, quarantine


def import_batch_counts(spark: SparkSession, partials: ChangeLog) -> DataFrame:
    """Per import batch: total, valid and invalid rows and first and last load time."""
    return partials.read(spark).groupBy("import_batch_id").agg(
        F.sum("total_rows").cast("long").alias("total_rows"), F.sum("valid_rows").cast("long").alias("valid_rows"),
        F.sum("invalid_rows").cast("long").alias("invalid_rows"),
        F.min("first_loaded").alias("first_loaded"), F.max("last_loaded").alias("last_loaded"))


def budget_upsert_stream(spark: SparkSession, source_dir: str, t: PlanningTables, paths: StreamPaths,
                         available_now: bool = True, glob: str | None = None) -> tuple[ChangeLog, str]:
    """Accepted staged rows as the latest row per cell; rejected rows quarantined.

    A row is accepted when its keys resolve, its original amount is given,
    its cost center is active and its period open.  Within a micro-batch the
    latest (loaded_date_time, row_id) per cell is logged; readers take the
    latest over the whole log, so a late row still wins when it is newer.
    """
    staged = table_stream(spark, source_dir, "budget_staging", glob).dropDuplicates(["row_id"])
    cells = ["budget_header_id", "gl_account_id", "cost_center_id", "fiscal_period_id"]
    log = ChangeLog(paths.table("budget_upsert_log"), cells, StructType.fromDDL(
        "budget_header_id bigint, gl_account_id bigint, cost_center_id bigint, fiscal_period_id bigint, "
        "original_amount decimal(19,4), adjusted_amount decimal(19,4), row_id bigint, "
        "loaded_date_time timestamp_ntz, import_batch_id string"))
    quarantine = paths.table("upsert_quarantine")

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        resolved = ing.resolve_keys(rows, t.gl_account, t.cost_center, t.fiscal_period)
        full = (F.col("gl_account_id").isNotNull() & F.col("cost_center_id").isNotNull()
                & F.col("fiscal_period_id").isNotNull())
        ok = (full & F.col("original_amount").isNotNull() & F.coalesce(F.col("_cc_active"), F.lit(False))
              & ~F.coalesce(F.col("_period_closed"), F.lit(True)))
        marked = resolved.withColumn("_ok", ok).persist()
        order = F.struct(F.col("loaded_date_time"), F.col("row_id"))
        latest = (marked.filter(F.col("_ok")).groupBy(*cells)
                  .agg(F.max_by(F.struct("original_amount", "adjusted_amount", "row_id", "loaded_date_time",
                                         "import_batch_id"), order).alias("r"))
                  .select(*cells, F.col("r.original_amount").alias("original_amount"),
                          F.coalesce(F.col("r.adjusted_amount"), F.lit(0)).cast(MONEY).alias("adjusted_amount"),
                          F.col("r.row_id").alias("row_id"), F.col("r.loaded_date_time").alias("loaded_date_time"),
                          F.col("r.import_batch_id").alias("import_batch_id")))
        log.write(latest, batch_id)
        (marked.filter(~F.col("_ok")).select("row_id", "import_batch_id", "budget_header_id", "loaded_date_time")
         .write.mode("overwrite").parquet(os.path.join(quarantine, f"batch_id={batch_id}")))
        marked.unpersist()

    run_to_completion(staged, paths.checkpoint, on_batch, "append", available_now)
    return log, quarantine


def current_upserts(spark: SparkSession, log: ChangeLog) -> DataFrame:
    """The winning staged row per cell: the latest (loaded_date_time, row_id) across the whole log."""
    latest = log.latest(spark, F.struct(F.col("loaded_date_time"), F.col("row_id")))
    return latest.select("budget_header_id", "gl_account_id", "cost_center_id", "fiscal_period_id",
                         F.col("original_amount").cast(MONEY), F.col("adjusted_amount").cast(MONEY),
                         "row_id", "import_batch_id", "loaded_date_time")


def write_journal_totals(spark: SparkSession, log: ChangeLog, journals: DataFrame, path: str) -> DataFrame:
    """Upsert the current journal totals into a totals table at ``path`` (rewritten from the log)."""
    totals = current_journal_totals(spark, log, journals)
    totals.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
