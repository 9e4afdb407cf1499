"""Validated bulk import of staged rows and raw CSV uploads into budget lines."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.ids import number_rows
from planledger.functions.money import MONEY
from planledger.functions.text import ntz
from planledger.operators import ingest as ing
from planledger.session import checkpoint_root
from planledger.sources.upload import MAX_MALFORMED_PER_FILE, parse_upload_lines

CELL = ["budget_header_id", "gl_account_id", "cost_center_id", "fiscal_period_id"]
ACCEPTED = ("INSERTED", "IMPORTED", "UPDATED")


@dataclass
class ImportOutcome:
    statuses: DataFrame
    counts: dict
    failed_files: list


def _apply(store, accepted: DataFrame, run_time: dt.datetime, order: str) -> None:
    """Merge accepted rows into the budgets and periods they touch, rewriting only those.

    UPDATED rows replace the amounts (NULL adjusted as 0), spread method,
    source system and batch of the existing non-allocation line of their
    cell; other accepted rows become new lines.  When several accepted rows
    name one cell, the last by ``order`` wins.
    """
    latest = (accepted.groupBy(*CELL).agg(F.max_by(F.struct(
        "status", "original_amount", "adjusted_amount", "spread_method_code", "import_batch_id", order),
        F.col(order)).alias("r"))
        .select(*CELL, "r.*"))
    latest = latest.withColumn("adjusted_amount", F.coalesce(F.col("adjusted_amount"), F.lit(0)).cast(MONEY)) \
        .persist()
    current = store.lines_in(latest)
    ts = ntz(run_time)
    upd = latest.filter(F.col("status") == "UPDATED").select(
        *CELL, F.col("original_amount").alias("_o"), F.col("adjusted_amount").alias("_a"),
        F.col("spread_method_code").alias("_s"), F.col("import_batch_id").alias("_b"), F.lit(True).alias("_hit"))
    merged = (current.join(upd, CELL, "left")
              .withColumn("_hit", F.col("_hit") & F.col("allocation_source_line_id").isNull())
              .withColumns({
                  "original_amount": F.when(F.col("_hit"), F.col("_o")).otherwise(F.col("original_amount")),
                  "adjusted_amount": F.when(F.col("_hit"), F.col("_a")).otherwise(F.col("adjusted_amount")),
                  "spread_method_code": F.when(F.col("_hit"), F.col("_s")).otherwise(F.col("spread_method_code")),
                  "import_batch_id": F.when(F.col("_hit"), F.col("_b")).otherwise(F.col("import_batch_id")),
                  "source_system": F.when(F.col("_hit"), F.lit("BULK_IMPORT")).otherwise(F.col("source_system")),
                  "last_modified_date_time": F.when(F.col("_hit"), ts).otherwise(F.col("last_modified_date_time")),
              }).drop("_o", "_a", "_s", "_b", "_hit"))
    first = store.budget_line.agg(F.max("budget_line_item_id")).collect()[0][0] or 0
    new = number_rows(latest.filter(F.col("status") != "UPDATED"), CELL, name="_n").select(
        (F.col("_n") + F.lit(int(first))).cast("long").alias("budget_line_item_id"), *CELL,
        F.col("original_amount").cast(MONEY), F.col("adjusted_amount").cast(MONEY), "spread_method_code",
        "import_batch_id", F.lit("BULK_IMPORT").alias("source_system"), F.lit(False).alias("is_allocated"),
        ts.alias("last_modified_date_time"))
    store.replace_slices(store.conform("budget_line", merged).unionByName(store.conform("budget_line", new)))
    latest.unpersist()


def _one_per_cell(statused: DataFrame, *order: str) -> DataFrame:
    """Accepted rows that a later accepted row (by ``order``) of the same cell replaces become SUPERSEDED."""
    accepted = F.col("status").isin(*ACCEPTED)
    last = statused.filter(accepted).groupBy(*CELL).agg(F.max(F.struct(*order)).alias("_last"))
    return (statused.join(last, CELL, "left")
            .withColumn("status", F.when(accepted & (F.struct(*order) < F.col("_last")), F.lit("SUPERSEDED"))
                        .otherwise(F.col("status"))).drop("_last"))


def import_staged(store, staged: DataFrame, run_time: dt.datetime, validation: str = "STRICT",
                  duplicates: str = "REJECT") -> ImportOutcome:
    """Resolve, validate and import staged rows into each row's target budget.

    Writes one error row per (row, finding) with its severity, merges
    accepted rows (see ``_apply``) and counts inserted, updated, skipped and
    rejected rows separately.
    """
    checkpoint_root(store.spark)
    resolved = ing.resolve_keys(ing.distinct_rows(staged), store.gl_account, store.cost_center, store.fiscal_period)
    verdicts = ing.validate_rows(resolved, store.budget_line, validation, duplicates)
    statused = _one_per_cell(ing.import_status(verdicts, duplicates), "row_id").checkpoint(eager=True)
    errors = ing.error_rows(statused.withColumn("row_key", F.col("row_id").cast("string")),
                            ["import_batch_id", "row_key"])
    store.append("import_error", errors)
    _apply(store, statused.filter(F.col("status").isin(*ACCEPTED)), run_time, "row_id")
    counts = {r["status"]: r["n"] for r in statused.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    return ImportOutcome(statused, counts, [])


def import_rows(store, rows: DataFrame, budget_id: int, batch_id: str, run_time: dt.datetime,
                validation: str = "STRICT") -> ImportOutcome:
    """Import a caller's rows, which already carry ids, into one budget as one batch.

    ``rows`` has row_id (which orders the batch), account, cost-center and
    period ids and both amounts.  Accepted rows are appended; no stored line is
    rewritten.  Lines that the budget holds from the same batch are left out of
    the checks and not added again, so a run that is repeated, or broke off,
    gives the same statuses and adds only what is missing.
    """
    checkpoint_root(store.spark)
    empty = {"account_number": "string", "cost_center_code": "string", "fiscal_year": "smallint", "fiscal_month": "smallint"}
    staged = rows.select(
        "row_id", F.lit(batch_id).alias("import_batch_id"), F.lit(budget_id).cast("long").alias("budget_header_id"),
        *ing.CELL_IDS, F.col("original_amount").cast(MONEY), F.col("adjusted_amount").cast(MONEY),
        *(F.lit(None).cast(kind).alias(name) for name, kind in empty.items()))
    same_batch = F.coalesce(F.col("import_batch_id") == batch_id, F.lit(False))
    target = store.budget_line.filter(F.col("budget_header_id") == budget_id)
    resolved = ing.resolve_keys(staged, store.gl_account, store.cost_center, store.fiscal_period)
    statused = ing.import_status(ing.validate_rows(resolved, target.filter(~same_batch), validation), "REJECT").checkpoint()
    missing = (statused.filter(F.col("status") == "IMPORTED").join(target.filter(same_batch).select(*CELL), CELL, "left_anti"))
    last = store.budget_line.agg(F.max("budget_line_item_id")).first()[0] or 0
    new = number_rows(missing, ["row_id"], name="budget_line_item_id", start=last + 1).select(
        "budget_line_item_id", *CELL, "original_amount", F.coalesce("adjusted_amount", F.lit(0)).cast(MONEY).alias("adjusted_amount"),
        "import_batch_id", F.lit("BULK_IMPORT").alias("source_system"), F.lit(False).alias("is_allocated"),
        ntz(run_time).alias("last_modified_date_time"))
    if not new.isEmpty():
        store.append("budget_line", store.conform("budget_line", new))
    counts = {r["status"]: r["count"] for r in statused.groupBy("status").count().collect()}
    return ImportOutcome(statused, counts, [])


def seed_budget(store, base_id: int, target_id: int, run_time: dt.datetime) -> ImportOutcome:
    """Fill a budget from the lines of another, without those that allocations wrote."""
    base = store.budget_line.filter((F.col("budget_header_id") == base_id) & F.col("allocation_source_line_id").isNull())
    return import_rows(store, base.withColumnRenamed("budget_line_item_id", "row_id"), target_id, f"SEED-{base_id}-{target_id}", run_time)


def import_upload(store, lines: DataFrame, budget_id: int, run_time: dt.datetime, validation: str = "STRICT",
                  duplicates: str = "REJECT", max_malformed: int = MAX_MALFORMED_PER_FILE) -> ImportOutcome:
    """Parse raw CSV lines and import each file as a batch into one budget.

    Malformed lines are quarantined with their text; a file with more than
    ``max_malformed`` malformed lines fails as a whole and none of its lines
    are imported.  Imported rows are stamped BULK_IMPORT with the file name
    as batch id.  Where several files name one cell, the last file by name
    wins and the other rows are SUPERSEDED.
    """
    checkpoint_root(store.spark)
    parsed = parse_upload_lines(lines).checkpoint(eager=True)
    store.append("upload_quarantine", parsed.filter(F.col("is_malformed"))
                 .select("file_name", "line_number", "line_text"))
    failed = [r["file_name"] for r in parsed.groupBy("file_name")
              .agg(F.count(F.when(F.col("is_malformed"), 1)).alias("bad"))
              .filter(F.col("bad") > max_malformed).collect()]  # one row per failing file
    usable = parsed.filter(~F.col("file_name").isin(failed)) if failed else parsed
    staged = usable.filter(~F.col("is_malformed")).select(
        F.col("file_name").alias("import_batch_id"), "file_name", "line_number",
        F.lit(budget_id).cast("long").alias("budget_header_id"), F.lit(None).cast("long").alias("gl_account_id"),
        F.lit(None).cast("long").alias("cost_center_id"), F.lit(None).cast("long").alias("fiscal_period_id"),
        "account_number", "cost_center_code", "fiscal_year", "fiscal_month", "original_amount", "adjusted_amount",
        "spread_method_code", "notes")
    resolved = ing.resolve_keys(staged, store.gl_account, store.cost_center, store.fiscal_period)
    verdicts = ing.validate_rows(resolved, store.budget_line, validation, duplicates, order="line_number")
    statused = _one_per_cell(ing.import_status(verdicts, duplicates), "import_batch_id", "line_number").checkpoint(eager=True)
    errors = ing.error_rows(statused.withColumn("row_key", F.col("line_number").cast("string")),
                            ["import_batch_id", "row_key"])
    store.append("import_error", errors)
    _apply(store, statused.filter(F.col("status").isin(*ACCEPTED)), run_time, "line_number")
    counts = {r["status"]: r["n"] for r in statused.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts["MALFORMED"] = parsed.filter(F.col("is_malformed")).count()
    return ImportOutcome(statused, counts, failed)


def merge_upserts(store, upserts: DataFrame, run_time: dt.datetime) -> dict:
    """Merge the winning staged row per cell (from the upsert stream) into budget lines.

    A cell that exists among the budget's non-allocation lines is updated in
    place, any other becomes a new line; only the budgets' touched periods
    are rewritten.  Returns counts of updated and inserted cells.
    """
    checkpoint_root(store.spark)
    cells = (store.lines_in(upserts)
             .filter(F.col("allocation_source_line_id").isNull())
             .select(*CELL).distinct().withColumn("_exists", F.lit(True)))
    marked = (upserts.join(cells, CELL, "left")
              .withColumn("status", F.when(F.col("_exists").isNotNull(), F.lit("UPDATED")).otherwise(F.lit("INSERTED")))
              .withColumn("spread_method_code", F.lit(None).cast("string"))
              .drop("_exists")).checkpoint(eager=True)
    counts = {r["status"]: r["n"] for r in marked.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    _apply(store, marked, run_time, "row_id")
    return counts
