"""Table maintenance: cost-center history (SCD2) and declared-constraint audits.

History is rebuilt with windows partitioned by cost center, so each cost
center's events are ordered inside one task and no window spans the table.
Audits are anti-joins and grouped counts; duplicate checks count per key
with a partial aggregate before joining the offending keys back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planledger.functions.text import ntz

VERSION_ATTRS = ["cost_center_code", "cost_center_name", "parent_cost_center_id", "is_active", "allocation_weight"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The change feed with repeated deliveries (same change_id) counted once."""
    return changes.dropDuplicates(["change_id"])


def version_cost_centers(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Dated versions of every cost center from the snapshot and the change feed.

    The snapshot row is version 1 from its valid_from.  Events later than the
    snapshot's valid_from (or for ids not in the snapshot) apply in
    (changed_date_time, change_id) order: INSERT and UPDATE start the next
    version holding the event's after-image; DELETE ends the current version.
    valid_to is the next applied event's time, else NULL.
    """
    snap = snapshot.select("cost_center_id", F.col("valid_from").alias("_time"), F.lit(-1).cast("long").alias("_order"),
                           F.lit("SNAPSHOT").alias("_type"), *VERSION_ATTRS)
    starts = snapshot.select("cost_center_id", F.col("valid_from").alias("_snap_from"))
    events = (distinct_changes(changes)
              .join(starts, "cost_center_id", "left")
              .filter(F.col("_snap_from").isNull() | (F.col("changed_date_time") > F.col("_snap_from")))
              .select("cost_center_id", F.col("changed_date_time").alias("_time"), F.col("change_id").alias("_order"),
                      F.col("change_type").alias("_type"), *VERSION_ATTRS))
    history = snap.unionByName(events)
    order = Window.partitionBy("cost_center_id").orderBy("_time", "_order")
    starts_version = F.col("_type") != "DELETE"
    versioned = (history
                 .withColumn("version", F.sum(starts_version.cast("int")).over(
                     order.rowsBetween(Window.unboundedPreceding, 0)))
                 .withColumn("valid_to", F.lead("_time").over(order)))
    return (versioned.filter(starts_version)
            .select("cost_center_id", F.col("version").cast("int"), F.col("_time").alias("valid_from"), "valid_to",
                    *VERSION_ATTRS, F.col("valid_to").isNull().alias("is_current")))


def versions_at(versions: DataFrame, instant: dt.datetime) -> DataFrame:
    """The versions that held at an instant (valid_from <= t < valid_to), inactive ones included."""
    t = ntz(instant)
    return versions.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def cost_centers_as_of(versions: DataFrame, instant: dt.datetime) -> DataFrame:
    """Active cost centers as they stood at an instant."""
    return (versions_at(versions, instant).filter("is_active")
            .select("cost_center_id", "cost_center_code", "cost_center_name", "parent_cost_center_id",
                    "allocation_weight"))


def _violations(df: DataFrame, table: str, rule: str, key: str, condition: Column) -> DataFrame:
    return df.filter(condition).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                       F.col(key).cast("string").alias("row_key"))


def _missing(df: DataFrame, table: str, rule: str, key: str, fk: str, parent: DataFrame, parent_key: str) -> DataFrame:
    ids = parent.select(F.col(parent_key).alias(fk))
    return (df.filter(F.col(fk).isNotNull()).join(ids, fk, "left_anti")
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    F.col(key).cast("string").alias("row_key")))


def _duplicates(df: DataFrame, table: str, rule: str, key: str, cols: list[str]) -> DataFrame:
    repeated = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")
    return (df.join(repeated, cols, "left_semi")
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    F.col(key).cast("string").alias("row_key")))


BUDGET_STATUSES = ("DRAFT", "SUBMITTED", "APPROVED", "REJECTED", "LOCKED", "ARCHIVED")
RULE_TYPES = ("DIRECT", "STEP_DOWN", "RECIPROCAL", "ACTIVITY_BASED")
ROUNDING_METHODS = ("NEAREST", "UP", "DOWN", "NONE")


CELL = ["budget_header_id", "gl_account_id", "cost_center_id", "fiscal_period_id"]


def _known(df: DataFrame, key: str, parent: DataFrame, fixed: bool = False) -> DataFrame:
    """Adds ``_has_<key>``: whether the key is in ``parent``, a table that may be broadcast if ``fixed``."""
    ids = parent.select(F.col(parent.columns[0]).alias(key)).distinct().withColumn(f"_has_{key}", F.lit(True))
    return df.join(F.broadcast(ids) if fixed else ids, key, "left").withColumn(
        f"_has_{key}", F.col(key).isNull() | F.col(f"_has_{key}").isNotNull())


def _failed(**rules: Column) -> Column:
    """Names of the rules whose condition holds."""
    return F.array_compact(F.array(*(F.when(broken, name) for name, broken in rules.items())))


def budget_line_violations(lines: DataFrame, headers: DataFrame, accounts: DataFrame, cost_centers: DataFrame,
                           periods: DataFrame) -> DataFrame:
    """Broken references and repeated cells of budget lines (rule, row_key), from two reads of the lines.

    All these rules are about a line's cell, so the first read checks each cell
    once and the second only looks up the lines of faulty cells.
    """
    direct = F.col("allocation_source_line_id").isNull()
    cells = lines.groupBy(*CELL).agg(F.count(F.when(direct, 1)).alias("_lines"))
    for key, parent in (("budget_header_id", headers), ("gl_account_id", accounts), ("fiscal_period_id", periods)):
        cells = _known(cells, key, parent.select(key), fixed=True)
    cells = _known(cells, "cost_center_id", cost_centers.select("cost_center_id"))
    faulty = cells.select(*(F.col(c).alias(f"_{c}") for c in CELL), _failed(
        BUDGET_FK=~F.col("_has_budget_header_id"), ACCOUNT_FK=~F.col("_has_gl_account_id"),
        COSTCENTER_FK=~F.col("_has_cost_center_id"), PERIOD_FK=~F.col("_has_fiscal_period_id"),
        DUP_CELL=F.col("_lines") > 1).alias("_rules")).filter(F.size("_rules") > 0)
    return (lines.join(faulty, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CELL])
            .select(F.explode("_rules").alias("rule"), F.col("budget_line_item_id").cast("string").alias("row_key"), direct.alias("_direct"))
            .filter((F.col("rule") != "DUP_CELL") | F.col("_direct")).drop("_direct"))


def journal_line_violations(lines: DataFrame, journals: DataFrame, cost_centers: DataFrame) -> DataFrame:
    """Broken references and amounts of journal lines (rule, row_key), from one read of the lines."""
    known = _known(_known(lines, "journal_id", journals.select("journal_id")), "cost_center_id", cost_centers.select("cost_center_id"))
    debit, credit = F.col("debit_amount"), F.col("credit_amount")
    rules = _failed(JOURNAL_FK=~F.col("_has_journal_id"), COSTCENTER_FK=~F.col("_has_cost_center_id"),
                    DEBIT_CREDIT=(debit < 0) | (credit < 0) | ((debit > 0) & (credit > 0)))
    return known.select(F.explode(rules).alias("rule"), F.col("journal_line_id").cast("string").alias("row_key"))


def audit_constraints(periods: DataFrame, accounts: DataFrame, headers: DataFrame, lines: DataFrame,
                      cost_centers: DataFrame, rules: DataFrame, journals: DataFrame,
                      journal_lines: DataFrame) -> DataFrame:
    """Violations of the declared keys, references and checks, one row per (table, rule, row key)."""
    parts = [
        _violations(cost_centers, "cost_center", "WEIGHT_RANGE", "cost_center_id",
                    (F.col("allocation_weight") < 0) | (F.col("allocation_weight") > 1)),
        _missing(cost_centers, "cost_center", "PARENT_FK", "cost_center_id", "parent_cost_center_id",
                 cost_centers, "cost_center_id"),
        _violations(headers, "budget_header", "STATUS", "budget_header_id",
                    ~F.coalesce(F.col("status_code").isin(*BUDGET_STATUSES), F.lit(False))),
        _duplicates(headers, "budget_header", "DUP_CODE_VERSION", "budget_header_id",
                    ["budget_code", "fiscal_year", "version_number"]),
        budget_line_violations(lines, headers, accounts, cost_centers, periods).withColumn("table_name", F.lit("budget_line")),
        _violations(rules, "allocation_rule", "RULE_TYPE", "allocation_rule_id",
                    ~F.coalesce(F.col("rule_type").isin(*RULE_TYPES), F.lit(False))),
        _violations(rules, "allocation_rule", "ROUNDING", "allocation_rule_id",
                    ~F.coalesce(F.col("rounding_method").isin(*ROUNDING_METHODS), F.lit(False))),
        journal_line_violations(journal_lines, journals, cost_centers).withColumn("table_name", F.lit("journal_line")),
        _violations(periods, "fiscal_period", "DATE_RANGE", "fiscal_period_id",
                    F.col("period_end_date") < F.col("period_start_date")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
