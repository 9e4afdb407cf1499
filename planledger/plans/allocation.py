"""Run cost allocation on a budget and post the results."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.text import ntz
from planledger.operators import allocation as al
from planledger.session import checkpoint_root


class AllocationRun:
    """One allocation run: active rules, parsed targets, the queue and basis factors.

    ``tables`` is anything with the planning tables as attributes (a
    ``PlanningTables`` over a data folder or a ``PlanningStore``).  Pieces
    are plans, not results: nothing runs until an action.
    """

    def __init__(self, tables, budget_id: int, as_of: dt.date, factor_year: int | None = None,
                 rule_ids: str | None = None, period_id: int | None = None, cache: bool = False):
        self.t = tables
        self.budget_id = budget_id
        self._cache = cache
        self._kept: list[DataFrame] = []
        # Rules, parsed targets, the queue, results and waves feed several steps.
        # With ``cache`` they are kept in memory (then disk) until ``release``;
        # otherwise each is checkpointed once to the shared folder, so it is
        # computed once and leaves nothing in the session's memory.
        self.rules = self._keep(al.active_rules(tables.allocation_rule, as_of, rule_ids))
        self.targets = self._keep(al.rule_targets(self.rules, tables.cost_center))
        lines = al.candidate_lines(tables.budget_line, budget_id, period_id)
        self.queue = self._keep(al.match_source_lines(self.rules, lines, tables.gl_account, tables.cost_center))
        self._results: DataFrame | None = None
        self._waves: dict[bool, DataFrame] = {}
        year = factor_year if factor_year is not None else as_of.year
        self.factor_periods = tables.fiscal_period.filter(
            (F.col("fiscal_year") == year) & ~F.col("is_adjustment_period"))

    def _keep(self, df: DataFrame, releasable: bool = True) -> DataFrame:
        if not self._cache:
            checkpoint_root(df.sparkSession)
            return df.checkpoint(eager=True)
        df = df.persist()
        if releasable:
            self._kept.append(df)
        return df

    def release(self) -> None:
        """Drop the rules, targets and queue this run kept in memory (results and waves stay readable)."""
        for df in self._kept:
            df.unpersist()
        self._kept.clear()

    def factors(self) -> DataFrame:
        return al.basis_factors(self.rules, self.targets, self.t.cost_center, self.t.budget_line,
                                self.t.gl_account, self.factor_periods, self.budget_id)

    def fixed(self) -> DataFrame:
        return al.allocate_fixed(self.queue, self.targets, self.rules, self.t.gl_account)

    def by_basis(self) -> DataFrame:
        return al.allocate_by_basis(self.queue, self.targets, self.rules, self.factors(), self.t.gl_account)

    def results(self) -> DataFrame:
        """Fixed-percentage and basis results in one shape (the factor stands in for the percentage).

        Built once per run and shared by the waves and the gated results; with
        ``cache`` it is also kept for later actions (a lost block is recomputed
        from its plan).
        """
        if self._results is None:
            cols = ["allocation_rule_id", "budget_line_item_id", "target_position", "target_cost_center_id",
                    "gl_account_id", "fiscal_period_id", "amount", "allocation_percentage", "allocated_amount"]
            basis = self.by_basis().withColumn("allocation_percentage", F.col("factor").cast("decimal(28,6)"))
            self._results = self._keep(self.fixed().select(*cols).unionByName(basis.select(*cols)), False)
        return self._results

    def waves(self, gate: bool = True) -> DataFrame:
        if gate not in self._waves:
            deps = al.rule_dependencies(self.t.allocation_rule, max_depth=None)
            self._waves[gate] = self._keep(al.allocation_waves(self.results(), self.rules, deps, gate=gate), False)
        return self._waves[gate]

    def gated_results(self, gate: bool = True) -> DataFrame:
        """Results of the rules that run: not on a cycle and, with ``gate``, with every prerequisite run."""
        ran = self.waves(gate).filter(F.col("status") == "RAN").select("allocation_rule_id", "wave")
        return self.results().join(ran, "allocation_rule_id")


@dataclass
class AllocationOutcome:
    results: DataFrame
    warnings: DataFrame
    waves: DataFrame
    posted_lines: int


class AllocationRefused(RuntimeError):
    """The budget is unknown or no rule matched any line."""


def allocate_costs(store, budget_id: int, as_of: dt.date, run_time: dt.datetime, rule_ids: str | None = None,
                   period_id: int | None = None, dry_run: bool = False, on_conflict: str = "append",
                   gate: bool = True) -> AllocationOutcome:
    """Run every active rule on a budget and post the results as new lines of that budget.

    Refuses an unknown budget or a run where no rule matched any line.  A dry
    run returns the results without writing.  Posting rewrites only the
    periods with results: sources are flagged allocated and the new lines
    appended (no offsetting credit is booked).
    """
    known = store.budget_header.filter(F.col("budget_header_id") == budget_id).limit(1).count()
    if not known:
        raise AllocationRefused(f"budget {budget_id} does not exist")
    run = AllocationRun(store, budget_id, as_of, rule_ids=rule_ids, period_id=period_id, cache=True)
    if run.queue.limit(1).count() == 0:
        raise AllocationRefused(f"no active rule matches a line of budget {budget_id}")
    results = run.gated_results(gate)
    warnings = al.allocation_warnings(run.queue, run.rules, run.targets)
    waves = run.waves(gate)
    if dry_run:
        return AllocationOutcome(results, warnings, waves, 0)
    results.count()
    touched = results.select(F.lit(budget_id).cast("long").alias("budget_header_id"), "fiscal_period_id")
    lines = store.lines_in(touched)
    first = store.budget_line.agg((F.max("budget_line_item_id") + 1).alias("first_line_id"))
    posted = al.post_allocations(lines, results, budget_id, run_time, first, on_conflict)
    store.replace_slices(store.conform("budget_line", posted))
    added = store.budget_line.filter((F.col("budget_header_id") == budget_id)
                                     & (F.col("source_system") == "ALLOCATION")
                                     & (F.col("last_modified_date_time") == ntz(run_time))).count()
    run.release()
    return AllocationOutcome(results, warnings, waves, added)
