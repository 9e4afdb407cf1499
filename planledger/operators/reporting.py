"""Budget reports: summary, variance, version changes, audit samples.

Every report aggregates budget lines before it joins descriptive tables, so
the joins see one row per cell instead of one per line.  The calendar, the
chart of accounts and budget headers are small fixed tables and are
broadcast; cost centers grow with the business and are left to the planner
and adaptive execution, which broadcast them only when their measured size
allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planledger.functions.money import MONEY, final_amount, sum_money
from planledger.functions.text import entity_code
from planledger.functions.topk import top_k_per_group
from planledger.operators.hierarchy import parent_chains

CELL = ["gl_account_id", "cost_center_id", "fiscal_period_id"]


def with_derived_columns(lines: DataFrame) -> DataFrame:
    """Budget lines with final_amount (original + adjusted) and has_allocation_source."""
    return lines.withColumns({
        "final_amount": final_amount(),
        "has_allocation_source": F.col("allocation_source_line_id").isNotNull(),
    })


def with_row_hash(lines: DataFrame) -> DataFrame:
    """Content hash for change detection: SHA-256 of account|cost center|period|final (4 decimals)."""
    text = F.concat_ws("|", F.col("gl_account_id").cast("string"), F.col("cost_center_id").cast("string"),
                       F.col("fiscal_period_id").cast("string"), final_amount().cast("string"))
    return lines.withColumn("row_hash", F.sha2(text, 256))


def budget_summary(lines: DataFrame, headers: DataFrame, accounts: DataFrame,
                   cost_centers: DataFrame, periods: DataFrame) -> DataFrame:
    """Amounts per (budget, account, cost center, period) with descriptive attributes.

    Only lines whose budget, account, cost center and period all exist count.
    NULL local and reporting amounts count as 0.  No roll-up.
    """
    keys = ["budget_header_id", *CELL]
    sums = lines.groupBy(*keys).agg(
        sum_money("original_amount").alias("original_amount"),
        sum_money("adjusted_amount").alias("adjusted_amount"),
        sum_money(final_amount()).alias("final_amount"),
        sum_money("local_currency_amount").alias("local_amount"),
        sum_money("reporting_currency_amount").alias("reporting_amount"),
        F.count(F.lit(1)).alias("line_count"),
    )
    return (
        sums.join(F.broadcast(headers.select("budget_header_id", "budget_code")), "budget_header_id")
        .join(F.broadcast(accounts.select("gl_account_id", "account_number", "account_type")), "gl_account_id")
        .join(cost_centers.select("cost_center_id", "cost_center_code"), "cost_center_id")
        .join(F.broadcast(periods.select("fiscal_period_id", "fiscal_year", "fiscal_month")), "fiscal_period_id")
        .select(*keys, "budget_code", "account_number", "account_type", "cost_center_code",
                "fiscal_year", "fiscal_month", "original_amount", "adjusted_amount", "final_amount",
                "local_amount", "reporting_amount", "line_count")
    )


def variance_cells(lines: DataFrame, base_id: int, comparison_id: int,
                   keys: list[str] | None = None) -> DataFrame:
    """Base and comparison totals per key, from one pass over both budgets.

    A conditional aggregate replaces a full outer join of two aggregates: a
    single shuffle, and a key present in either budget appears once with the
    missing side as 0.
    """
    keys = keys or CELL
    amount = final_amount()
    budget = F.col("budget_header_id")
    return (
        lines.filter(budget.isin(base_id, comparison_id))
        .groupBy(*keys)
        .agg(sum_money(F.when(budget == base_id, amount)).alias("base_amount"),
             sum_money(F.when(budget == comparison_id, amount)).alias("comparison_amount"))
    )


def budget_variance(lines: DataFrame, base_id: int, comparison_id: int,
                    threshold_pct: float = 100.0, fiscal_year: int | None = None,
                    cost_center_id: int | None = None, account_type: str | None = None,
                    periods: DataFrame | None = None, accounts: DataFrame | None = None) -> DataFrame:
    """Variance of one budget against another per cell, with direction and a threshold flag.

    variance = comparison - base; variance_pct = variance / base * 100 with a
    signed base (NULL at 0).  The direction ignores the account type.  The
    threshold flags rows, it does not filter them.  Optional filters keep one
    fiscal year (needs ``periods``), one cost center or one account type
    (needs ``accounts``); each is applied to the lines before aggregating.
    """
    if cost_center_id is not None:
        lines = lines.filter(F.col("cost_center_id") == cost_center_id)
    if fiscal_year is not None:
        year = periods.filter(F.col("fiscal_year") == fiscal_year).select("fiscal_period_id")
        lines = lines.join(F.broadcast(year), "fiscal_period_id", "left_semi")
    if account_type is not None:
        kind = accounts.filter(F.col("account_type") == account_type).select("gl_account_id")
        lines = lines.join(F.broadcast(kind), "gl_account_id", "left_semi")
    cells = variance_cells(lines, base_id, comparison_id)
    variance = (F.col("comparison_amount") - F.col("base_amount")).cast(MONEY)
    pct = F.when(F.col("base_amount") != 0,
                 F.col("variance").cast("double") / F.col("base_amount").cast("double") * 100.0)
    return (
        cells.withColumn("variance", variance)
        .withColumn("variance_pct", pct)
        .withColumn("direction", F.when(F.col("variance") > 0, "FAVORABLE")
                    .when(F.col("variance") < 0, "UNFAVORABLE").otherwise("ON_TARGET"))
        .withColumn("flagged", F.coalesce(F.abs(F.col("variance_pct")) > threshold_pct, F.lit(False)))
        .select(*CELL, "base_amount", "comparison_amount", "variance", "variance_pct",
                "direction", "flagged")
    )


def budget_version_changes(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Cell-level changes between consecutive versions of each budget code.

    Each header is compared with the previous version of its code.  Headers
    are few, so the version pairs are broadcast; each line is tagged with the
    pairs its budget takes part in (as the newer or the older side) and two
    aggregates classify the cells, with no join between large inputs.
    """
    by_code = Window.partitionBy("budget_code").orderBy("version_number", "budget_header_id")
    pairs = (headers.select("budget_code", "version_number", "budget_header_id")
             .withColumn("older_id", F.lag("budget_header_id").over(by_code))
             .filter(F.col("older_id").isNotNull()))
    roles = pairs.select("budget_code", "version_number", F.col("budget_header_id").alias("_budget"),
                         F.lit(True).alias("_newer")).unionByName(
        pairs.select("budget_code", "version_number", F.col("older_id").alias("_budget"),
                     F.lit(False).alias("_newer")))
    cell_totals = (lines.groupBy("budget_header_id", *CELL)
                   .agg(sum_money(final_amount()).alias("_total")))
    tagged = cell_totals.join(F.broadcast(roles), F.col("budget_header_id") == F.col("_budget"))
    per_cell = tagged.groupBy("budget_code", "version_number", *CELL).agg(
        F.max(F.col("_newer").cast("int")).alias("_in_new"),
        F.max((~F.col("_newer")).cast("int")).alias("_in_old"),
        sum_money(F.when(F.col("_newer"), F.col("_total"))).alias("_new_total"),
        sum_money(F.when(~F.col("_newer"), F.col("_total"))).alias("_old_total"),
    )
    changes = per_cell.groupBy("budget_code", "version_number").agg(
        F.count(F.when((F.col("_in_new") == 1) & (F.col("_in_old") == 0), 1)).alias("added_cells"),
        F.count(F.when((F.col("_in_new") == 0) & (F.col("_in_old") == 1), 1)).alias("removed_cells"),
        F.count(F.when((F.col("_in_new") == 1) & (F.col("_in_old") == 1)
                       & (F.col("_new_total") != F.col("_old_total")), 1)).alias("changed_cells"),
        F.count(F.when((F.col("_in_new") == 1) & (F.col("_in_old") == 1)
                       & (F.col("_new_total") == F.col("_old_total")), 1)).alias("unchanged_cells"),
        sum_money(F.col("_new_total") - F.col("_old_total")).alias("net_change"),
    )
    # Version pairs whose budgets have no lines at all still get a row.
    return (pairs.select("budget_code", "version_number")
            .join(changes, ["budget_code", "version_number"], "left")
            .select("budget_code", "version_number",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("added_cells", "removed_cells", "changed_cells", "unchanged_cells")],
                    F.coalesce(F.col("net_change"), F.lit(0)).cast(MONEY).alias("net_change")))


def allocation_control_totals(lines: DataFrame) -> DataFrame:
    """Per budget, the final amount of lines flagged as allocated and of the rest."""
    amount = final_amount()
    flagged = F.coalesce(F.col("is_allocated"), F.lit(False))
    return lines.groupBy("budget_header_id").agg(
        sum_money(F.when(flagged, amount)).alias("allocated_total"),
        sum_money(F.when(~flagged, amount)).alias("unallocated_total"),
    )


def top_expense_cost_centers(lines: DataFrame, accounts: DataFrame, cost_centers: DataFrame,
                             budget_id: int, k: int = 10) -> DataFrame:
    """The k cost centers with the largest expense (type X accounts) per entity in one budget.

    Ties go to the lower cost center id.  Ranking is salted per entity, so a
    very large entity is ranked by many tasks.
    """
    expense_accounts = accounts.filter(F.col("account_type") == "X").select("gl_account_id")
    per_cc = (lines.filter(F.col("budget_header_id") == budget_id)
              .join(F.broadcast(expense_accounts), "gl_account_id", "left_semi")
              .groupBy("cost_center_id").agg(sum_money(final_amount()).alias("expense")))
    with_entity = per_cc.join(cost_centers.select("cost_center_id", "cost_center_code"), "cost_center_id") \
        .withColumn("entity_code", entity_code("cost_center_code"))
    ranked = top_k_per_group(with_entity, ["entity_code"],
                             [F.col("expense").desc(), F.col("cost_center_id").asc()], k,
                             salt_of=F.col("cost_center_id"))
    return ranked.select("entity_code", "rank", "cost_center_id", "expense")


def missing_budget_submissions(lines: DataFrame, cost_centers: DataFrame, budget_id: int,
                               reference_budget_id: int) -> DataFrame:
    """Active leaf cost centers with no line in a budget, with their line count in another."""
    parents = cost_centers.select(F.col("parent_cost_center_id").alias("cost_center_id")) \
        .filter(F.col("cost_center_id").isNotNull())
    leaves = (cost_centers.filter(F.col("is_active"))
              .join(parents, "cost_center_id", "left_anti")
              .select("cost_center_id", "cost_center_code"))
    submitted = lines.filter(F.col("budget_header_id") == budget_id).select("cost_center_id")
    reference = (lines.filter(F.col("budget_header_id") == reference_budget_id)
                 .groupBy("cost_center_id").agg(F.count(F.lit(1)).alias("reference_lines")))
    return (leaves.join(submitted, "cost_center_id", "left_anti")
            .join(reference, "cost_center_id", "left")
            .select("cost_center_id", "cost_center_code",
                    F.coalesce(F.col("reference_lines"), F.lit(0)).cast("long").alias("reference_lines")))


def approx_amount_quantiles(lines: DataFrame, accounts: DataFrame,
                            probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of final amounts per budget and account type.

    ``percentile_approx`` keeps a mergeable sketch per group (partial
    aggregation before the shuffle), so a huge group costs no more memory
    than a small one; its rank error is at most 1/accuracy of the group size.
    """
    amount = final_amount()
    q = F.percentile_approx(amount, list(probabilities), accuracy)
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    agg = (lines.join(F.broadcast(accounts.select("gl_account_id", "account_type")), "gl_account_id")
           .groupBy("budget_header_id", "account_type")
           .agg(q.alias("_q"), F.count(F.lit(1)).alias("line_count")))
    return agg.select("budget_header_id", "account_type",
                      *[F.col("_q")[i].cast(MONEY).alias(n) for i, n in enumerate(names)], "line_count")


def monetary_unit_sample(lines: DataFrame, budget_id: int, interval: float = 250000.0,
                         seed: int = 20260930) -> DataFrame:
    """Audit sample with probability proportional to amount.

    A line is in the sample with probability min(1, abs(final) / interval);
    zero lines never.  The draw is a hash of the line id and the seed, so a
    re-run or a recomputed partition selects the same lines.
    """
    amount = final_amount()
    prob = F.least(F.abs(amount).cast("double") / F.lit(interval), F.lit(1.0))
    draw = (F.pmod(F.xxhash64(F.col("budget_line_item_id"), F.lit(seed)), F.lit(1 << 52)).cast("double")
            / float(1 << 52))
    return (lines.filter(F.col("budget_header_id") == budget_id)
            .select("budget_line_item_id", amount.alias("final_amount"), prob.alias("probability"))
            .filter((F.col("final_amount") != 0) & (F.lit(1.0) - draw <= F.col("probability"))))


def changed_budgets(lines: DataFrame, since: Column) -> DataFrame:
    """Budget ids with a line modified at or after ``since``."""
    return (lines.filter(F.col("last_modified_date_time") >= since)
            .select("budget_header_id").distinct())


def account_rollup(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Budget totals rolled up the chart-of-accounts tree.

    Per budget and every account, the final amount and line count of lines
    on that account or any account below it (following parent_account_id).
    The chart of accounts is a small fixed table, so its ancestor pairs are
    broadcast; lines are summed per (budget, account) before the join.
    """
    chains = parent_chains(accounts, "gl_account_id", "parent_account_id", None, stop_on_revisit=True)
    pairs = chains.select(F.col("node_id").alias("gl_account_id"),
                          F.explode(F.transform("chain", lambda e: e["id"])).alias("ancestor_id"))
    per_account = lines.groupBy("budget_header_id", "gl_account_id").agg(
        F.sum(final_amount()).alias("_amount"), F.count(F.lit(1)).alias("_n"))
    rolled = (per_account.join(F.broadcast(pairs), "gl_account_id")
              .groupBy("budget_header_id", F.col("ancestor_id").alias("gl_account_id"))
              .agg(sum_money("_amount").alias("final_amount"), F.sum("_n").cast("long").alias("line_count")))
    attrs = accounts.select("gl_account_id", "account_number", "account_level")
    return rolled.join(F.broadcast(attrs), "gl_account_id").select(
        "budget_header_id", "gl_account_id", "account_number", F.col("account_level").cast("int"),
        "final_amount", "line_count")
