"""Rolling forecasts from a budget's history.

A series is (account, cost center) within the base budget.  Every window in
this module is partitioned by the series key, so Spark shuffles the history
once and each series (a few dozen months) is handled inside one task; no
window runs over the whole budget.  Forecast periods are a handful of
calendar rows and are broadcast to the per-series baseline.  Amounts are
doubles here: forecasts are estimates and are rounded once when posted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["gl_account_id", "cost_center_id"]
DEFAULT_SEASONALITY = (1.0,) * 12
Z_95 = 1.96


def seasonal_factors(factors: Sequence[float] | None = None) -> Column:
    """Factor array, index + 1 being the fiscal month; twelve 1.0s by default."""
    values = tuple(factors) if factors is not None else DEFAULT_SEASONALITY
    return F.array(*[F.lit(float(v)) for v in values])


def factor_for_month(factors: Column, month: Column) -> Column:
    """The factor of a fiscal month, NULL where the array has none (e.g. month 13)."""
    return F.when((month >= 1) & (month <= F.size(factors)), F.element_at(factors, month.cast("int")))


def forecast_history(lines: DataFrame, headers: DataFrame, periods: DataFrame, base_id: int,
                     historical_periods: int = 12,
                     seasonality: Sequence[float] | None = None) -> DataFrame:
    """History rows of the base budget from its fiscal year - 1 onward.

    seq numbers each series' rows from 1 by (fiscal_year, fiscal_month, line
    id); weight = 0.9^(historical_periods - seq).  The parameter weights the
    rows, it does not cut the history.
    """
    base_year = (headers.filter(F.col("budget_header_id") == base_id)
                 .select((F.col("fiscal_year") - 1).alias("_from_year")))
    cal = periods.select("fiscal_period_id", "fiscal_year", "fiscal_month")
    rows = (lines.filter(F.col("budget_header_id") == base_id)
            .select("budget_line_item_id", *SERIES, "fiscal_period_id",
                    (F.col("original_amount") + F.col("adjusted_amount")).cast("double").alias("amount"))
            .join(F.broadcast(cal), "fiscal_period_id")
            .join(F.broadcast(base_year), F.col("fiscal_year") >= F.col("_from_year")).drop("_from_year"))
    order = Window.partitionBy(*SERIES).orderBy("fiscal_year", "fiscal_month", "budget_line_item_id")
    factors = seasonal_factors(seasonality)
    return (rows.withColumn("seq", F.row_number().over(order).cast("int"))
            .withColumn("weight", F.pow(F.lit(0.9), F.lit(historical_periods) - F.col("seq")))
            .withColumn("seasonal_factor", F.coalesce(factor_for_month(factors, F.col("fiscal_month")),
                                                      F.lit(1.0))))


def series_features(history: DataFrame) -> DataFrame:
    """Trailing means of 3, 6 and 12 rows, lag 1 (0 if none), lag 12, cyclical change and residual.

    Offsets count rows, not months.
    """
    order = Window.partitionBy(*SERIES).orderBy("seq")

    def trailing(k: int) -> Column:
        return F.avg("amount").over(order.rowsBetween(-(k - 1), 0))

    lag12 = F.lag("amount", 12).over(order)
    return (history.withColumns({
        "ma3": trailing(3), "ma6": trailing(6), "ma12": trailing(12),
        "lag1": F.coalesce(F.lag("amount", 1).over(order), F.lit(0.0)),
        "lag12": lag12,
    }).withColumn("cyclical", F.when(F.col("lag12").isNotNull() & (F.col("lag12") != 0),
                                     (F.col("amount") - F.col("lag12")) / F.col("lag12")).otherwise(F.lit(0.0)))
        .withColumn("residual", F.col("amount") - F.col("ma12")))


def series_percentiles(history: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Interpolated median and the confidence and 1 - confidence percentiles per series."""
    return history.groupBy(*SERIES).agg(
        F.percentile("amount", 0.5).alias("median_amount"),
        F.percentile("amount", confidence).alias("upper_percentile"),
        F.percentile("amount", 1.0 - confidence).alias("lower_percentile"))


def _slope(n: Column, sx: Column, sy: Column, sxy: Column, sxx: Column) -> Column:
    divisor = n * sxx - sx * sx
    return F.when((n > 1) & (divisor != 0), (n * sxy - sx * sy) / divisor).otherwise(F.lit(0.0))


def series_trend(history: DataFrame) -> DataFrame:
    """Per row: the running-count trend and the series' least-squares slope.

    trend = (N*Sxy - Sx*Sy) / (N*Sxx - Sx^2) with N the running row count but
    sums over the whole series (x = seq, y = amount), 0 if N = 1 or the
    divisor is 0.  It equals the true slope only on a series' last row;
    ols_slope is that slope for every row.
    """
    whole = Window.partitionBy(*SERIES)
    x = F.col("seq").cast("double")
    y = F.col("amount")
    sums = history.withColumns({
        "_n": F.count(F.lit(1)).over(whole).cast("double"),
        "_sx": F.sum(x).over(whole), "_sy": F.sum(y).over(whole),
        "_sxy": F.sum(x * y).over(whole), "_sxx": F.sum(x * x).over(whole),
    })
    running = F.col("seq").cast("double")
    return (sums.withColumn("trend", _slope(running, F.col("_sx"), F.col("_sy"), F.col("_sxy"), F.col("_sxx")))
            .withColumn("ols_slope", _slope(F.col("_n"), F.col("_sx"), F.col("_sy"), F.col("_sxy"),
                                            F.col("_sxx")))
            .drop("_n", "_sx", "_sy", "_sxy", "_sxx"))


def baseline_stats(trended: DataFrame) -> DataFrame:
    """Per series: n, weighted average W, mean trend T, OLS slope and sample deviation."""
    return trended.groupBy(*SERIES).agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        (F.sum(F.col("amount") * F.col("weight")) / F.sum("weight")).alias("weighted_average"),
        F.avg("trend").alias("avg_trend"),
        F.first("ols_slope").alias("ols_slope"),
        F.stddev_samp("amount").alias("std_dev"))


def future_periods(history: DataFrame, periods: DataFrame, forecast_periods: int = 12) -> DataFrame:
    """The first open periods above the highest history period of all series, with horizon h from 1."""
    top = history.agg(F.max("fiscal_period_id").alias("_top"))
    open_after = (periods.filter(~F.col("is_closed"))
                  .crossJoin(F.broadcast(top))
                  .filter(F.col("fiscal_period_id") > F.col("_top")))
    by_id = Window.orderBy("fiscal_period_id")  # the calendar is a small fixed table
    return (open_after.withColumn("horizon", F.row_number().over(by_id).cast("int"))
            .filter(F.col("horizon") <= forecast_periods)
            .select("fiscal_period_id", "horizon", "fiscal_year", "fiscal_quarter", "fiscal_month",
                    "period_name"))


def forecast_grid(baseline: DataFrame, future: DataFrame) -> DataFrame:
    """Every series crossed with every forecast period (a bounded, broadcast side)."""
    return baseline.crossJoin(F.broadcast(future))


METHODS = ("WEIGHTED_AVERAGE", "LINEAR_TREND", "EXPONENTIAL", "SEASONAL")


def forecast_amounts(grid: DataFrame, method: str = "WEIGHTED_AVERAGE", growth: float | None = None,
                     seasonality: Sequence[float] | None = None, trend: str = "running") -> DataFrame:
    """Forecast amount and bounds per grid row.

    WEIGHTED_AVERAGE: W * s * (1 + coalesce(g, T))^h, bounds W -/+ 1.96 sd sqrt(h).
    LINEAR_TREND: W + T * (n + h) (T is the OLS slope with trend="ols").
    EXPONENTIAL: W * (1 + coalesce(g, 0.02))^h.
    SEASONAL: W * s * (1 + coalesce(g, 0) * h / 12), NULL where s is missing.
    Other methods give W.  Methods other than the weighted average bound at
    0.8 W and 1.2 W.  A power that overflows to infinity becomes NULL.
    """
    w = F.col("weighted_average")
    h = F.col("horizon").cast("double")
    g = F.lit(growth).cast("double") if growth is not None else None
    factors = seasonal_factors(seasonality)
    s = factor_for_month(factors, F.col("fiscal_month"))
    slope = F.col("ols_slope") if trend == "ols" else F.col("avg_trend")
    if method == "WEIGHTED_AVERAGE":
        rate = g if g is not None else F.col("avg_trend")
        amount = w * F.coalesce(s, F.lit(1.0)) * F.pow(F.lit(1.0) + rate, h)
    elif method == "LINEAR_TREND":
        amount = w + slope * (F.col("n").cast("double") + h)
    elif method == "EXPONENTIAL":
        amount = w * F.pow(F.lit(1.0) + (g if g is not None else F.lit(0.02)), h)
    elif method == "SEASONAL":
        amount = w * s * (F.lit(1.0) + (g if g is not None else F.lit(0.0)) * h / 12.0)
    else:
        amount = w
    amount = F.when(F.abs(amount) < float("inf"), amount)
    if method == "WEIGHTED_AVERAGE":
        spread = F.lit(Z_95) * F.col("std_dev") * F.sqrt(h)
        lower, upper = w - spread, w + spread
    else:
        lower, upper = w * 0.8, w * 1.2
    return grid.withColumns({"forecast_amount": amount, "lower_bound": lower, "upper_bound": upper})


def forecast(lines: DataFrame, headers: DataFrame, periods: DataFrame, base_id: int,
             method: str = "WEIGHTED_AVERAGE", growth: float | None = None,
             seasonality: Sequence[float] | None = None, trend: str = "running",
             historical_periods: int = 12, forecast_periods: int = 12) -> DataFrame:
    """One forecast row per series and forecast period."""
    history = forecast_history(lines, headers, periods, base_id, historical_periods, seasonality)
    base = baseline_stats(series_trend(history))
    grid = forecast_grid(base, future_periods(history, periods, forecast_periods))
    return forecast_amounts(grid, method, growth, seasonality, trend)


FORECAST_COLUMNS = [*SERIES, "fiscal_period_id", "horizon", "forecast_amount", "lower_bound", "upper_bound"]


def forecast_pivot(rows: DataFrame, period_names: list[str]) -> DataFrame:
    """One row per series, one column per forecast period name (alphabetical)."""
    return rows.groupBy(*SERIES).pivot("period_name", sorted(period_names)).agg(F.sum("forecast_amount"))


def forecast_summary(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Forecast and bounds summed by account type, fiscal year and quarter."""
    return (rows.join(F.broadcast(accounts.select("gl_account_id", "account_type")), "gl_account_id")
            .groupBy("account_type", "fiscal_year", "fiscal_quarter")
            .agg(F.sum("forecast_amount").alias("forecast_total"), F.sum("lower_bound").alias("lower_total"),
                 F.sum("upper_bound").alias("upper_total"), F.count(F.lit(1)).alias("row_count")))


def forecast_metrics(features: DataFrame, rows: DataFrame) -> DataFrame:
    """History and forecast point counts, series count, mean absolute residual and overall deviation."""
    hist = features.agg(F.count(F.lit(1)).alias("history_points"),
                        F.count_distinct(*SERIES).alias("series_count"),
                        F.avg(F.abs("residual")).alias("mean_abs_residual"),
                        F.stddev_samp("amount").alias("overall_std_dev"))
    points = rows.agg(F.count(F.lit(1)).alias("forecast_points"))
    return hist.crossJoin(points).select("history_points", "forecast_points", "series_count",
                                         "mean_abs_residual", "overall_std_dev")


def forecast_vs_plan(rows: DataFrame, lines: DataFrame, plan_id: int) -> DataFrame:
    """Forecast against a plan budget per cell within the forecast periods (missing side 0)."""
    cells = [*SERIES, "fiscal_period_id"]
    horizon = rows.select("fiscal_period_id").distinct()
    plan = (lines.filter(F.col("budget_header_id") == plan_id)
            .join(F.broadcast(horizon), "fiscal_period_id", "left_semi")
            .groupBy(*cells)
            .agg(F.sum(F.col("original_amount") + F.col("adjusted_amount")).cast("double").alias("plan_amount")))
    fc = rows.groupBy(*cells).agg(F.sum("forecast_amount").alias("forecast_amount"))
    return (fc.join(plan, cells, "full")
            .select(*cells, F.coalesce(F.col("forecast_amount"), F.lit(0.0)).alias("forecast_amount"),
                    F.coalesce(F.col("plan_amount"), F.lit(0.0)).alias("plan_amount"))
            .withColumn("gap", F.col("plan_amount") - F.col("forecast_amount")))


def forecast_backtest(lines: DataFrame, headers: DataFrame, periods: DataFrame, accounts: DataFrame, base_id: int,
                      year: int, methods: dict[str, dict]) -> DataFrame:
    """Errors of each method's forecast of ``year`` from the year before, per account type, with a rank.

    ``methods`` maps a method to its arguments for ``forecast_amounts``.  All
    methods are columns of one grid, which meets the actual amounts once.
    Cells without a forecast or without an actual line do not count.
    """
    history = forecast_history(lines, headers, periods.filter(F.col("fiscal_year") == year - 1), base_id)
    months = (periods.filter((F.col("fiscal_year") == year) & F.col("fiscal_month").between(1, 12))
              .select("fiscal_period_id", "fiscal_month", F.col("fiscal_month").cast("int").alias("horizon")))
    grid = forecast_grid(baseline_stats(series_trend(history)), months)
    for method, arguments in methods.items():
        grid = forecast_amounts(grid, method, **arguments).withColumnRenamed("forecast_amount", f"_by_{method}")
    cells = [*SERIES, "fiscal_period_id"]
    actual = (lines.filter(F.col("budget_header_id") == base_id)
              .join(F.broadcast(months.select("fiscal_period_id")), "fiscal_period_id", "left_semi").groupBy(*cells)
              .agg(F.sum(F.col("original_amount") + F.col("adjusted_amount")).cast("double").alias("actual")))
    tried = F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.col(f"_by_{m}").alias("amount")) for m in methods]))
    rows = (grid.join(actual, cells)
            .join(F.broadcast(accounts.select("gl_account_id", "account_type")), "gl_account_id")
            .select("account_type", "actual", tried.alias("f"))
            .select("account_type", "f.method", "actual", (F.col("f.amount") - F.col("actual")).alias("error"))
            .filter(F.col("error").isNotNull()))
    size = F.sum(F.abs("actual"))
    found = rows.groupBy("method", "account_type").agg(
        F.count(F.lit(1)).alias("cell_count"), F.avg(F.abs("error")).alias("mean_abs_error"),
        F.avg("error").alias("mean_error"), F.when(size != 0, F.sum(F.abs("error")) / size).alias("error_ratio"))
    best = Window.partitionBy("account_type").orderBy("mean_abs_error", "method")  # one row per method
    return found.withColumn("error_rank", F.row_number().over(best).cast("int"))
