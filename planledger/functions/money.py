"""Money as exact decimals.

Amounts are decimal(19,4).  Sums widen to decimal(29,4) inside an aggregate
and are cast back at the end; products and quotients are formed on operands
narrowed first so that Spark never has to drop scale to stay within 38 digits.
Rounding of a decimal with ``round`` is half away from zero; ``ceil`` and
``floor`` go toward +infinity and -infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"
PERCENT = "decimal(8,6)"
FACTOR = "decimal(18,10)"
WEIGHT = "decimal(18,6)"


def money(col: Column | str) -> Column:
    """Cast to the money type."""
    return (F.col(col) if isinstance(col, str) else col).cast(MONEY)


def final_amount(prefix: str = "") -> Column:
    """A line's final amount: original + adjusted, exact in decimal(19,4)."""
    return (F.col(f"{prefix}original_amount") + F.col(f"{prefix}adjusted_amount")).cast(MONEY)


def sum_money(col: Column | str) -> Column:
    """Sum of money values as money; NULL inputs are skipped, no rows give 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def round_at(value: Column, precision: Column, method: Column, max_precision: int = 4) -> Column:
    """Round a decimal at a per-row precision with a per-row method.

    ``method`` UP rounds toward +infinity, DOWN toward -infinity, anything
    else half away from zero.  The precision is capped at ``max_precision``
    (and floored at 0); Spark needs a constant scale, so each precision is
    its own branch.
    """
    p = F.least(F.greatest(precision.cast("int"), F.lit(0)), F.lit(max_precision))
    expr = None
    for scale in range(max_precision + 1):
        branch = (
            F.when(method == "UP", F.ceil(value, F.lit(scale)))
            .when(method == "DOWN", F.floor(value, F.lit(scale)))
            .otherwise(F.round(value, scale))
        ).cast(MONEY)
        expr = F.when(p == scale, branch) if expr is None else expr.when(p == scale, branch)
    return expr


def format_fixed4(value: Column) -> Column:
    """Text of a decimal with exactly 4 decimals and a leading '-' when negative."""
    return value.cast("decimal(38,4)").cast("string")
