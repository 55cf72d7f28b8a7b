"""Shared measures and exact rounding.

Rates, averages and percentages over integer counts are rounded half up
(away from zero) with integer arithmetic, so results do not depend on how a
binary double happens to represent a tie such as 0.105. Money stays decimal
until output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk classes, in report order.
RISK_LEVELS = ["High", "Medium", "Low"]
# Alphabetical order used for label encoding.
RISK_LABELS_ALPHABETICAL = ["High", "Low", "Medium"]


def risk_level(delay: Column, profit: Column) -> Column:
    """High when late and loss-making, Medium when exactly one holds, else Low.

    A null delay counts as not late and a null profit as not loss-making.
    """
    late = F.coalesce(delay > 0, F.lit(False))
    loss = F.coalesce(profit < 0, F.lit(False))
    return F.when(late & loss, "High").when(late | loss, "Medium").otherwise("Low")


def half_up_ratio(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` rounded half up to ``scale`` decimals, for integer columns.

    Exact: the quotient is formed with integer arithmetic and only the final
    value is a double. Null when ``den`` is null or not positive.
    """
    factor = 10**scale
    a = F.abs(num).cast("long") * (2 * factor) + den.cast("long")
    b = den.cast("long") * 2
    quotient = (a - F.pmod(a, b)) / b
    signed = F.when(num < 0, -quotient).otherwise(quotient)
    return F.when(den > 0, signed / F.lit(float(factor)))


def pct(part: Column, whole: Column, scale: int = 2) -> Column:
    """100 * part / whole, half up to ``scale`` decimals (integer inputs)."""
    return half_up_ratio(part.cast("long") * 100, whole, scale)


def mean_half_up(col: Column, scale: int = 2) -> Column:
    """Aggregate: mean of an integer column, nulls skipped, half up to ``scale`` decimals."""
    return half_up_ratio(F.sum(col), F.count(col), scale)


def count_when(cond: Column) -> Column:
    """Aggregate: rows where ``cond`` is true, as bigint."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def money(col: Column) -> Column:
    """Decimal money value as an output double."""
    return col.cast("double")


def money_sum(col: Column) -> Column:
    """Aggregate: exact decimal sum of money (already 2 decimals), as double."""
    return F.sum(col).cast("double")


def decimal_pct(num: Column, den: Column, scale: int = 2) -> Column:
    """100 * num / den for decimal sums, half up; null when den is 0 or null."""
    return F.round(F.try_divide(num * F.lit(100), den), scale).cast("double")


def delayed(delay: Column) -> Column:
    return F.coalesce(delay > 0, F.lit(False))


def on_time(delay: Column) -> Column:
    return F.coalesce(delay <= 0, F.lit(False))


def round_half_up(col: Column, scale: int) -> Column:
    """Half-up rounding of a double through its shortest decimal text."""
    return F.round(col.cast("decimal(38,12)"), scale).cast("double")
