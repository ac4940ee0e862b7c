"""Exact decimal arithmetic for money and rates.

Money is never a double. A ratio is computed with enough fractional digits
that rounding it once, half-up, equals rounding the exact quotient, and a
zero or NULL denominator gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str, scale: int, precision: int = 38) -> Column:
    """``num / den`` rounded half-up to ``scale`` places, NULL when den is 0.

    The numerator is widened to ``decimal(28, 4)`` and the denominator to
    ``decimal(20, 2)``, so Spark keeps at least ten fractional digits in the
    quotient; a half-way tie can therefore only be misjudged for denominators
    above 10^8, far beyond per-group counts.
    """
    n = _col(num).cast("decimal(28,4)")
    d = _col(den).cast("decimal(20,2)")
    q = F.try_divide(n, F.when(d != 0, d))
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def percent(num: Column | str, den: Column | str, scale: int, precision: int = 38) -> Column:
    """``100 * num / den`` rounded half-up; NULL when den is 0."""
    return ratio(_col(num).cast("decimal(28,4)") * 100, den, scale, precision)


def mean_price_amount(quantity: Column | str, price_sum: Column | str, price_count: Column | str) -> Column:
    """``quantity * sum(price) / count(price)`` rounded half-up to cents once.

    The product is formed before the division so the unrounded mean price is
    never truncated: 30,000 units at prices 1, 1 and 2 give 40000.00. An
    amount that ``decimal(14, 2)`` cannot hold is NULL.
    """
    num = _col(quantity).cast("decimal(20,0)") * _col(price_sum).cast("decimal(22,2)")
    return ratio(num.try_cast("decimal(28,4)"), price_count, 2).try_cast("decimal(14,2)")


def round_money(c: Column | str, precision: int = 14) -> Column:
    return F.round(_col(c), 2).cast(f"decimal({precision},2)")


def sum_money(c: Column | str, precision: int = 24) -> Column:
    """Exact sum of a 2-decimal money column, added as 64-bit integer cents.

    A decimal sum widens past 18 digits and falls back to arbitrary
    precision arithmetic; integer cents stay in generated 64-bit code. An
    overflow (beyond 9.2e16 currency units) raises instead of wrapping.
    """
    cents = F.sum((_col(c) * 100).cast("bigint"))
    return (cents.cast("decimal(20,0)") * F.lit(0.01).cast("decimal(3,2)")).cast(f"decimal({precision},2)")
