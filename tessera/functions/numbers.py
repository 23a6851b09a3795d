"""Exact numeric expressions: text to numbers, money in decimals, rounded ratios.

Sums of money are kept in decimals and rounded once, half away from zero, at the end;
ratios are computed as decimal quotients so the rounding sees the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^\s*[+-]?\d+\s*$"
_DEC_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"

# Type of one line's revenue: decimal(12,2) price x int quantity x decimal(5,2) factor.
REVENUE_TYPE = "decimal(38,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c) -> Column:
    """Whole-number text (spaces around allowed) to int; anything else null."""
    s = _col(c)
    return F.when(s.rlike(_INT_TEXT), F.regexp_replace(s, r"\s", "").try_cast("int"))


def parse_decimal(c, precision: int, scale: int) -> Column:
    """Plain decimal text (spaces around allowed) to ``decimal(p,s)``; else null."""
    s = _col(c)
    return F.when(s.rlike(_DEC_TEXT),
                  F.regexp_replace(s, r"\s", "").try_cast(f"decimal({precision},{scale})"))


def line_revenue(quantity="quantity", unit_price="unit_price", discount="discount_percent") -> Column:
    """``quantity x unit_price x (1 - discount / 100)``, exact; returns are negative.

    Evaluated as ``q x p x (100 - d) x 0.01`` so every step is an exact decimal product.
    """
    q, p, d = _col(quantity), _col(unit_price), _col(discount)
    return (q.cast("decimal(10,0)") * p * (F.lit(100).cast("decimal(3,0)") - d)
            * F.lit(0.01).cast("decimal(2,2)"))


def round_money(c, places: int = 2) -> Column:
    """Round a decimal half away from zero and present it as double."""
    return F.round(_col(c), places).cast("double")


def exact_ratio(numerator, denominator, scale: int = 100, places: int = 2,
                as_double: bool = True, integral: bool = True) -> Column:
    """``numerator x scale / denominator`` rounded half away from zero; null if the
    denominator is 0 or null.

    Counts (``integral``) are widened to ``decimal(20,0)``, which leaves 14 exact
    fractional digits in the quotient; money sums use ``decimal(24,6)``.
    """
    kind = "decimal(20,0)" if integral else "decimal(24,6)"
    n = _col(numerator).cast(kind)
    d = _col(denominator).cast(kind)
    q = F.try_divide(n * F.lit(scale).cast("decimal(4,0)"), d)
    r = F.round(q, places)
    return r.cast("double") if as_double else r


def exact_mean(total, count, places: int = 2, as_double: bool = True) -> Column:
    """Mean from a decimal or integer sum and a count, rounded half away from zero."""
    t = _col(total).cast("decimal(30,6)")
    n = _col(count).cast("decimal(20,0)")
    r = F.round(F.try_divide(t, n), places)
    return r.cast("double") if as_double else r
