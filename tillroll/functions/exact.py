"""Exact decimal quotients, rounded half away from zero.

Reports print averages and percentages with two decimals. Spark's decimal
division first rounds a wide quotient to six places, so rounding that again to
two places can be off by one cent (1 x 100 / 20001 would print 0.01 instead of
0.00). Here both operands are scaled to integers and the rounded quotient is
taken with one integer division, which is exact for any decimal(38) input.
A zero or null divisor gives null instead of an error.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _as_column(value: "Column | str") -> Column:
    return F.col(value) if isinstance(value, str) else value


def rounded_ratio(
    numerator: "Column | str",
    denominator: "Column | str",
    *,
    scale: int = 2,
    places: int = 2,
    times: int = 1,
) -> Column:
    """``round(numerator * times / denominator, places)``, exactly.

    ``scale`` is the largest number of decimal places either operand carries
    (2 for money, 0 for counts); both are multiplied by ``10**scale`` so they
    become whole numbers without loss. ``times`` multiplies the numerator
    (100 for a percentage). The result is ``decimal(38, places)``.
    """
    factor = 10**scale
    n = (_as_column(numerator) * F.lit(factor)).cast(_INT) * F.lit(times)
    d = (_as_column(denominator) * F.lit(factor)).cast(_INT)
    unit = 10**places
    # floor((2*unit*|n| + |d|) / (2*|d|)) is |n/d| rounded half up at `places`.
    magnitude = F.call_function(
        "div",
        F.abs(n) * F.lit(2 * unit) + F.abs(d),
        F.nullif(F.abs(d) * F.lit(2), F.lit(0).cast(_INT)),
    )
    signed = magnitude.cast(_INT) * F.signum(n).cast("int") * F.signum(d).cast("int")
    step = Decimal(1).scaleb(-places)
    return (signed.cast(_INT) * F.lit(step)).cast(f"decimal(38,{places})")


def percent(part: "Column | str", whole: "Column | str", *, scale: int = 2) -> Column:
    """``part * 100 / whole`` rounded to two places; null for a zero whole."""
    return rounded_ratio(part, whole, scale=scale, times=100)


def growth_percent(current: "Column | str", previous: "Column | str") -> Column:
    """``(current - previous) * 100 / previous``; null without a previous value."""
    cur, prev = _as_column(current), _as_column(previous)
    return percent(cur - prev, prev)


def round_money(value: "Column | str", places: int = 2) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals)."""
    return F.round(_as_column(value), places)
