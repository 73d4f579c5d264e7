"""Exact money arithmetic.

Money is summed and divided as decimals and only turned into doubles at the
output, so rounding is half-up on the exact value rather than on a binary
approximation. ``round_ratio`` divides exactly with integer arithmetic, so a
quotient lying a hair away from a rounding tie is still rounded correctly,
whatever the size of the group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from petmart.model import FINE_TYPE, MONEY_TYPE, SUM_TYPE

_INT = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: Column | str) -> Column:
    """A staged double as exact cents, rounded half up (NULL stays NULL)."""
    return F.round(_col(c).cast("decimal(38,18)"), 2).cast(MONEY_TYPE)


def to_fine(c: Column | str) -> Column:
    """A staged double as an exact micro-unit decimal."""
    return _col(c).cast(FINE_TYPE)


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column, as decimal(38,2)."""
    return F.sum(_col(c).cast(MONEY_TYPE)).cast(SUM_TYPE)


def round_money(c: Column | str) -> Column:
    """Round an exact decimal half up to cents."""
    return F.round(_col(c), 2).cast(SUM_TYPE)


def _units(c: Column, in_scale: int) -> Column:
    # The value as a whole number of 10**-in_scale units.
    return (c.cast(f"decimal(38,{in_scale})") * F.lit(10 ** in_scale)).cast(_INT)


def _floor_div(a: Column, b: Column) -> Column:
    # a div b for non-negative whole decimals; a - pmod(a, b) is a multiple of b,
    # so the decimal division below is exact.
    return ((a - F.pmod(a, b)) / b).cast(_INT)


def round_ratio(num: Column | str, den: Column | str, scale: int = 2, in_scale: int = 6) -> Column:
    """num / den rounded half up (away from zero) to ``scale`` places, exactly.

    Operands are read at ``in_scale`` decimal places. NULL when either is NULL
    or ``den`` is zero. Returns decimal(38, scale).
    """
    n = _units(_col(num), in_scale)
    d = _units(_col(den), in_scale)
    two_d = (F.abs(d) * F.lit(2)).cast(_INT)
    top = (F.abs(n) * F.lit(2 * 10 ** scale) + F.abs(d)).cast(_INT)
    q = F.when(d != 0, _floor_div(top, two_d))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return (signed / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")


def pct_change(current: Column | str, previous: Column | str, scale: int = 2) -> Column:
    """(current - previous) / previous * 100, exact then rounded; NULL if previous is NULL or 0."""
    cur, prev = _col(current), _col(previous)
    return round_ratio((cur - prev) * F.lit(100), prev, scale)


def out(c: Column | str) -> Column:
    """Decimal money as the double the outputs carry."""
    return _col(c).cast("double")
