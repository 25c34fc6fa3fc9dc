"""Rounding rules.

Numeric results follow one of two rules: half to even (the rule of NumPy and
of Python's ``round``) or half away from zero (the rule of SQL ``ROUND``).
Both scale first and round to an integer, so the result depends only on the
binary value of ``x * 10**n``; ``+ 0.0`` turns a negative zero into zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even."""
    scale = float(10**digits)
    return F.rint(_col(c) * scale) / scale + F.lit(0.0)


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties away from zero."""
    scale = float(10**digits)
    return F.round(_col(c).cast("double") * scale, 0) / scale + F.lit(0.0)


def exact_decimal(c: Column | str, scale: int = 10) -> Column:
    """The value as a decimal, so that sums and means of figures written with a
    few decimals are exact and a true tie rounds by the rule, not by binary error."""
    return _col(c).cast(f"decimal(38,{scale})")


def round_decimal_half_up(c: Column | str, digits: int) -> Column:
    """Round a decimal half away from zero, returned as a double."""
    return F.round(_col(c), digits).cast("double") + F.lit(0.0)


def round_decimal_half_even(c: Column | str, digits: int) -> Column:
    """Round a decimal half to even, returned as a double."""
    return F.bround(_col(c), digits).cast("double") + F.lit(0.0)
