"""Lenient parsers: bad input becomes null, never an error.

Raw exports carry numbers and dates as text. ``try_cast`` alone is not
strict enough (it accepts ``NaN`` and ``Infinity``), so numbers must hold no other
characters than decimal ones and dates must have an exact shape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundspark.functions.text import strip

# A text of the characters of decimal numbers alone that can be cast is a number
# with an optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[0-9.+eE-]+\z"
# An ISO month, exactly.
MONTH_PATTERN = r"^\d{4}-\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str, dtype: str = "double") -> Column:
    """Stripped text that is a decimal number, as ``dtype``; otherwise null.

    ``dtype='bigint'`` truncates a fractional value towards zero.
    """
    text = _col(c)
    bare = strip(text)
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")).otherwise(
        F.when(bare.rlike(NUMBER_PATTERN), bare.try_cast("double")))
    return value if dtype == "double" else value.try_cast(dtype)


def parse_date(c: Column | str) -> Column:
    """Text that is a valid ``yyyy-MM-dd`` calendar date, as a date; otherwise null."""
    s = _col(c)
    # A cast also takes shorter parts, space and times, so the places of the dashes and both ends are checked.
    year, dashes, end = F.substring(s, 1, 4), F.concat(F.substring(s, 5, 1), F.substring(s, 8, 1)), F.substring(s, 10, 1)
    shaped = (F.length(s) == 10) & (year > "0000") & (dashes == "--") & end.between("0", "9")
    return F.when(shaped, s.try_cast("date"))


def parse_month(c: Column | str) -> Column:
    """Text ``yyyy-MM`` as the first day of that month; otherwise null."""
    s = _col(c)
    return F.when(
        s.rlike(MONTH_PATTERN), F.try_to_date(F.concat(s, F.lit("-01")), "yyyy-MM-dd")
    )
