"""Column expressions shared by every operator."""

from fundspark.functions.parse import parse_date, parse_month, parse_number
from fundspark.functions.rounding import (
    exact_decimal,
    round_decimal_half_even,
    round_decimal_half_up,
    round_half_even,
    round_half_up,
)
from fundspark.functions.text import strip, title_case, upper_strip

__all__ = [
    "exact_decimal",
    "parse_date",
    "parse_month",
    "parse_number",
    "round_decimal_half_even",
    "round_decimal_half_up",
    "round_half_even",
    "round_half_up",
    "strip",
    "title_case",
    "upper_strip",
]
