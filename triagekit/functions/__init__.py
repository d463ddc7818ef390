"""Column expressions: text cleaning, number reading and the two rule sets."""

from triagekit.functions.numbers import (
    NUMBER_PATTERN, count_value, is_number, number_or_zero, parse_number, with_numbers,
)
from triagekit.functions.rules import ADMITTED, DISCHARGED, flag_status, live_department, live_flag, window_department, window_flag
from triagekit.functions.text import blank_to_null, strip_ws, trim_spaces

__all__ = [
    "NUMBER_PATTERN", "count_value", "is_number", "number_or_zero", "parse_number", "with_numbers",
    "ADMITTED", "DISCHARGED", "flag_status", "live_department", "live_flag", "window_department", "window_flag", "blank_to_null", "strip_ws", "trim_spaces",
]
