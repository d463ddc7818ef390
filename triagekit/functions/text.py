"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triagekit.schema import WHITESPACE


def strip_ws(c: Column) -> Column:
    """Strip every white-space character (see schema.WHITESPACE) at both ends."""
    return F.btrim(c, F.lit(WHITESPACE))


def trim_spaces(c: Column) -> Column:
    """Strip U+0020 spaces only at both ends; tabs and other white space stay."""
    return F.btrim(c, F.lit(" "))


def blank_to_null(c: Column) -> Column:
    """Null for a null, empty or all-white-space value, else the value."""
    return F.nullif(strip_ws(c), F.lit(""))
