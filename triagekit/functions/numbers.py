"""Number reading shared by both cleaning rule sets and the counter store.

A value is a number when, trimmed of ASCII spaces and control characters, it
is a finite ASCII decimal with an optional sign, fraction, exponent and a
trailing d or f type suffix ('1e2', ' 37 ', '12d' are numbers; '', '1_000',
'NaN', 'inf' and non-ASCII digits are not). NUMBER_PATTERN states that rule.

Spark's own string-to-double cast reads exactly this decimal grammar, and
beyond it only hexadecimal floats ('0x1p3') and the literals NaN and Infinity.
So a number is read with the native cast, text holding an 'x' is refused (no
decimal contains one), and the finiteness test refuses NaN, Infinity and
overflow such as '1e400'. This keeps parsing out of the regular-expression
engine on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII controls and space, which are trimmed around a number.
_EDGE = "[\\x00-\\x20]*"
_DECIMAL = "([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?"
NUMBER_PATTERN = "^" + _EDGE + _DECIMAL + _EDGE + "$"


def _finite(d: Column) -> Column:
    """d when it is finite, else null (inf * 0 and NaN * 0 are NaN)."""
    return F.when(d * F.lit(0.0) == F.lit(0.0), d)


def _cast_number(c: Column) -> Column:
    """The cast value, or null for hexadecimal text."""
    return F.when(~c.contains("x") & ~c.contains("X"), c.try_cast("double"))


def parse_number(c: Column) -> Column:
    """The double value of a number, or null when the text is not a number.

    For a few values this is fine as is. On large inputs prefer
    ``with_numbers``, which reads each text once per row.
    """
    return _finite(_cast_number(c))


def with_numbers(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add one parsed-number column per ``{new_column: text_column}`` pair.

    The cast runs once per value in its own projection; the finiteness test
    reads that result twice, so Catalyst keeps the projection instead of
    inlining (and repeating) it downstream.
    """
    raw = {f"__num_{new}": _cast_number(F.col(src)) for new, src in columns.items()}
    out = df.withColumns(raw).withColumns({new: _finite(F.col(f"__num_{new}")) for new in columns})
    return out.drop(*raw)


def is_number(c: Column) -> Column:
    """True when the text is a number; false for null."""
    return F.coalesce(parse_number(c).isNotNull(), F.lit(False))


def number_or_zero(c: Column) -> Column:
    """Window rule: the number, else 0.0 (null, blank, malformed, non-finite)."""
    return F.coalesce(parse_number(c), F.lit(0.0))


def count_value(c: Column) -> Column:
    """A stored count: the number truncated toward zero, else 0."""
    return F.coalesce(parse_number(c).try_cast("bigint"), F.lit(0).cast("bigint"))
