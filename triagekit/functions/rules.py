"""The two cleaning rule sets for arrival records.

The *window* rules serve the trailing-window report; the *live* rules serve the
running counters. They differ on purpose and both are kept:

============================  =========================  ===========================
case                          window rules               live rules
============================  =========================  ===========================
bad age, good wait            age 0.0, wait kept         both 0.0 (row still counts)
blank department              '' (stays blank)           'Unknown'
tab-padded text               not trimmed                stripped
============================  =========================  ===========================

These are column expressions for flags and departments. The measures are read
by ``operators.cleaning.with_clean_fields``, once per row and in their own projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triagekit.functions.text import blank_to_null, strip_ws, trim_spaces

ADMITTED = "true"
DISCHARGED = "false"


# ---- window rules -----------------------------------------------------------

def window_flag(raw: Column) -> Column:
    """Flag trimmed of U+0020 spaces and lower-cased; null stays null."""
    return F.lower(trim_spaces(raw))


def window_department(raw: Column) -> Column:
    """Null read as 'Unknown', then U+0020 spaces trimmed; a blank stays ''."""
    return trim_spaces(F.coalesce(raw, F.lit("Unknown")))


# ---- live rules -------------------------------------------------------------

def live_flag(raw: Column) -> Column:
    """Flag stripped of all white space and lower-cased; null read as ''."""
    return F.lower(strip_ws(F.coalesce(raw, F.lit(""))))


def live_department(raw: Column) -> Column:
    """Stripped of white space; null, empty or blank becomes 'Unknown'."""
    return F.coalesce(blank_to_null(raw), F.lit("Unknown"))


def flag_status(flag: Column) -> Column:
    """'admitted' for exactly 'true', 'discharged' for exactly 'false', else null."""
    return (F.when(flag == F.lit(ADMITTED), F.lit("admitted"))
            .when(flag == F.lit(DISCHARGED), F.lit("discharged")))
