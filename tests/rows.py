"""Small archive rows built by the tests, including odd ones."""

from __future__ import annotations

import datetime as dt

from triagekit.schema import ARCHIVE_SCHEMA


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


# Archive rows made up for the tests, dated 2024-01-01, exercising both rule sets; the report is taken as
# of 12:00:00. Columns: stored_at, age_raw, wait_raw, flag_raw, dept_raw.
EDGE_ROWS = [
    ("11:00:00", "40", "30", "True", "Orthopedics"),          # inclusive lower bound
    ("10:59:59.999", "80", "60", "False", "Psychiatry"),      # just outside the hour
    ("11:10:00", "20", "10", " FALSE ", " Cardiology "),      # spaces and case
    ("11:20:00", "", "20", "true", ""),                      # empty measure, blank department
    ("11:30:00", "abc", "50", "false", "Neurology"),          # bad age drops the live wait
    ("11:40:00", "30", "n/a", "yes", "None"),                 # bad wait; unclassified flag
    ("11:50:00", None, None, None, None),                     # missing fields
    ("11:55:00", "50", "15", "\ttrue", "\tCardiology"),       # only the live rules strip tabs
    ("11:58:00", "10", "5", "False", "cardiology"),           # departments are case-sensitive
    ("12:05:00", "40", "30", "True", "Orthopedics"),          # no upper bound; a repeat counts
]

AS_OF = at("2024-01-01T12:00:00")


def edge_archive(spark):
    rows = []
    for i, (t, age, wait, flag, dept) in enumerate(EDGE_ROWS, start=1):
        rows.append((f"d{i:02d}", f"P{i}", None, "F", age, wait, flag, dept, None, at(f"2024-01-01T{t}")))
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def archive_rows(spark, rows):
    """Archive rows from (doc_id, age_raw, wait_raw, flag_raw, dept_raw, stored_at) tuples."""
    full = [(d, f"P{d}", None, None, a, w, f, dp, None, ts) for d, a, w, f, dp, ts in rows]
    return spark.createDataFrame(full, ARCHIVE_SCHEMA)
