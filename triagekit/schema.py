"""Record layout, field names and fixed lists shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# Source field names of one arrival record (CSV header / JSON member names),
# paired with the snake-case column names used in the archive.
SOURCE_FIELDS: list[tuple[str, str]] = [
    ("Patient Id", "patient_id"),
    ("Patient Admin Date", "admin_date"),
    ("Patient Gender", "patient_gender"),
    ("Patient Age", "age_raw"),
    ("Patient Waittime", "wait_raw"),
    ("Patient Admission Flag", "flag_raw"),
    ("Department Referral", "dept_raw"),
    ("Patient Satisfaction Score", "satisfaction_raw"),
]

RECORD_COLUMNS: list[str] = [c for _, c in SOURCE_FIELDS]
SOURCE_NAME: dict[str, str] = {c: s for s, c in SOURCE_FIELDS}

# The six fields the KPI code reads (the other two pass through).
KPI_FIELDS: list[str] = [
    "patient_id", "admin_date", "age_raw", "wait_raw", "flag_raw", "dept_raw",
]

ADMIN_DATE_FIELD = "Patient Admin Date"

# Target departments of the reports, in display order.
TARGET_DEPARTMENTS: list[str] = ["Orthopedics", "Cardiology", "Neurology", "Psychiatry"]

# Characters stripped by the live rules and the intake job: Unicode White_Space
# plus the four information separators U+001C..U+001F (the set for which
# Python's str.isspace() holds).
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("doc_id", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in RECORD_COLUMNS]
    + [T.StructField("stored_at", T.TimestampType())]
)

# Archived rows of a site that exports them in numbered files.
LANDINGS_SCHEMA = T.StructType([ARCHIVE_SCHEMA["doc_id"], T.StructField("file_no", T.LongType()), *ARCHIVE_SCHEMA.fields[1:]])

# Layout of a file-backed topic: the columns a Kafka source yields, named as
# in the message table.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("ts_type", T.IntegerType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

COUNTER_DUMP_SCHEMA = T.StructType([
    T.StructField("taken_at", T.TimestampType()),
    T.StructField("counter_name", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
])

INTAKE_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

# Names of the live counters in the counter store.
SCALAR_COUNTERS: list[str] = [
    "total_patients", "admitted_count", "discharged_count", "total_age", "total_wait",
]
DEPARTMENT_COUNTER = "department_counts"
