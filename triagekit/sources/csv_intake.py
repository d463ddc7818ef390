"""CSV intake: dropped arrival files, read as text and turned into records.

Files may differ in column order and width, carry a byte-order mark, use LF
or CRLF and hold quoted cells with commas, doubled quotes and line breaks.
Spark's CSV reader takes one header for a whole read, so the files are read
whole (one row per file, ``wholetext``) and each file is split into records
in one vectorized ``mapInPandas`` step; a quoted line break means a file can
only be split by reading it in order, which is also what Spark's multi-line
CSV reader does. Everything after the split (header cleaning, trimming,
restamping, JSON encoding) is built from Spark's array expressions.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagekit.functions import strip_ws
from triagekit.sources import csv_split
from triagekit.schema import ADMIN_DATE_FIELD
from triagekit.timeutil import format_utc, utc_text

# Ship the splitting code with each task instead of importing it on executors.
cloudpickle.register_pickle_by_value(csv_split)

RECORD_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


def read_csv_folder(spark: SparkSession, path: str, streaming: bool = False,
                    glob: str = "*.csv") -> DataFrame:
    """Files of a drop folder as rows (file_name, landed_at, content).

    With ``streaming=True`` the folder is read as it fills: each new file is
    picked up once, and the query's checkpoint remembers which were read.
    """
    reader = spark.readStream if streaming else spark.read
    df = reader.option("pathGlobFilter", glob).text(path, wholetext=True)
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"),
    )


def csv_records(files: DataFrame) -> DataFrame:
    """One row per data record: file_name, record_no (1-based), header, cells.

    ``files`` has file_name and content. Blank lines are skipped; the first
    record of each file is its header. Works on streams too.
    """
    return files.select("file_name", "content").mapInPandas(csv_split.split_batches, RECORD_SCHEMA)


def csv_headers(files: DataFrame) -> DataFrame:
    """The header row of each file: file_name, header (array of names as written)."""
    schema = T.StructType([T.StructField("file_name", T.StringType()),
                           T.StructField("header", T.ArrayType(T.StringType()))])
    return files.select("file_name", "content").mapInPandas(csv_split.header_batches, schema)


def csv_scan(records: DataFrame) -> DataFrame:
    """Long form of the records: one row per record and header column.

    cell is the record's cell at that position as written (enclosing quotes
    removed), null when it is empty or missing; cells beyond the header's
    width are dropped. Nothing is trimmed or typed.
    """
    exploded = records.select("file_name", "record_no", "cells",
                              F.posexplode("header").alias("pos", "column_name"))
    cell = F.get(F.col("cells"), F.col("pos"))
    return exploded.select(
        "file_name", "record_no", (F.col("pos") + 1).alias("position"), "column_name",
        F.when(cell != F.lit(""), cell).alias("cell"))


def _with_kept_positions(df: DataFrame) -> DataFrame:
    """Add ``names`` (header names stripped of white space) and ``kept`` (the
    0-based positions that supply each distinct name: the last column wins when
    names collide after stripping).

    Both are computed once per row in their own projections, so the lambdas
    that use them do not re-evaluate the stripping.
    """
    named = df.withColumn("names", F.transform(F.col("header"), lambda h: strip_ws(h)))
    n = F.size(F.col("names"))

    def later(i: Column) -> Column:
        return F.slice(F.col("names"), i + 2, F.greatest(n - i - 1, F.lit(0)))

    kept = F.filter(F.sequence(F.lit(0), n - 1),
                    lambda i: ~F.array_contains(later(i), F.get(F.col("names"), i)))
    return named.withColumn("kept", F.when(n > 0, kept).otherwise(F.array().cast("array<int>")))


def normalize_headers(headers: DataFrame) -> DataFrame:
    """One row per file and distinct stripped header name, with the 1-based
    position of the column that supplies it (the last of equal names)."""
    kept = _with_kept_positions(headers)
    pairs = F.transform(F.col("kept"), lambda i: F.struct(
        F.get(F.col("names"), i).alias("column_name"), (i + 1).cast("int").alias("position")))
    return kept.select("file_name", F.inline(pairs))


def record_map(records: DataFrame, now=None) -> DataFrame:
    """Each record as a map of stripped header name to stripped cell.

    Missing cells give '', extra cells are dropped, and when ``now`` is given
    an existing 'Patient Admin Date' member becomes now as
    'yyyy-MM-dd HH:mm:ss' (UTC).
    """
    kept = _with_kept_positions(records)
    keys = F.transform(F.col("kept"), lambda i: F.get(F.col("names"), i))
    if now is None or isinstance(now, Column):
        stamp = None if now is None else utc_text(now)
    else:
        stamp = F.lit(format_utc(now))

    def value(i):
        cell = strip_ws(F.coalesce(F.get(F.col("cells"), i), F.lit("")))
        if stamp is None:
            return cell
        return F.when(F.get(F.col("names"), i) == F.lit(ADMIN_DATE_FIELD), stamp).otherwise(cell)

    vals = F.transform(F.col("kept"), value)
    return kept.select("file_name", "record_no", F.map_from_arrays(keys, vals).alias("record"))


def intake_messages(records: DataFrame, now=None) -> DataFrame:
    """file_name, record_no and value: the record as one JSON object, ready to publish."""
    return record_map(records, now).select("file_name", "record_no", F.to_json("record").alias("value"))


__all__ = [
    "RECORD_SCHEMA", "read_csv_folder", "csv_records", "csv_headers", "csv_scan",
    "normalize_headers", "record_map", "intake_messages",
]
