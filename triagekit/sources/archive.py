"""The arrival archive: an append-only Parquet table partitioned by ingest date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagekit.operators.cleaning import with_stored_date
from triagekit.schema import ARCHIVE_SCHEMA


def archive_scan(spark: SparkSession, path: str, schema=ARCHIVE_SCHEMA, drop_id: bool = True) -> DataFrame:
    """Load archived records with a declared schema of nullable text fields plus stored_at.

    A field missing from some stored files reads as null there; no row is
    dropped. The store's generated id (``doc_id``) is dropped unless asked for.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.drop("doc_id") if drop_id else df


def archive_stream(spark: SparkSession, path: str, schema=ARCHIVE_SCHEMA, path_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The archive read as a stream of appended files."""
    reader = spark.readStream.schema(schema)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def archive_append(df: DataFrame, path: str, checkpoint: str | None = None, trigger: dict | None = None,
                   files_per_date: int | None = None):
    """Append stamped records to the archive, partitioned by ``stored_date``.

    No upsert and no dedup: appending the same rows twice stores them twice,
    and rows already in the folder are never rewritten. A batch DataFrame is
    written at once; a streaming one starts a checkpointed query, which is
    returned.

    ``files_per_date`` (batch only) shuffles the rows by date and a hash salt
    first, so a backfill over many days writes about that many files per day
    instead of one per task and day, and a day holding most of the rows is
    still spread over that many tasks.
    """
    if "stored_date" not in df.columns:
        df = with_stored_date(df)
    if files_per_date and not df.isStreaming:
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(files_per_date))
        df = df.repartition(F.col("stored_date"), salt)
    if df.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming append needs a checkpoint location")
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", checkpoint).partitionBy("stored_date"))
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start(path)
    df.write.mode("append").partitionBy("stored_date").parquet(path)
    return None


def read_archive_folder(spark: SparkSession, path: str, schema=ARCHIVE_SCHEMA) -> DataFrame:
    """Read an archive folder written by archive_append, with its declared
    schema and the stored_date partition column (also when it is empty)."""
    full = T.StructType(list(schema.fields) + [T.StructField("stored_date", T.DateType())])
    return spark.read.schema(full).parquet(path)


__all__ = ["archive_scan", "archive_stream", "archive_append", "read_archive_folder"]
