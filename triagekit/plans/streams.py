"""Jobs for the ingest side: CSV intake, the topic, the archive and the
streaming counters and trends.

Streaming jobs read the given table folder as a stream, run until they have
caught up (``availableNow``) and return what their sink holds. Each run
writes under a fresh folder of the session's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagekit.operators.kpis import last_hour_report as _report
from triagekit.plans.common import latest_time, read_table, run_dir, stream_source, table_path
from triagekit.schema import ARCHIVE_SCHEMA, LANDINGS_SCHEMA, RECORD_COLUMNS
from triagekit.sources import archive as A
from triagekit.sources import csv_intake as CSV
from triagekit.sources import topic as TP
from triagekit.sources import history as H
from triagekit.sources.counter_store import read_latest_snapshot
from triagekit.streaming import corrections as CO
from triagekit.streaming import counters as SC
from triagekit.streaming import ingest as IN
from triagekit.streaming import trends as TR
from triagekit.timeutil import to_utc_datetime


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()), T.StructField("value", T.BinaryType()),
])
HOURS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("arrivals", T.LongType()),
])


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A written folder read with its schema; empty when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    folder, glob = stream_source(spark, data_dir, "er_archive")
    return A.archive_stream(spark, folder, ARCHIVE_SCHEMA, path_glob=glob)


def _message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    folder, glob = stream_source(spark, data_dir, "er_messages")
    return TP.topic_subscribe(spark, folder, path_glob=glob)


# ---- CSV intake ---------------------------------------------------------------

def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the dropped CSV files, one row per record and header column."""
    return CSV.csv_scan(CSV.csv_records(read_table(spark, data_dir, "intake_files")))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stripped header names of each dropped file and the column supplying each."""
    return CSV.normalize_headers(CSV.csv_headers(read_table(spark, data_dir, "intake_files")))


def _publish_intake(spark: SparkSession, files: DataFrame, now, workdir: str) -> tuple[str, str]:
    staged = os.path.join(workdir, "intake_messages")
    CSV.intake_messages(CSV.csv_records(files), now).write.mode("overwrite").parquet(staged)
    topic = os.path.join(workdir, "topic")
    TP.topic_publish(spark.read.parquet(staged), topic, encode=False)
    return staged, topic


def csv_intake_publish(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Publish every CSV record as one JSON message; returns the published records.

    ``now`` (the send time written into 'Patient Admin Date') defaults to the
    time the last file landed.
    """
    files = read_table(spark, data_dir, "intake_files")
    if now is None:
        now = latest_time(files, "landed_at")
    staged, _ = _publish_intake(spark, files, now, run_dir(spark, "csv_intake_publish"))
    return spark.read.parquet(staged).select("file_name", "record_no", "value")


# ---- topic ------------------------------------------------------------------

def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archived record as one flat JSON object with the source field names."""
    return TP.json_encode(read_table(spark, data_dir, "er_archive")).select("doc_id", "value")


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every archived record to a fresh file-backed topic; read it back."""
    target = os.path.join(run_dir(spark, "topic_publish"), "topic")
    TP.topic_publish(read_table(spark, data_dir, "er_archive"), target)
    return TP.read_topic(spark, target).select(F.col("value").cast("string").alias("value"))


def topic_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message table as a topic stream from the start; return what was read."""
    work = run_dir(spark, "topic_subscribe")
    stream = _message_stream(spark, data_dir).select("kafka_partition", "kafka_offset", "kafka_ts", "value")
    out = os.path.join(work, "messages")
    (stream.writeStream.format("parquet").option("checkpointLocation", os.path.join(work, "checkpoint"))
     .trigger(availableNow=True).start(out).awaitTermination())
    return _read_or_empty(spark, out, QUARANTINE_SCHEMA)


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded record fields of every message, with the malformed marker."""
    decoded = TP.json_decode(read_table(spark, data_dir, "er_messages"))
    return decoded.select("kafka_partition", "kafka_offset", "patient_id", "admin_date", "age_raw",
                          "wait_raw", "flag_raw", "dept_raw", "malformed")


def message_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that publishers really send, with its JSON types, number of messages and dates."""
    return TP.message_field_catalog(read_table(spark, data_dir, "er_messages"))


def _ingest(spark: SparkSession, data_dir: str, work: str) -> str:
    archive = os.path.join(work, "archive")
    IN.topic_ingest_archive(_message_stream(spark, data_dir), archive, os.path.join(work, "checkpoint")).awaitTermination()
    return archive


def malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: messages that are not one valid JSON object, written
    beside the archive by the ingest stream."""
    work = run_dir(spark, "malformed_messages")
    archive = _ingest(spark, data_dir, work)
    IN.quarantine_malformed(spark, archive, os.path.join(work, "quarantine"),
                            os.path.join(work, "quarantine_checkpoint")).awaitTermination()
    return _read_or_empty(spark, os.path.join(work, "quarantine"), QUARANTINE_SCHEMA)


def topic_ingest_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into a fresh archive; return the archived rows."""
    work = run_dir(spark, "topic_ingest_archive")
    archived = spark.read.schema(IN.INGESTED_SCHEMA).parquet(_ingest(spark, data_dir, work))
    return archived.select("kafka_partition", "kafka_offset", "patient_id", "admin_date", "age_raw",
                           "wait_raw", "flag_raw", "dept_raw", "payload", "malformed", "stored_at",
                           "stored_date")


# ---- archive ------------------------------------------------------------------

def archive_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archive table to a fresh partitioned folder and read it back."""
    target = os.path.join(run_dir(spark, "archive_append"), "archive")
    A.archive_append(read_table(spark, data_dir, "er_archive"), target)
    back = A.read_archive_folder(spark, target)
    return back.select("doc_id", *RECORD_COLUMNS, "stored_at", "stored_date")


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived records with the declared schema, without the store's id."""
    return A.archive_scan(spark, table_path(data_dir, "er_archive"))


# ---- live counters --------------------------------------------------------------

def _snapshot(spark: SparkSession, store: str) -> DataFrame:
    snap = read_latest_snapshot(spark, store, SC.SNAPSHOT_SCHEMA)
    if snap is None:
        return spark.createDataFrame([], SC.SNAPSHOT_SCHEMA)
    return snap


def counter_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live counters over the archive stream; returns the last published snapshot."""
    work = run_dir(spark, "counter_publish")
    store = os.path.join(work, "counters")
    SC.counter_publish(_archive_stream(spark, data_dir), store, os.path.join(work, "checkpoint")).awaitTermination()
    return _snapshot(spark, store)


def _run_complete(spark: SparkSession, agg: DataFrame, job: str) -> DataFrame:
    work = run_dir(spark, job)
    store = os.path.join(work, "result")
    SC.publish_complete(agg, store, os.path.join(work, "checkpoint")).awaitTermination()
    snap = read_latest_snapshot(spark, store, agg.schema)
    if snap is None:  # no input at all: no micro-batch ran
        return spark.createDataFrame([], agg.schema)
    return snap


def running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming all-time arrivals, admitted and discharged (live flag rule)."""
    return _run_complete(spark, SC.running_counts(_archive_stream(spark, data_dir)), "running_counts")


def running_department_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming all-time arrivals per referral department, 'Unknown' for blanks."""
    return _run_complete(spark, SC.running_department_counts(_archive_stream(spark, data_dir)),
                         "running_department_counts")


def running_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming all-time sums of age and wait time under the live all-or-nothing rule."""
    return _run_complete(spark, SC.running_sums(_archive_stream(spark, data_dir)), "running_sums")


def arrival_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consumer over the message table: archive every message, count the
    good ones; returns the last counter snapshot."""
    paths = IN.arrival_ingest(spark, _message_stream(spark, data_dir), run_dir(spark, "arrival_ingest"))
    return _snapshot(spark, paths["counters"])


# ---- streaming trends -------------------------------------------------------------

def hourly_arrival_trend_stream(spark: SparkSession, data_dir: str, delay: str = "10 minutes") -> DataFrame:
    """Closed hourly arrival counts from the archive read as a stream."""
    work = run_dir(spark, "hourly_arrival_trend_stream")
    out = os.path.join(work, "hours")
    TR.run_hourly_arrival_stream(_archive_stream(spark, data_dir), out, os.path.join(work, "checkpoint"),
                                 delay).awaitTermination()
    return _read_or_empty(spark, out, HOURS_SCHEMA)


def late_rows_dropped(spark: SparkSession, data_dir: str, delay: str = "10 minutes") -> DataFrame:
    """Archive rows an hourly stream with this watermark leaves out as late."""
    work = run_dir(spark, "late_rows_dropped")
    out = os.path.join(work, "audit")
    TR.late_row_audit(_archive_stream(spark, data_dir), out, os.path.join(work, "checkpoint"),
                      delay).awaitTermination()
    late_schema = T.StructType([
        T.StructField("doc_id", T.StringType()), T.StructField("stored_at", T.TimestampType()),
        T.StructField("window_start", T.TimestampType()), T.StructField("watermark", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ])
    late = _read_or_empty(spark, os.path.join(out, "late"), late_schema)
    return late.select("doc_id", "stored_at", "window_start", "watermark", "batch_id")


def rolling_hour_report(spark: SparkSession, data_dir: str, length_minutes: int = 60, slide_minutes: int = 1) -> DataFrame:
    """One-hour windows sliding by one minute, from a stream of minute partials."""
    work = run_dir(spark, "rolling_hour_report")
    out = os.path.join(work, "minutes")
    TR.run_minute_partials(_archive_stream(spark, data_dir), out, os.path.join(work, "checkpoint")).awaitTermination()
    return TR.rolling_report_from_stream(spark, out, None, int(length_minutes), int(slide_minutes))


def closed_hour_corrections(spark: SparkSession, data_dir: str, delay: str = "10 minutes", target: str | None = None) -> DataFrame:
    """Hourly counts over the landed files, published when an hour closes; returns the log of corrections."""
    target = target or run_dir(spark, "closed_hour_corrections")
    folder, glob = stream_source(spark, data_dir, "er_landings")
    landings = A.archive_stream(spark, folder, LANDINGS_SCHEMA, path_glob=glob)
    CO.run_hour_corrections(landings, target, os.path.join(target, "checkpoint"), delay).awaitTermination()
    return CO.read_corrections(spark, target)


def intake_history_backfill(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load each dropped CSV file once into a history archive under its own admission dates."""
    target = target or run_dir(spark, "intake_history_backfill")
    H.load_history(read_table(spark, data_dir, "intake_files"), target)
    return H.read_history(spark, target)


# ---- end to end ------------------------------------------------------------------

def intake_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dropped CSV files, consume and archive them, then report the
    trailing hour as of the start of the run."""
    import datetime as dt
    start = to_utc_datetime(dt.datetime.now(dt.timezone.utc))
    work = run_dir(spark, "intake_to_report")
    files = read_table(spark, data_dir, "intake_files")
    _, topic = _publish_intake(spark, files, start, work)
    paths = IN.arrival_ingest(spark, TP.topic_subscribe(spark, topic), work)
    archive = spark.read.schema(IN.INGESTED_SCHEMA).parquet(paths["archive"]).where(~F.col("malformed"))
    return _report(archive, start)
