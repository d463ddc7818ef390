"""Shared pieces of the jobs: table paths, parameter defaults, work folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.schema import ARCHIVE_SCHEMA, COUNTER_DUMP_SCHEMA, INTAKE_FILES_SCHEMA, LANDINGS_SCHEMA, MESSAGE_SCHEMA

TABLE_SCHEMAS = {
    "er_archive": ARCHIVE_SCHEMA,
    "er_messages": MESSAGE_SCHEMA,
    "counter_dump": COUNTER_DUMP_SCHEMA,
    "intake_files": INTAKE_FILES_SCHEMA,
    "er_landings": LANDINGS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder, read with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Where to point a file stream for a table: (folder, file-name filter).

    A table stored as one Parquet file is streamed from the data folder with a
    filter on its file name; a table stored as a folder of files is streamed
    from that folder. Spark's own listing tells the two apart.
    """
    path = table_path(data_dir, name)
    row = spark.read.parquet(path).select("_metadata.file_path").first()
    file = row[0] if row else next(iter(spark.read.parquet(path).inputFiles()), "")
    if file.rstrip("/").endswith("/" + os.path.basename(path)):
        return data_dir, os.path.basename(path)
    return path, None


def latest_time(df: DataFrame, column: str):
    """The latest value of a timestamp column as a UTC datetime (None when empty).

    One small aggregate. Jobs use it as the default 'now' of a report so that a
    replayed archive is reported as of its last ingest.
    """
    if column == "stored_at" and "stored_date" in df.columns:
        # A partitioned archive: find the latest day from the partition
        # column, then read stored_at of that day only.
        day = df.agg(F.max("stored_date")).first()[0]
        if day is not None:
            df = df.where(F.col("stored_date") >= F.lit(day))
    micros = df.agg(F.max(F.unix_micros(F.col(column)))).first()[0]
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from the session's ``spark.checkpoint.dir``. Only when the session
    sets none (a local or test session) is a private temporary folder created
    and registered as the checkpoint folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    try:
        sc = spark.sparkContext
    except Exception:  # a client session without a local SparkContext
        sc = None
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current
    if sc is None or not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("Set spark.checkpoint.dir to a folder that all machines share")
    local = tempfile.mkdtemp(prefix="triagekit-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the work folder."""
    base = work_dir(spark)
    return f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
