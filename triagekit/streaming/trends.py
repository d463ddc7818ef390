"""Streaming time series over the archive's ingest time.

* hourly_arrival_stream: closed clock hours, each emitted once (append mode,
  watermark on stored_at).
* rolling minute partials: each micro-batch writes its rows' sums per minute; the
  one-hour windows sliding by one minute are summed from those when read,
  instead of copying every row into sixty windows, and late rows still count.
  Written sums are merged from time to time, so a report opens few files
  however long the stream has run.
* late_row_audit: the rows an hourly stream drops as late, for audit.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.operators.cleaning import WINDOW
from triagekit.operators.kpis import minute_partials, rolling_from_partials
from triagekit.schema import ARCHIVE_SCHEMA
from triagekit.sources import versions
from triagekit.timeutil import MICROS_PER_HOUR, hour_start, parse_interval


def hourly_arrival_stream(records: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Arrivals per UTC clock hour, for append mode: an hour is emitted once,
    when the watermark (max stored_at minus delay) passes its end; rows that
    come later for a closed hour are dropped."""
    return (records.where(F.col("stored_at").isNotNull())
            .withWatermark("stored_at", delay)
            .groupBy(F.window("stored_at", "1 hour"))
            .agg(F.count(F.lit(1)).alias("arrivals"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "arrivals"))


def run_hourly_arrival_stream(records: DataFrame, out: str, checkpoint: str, delay: str = "10 minutes",
                              trigger: dict | None = None):
    """Start the hourly stream into a Parquet folder (append mode, exactly once).

    Late rows are judged by the watermark in force for their own micro-batch, as ``late_row_audit``
    does. With several stateful steps allowed, Spark would use the one before.
    """
    conf, name = records.sparkSession.conf, "spark.sql.streaming.statefulOperator.allowMultiple"
    before = conf.get(name)
    conf.set(name, "false")
    try:
        return _start_hourly(records, out, checkpoint, delay, trigger)
    finally:
        conf.set(name, before)


def _start_hourly(records: DataFrame, out: str, checkpoint: str, delay: str, trigger: dict | None):
    return (hourly_arrival_stream(records, delay).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
            .start(out))


def run_minute_partials(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, targets=None,
                        merge_every: int = versions.MERGE_EVERY):
    """Each micro-batch adds the minute sums of its own rows to the growing table ``out``.

    Nothing is dropped: a late row adds to its minute when the sums are read. No state is kept
    between micro-batches.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        versions.append_step(minute_partials(batch, WINDOW, targets), out, batch_id, summed_minutes, merge_every)

    return (records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(**(trigger or {"availableNow": True})).start())


def summed_minutes(rows: DataFrame) -> DataFrame:
    """One row a minute from the rows written by run_minute_partials."""
    return rows.groupBy("minute").agg(*[F.sum(c).alias(c) for c in rows.columns if c != "minute"])


def read_minute_partials(spark: SparkSession, out: str, targets=None) -> DataFrame:
    """The sums of every minute written by run_minute_partials."""
    schema = minute_partials(spark.createDataFrame([], ARCHIVE_SCHEMA), WINDOW, targets).schema
    return summed_minutes(versions.read_all(spark, out, schema))


def rolling_report_from_stream(spark: SparkSession, out: str, targets=None, length_minutes: int = 60,
                               slide_minutes: int = 1) -> DataFrame:
    """Sliding windows in whole minutes, from the streamed minute partials."""
    return rolling_from_partials(read_minute_partials(spark, out, targets), length_minutes, targets, slide_minutes)


def late_row_audit(records: DataFrame, out: str, checkpoint: str, delay: str = "10 minutes",
                   trigger: dict | None = None):
    """Record the rows an hourly append-mode stream with this watermark drops.

    A row is dropped when its hour has already closed, i.e. its hour's end is
    at or before the watermark in force for its micro-batch: the largest
    stored_at of all earlier micro-batches minus ``delay``. Each micro-batch
    writes its late rows and the running largest stored_at under its batch id
    (so a retried batch rewrites the same rows), and reads only the previous
    batch's running value, so the cost per batch does not grow with the
    stream's age.
    """
    delay_us = int(parse_interval(delay).total_seconds() * 1_000_000)
    base = out.rstrip("/")

    def previous_max(spark, batch_id: int):
        if batch_id == 0:
            return None
        try:
            return spark.read.parquet(f"{base}/progress/batch_id={batch_id - 1}").first()[0]
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def audit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = previous_max(spark, batch_id)
        rows = batch.where(F.col("stored_at").isNotNull())
        if seen is not None:
            watermark_us = F.lit(seen - delay_us)
            end_us = F.unix_micros(hour_start(F.col("stored_at"))) + F.lit(MICROS_PER_HOUR)
            late = rows.where(end_us <= watermark_us).withColumn("watermark", F.timestamp_micros(watermark_us))
        else:
            late = rows.where(F.lit(False)).withColumn("watermark", F.lit(None).cast("timestamp"))
        late = late.withColumn("window_start", hour_start(F.col("stored_at")))
        late.write.mode("overwrite").parquet(f"{base}/late/batch_id={batch_id}")
        running = F.greatest(F.max(F.unix_micros(F.col("stored_at"))), F.lit(seen).cast("bigint"))
        rows.agg(running.alias("max_us")).write.mode("overwrite").parquet(f"{base}/progress/batch_id={batch_id}")

    return (records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(audit)
            .trigger(**(trigger or {"availableNow": True})).start())


__all__ = [
    "hourly_arrival_stream", "run_hourly_arrival_stream", "run_minute_partials",
    "summed_minutes", "read_minute_partials", "rolling_report_from_stream", "late_row_audit",
]
