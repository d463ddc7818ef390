"""Published hourly arrival counts that later files correct.

Sites export their arrivals in numbered files, and some rows come a few files late. An hour's count
is published when the hour closes: once arrivals of an earlier file were stored ``delay`` or more
after its end. A later file that brings more rows for it replaces the count and logs a correction.

Each micro-batch reads the counts that the one before left and writes its corrections and the new
counts under its own number (see ``sources.versions``). A batch that was cut off is applied again
from the same counts, so no file is applied twice or lost. Rows are reduced to one per file and
hour first; all later steps work on these few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagekit.sources import versions
from triagekit.timeutil import MICROS_PER_HOUR, hour_start, parse_interval

CORRECTIONS_SCHEMA = T.StructType([
    T.StructField("file_no", T.LongType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("late_rows", T.LongType()), T.StructField("arrivals_before", T.LongType()),
    T.StructField("arrivals", T.LongType()),
])
HOURS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("arrivals", T.LongType()),
    T.StructField("latest", T.TimestampType()), T.StructField("closed", T.BooleanType()),
])


def _closed(latest, delay_us: int):
    """True for an hour that ended ``delay`` or more before the latest time seen."""
    end = F.unix_micros("window_start") + F.lit(MICROS_PER_HOUR)
    return F.coalesce(end <= F.unix_micros(latest) - F.lit(delay_us), F.lit(False))


def apply_files(landed: DataFrame, hours: DataFrame, delay: str = "10 minutes") -> tuple[DataFrame, DataFrame]:
    """The corrections that some files make to the counted ``hours``, and the hours counted after them.

    The files take effect one after another in ascending ``file_no``, whatever the order of the rows.
    """
    delay_us = int(parse_interval(delay).total_seconds() * 1_000_000)
    counts = landed.where(F.col("stored_at").isNotNull()).groupBy("file_no", hour_start(F.col("stored_at")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("stored_at").alias("latest"))
    # The latest time of all earlier files: one row per file, and one for the hours counted before.
    files = counts.groupBy("file_no").agg(F.max("latest").alias("latest"))
    known = hours.agg(F.lit(None).cast("bigint").alias("file_no"), F.max("latest").alias("latest"))
    earlier = Window.partitionBy(F.lit(0)).orderBy(F.col("file_no").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    seen = known.unionByName(files).withColumn("seen", F.max("latest").over(earlier)).where(F.col("file_no").isNotNull())
    rows = hours.select(F.lit(None).cast("bigint").alias("file_no"), "window_start", F.col("arrivals").alias("late_rows")).unionByName(
        counts.join(seen.select("file_no", "seen"), "file_no").select("file_no", "window_start", "late_rows", "seen"), allowMissingColumns=True)
    before = Window.partitionBy("window_start").orderBy(F.col("file_no").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    corrected = rows.withColumn("arrivals_before", F.coalesce(F.sum("late_rows").over(before), F.lit(0).cast("bigint"))).where(
        F.col("file_no").isNotNull() & _closed(F.col("seen"), delay_us))
    corrections = corrected.select("file_no", "window_start", "late_rows", "arrivals_before",
                                   (F.col("arrivals_before") + F.col("late_rows")).alias("arrivals"))
    after = hours.select("window_start", "arrivals", "latest").unionByName(
        counts.select("window_start", F.col("late_rows").alias("arrivals"), "latest")).groupBy("window_start").agg(
        F.sum("arrivals").alias("arrivals"), F.max("latest").alias("latest"))
    return corrections, after.withColumn("closed", _closed(F.max("latest").over(Window.partitionBy(F.lit(0))), delay_us))


def run_hour_corrections(landings: DataFrame, out: str, checkpoint: str, delay: str = "10 minutes",
                         trigger: dict | None = None, merge_every: int = versions.MERGE_EVERY):
    """Keep hourly counts over a stream of landed files, all rows of a file arriving together.

    ``out`` gets the table of counted hours and the log of corrections. Returns the started query.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        corrections, hours = apply_files(batch, read_hours(spark, out, before=batch_id), delay)
        versions.append_step(corrections, f"{out}/corrections", batch_id, merge_every=merge_every)
        versions.write_step(hours, f"{out}/hours", batch_id)

    return (landings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_hours(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """All hours counted so far, by the latest micro-batch or the latest one ``before`` a given one."""
    done = [s for s in versions.steps(spark, f"{out}/hours") if before is None or s < before]
    if not done:
        return spark.createDataFrame([], HOURS_SCHEMA)
    return spark.read.schema(HOURS_SCHEMA).parquet(versions.step_path(f"{out}/hours", max(done)))


def published_hours(spark: SparkSession, out: str) -> DataFrame:
    """The published counts: closed hours with all their arrivals so far."""
    return read_hours(spark, out).where("closed").select("window_start", "arrivals")


def read_corrections(spark: SparkSession, out: str) -> DataFrame:
    """The log of corrections, one row per file and closed hour that it added rows to."""
    return versions.read_all(spark, f"{out}/corrections", CORRECTIONS_SCHEMA)


__all__ = ["apply_files", "run_hour_corrections", "read_hours", "published_hours", "read_corrections"]
