"""The live counter store held against the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagekit.functions import parse_number
from triagekit.schema import DEPARTMENT_COUNTER, SCALAR_COUNTERS
from triagekit.streaming.counters import live_counter_aggregate
from triagekit.timeutil import MICROS_PER_HOUR, hour_start

#: Up to so many hours with dumps (a century's) their times are broadcast; beyond, Spark joins as it sees fit.
BROADCAST_HOURS = 1_000_000


def _first_dump_after(archive: DataFrame, dump: DataFrame) -> DataFrame:
    """Adds ``due``: the first dump's time at or after a record's, or the end of its hour if that comes first.

    Either way, a later dump counts the record exactly if ``due`` isn't after it.
    """
    times = dump.groupBy(hour_start(F.col("taken_at")).alias("hour")).agg(F.array_sort(F.collect_set("taken_at")).alias("times"))
    if times.count() <= BROADCAST_HOURS:
        times = F.broadcast(times)
    in_hour = F.get(F.filter("times", lambda t: t >= F.col("stored_at")), F.lit(0))
    hour_end = F.timestamp_micros(F.unix_micros("hour") + F.lit(MICROS_PER_HOUR))
    stored = archive.where(F.col("stored_at").isNotNull()).withColumn("hour", hour_start(F.col("stored_at")))
    return stored.join(times, "hour", "left").withColumn("due", F.coalesce(in_hour, hour_end))


def counter_reconciliation(dump: DataFrame, archive: DataFrame) -> DataFrame:
    """Every dumped counter beside what it comes to over the archive at that time, and the difference.

    Records are first summed per department and time between dumps. Only these sums are added up over
    time, for each counter by itself, so no task sees more rows than there were hours and dumps.
    """
    scalar = F.col("counter_name").isin(SCALAR_COUNTERS) & F.col("field").isNull()
    asked = dump.where(scalar | ((F.col("counter_name") == DEPARTMENT_COUNTER) & F.col("field").isNotNull()))
    sums = live_counter_aggregate(_first_dump_after(archive, dump), "due")
    parts = [F.struct(F.lit(name).alias("counter_name"), F.lit(None).cast("string").alias("field"), F.col(total).cast("double").alias("amount"))
             for name, total in zip(SCALAR_COUNTERS, ("patients", "admitted", "discharged", "total_age", "total_wait"))]
    parts.append(F.struct(F.lit(DEPARTMENT_COUNTER).alias("counter_name"), F.col("department").alias("field"),
                          F.col("patients").cast("double").alias("amount")))
    amounts = (sums.select(F.col("due").alias("taken_at"), F.inline(F.array(*parts)))
               .groupBy("taken_at", "counter_name", "field").agg(F.sum("amount").alias("amount")))
    rows = asked.withColumn("asked", F.lit(True)).unionByName(amounts, allowMissingColumns=True)
    so_far = Window.partitionBy("counter_name", "field").orderBy("taken_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("archive_value", F.coalesce(F.sum("amount").over(so_far), F.lit(0.0)))
            .where("asked").withColumn("stored_value", parse_number(F.col("value")))
            .select("taken_at", "counter_name", "field", "stored_value", "archive_value",
                    (F.col("stored_value") - F.col("archive_value")).alias("drift")))


__all__ = ["counter_reconciliation"]
