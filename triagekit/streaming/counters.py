"""Running (all-time) live counters over the archive stream.

One streaming aggregate grouped by department carries every count and sum;
the counters are derived from its few rows. Under the live rules: a null or
'' measure counts as 0, a malformed one voids both measures of its record;
the flag and department are stripped of white space, and a blank department
is 'Unknown'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagekit.functions import ADMITTED, DISCHARGED
from triagekit.operators.cleaning import LIVE, with_clean_fields
from triagekit.sources.counter_store import write_snapshot
from triagekit.schema import DEPARTMENT_COUNTER

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def live_counter_aggregate(records: DataFrame, *by: str) -> DataFrame:
    """Per department (and any columns ``by``): patients, admitted, discharged, total_age, total_wait.

    Works on a stream (complete or update mode) and in batch. Partial
    aggregation before the shuffle keeps a hot department cheap.
    """
    flag = F.col("_k_flag")
    return (with_clean_fields(records, LIVE)
            .groupBy(*by, F.col("_k_dept").alias("department")).agg(
                F.count(F.lit(1)).alias("patients"),
                _count_if(flag == F.lit(ADMITTED)).alias("admitted"),
                _count_if(flag == F.lit(DISCHARGED)).alias("discharged"),
                F.sum("_k_age").alias("total_age"),
                F.sum("_k_wait").alias("total_wait")))


def running_counts(records: DataFrame) -> DataFrame:
    """Streaming all-time counts: total_patients, admitted_count, discharged_count."""
    flag = F.col("_k_flag")
    return with_clean_fields(records, LIVE).agg(
        F.count(F.lit(1)).alias("total_patients"),
        _count_if(flag == F.lit(ADMITTED)).alias("admitted_count"),
        _count_if(flag == F.lit(DISCHARGED)).alias("discharged_count"))


def running_department_counts(records: DataFrame) -> DataFrame:
    """Streaming all-time count per department (every department, 'Unknown' for blanks)."""
    return (with_clean_fields(records, LIVE).groupBy(F.col("_k_dept").alias("department"))
            .agg(F.count(F.lit(1)).alias("patients")))


def running_sums(records: DataFrame) -> DataFrame:
    """Streaming all-time sums of age and wait time under the live rule."""
    return with_clean_fields(records, LIVE).agg(
        F.coalesce(F.sum("_k_age"), F.lit(0.0)).alias("total_age"),
        F.coalesce(F.sum("_k_wait"), F.lit(0.0)).alias("total_wait"))


def snapshot_rows(per_department: DataFrame) -> DataFrame:
    """Counter rows (name, field, value) from the per-department aggregate.

    The five scalar counters are sums over the department rows; the
    department hash has one row per department.
    """
    totals = per_department.agg(
        F.coalesce(F.sum("patients"), F.lit(0)).alias("total_patients"),
        F.coalesce(F.sum("admitted"), F.lit(0)).alias("admitted_count"),
        F.coalesce(F.sum("discharged"), F.lit(0)).alias("discharged_count"),
        F.coalesce(F.sum("total_age"), F.lit(0.0)).alias("total_age"),
        F.coalesce(F.sum("total_wait"), F.lit(0.0)).alias("total_wait"))
    names = ["total_patients", "admitted_count", "discharged_count", "total_age", "total_wait"]
    scalars = totals.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("name"), F.lit(None).cast("string").alias("field"),
                 F.col(n).cast("double").alias("value")) for n in names])))
    depts = per_department.select(F.lit(DEPARTMENT_COUNTER).alias("name"), F.col("department").alias("field"),
                                  F.col("patients").cast("double").alias("value"))
    return scalars.unionByName(depts)


def counter_publish(records: DataFrame, store: str, checkpoint: str, trigger: dict | None = None):
    """Keep the live counters over a record stream and publish a complete
    snapshot of their absolute values per micro-batch (see counter_store).

    Returns the started streaming query.
    """
    agg = live_counter_aggregate(records)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The complete result has one row per department; keep it so that the
        # two uses below do not run the micro-batch twice.
        batch.persist()
        try:
            write_snapshot(snapshot_rows(batch), batch_id, store)
        finally:
            batch.unpersist()

    return (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(publish).trigger(**(trigger or {"availableNow": True})).start())


def publish_complete(agg: DataFrame, store: str, checkpoint: str, trigger: dict | None = None):
    """Publish any complete-mode streaming aggregate as one snapshot per micro-batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, batch_id, store)

    return (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(publish).trigger(**(trigger or {"availableNow": True})).start())


__all__ = [
    "SNAPSHOT_SCHEMA", "live_counter_aggregate", "running_counts", "running_department_counts",
    "running_sums", "snapshot_rows", "counter_publish", "publish_complete",
]
