"""Reading the live counter store.

The store holds the consumer's running counters: five scalars and one hash of
department counts. A dump of it is a table (taken_at, counter_name, field,
value). Readers take the latest dump at or before a point in time; a counter
missing from that dump reads as zero, and malformed text reads as zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.functions import count_value, parse_number
from triagekit.schema import DEPARTMENT_COUNTER, SCALAR_COUNTERS, TARGET_DEPARTMENTS
from triagekit.timeutil import ts_lit

COUNT_COUNTERS = ["total_patients", "admitted_count", "discharged_count"]
SUM_COUNTERS = ["total_age", "total_wait"]


def _scalar(name: str) -> Column:
    return F.max(F.when((F.col("counter_name") == F.lit(name)) & F.col("field").isNull(), F.col("value")))


def _department(target: str) -> Column:
    return F.max(F.when((F.col("counter_name") == F.lit(DEPARTMENT_COUNTER))
                        & (F.col("field") == F.lit(target)), F.col("value")))


def dumps_wide(dump: DataFrame, targets=()) -> DataFrame:
    """One row per dump (taken_at) with the raw text of each scalar counter and,
    optionally, of the given department fields. Copies within a dump collapse."""
    cols = [_scalar(n).alias(n) for n in SCALAR_COUNTERS]
    cols += [_department(t).alias(f"dept_{i}") for i, t in enumerate(targets)]
    return dump.groupBy("taken_at").agg(*cols)


def _typed(raw: DataFrame, extra=()) -> list[Column]:
    return ([count_value(F.col(n)).alias(n) for n in COUNT_COUNTERS]
            + [F.coalesce(parse_number(F.col(n)), F.lit(0.0)).alias(n) for n in SUM_COUNTERS]
            + list(extra))


def latest_dump_wide(dump: DataFrame, at=None, targets=()) -> DataFrame:
    """The latest dump at or before ``at`` as one row (all nulls when there is none)."""
    if at is not None:
        dump = dump.where(F.col("taken_at") <= ts_lit(at))
    wide = dumps_wide(dump, targets)
    fields = [c for c in wide.columns if c != "taken_at"]
    latest = wide.agg(F.max_by(F.struct(*fields), F.col("taken_at")).alias("d"))
    return latest.select(*[F.col("d")[c].alias(c) for c in fields])


def counter_snapshot(dump: DataFrame, at=None) -> DataFrame:
    """The five scalar counters of the latest dump as one typed row."""
    return latest_dump_wide(dump, at).select(*_typed(None))


def live_kpis(snapshot: DataFrame) -> DataFrame:
    """All-time KPIs: counts, and means over all arrivals (0.0 with none)."""
    n = F.col("total_patients")

    def mean(c: str) -> Column:
        return F.when(n > 0, F.col(c) / n.cast("double")).otherwise(F.lit(0.0))

    return snapshot.select("total_patients", "admitted_count", "discharged_count",
                           mean("total_wait").alias("avg_wait"), mean("total_age").alias("avg_age"))


def live_department_table(dump: DataFrame, at=None, targets=None) -> DataFrame:
    """Target departments of the latest dump, zero-filled in fixed order."""
    targets = list(targets or TARGET_DEPARTMENTS)
    row = latest_dump_wide(dump, at, targets)
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(t).alias("department"),
                 count_value(F.col(f"dept_{i}")).alias("patients"))
        for i, t in enumerate(targets)
    ])
    return row.select(F.inline(rows))


def counter_department_rows(dump: DataFrame, at=None) -> DataFrame:
    """Every department row of the latest dump: department as stored, count read.

    The latest dump time is a one-row aggregate, so joining it back is a
    broadcast of exactly one row.
    """
    if at is not None:
        dump = dump.where(F.col("taken_at") <= ts_lit(at))
    latest = dump.agg(F.max("taken_at").alias("taken_at"))
    rows = dump.join(F.broadcast(latest), "taken_at").where(F.col("counter_name") == F.lit(DEPARTMENT_COUNTER))
    return (rows.groupBy(F.col("field").alias("department"))
            .agg(F.max("value").alias("value"))
            .select("department", count_value(F.col("value")).alias("patients")))


def counter_kpi_history(dump: DataFrame) -> DataFrame:
    """The live KPIs as shown at each dump; values may fall back after a flush."""
    wide = dumps_wide(dump)
    typed = wide.select("taken_at", *_typed(None))
    n = F.col("total_patients")

    def mean(c: str) -> Column:
        return F.when(n > 0, F.col(c) / n.cast("double")).otherwise(F.lit(0.0))

    return typed.select("taken_at", "total_patients", "admitted_count", "discharged_count",
                        mean("total_wait").alias("avg_wait"), mean("total_age").alias("avg_age"))


__all__ = [
    "dumps_wide", "latest_dump_wide", "counter_snapshot", "live_kpis", "live_department_table",
    "counter_department_rows", "counter_kpi_history",
]
