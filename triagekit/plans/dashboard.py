"""Batch jobs over the counter store (dumps of the live counters).

``at`` picks the dump: the latest one taken at or before it. By default it is
the time of the latest dump, i.e. what the dashboard shows at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from triagekit.operators import counters as CT
from triagekit.operators import tables as TB
from triagekit.operators.kpis import last_hour_report, report_values
from triagekit.operators.reconcile import counter_reconciliation as _reconciled
from triagekit.plans.common import latest_time, read_table, run_dir
from triagekit.sources.counter_store import publish_set, read_set


def _dump(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "counter_dump")


def _at(dump: DataFrame, at):
    return latest_time(dump, "taken_at") if at is None else at


def counter_snapshot(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """The five scalar live counters of the latest dump at ``at`` (missing or malformed as zero)."""
    dump = _dump(spark, data_dir)
    return CT.counter_snapshot(dump, _at(dump, at))


def live_kpis(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """All-time live KPIs from the counter store: counts and means over all arrivals."""
    return CT.live_kpis(counter_snapshot(spark, data_dir, at))


def live_kpi_tiles(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """The dashboard's four headline tiles as labelled text."""
    return TB.kpi_tiles(live_kpis(spark, data_dir, at))


def live_department_table(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """All-time arrivals of the target departments from the counter store, zero-filled."""
    dump = _dump(spark, data_dir)
    return CT.live_department_table(dump, _at(dump, at))


def status_breakdown(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """Admitted and discharged all-time counts as two rows."""
    return TB.status_breakdown(counter_snapshot(spark, data_dir, at))


def status_share(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """Each admission status as a share of admitted plus discharged."""
    return TB.status_share(counter_snapshot(spark, data_dir, at))


def summary_table(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """The dashboard's five-row summary: counts and the two means rounded to two decimals."""
    return TB.summary_table(live_kpis(spark, data_dir, at))


def counter_department_rows(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """Every department counter of the latest dump at ``at``, as stored, with its count."""
    dump = _dump(spark, data_dir)
    return CT.counter_department_rows(dump, _at(dump, at))


def counter_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live KPIs as the dashboard showed them at each counter dump."""
    return CT.counter_kpi_history(_dump(spark, data_dir))


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dumped counter beside what the archive says it should have been, and the drift."""
    return _reconciled(_dump(spark, data_dir), read_table(spark, data_dir, "er_archive"))


def last_hour_publish(spark: SparkSession, data_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Publish the trailing hour's KPIs to the counter store as one set; returns what a reader then finds."""
    archive = read_table(spark, data_dir, "er_archive")
    if as_of is None:
        as_of = latest_time(archive, "stored_at") or dt.datetime.now(dt.timezone.utc)
    store = store or run_dir(spark, "last_hour_publish")
    values = report_values(last_hour_report(archive, as_of), as_of)
    publish_set(values, store, "last_hour")
    return read_set(spark, store, "last_hour", values.schema)
