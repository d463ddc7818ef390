"""Batch jobs over the arrival archive.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame. Trailing-window jobs take ``as_of``; by default it is the latest
ingest time in the archive, so a replayed archive is reported as of its end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions import live_department, window_department
from triagekit.operators import cleaning as C
from triagekit.operators import kpis as K
from triagekit.operators import quality as Q
from triagekit.operators import forecast as FC
from triagekit.operators import tables as TB
from triagekit.operators import visits as V
from triagekit.plans.common import latest_time, read_table, run_dir
from triagekit.schema import RECORD_COLUMNS
from triagekit.sources import versions


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "er_archive")


def _window(spark: SparkSession, data_dir: str, as_of=None, length="1 hour") -> DataFrame:
    archive = _archive(spark, data_dir)
    if as_of is None:
        as_of = latest_time(archive, "stored_at")
    if as_of is None:
        return archive.where(F.lit(False))
    return C.trailing_window(archive, as_of, length)


# ---- record-level cleaning ----------------------------------------------------

def trailing_window(spark: SparkSession, data_dir: str, as_of=None, length="1 hour") -> DataFrame:
    """Archived arrivals of the trailing hour (inclusive start, no upper bound)."""
    return _window(spark, data_dir, as_of, length).select("doc_id", "stored_at")


def numeric_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window rule for age and wait time: each read alone, unusable as 0.0."""
    return C.with_measures(_archive(spark, data_dir), C.WINDOW).select("doc_id", "age", "wait_time")


def numeric_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rule for age and wait time: a malformed one voids both."""
    return C.with_measures(_archive(spark, data_dir), C.LIVE).select("doc_id", "numeric_ok", "age", "wait_time")


def invalid_numeric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the live numeric rule rejects, with their patient id."""
    return C.invalid_numeric_rows(_archive(spark, data_dir)).select("doc_id", "patient_id", "age_raw", "wait_raw")


def normalize_flag_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window rule for the admission flag."""
    return C.with_flag(_archive(spark, data_dir), C.WINDOW).select("doc_id", "admission_flag", "status")


def normalize_flag_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rule for the admission flag."""
    return C.with_flag(_archive(spark, data_dir), C.LIVE).select("doc_id", "admission_flag", "status")


def department_or_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window rule for the referral department."""
    return C.with_department(_archive(spark, data_dir), C.WINDOW).select("doc_id", "department")


def department_nonblank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rule for the referral department."""
    return C.with_department(_archive(spark, data_dir), C.LIVE).select("doc_id", "department")


def filter_departments(spark: SparkSession, data_dir: str, targets=None) -> DataFrame:
    """Records referred to a target department under the window rule."""
    df = C.with_department(_archive(spark, data_dir), C.WINDOW)
    return C.filter_departments(df, targets).select("doc_id", "department")


def trim_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record field as stripped text, nulls as ''."""
    return C.trim_values(_archive(spark, data_dir)).select("doc_id", *RECORD_COLUMNS)


def restamp_event_time(spark: SparkSession, data_dir: str, now="2026-03-01T00:00:00") -> DataFrame:
    """Admission date overwritten with the send time ``now``."""
    return C.restamp_event_time(_archive(spark, data_dir), now).select("doc_id", "admin_date")


def stamp_ingest_time(spark: SparkSession, data_dir: str, now="2026-03-01T00:00:00") -> DataFrame:
    """stored_at overwritten with the consumption time ``now``."""
    return C.stamp_ingest_time(_archive(spark, data_dir), now).select("doc_id", "stored_at")


def zero_fill_departments(spark: SparkSession, data_dir: str, targets=None) -> DataFrame:
    """All-time patients per target department (live rule), zero-filled in order."""
    return K.zero_fill_departments(_archive(spark, data_dir), live_department(F.col("dept_raw")), targets)


# ---- trailing-hour report -------------------------------------------------------

def last_hour_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The flagship report over the trailing hour (window rules)."""
    window = _window(spark, data_dir, as_of)
    return K.kpi_aggregate(window, rules=C.WINDOW).withColumn("has_data", F.col("total_arrivals") > 0)


def last_hour_report_lines(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The report as the labelled lines it prints."""
    return TB.report_lines(last_hour_report(spark, data_dir, as_of))


def total_arrivals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Arrivals of the trailing hour, repeats of a patient included."""
    return K.total_arrivals(_window(spark, data_dir, as_of))


def admission_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Admitted and discharged arrivals of the trailing hour (window flag rule)."""
    return K.admission_counts(_window(spark, data_dir, as_of))


def mean_wait_and_age(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Mean wait and age of the trailing hour, unusable values counted as zero."""
    return K.mean_wait_and_age(_window(spark, data_dir, as_of))


def department_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Trailing-hour arrivals per target department; targets without rows give no row."""
    return K.department_counts(_window(spark, data_dir, as_of))


def last_hour_department_table(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Trailing-hour arrivals for the four target departments, zero-filled in order."""
    return K.zero_fill_departments(_window(spark, data_dir, as_of), window_department(F.col("dept_raw")))


def last_hour_status_share(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Admitted and discharged shares of the trailing hour's classified arrivals."""
    counts = K.admission_counts(_window(spark, data_dir, as_of))
    return TB.status_share(counts, "admitted", "discharged")


def discharge_rate(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Share of the trailing hour's arrivals that were discharged."""
    return K.discharge_rate(_window(spark, data_dir, as_of))


def rule_set_comparison(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The trailing hour's KPIs under the window rules and the live rules, as two rows."""
    return K.rule_set_comparison(_window(spark, data_dir, as_of))


def live_kpis_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live path's all-time KPIs recomputed in batch from the archive."""
    return K.live_kpis_from_archive(_archive(spark, data_dir))


# ---- trends and profiles ----------------------------------------------------------

def hourly_arrival_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per UTC clock hour of ingest time."""
    return K.hourly_arrival_trend(_archive(spark, data_dir))


def hourly_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report KPIs for every UTC clock hour of ingest time."""
    return K.hourly_kpi_trend(_archive(spark, data_dir))


def daily_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report KPIs per UTC day of ingest over the whole archive."""
    return K.daily_kpi_summary(_archive(spark, data_dir))


def department_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per UTC hour and referral department (live department rule)."""
    return K.department_hourly_trend(_archive(spark, data_dir))


def arrival_frequency_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per hour of day over the whole archive, with days covered and the mean per day."""
    return K.arrival_frequency_by_hour_of_day(_archive(spark, data_dir))


def rolling_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.rolling_hour_report(_archive(spark, data_dir))


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank and unusable values per record field."""
    return Q.data_quality_profile(_archive(spark, data_dir))


# ---- audits -----------------------------------------------------------------------

def replayed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record contents archived more than once (consumer-restart replays)."""
    return Q.replayed_records(_archive(spark, data_dir))


def producer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages repeating the message just before them (producer retries)."""
    return Q.producer_retries(read_table(spark, data_dir, "er_messages"))


def department_wait_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals, mean wait and age, and longest wait per referral department."""
    return K.department_wait_profile(_archive(spark, data_dir))


def admission_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after the sent admission date records were stored, in lag buckets."""
    return Q.admission_lag_profile(_archive(spark, data_dir))


def replay_free_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly report KPIs with consumer-restart replays counted once."""
    return K.replay_free_hourly_trend(_archive(spark, data_dir))


# ---- visits: replays counted once ---------------------------------------------------

def return_visits(spark: SparkSession, data_dir: str, span="72 hours", placeholder: str = V.UNREGISTERED) -> DataFrame:
    """Discharged visits whose patient came back within ``span``, with both visits."""
    return V.return_visits(_archive(spark, data_dir), span, placeholder)


def curated_arrivals(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Each archived record once, typed and normalized, written as a table beside the raw archive.

    The table at ``target`` is replaced as a whole, and readers see the old one until then.
    """
    target = target or run_dir(spark, "curated_arrivals")
    rows = V.curated_records(_archive(spark, data_dir))
    versions.write_step(rows, target, versions.next_step(spark, target))
    return versions.read_latest(spark, target, rows.schema)


def arrival_surges(spark: SparkSession, data_dir: str, factor: float = 3.0) -> DataFrame:
    """Hours in which a department got far more arrivals than usual at that time of day."""
    return V.arrival_surges(_archive(spark, data_dir), float(factor))


def waiting_room_load(spark: SparkSession, data_dir: str, longest: float = 1440.0) -> DataFrame:
    """The most patients waiting at once in each hour, when that was, and the mean."""
    return V.waiting_room_load(_archive(spark, data_dir), float(longest))


def research_extract(spark: SparkSession, data_dir: str, k: int = 5, placeholder: str = V.UNREGISTERED,
                     target: str | None = None) -> DataFrame:
    """Visits without ids or exact times, without those whose traits fewer than ``k`` patients share.

    The extract is written to ``target``, apart from the archive; ``<target>/withheld`` tells how many
    visits were left out.
    """
    target = target or run_dir(spark, "research_extract")
    judged = V.research_extract(_archive(spark, data_dir), int(k), placeholder)
    step = versions.next_step(spark, target)
    judged.write.mode("overwrite").partitionBy("withheld").parquet(f"{target}/judged/{step}")
    judged = spark.read.schema(judged.schema).parquet(f"{target}/judged/{step}")
    versions.write_step(judged.agg(F.count(F.lit(1)).alias("visits"), F.count(F.when(F.col("withheld"), 1)).alias("withheld")), f"{target}/withheld", step)
    versions.write_step(judged.where("NOT withheld").drop("withheld"), target, step)
    return versions.read_latest(spark, target, judged.drop("withheld").schema)


# ---- forecast -----------------------------------------------------------------------

def _midnight_after(archive: DataFrame, days_before: int = 0):
    """The midnight (UTC) that ends the archive's last day, or one some days before; today's for an empty archive."""
    last = latest_time(archive, "stored_at") or dt.datetime.now(dt.timezone.utc)
    return last.replace(hour=0, minute=0, second=0, microsecond=0) + dt.timedelta(days=1 - days_before)


def arrival_forecast(spark: SparkSession, data_dir: str, start=None) -> DataFrame:
    """Arrivals expected in each hour of the seven days from ``start``, by default those after the archive's last day."""
    archive = _archive(spark, data_dir)
    return FC.arrival_forecast(archive, _midnight_after(archive) if start is None else start)


def arrival_forecast_check(spark: SparkSession, data_dir: str, start=None) -> DataFrame:
    """The forecast of a past week, by default the last, beside what came then and a week before."""
    archive = _archive(spark, data_dir)
    return FC.forecast_check(archive, _midnight_after(archive, 7) if start is None else start)
