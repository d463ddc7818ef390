"""Visits: archived records with the replays of a restarted consumer counted once.

Records whose fields are all equal, nulls included, are copies of one visit; the first stored copy
stands for it. Rows without an ingest time are left out. Visits are found by one aggregate, which
reduces a record that was stored very often in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagekit.functions import blank_to_null, flag_status, live_department, live_flag, strip_ws, with_numbers
from triagekit.functions.times import read_utc_time
from triagekit.schema import RECORD_COLUMNS
from triagekit.timeutil import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, hour_start, parse_interval, utc_date

#: The id under which walk-in patients are recorded before they are registered.
UNREGISTERED = "PT000000000"
ADMISSION_FORMS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-ddTHH:mm:ss", "dd/MM/yyyy HH:mm")


def visits(archive: DataFrame) -> DataFrame:
    """One row per visit: the record fields with doc_id and stored_at of the first stored copy."""
    first = F.min(F.struct("stored_at", "doc_id")).alias("first")
    found = archive.where(F.col("stored_at").isNotNull()).groupBy(*RECORD_COLUMNS).agg(first)
    return found.select("first.doc_id", *RECORD_COLUMNS, "first.stored_at")


def patient_key(raw: Column, placeholder: str = UNREGISTERED) -> Column:
    """The patient id without white space around it and in upper case; null for blanks and the placeholder."""
    key = F.upper(blank_to_null(raw))
    return F.when(key != F.lit(placeholder.strip().upper()), key)


def return_visits(archive: DataFrame, span="72 hours", placeholder: str = UNREGISTERED) -> DataFrame:
    """Discharged visits whose patient's next visit came at most ``span`` later, with both visits.

    A patient's visits are cut into stretches of one span, so even an id that holds most of the rows is
    spread over many tasks. The next visit, if it counts, lies in the same stretch or the one after,
    whose first visit is therefore added to every stretch. Rows of the placeholder id, the largest
    group by far, go before the first shuffle.
    """
    width = int(parse_interval(span).total_seconds() * 1_000_000)
    known = visits(archive.where(patient_key(F.col("patient_id"), placeholder).isNotNull()))
    at = F.unix_micros("stored_at")
    rows = known.select(
        patient_key(F.col("patient_id"), placeholder).alias("patient_id"),
        ((at - F.pmod(at, F.lit(width))) / F.lit(width)).cast("bigint").alias("stretch"),
        F.struct("stored_at", "doc_id", flag_status(live_flag(F.col("flag_raw"))).alias("status")).alias("visit"),
        live_department(F.col("dept_raw")).alias("department"))
    following = rows.groupBy("patient_id", (F.col("stretch") - 1).alias("stretch")).agg(F.min("visit").alias("visit"))
    both = rows.withColumn("own", F.lit(True)).unionByName(following.withColumn("own", F.lit(False)), allowMissingColumns=True)
    order = Window.partitionBy("patient_id", "stretch").orderBy("visit.stored_at", "visit.doc_id")
    paired = both.withColumn("next", F.lead("visit").over(order))
    soon = F.unix_micros("next.stored_at") - F.unix_micros("visit.stored_at") <= width
    return paired.where(F.col("own") & (F.col("visit.status") == "discharged") & soon).select(
        F.col("visit.doc_id").alias("doc_id"), "patient_id", "department", F.col("visit.stored_at").alias("discharged_at"),
        F.col("next.doc_id").alias("return_doc_id"), F.col("next.stored_at").alias("returned_at"),
        F.col("next.status").alias("return_status"))


def curated_records(archive: DataFrame) -> DataFrame:
    """Every archived record once, with typed and normalized fields and its number of copies.

    Fields that cannot be read are null, never an imputed zero. Records without an ingest time are kept.
    """
    first = F.min(F.struct(F.col("stored_at").isNull().alias("unknown"), "stored_at", "doc_id")).alias("first")
    once = archive.groupBy(*RECORD_COLUMNS).agg(first, F.count(F.lit(1)).alias("copies"))
    typed = with_numbers(once, {"age": "age_raw", "wait_time": "wait_raw", "satisfaction": "satisfaction_raw"})
    return typed.select(
        "first.doc_id", blank_to_null(F.col("patient_id")).alias("patient_id"),
        blank_to_null(F.col("patient_gender")).alias("patient_gender"),
        read_utc_time(strip_ws(F.col("admin_date")), *ADMISSION_FORMS).alias("admitted_at"), "age", "wait_time",
        flag_status(live_flag(F.col("flag_raw"))).alias("status"), live_department(F.col("dept_raw")).alias("department"),
        "satisfaction", "first.stored_at", "copies")


def arrival_surges(archive: DataFrame, factor: float = 3.0) -> DataFrame:
    """Hours in which a department had far more arrivals than in the same hour of the seven days before.

    An hour is a surge when its arrivals exceed the usual number by more than ``factor`` times that
    number's square root (at least 1), the spread that chance alone gives a count. The archive's first
    seven days have too little before them to be judged.
    """
    hours = visits(archive).groupBy(hour_start(F.col("stored_at")).alias("window_start"),
                                    live_department(F.col("dept_raw")).alias("department")).agg(F.count(F.lit(1)).alias("n"))
    # Each count goes to its own hour and, as history, to the same hour of the next seven days: an
    # aggregate instead of a join of the table with itself.
    later = F.sequence(F.lit(0), F.lit(7))
    spread = hours.select("window_start", "department", "n", F.explode(later).alias("days")).select(
        F.timestamp_micros(F.unix_micros("window_start") + F.col("days") * F.lit(MICROS_PER_DAY)).alias("window_start"),
        "department", F.when(F.col("days") == 0, F.col("n")).alias("now"), F.when(F.col("days") > 0, F.col("n")).alias("before"))
    judged = spread.groupBy("window_start", "department").agg(
        F.sum("now").alias("arrivals"), (F.coalesce(F.sum("before"), F.lit(0)) / F.lit(7.0)).alias("usual"))
    start = archive.agg(F.min(F.unix_micros("stored_at"))).first()[0]
    first = 0 if start is None else start - start % MICROS_PER_HOUR + 7 * MICROS_PER_DAY
    return judged.where((F.unix_micros("window_start") >= first)
                        & (F.col("arrivals") - F.col("usual") > factor * F.sqrt(F.greatest(F.col("usual"), F.lit(1.0)))))


def waiting_room_load(archive: DataFrame, longest: float = 1440.0) -> DataFrame:
    """Per hour in which anyone waits: the most patients waiting at once, when that was first, and the mean.

    A visit waits from its ingest time for its recorded minutes; waits that aren't above 0 and at most
    ``longest`` minutes don't count. Each wait is cut at the hours, so every hour is counted by itself
    from the changes within it, of which there is at most one row for each moment.
    """
    wait = with_numbers(visits(archive), {"wait": "wait_raw"}).where((F.col("wait") > 0) & (F.col("wait") <= longest))
    spans = wait.select(F.unix_micros("stored_at").alias("begin"),
                        (F.unix_micros("stored_at") + F.round(F.col("wait") * MICROS_PER_MINUTE).cast("bigint")).alias("end"))
    hour = F.lit(MICROS_PER_HOUR)
    hours = spans.where("end > begin").withColumn(
        "hour", F.explode(F.sequence(F.col("begin") - F.pmod("begin", hour), F.col("end") - 1 - F.pmod(F.col("end") - 1, hour), hour)))
    begin, end = F.greatest("begin", "hour"), F.least(F.col("end"), F.col("hour") + hour)
    changes = hours.select("hour", (end - begin).alias("waited"), F.inline(F.array(
        F.struct(begin.alias("moment"), F.lit(1).alias("change"), F.lit(True).alias("arriving")),
        F.struct(end.alias("moment"), F.lit(-1).alias("change"), F.lit(False).alias("arriving")))))
    moments = changes.groupBy("hour", "moment").agg(F.sum("change").alias("change"),
                                                    F.sum(F.when(F.col("arriving"), F.col("waited"))).alias("waited"))
    in_order = Window.partitionBy("hour").orderBy("moment")
    waiting = moments.withColumn("waiting", F.sum("change").over(in_order))
    peak = F.max(F.struct("waiting", (-F.col("moment")).alias("earliest")))
    return waiting.groupBy("hour").agg(peak.alias("peak"), F.sum("waited").alias("waited")).select(
        F.timestamp_micros("hour").alias("window_start"), F.col("peak.waiting").alias("peak_waiting"),
        F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at"), (F.col("waited") / F.lit(float(MICROS_PER_HOUR))).alias("mean_waiting"))


def research_extract(archive: DataFrame, k: int = 5, placeholder: str = UNREGISTERED) -> DataFrame:
    """Visits without ids or exact times, and ``withheld``: true where fewer than ``k`` patients share the traits.

    The traits are the week, the age in tens of years, the gender and the department. Visits without a
    usable patient id count as no patient. Patients are counted by a plain distinct count, whose partial
    results are reduced in every task, and joined back on the traits.
    """
    at = F.unix_micros("stored_at")
    week = F.lit(7 * MICROS_PER_DAY)
    monday = at - F.pmod(at - F.lit(4 * MICROS_PER_DAY), week)  # 1970-01-05 was a Monday
    typed = with_numbers(visits(archive), {"age": "age_raw", "wait_time": "wait_raw"})
    traits = ["week_start", "age_band", "gender", "department"]
    rows = typed.select(
        patient_key(F.col("patient_id"), placeholder).alias("patient"), utc_date(F.timestamp_micros(monday)).alias("week_start"),
        F.when(F.col("age") >= 0, F.least(F.floor(F.col("age") / 10) * 10, F.lit(90)).cast("int")).alias("age_band"),
        blank_to_null(F.col("patient_gender")).alias("gender"), live_department(F.col("dept_raw")).alias("department"),
        flag_status(live_flag(F.col("flag_raw"))).alias("status"), "wait_time")
    shared = rows.groupBy(*[F.col(c).alias(f"same_{c}") for c in traits]).agg(
        F.count_distinct("patient").alias("patients")).where(F.col("patients") >= k)
    same = [F.col(c).eqNullSafe(F.col(f"same_{c}")) for c in traits]
    return rows.join(shared, same, "left").select(*traits, "status", "wait_time", F.col("patients").isNull().alias("withheld"))


__all__ = ["UNREGISTERED", "visits", "patient_key", "return_visits", "curated_records", "arrival_surges", "waiting_room_load",
           "research_extract"]
