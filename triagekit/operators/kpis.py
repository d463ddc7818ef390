"""KPI aggregates over archive rows.

All KPIs are counts and sums, so every report is one aggregate with partial
(map-side) aggregation: a hot key or a hot hour costs no more than any other.
Zero-filled department tables are built from one conditional count per target
and laid out with ``inline``, so no join is needed and the same code runs on a
stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.functions import ADMITTED, DISCHARGED, live_department
from triagekit.operators.cleaning import LIVE, WINDOW, trailing_window, with_clean_fields
from triagekit.schema import RECORD_COLUMNS, TARGET_DEPARTMENTS
from triagekit.timeutil import (
    MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_ts, hour_start, minute_start, parse_interval, ts_lit, utc_date,
    utc_hour_of_day,
)

KPI_COLUMNS = [
    "total_arrivals", "admitted", "discharged", "avg_wait", "avg_age",
    "orthopedics", "cardiology", "neurology", "psychiatry",
]


def _target_alias(name: str) -> str:
    return name.lower().replace(" ", "_")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _mean(total: Column, n: Column) -> Column:
    return F.coalesce(F.try_divide(total, n.cast("double")), F.lit(0.0))


def target_columns(targets) -> dict[str, str]:
    """The output column of each target department: its name in lower case. A name that only differs
    in case from an earlier one gets its position; one that a KPI has is an error."""
    out: dict[str, str] = {}
    for position, target in enumerate(targets, 1):
        name = _target_alias(target)
        if name in ("total_arrivals", "admitted", "discharged", "wait_sum", "age_sum", "avg_wait", "avg_age", "has_data"):
            raise ValueError(f"The target department {target!r} has the name of a KPI column")
        out[target] = f"{name}_{position}" if name in out.values() else name
    return out


def kpi_parts(targets=None, prefix: str = "_k_") -> dict[str, Column]:
    """Additive aggregate columns (counts and sums) over the cleaned fields
    that ``with_clean_fields`` added under ``prefix``."""
    targets = list(targets or TARGET_DEPARTMENTS)
    flag, dept = F.col(f"{prefix}flag"), F.col(f"{prefix}dept")
    parts = {
        "total_arrivals": F.count(F.lit(1)),
        "admitted": _count_if(flag == F.lit(ADMITTED)),
        "discharged": _count_if(flag == F.lit(DISCHARGED)),
        "wait_sum": F.coalesce(F.sum(f"{prefix}wait"), F.lit(0.0)),
        "age_sum": F.coalesce(F.sum(f"{prefix}age"), F.lit(0.0)),
    }
    for t, name in target_columns(targets).items():
        parts[name] = _count_if(dept == F.lit(t))
    return parts


def kpi_from_parts(targets=None) -> list[Column]:
    """The nine report KPIs from the additive parts (means divide by all rows)."""
    targets = list(targets or TARGET_DEPARTMENTS)
    n = F.col("total_arrivals")
    return [
        n.cast("bigint").alias("total_arrivals"),
        F.col("admitted").cast("bigint").alias("admitted"),
        F.col("discharged").cast("bigint").alias("discharged"),
        _mean(F.col("wait_sum"), n).alias("avg_wait"),
        _mean(F.col("age_sum"), n).alias("avg_age"),
    ] + [F.col(name).cast("bigint").alias(name) for name in target_columns(targets).values()]


def kpi_aggregate(df: DataFrame, group_cols=(), rules: str = WINDOW, targets=None) -> DataFrame:
    """The report KPIs per group (one row overall when no group is given)."""
    parts = kpi_parts(targets)
    df = with_clean_fields(df, rules)
    grouped = df.groupBy(*group_cols) if group_cols else df
    agg = grouped.agg(*[c.alias(k) for k, c in parts.items()])
    keys = [F.col(c) for c in group_cols]
    return agg.select(*keys, *kpi_from_parts(targets))


# ---- trailing-hour report ---------------------------------------------------

def last_hour_report(archive: DataFrame, as_of=None, length="1 hour", targets=None) -> DataFrame:
    """The flagship report: one row of nine KPIs over the trailing window plus has_data.

    ``as_of`` defaults to the current time. Window rules apply. An empty window
    gives one row of zeros with has_data false.
    """
    window = trailing_window(archive, as_of, length)
    return kpi_aggregate(window, rules=WINDOW, targets=targets).withColumn(
        "has_data", F.col("total_arrivals") > 0)


def report_values(report: DataFrame, as_of) -> DataFrame:
    """The report's KPIs as rows for a counter store: name, value, as_of."""
    names = [c for c in report.columns if c != "has_data"]
    rows = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value"), ts_lit(as_of).alias("as_of")) for c in names])
    return report.select(F.inline(rows))


def total_arrivals(window: DataFrame) -> DataFrame:
    """Rows in the (already filtered) window, repeats of a patient included."""
    return window.agg(F.count(F.lit(1)).alias("total_arrivals"))


def admission_counts(window: DataFrame, rules: str = WINDOW) -> DataFrame:
    """Admitted and discharged rows; unclassified flags count in neither."""
    parts = kpi_parts()
    return with_clean_fields(window, rules).agg(
        parts["admitted"].cast("bigint").alias("admitted"),
        parts["discharged"].cast("bigint").alias("discharged"))


def mean_wait_and_age(window: DataFrame) -> DataFrame:
    """Means over all rows with unusable measures as 0.0 (imputed zeros lower the mean)."""
    return with_clean_fields(window, WINDOW).agg(
        F.coalesce(F.avg("_k_wait"), F.lit(0.0)).alias("avg_wait"),
        F.coalesce(F.avg("_k_age"), F.lit(0.0)).alias("avg_age"),
    )


def department_counts(window: DataFrame, targets=None) -> DataFrame:
    """Rows per target department (window rule); absent targets give no row."""
    targets = list(targets or TARGET_DEPARTMENTS)
    return (with_clean_fields(window, WINDOW).select(F.col("_k_dept").alias("department"))
            .where(F.col("department").isin(targets))
            .groupBy("department").agg(F.count(F.lit(1)).alias("patients")))


def zero_fill_departments(df: DataFrame, department: Column, targets=None) -> DataFrame:
    """One row per target in list order: position, department, patients (0 when none).

    One conditional count per target, laid out with ``inline``: a left join of
    the target list against the counts, without a join.
    """
    targets = list(targets or TARGET_DEPARTMENTS)
    counts = df.agg(*[_count_if(department == F.lit(t)).alias(f"c{i}") for i, t in enumerate(targets)])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(t).alias("department"),
                 F.col(f"c{i}").cast("bigint").alias("patients"))
        for i, t in enumerate(targets)
    ])
    return counts.select(F.inline(rows))


def discharge_rate(window: DataFrame) -> DataFrame:
    """Discharged over all arrivals of the window (0.0 when empty)."""
    parts = kpi_parts()
    agg = with_clean_fields(window, WINDOW).agg(
        F.count(F.lit(1)).alias("total_arrivals"), parts["discharged"].cast("bigint").alias("discharged"))
    return agg.withColumn("discharge_rate", _mean(F.col("discharged"), F.col("total_arrivals")))


def rule_set_comparison(window: DataFrame, targets=None) -> DataFrame:
    """The nine KPIs under the window rules and the live rules, as two rows."""
    targets = list(targets or TARGET_DEPARTMENTS)
    w = {f"w_{k}": c for k, c in kpi_parts(targets, "_w_").items()}
    lv = {f"l_{k}": c for k, c in kpi_parts(targets, "_l_").items()}
    both = with_clean_fields(with_clean_fields(window, WINDOW, "_w_"), LIVE, "_l_")
    agg = both.agg(*[c.alias(k) for k, c in {**w, **lv}.items()])

    def side(prefix: str, label: str) -> Column:
        n = F.col(f"{prefix}total_arrivals")
        fields = [
            F.lit(label).alias("rules"),
            n.cast("bigint").alias("total_arrivals"),
            F.col(f"{prefix}admitted").cast("bigint").alias("admitted"),
            F.col(f"{prefix}discharged").cast("bigint").alias("discharged"),
            _mean(F.col(f"{prefix}wait_sum"), n).alias("avg_wait"),
            _mean(F.col(f"{prefix}age_sum"), n).alias("avg_age"),
        ] + [F.col(f"{prefix}{name}").cast("bigint").alias(name) for name in target_columns(targets).values()]
        return F.struct(*fields)

    return agg.select(F.inline(F.array(side("w_", WINDOW), side("l_", LIVE))))


def live_kpis_from_archive(archive: DataFrame) -> DataFrame:
    """The live path's all-time KPIs recomputed in batch from the archive."""
    parts = kpi_parts()
    agg = with_clean_fields(archive, LIVE).agg(*[parts[k].alias(k) for k in ("total_arrivals", "admitted", "discharged", "wait_sum", "age_sum")])
    n = F.col("total_arrivals")
    return agg.select(
        n.cast("bigint").alias("total_patients"),
        F.col("admitted").cast("bigint").alias("admitted_count"),
        F.col("discharged").cast("bigint").alias("discharged_count"),
        _mean(F.col("wait_sum"), n).alias("avg_wait"),
        _mean(F.col("age_sum"), n).alias("avg_age"),
    )


def department_wait_profile(archive: DataFrame) -> DataFrame:
    """Per referral department (live rules, every department): arrivals, rows
    with usable measures, mean wait and mean age over all the department's
    arrivals, and the longest usable wait (null when none)."""
    clean = with_clean_fields(archive, LIVE)
    agg = clean.groupBy(F.col("_k_dept").alias("department")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        _count_if(F.col("_k_ok")).alias("usable_rows"),
        F.sum("_k_wait").alias("wait_sum"),
        F.sum("_k_age").alias("age_sum"),
        F.max(F.when(F.col("_k_ok"), F.col("_k_wait"))).alias("max_wait"),
    )
    n = F.col("arrivals")
    return agg.select("department", n.cast("bigint").alias("arrivals"),
                      F.col("usable_rows").cast("bigint").alias("usable_rows"),
                      _mean(F.col("wait_sum"), n).alias("avg_wait"), _mean(F.col("age_sum"), n).alias("avg_age"),
                      "max_wait")


# ---- time series ------------------------------------------------------------

def _hour_keys(df: DataFrame) -> DataFrame:
    return df.where(F.col("stored_at").isNotNull()).withColumn("window_start", hour_start(F.col("stored_at")))


def _with_end(df: DataFrame, micros: int) -> DataFrame:
    end = F.timestamp_micros(F.unix_micros(F.col("window_start")) + F.lit(micros))
    cols = df.columns
    i = cols.index("window_start") + 1
    return df.select(*cols[:i], end.alias("window_end"), *cols[i:])


def arrival_trend(archive: DataFrame, bucket="1 hour") -> DataFrame:
    """Arrivals per epoch-aligned UTC bucket of stored_at (window_start,
    window_end, arrivals); empty buckets give no row."""
    width = int(parse_interval(bucket).total_seconds() * 1_000_000)
    keyed = archive.where(F.col("stored_at").isNotNull()).withColumn(
        "window_start", floor_ts(F.col("stored_at"), width))
    counts = keyed.groupBy("window_start").agg(F.count(F.lit(1)).alias("arrivals"))
    return _with_end(counts, width)


def hourly_arrival_trend(archive: DataFrame) -> DataFrame:
    """Arrivals per UTC clock hour of stored_at; empty hours give no row."""
    return arrival_trend(archive, "1 hour")


def hourly_kpi_trend(archive: DataFrame, targets=None) -> DataFrame:
    """The report's KPIs for every UTC clock hour of stored_at (window rules)."""
    agg = kpi_aggregate(_hour_keys(archive), ["window_start"], WINDOW, targets)
    return _with_end(agg, MICROS_PER_HOUR)


def first_copies(archive: DataFrame, fields=None) -> DataFrame:
    """One row per distinct record content, stored at its first stored time.

    Replays (the same content stored again after a consumer restart) collapse
    into their first copy. A hash aggregate on the content with a fixed-width
    buffer, so a content group holding many copies is combined on each
    partition before the shuffle.
    """
    fields = list(fields or RECORD_COLUMNS)
    return archive.where(F.col("stored_at").isNotNull()).groupBy(*fields).agg(
        F.min("stored_at").alias("stored_at"))


def replay_free_hourly_trend(archive: DataFrame, targets=None) -> DataFrame:
    """The report's KPIs per UTC hour with each record content counted once,
    in the hour of its first stored copy."""
    return hourly_kpi_trend(first_copies(archive), targets)


def daily_kpi_summary(archive: DataFrame, targets=None) -> DataFrame:
    """The report's KPIs per UTC calendar day of stored_at (window rules)."""
    days = archive.where(F.col("stored_at").isNotNull()).withColumn("stored_date", utc_date(F.col("stored_at")))
    return kpi_aggregate(days, ["stored_date"], WINDOW, targets)


def department_hourly_trend(archive: DataFrame) -> DataFrame:
    """Arrivals per UTC hour and department (live department rule)."""
    return (_hour_keys(archive).withColumn("department", live_department(F.col("dept_raw")))
            .groupBy("window_start", "department").agg(F.count(F.lit(1)).alias("arrivals")))


def arrival_frequency_by_hour_of_day(archive: DataFrame) -> DataFrame:
    """Arrivals per hour of day (always 24 rows), the number of days with rows
    and the mean arrivals per day.

    Rows are first reduced to one row per UTC date holding 24 hour counts, so
    the final step sums at most one row per day.
    """
    rows = archive.where(F.col("stored_at").isNotNull()).select(
        utc_date(F.col("stored_at")).alias("d"), utc_hour_of_day(F.col("stored_at")).alias("h"))
    per_day = rows.groupBy("d").agg(*[_count_if(F.col("h") == F.lit(h)).alias(f"h{h}") for h in range(24)])
    totals = per_day.agg(F.count(F.lit(1)).alias("days"),
                         *[F.coalesce(F.sum(f"h{h}"), F.lit(0)).alias(f"h{h}") for h in range(24)])
    days = F.col("days").cast("bigint")
    out = F.array(*[
        F.struct(F.lit(h).alias("hour_of_day"), F.col(f"h{h}").cast("bigint").alias("arrivals"),
                 days.alias("days"), _mean(F.col(f"h{h}"), days).alias("mean_per_day"))
        for h in range(24)
    ])
    return totals.select(F.inline(out))


def minute_partials(archive: DataFrame, rules: str = WINDOW, targets=None) -> DataFrame:
    """Additive KPI parts per UTC minute of stored_at (the input of rolling windows)."""
    keyed = archive.where(F.col("stored_at").isNotNull()).withColumn(
        "minute", minute_start(F.col("stored_at")))
    parts = kpi_parts(targets)
    keyed = with_clean_fields(keyed, rules)
    return keyed.groupBy("minute").agg(*[c.alias(k) for k, c in parts.items()])


def rolling_from_partials(partials: DataFrame, length_minutes: int = 60, targets=None,
                          slide_minutes: int = 1) -> DataFrame:
    """Sliding windows (length_minutes long, sliding by one minute) from minute partials.

    Each minute's partial is added to the ``length_minutes`` windows that
    contain it, and the windows are summed. The copying happens after the rows
    are reduced to one per minute, so its cost grows with the time span, not
    with the number of rows; minutes are grouped by hour before the copy so
    that the copies mostly combine within their task.
    """
    targets = list(targets or TARGET_DEPARTMENTS)
    part_cols = ["total_arrivals", "admitted", "discharged", "wait_sum", "age_sum"] + [*target_columns(targets).values()]
    m = F.unix_micros(F.col("minute"))
    slide = slide_minutes * MICROS_PER_MINUTE
    # Window starts are the multiples of the slide in (m - length, m].
    lo = m - F.lit((length_minutes - 1) * MICROS_PER_MINUTE)
    first = lo + F.pmod(-lo, F.lit(slide))
    last = m - F.pmod(m, F.lit(slide))
    starts = F.when(first <= last, F.sequence(first, last, F.lit(slide))).otherwise(
        F.array().cast("array<bigint>"))
    # Regroup the minute rows by hour first (at most 60 rows per hour, so no
    # key is hot): each task then holds whole hours of contiguous minutes, and
    # the partial sums before the final shuffle combine their shared starts.
    by_hour = partials.repartition(hour_start(F.col("minute")))
    spread = by_hour.select(F.explode(starts).alias("start_us"), *part_cols)
    summed = spread.groupBy("start_us").agg(*[F.sum(c).alias(c) for c in part_cols])
    length_us = length_minutes * MICROS_PER_MINUTE
    return summed.select(
        F.timestamp_micros(F.col("start_us")).alias("window_start"),
        F.timestamp_micros(F.col("start_us") + F.lit(length_us)).alias("window_end"),
        *kpi_from_parts(targets),
    )


def rolling_hour_report(archive: DataFrame, targets=None, length_minutes: int = 60,
                        slide_minutes: int = 1) -> DataFrame:
    """The last-hour KPIs for every one-hour window sliding by one minute
    (other lengths and slides in whole minutes on request)."""
    return rolling_from_partials(minute_partials(archive, WINDOW, targets), length_minutes, targets, slide_minutes)


__all__ = [
    "KPI_COLUMNS", "kpi_parts", "kpi_from_parts", "kpi_aggregate", "last_hour_report", "report_values",
    "total_arrivals", "admission_counts", "mean_wait_and_age", "department_counts",
    "zero_fill_departments", "discharge_rate", "rule_set_comparison", "live_kpis_from_archive",
    "department_wait_profile",
    "arrival_trend", "hourly_arrival_trend", "hourly_kpi_trend", "first_copies", "replay_free_hourly_trend", "daily_kpi_summary", "department_hourly_trend",
    "arrival_frequency_by_hour_of_day", "minute_partials", "rolling_from_partials",
    "rolling_hour_report",
]
