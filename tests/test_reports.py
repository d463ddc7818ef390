"""Report operators on small archives built here, both rule sets side by side."""

import datetime as dt
import math

from pyspark.sql import functions as F

from triagekit.functions import live_department, window_department
from triagekit.operators import cleaning as C
from triagekit.operators import kpis as K
from triagekit.operators import tables as TB
from triagekit.streaming.counters import live_counter_aggregate, snapshot_rows

from tests.rows import AS_OF, at, edge_archive


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_window_report_on_edge_rows(spark):
    r = _one(K.last_hour_report(edge_archive(spark), AS_OF))
    assert r["total_arrivals"] == 9 and r["admitted"] == 3 and r["discharged"] == 3
    assert math.isclose(r["avg_wait"], 160 / 9) and math.isclose(r["avg_age"], 190 / 9)
    assert (r["orthopedics"], r["cardiology"], r["neurology"], r["psychiatry"]) == (2, 1, 1, 0)
    assert r["has_data"] is True


def test_live_rules_on_edge_rows(spark):
    r = _one(K.live_kpis_from_archive(edge_archive(spark)))
    assert (r["total_patients"], r["admitted_count"], r["discharged_count"]) == (10, 4, 4)
    assert math.isclose(r["avg_wait"], 17.0) and math.isclose(r["avg_age"], 24.0)
    counts = {row.department: row.patients for row in live_counter_aggregate(edge_archive(spark)).collect()}
    assert counts == {"Orthopedics": 2, "Cardiology": 2, "Neurology": 1, "Psychiatry": 1, "Unknown": 2,
                      "None": 1, "cardiology": 1}


def test_empty_window(spark):
    later = AS_OF + dt.timedelta(days=1)
    r = _one(K.last_hour_report(edge_archive(spark), later))
    assert r["total_arrivals"] == 0 and r["avg_wait"] == 0.0 and r["has_data"] is False
    lines = TB.report_lines(K.last_hour_report(edge_archive(spark), later)).collect()
    assert [(x.position, x.label, x.value) for x in lines] == [(1, TB.NO_RECORDS_LINE, None)]
    table = K.zero_fill_departments(C.trailing_window(edge_archive(spark), later),
                                    window_department(F.col("dept_raw"))).collect()
    assert [(x.position, x.department, x.patients) for x in table] == [
        (1, "Orthopedics", 0), (2, "Cardiology", 0), (3, "Neurology", 0), (4, "Psychiatry", 0)]
    share = TB.status_share(K.admission_counts(C.trailing_window(edge_archive(spark), later)),
                            "admitted", "discharged").collect()
    assert [x.share for x in share] == [None, None]
    rate = _one(K.discharge_rate(C.trailing_window(edge_archive(spark), later)))
    assert rate["discharge_rate"] == 0.0


def test_report_lines_format(spark):
    lines = TB.report_lines(K.last_hour_report(edge_archive(spark), AS_OF)).collect()
    assert [x.position for x in lines] == list(range(1, 10))
    got = {x.label: x.value for x in lines}
    assert got["Total arrivals (last hour)"] == "9"
    assert got["Average wait time"] == "17.78 minutes"
    assert got["Average patient age"] == "21.11 years"
    assert got["Psychiatry"] == "0"


def test_two_decimals_rounds_exact_binary(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (0.375,), (1234567.891,), (-0.004,)], "x double")
    got = [r[0] for r in df.select(TB.two_decimals(F.col("x"))).collect()]
    assert got == ["%.2f" % v for v in (2.675, 0.125, 0.375, 1234567.891, -0.004)]


def test_shares_and_rate(spark):
    window = C.trailing_window(edge_archive(spark), AS_OF)
    share = {x.status: x.share for x in TB.status_share(K.admission_counts(window), "admitted", "discharged").collect()}
    assert share == {"Admitted": 0.5, "Not Admitted / Discharged": 0.5}
    assert math.isclose(_one(K.discharge_rate(window))["discharge_rate"], 3 / 9)


def test_trailing_window_bounds(spark):
    ids = {r.doc_id for r in C.trailing_window(edge_archive(spark), AS_OF).collect()}
    assert "d02" not in ids and {"d01", "d10"} <= ids and len(ids) == 9
    bounded = C.trailing_window(edge_archive(spark), AS_OF, until=AS_OF)
    assert "d10" not in {r.doc_id for r in bounded.collect()}


def test_hourly_trend_and_rolling(spark):
    trend = {r.window_start: r.arrivals for r in K.hourly_arrival_trend(edge_archive(spark)).collect()}
    assert trend == {at("2024-01-01T10:00:00").replace(tzinfo=None): 1,
                     at("2024-01-01T11:00:00").replace(tzinfo=None): 8,
                     at("2024-01-01T12:00:00").replace(tzinfo=None): 1}
    rolling = {r.window_start: r for r in K.rolling_hour_report(edge_archive(spark)).collect()}
    w = rolling[dt.datetime(2024, 1, 1, 11, 0)]
    assert w.total_arrivals == 8 and w.window_end == dt.datetime(2024, 1, 1, 12, 0)


def test_rolling_matches_direct_windows(spark, sf001):
    """The minute-partial form equals Spark's own sliding window over every row."""
    from triagekit.plans.common import read_table
    archive = read_table(spark, sf001, "er_archive").where(F.col("stored_at") < F.lit("2026-02-03").cast("timestamp"))
    fast = K.rolling_hour_report(archive)
    parts = K.kpi_parts()
    direct = (C.with_clean_fields(archive.where(F.col("stored_at").isNotNull()), "window")
              .groupBy(F.window("stored_at", "1 hour", "1 minute"))
              .agg(*[c.alias(k) for k, c in parts.items()])
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      *K.kpi_from_parts()))
    a = sorted(tuple(r) for r in fast.collect())
    b = sorted(tuple(r) for r in direct.collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:5] == y[:5] and x[7:] == y[7:]
        assert math.isclose(x[5], y[5], abs_tol=1e-9) and math.isclose(x[6], y[6], abs_tol=1e-9)


def test_rule_sets_agree_on_clean_rows(spark):
    clean = edge_archive(spark).where(F.col("doc_id").isin("d01", "d10"))
    rows = {r.rules: tuple(r)[1:] for r in K.rule_set_comparison(clean).collect()}
    assert rows["window"] == rows["live"]


def test_snapshot_laws(spark, sf001):
    from triagekit.plans.common import read_table
    archive = read_table(spark, sf001, "er_archive")
    snap = {(r.name, r.field): r.value for r in snapshot_rows(live_counter_aggregate(archive)).collect()}
    total = snap[("total_patients", None)]
    assert snap[("admitted_count", None)] + snap[("discharged_count", None)] <= total
    assert sum(v for (n, _), v in snap.items() if n == "department_counts") == total
    assert total == archive.count()


def _start(row):
    return row.window_start


def test_repartition_changes_nothing(spark, sf001):
    from triagekit.plans.common import read_table
    archive = read_table(spark, sf001, "er_archive")
    a = K.hourly_kpi_trend(archive).collect()
    b = K.hourly_kpi_trend(archive.repartition(17, "patient_id")).collect()
    for x, y in zip(sorted(a, key=_start), sorted(b, key=_start)):
        assert x.total_arrivals == y.total_arrivals and math.isclose(x.avg_wait, y.avg_wait)


def test_department_sum_law(spark, sf001):
    from triagekit.plans.common import read_table
    archive = read_table(spark, sf001, "er_archive")
    per_hour = K.department_hourly_trend(archive).groupBy("window_start").agg(F.sum("arrivals").alias("n"))
    trend = K.hourly_arrival_trend(archive)
    bad = per_hour.join(trend, "window_start", "full").where(~(F.col("n") == F.col("arrivals")))
    assert bad.count() == 0
    zero = K.zero_fill_departments(archive, live_department(F.col("dept_raw"))).collect()
    assert len(zero) == 4


def test_arrival_trend_buckets(spark):
    quarter = {r.window_start.strftime("%H:%M"): r.arrivals
               for r in K.arrival_trend(edge_archive(spark), "15 minutes").collect()}
    assert quarter == {"10:45": 1, "11:00": 2, "11:15": 1, "11:30": 2, "11:45": 3, "12:00": 1}
    day = K.arrival_trend(edge_archive(spark), "1 day").collect()
    assert [(r.window_start, r.arrivals) for r in day] == [(dt.datetime(2024, 1, 1), 10)]


def test_normalize_column_names(spark):
    df = spark.createDataFrame([("1", "2", "3", "4")], ["  id ", "b", "id", "\tc"])
    out = C.normalize_column_names(df)
    assert out.columns == ["id", "b", "c"]
    assert tuple(out.first()) == ("3", "2", "4")


def test_rolling_slides_match_spark_windows(spark, sf001):
    from triagekit.plans.common import read_table
    archive = read_table(spark, sf001, "er_archive").where(F.col("stored_at") < F.lit("2026-02-04").cast("timestamp"))
    for length, slide in ((60, 5), (30, 7), (15, 15)):
        fast = sorted((r.window_start, r.total_arrivals, r.admitted, r.orthopedics)
                      for r in K.rolling_hour_report(archive, length_minutes=length, slide_minutes=slide).collect())
        direct = (C.with_clean_fields(archive.where(F.col("stored_at").isNotNull()), "window")
                  .groupBy(F.window("stored_at", f"{length} minutes", f"{slide} minutes"))
                  .agg(*[c.alias(k) for k, c in K.kpi_parts().items()]))
        want = sorted((r.window.start, r.total_arrivals, r.admitted, r.orthopedics) for r in direct.collect())
        assert fast == want, (length, slide)
