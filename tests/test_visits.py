"""Visits, their uses, the forecast and the counter reconciliation on small made-up rows and whole tables."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from triagekit.functions.times import read_utc_time
from triagekit.operators import forecast as FC
from triagekit.operators import visits as V
from triagekit.operators.reconcile import counter_reconciliation
from triagekit.plans import dashboard, reports
from triagekit.plans.common import read_table
from triagekit.schema import ARCHIVE_SCHEMA, COUNTER_DUMP_SCHEMA

from tests.rows import at


def archive(spark, rows):
    """Archive rows made up for the test from (doc_id, patient_id, flag_raw, wait_raw, time)."""
    return spark.createDataFrame([(d, p, d[0], None, "30", w, f, "Cardiology", None, at(t) if t else None)
                                  for d, p, f, w, t in rows], ARCHIVE_SCHEMA)


def test_return_visits(spark):
    rows = archive(spark, [
        ("a", "P1", "False", "1", "2024-01-01T10:00"), ("b", " p1\t", "True", "1", "2024-01-04T10:00"),    # exactly 72 hours
        ("c", "P1", "false", "1", "2024-01-07T10:00:01"), ("d", "P1", "False", "1", "2024-01-10T10:00:02"),  # each a second too late
        ("e", "P2", "False", "1", "2024-01-01T10:00"), ("e2", "P2", "False", "1", "2024-01-01T11:00"),
        ("f", " pt000000000", "False", "1", "2024-01-01T10:00"), ("g", "PT000000000", "False", "1", "2024-01-01T11:00"),
        ("h", None, "False", "1", "2024-01-01T10:00"), ("i", " ", "False", "1", "2024-01-01T11:00"), ("j", "P1", "False", "1", None)])
    found = {(r.doc_id, r.return_doc_id, r.return_status) for r in V.return_visits(rows).collect()}
    assert found == {("a", "b", "admitted")}  # e2 repeats e's record, so it is a replay


def test_return_visits_law(spark, odd_dir):
    found = V.return_visits(read_table(spark, odd_dir, "er_archive"))
    assert found.count() == found.select("return_doc_id").distinct().count()
    plan = found._jdf.queryExecution().toString()
    assert "PythonUDF" not in plan and "Cartesian" not in plan


def test_waits_add_up(spark, sf001):
    rows = read_table(spark, sf001, "er_archive")
    load = V.waiting_room_load(rows).agg(F.sum("mean_waiting") * 60).first()[0]
    waits = V.visits(rows).select(F.col("wait_raw").try_cast("double").alias("w")).where("w > 0 AND w <= 1440").agg(F.sum("w")).first()[0]
    assert math.isclose(load, waits, rel_tol=1e-6)


def test_research_extract_reports_withheld_visits(spark, sf001, tmp_path):
    target = str(tmp_path / "extract")
    kept = reports.research_extract(spark, sf001, target=target)
    from triagekit.sources import versions
    told = versions.read_latest(spark, f"{target}/withheld").first()
    assert told.visits == V.visits(read_table(spark, sf001, "er_archive")).count() == kept.count() + told.withheld
    assert not {"patient", "patient_id", "doc_id", "stored_at"} & set(kept.columns)


def test_curated_table_is_replaced_as_a_whole(spark, odd_dir, tmp_path):
    target = str(tmp_path / "curated")
    first = sorted(map(str, reports.curated_arrivals(spark, odd_dir, target).collect()))
    again = reports.curated_arrivals(spark, odd_dir, target)
    assert sorted(map(str, again.collect())) == first
    assert again.agg(F.sum("copies")).first()[0] == read_table(spark, odd_dir, "er_archive").count()


@pytest.mark.parametrize("text,want", [
    ("2024-02-29 23:59:59", "2024-02-29T23:59:59"), ("29/02/2024 07:05", "2024-02-29T07:05:00"), ("2023-02-29 10:00:00", None),
    ("2024-02-10 24:00:00", None), ("2024-02-10 10:00:60", None), ("2024-2-10 10:00:00", None), ("٢٠٢٤-02-10 10:00:00", None),
    ("2024-02-10 10:00:00\n", None), ("", None), (None, None)])
def test_read_utc_time(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string").select(F.unix_seconds(read_utc_time(F.col("t"), "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm")))
    assert df.first()[0] == (None if want is None else int(at(want).timestamp()))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_forecast_beats_the_week_before(spark, folder, request):
    rows = reports.arrival_forecast_check(spark, request.getfixturevalue(folder)).collect()
    assert len(rows) == 168 and all(math.isfinite(r.expected_arrivals) for r in rows)
    assert sum(abs(r.arrivals - r.expected_arrivals) for r in rows) < sum(abs(r.arrivals - r.week_before) for r in rows)


def test_forecast_ignores_what_comes_later(spark, sf001):
    start = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)
    rows = read_table(spark, sf001, "er_archive")
    whole = sorted(map(tuple, FC.arrival_forecast(rows, start).collect()))
    before = sorted(map(tuple, FC.arrival_forecast(rows.where(F.col("stored_at") < F.lit(start)), start).collect()))
    assert [w[0] for w in whole] == [start.replace(tzinfo=None) + dt.timedelta(hours=h) for h in range(168)]
    assert all(math.isclose(a[1], b[1]) for a, b in zip(whole, before))
    assert {r.expected_arrivals for r in FC.arrival_forecast(rows.where("false"), start).collect()} == {0.0}


def test_reconciliation_equals_a_count_at_every_dump(spark):
    records = [("a", "P1", "True", "5", "2024-01-01T10:00"), ("b", "P2", "False", "x", "2024-01-01T10:30"),
               ("c", "P3", "False", "7", "2024-01-01T12:59:59.999"), ("d", "P4", "True", "9", "2024-01-01T15:00"), ("e", "P5", "True", "9", None)]
    times = ["2024-01-01T09:00", "2024-01-01T10:00", "2024-01-01T10:29:59", "2024-01-01T10:30", "2024-01-01T13:00", "2024-01-02T00:00"]
    dumps = [(at(t), name, field, value) for t in times for name, field, value in [
        ("total_patients", None, "3.5"), ("total_wait", None, "nan"), ("department_counts", "Cardiology", "2"),
        ("department_counts", "cardiology", "2"), ("total_patients", "odd", "1"), ("department_counts", None, "1"), ("other", None, "1")]]
    got = counter_reconciliation(spark.createDataFrame(dumps, COUNTER_DUMP_SCHEMA), archive(spark, records))
    waits = {"a": 5.0, "b": 0.0, "c": 7.0, "d": 9.0}
    want = set()
    for t in times:
        here = [r[0] for r in records if r[4] and at(r[4]) <= at(t)]
        n, time = float(len(here)), at(t).replace(tzinfo=None)
        want |= {(time, "total_patients", None, 3.5, n, 3.5 - n), (time, "total_wait", None, None, sum(waits[d] for d in here), None),
                 (time, "department_counts", "Cardiology", 2.0, n, 2.0 - n), (time, "department_counts", "cardiology", 2.0, 0.0, 2.0)}
    assert set(map(tuple, got.collect())) == want


def test_last_hour_values_replace_those_before(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    early, late = dt.datetime(2026, 2, 10, tzinfo=dt.timezone.utc), dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    assert dashboard.last_hour_publish(spark, sf001, early, store).agg(F.sum("value")).first()[0] > 0
    for _ in range(2):
        rows = dashboard.last_hour_publish(spark, sf001, late, store).collect()
        assert len(rows) == 9 and {r.value for r in rows} == {0.0} and {r.as_of for r in rows} == {late.replace(tzinfo=None)}
