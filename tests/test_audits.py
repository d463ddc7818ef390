"""Replay and retry audits, and the department wait profile, on rows built here."""

import datetime as dt

from triagekit.operators import kpis as K
from triagekit.operators.quality import producer_retries, replayed_records
from triagekit.schema import ARCHIVE_SCHEMA, MESSAGE_SCHEMA


def t(m):
    return dt.datetime(2026, 2, 1, 10, m, tzinfo=dt.timezone.utc)


def naive(m):
    return t(m).replace(tzinfo=None)


def test_replays_grouped_with_first_copy(spark):
    # Records and messages below are made up for the test.
    rec = ("P1", "2026-02-01 10:00:00", "F", "40", "30", "True", "Cardiology", "")
    other = ("P2", None, None, None, None, None, None, None)
    rows = [("b", *rec, t(5)), ("a", *rec, t(9)), ("c", *rec, None), ("z", *rec, t(5)),
            ("x", *other, t(1)), ("y", *other, t(2)), ("solo", "P3", *rec[1:], t(3))]
    rows += [(f"hot{i:03d}", "PT000000000", *rec[1:], t(i % 60)) for i in range(300)]  # one hot group
    got = {r.first_doc_id: (r.copies, r.first_stored_at, r.last_stored_at)
           for r in replayed_records(spark.createDataFrame(rows, ARCHIVE_SCHEMA)).collect()}
    assert got["b"] == (4, naive(5), naive(9))
    assert got["x"] == (2, naive(1), naive(2))
    assert got["hot000"] == (300, naive(0), naive(59))
    assert "solo" not in got and len(got) == 3


def test_producer_retries(spark):
    # Messages made up for the test.
    rows = [("er", 0, 0, t(0), 0, None, b"a"), ("er", 0, 1, t(1), 0, None, b"a"),
            ("er", 0, 2, t(2), 0, None, b"b"), ("er", 0, 3, t(3), 0, None, None),
            ("er", 0, 4, t(4), 0, None, None), ("er", 1, 0, t(5), 0, None, b"b"),
            ("er", 0, 1, t(1), 0, None, b"a")]  # a copy of offset 1
    got = sorted((r.kafka_partition, r.kafka_offset, r.previous_offset)
                 for r in producer_retries(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect())
    assert got == [(0, 1, 0), (0, 4, 3)]


def test_department_wait_profile(spark):
    # Records made up for the test.
    rows = [("1", "P", None, None, "40", "30", "True", "Cardiology", None, t(0)),
            ("2", "P", None, None, "abc", "50", "True", " Cardiology ", None, t(1)),
            ("3", "P", None, None, "", "", "True", None, None, t(2))]
    got = {r.department: r for r in K.department_wait_profile(spark.createDataFrame(rows, ARCHIVE_SCHEMA)).collect()}
    c = got["Cardiology"]
    assert (c.arrivals, c.usable_rows, c.avg_wait, c.avg_age, c.max_wait) == (2, 1, 15.0, 20.0, 30.0)
    assert got["Unknown"].max_wait == 0.0


def test_admission_lag_profile(spark):
    from triagekit.operators.quality import admission_lag_profile

    # Admission dates made up for the test, in each known form and some broken ones.
    rows = [("2026-02-01 10:00:00", t(0)), ("2026-02-01T09:58:00", t(0)), ("01/02/2026 09:30", t(0)),
            ("2026-01-31 10:00:00", t(0)), ("2026-02-01 10:05:00", t(0)), ("2026-02-01 09:00:00", t(0)),
            ("2026-13-01 10:00:00", t(0)), ("yesterday", t(0)), (None, t(0)), ("2026-02-01 10:00:00", None)]
    data = [(f"d{i}", "P", a, None, None, None, None, None, None, s) for i, (a, s) in enumerate(rows)]
    got = {r.bucket: r.rows for r in admission_lag_profile(spark.createDataFrame(data, ARCHIVE_SCHEMA)).collect()}
    assert got == {"ahead of ingest": 1, "under 1 minute": 1, "1 to 10 minutes": 1, "10 to 60 minutes": 1,
                   "1 to 24 hours": 1, "1 day or more": 1, "unreadable": 4}


def test_replay_free_hourly_trend(spark):
    # Records made up for the test: one record replayed two hours later, one stored once.
    rec = ("P1", "2026-02-01 10:00:00", "F", "40", "30", "True", "Cardiology", "")
    rows = [("a", *rec, t(0)), ("b", *rec, t(0) + dt.timedelta(hours=2)),
            ("c", "P2", *rec[1:], t(0) + dt.timedelta(hours=2))]
    df = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    raw = {r.window_start.hour: r.total_arrivals for r in K.hourly_kpi_trend(df).collect()}
    once = {r.window_start.hour: r.total_arrivals for r in K.replay_free_hourly_trend(df).collect()}
    assert raw == {10: 1, 12: 2} and once == {10: 1, 12: 1}
