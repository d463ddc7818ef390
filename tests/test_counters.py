"""Reading the counter store: latest dump, missing and malformed values."""

import datetime as dt

from triagekit.operators import counters as CT
from triagekit.operators import tables as TB
from triagekit.schema import COUNTER_DUMP_SCHEMA


def t(h):
    return dt.datetime(2026, 2, 1, h, 0, tzinfo=dt.timezone.utc)


def dump(spark, rows):
    """A counter dump from rows made up for the test."""
    return spark.createDataFrame(rows, COUNTER_DUMP_SCHEMA)


def test_no_dump_gives_zeros(spark):
    d = dump(spark, [(t(5), "total_patients", None, "9")])
    snap = CT.counter_snapshot(d, t(4)).first().asDict()
    assert snap == {"total_patients": 0, "admitted_count": 0, "discharged_count": 0,
                    "total_age": 0.0, "total_wait": 0.0}
    k = CT.live_kpis(CT.counter_snapshot(d, t(4))).first()
    assert (k.avg_wait, k.avg_age) == (0.0, 0.0)
    assert CT.counter_department_rows(d, t(4)).count() == 0
    assert [r.patients for r in CT.live_department_table(d, t(4)).collect()] == [0, 0, 0, 0]


def test_truncated_counts_and_means(spark):
    d = dump(spark, [(t(1), "total_patients", None, "3.9"), (t(1), "total_age", None, "90")])
    k = CT.live_kpis(CT.counter_snapshot(d, t(1))).first()
    assert (k.total_patients, k.avg_age, k.avg_wait) == (3, 30.0, 0.0)
    d = dump(spark, [(t(1), "total_patients", None, "abc"), (t(1), "total_wait", None, "50")])
    k = CT.live_kpis(CT.counter_snapshot(d, t(1))).first()
    assert (k.total_patients, k.avg_wait) == (0, 0.0)


def test_latest_dump_only(spark):
    d = dump(spark, [
        (t(1), "total_patients", None, "10"), (t(1), "admitted_count", None, "4"),
        (t(1), "department_counts", "Cardiology", "3"), (t(1), "department_counts", "Unknown", "2"),
        (t(2), "total_patients", None, "2"),  # after a flush; admitted_count missing
        (t(2), "department_counts", "Orthopedics", "1.7"), (t(2), "department_counts", " Cardiology", "5"),
        (t(3), "total_patients", None, "99"),
    ])
    snap = CT.counter_snapshot(d, t(2)).first()
    assert (snap.total_patients, snap.admitted_count) == (2, 0)
    table = [(r.position, r.department, r.patients) for r in CT.live_department_table(d, t(2)).collect()]
    assert table == [(1, "Orthopedics", 1), (2, "Cardiology", 0), (3, "Neurology", 0), (4, "Psychiatry", 0)]
    rows = {r.department: r.patients for r in CT.counter_department_rows(d, t(2)).collect()}
    assert rows == {"Orthopedics": 1, " Cardiology": 5}
    history = {r.taken_at.hour: r.total_patients for r in CT.counter_kpi_history(d).collect()}
    assert history == {1: 10, 2: 2, 3: 99}


def test_dashboard_tables(spark):
    d = dump(spark, [(t(1), "total_patients", None, "3"), (t(1), "admitted_count", None, "1"),
                     (t(1), "discharged_count", None, "1"), (t(1), "total_wait", None, "8.025"),
                     (t(1), "total_age", None, "100")])
    kpis = CT.live_kpis(CT.counter_snapshot(d, t(1)))
    tiles = [(r.position, r.label, r.value) for r in TB.kpi_tiles(kpis).collect()]
    assert tiles == [(1, "Total Arrivals", "3"), (2, "Not Admitted / Discharged", "1"),
                     (3, "Average Wait Time", "%.2f min" % (8.025 / 3)), (4, "Average Age", "33.33 yrs")]
    summary = [(r.position, r.metric, r.value) for r in TB.summary_table(kpis).collect()]
    assert summary[3] == (4, "Average Wait Time (min)", float("%.2f" % (8.025 / 3)))
    assert summary[0] == (1, "Total Arrivals", 3.0)
    shares = [r.share for r in TB.status_share(CT.counter_snapshot(d, t(1))).collect()]
    assert shares == [0.5, 0.5]
