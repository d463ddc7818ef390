"""Streams equal batch, restarts count nothing twice, late rows are audited."""

import datetime as dt
import os

from pyspark.sql import functions as F

from triagekit.operators import kpis as K
from triagekit.schema import ARCHIVE_SCHEMA
from triagekit.sources import archive as A
from triagekit.sources.counter_store import latest_batch, read_latest_snapshot
from triagekit.streaming import counters as SC
from triagekit.streaming import trends as TR
from triagekit.plans.common import read_table


def _ts(hm):
    h, m = map(int, hm.split(":"))
    return dt.datetime(2024, 1, 1, h, m, tzinfo=dt.timezone.utc)


def _land(spark, folder, n, times):
    """Append archive rows made up for the test, one file per call."""
    rows = [(f"r{n}_{i}", "P", None, None, "40", "30", "True", "Orthopedics", None, _ts(x))
            for i, x in enumerate(times)]
    spark.createDataFrame(rows, ARCHIVE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_hourly_stream_restart_and_late_rows(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "hours"), str(tmp_path / "ckpt")
    audit, audit_ckpt = str(tmp_path / "audit"), str(tmp_path / "audit_ckpt")

    def run():
        stream = A.archive_stream(spark, src)
        TR.run_hourly_arrival_stream(stream, out, ckpt).awaitTermination()
        TR.late_row_audit(A.archive_stream(spark, src), audit, audit_ckpt).awaitTermination()
        return {r.window_start.hour: r.arrivals for r in spark.read.parquet(out).collect()}

    _land(spark, src, 1, ["10:05", "10:50", "11:30"])
    assert run() == {10: 2}
    assert run() == {10: 2}  # no new input, nothing emitted twice
    _land(spark, src, 3, ["10:20", "11:15", "12:30"])
    assert run() == {10: 2, 11: 2}  # the late 10:20 row is archived but not counted
    late = spark.read.parquet(os.path.join(audit, "late")).collect()
    assert [r.doc_id for r in late] == ["r3_0"]
    assert late[0].window_start.hour == 10 and late[0].watermark.hour == 11
    assert spark.read.parquet(src).count() == 6


def test_counters_stream_equals_batch_and_resume(spark, sf001, tmp_path):
    archive = read_table(spark, sf001, "er_archive")
    parts = archive.randomSplit([0.5, 0.5], seed=7)
    src = str(tmp_path / "src")
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    parts[0].write.parquet(os.path.join(src, "part0"))

    def run():
        stream = A.archive_stream(spark, os.path.join(src, "*"))
        SC.counter_publish(stream, store, ckpt).awaitTermination()
        return {(r.name, r.field): r.value for r in read_latest_snapshot(spark, store).collect()}

    first = run()
    parts[1].write.parquet(os.path.join(src, "part1"))
    second = run()
    third = run()  # a restart with no new input changes nothing
    assert second == third
    batch = {(r.name, r.field): r.value
             for r in SC.snapshot_rows(SC.live_counter_aggregate(archive)).collect()}
    assert second.keys() == batch.keys()
    for k in batch:
        assert abs(second[k] - batch[k]) < 1e-6, k
    assert first[("total_patients", None)] == parts[0].count()
    assert latest_batch(spark, store) >= 1


def test_rolling_stream_equals_batch(spark, sf001, tmp_path):
    archive = read_table(spark, sf001, "er_archive")
    out, ckpt = str(tmp_path / "minutes"), str(tmp_path / "ckpt")
    stream = spark.readStream.schema(ARCHIVE_SCHEMA).option("pathGlobFilter", "er_archive.parquet").parquet(sf001)
    TR.run_minute_partials(stream, out, ckpt).awaitTermination()
    streamed = sorted(tuple(r) for r in TR.rolling_report_from_stream(spark, out).collect())
    batch = sorted(tuple(r) for r in K.rolling_hour_report(archive).collect())
    assert len(streamed) == len(batch)
    for a, b in zip(streamed, batch):
        assert a[:5] == b[:5] and a[7:] == b[7:]
        assert abs(a[5] - b[5]) < 1e-9 and abs(a[6] - b[6]) < 1e-9


def test_intake_to_report_equals_batch_report(spark, sf001):
    from triagekit.operators.cleaning import WINDOW
    from triagekit.plans import streams
    from triagekit.sources import csv_intake as CSV

    end_to_end = streams.intake_to_report(spark, sf001).first().asDict()
    records = CSV.record_map(CSV.csv_records(read_table(spark, sf001, "intake_files")))
    fields = records.select(*[F.col("record")[src].alias(col) for src, col in
                              [("Patient Age", "age_raw"), ("Patient Waittime", "wait_raw"),
                               ("Patient Admission Flag", "flag_raw"), ("Department Referral", "dept_raw")]])
    direct = K.kpi_aggregate(fields, rules=WINDOW).first().asDict()
    assert end_to_end.pop("has_data") is True
    for k, v in direct.items():
        assert abs(end_to_end[k] - v) < 1e-9, k


def test_running_aggregates_resume(spark, sf001, tmp_path):
    archive = read_table(spark, sf001, "er_archive")
    parts = archive.randomSplit([0.3, 0.7], seed=11)
    src = str(tmp_path / "src")
    parts[0].write.parquet(os.path.join(src, "p0"))
    stores = {name: (str(tmp_path / name), str(tmp_path / f"{name}_ck"))
              for name in ("counts", "departments", "sums")}
    builders = {"counts": SC.running_counts, "departments": SC.running_department_counts, "sums": SC.running_sums}

    def run():
        for name, (store, ckpt) in stores.items():
            stream = A.archive_stream(spark, os.path.join(src, "*"))
            SC.publish_complete(builders[name](stream), store, ckpt).awaitTermination()

    run()
    parts[1].write.parquet(os.path.join(src, "p1"))
    run()
    run()
    counts = read_latest_snapshot(spark, stores["counts"][0]).first()
    assert counts.total_patients == archive.count()
    depts = read_latest_snapshot(spark, stores["departments"][0]).agg(F.sum("patients")).first()[0]
    assert depts == archive.count()
    sums = read_latest_snapshot(spark, stores["sums"][0]).first()
    batch = K.live_kpis_from_archive(archive).first()
    assert abs(sums.total_wait / counts.total_patients - batch.avg_wait) < 1e-9


def test_hourly_stream_over_several_batches_matches_batch(spark, sf001, tmp_path):
    archive = read_table(spark, sf001, "er_archive").where(F.col("stored_at").isNotNull())
    bounds = archive.selectExpr(
        "percentile_approx(unix_micros(stored_at), array(0.2, 0.4, 0.6, 0.8))").first()[0]
    edges = [None, *bounds, None]
    src = tmp_path / "landing"
    for i in range(5):
        part = archive
        if edges[i] is not None:
            part = part.where(F.unix_micros("stored_at") >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.unix_micros("stored_at") < edges[i + 1])
        part.coalesce(1).write.parquet(str(src / f"part{i}"))
    stream = A.archive_stream(spark, str(src / "*"), max_files_per_trigger=1)
    out = str(tmp_path / "hours")
    TR.run_hourly_arrival_stream(stream, out, str(tmp_path / "ckpt")).awaitTermination()
    got = {r.window_start: r.arrivals for r in spark.read.parquet(out).collect()}
    last = archive.agg(F.max("stored_at")).first()[0]
    want = {r.window_start: r.arrivals for r in K.hourly_arrival_trend(archive).collect()
            if r.window_end <= last - dt.timedelta(minutes=10)}
    assert got == want


def test_published_counters_feed_the_dashboard(spark, sf001, tmp_path):
    from triagekit.operators import counters as CT
    from triagekit.sources.counter_store import store_as_dump

    archive = read_table(spark, sf001, "er_archive")
    src = str(tmp_path / "src")
    parts = archive.randomSplit([0.5, 0.5], seed=5)
    parts[0].write.parquet(os.path.join(src, "a"))
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    SC.counter_publish(A.archive_stream(spark, os.path.join(src, "*")), store, ckpt).awaitTermination()
    parts[1].write.parquet(os.path.join(src, "b"))
    SC.counter_publish(A.archive_stream(spark, os.path.join(src, "*")), store, ckpt).awaitTermination()
    dump = store_as_dump(spark, store)
    live = CT.live_kpis(CT.counter_snapshot(dump)).first()
    batch = K.live_kpis_from_archive(archive).first()
    assert (live.total_patients, live.admitted_count, live.discharged_count) == (
        batch.total_patients, batch.admitted_count, batch.discharged_count)
    assert abs(live.avg_wait - batch.avg_wait) < 1e-9 and abs(live.avg_age - batch.avg_age) < 1e-9
    history = CT.counter_kpi_history(store_as_dump(spark, store, latest_only=False)).collect()
    assert len(history) == 2 and max(r.total_patients for r in history) == batch.total_patients


def test_archive_append_files_per_date(spark, sf001, tmp_path):
    archive = read_table(spark, sf001, "er_archive")
    target = str(tmp_path / "archive")
    A.archive_append(archive, target, files_per_date=2)
    back = A.read_archive_folder(spark, target)
    assert back.count() == archive.count()
    day_dirs = [d for d in os.listdir(target) if d.startswith("stored_date=")]
    for d in day_dirs:
        files = [f for f in os.listdir(os.path.join(target, d)) if f.endswith(".parquet")]
        assert 1 <= len(files) <= 2, (d, files)


def test_rolling_stream_over_several_batches_matches_batch(spark, sf001, tmp_path):
    archive = read_table(spark, sf001, "er_archive").where(F.col("stored_at").isNotNull())
    bounds = archive.selectExpr(
        "percentile_approx(unix_micros(stored_at), array(0.25, 0.5, 0.75))").first()[0]
    edges = [None, *bounds, None]
    src = tmp_path / "landing"
    for i in range(4):
        part = archive
        if edges[i] is not None:
            part = part.where(F.unix_micros("stored_at") >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.unix_micros("stored_at") < edges[i + 1])
        part.coalesce(1).write.parquet(str(src / f"part{i}"))
    stream = A.archive_stream(spark, str(src / "*"), max_files_per_trigger=1)
    out = str(tmp_path / "minutes")
    TR.run_minute_partials(stream, out, str(tmp_path / "ckpt")).awaitTermination()
    streamed = sorted(tuple(r) for r in TR.rolling_report_from_stream(spark, out).collect())
    batch = sorted(tuple(r) for r in K.rolling_hour_report(archive).collect())
    assert len(streamed) == len(batch)
    for a, b in zip(streamed, batch):
        assert a[:5] == b[:5] and a[7:] == b[7:]
        assert abs(a[5] - b[5]) < 1e-9 and abs(a[6] - b[6]) < 1e-9


def test_late_rows_in_several_batches_of_one_run(spark, odd_dir, tmp_path):
    """Files that hold rows of earlier days, read one by one: the rolling report keeps them, and the
    hourly counts and the audited late rows together hold every row of the closed hours."""
    landings = read_table(spark, odd_dir, "er_landings").drop("file_no")
    numbers = read_table(spark, odd_dir, "er_landings").select("file_no").distinct().orderBy("file_no").limit(6).collect()
    src = tmp_path / "landed"
    for i, (number,) in enumerate(numbers):
        read_table(spark, odd_dir, "er_landings").where(F.col("file_no") == number).drop("file_no").coalesce(1).write.parquet(str(src / f"part{i}"))
    landings = spark.read.schema(ARCHIVE_SCHEMA).parquet(str(src / "*"))

    def stream():
        return A.archive_stream(spark, str(src / "*"), max_files_per_trigger=1)

    TR.run_minute_partials(stream(), str(tmp_path / "m"), str(tmp_path / "mc"), merge_every=2).awaitTermination()
    streamed = TR.rolling_report_from_stream(spark, str(tmp_path / "m")).select("window_start", "total_arrivals").collect()
    batch = K.rolling_hour_report(landings).select("window_start", "total_arrivals").collect()
    assert sorted(map(tuple, streamed)) == sorted(map(tuple, batch))
    TR.run_hourly_arrival_stream(stream(), str(tmp_path / "h"), str(tmp_path / "hc")).awaitTermination()
    TR.late_row_audit(stream(), str(tmp_path / "a"), str(tmp_path / "ac")).awaitTermination()
    late = {r.window_start: r["count"] for r in spark.read.parquet(str(tmp_path / "a" / "late")).groupBy("window_start").count().collect()}
    whole = {r.window_start: r.arrivals for r in K.hourly_arrival_trend(landings).collect()}
    closed = {r.window_start: r.arrivals for r in spark.read.parquet(str(tmp_path / "h")).collect()}
    assert late and all(whole[h] == n + late.get(h, 0) for h, n in closed.items())


def test_every_job_runs_on_empty_tables(spark, tmp_path):
    from triagekit.__main__ import jobs
    from triagekit.plans.common import TABLE_SCHEMAS

    data = tmp_path / "empty"
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(str(data / f"{name}.parquet"))
    for name, job in sorted(jobs().items()):
        result = job(spark, str(data))
        rows = result.collect()
        if name == "last_hour_report":
            assert len(rows) == 1 and rows[0].total_arrivals == 0 and rows[0].has_data is False
        if name in ("live_department_table", "last_hour_department_table", "zero_fill_departments"):
            assert [r.patients for r in rows] == [0, 0, 0, 0], name
        if name == "arrival_frequency_by_hour_of_day":
            assert len(rows) == 24 and all(r.arrivals == 0 and r.mean_per_day == 0.0 for r in rows)
