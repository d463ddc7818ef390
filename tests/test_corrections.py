"""Corrections of published hours over files that land one by one, and the history of past periods."""

import csv
import io

from pyspark.sql import functions as F

from triagekit.plans import streams
from triagekit.plans.common import read_table
from triagekit.schema import LANDINGS_SCHEMA
from triagekit.sources import archive as A
from triagekit.sources import history as H
from triagekit.streaming import corrections as CO
from triagekit.timeutil import hour_start


def test_files_one_by_one_with_stops_between(spark, odd_dir, tmp_path):
    landings = read_table(spark, odd_dir, "er_landings")
    want = sorted(map(tuple, streams.closed_hour_corrections(spark, odd_dir).collect()))
    out, src = str(tmp_path / "out"), tmp_path / "landed"
    numbers = sorted(r.file_no for r in landings.select("file_no").distinct().collect())
    groups = [numbers[:3], numbers[3:4], numbers[4:9], numbers[9:]]
    for i, group in enumerate(groups):
        landings.where(F.col("file_no").isin(group)).coalesce(1).write.parquet(str(src / f"part{i}"))
        for _ in range(2):  # the second run after a stop finds nothing new
            CO.run_hour_corrections(A.archive_stream(spark, str(src / "*"), LANDINGS_SCHEMA), out, f"{out}/checkpoint", merge_every=2).awaitTermination()
    assert sorted(map(tuple, CO.read_corrections(spark, out).collect())) == want
    hours = landings.where("stored_at IS NOT NULL").groupBy(hour_start(F.col("stored_at")).alias("h")).count()
    actual = {r.h: r["count"] for r in hours.collect()}
    published = {r.window_start: r.arrivals for r in CO.published_hours(spark, out).collect()}
    assert published and published.items() <= actual.items()
    last = {}
    for file_no, hour, _, _, arrivals in want:
        last[hour] = arrivals
    late = {h: n for h, n in last.items()}
    assert all(actual[h] == n for h, n in late.items() if h in late)


def test_batch_applied_again_after_a_cut_leaves_the_same(spark, odd_dir):
    rows = read_table(spark, odd_dir, "er_landings")
    empty = spark.createDataFrame([], CO.HOURS_SCHEMA)
    first, hours = CO.apply_files(rows, empty)
    again, same = CO.apply_files(rows.orderBy(F.rand(3)), empty)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert sorted(map(tuple, hours.collect())) == sorted(map(tuple, same.collect()))


def test_history_loads_each_file_once(spark, odd_dir, tmp_path):
    target = str(tmp_path / "history")
    files = read_table(spark, odd_dir, "intake_files")
    names = sorted(r.file_name for r in files.select("file_name").collect())
    H.load_history(files.where(F.col("file_name") == names[0]), target)
    one = H.read_history(spark, target).count()
    for _ in range(2):
        whole = streams.intake_history_backfill(spark, odd_dir, target)
        archived, quarantined = whole.count(), H.read_quarantine(spark, target).count()
        assert archived >= one and archived + quarantined == streams.csv_intake_publish(spark, odd_dir).count()
    assert whole.where("stored_date IS NULL OR stored_at IS NULL").count() == 0
    assert whole.select("file_name", "record_no").distinct().count() == archived


def test_history_dates_and_missing_headers(spark, tmp_path):
    # A file made up for the test: one date in each form, one impossible, one blank.
    text = io.StringIO()
    csv.writer(text).writerows([[" Patient Id ", "Patient Admin Date"], ["P1", " 2023-05-06 07:08:09 "], ["P2", "06-05-2023 07:08"],
                                ["P3", "31-02-2023 07:08"], ["P4"]])
    files = spark.createDataFrame([("f.csv", text.getvalue())], "file_name string, content string")
    H.load_history(files, str(tmp_path / "h"))
    rows = {r.patient_id: r for r in H.read_history(spark, str(tmp_path / "h")).collect()}
    assert {k: str(r.stored_at) for k, r in rows.items()} == {"P1": "2023-05-06 07:08:09", "P2": "2023-05-06 07:08:00"}
    assert rows["P1"].age_raw is None and rows["P1"].admin_date == "2023-05-06 07:08:09" and rows["P1"].record_no == 1
    assert {r.patient_id for r in H.read_quarantine(spark, str(tmp_path / "h")).collect()} == {"P3", "P4"}
