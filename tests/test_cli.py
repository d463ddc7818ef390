"""The command-line runner."""

import os

from triagekit.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    assert {"last_hour_report", "counter_publish", "csv_scan", "replayed_records"} <= names
    assert all(not n.startswith("_") for n in names)


def test_run_job_to_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    assert main(["last_hour_report", sf001, "--param", "as_of=2026-02-20T12:00:00", "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.has_data is True and os.path.isdir(out)


def test_list_parameter(spark, sf001, tmp_path):
    out = str(tmp_path / "targets")
    assert main(["filter_departments", sf001, "--param", 'targets=["Neurology"]', "--out", out]) == 0
    assert {r.department for r in spark.read.parquet(out).collect()} == {"Neurology"}
