"""Physical plans: one scan, filters at the scan, partitions pruned, no Python."""

import contextlib
import datetime as dt
import io
import os

from triagekit.operators import kpis as K
from triagekit.plans import reports
from triagekit.plans.common import read_table
from triagekit.sources import archive as A


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_last_hour_report_plan(spark, sf001):
    as_of = dt.datetime(2026, 2, 20, 12, tzinfo=dt.timezone.utc)
    plan = _plan(reports.last_hour_report(spark, sf001, as_of))
    assert plan.count("FileScan parquet") + plan.count("BatchScan") == 1
    assert "PushedFilters: [IsNotNull(stored_at), GreaterThanOrEqual(stored_at," in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "doc_id" not in scan.split("ReadSchema:")[1]  # only the needed columns are read


def test_archive_partition_pruning(spark, sf001, tmp_path):
    target = str(tmp_path / "archive")
    A.archive_append(read_table(spark, sf001, "er_archive"), target)
    archive = A.read_archive_folder(spark, target)
    as_of = dt.datetime(2026, 2, 20, 12, tzinfo=dt.timezone.utc)
    plan = _plan(K.last_hour_report(archive, as_of))
    assert "PartitionFilters: [isnotnull(stored_date" in plan and "stored_date#" in plan
    direct = K.last_hour_report(read_table(spark, sf001, "er_archive"), as_of).first()
    pruned = K.last_hour_report(archive, as_of).first()
    assert direct == pruned
    assert any(name.startswith("stored_date=") for name in os.listdir(target))


def test_trends_have_one_shuffle_each(spark, sf001):
    archive = read_table(spark, sf001, "er_archive")
    for df in (K.hourly_kpi_trend(archive), K.daily_kpi_summary(archive), K.hourly_arrival_trend(archive)):
        plan = _plan(df)
        assert plan.count("Exchange hashpartitioning") == 1, plan
        assert "PythonUDF" not in plan


def test_aggregates_combine_before_every_shuffle(spark, sf001):
    """Each exchange of the grouped jobs carries partial aggregates, so a key
    holding a large share of the rows is reduced in every task first."""
    from triagekit.operators import quality as Q
    from triagekit.streaming.counters import live_counter_aggregate

    archive = read_table(spark, sf001, "er_archive")
    jobs = [K.hourly_kpi_trend(archive), K.department_hourly_trend(archive), K.replay_free_hourly_trend(archive),
            K.department_wait_profile(archive), live_counter_aggregate(archive), Q.replayed_records(archive),
            K.last_hour_report(archive, dt.datetime(2026, 2, 20, tzinfo=dt.timezone.utc))]
    for df in jobs:
        lines = _plan(df).splitlines()
        exchanges = 0
        for i, line in enumerate(lines):
            if "Exchange hashpartitioning" in line or "Exchange SinglePartition" in line:
                exchanges += 1
                below = lines[i + 1] if i + 1 < len(lines) else ""
                assert "partial_" in below or "functions=[])" in below, (line, below)
        assert exchanges >= 1


def test_report_paths_stay_in_whole_stage_codegen(spark, sf001):
    archive = read_table(spark, sf001, "er_archive")
    as_of = dt.datetime(2026, 2, 20, 12, tzinfo=dt.timezone.utc)
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for df in (K.hourly_kpi_trend(archive), K.last_hour_report(archive, as_of), K.daily_kpi_summary(archive)):
            for line in _plan(df).splitlines():
                node = line.strip().lstrip("+- :").strip()
                if node.startswith(("Project", "HashAggregate", "Filter", "*(")) or "Project [" in line:
                    assert "*(" in line, line
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
