"""Merging an archive's files: every row once, before, during and after, and no file changed for nothing."""

import os

from pyspark.sql import functions as F

from triagekit.plans.common import read_table
from triagekit.sources.archive import archive_append
from triagekit.sources.compaction import merge_archive, read_merged_archive


def _content(df):
    return sorted(map(str, df.collect()))


def test_merge_keeps_every_row_once(spark, odd_dir, tmp_path):
    archive = str(tmp_path / "archive")
    landings = read_table(spark, odd_dir, "er_landings").drop("file_no")
    third = F.pmod(F.xxhash64("doc_id"), F.lit(3))
    for i in range(2):
        archive_append(landings.where(third == i).repartition(2), archive)
    files = sorted(os.path.join(d, f) for d, _, names in os.walk(archive) for f in names)
    first = {r.stored_date: r for r in merge_archive(spark, archive).collect()}
    assert all(r.files_after == 1 <= r.files_before for r in first.values()) and any(r.files_before > 2 for r in first.values())
    assert all(os.path.exists(f) for f in files)  # appended files stay for other readers
    archive_append(landings.where(third == 2), archive)  # rows that come after a merge
    columns = landings.columns
    assert _content(read_merged_archive(spark, archive).select(columns)) == _content(landings)
    assert _content(spark.read.parquet(archive).select(columns)) == _content(landings)
    again = {r.stored_date: r for r in merge_archive(spark, archive).collect()}
    assert sum(r.rows for r in again.values()) == landings.count() and {r.files_after for r in again.values()} == {1}
    steps = os.listdir(os.path.join(archive, "_merged", "files", "steps"))
    last = {r.stored_date: r for r in merge_archive(spark, archive).collect()}
    assert os.listdir(os.path.join(archive, "_merged", "files", "steps")) == steps
    assert all((r.files_before, r.files_after) == (1, 1) for r in last.values())
    assert _content(read_merged_archive(spark, archive).select(columns)) == _content(landings)
