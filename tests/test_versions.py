"""Tables written in numbered steps: whole steps only, repeatable, and few files to read."""

from pyspark.sql import functions as F

from triagekit.sources import versions as V
from triagekit.sources.counter_store import publish_set, read_latest_snapshot, read_set, write_snapshot


def test_readers_skip_a_step_that_was_cut_off(spark, tmp_path):
    path = str(tmp_path / "t")
    V.write_step(spark.range(3), path, 0)
    spark.range(9).write.parquet(V.step_path(path, 1))  # written but never marked complete
    assert V.read_latest(spark, path).count() == 3
    assert V.next_step(spark, path) == 1
    V.write_step(spark.range(5), path, 1)
    V.write_step(spark.range(7), path, 1)  # a complete step is final
    assert V.read_latest(spark, path).count() == 5
    assert V.read_latest(spark, str(tmp_path / "none")) is None


def test_growing_table_opens_few_files_after_many_steps(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.range(2).select((F.col("id")).alias("key"), F.lit(1).cast("long").alias("n")).coalesce(1)

    def summed(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    for step in range(23):
        V.append_step(rows, path, step, summed, merge_every=5)
        V.append_step(rows, path, step, summed, merge_every=5)  # a repeated step adds nothing
    assert len(V.growing_paths(spark, path)) <= 5
    assert {tuple(r) for r in summed(V.read_all(spark, path, rows.schema)).collect()} == {(0, 23), (1, 23)}


def test_sets_of_the_counter_store_are_apart(spark, tmp_path):
    store = str(tmp_path / "store")
    assert read_set(spark, store, "last_hour") is None
    write_snapshot(spark.range(4), 0, store)
    publish_set(spark.range(9), store, "last_hour")
    publish_set(spark.range(2), store, "last_hour")
    assert read_set(spark, store, "last_hour").count() == 2  # the nine values before are gone
    assert read_latest_snapshot(spark, store).count() == 4  # the all-time counters stay
