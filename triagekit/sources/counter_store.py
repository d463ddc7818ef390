"""The published counter store that dashboards read.

It holds several sets of values: the all-time counters at its root and named sets, such as the last
hour's, beside them. Writers store absolute values, never increments, and each set is replaced as a
whole (see ``versions``), so readers never see half of an update and one set's update leaves the
others alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.sources import versions


def set_path(path: str, name: str) -> str:
    """Where a named set of values lies in the store."""
    return f"{path.rstrip('/')}/sets/{name}"


def write_snapshot(snapshot: DataFrame, batch_id: int, path: str) -> None:
    """Store a complete snapshot for one batch, then mark the batch committed."""
    versions.write_step(snapshot, path, batch_id)


def publish_set(values: DataFrame, path: str, name: str) -> None:
    """Replace a named set of values as a whole."""
    place = set_path(path, name)
    versions.write_step(values, place, versions.next_step(values.sparkSession, place))


def latest_batch(spark: SparkSession, path: str):
    """The latest committed batch id, or None when nothing was published."""
    return max(versions.steps(spark, path), default=None)


def read_latest_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The latest complete snapshot (None when nothing was published)."""
    return versions.read_latest(spark, path, schema)


def read_set(spark: SparkSession, path: str, name: str, schema=None) -> DataFrame | None:
    """The latest values of a named set (None when it was never published)."""
    return versions.read_latest(spark, set_path(path, name), schema)


def store_as_dump(spark: SparkSession, path: str, latest_only: bool = True) -> DataFrame:
    """The published all-time counters in the counter-dump layout (taken_at, counter_name,
    field, value as text), so the dashboard readers work on them directly.

    ``taken_at`` is the time when the snapshot was complete. By default only the latest snapshot is
    returned; with ``latest_only=False`` every one is (one dump per batch).
    """
    done = versions.steps(spark, path)
    if latest_only:
        done = {step: done[step] for step in [max(done)]}
    folders = [versions.step_path(path, step) for step in done]
    step = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    taken_at = F.create_map(*[F.lit(part) for step_id, time in done.items() for part in (str(step_id), time)])
    return spark.read.parquet(*folders).select(
        taken_at[step].alias("taken_at"), F.col("name").alias("counter_name"), "field",
        F.col("value").cast("string").alias("value"))


__all__ = ["set_path", "write_snapshot", "publish_set", "latest_batch", "read_latest_snapshot", "read_set", "store_as_dump"]
