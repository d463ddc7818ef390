"""Tables written in numbered steps, of which readers see only whole ones.

Every step has its own folder and, once its files are complete, an empty marker file named by its
number. Readers list the markers, which opens no file, and read marked steps only. So nobody sees
half an update. A step that was cut off is written again under its number; a complete one is final, so
repeating it changes nothing.

* A *replaced* table holds all its rows in every step: readers take the latest (``read_latest``).
* A *growing* table gains rows with every step. From time to time all steps so far are merged into
  one, and readers take the merged one and the few steps after it (``read_all``). How many files a
  reader opens therefore does not depend on the number of steps.

A table has one writer at a time. Old steps are left in place for readers that still use them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: A growing table is merged after this many steps.
MERGE_EVERY = 50


def file_system(spark: SparkSession, path: str):
    """The path and the Hadoop file system that it lies in."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def steps(spark: SparkSession, path: str, part: str = "steps") -> dict[int, dt.datetime]:
    """The complete steps of a table and when each was completed; empty where there is no table."""
    place, files = file_system(spark, f"{path.rstrip('/')}/{part}-done")
    if not files.exists(place):
        return {}
    found = ((f.getPath().getName(), f.getModificationTime()) for f in files.listStatus(place))
    return {int(name): dt.datetime.fromtimestamp(millis / 1000, dt.timezone.utc) for name, millis in found if name.isdigit()}


def next_step(spark: SparkSession, path: str) -> int:
    """The number after the latest complete step; 0 for a new table."""
    return max(steps(spark, path), default=-1) + 1


def step_path(path: str, step: int, part: str = "steps") -> str:
    return f"{path.rstrip('/')}/{part}/{step}"


def write_step(rows: DataFrame, path: str, step: int, part: str = "steps", partition_by: tuple[str, ...] = ()) -> None:
    """Writes one step, replacing what a cut-off try may have left of it, then marks it complete."""
    if is_done(rows.sparkSession, path, step, part):
        return
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(step_path(path, step, part))
    mark_step(rows.sparkSession, path, step, part)


def is_done(spark: SparkSession, path: str, step: int, part: str = "steps") -> bool:
    place, files = file_system(spark, f"{path.rstrip('/')}/{part}-done/{step}")
    return files.exists(place)


def mark_step(spark: SparkSession, path: str, step: int, part: str = "steps") -> None:
    """Makes a written step visible to readers."""
    place, files = file_system(spark, f"{path.rstrip('/')}/{part}-done/{step}")
    files.create(place, True).close()


def read_latest(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """All rows of a replaced table, as of its latest step; None where nothing was written yet."""
    step = max(steps(spark, path), default=None)
    if step is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(step_path(path, step))


def append_step(rows: DataFrame, path: str, step: int, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                merge_every: int = MERGE_EVERY) -> None:
    """Adds the rows of one step to a growing table.

    ``merge`` may condense rows of several steps, for example by adding up their sums; it must give
    the same result for rows that were merged before.
    """
    spark = rows.sparkSession
    write_step(rows, path, step)
    if (step + 1) % merge_every == 0 and not is_done(spark, path, step, "merged"):
        write_step(merge(read_all(spark, path, rows.schema)), path, step, "merged")


def growing_paths(spark: SparkSession, path: str) -> list[str]:
    """The folders that together hold all rows of a growing table: the latest merged one and the steps after it."""
    done = sorted(steps(spark, path))
    merged = max((m for m in steps(spark, path, "merged") if done and m <= done[-1]), default=None)
    paths = [] if merged is None else [step_path(path, merged, "merged")]
    return paths + [step_path(path, s) for s in done if merged is None or s > merged]


def read_all(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a growing table; none where nothing was written yet."""
    paths = growing_paths(spark, path)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


__all__ = ["MERGE_EVERY", "steps", "next_step", "step_path", "write_step", "is_done", "mark_step", "read_latest", "append_step",
           "growing_paths", "read_all"]
