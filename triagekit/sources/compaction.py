"""Merging the small files that appends leave in an archive partitioned by ``stored_date``.

A merge writes larger files and a list of the files that these replace, both into the folder ``_merged``
of the archive, and then marks the list complete. ``read_merged_archive`` follows the latest complete
list: it reads the merged files and every appended file that none of them replaces. So each row is found
exactly once before, during and after a merge, rows appended meanwhile are kept, and a merge that was cut
off changes nothing. Appended files are never changed or removed; readers that know nothing of merging
skip ``_merged`` and keep finding every row in them, as does a running ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagekit.schema import ARCHIVE_SCHEMA
from triagekit.sources import versions

#: A merged file may grow this much over the wanted size, since merging saves room.
ROOM = 1.5
FILES_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("length", T.LongType()),
                             T.StructField("stored_date", T.DateType()), T.StructField("state", T.StringType())])
APPENDED, MERGED, REPLACED = "appended", "merged", "replaced"


def _listed(spark: SparkSession, folder: str, state: str) -> DataFrame:
    """The data files below a folder with their sizes. Nothing is opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder)
    date = F.col("stored_date").cast("date") if "stored_date" in files.columns else F.lit(None).cast("date")
    return files.select("path", "length", date.alias("stored_date"), F.lit(state).alias("state"))


def _current(spark: SparkSession, archive: str) -> DataFrame:
    """The files that a reader opens now, and those replaced."""
    known = versions.read_latest(spark, f"{archive}/_merged/files", FILES_SCHEMA)
    appended = _listed(spark, archive, APPENDED)
    return appended if known is None else appended.join(known.where(F.col("state") == REPLACED), "path", "left_anti").unionByName(known)


def _read(spark: SparkSession, archive: str, files: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows of some files. Their names pass through the driver, as for any folder that Spark reads."""
    whole = T.StructType([*schema.fields, T.StructField("stored_date", T.DateType())])
    rows = spark.createDataFrame([], whole).withColumn("place", F.lit(0).cast("long"))
    for state, base in ((APPENDED, archive), (MERGED, f"{archive}/_merged/data")):
        paths = [r.path for r in files.where(F.col("state") == state).select("path").collect()]
        if paths:
            found = spark.read.schema(whole).option("basePath", base).parquet(*paths)
            place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
            rows = rows.unionByName(found.select(*whole.fieldNames(), place.alias("place")))
    return rows


def read_merged_archive(spark: SparkSession, archive: str, schema: T.StructType = ARCHIVE_SCHEMA) -> DataFrame:
    """All rows of an archive, from merged files where there are some."""
    return _read(spark, archive, _current(spark, archive), schema).drop("place")


def _crowded(files: DataFrame, size: int) -> DataFrame:
    """Dates with more files than their data fill, and how many to merge them into."""
    dates = files.where(F.col("state") != REPLACED).groupBy("stored_date").agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("bytes"))
    return dates.where(F.col("n") > F.ceil(F.col("bytes") / size)).select(
        F.col("stored_date").alias("date"), F.greatest(F.lit(1), F.floor(F.col("bytes") / (size * ROOM))).alias("parts"))


def merge_archive(spark: SparkSession, archive: str, size: int = 128 << 20, schema: T.StructType = ARCHIVE_SCHEMA) -> DataFrame:
    """Merges files until no date has more than one per started ``size`` bytes.

    Returns per date its rows and the files that a reader opened before and opens now. Rows of one date are
    dealt over its files by their old places, so identical rows, however many, spread evenly.
    """
    def opened(name: str) -> DataFrame:
        files = _current(spark, archive).where(F.col("state") != REPLACED)
        return files.groupBy("stored_date").agg(F.count(F.lit(1)).alias(name))

    report = f"{archive}/_merged/reports"
    run = versions.next_step(spark, report)
    versions.write_step(opened("files_before"), report, run)
    while True:
        files = _current(spark, archive)
        crowded = F.broadcast(_crowded(files, size))  # one row a day
        chosen = files.join(crowded, F.col("stored_date").eqNullSafe(F.col("date"))).where(F.col("state") != REPLACED)
        if chosen.isEmpty():
            break
        step = versions.next_step(spark, f"{archive}/_merged/files")
        target = f"{archive}/_merged/data/merge={step}"
        rows = _read(spark, archive, chosen, schema).join(crowded, F.col("stored_date").eqNullSafe(F.col("date")))
        (rows.repartition("stored_date", F.pmod("place", "parts")).drop("place", "date", "parts")
         .write.mode("overwrite").partitionBy("stored_date").parquet(target))
        gone = chosen.where(F.col("state") == APPENDED).select("path", "length", "stored_date", F.lit(REPLACED).alias("state"))
        stay = files.where(F.col("state") != APPENDED).join(chosen.select("path"), "path", "left_anti")
        versions.write_step(stay.unionByName(gone).unionByName(_listed(spark, target, MERGED)), f"{archive}/_merged/files", step)
    rows = read_merged_archive(spark, archive, schema).groupBy("stored_date").agg(F.count(F.lit(1)).alias("rows"))
    parts = rows.unionByName(versions.read_latest(spark, report), allowMissingColumns=True).unionByName(opened("files_after"), allowMissingColumns=True)
    return parts.groupBy("stored_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", "files_before", "files_after")])


__all__ = ["read_merged_archive", "merge_archive"]
