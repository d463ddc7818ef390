"""An archive of past periods, loaded from dropped CSV files under their own admission dates.

Loading can be repeated: a record of loaded files is kept, and files in it are skipped. A load's
records become visible together with its entries in that record, so a load that was cut off leaves
nothing behind for readers and is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagekit.functions.times import read_utc_time
from triagekit.schema import RECORD_COLUMNS, SOURCE_FIELDS
from triagekit.sources import versions
from triagekit.sources.csv_intake import csv_records, record_map
from triagekit.timeutil import utc_date

ADMISSION_FORMS = ("yyyy-MM-dd HH:mm:ss", "dd-MM-yyyy HH:mm")
FILES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])
HISTORY_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("record_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RECORD_COLUMNS]
    + [T.StructField("stored_at", T.TimestampType()), T.StructField("readable", T.BooleanType()),
       T.StructField("stored_date", T.DateType())]
)


def history_records(files: DataFrame) -> DataFrame:
    """Every record of some CSV files with the time of its admission; null where the date isn't readable."""
    fields = record_map(csv_records(files)).select(
        "file_name", "record_no", *[F.col("record")[source].alias(name) for source, name in SOURCE_FIELDS])
    dated = fields.withColumn("stored_at", read_utc_time(F.col("admin_date"), *ADMISSION_FORMS))
    return dated.withColumns({"readable": F.col("stored_at").isNotNull(), "stored_date": utc_date(F.col("stored_at"))})


def load_history(files: DataFrame, path: str) -> None:
    """Loads the files (file_name, content) that the history at ``path`` doesn't hold yet.

    File names are unique within one load. Records with a readable admission date go to the archive,
    partitioned by its UTC date; the others go to a quarantine beside it.
    """
    spark = files.sparkSession
    new = files.join(versions.read_all(spark, path, FILES_SCHEMA), "file_name", "left_anti")
    names = new.select("file_name")
    if names.isEmpty():
        return
    step = versions.next_step(spark, path)
    # Rebalancing gathers each date's rows into few files and still splits a date that holds most of them.
    (history_records(new).hint("rebalance", "readable", "stored_date").write.mode("overwrite")
     .partitionBy("readable", "stored_date").parquet(f"{path}/records/load={step}"))
    versions.append_step(names, path, step)


def _loaded(spark: SparkSession, path: str) -> DataFrame:
    loads = [f"{path}/records/load={step}" for step in versions.steps(spark, path)]
    if not loads:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).option("basePath", f"{path}/records").parquet(*loads)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history archive: records in the layout of the live archive, stored at their admission time."""
    return _loaded(spark, path).where("readable").select(*[f for f in HISTORY_SCHEMA.fieldNames() if f != "readable"])


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Records without a readable admission date."""
    return _loaded(spark, path).where("NOT readable").select("file_name", "record_no", *RECORD_COLUMNS)


__all__ = ["history_records", "load_history", "read_history", "read_quarantine"]
