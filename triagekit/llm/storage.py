"""Intermediate tables in the folder that all machines share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from triagekit.plans.common import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table, written under the session's ``spark.checkpoint.dir`` and read back.

    Later steps read the files, so a lost executor costs only its own tasks, and steps that read
    the table twice see the same rows.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
