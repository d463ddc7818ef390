"""The intake job as a stream: CSV files dropped in a folder become messages.

Each new file is read once (the query's checkpoint remembers which were read),
split into records, cleaned (header names and cells stripped, missing cells
as '', the admission date restamped with the send time) and published as one
keyless JSON message per record.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from triagekit.sources.csv_intake import csv_records, intake_messages, read_csv_folder
from triagekit.sources.topic import topic_publish


def intake_stream(spark: SparkSession, drop_folder: str, target: str, checkpoint: str, now=None,
                  fmt: str = "parquet", options: dict | None = None, trigger: dict | None = None,
                  glob: str = "*.csv"):
    """Start the intake stream from ``drop_folder`` to the topic at ``target``.

    ``now`` is the send time written into 'Patient Admin Date' (a datetime, an
    ISO string or a Column); by default each micro-batch's own time. Returns
    the started query.
    """
    files = read_csv_folder(spark, drop_folder, streaming=True, glob=glob)
    stamp: Column | object = F.current_timestamp() if now is None else now
    messages = intake_messages(csv_records(files), stamp)
    return topic_publish(messages, target, fmt=fmt, options=options, encode=False,
                         checkpoint=checkpoint, trigger=trigger)


__all__ = ["intake_stream"]
