"""A SparkSession with the settings the jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession

# UTC session time (timestamps are read and printed as UTC); adaptive execution
# with skew-join splitting and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def get_session(app_name: str = "triagekit", master: str | None = None,
                checkpoint_dir: str | None = None, conf: dict | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or get) a session with the recommended settings.

    ``checkpoint_dir`` should name a folder every executor can reach (HDFS, S3,
    a shared mount): streaming checkpoints and job outputs are written there.
    ``shuffle_partitions`` sets ``spark.sql.shuffle.partitions``: for batch
    jobs over a large archive set it high (adaptive execution merges small
    partitions); a streaming query fixes its state partitions to this value at
    its first run, and the streaming state here is small (departments, open
    minutes or hours), so streaming sessions want a few hundred at most.
    """
    builder = SparkSession.builder.appName(app_name)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
