"""Data-quality profile of archived records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.functions import ADMITTED, DISCHARGED, strip_ws, with_numbers
from triagekit.schema import RECORD_COLUMNS

PROFILED_FIELDS = ["patient_id", "admin_date", "age_raw", "wait_raw", "flag_raw", "dept_raw"]
NUMERIC_FIELDS = {"age_raw", "wait_raw"}


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def data_quality_profile(archive: DataFrame, fields=None) -> DataFrame:
    """Per field: rows, null rows, blank rows and rows unusable under the cleaning rules.

    blank is a non-null value that is empty or only white space. bad counts,
    for the measures, non-blank values that are not numbers and, for the flag,
    non-blank values that are neither 'true' nor 'false' once stripped and
    lower-cased; it is null for the other fields. One pass over the data; each
    field is stripped once, in its own projection.
    """
    fields = list(fields or PROFILED_FIELDS)
    parsed = with_numbers(archive.select(*fields), {f"__num_{f}": f for f in fields if f in NUMERIC_FIELDS})
    stripped = parsed.withColumns({f"__s_{f}": strip_ws(F.col(f)) for f in fields})
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in fields:
        c, s = F.col(f), F.col(f"__s_{f}")
        aggs.append(_count_if(c.isNull()).alias(f"{f}__null"))
        aggs.append(_count_if(s == F.lit("")).alias(f"{f}__blank"))
        nonblank = s != F.lit("")
        if f in NUMERIC_FIELDS:
            aggs.append(_count_if(nonblank & F.col(f"__num_{f}").isNull()).alias(f"{f}__bad"))
        elif f == "flag_raw":
            aggs.append(_count_if(nonblank & ~F.lower(s).isin(ADMITTED, DISCHARGED)).alias(f"{f}__bad"))
    totals = stripped.agg(*aggs)
    rows = []
    for f in fields:
        bad = F.col(f"{f}__bad").cast("bigint") if f in NUMERIC_FIELDS or f == "flag_raw" else F.lit(None).cast("bigint")
        rows.append(F.struct(
            F.lit(f).alias("field"), F.col("rows").cast("bigint").alias("rows"),
            F.col(f"{f}__null").cast("bigint").alias("null_rows"),
            F.col(f"{f}__blank").cast("bigint").alias("blank_rows"), bad.alias("bad_rows")))
    return totals.select(F.inline(F.array(*rows)))


def replayed_records(archive: DataFrame, fields=None) -> DataFrame:
    """Groups of archived rows with identical record content (all record
    fields equal, nulls equal), stored more than once: the replays a consumer
    restart produces.

    One row per such group: patient_id, first_doc_id and first_stored_at (the
    earliest stored copy; ties and missing times broken by doc_id),
    last_stored_at and copies. Built from partial aggregates, so a group holding
    a large share of the rows is combined on each partition before the shuffle.
    """
    fields = list(fields or RECORD_COLUMNS)
    order = F.struct(F.col("stored_at").isNull(), F.col("stored_at"), F.col("doc_id"))
    groups = archive.groupBy(*fields).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by(F.struct("doc_id", "stored_at"), order).alias("first"),
        F.max("stored_at").alias("last_stored_at"),
    )
    return groups.where(F.col("copies") > 1).select(
        "patient_id", F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.stored_at").alias("first_stored_at"), "last_stored_at",
        F.col("copies").cast("bigint").alias("copies"))


def producer_retries(messages: DataFrame) -> DataFrame:
    """Messages whose value repeats the message just before them in the same
    topic partition (a producer retry), with that earlier offset.

    The earlier message is the one at offset - 1, as offsets of a plain topic
    are consecutive. It is found with an equi-join on (partition, offset), which
    spreads the work over all tasks instead of sorting each topic partition in
    one task.
    """
    # Rows with the same (partition, offset) are identical copies of one
    # message; dropping equal rows keeps one (a hash aggregate on the keys only).
    cur = messages.select("kafka_partition", "kafka_offset", "kafka_ts", "value").dropDuplicates()
    prev = cur.select(F.col("kafka_partition").alias("p_partition"),
                           (F.col("kafka_offset") + F.lit(1)).alias("p_next"),
                           F.col("value").alias("p_value"))
    # A sort-merge join: both sides are as large as the topic, so neither is
    # broadcast on an estimate.
    joined = cur.join(prev.hint("merge"), (cur.kafka_partition == prev.p_partition)
                      & (cur.kafka_offset == prev.p_next))
    return joined.where(F.col("value").eqNullSafe(F.col("p_value"))).select(
        "kafka_partition", "kafka_offset", "kafka_ts",
        (F.col("kafka_offset") - F.lit(1)).alias("previous_offset"), "value")




# Admission-date text forms seen from senders, as regular expressions with the
# parts year, month, day, hour, minute and (optionally) second:
# 'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-ddTHH:mm:ss' and 'dd/MM/yyyy HH:mm'.
ISO_DATE_TIME = "^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})$"
DAY_FIRST_DATE_TIME = "^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"

# Lag buckets of the lag profile: (label, lower bound in seconds, upper bound).
LAG_BUCKETS = [
    ("ahead of ingest", None, 0),
    ("under 1 minute", 0, 60),
    ("1 to 10 minutes", 60, 600),
    ("10 to 60 minutes", 600, 3600),
    ("1 to 24 hours", 3600, 86400),
    ("1 day or more", 86400, None),
]


def parse_admin_date(c: Column) -> Column:
    """The admission date as a UTC timestamp, from any of the known text forms
    (null when the text has none of them or is not a valid date).

    Both forms are fixed-width, so once the anchored pattern matches, the parts
    are taken by position: one regular expression per form and row.
    """
    def num(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).try_cast("int")

    seconds = F.substring(c, 18, 2).try_cast("decimal(16,6)")
    iso = F.try_make_timestamp(num(1, 4), num(6, 2), num(9, 2), num(12, 2), num(15, 2), seconds, F.lit("UTC"))
    dmy = F.try_make_timestamp(num(7, 4), num(4, 2), num(1, 2), num(12, 2), num(15, 2),
                               F.lit(0).cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(c.rlike(ISO_DATE_TIME), iso).when(c.rlike(DAY_FIRST_DATE_TIME), dmy)


def admission_lag_profile(archive: DataFrame) -> DataFrame:
    """How long after the sent admission date records were stored.

    The lag is stored_at minus the admission date read as UTC. Rows fall in
    the buckets of LAG_BUCKETS, or 'unreadable' when either time is missing or
    the date text has no known form. Always one row per bucket: position,
    bucket, rows and share of all rows. One pass; it sizes the lateness a
    streaming watermark must tolerate.
    """
    lag_us = F.unix_micros(F.col("stored_at")) - F.unix_micros(F.col("_admin_ts"))
    staged = archive.select(parse_admin_date(F.col("admin_date")).alias("_admin_ts"), "stored_at") \
        .select(lag_us.alias("lag_us"))
    conds = []
    for label, lo, hi in LAG_BUCKETS:
        cond = F.col("lag_us").isNotNull()
        if lo is not None:
            cond = cond & (F.col("lag_us") >= F.lit(lo * 1_000_000))
        if hi is not None:
            cond = cond & (F.col("lag_us") < F.lit(hi * 1_000_000))
        conds.append((label, cond))
    conds.append(("unreadable", F.col("lag_us").isNull()))
    totals = staged.agg(F.count(F.lit(1)).alias("n"),
                        *[_count_if(cond).alias(f"b{i}") for i, (_, cond) in enumerate(conds)])
    n = F.col("n").cast("double")
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(label).alias("bucket"),
                 F.col(f"b{i}").cast("bigint").alias("rows"),
                 F.when(n > 0, F.col(f"b{i}") / n).otherwise(F.lit(0.0)).alias("share"))
        for i, (label, _) in enumerate(conds)
    ])
    return totals.select(F.inline(rows))


__all__ = [
    "PROFILED_FIELDS", "data_quality_profile", "replayed_records", "producer_retries",
    "parse_admin_date", "admission_lag_profile",
]
