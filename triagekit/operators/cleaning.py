"""Record-level operators: time filters, the two cleaning rule sets, stamping.

Each function maps a DataFrame of archive rows to a DataFrame and works on
batch and streaming input alike. Cleaned values are added as new columns and
the raw fields are left untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.functions import (
    flag_status, live_department, live_flag, strip_ws, window_department,
    window_flag, with_numbers,
)
from triagekit.schema import RECORD_COLUMNS, TARGET_DEPARTMENTS, WHITESPACE
from triagekit.timeutil import epoch_micros, format_utc, parse_interval, ts_lit, utc_date, utc_text

WINDOW = "window"
LIVE = "live"


def _check_rules(rules: str) -> None:
    if rules not in (WINDOW, LIVE):
        raise ValueError(f"rules must be {WINDOW!r} or {LIVE!r}, not {rules!r}")


def trailing_window(df: DataFrame, as_of=None, length="1 hour", until=None,
                    time_col: str = "stored_at") -> DataFrame:
    """Rows with time_col >= as_of - length.

    ``as_of`` is a datetime, an ISO string (UTC) or a Column; by default the
    current time. The lower bound is inclusive and, as in the report, there is
    no upper bound unless ``until`` is given; rows with a null time are out.
    When the input carries the archive's ``stored_date`` partition column, the
    matching date bound is added so that Spark prunes whole partitions (the
    bound folds to a literal, as does the current time).
    """
    span_us = int(parse_interval(length).total_seconds() * 1_000_000)
    if as_of is None:
        as_of = F.current_timestamp()
    if isinstance(as_of, Column):
        lower = F.timestamp_micros(F.unix_micros(as_of) - F.lit(span_us))
    else:
        lower = F.timestamp_micros(F.lit(epoch_micros(as_of) - span_us))
    cond = F.col(time_col) >= lower
    if until is not None:
        cond = cond & (F.col(time_col) < ts_lit(until))
    if time_col == "stored_at" and "stored_date" in df.columns:
        cond = cond & (F.col("stored_date") >= utc_date(lower))
    return df.where(cond)


def with_clean_fields(df: DataFrame, rules: str = WINDOW, prefix: str = "_k_") -> DataFrame:
    """Add the cleaned fields the KPIs read under one rule set.

    Adds ``{prefix}flag``, ``{prefix}dept``, ``{prefix}age`` and
    ``{prefix}wait`` (and ``{prefix}ok`` under the live rules). Each measure's
    text is parsed once per row (see ``with_numbers``).
    """
    _check_rules(rules)
    p = prefix
    if rules == WINDOW:
        df = with_numbers(df, {f"{p}age": "age_raw", f"{p}wait": "wait_raw"})
        return df.withColumns({
            f"{p}age": F.coalesce(F.col(f"{p}age"), F.lit(0.0)),
            f"{p}wait": F.coalesce(F.col(f"{p}wait"), F.lit(0.0)),
            f"{p}flag": window_flag(F.col("flag_raw")),
            f"{p}dept": window_department(F.col("dept_raw")),
        })
    df = with_numbers(df, {f"{p}age_n": "age_raw", f"{p}wait_n": "wait_raw"})

    def as_live(raw: str, parsed: str):
        # A null or '' measure stands for 0; otherwise its number or null.
        return F.when(F.col(raw).isNull() | (F.col(raw) == F.lit("")), F.lit(0.0)).otherwise(F.col(parsed))

    df = df.withColumns({f"{p}age_lv": as_live("age_raw", f"{p}age_n"),
                         f"{p}wait_lv": as_live("wait_raw", f"{p}wait_n")})
    df = df.withColumn(f"{p}ok", F.col(f"{p}age_lv").isNotNull() & F.col(f"{p}wait_lv").isNotNull())
    df = df.withColumns({
        f"{p}age": F.when(F.col(f"{p}ok"), F.col(f"{p}age_lv")).otherwise(F.lit(0.0)),
        f"{p}wait": F.when(F.col(f"{p}ok"), F.col(f"{p}wait_lv")).otherwise(F.lit(0.0)),
        f"{p}flag": live_flag(F.col("flag_raw")),
        f"{p}dept": live_department(F.col("dept_raw")),
    })
    return df.drop(f"{p}age_n", f"{p}wait_n", f"{p}age_lv", f"{p}wait_lv")


def with_measures(df: DataFrame, rules: str = WINDOW) -> DataFrame:
    """Add ``age`` and ``wait_time`` (and ``numeric_ok`` under the live rules).

    Window rules read each measure alone, with null, blank or malformed values
    as 0.0. Live rules read null or '' as 0, and void both measures of a
    record when either is otherwise not a number.
    """
    _check_rules(rules)
    out = with_clean_fields(df, rules, "_m_")
    renames = {"_m_age": "age", "_m_wait": "wait_time"}
    if rules == LIVE:
        renames["_m_ok"] = "numeric_ok"
    out = out.withColumnsRenamed(renames)
    return out.drop("_m_flag", "_m_dept")


def invalid_numeric_rows(df: DataFrame) -> DataFrame:
    """Records whose age or wait time the live rule rejects (the consumer's warning)."""
    cols = df.columns
    return with_clean_fields(df, LIVE, "_v_").where(~F.col("_v_ok")).select(*cols)


def with_flag(df: DataFrame, rules: str = WINDOW) -> DataFrame:
    """Add ``admission_flag`` (normalized text) and ``status``.

    status is 'admitted' for exactly 'true', 'discharged' for exactly 'false',
    and null otherwise ('yes', '1', look-alike letters, blanks).
    """
    _check_rules(rules)
    flag = window_flag(F.col("flag_raw")) if rules == WINDOW else live_flag(F.col("flag_raw"))
    return df.withColumn("admission_flag", flag).withColumn(
        "status", flag_status(F.col("admission_flag")))


def with_department(df: DataFrame, rules: str = WINDOW) -> DataFrame:
    """Add ``department``.

    Window rules: null becomes 'Unknown', then U+0020 spaces are trimmed, so a
    blank stays ''. Live rules: all white space is stripped and a null or blank
    becomes 'Unknown'. Case, accents and inner spaces are kept in both.
    """
    _check_rules(rules)
    dept = window_department(F.col("dept_raw")) if rules == WINDOW else live_department(F.col("dept_raw"))
    return df.withColumn("department", dept)


def filter_departments(df: DataFrame, targets=None) -> DataFrame:
    """Keep rows whose ``department`` is exactly one of the targets (case-sensitive)."""
    targets = list(targets or TARGET_DEPARTMENTS)
    return df.where(F.col("department").isin(targets))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip white space around column names; when two names collide after
    stripping, the later column wins and the earlier one is dropped.

    One positional rename (so duplicate names are never ambiguous) and one
    select; no data moves.
    """
    names = [c.strip(WHITESPACE) for c in df.columns]
    last = {name: i for i, name in enumerate(names)}
    positional = df.toDF(*[f"_c{i}" for i in range(len(names))])
    return positional.select(*[F.col(f"_c{i}").alias(name) for name, i in last.items()])


def trim_values(df: DataFrame, columns=None) -> DataFrame:
    """Make each field text, strip white space around it and turn null into ''."""
    columns = [c for c in (columns or RECORD_COLUMNS) if c in df.columns]
    return df.withColumns({
        c: strip_ws(F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in columns
    })


def restamp_event_time(df: DataFrame, now, column: str = "admin_date") -> DataFrame:
    """Overwrite the admission date with ``now`` as 'yyyy-MM-dd HH:mm:ss' (UTC).

    Only when the column exists: a record without it passes unchanged.
    """
    if column not in df.columns:
        return df
    if isinstance(now, Column):
        text = utc_text(now)
    else:
        text = F.lit(format_utc(now))
    return df.withColumn(column, text)


def stamp_ingest_time(df: DataFrame, now=None) -> DataFrame:
    """Add or overwrite ``stored_at`` (default: the time of consumption)."""
    stamp = F.current_timestamp() if now is None else ts_lit(now)
    return df.withColumn("stored_at", stamp)


def with_stored_date(df: DataFrame) -> DataFrame:
    """Add ``stored_date``, the UTC date of stored_at (the archive's partition key)."""
    return df.withColumn("stored_date", utc_date(F.col("stored_at")))


__all__ = [
    "WINDOW", "LIVE", "trailing_window", "with_clean_fields", "with_measures", "invalid_numeric_rows",
    "with_flag", "with_department", "filter_departments", "normalize_column_names", "trim_values",
    "restamp_event_time", "stamp_ingest_time", "with_stored_date",
]
