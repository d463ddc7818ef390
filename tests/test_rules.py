"""Column rules: number reading, white space, flags and departments."""

import math

import pytest
from pyspark.sql import functions as F

from triagekit.functions import (
    count_value, live_department, live_flag, parse_number,
    strip_ws, window_department, window_flag,
)
from triagekit.operators.cleaning import LIVE, WINDOW, invalid_numeric_rows, stamp_ingest_time, with_measures
from triagekit.schema import WHITESPACE

from tests.rows import archive_rows, at

# Measure texts made up for the test, with the number each should read as.
NUMBER_CASES = [
    ("1e2", 100.0), (" 37 ", 37.0), ("12d", 12.0), ("12F", 12.0), ("42.5", 42.5), ("-3", -3.0),
    ("+.5e-1", 0.05), ("1.", 1.0), (".5", 0.5), ("\t5\t", 5.0), ("\x01 7\x1f", 7.0),
    ("", None), ("   ", None), ("1_000", None), ("NaN", None), ("nan", None), ("inf", None),
    ("-Infinity", None), ("1e400", None), ("abc", None), ("12 d", None), ("0x1p3", None),
    ("١٢", None), ("１２", None), ("1e", None), (".", None), ("--1", None), (" 5", None),
    ("0X10P0", None), ("1e5f", 100000.0), ("1.e3", 1000.0), ("+.e3", None), ("e5", None),
    ("1e+5", 100000.0), ("1.5E-3D", 0.0015), (" \x00 7 \x1f", 7.0), ("Infinity", None),
    ("-NaN", None), ("1d5", None), ("007", 7.0), ("- 5", None), ("5\x7f", None),
    ("1e308", 1e308), ("2e308", None), ("4.9e-324", 4.9e-324), ("+", None), ("x1", None),
    (None, None),
]


def test_parse_number(spark):
    df = spark.createDataFrame([(s,) for s, _ in NUMBER_CASES], "x string")
    got = [r[0] for r in df.select(parse_number(F.col("x"))).collect()]
    for (text, want), value in zip(NUMBER_CASES, got):
        if want is None:
            assert value is None, (text, value)
        else:
            assert value is not None and math.isclose(value, want), (text, value)


def test_count_value_truncates(spark):
    df = spark.createDataFrame([("3.9",), ("-3.9",), ("abc",), ("nan",), ("",), (None,), ("1e2",)], "x string")
    got = [r[0] for r in df.select(count_value(F.col("x"))).collect()]
    assert got == [3, -3, 0, 0, 0, 0, 100]


def test_strip_matches_python_isspace(spark):
    assert WHITESPACE == "".join(chr(i) for i in range(0x110000) if chr(i).isspace())
    samples = [WHITESPACE + "a b" + WHITESPACE, "　x ", "​x", "x", ""]
    df = spark.createDataFrame([(s,) for s in samples], "x string")
    got = [r[0] for r in df.select(strip_ws(F.col("x"))).collect()]
    assert got == [s.strip() for s in samples]  # zero-width space is not white space


@pytest.mark.parametrize("raw,window,live", [
    ("True", "admitted", "admitted"),
    (" FALSE ", "discharged", "discharged"),
    ("\ttrue", None, "admitted"),
    ("yes", None, None),
    ("1", None, None),
    ("tru e", None, None),
    ("Тrue", None, None),  # Cyrillic Te look-alike
    (None, None, None),
    ("", None, None),
])
def test_flag_rules(spark, raw, window, live):
    df = spark.createDataFrame([(raw,)], "flag_raw string")
    row = df.select(window_flag(F.col("flag_raw")).alias("w"), live_flag(F.col("flag_raw")).alias("l")).first()
    to_status = {"true": "admitted", "false": "discharged"}
    assert to_status.get(row.w) == window
    assert to_status.get(row.l) == live
    assert row.l is not None


@pytest.mark.parametrize("raw,window,live", [
    (None, "Unknown", "Unknown"),
    ("", "", "Unknown"),
    ("   ", "", "Unknown"),
    ("\t\n", "\t\n", "Unknown"),
    (" Cardiology ", "Cardiology", "Cardiology"),
    ("\tCardiology", "\tCardiology", "Cardiology"),
    ("　Neurology　", "　Neurology　", "Neurology"),
    ("cardiology", "cardiology", "cardiology"),
    ("None", "None", "None"),
    ("Orthopédics", "Orthopédics", "Orthopédics"),
])
def test_department_rules(spark, raw, window, live):
    df = spark.createDataFrame([(raw,)], "dept_raw string")
    row = df.select(window_department(F.col("dept_raw")).alias("w"), live_department(F.col("dept_raw")).alias("l")).first()
    assert (row.w, row.l) == (window, live)


@pytest.mark.parametrize("age,wait,ok,live,window", [
    ("40", "30", True, (40.0, 30.0), (40.0, 30.0)),
    ("", "20", True, (0.0, 20.0), (0.0, 20.0)),
    (None, None, True, (0.0, 0.0), (0.0, 0.0)),
    ("abc", "50", False, (0.0, 0.0), (0.0, 50.0)),
    ("30", "n/a", False, (0.0, 0.0), (30.0, 0.0)),
    ("  ", "5", False, (0.0, 0.0), (0.0, 5.0)),       # only spaces is not empty and not a number
    ("NaN", "5", False, (0.0, 0.0), (0.0, 5.0)),
    ("1_000", "5", False, (0.0, 0.0), (0.0, 5.0)),
])
def test_measure_rules(spark, age, wait, ok, live, window):
    record = archive_rows(spark, [("d", age, wait, None, None, at("2024-01-01T10:00"))])
    row = with_measures(record, LIVE).first()
    assert (row.numeric_ok, row.age, row.wait_time) == (ok, *live)
    row = with_measures(record, WINDOW).first()
    assert (row.age, row.wait_time) == window
    assert invalid_numeric_rows(record).count() == (0 if ok else 1)


def test_ingest_stamp(spark):
    record = archive_rows(spark, [("d", "1", "1", None, None, at("2024-01-01T10:00"))])
    assert stamp_ingest_time(record, "2024-05-06T07:08:09").first().stored_at == at("2024-05-06T07:08:09").replace(tzinfo=None)
    assert stamp_ingest_time(record.drop("stored_at")).where("stored_at IS NULL").count() == 0
