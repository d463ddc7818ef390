"""Laws that hold for any archive rows, checked on generated dirty rows."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from triagekit.functions import parse_number
from triagekit.operators import cleaning as C
from triagekit.operators import kpis as K
from triagekit.schema import ARCHIVE_SCHEMA, WHITESPACE
from triagekit.streaming.counters import live_counter_aggregate, snapshot_rows

PAD = st.sampled_from(["", " ", "\t", "  ", "　", "\n"])
NUMBERS = st.one_of(
    st.integers(-5, 200).map(str), st.floats(-10, 500, allow_nan=False).map(lambda x: f"{x:.3f}"),
    st.sampled_from(["", "abc", "n/a", "NaN", "inf", "1_000", "12d", "1e2", "42.5", "-3", "１２", "1e400"]))
FLAGS = st.sampled_from(["True", "true", "FALSE", "False", "yes", "1", "Тrue", "", "tru e"])
DEPTS = st.sampled_from(["Orthopedics", "Cardiology", "cardiology", "Neurology", "Psychiatry",
                         "None", "null", "General Practice", "", "Ortho"])


def padded(values):
    return st.one_of(st.none(), st.tuples(PAD, values, PAD).map("".join))


ROW = st.tuples(padded(NUMBERS), padded(NUMBERS), padded(FLAGS), padded(DEPTS),
                st.integers(0, 3 * 3600 - 1))
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def frame(spark, rows):
    """Archive rows generated for the test."""
    data = [(f"d{i}", "P", None, None, a, w, f, d, None, BASE + dt.timedelta(seconds=s))
            for i, (a, w, f, d, s) in enumerate(rows)]
    return spark.createDataFrame(data, ARCHIVE_SCHEMA)


@SETTINGS
@given(rows=st.lists(ROW, min_size=0, max_size=40))
def test_count_laws(spark, rows):
    df = frame(spark, rows)
    for rules in ("window", "live"):
        r = K.kpi_aggregate(df, rules=rules).first()
        assert r.admitted + r.discharged <= r.total_arrivals == len(rows)
        assert r.orthopedics + r.cardiology + r.neurology + r.psychiatry <= r.total_arrivals
    snap = {(x.name, x.field): x.value for x in snapshot_rows(live_counter_aggregate(df)).collect()}
    depts = sum(v for (n, _), v in snap.items() if n == "department_counts")
    assert depts == snap[("total_patients", None)] == len(rows)
    hourly = sum(x.arrivals for x in K.hourly_arrival_trend(df).collect())
    assert hourly == len(rows)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 120).map(str), st.integers(0, 300).map(str),
                               st.sampled_from(["True", "False", "true", "false"]),
                               st.sampled_from(["Orthopedics", "Cardiology", "Neurology", "Psychiatry"]),
                               st.integers(0, 3599)), min_size=1, max_size=30))
def test_rule_sets_agree_on_clean_rows(spark, rows):
    out = {r.rules: tuple(r)[1:] for r in K.rule_set_comparison(frame(spark, rows)).collect()}
    assert out["window"][:3] == out["live"][:3] and out["window"][5:] == out["live"][5:]
    assert math.isclose(out["window"][3], out["live"][3]) and math.isclose(out["window"][4], out["live"][4])


_EDGE = "[\x00-\x20]*"
_PY_NUMBER = re.compile("^" + _EDGE + r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?" + _EDGE + "$")


def python_number(text):
    """The number rule written with Python's re and float, as an independent model."""
    if text is None:
        return None
    m = _PY_NUMBER.match(text)
    if not m:
        return None
    value = float(m.group(1))
    return value if math.isfinite(value) else None


NUMBERISH = st.text(alphabet="0123456789.eEdDfFxXpP+- \t\x00\x1f\x7fnaNIinfty", max_size=10)


@SETTINGS
@given(texts=st.lists(st.one_of(padded(NUMBERS), st.text(max_size=8), NUMBERISH), max_size=300))
def test_number_rule_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(parse_number(F.col("x"))).collect()]
    assert got == [python_number(t) for t in texts]


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=30), parts=st.integers(1, 7))
def test_repartitioning_changes_nothing(spark, rows, parts):
    df = frame(spark, rows)
    a = sorted(tuple(r) for r in K.hourly_kpi_trend(df).collect())
    b = sorted(tuple(r) for r in K.hourly_kpi_trend(df.repartition(parts)).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:5] == y[:5] and x[7:] == y[7:]
        assert math.isclose(x[5], y[5], abs_tol=1e-9) and math.isclose(x[6], y[6], abs_tol=1e-9)


@SETTINGS
@given(values=st.lists(padded(st.text(max_size=6)), max_size=20))
def test_trim_is_idempotent(spark, values):
    df = spark.createDataFrame([(f"d{i}", v) for i, v in enumerate(values)], "doc_id string, dept_raw string")
    once = C.trim_values(df, ["dept_raw"])
    twice = C.trim_values(once, ["dept_raw"])
    a = [r.dept_raw for r in once.orderBy("doc_id").collect()]
    assert a == [r.dept_raw for r in twice.orderBy("doc_id").collect()]
    assert a == [("" if v is None else v).strip(WHITESPACE) for _, v in sorted((f"d{i}", v) for i, v in enumerate(values))]
