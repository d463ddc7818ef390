"""CSV intake against a brute-force reading with Python's csv module."""

import csv
import io
import json
import os

from pyspark.sql import functions as F

from triagekit.schema import WHITESPACE
from triagekit.sources import csv_intake as CSV

# Made-up intake files for the test: a byte-order mark, CRLF line ends, a
# padded header, short and long rows, a quoted cell with a doubled quote, a
# comma and a line break, blank lines, a repeated header name and a header
# without the admission date.
FILE_A = ("\ufeff id ,b ,c\r\n1, x ,\r\n2,y\r\n\r\n3,p,q,r,s\r\n"
          '4,"a ""q"", b","l1\r\nl2"\r\n5,"",None\r\n')
FILE_B = ("Patient Id,Patient Admin Date, Patient Age ,Patient Age,Notes\n"
          "P1,2025-01-01 10:00:00,40,41,\"free, text\"\n"
          "\n"
          " P2 ,01-02-2025 11:00, , 7 \n")
FILE_C = "Patient Id,Department Referral\nP9,\tCardiology　\n"


def _files(spark):
    return spark.createDataFrame([("a.csv", FILE_A), ("b.csv", FILE_B), ("c.csv", FILE_C)],
                                 "file_name string, content string")


def _brute(content):
    text = content.lstrip("\ufeff")
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    return rows[0], rows[1:]


def test_csv_scan_matches_python(spark):
    got = {(r.file_name, r.record_no, r.position): (r.column_name, r.cell)
           for r in CSV.csv_scan(CSV.csv_records(_files(spark))).collect()}
    want = {}
    for name, content in [("a.csv", FILE_A), ("b.csv", FILE_B), ("c.csv", FILE_C)]:
        header, records = _brute(content)
        for no, cells in enumerate(records, start=1):
            for pos, col in enumerate(header, start=1):
                cell = cells[pos - 1] if pos <= len(cells) else None
                want[(name, no, pos)] = (col, cell if cell != "" else None)
    assert got == want
    assert got[("a.csv", 4, 2)] == ("b ", 'a "q", b')
    assert got[("a.csv", 4, 3)] == ("c", "l1\r\nl2")
    assert got[("a.csv", 2, 3)] == ("c", None)


def test_normalize_headers_last_wins(spark):
    got = {(r.file_name, r.column_name): r.position
           for r in CSV.normalize_headers(CSV.csv_headers(_files(spark))).collect()}
    assert got[("a.csv", "id")] == 1 and got[("a.csv", "b")] == 2
    assert got[("b.csv", "Patient Age")] == 4
    assert len([k for k in got if k[0] == "b.csv"]) == 4


def test_intake_messages(spark):
    msgs = {(r.file_name, r.record_no): json.loads(r.value)
            for r in CSV.intake_messages(CSV.csv_records(_files(spark)), "2026-03-01T08:09:10").collect()}
    assert msgs[("a.csv", 1)] == {"id": "1", "b": "x", "c": ""}
    assert msgs[("a.csv", 2)] == {"id": "2", "b": "y", "c": ""}
    assert msgs[("a.csv", 3)] == {"id": "3", "b": "p", "c": "q"}
    assert msgs[("a.csv", 5)] == {"id": "5", "b": "", "c": "None"}
    assert msgs[("b.csv", 1)] == {"Patient Id": "P1", "Patient Admin Date": "2026-03-01 08:09:10",
                                  "Patient Age": "41", "Notes": "free, text"}
    assert msgs[("b.csv", 2)]["Patient Id"] == "P2" and msgs[("b.csv", 2)]["Patient Age"] == "7"
    assert msgs[("c.csv", 1)] == {"Patient Id": "P9", "Department Referral": "Cardiology"}
    assert all(v == v.strip(WHITESPACE) for m in msgs.values() for v in m.values())


def test_folder_reader_batch_and_stream(spark, tmp_path):
    drop = tmp_path / "drop"
    drop.mkdir()
    for name, content in [("a.csv", FILE_A), ("b.csv", FILE_B)]:
        with open(drop / name, "w", encoding="utf-8", newline="") as fh:
            fh.write(content)
    batch = CSV.csv_records(CSV.read_csv_folder(spark, str(drop)))
    assert batch.count() == 7
    stream = CSV.csv_records(CSV.read_csv_folder(spark, str(drop), streaming=True))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q = (stream.select("file_name", "record_no").writeStream.format("parquet")
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start(out))
    q.awaitTermination()
    assert spark.read.parquet(out).count() == 7
    with open(drop / "c.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write(FILE_C)
    q = (stream.select("file_name", "record_no").writeStream.format("parquet")
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start(out))
    q.awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == 8 and got.where(F.col("file_name") == "c.csv").count() == 1


def test_intake_table_against_python(spark, sf001):
    """Every record of the intake table, parsed by Python's csv module, equals the Spark split."""
    import duckdb
    path = os.path.join(sf001, "intake_files.parquet")
    files = duckdb.connect().execute(f"SELECT file_name, content FROM read_parquet('{path}')").fetchall()
    want = {}
    for name, content in files:
        header, records = _brute(content)
        for no, cells in enumerate(records, start=1):
            want[(name, no)] = (header, cells)
    from triagekit.plans.common import read_table
    got = {(r.file_name, r.record_no): (list(r.header), list(r.cells))
           for r in CSV.csv_records(read_table(spark, sf001, "intake_files")).collect()}
    assert got == want


def _python_messages(content, now_text):
    header, records = _brute(content)
    names = [h.strip(WHITESPACE) for h in header]
    keep = {}
    for i, n in enumerate(names):
        keep[n] = i  # the later column wins
    out = []
    for cells in records:
        obj = {}
        for n, i in keep.items():
            obj[n] = cells[i].strip(WHITESPACE) if i < len(cells) else ""
        if "Patient Admin Date" in obj:
            obj["Patient Admin Date"] = now_text
        out.append(obj)
    return out


def test_intake_messages_match_python_on_tables(spark, sf001, odd_dir):
    import duckdb
    from triagekit.plans import streams

    for folder in (sf001, odd_dir):
        path = os.path.join(folder, "intake_files.parquet")
        files = duckdb.connect().execute(
            f"SELECT file_name, content, strftime(max(landed_at) OVER (), '%Y-%m-%d %H:%M:%S') "
            f"FROM read_parquet('{path}')").fetchall()
        want = {}
        for name, content, now_text in files:
            for no, obj in enumerate(_python_messages(content, now_text), start=1):
                want[(name, no)] = obj
        got = {(r.file_name, r.record_no): json.loads(r.value)
               for r in streams.csv_intake_publish(spark, folder).collect()}
        assert got == want


def test_restamp_column_is_utc_text(spark):
    from triagekit.operators.cleaning import restamp_event_time

    df = spark.createDataFrame([("x",)], "admin_date string")
    ts = F.timestamp_micros(F.lit(1_772_352_000_000_000))  # 2026-03-01 08:00:00 UTC
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert restamp_event_time(df, ts).first().admin_date == "2026-03-01 08:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_stray_quote_in_an_unquoted_cell_keeps_all_records(spark):
    """A quote inside an unquoted cell is ordinary text (made-up file)."""
    content = 'Patient Id,Notes\nP1,5" cut\nP2,ok\nP3,6" cut\nP4,ok\n'
    rows = CSV.csv_records(spark.createDataFrame([("q.csv", content)], "file_name string, content string")).collect()
    assert sorted((r.record_no, list(r.cells)) for r in rows) == [
        (1, ["P1", '5" cut']), (2, ["P2", "ok"]), (3, ["P3", '6" cut']), (4, ["P4", "ok"])]
