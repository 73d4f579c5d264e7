"""Batch ingest of delivered CSV lines: parsing, numbering, quarantine and the strict stop."""

import datetime as dt
import random

import pytest
from pyspark.sql import types as T

from petmart.model import RAW_COLUMNS
from petmart.plans.ingest import MalformedRecord, files_to_load, load_landing, load_remaining
from petmart.sinks.store import TableStore
from petmart.sources import landing

LINES = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])
HEADER = ",".join(RAW_COLUMNS)
REST = "," * (len(RAW_COLUMNS) - 3)  # the empty fields after the first three
T1, T2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)


def lines(spark, deliveries):
    rows = [(name, when, i + 1, text) for name, when, texts in deliveries for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, LINES)


def good_deliveries():
    return [
        ("in/b.csv", T1, [HEADER, 'x1,"say ""hi""",""' + REST, 'x2,"two', 'lines",plain' + REST]),
        ("in/a.csv", T1, [HEADER, "a1,,Ann" + REST]),
        ("in/a.csv", T2, [HEADER, "ignored,redelivery,x" + REST]),
        ("in/c.csv", T1, [HEADER]),  # header only: no records
    ]


def test_records_numbered_by_file_then_record(spark):
    raw, bad = load_landing(lines(spark, good_deliveries()), strict=True)
    got = [(r["source_row_id"], r["id"], r["customer_first_name"], r["customer_last_name"])
           for r in raw.orderBy("source_row_id").collect()]
    assert got == [(1, "a1", None, "Ann"),          # unquoted empty field is NULL
                   (2, "x1", 'say "hi"', ""),       # doubled quote unescaped; quoted empty is ""
                   (3, "x2", "two\nlines", "plain")]
    assert bad.count() == 0


def test_an_empty_first_field_is_null(spark):
    raw, bad = load_landing(lines(spark, [("in/a.csv", T1, [HEADER, ",Ann,Lee" + REST])]), strict=True)
    assert [(r["id"], r["customer_first_name"]) for r in raw.collect()] == [(None, "Ann")]
    assert bad.count() == 0


def test_records_are_the_same_however_a_file_is_cut_into_blocks(spark):
    # Made-up text: quotes open and close at random, so blocks start inside and outside of them.
    rng = random.Random(5)
    texts = ["".join(rng.choices('ab,"', weights=[4, 4, 2, 1], k=rng.randint(0, 12))) for _ in range(300)]
    delivered = lines(spark, [("in/a.csv", T1, texts), ("in/b.csv", T1, texts[::-1])])
    want = set()
    for name, own in (("in/a.csv", texts), ("in/b.csv", texts[::-1])):
        held, first, index = [], 1, 0
        for n, text in enumerate(own, start=1):
            held.append(text)
            if "".join(held).count('"') % 2 == 0 or n == len(own):
                want.add((name, index, first, "\n".join(held)))
                held, first, index = [], n + 1, index + 1
    for block_lines in (1, 7, 1000):
        found = landing.records(delivered, block_lines).drop("arrived_at").collect()
        assert len(found) == len(want)
        assert {tuple(r) for r in found} == want


def test_row_ids_have_no_gaps_however_a_file_is_cut_into_blocks(spark):
    records = [(name, n) for name in ("b", "a") for n in range(1, 40) if n % 4]
    loaded = spark.createDataFrame(records, "file_name string, record_no long")
    numbered = landing.number_records(loaded, block_records=5).orderBy("source_row_id").collect()
    assert [(r.file_name, r.record_no) for r in numbered] == sorted(records)
    assert [r.source_row_id for r in numbered] == list(range(1, len(records) + 1))


def test_strict_load_reports_first_malformed_record(spark):
    deliveries = good_deliveries() + [
        ("in/d.csv", T1, [HEADER, "d1,too,few", "d2,x,y" + REST]),
        ("in/e.csv", T1, [HEADER, "e1"]),
    ]
    with pytest.raises(MalformedRecord, match="in/d.csv at line 2"):
        load_landing(lines(spark, deliveries), strict=True)


def test_lenient_load_quarantines_malformed_records(spark):
    deliveries = good_deliveries() + [("in/d.csv", T1, [HEADER, "d1,too,few", "d2,x,y" + REST])]
    raw, bad = load_landing(lines(spark, deliveries), strict=False)
    assert sorted(r["id"] for r in raw.collect()) == ["a1", "d2", "x1", "x2"]
    assert [(r["file_name"], r["first_line"], r["record_no"], r["field_count"]) for r in bad.collect()] == [
        ("in/d.csv", 2, 1, 3)]


ATTEMPTS = ("attempt_id long, file_name string, started_at timestamp, finished_at timestamp, status string, "
            "records_loaded long, message string")


def test_remaining_files_load_once_each(spark, scratch):
    store = TableStore(spark, scratch)
    attempts = spark.createDataFrame([
        (1, "in/a.csv", T1, T1, "loaded", 1, None), (2, "in/b.csv", T1, None, "running", None, None)], ATTEMPTS)
    delivered = good_deliveries() + [("in/d.csv", T1, [HEADER, "d1,too,few", "d2,x,y" + REST])]
    files, log = load_remaining(store, lines(spark, delivered), attempts)
    assert sorted(r["file_name"] for r in files.collect()) == ["in/b.csv", "in/c.csv", "in/d.csv"]
    assert sorted(tuple(r) for r in log.collect()) == [
        ("in/b.csv", 2, "loaded", 2, 0), ("in/c.csv", 1, "loaded", 0, 0), ("in/d.csv", 1, "loaded", 1, 1)]
    assert load_remaining(store, lines(spark, delivered), attempts)[1].count() == 0

    later = delivered + [("in/e.csv", T2, [HEADER, "e1,x,y" + REST])]
    _, log = load_remaining(store, lines(spark, later), attempts)
    assert [tuple(r) for r in log.collect()] == [("in/e.csv", 1, "loaded", 1, 0)]
    stored = store.read("raw_sales").orderBy("source_row_id").collect()
    assert [(r["source_row_id"], r["id"]) for r in stored] == [(1, "x1"), (2, "x2"), (3, "d2"), (4, "e1")]


def test_a_stopped_load_leaves_nothing_and_is_repeated(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    none = spark.createDataFrame([], ATTEMPTS)
    with monkeypatch.context() as stopped:
        stopped.setattr(TableStore, "commit", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            load_remaining(store, lines(spark, good_deliveries()), none)
    assert store.published() == {}
    assert load_remaining(store, lines(spark, good_deliveries()), none)[1].count() == 3
    assert store.read("raw_sales").count() == 3


def test_files_to_load_after_failed_and_stopped_attempts(spark):
    delivered = lines(spark, good_deliveries())
    attempts = spark.createDataFrame([
        (1, "in/a.csv", dt.datetime(2025, 1, 3), None, "failed", None, "boom"),
        (2, "in/a.csv", dt.datetime(2025, 1, 4), dt.datetime(2025, 1, 4), " LOADED ", 1, None),
        (3, "in/b.csv", dt.datetime(2025, 1, 3), None, "running", None, None),
        (4, "gone.csv", dt.datetime(2025, 1, 3), None, "failed", None, None),  # never delivered
    ], "attempt_id long, file_name string, started_at timestamp, finished_at timestamp, status string, "
       "records_loaded long, message string")
    got = sorted((r["file_name"], r["attempts"], r["last_status"]) for r in files_to_load(delivered, attempts).collect())
    assert got == [("in/b.csv", 1, "running"), ("in/c.csv", 0, None)]
