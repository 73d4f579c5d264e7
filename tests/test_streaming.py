"""Streaming jobs over small hand-built deliveries, with a restart after every delivery."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from petmart.model import RAW_COLUMNS
from petmart.streaming import aggregates, dedupe, ingest, sinks, sources
from tests.rows import raw_rows


def sale(rid, date, total, store="North", product="Ball", qty="1", **extra):
    return {"source_row_id": rid, "id": str(rid), "sale_date": date, "sale_total_price": total,
            "store_name": store, "product_name": product, "product_category": "Toy",
            "sale_quantity": qty, **extra}


def deliver(spark, landing, deliveries, run):
    """Append each delivery to the landing folder and run the job to completion after it."""
    for rows in deliveries:
        raw_rows(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        run().awaitTermination()
    # A restart with nothing new must change nothing.
    run().awaitTermination()


def run_aggregate(spark, scratch, build, keys, deliveries):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    deliver(spark, landing, deliveries,
            lambda: sinks.start_update_log(build(sources.raw_sales_stream(spark, landing)), out, ckpt))
    return {tuple(r[k] for k in keys): r for r in sinks.latest_rows(spark, out, keys).collect()}


def test_monthly_revenue_counts_every_row_once(spark, scratch):
    deliveries = [
        [sale(1, "1/5/2021", "10.005"), sale(2, "1/20/2021", None), sale(3, None, "7")],
        [sale(4, "2/1/2021", " 2.50 ")],
        [sale(5, "1/31/2021", "1"), sale(6, "1/5/2021", "10.005")],  # a late row and a repeated row
    ]
    got = run_aggregate(spark, scratch, aggregates.monthly_revenue, ["month_start"], deliveries)
    assert {k: (r["total_revenue"], r["total_orders"]) for k, r in got.items()} == {
        (dt.date(2021, 1, 1),): (21.02, 4),
        (dt.date(2021, 2, 1),): (2.5, 1),
    }


def test_product_units_include_undated_rows(spark, scratch):
    deliveries = [
        [sale(1, "1/5/2021", "3", qty="2"), sale(2, None, "4", qty=None)],
        [sale(3, "3/3/2022", "1.115", qty="5", product="Rope")],
    ]
    got = run_aggregate(spark, scratch, aggregates.product_units, ["product_nk"], deliveries)
    assert sorted((r["units"], r["revenue"], r["sale_rows"]) for r in got.values()) == [
        (2, 7.0, 2), (5, 1.12, 1)]


def test_store_daily_counts_late_rows(spark, scratch):
    deliveries = [
        [sale(1, "6/1/2021", "5", store="North"), sale(2, "6/1/2021", "5", store="South")],
        [sale(3, "12/1/2021", "1", store="North")],
        [sale(4, "6/1/2021", "2", store="North")],  # six months late, still counted
    ]
    got = run_aggregate(spark, scratch, aggregates.store_daily_revenue, ["store_nk", "sale_date"], deliveries)
    totals = sorted((r["sale_date"], r["total_revenue"], r["total_orders"]) for r in got.values())
    assert totals == [(dt.date(2021, 6, 1), 5.0, 1), (dt.date(2021, 6, 1), 7.0, 2),
                      (dt.date(2021, 12, 1), 1.0, 1)]


def test_late_drop_keeps_rows_within_lateness(spark, scratch):
    deliveries = [
        [sale(1, "3/1/2021", "10")],
        [sale(2, "2/15/2021", "4"),   # 14 days behind: must be kept
         sale(3, "1/1/2021", "9")],   # 59 days behind: past the 30-day bound, dropped
        [sale(4, "1/30/2021", "1")],  # 30 days behind, not more: kept
    ]
    got = run_aggregate(spark, scratch, lambda raw: aggregates.daily_revenue_within_lateness(raw, 30),
                        ["sale_date"], deliveries)
    assert {k[0]: (r["total_revenue"], r["total_orders"]) for k, r in got.items()} == {
        dt.date(2021, 3, 1): (10.0, 1), dt.date(2021, 2, 15): (4.0, 1), dt.date(2021, 1, 30): (1.0, 1)}


def test_dedupe_emits_first_copy_once(spark, scratch):
    base = {"customer_first_name": "Ann", "customer_email": None, "product_name": "Ball"}
    deliveries = [
        # Ids 2 and 1 are the same row; the larger id comes first in the file.
        [dict(base, source_row_id=2), dict(base, source_row_id=1),
         dict(base, source_row_id=3, customer_first_name="Ann ")],  # trailing space: a different row
        [dict(base, source_row_id=4), dict(base, source_row_id=5, customer_email="")],  # "" is not NULL
        [dict(base, source_row_id=6, customer_email="")],
    ]
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    deliver(spark, landing, deliveries, lambda: dedupe.start_first_copies(
        sources.raw_sales_stream(spark, landing), out, ckpt))
    assert sorted(r[0] for r in dedupe.first_copies(spark, out).collect()) == [1, 3, 5]


LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])

HEADER = ",".join(RAW_COLUMNS)


def record(first_field, name):
    fields = [first_field, name] + [""] * (len(RAW_COLUMNS) - 2)
    return ",".join(fields)


def delivery(name, when, lines):
    return [(name, when, i + 1, line) for i, line in enumerate(lines)]


def test_file_ingest_takes_each_name_once(spark, scratch):
    t1, t2 = dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 1, 2, 8)
    first = delivery("in/a.csv", t1, [HEADER, record("1", "Ann"), "2,too,few", record("3", "Bo")])
    redelivered = delivery("in/a.csv", t2, [HEADER, record("9", "Late")])
    # A quoted field that spans two physical lines.
    multiline = [HEADER, '1,"Cy', 'Dee"' + "," * (len(RAW_COLUMNS) - 2)]
    second = delivery("in/b.csv", t2, multiline)
    landing = f"{scratch}/landing"
    folders = ingest.IngestFolders(f"{scratch}/ingest")

    def run():
        return ingest.start_file_ingest(sources.landed_lines_stream(spark, landing), folders)

    for rows in (first, redelivered + second):
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        run().awaitTermination()
    run().awaitTermination()
    got = sorted((r["file_name"], r["record_no"], r["id"], r["customer_first_name"])
                 for r in ingest.ingested_records(spark, folders).collect())
    assert got == [("in/a.csv", 1, "1", "Ann"), ("in/a.csv", 3, "3", "Bo"), ("in/b.csv", 1, "1", "Cy\nDee")]
    bad = [(r["file_name"], r["first_line"], r["record_no"])
           for r in ingest.quarantined_records(spark, folders).collect()]
    assert bad == [("in/a.csv", 3, 2)]


def test_a_delivery_split_over_batches_loses_no_record(spark, scratch):
    when = dt.datetime(2025, 1, 1, 8)
    rows = delivery("in/a.csv", when, [HEADER, record("", "Ann"), '2,"Bo', 'b"' + "," * (len(RAW_COLUMNS) - 2), record("3", "Cy")])
    landing, folders = f"{scratch}/landing", ingest.IngestFolders(f"{scratch}/ingest")
    for part in (rows[:3], rows[3:]):  # the cut lies inside a quoted field
        spark.createDataFrame(part, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    lines = sources.landed_lines_stream(spark, landing, files_per_batch=1)
    ingest.start_file_ingest(lines, folders).awaitTermination()
    got = sorted((r["record_no"], r["id"], r["customer_first_name"]) for r in ingest.ingested_records(spark, folders).collect())
    assert got == [(1, None, "Ann"), (2, "2", "Bo\nb"), (3, "3", "Cy")]
    assert ingest.quarantined_records(spark, folders).count() == 0


@pytest.mark.parametrize("lateness", [0, 7])
def test_late_drop_never_drops_in_order_rows(spark, scratch, lateness):
    deliveries = [[sale(i, f"1/{i}/2021", "1")] for i in range(1, 4)]
    got = run_aggregate(spark, scratch, lambda raw: aggregates.daily_revenue_within_lateness(raw, lateness),
                        ["sale_date"], deliveries)
    assert sorted(k[0].day for k in got) == [1, 2, 3]
