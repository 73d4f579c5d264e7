"""Streamed sales joined to a growing star: each comes out once, as soon as its members are known."""

import datetime as dt

from petmart.plans import append
from petmart.plans.ingest import landing_lines
from petmart.streaming import enrich, sources
from petmart.streaming.ingest import IngestFolders
from tests.rows import golden
from tests.test_growth import KNOWN, NEW, deliver


def by_record(sales):
    rows = [r.asDict() for r in sales.collect()]
    found = {(r["file_name"], r["record_no"]): r for r in rows}
    assert len(found) == len(rows)
    return found


def test_sales_wait_for_their_members_across_restarts(spark, scratch):
    golden(spark).write.parquet(f"{scratch}/mock_data.parquet")
    star = append.grown_star(spark, scratch)
    customers = {r.customer_nk: r.customer_key for r in star.read("dim_customers").collect()}
    folders = IngestFolders(f"{scratch}/stream")

    def run():
        lines = sources.landed_lines_stream(spark, f"{scratch}/landing_lines.parquet")
        enrich.start_sales_with_members(lines, star, folders).awaitTermination()

    # One customer, product, store and supplier of the star, and one sale that has no date.
    first = golden(spark).orderBy("source_row_id").first().asDict()
    known = {k: v for k, v in first.items() if v is not None and k != "source_row_id"} | {"sale_date": "5/6/2021"}
    deliver(spark, scratch, "in/a.csv", [known, NEW, "7,short", {**known, "sale_date": ""}])
    run()
    out = by_record(enrich.sales_with_members(spark, folders))
    assert set(out) == {("in/a.csv", 1)}
    assert out["in/a.csv", 1]["sale_date"] == dt.date(2021, 5, 6) and out["in/a.csv", 1]["customer_key"] in customers.values()
    assert [(r.record_no, "customer" in r.missing) for r in enrich.waiting_sales(spark, folders).collect()] == [(2, True)]

    deliver(spark, scratch, "in/b.csv", [{**NEW, "customer_country": "later"}, known])
    run()
    assert set(by_record(enrich.sales_with_members(spark, folders))) == {("in/a.csv", 1), ("in/b.csv", 2)}

    # No further file: the star's own commit lets the waiting sales go.
    append.append_deliveries(star, landing_lines(spark, scratch))
    run()
    run()
    out = by_record(enrich.sales_with_members(spark, folders))
    assert set(out) == {("in/a.csv", 1), ("in/a.csv", 2), ("in/b.csv", 1), ("in/b.csv", 2)}
    assert enrich.waiting_sales(spark, folders).count() == 0
    facts = sorted((r.customer_key, r.product_key, r.store_key, r.supplier_key, r.sale_quantity, r.sale_total_price)
                   for r in star.read("fact_sales").where("sale_key > 6 AND sale_date IS NOT NULL").collect())
    names = ("customer_key", "product_key", "store_key", "supplier_key", "sale_quantity", "sale_total_price")
    assert sorted(tuple(r[n] for n in names) for r in out.values()) == facts


def test_lines_of_one_delivery_in_several_batches_and_a_replay(spark, scratch):
    golden(spark).write.parquet(f"{scratch}/mock_data.parquet")
    deliver(spark, scratch, "in/a.csv", [NEW, {**NEW, "id": "3"}, {**NEW, "id": "4"}])
    star = append.grown_star(spark, scratch)
    lines = spark.read.parquet(f"{scratch}/landing_lines.parquet")
    append.append_deliveries(star, lines)
    folders = IngestFolders(f"{scratch}/stream")
    lines.limit(0).write.parquet(f"{scratch}/landing")
    enrich.start_sales_with_members(sources.landed_lines_stream(spark, f"{scratch}/landing"), star, folders).awaitTermination()
    for batch, part in ((1, "line_no <= 2"), (2, "line_no > 2"), (2, "line_no > 2")):
        enrich.enrich_batch(lines.where(part).selectExpr("*", "false AS committed"), batch, star, folders)
    assert set(by_record(enrich.sales_with_members(spark, folders))) == {("in/a.csv", n) for n in (1, 2, 3)}
