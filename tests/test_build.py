"""The jobs that build, publish and audit the stored star and marts."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from petmart.model import RAW_COLUMNS
from petmart.plans import build, ingest, warehouse
from petmart.sinks.store import NotPublished, TableStore, store_for
from tests.rows import golden, raw_rows

STAR_ROWS = {"dim_customers": 3, "dim_sellers": 1, "dim_suppliers": 3, "dim_stores": 3, "dim_products": 4,
             "dim_dates": 5, "fact_sales": 6}


@pytest.fixture(scope="module")
def source(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    golden(spark).write.parquet(f"{folder}/mock_data.parquet")
    rest = "," * (len(RAW_COLUMNS) - 3)
    lines = [",".join(RAW_COLUMNS), "7,Dee,Fox" + rest, "8,short", "x9,Eve,Roe" + rest]
    spark.createDataFrame([("in/a.csv", dt.datetime(2025, 1, 1), i + 1, t) for i, t in enumerate(lines)],
                          "file_name string, arrived_at timestamp, line_no long, line string"
                          ).write.parquet(f"{folder}/landing_lines.parquet")
    return folder


def counts(df):
    return {r[0]: r[1] for r in df.collect()}


def add_sale(spark, source):
    raw_rows(spark, [{"source_row_id": 7, "customer_first_name": "New", "sale_date": "5/5/2021",
                      "sale_total_price": "3.00"}]).write.mode("append").parquet(f"{source}/mock_data.parquet")


def test_star_and_marts_are_built_and_counted(spark, source):
    assert counts(build.warehouse_build(spark, source)) == {"mock_data": 6, **STAR_ROWS}
    marts = counts(build.mart_build(spark, source))
    assert set(marts) == set(build.MART_TABLES) and marts["report_time_sales"] == 4
    assert counts(build.audit_published(spark, source)) == marts
    assert counts(build.audit_row_counts(spark, source)) == {"mock_data": 6, **STAR_ROWS, **marts}
    assert all(r["passed"] for r in build.star_invariants(spark, source).collect())
    assert all(r["passed"] for r in build.publish_contract(spark, source).collect())


def test_another_session_reads_the_stored_star(spark, source):
    warehouse.fact_sales(spark, source)
    stored = store_for(spark, source, "warehouse").published()
    assert warehouse.fact_sales(spark.newSession(), source).count() == 6
    assert store_for(spark.newSession(), source, "warehouse").published() == stored


def test_added_raw_rows_reach_the_star_and_marts(spark, scratch):
    golden(spark).write.parquet(f"{scratch}/mock_data.parquet")
    before = counts(build.audit_row_counts(spark, scratch))
    add_sale(spark, scratch)
    after = counts(build.audit_row_counts(spark, scratch))
    assert after["mock_data"] == after["fact_sales"] == 7
    assert after["report_time_sales"] == before["report_time_sales"] + 1


def test_a_missing_mart_is_an_error(spark, source):
    star_version = build.write_marts(spark, source).published()["report_time_sales"].built_from
    others = TableStore(spark, f"{source}/others")
    others.commit({"report_time_sales": f"{source}/mock_data.parquet"}, built_from=star_version)
    with pytest.raises(NotPublished, match="report_store_sales"):
        others.read_all(build.MART_TABLES)


def test_marts_without_dated_sales_keep_the_laws(spark, source):
    undated = f"{source}/undated"
    golden(spark).withColumn("sale_date", F.lit(None).cast("string")).write.parquet(f"{undated}/mock_data.parquet")
    assert all(r["passed"] for r in build.star_invariants(spark, undated).collect())


def test_broken_laws_fail_the_audit(spark, source, monkeypatch):
    star = build.ensure_star(spark, source)
    star.fact_sales = star.fact_sales.where("sale_key > 1")
    monkeypatch.setattr(build, "ensure_star", lambda *_: star)
    with pytest.raises(build.InvariantViolation, match="fact_rows_equal_raw"):
        build.star_invariants(spark, source)


def test_a_failed_publish_leaves_the_old_tables(spark, scratch):
    store = TableStore(spark, scratch)
    key = {"t": ["k"]}
    build.publish_sorted_tables(store, {"t": spark.createDataFrame([(2,), (1,)], "k int")}, key)
    for broken in (spark.createDataFrame([(None,)], "k int"), spark.createDataFrame([([1],)], "k array<int>")):
        with pytest.raises(build.ContractViolation):
            build.publish_sorted_tables(store, {"t": broken}, key)
    assert [r["k"] for r in store.read_in_stored_order("t").orderBy("position").collect()] == [1, 2]


def test_published_mart_is_in_key_order(spark, source):
    rows = build.publish_sorted(spark, source).orderBy("position").collect()
    keys = [(r["product_rank_by_units"], r["product_key"]) for r in rows]
    assert keys == sorted(keys) and [r["position"] for r in rows] == list(range(1, len(rows) + 1))


def test_refresh_adds_landed_rows(spark, source):
    got = counts(build.warehouse_refresh(spark, source))
    assert got["raw_rows"] == got["fact_sales"] == 8
    assert got["dim_customers"] == 5


def test_yearly_layout(spark, source):
    rows = {r["sale_year"]: (r["row_count"], r["revenue"]) for r in build.fact_by_year_layout(spark, source).collect()}
    assert rows == {2020: (1, 20.0), 2021: (4, 141.01), None: (1, 999.0)}


def test_malformed_landed_values_are_listed_and_stored(spark, source):
    listed = [tuple(r) for r in ingest.stage_quarantine(spark, source).collect()]
    assert listed == [(2, "id", "x9")]
    store = store_for(spark, source, "landing")
    assert store.read("quarantined_records").first()["raw_text"] == "8,short"
    assert store.read("raw_sales").count() == 2


def test_delivered_files_reach_the_marts(spark, source):
    got = {r["table_name"]: (r["row_count"], r["revenue"]) for r in build.landing_to_marts(spark, source).collect()}
    assert len(got) == 14
    assert got["raw_sales"] == (2, None) and got["fact_sales"] == (2, 0.0)
    assert got["dim_customers"] == (2, None) and got["report_customer_sales"] == (0, 0.0)


def test_tables_stored_by_other_code_are_built_anew(spark, scratch, monkeypatch):
    golden(spark).write.parquet(f"{scratch}/mock_data.parquet")
    build.ensure_star(spark, scratch)
    store = build.store_for(spark, scratch, "warehouse")
    first = store.published()["fact_sales"].paths
    build.ensure_star(spark, scratch)
    assert store.published()["fact_sales"].paths == first
    monkeypatch.setattr(build, "_code_version", lambda *modules: "changed")
    build.ensure_star(spark, scratch)
    assert store.published()["fact_sales"].paths != first
