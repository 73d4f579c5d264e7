"""What the plans of the wide steps parse and send: each value once, and no more than the step needs."""

import os
import re
import threading

import pytest
from pyspark.sql import functions as F

from petmart.model import RAW_KIND, ROW_ID, STAGED_SPEC, TEXT
from petmart.operators import graph, quality, star
from petmart.operators.keys import add_natural_keys
from petmart.operators.staging import stage
from petmart.plans import build
from petmart.sinks.store import TableStore
from petmart.sources import landing

from tests.rows import raw_rows


@pytest.fixture()
def raw(spark):
    """Three made-up sales; the last is a copy of the first."""
    sale = {"id": "1", "sale_date": "02/3/2021", "product_price": "1.5", "sale_quantity": "2"}
    return raw_rows(spark, [{**sale, "source_row_id": i, "customer_email": email}
                            for i, email in enumerate((" a@x.test ", "b@x.test", " a@x.test "), 1)])


def plan_of(spark, df):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        return df._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")


def test_staging_parses_each_value_once(spark, raw):
    typed = sum(kind != TEXT for _, _, kind in STAGED_SPEC)
    assert plan_of(spark, stage(raw)).count("RLIKE") == typed
    first = stage(raw).orderBy(ROW_ID).first()
    assert (first["customer_email"], str(first["sale_date"]), first["product_price"]) == ("a@x.test", "2021-02-03", 1.5)


@pytest.mark.parametrize("column, value", [("product_price", "1e999"), ("sale_quantity", "3000000000"),
                                           ("sale_date", "2/30/2021"), ("sale_date", "13/1/2021")])
def test_staging_refuses_values_beyond_their_type(spark, raw, column, value):
    broken = raw.withColumn(column, F.lit(value))
    assert {r[column] for r in stage(broken, strict=False).collect()} == {None}
    with pytest.raises(Exception, match=f"malformed {RAW_KIND[column]} in {column}"):
        stage(broken).collect()


def test_the_largest_dimensions_are_joined_last(spark, raw):
    keyed = add_natural_keys(stage(raw))
    fact = star.fact_sales(keyed, {entity: build(keyed) for entity, build in star.DIMENSIONS.items()})
    joined = re.findall(r"Join LeftOuter, \((\w+)_nk#", plan_of(spark, fact))
    assert joined[:2] == ["customer", "product"]  # the plan is printed from its last step


def test_only_digests_travel_to_be_numbered(spark, raw):
    keyed = add_natural_keys(stage(raw))
    below_window = plan_of(spark, star.dim_customers(keyed)).split("Window [row_number()")[1]
    assert "min_by" not in next(line for line in below_window.split("\n") if "Aggregate [" in line)
    members = {r["customer_nk"]: r["customer_key"] for r in star.dim_customers(keyed).collect()}
    keys = sorted(r["customer_nk"] for r in keyed.select("customer_nk").distinct().collect())
    assert members == {nk: number for number, nk in enumerate(keys, 1)}


def test_sales_travel_by_digests_while_members_are_looked_up(spark, raw):
    keyed = add_natural_keys(stage(raw))
    dims = {entity: build(keyed).checkpoint() for entity, build in star.DIMENSIONS.items()}
    fact = star.fact_sales(keyed, dims)
    assert plan_of(spark, fact.select("customer_key")).count("unhex(customer_nk") == 2  # on both sides
    assert [r["customer_key"] is not None for r in fact.collect()] == [True] * 3


def test_stored_tables_are_packed_tightly(spark, scratch, raw):
    path = TableStore(spark, scratch).write("sales", raw)
    assert all(name.endswith(".zstd.parquet") for name in os.listdir(path) if name.startswith("part-"))


def test_spaces_are_trimmed_without_a_set_of_characters(spark, raw):
    trimmed = stage(raw.withColumn("customer_email", F.lit(" \ta b\u00a0  ")))
    assert "BOTH" not in plan_of(spark, trimmed)
    assert {r["customer_email"] for r in trimmed.collect()} == {"\ta b\u00a0"}


def test_conflicts_are_grouped_by_digests(spark, raw):
    conflicts = quality.key_conflicts(add_natural_keys(stage(raw)))
    assert len(re.findall(r"Aggregate \[unhex\(|Aggregate \[_groupingexpression", plan_of(spark, conflicts))) == 4
    found = {(r["entity"], r["attribute"]): (r["keys_total"], r["keys_with_conflict"]) for r in conflicts.collect()}
    assert found["customer", "customer_age"] == (2, 0)


def test_customers_are_linked_by_digests(spark, raw, monkeypatch):
    seen = []
    search = graph.connected_components
    monkeypatch.setattr(graph, "connected_components", lambda links, nodes: seen.extend(links.dtypes) or search(links, nodes))
    keyed = add_natural_keys(stage(raw.withColumn("sale_customer_id", F.lit(" 7 ")), keep=["sale_customer_id"]))
    keys = sorted(r["customer_nk"] for r in keyed.select("customer_nk").distinct().collect())
    assert sorted(map(tuple, graph.identity_clusters(keyed).collect())) == [(nk, keys[0], 2) for nk in keys]
    assert seen == [("src", "binary"), ("dst", "binary")]


def test_profile_parses_distinct_values_only(spark, raw):
    before_grouping = plan_of(spark, quality.raw_profile(raw)).split("Aggregate [column_name")[-1].split("\n", 1)[1]
    assert "RLIKE" not in before_grouping
    profile = {r["column_name"]: r for r in quality.raw_profile(raw.withColumn("sale_quantity", raw["customer_email"])).collect()}
    assert profile["sale_quantity"]["invalid_count"] == 3 and profile["sale_date"]["invalid_count"] == 0


def test_copies_are_found_without_sending_whole_rows(spark, raw):
    copies = quality.raw_duplicate_rows(raw)
    assert "Join" not in plan_of(spark, copies)
    assert [tuple(r) for r in copies.collect()] == [(1, 2, [1, 3])]


def test_components_are_searched_on_numbers(spark, monkeypatch):
    seen = []
    search = graph._smallest_reachable
    monkeypatch.setattr(graph, "_smallest_reachable", lambda both, labels: seen.extend(both.dtypes) or search(both, labels))
    edges = spark.createDataFrame([("b", "é"), ("é", "b"), ("b", "é"), ("é", "a"), ("z", "z"), (None, "q")], "src string, dst string")
    nodes = spark.createDataFrame([("z",)], "node string")
    assert {tuple(r) for r in graph.connected_components(edges, nodes).collect()} == {("a", "a"), ("b", "a"), ("é", "a"), ("z", "z")}
    assert seen == [("src", "bigint"), ("dst", "bigint")]


def test_delivered_lines_are_sent_once_by_blocks(spark):
    lines = spark.createDataFrame([], "file_name string, arrived_at timestamp, line_no long, line string")
    plan = landing.parsed_records(lines)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\([^)]*line_no", plan)
    assert re.search(r"Exchange hashpartitioning\(file_name#\d+, arrived_at#\d+, _block#\d+L, \d+\), REPARTITION_BY_COL", plan)


def test_dimensions_are_written_side_by_side(spark, scratch, raw, monkeypatch):
    together, write = threading.Barrier(6, timeout=60), TableStore.write

    def write_when_all_have_begun(store, name, *args, **options):
        if name.startswith("dim_"):
            together.wait()
        return write(store, name, *args, **options)

    monkeypatch.setattr(TableStore, "write", write_when_all_have_begun)
    store = TableStore(spark, scratch)
    build.write_star(store, add_natural_keys(stage(raw)))
    assert {name: table.count() for name, table in build.published_star(store).tables().items()} == {
        "dim_customers": 2, "dim_sellers": 1, "dim_suppliers": 1, "dim_stores": 1, "dim_products": 1, "dim_dates": 1, "fact_sales": 3}
