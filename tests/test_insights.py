"""Approximate, graph and sampling jobs against brute-force answers over the test tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from petmart.operators import estimates, graph
from petmart.operators import star as star_ops
from petmart.plans import insights, warehouse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(request, data_root):
    # "odd" is a small copy of the tables with NULLs, repeated rows and repeated keys.
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.fixture(scope="module")
def view(spark, sf_dir):
    return star_ops.sales_view(warehouse.star_from_source(spark, sf_dir)).cache()


def test_distinct_customers_within_bound(spark, sf_dir, view):
    exact = {r[0]: r[1] for r in view.groupBy("month_start").agg(F.countDistinct("customer_key")).collect()}
    got = {r["month_start"]: r["approx_customers"]
           for r in insights.approx_customers_by_month(spark, sf_dir).collect()}
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        if n < 100:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.05 * n


def test_quantiles_within_rank_bound(spark, sf_dir, view):
    values = view.select("product_category", F.col("sale_total_price").cast("double").alias("v")).toPandas()
    got = insights.approx_sale_quantiles(spark, sf_dir).collect()
    assert len(got) == values["product_category"].nunique(dropna=False)
    for r in got:
        cat = r["product_category"]
        vs = sorted(values[values["product_category"].isna()]["v"] if cat is None
                    else values[values["product_category"] == cat]["v"])
        n = len(vs)
        assert r["rows"] == n
        slack = max(1, 0.01 * n)
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vs) if v == est]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_heavy_products_found(spark, sf_dir):
    keyed = warehouse.keyed_sales(spark, sf_dir)
    units = {r[0]: r[1] for r in keyed.groupBy("product_nk").agg(
        F.sum(F.coalesce(F.col("sale_quantity"), F.lit(0)))).collect()}
    total = sum(units.values())
    got = {r["product_nk"]: r["approx_units"] for r in insights.approx_top_products(spark, sf_dir).collect()}
    for nk, u in units.items():
        if u >= 0.01 * total:
            assert nk in got
        if u < 0.005 * total:
            assert nk not in got
    for nk, est in got.items():
        assert abs(est - units[nk]) <= 0.001 * total


def test_heavy_hitters_with_few_counters_keep_the_bound(spark):
    # 30 products, one holding about a third of all units; 19 counters per partition, so
    # estimates undercount by at most total / 20 and products under 15% are not reported.
    rows = [("hot", 10)] * 50 + [(f"p{i}", 1 + i % 3) for i in range(29) for _ in range(20)]
    keyed = spark.createDataFrame(rows, "product_nk string, sale_quantity int").repartition(4)
    total = sum(u for _, u in rows)
    got = {r[0]: r[1] for r in estimates.approx_top_products(keyed, share=0.2, counters=19).collect()}
    assert set(got) == {"hot"}
    assert 500 - total / 20 <= got["hot"] <= 500


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def customer_groups(uf, customers):
    members = {}
    for c in customers:
        members.setdefault(uf.find(("c", c)), []).append(c)
    return {c: (min(m), len(m)) for m in members.values() for c in m}


def test_customer_product_components_match_union_find(spark, sf_dir):
    pairs = warehouse.keyed_sales(spark, sf_dir).select("customer_nk", "product_nk").distinct().collect()
    uf = UnionFind()
    for c, p in pairs:
        uf.union(("c", c), ("p", p))
    expected = customer_groups(uf, {c for c, _ in pairs})
    got = {r[0]: (r[1], r[2]) for r in insights.customer_product_components(spark, sf_dir).collect()}
    assert got == expected


def test_identity_clusters_match_union_find(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/mock_data.parquet").select("source_row_id", "sale_customer_id")
    keyed = warehouse.keyed_sales(spark, sf_dir).select("source_row_id", "customer_nk", "customer_email")
    rows = keyed.join(raw, "source_row_id").collect()
    uf = UnionFind()
    for r in rows:
        uf.find(("c", r["customer_nk"]))
        email = (r["customer_email"] or "").lower()
        if email:
            uf.union(("c", r["customer_nk"]), ("e", email))
        sid = (r["sale_customer_id"] or "").strip(" ")
        if sid:
            uf.union(("c", r["customer_nk"]), ("s", sid))
    expected = customer_groups(uf, {r["customer_nk"] for r in rows})
    got = {r[0]: (r[1], r[2]) for r in insights.identity_clusters(spark, sf_dir).collect()}
    assert got == expected


def test_components_on_a_long_chain(spark):
    # A path of 200 nodes settles in a few rounds and names its smallest node.
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(199)], "src string, dst string")
    nodes = spark.createDataFrame([("lonely",)], "node string")
    comps = {r[0]: r[1] for r in graph.connected_components(edges, nodes).collect()}
    assert len(comps) == 201
    assert {v for k, v in comps.items() if k != "lonely"} == {"n000"}
    assert comps["lonely"] == "lonely"


def test_components_on_a_long_chain_with_falling_ids(spark):
    # Smaller labels must travel along whole chains, not one hop a round.
    edges = spark.createDataFrame([(f"n{1000 - i:04d}", f"n{999 - i:04d}") for i in range(1000)],
                                  "src string, dst string")
    comps = graph.connected_components(edges).collect()
    assert len(comps) == 1001
    assert {r["component"] for r in comps} == {"n0000"}


def test_full_sample_is_exact(spark, sf_dir):
    star = warehouse.star_from_source(spark, sf_dir)
    got = estimates.sampled_category_revenue(star.dated_fact(), star.dim_products, fraction=1.0).collect()
    view = star_ops.sales_view(star)
    exact = {r[0]: r[1] for r in view.groupBy("product_category").agg(
        F.round(F.sum(F.col("sale_total_price").cast("decimal(18,2)")), 2).cast("double")).collect()}
    assert {r["product_category"]: r["estimated_revenue"] for r in got} == exact
    assert all(r["ci_low"] == r["ci_high"] == r["estimated_revenue"] for r in got)
