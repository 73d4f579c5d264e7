"""The six-sale golden case, with values worked out by hand."""

import pytest

from petmart.operators import marts
from petmart.operators.keys import add_natural_keys
from petmart.operators.staging import stage
from petmart.operators.star import build_star
from tests.rows import golden


@pytest.fixture(scope="module")
def star(spark):
    return build_star(add_natural_keys(stage(golden(spark))))


def by(rows, key):
    return {r[key]: r for r in rows}


def test_star_sizes(star):
    sizes = {name: df.count() for name, df in star.tables().items()}
    assert sizes == {"dim_customers": 3, "dim_sellers": 1, "dim_suppliers": 3, "dim_stores": 3,
                     "dim_products": 4, "dim_dates": 5, "fact_sales": 6}


def test_dimension_merges(star):
    customers = by(star.dim_customers.collect(), "customer_full_name")
    assert customers["Ann Lee"]["customer_country"] == "FR"
    products = by(star.dim_products.collect(), "product_name")
    assert products["Ball"]["product_color"] == "red"
    seed = products["Seed"]
    assert (seed["product_price"], seed["product_rating"], seed["product_reviews"]) == (10.0, 1.5, 7)
    assert products["Kibble"]["product_price"] is None
    assert sorted(r["product_key"] for r in products.values()) == [1, 2, 3, 4]


def test_product_marts(star):
    m1 = marts.report_product_sales(star)
    rows = by(m1.collect(), "product_name")
    assert (rows["Seed"]["total_revenue"], rows["Seed"]["total_units_sold"], rows["Seed"]["total_orders"]) == (1.01, 1, 1)
    assert (rows["Kibble"]["total_revenue"], rows["Kibble"]["total_units_sold"], rows["Kibble"]["avg_rating"]) == (0.0, 0, None)
    assert (rows["Ball"]["total_revenue"], rows["Ball"]["avg_rating"], rows["Ball"]["total_reviews"]) == (80.0, 4.5, 30)
    assert {n: r["category_revenue"] for n, r in rows.items()} == {"Seed": 1.01, "Kibble": 1.01, "Ball": 160.0, "Rope": 160.0}
    assert {n: r["product_rank_by_units"] for n, r in rows.items()} == {"Seed": 2, "Kibble": 3, "Ball": 1, "Rope": 1}
    q = by(marts.report_product_quality(m1).collect(), "product_name")
    assert {n: (r["rating_rank_desc"], r["rating_rank_asc"], r["reviews_rank"]) for n, r in q.items()} == {
        "Seed": (3, 2, 3), "Kibble": (4, 1, 4), "Ball": (1, 4, 2), "Rope": (2, 3, 1)}
    assert {r["rating_sales_correlation"] for r in q.values()} == {0.866025}


def test_customer_mart(star):
    rows = by(marts.report_customer_sales(star).collect(), "customer_full_name")
    got = {n: (r["total_spent"], r["total_orders"], r["avg_check"], r["country_customer_count"],
               r["customer_rank_by_spend"]) for n, r in rows.items()}
    assert got == {"Ann Lee": (80.0, 2, 40.0, 2, 1), "Bob Kim": (80.0, 1, 80.0, 2, 2), "Cy": (1.01, 2, 0.51, 1, 3)}


def test_time_mart(star):
    rows = sorted(marts.report_time_sales(star).collect(), key=lambda r: r["month_start"])
    got = [(r["calendar_year"], r["calendar_month"], r["total_revenue"], r["total_orders"], r["avg_order_amount"],
            r["previous_month_revenue"], r["revenue_delta"], r["revenue_delta_pct"], r["calendar_year_revenue"])
           for r in rows]
    assert got == [(2020, 12, 20.0, 1, 20.0, None, 20.0, None, 20.0),
                   (2021, 1, 140.0, 2, 70.0, 20.0, 120.0, 600.0, 141.01),
                   (2021, 3, 0.0, 1, 0.0, 140.0, -140.0, -100.0, 141.01),
                   (2021, 4, 1.01, 1, 1.01, 0.0, 1.01, None, 141.01)]


def test_store_mart(star):
    rows = by(marts.report_store_sales(star).collect(), "store_name")
    got = {n: (r["total_revenue"], r["total_orders"], r["avg_check"], r["city_country_revenue"],
               r["store_rank_by_revenue"]) for n, r in rows.items()}
    assert got == {"North": (100.0, 2, 50.0, 160.0, 1), "South": (60.0, 1, 60.0, 160.0, 2),
                   "West": (1.01, 2, 0.51, 1.01, 3)}


def test_supplier_mart(star):
    rows = by(marts.report_supplier_sales(star).collect(), "supplier_name")
    got = {n: (r["total_revenue"], r["total_units_sold"], r["total_orders"], r["avg_product_price"],
               r["supplier_country_revenue"], r["supplier_rank_by_revenue"]) for n, r in rows.items()}
    assert got == {"Alder": (160.0, 10, 3, 10.0, 161.01, 1), "Birch": (1.01, 1, 2, 10.0, 161.01, 2)}
