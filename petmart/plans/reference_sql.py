"""DuckDB SQL stating what some jobs return, used to test them.

Each ``.sql`` file beside this module reads the input tables as views under
their own names (``mock_data``, ``landing_lines``, ``load_attempts``). A file
whose first line is ``-- on staged sales`` continues ``staged_sales.sql``,
which defines the cleaned and typed rows (``staged``) and the same rows with
their natural keys (``keyed``). ``-- on staged sales with a, b`` also takes
the fragments ``a.sql`` and ``b.sql`` first, e.g. ``product_dimension``,
which add dimension tables such as ``dim_products``.
"""

from __future__ import annotations

from importlib import resources

ON_STAGED = "-- on staged sales"

# Job name -> the file that states its result.
FILES: dict[str, str] = {
    "stage_sales": "stage_sales.sql",
    "natural_keys": "natural_keys.sql",
    "report_time_sales": "monthly_sales_report.sql",
    "late_rows": "late_rows.sql",
    "raw_duplicate_rows": "raw_duplicate_rows.sql",
    "ingest_resume": "files_to_load.sql",
    "dim_products": "dim_products.sql",
    "dim_customers": "dim_customers.sql",
    "dim_stores": "dim_stores.sql",
    "dim_suppliers": "dim_suppliers.sql",
    "dim_sellers": "dim_sellers.sql",
    "report_product_sales": "product_sales_report.sql",
    "report_customer_sales": "customer_sales_report.sql",
    "report_store_sales": "store_sales_report.sql",
    "report_supplier_sales": "supplier_sales_report.sql",
    "seller_sales": "seller_sales.sql",
    "dim_dates": "dim_dates.sql",
    "fact_sales": "fact_sales.sql",
    "product_monthly_sales": "product_monthly_sales.sql",
    "pet_category_sales": "pet_category_sales.sql",
    "category_share_by_month": "category_share_by_month.sql",
    "total_mismatch": "total_mismatch.sql",
    "sales_rollup": "sales_rollup.sql",
    "customer_rfm": "customer_rfm.sql",
    "customer_cohorts": "customer_cohorts.sql",
    "key_conflicts": "key_conflicts.sql",
    "raw_profile": "raw_profile.sql",
    "email_case_variants": "email_case_variants.sql",
    "sales_view": "sales_view.sql",
}


def _text(package: str, file_name: str) -> str:
    return resources.files(package).joinpath(file_name).read_text()


def read_sql(package: str, file_name: str) -> str:
    """A complete query from ``file_name`` in ``package``, with the prelude and fragments it asks for."""
    body = _text(package, file_name)
    if not body.startswith(ON_STAGED):
        return body
    first, _, rest = body.partition("\n")
    parts = [_text(__package__, "staged_sales.sql").rstrip()]
    uses = first[len(ON_STAGED):].strip()
    if uses.startswith("with "):
        parts += [_text(__package__, f"{name.strip()}.sql").rstrip() for name in uses[5:].split(",")]
    return "\n".join(parts + [rest])


def _top(report: str, order: str, cols: str, k: int) -> str:
    return (f"SELECT CAST(ROW_NUMBER() OVER (ORDER BY {order}) AS INTEGER) AS position, {cols}\n"
            f"FROM ({report}) AS report\nORDER BY position\nLIMIT {k}")


def _project(report: str, cols: str, distinct: bool = False) -> str:
    return f"SELECT {'DISTINCT ' if distinct else ''}{cols}\nFROM ({report}) AS report"


def reference_sql() -> dict[str, str]:
    """Job name -> complete DuckDB SQL."""
    out = {name: read_sql(__package__, file_name) for name, file_name in FILES.items()}
    months = out["report_time_sales"]
    out["monthly_trend"] = _project(
        months, "calendar_year, calendar_month, total_revenue, avg_order_amount, revenue_delta")
    out["yearly_trend"] = _project(months, "calendar_year, calendar_year_revenue", distinct=True)
    cents = f"SELECT *, CAST(ROUND(total_revenue * 100) AS HUGEINT) AS rev_c FROM ({months}) AS report"
    out["running_revenue"] = (
        "SELECT calendar_year, calendar_month, total_revenue,\n"
        "       CAST(SUM(rev_c) OVER (PARTITION BY calendar_year ORDER BY month_start) AS DOUBLE) / 100"
        " AS ytd_revenue,\n"
        "       CAST(SUM(rev_c) OVER (ORDER BY month_start) AS DOUBLE) / 100 AS cumulative_revenue\n"
        f"FROM ({cents}) AS m")
    out["moving_average_revenue"] = (
        "SELECT m.month_start, m.total_revenue,\n"
        "       CAST(sign(SUM(w.rev_c)) * ((2 * abs(SUM(w.rev_c)) + 3) // 6) AS DOUBLE) / 100 AS avg_3_months\n"
        f"FROM ({cents}) AS m\n"
        f"JOIN ({cents}) AS w ON w.month_start BETWEEN m.month_start - INTERVAL 2 MONTH AND m.month_start\n"
        "GROUP BY m.month_start, m.total_revenue")
    out["year_over_year"] = (
        "SELECT m.calendar_year, m.calendar_month, m.total_revenue,\n"
        "       CAST(p.rev_c AS DOUBLE) / 100 AS last_year_revenue,\n"
        "       CASE WHEN p.rev_c <> 0 THEN CAST(sign(m.rev_c - p.rev_c) * sign(p.rev_c)\n"
        "            * ((2 * abs(m.rev_c - p.rev_c) * 10000 + abs(p.rev_c)) // (2 * abs(p.rev_c)))"
        " AS DOUBLE) / 100 END AS yoy_pct\n"
        f"FROM ({cents}) AS m\n"
        f"LEFT JOIN ({cents}) AS p\n"
        "  ON p.calendar_year = m.calendar_year - 1 AND p.calendar_month = m.calendar_month")

    products = out["report_product_sales"]
    out["category_revenue"] = _project(products, "product_category, category_revenue", distinct=True)
    out["product_ratings"] = _project(products, "product_key, product_name, avg_rating, total_reviews")
    out["top_products"] = _top(
        products, "product_rank_by_units, total_revenue DESC, product_key",
        "product_key, product_name, product_category, product_brand, total_units_sold, total_revenue, "
        "product_rank_by_units", 10)
    out["top_products_per_category"] = (
        "SELECT product_category, position, product_key, product_name, total_units_sold, total_revenue\n"
        "FROM (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY product_category\n"
        "                 ORDER BY total_units_sold DESC, total_revenue DESC, product_key) AS INTEGER) AS position\n"
        f"      FROM ({products}) AS report) AS ranked\n"
        "WHERE position <= 3")
    pairs = f"SELECT * FROM ({products}) AS report WHERE avg_rating IS NOT NULL AND total_units_sold IS NOT NULL"
    correlation = (
        "SELECT CASE WHEN COUNT(*) < 2 OR var_pop(avg_rating) = 0 OR var_pop(total_units_sold) = 0 THEN 0.0\n"
        "            ELSE ROUND(corr(avg_rating, total_units_sold), 6) END AS rating_sales_correlation,\n"
        "       COUNT(*) AS products_used\n"
        f"FROM ({pairs}) AS pairs")
    out["rating_sales_correlation"] = correlation
    quality = (
        "SELECT product_key, product_name, product_category, product_brand, avg_rating, total_reviews,\n"
        "       total_units_sold, total_revenue,\n"
        "       CAST(DENSE_RANK() OVER (ORDER BY avg_rating DESC NULLS LAST, total_units_sold DESC) AS INTEGER)"
        " AS rating_rank_desc,\n"
        "       CAST(DENSE_RANK() OVER (ORDER BY avg_rating ASC NULLS FIRST, total_units_sold DESC) AS INTEGER)"
        " AS rating_rank_asc,\n"
        "       CAST(DENSE_RANK() OVER (ORDER BY total_reviews DESC NULLS LAST, total_units_sold DESC) AS INTEGER)"
        " AS reviews_rank,\n"
        "       (SELECT rating_sales_correlation FROM (" + correlation + ")) AS rating_sales_correlation\n"
        f"FROM ({products}) AS report")
    out["report_product_quality"] = quality
    rated = f"SELECT * FROM ({quality}) AS q WHERE avg_rating IS NOT NULL"
    out["rating_extremes"] = (
        "SELECT side, position, product_key, product_name, avg_rating, total_units_sold FROM (\n"
        "  SELECT 'best' AS side, CAST(ROW_NUMBER() OVER (ORDER BY avg_rating DESC, total_units_sold DESC,"
        " product_key) AS INTEGER) AS position, *\n"
        f"  FROM ({rated}) AS r\n"
        "  UNION ALL BY NAME\n"
        "  SELECT 'worst' AS side, CAST(ROW_NUMBER() OVER (ORDER BY avg_rating ASC, total_units_sold DESC,"
        " product_key) AS INTEGER) AS position, *\n"
        f"  FROM ({rated}) AS r) AS sides\n"
        "WHERE position <= 10")
    out["most_reviewed"] = _top(
        f"SELECT * FROM ({quality}) AS q WHERE total_reviews IS NOT NULL",
        "total_reviews DESC, total_units_sold DESC, product_key",
        "product_key, product_name, total_reviews, total_units_sold, reviews_rank", 10)

    customers = out["report_customer_sales"]
    out["top_customers"] = _top(
        customers, "customer_rank_by_spend, customer_key",
        "customer_key, customer_full_name, customer_country, total_spent, avg_check, customer_rank_by_spend", 10)
    out["customer_avg_check"] = _project(customers, "customer_key, customer_full_name, avg_check")
    out["customers_by_country"] = _project(customers, "customer_country, country_customer_count", distinct=True)

    stores = out["report_store_sales"]
    out["top_stores"] = _top(
        stores, "store_rank_by_revenue, store_key",
        "store_key, store_name, store_city, store_country, total_revenue, total_orders, avg_check, "
        "store_rank_by_revenue", 5)
    out["sales_by_city"] = _project(stores, "store_city, store_country, city_country_revenue", distinct=True)
    out["store_avg_check"] = _project(stores, "store_key, store_name, avg_check")

    suppliers = out["report_supplier_sales"]
    out["top_suppliers"] = _top(
        suppliers, "supplier_rank_by_revenue, supplier_key",
        "supplier_key, supplier_name, supplier_country, total_revenue, total_units_sold, total_orders, "
        "avg_product_price, supplier_rank_by_revenue", 5)
    out["sales_by_supplier_country"] = _project(
        suppliers, "supplier_country, supplier_country_revenue", distinct=True)
    out["supplier_avg_price"] = _project(suppliers, "supplier_key, avg_product_price")
    return out
