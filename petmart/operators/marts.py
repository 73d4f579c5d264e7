"""The six report marts.

Every mart aggregates the dated fact by its entity key first and then joins
the few dimension attributes it shows, instead of joining the wide star and
grouping by strings: the shuffle then carries one small row per key and
task, and a hot product or customer is folded by the partial aggregate
before it moves. This is valid because every fact key resolves to its
dimension and undated rows are filtered out first.

Money is summed exactly as decimals, ranks compare the rounded values, and
the outputs are doubles. Each aggregated base is checkpointed once so the
ranks and subtotals read it back instead of re-aggregating the fact.

All six follow from a few sums per key (``SALES_TOTALS``) and the dimensions.
Stored sums can take the place of the fact, and the sums of new sales can be
added to them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petmart.functions.money import money_sum, out, pct_change, round_money, round_ratio, to_fine
from petmart.model import SUM_TYPE
from petmart.operators.keys import asc, dense_rank, desc
from petmart.operators.metrics import correlation_row, with_group_total
from petmart.operators.star import Star
from petmart.session import checkpoint_dir


#: Sums of the dated sales that the marts are made from, and the keys of each.
SALES_TOTALS: dict[str, tuple[str, ...]] = {
    "product_totals": ("product_key",),
    "customer_totals": ("customer_key",),
    "month_totals": ("month_start",),
    "store_totals": ("store_key",),
    "supplier_totals": ("supplier_key",),
    "supplier_product_totals": ("supplier_key", "product_key"),
}


def sales_totals(star: Star, name: str) -> DataFrame:
    """Revenue, units and orders of the dated sales per key of ``name``."""
    sales = star.dated_fact().withColumn("month_start", F.trunc("sale_date", "month"))
    return sales.groupBy(*SALES_TOTALS[name]).agg(
        money_sum("sale_total_price").alias("_revenue"),
        F.sum("sale_quantity").cast("bigint").alias("total_units_sold"),
        F.count(F.lit(1)).alias("total_orders"))


def add_totals(name: str, earlier: DataFrame, new: DataFrame) -> DataFrame:
    """The totals ``name`` of two sets of sales taken together."""
    return earlier.unionByName(new).groupBy(*SALES_TOTALS[name]).agg(
        F.sum("_revenue").cast(SUM_TYPE).alias("_revenue"),
        F.sum("total_units_sold").alias("total_units_sold"),
        F.sum("total_orders").alias("total_orders"))


def _totals(star: Star, stored: Mapping[str, DataFrame] | None, name: str) -> DataFrame:
    return sales_totals(star, name) if stored is None else stored[name]


def _materialise(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def report_product_sales(star: Star, stored: Mapping[str, DataFrame] | None = None) -> DataFrame:
    totals = _totals(star, stored, "product_totals")
    base = totals.join(star.dim_products.select(
        "product_key", "product_name", "product_category", "product_brand", "product_color",
        "product_size", "product_rating", "product_reviews"), "product_key")
    base = base.select(
        "product_key", "product_name", "product_category", "product_brand", "product_color",
        "product_size", "_revenue", "total_units_sold", "total_orders",
        # Every row of a product carries its dimension rating, so the row mean is that rating.
        F.round("product_rating", 2).alias("avg_rating"),
        F.col("product_reviews").cast("bigint").alias("total_reviews"))
    base = _materialise(base)
    base = with_group_total(base, ["product_category"], F.sum("_revenue"), "_category_revenue")
    base = base.withColumn("total_revenue", out("_revenue"))
    ranked = dense_rank(base, [desc("total_units_sold"), desc("total_revenue")], "product_rank_by_units")
    return ranked.select(
        "product_key", "product_name", "product_category", "product_brand", "product_color",
        "product_size", "total_revenue", "total_units_sold", "total_orders", "avg_rating",
        "total_reviews", out(round_money("_category_revenue")).alias("category_revenue"),
        "product_rank_by_units")


def report_customer_sales(star: Star, stored: Mapping[str, DataFrame] | None = None) -> DataFrame:
    totals = _totals(star, stored, "customer_totals")
    base = totals.join(star.dim_customers.select("customer_key", "customer_full_name", "customer_country"),
                       "customer_key")
    base = _materialise(base.select(
        "customer_key", "customer_full_name", "customer_country",
        out("_revenue").alias("total_spent"), "total_orders",
        out(round_ratio("_revenue", "total_orders")).alias("avg_check")))
    base = with_group_total(base, ["customer_country"], F.count(F.lit(1)), "country_customer_count")
    ranked = dense_rank(base, [desc("total_spent"), desc("total_orders")], "customer_rank_by_spend")
    return ranked.select("customer_key", "customer_full_name", "customer_country", "total_spent",
                         "total_orders", "avg_check", "country_customer_count", "customer_rank_by_spend")


def report_time_sales(star: Star, stored: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Revenue per month with change from the previous month that had sales.

    The month series holds one row per calendar month with sales, a number
    bounded by the calendar span rather than the data volume, so its
    ordered windows are cheap.
    """
    months = _totals(star, stored, "month_totals")
    series = Window.orderBy("month_start")
    year = Window.partitionBy("calendar_year")
    months = (months
              .withColumn("calendar_year", F.year("month_start"))
              .withColumn("calendar_month", F.month("month_start"))
              .withColumn("_previous", F.lag("_revenue").over(series))
              .withColumn("_year_revenue", F.sum("_revenue").over(year)))
    return months.select(
        "calendar_year", "calendar_month", "month_start",
        out("_revenue").alias("total_revenue"), "total_orders",
        out(round_ratio("_revenue", "total_orders")).alias("avg_order_amount"),
        out("_previous").alias("previous_month_revenue"),
        out(round_money(F.col("_revenue") - F.coalesce(F.col("_previous"), F.lit(0)))).alias("revenue_delta"),
        out(pct_change("_revenue", "_previous")).alias("revenue_delta_pct"),
        out(round_money("_year_revenue")).alias("calendar_year_revenue"))


def report_store_sales(star: Star, stored: Mapping[str, DataFrame] | None = None) -> DataFrame:
    totals = _totals(star, stored, "store_totals")
    base = totals.join(star.dim_stores.select("store_key", "store_name", "store_city", "store_country"),
                       "store_key")
    base = _materialise(base.select(
        "store_key", "store_name", "store_city", "store_country", "_revenue", "total_orders",
        out(round_ratio("_revenue", "total_orders")).alias("avg_check")))
    base = with_group_total(base, ["store_city", "store_country"], F.sum("_revenue"), "_city_revenue")
    base = base.withColumn("total_revenue", out("_revenue"))
    ranked = dense_rank(base, [desc("total_revenue"), desc("total_orders")], "store_rank_by_revenue")
    return ranked.select("store_key", "store_name", "store_city", "store_country", "total_revenue",
                         "total_orders", "avg_check",
                         out(round_money("_city_revenue")).alias("city_country_revenue"),
                         "store_rank_by_revenue")


def supplier_avg_price(star: Star, stored: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Mean dimension price of the distinct products each supplier sold (volume does not weight it)."""
    pairs = _totals(star, stored, "supplier_product_totals").select("supplier_key", "product_key")
    priced = pairs.join(star.dim_products.select("product_key", "product_price"), "product_key")
    return priced.groupBy("supplier_key").agg(
        out(round_ratio(F.sum(to_fine("product_price")), F.count("product_price"))).alias("avg_product_price"))


def report_supplier_sales(star: Star, stored: Mapping[str, DataFrame] | None = None) -> DataFrame:
    totals = _totals(star, stored, "supplier_totals")
    base = (totals
            .join(star.dim_suppliers.select("supplier_key", "supplier_name", "supplier_country"), "supplier_key")
            .join(supplier_avg_price(star, stored), "supplier_key", "left"))
    base = _materialise(base.select(
        "supplier_key", "supplier_name", "supplier_country", "_revenue", "total_units_sold",
        "total_orders", "avg_product_price"))
    base = with_group_total(base, ["supplier_country"], F.sum("_revenue"), "_country_revenue")
    base = base.withColumn("total_revenue", out("_revenue"))
    ranked = dense_rank(base, [desc("total_revenue"), desc("total_orders")], "supplier_rank_by_revenue")
    return ranked.select("supplier_key", "supplier_name", "supplier_country", "total_revenue",
                         "total_units_sold", "total_orders", "avg_product_price",
                         out(round_money("_country_revenue")).alias("supplier_country_revenue"),
                         "supplier_rank_by_revenue")


def rating_sales_correlation(product_sales: DataFrame) -> DataFrame:
    return correlation_row(product_sales, "avg_rating", "total_units_sold")


def report_product_quality(product_sales: DataFrame) -> DataFrame:
    """Rating and review ranks per product plus one correlation repeated on every row.

    The correlation is a one-row aggregate attached by a broadcast cross join,
    so it never passes through the driver.
    """
    base = _materialise(product_sales.select(
        "product_key", "product_name", "product_category", "product_brand", "avg_rating",
        "total_reviews", "total_units_sold", "total_revenue"))
    ranked = dense_rank(base, [desc("avg_rating", nulls_first=False), desc("total_units_sold")],
                        "rating_rank_desc")
    ranked = dense_rank(ranked, [asc("avg_rating", nulls_first=True), desc("total_units_sold")],
                        "rating_rank_asc", base)
    ranked = dense_rank(ranked, [desc("total_reviews", nulls_first=False), desc("total_units_sold")],
                        "reviews_rank", base)
    corr = rating_sales_correlation(base).select("rating_sales_correlation")
    return ranked.crossJoin(F.broadcast(corr)).select(
        "product_key", "product_name", "product_category", "product_brand", "avg_rating",
        "total_reviews", "total_units_sold", "total_revenue", "rating_rank_desc", "rating_rank_asc",
        "reviews_rank", "rating_sales_correlation")


# Sort keys the marts are published in.
MART_SORT_KEYS: dict[str, tuple[str, ...]] = {
    "report_product_sales": ("product_rank_by_units", "product_key"),
    "report_customer_sales": ("customer_rank_by_spend", "customer_key"),
    "report_time_sales": ("calendar_year", "calendar_month"),
    "report_store_sales": ("store_rank_by_revenue", "store_key"),
    "report_supplier_sales": ("supplier_rank_by_revenue", "supplier_key"),
    "report_product_quality": ("rating_rank_desc", "product_key"),
}


def build_marts(star: Star, stored: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The six marts; with all ``SALES_TOTALS`` given as ``stored``, the fact is not read."""
    product_sales = report_product_sales(star, stored)
    return {
        "report_product_sales": product_sales,
        "report_customer_sales": report_customer_sales(star, stored),
        "report_time_sales": report_time_sales(star, stored),
        "report_store_sales": report_store_sales(star, stored),
        "report_supplier_sales": report_supplier_sales(star, stored),
        "report_product_quality": report_product_quality(product_sales),
    }
