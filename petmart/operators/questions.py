"""Questions answered from the marts: top-k lists, subtotal lookups and series.

Top-k cuts sort by the rank and then the entity key, so the cut is
repeatable; Spark plans ``orderBy().limit(k)`` as a per-task top-k followed
by a merge of k rows per task, so no step sorts the whole mart. Positions
are numbered over the k kept rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, cols: Sequence[str]) -> DataFrame:
    """The first ``k`` rows under ``order`` with ``position`` = 1..k."""
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *cols)


def top_products(product_sales: DataFrame, k: int = 10) -> DataFrame:
    return top_k(product_sales,
                 [F.col("product_rank_by_units").asc(), F.col("total_revenue").desc(), F.col("product_key").asc()],
                 k, ["product_key", "product_name", "product_category", "product_brand",
                     "total_units_sold", "total_revenue", "product_rank_by_units"])


def top_customers(customer_sales: DataFrame, k: int = 10) -> DataFrame:
    return top_k(customer_sales, [F.col("customer_rank_by_spend").asc(), F.col("customer_key").asc()],
                 k, ["customer_key", "customer_full_name", "customer_country", "total_spent",
                     "avg_check", "customer_rank_by_spend"])


def top_stores(store_sales: DataFrame, k: int = 5) -> DataFrame:
    return top_k(store_sales, [F.col("store_rank_by_revenue").asc(), F.col("store_key").asc()],
                 k, ["store_key", "store_name", "store_city", "store_country", "total_revenue",
                     "total_orders", "avg_check", "store_rank_by_revenue"])


def top_suppliers(supplier_sales: DataFrame, k: int = 5) -> DataFrame:
    return top_k(supplier_sales, [F.col("supplier_rank_by_revenue").asc(), F.col("supplier_key").asc()],
                 k, ["supplier_key", "supplier_name", "supplier_country", "total_revenue",
                     "total_units_sold", "total_orders", "avg_product_price", "supplier_rank_by_revenue"])


def monthly_trend(time_sales: DataFrame) -> DataFrame:
    return (time_sales.select("calendar_year", "calendar_month", "total_revenue", "avg_order_amount",
                              "revenue_delta")
            .orderBy("calendar_year", "calendar_month"))


def category_revenue(product_sales: DataFrame) -> DataFrame:
    return product_sales.select("product_category", "category_revenue").distinct()


def product_ratings(product_sales: DataFrame) -> DataFrame:
    return product_sales.select("product_key", "product_name", "avg_rating", "total_reviews")


def customers_by_country(customer_sales: DataFrame) -> DataFrame:
    return customer_sales.select("customer_country", "country_customer_count").distinct()


def customer_avg_check(customer_sales: DataFrame) -> DataFrame:
    return customer_sales.select("customer_key", "customer_full_name", "avg_check")


def yearly_trend(time_sales: DataFrame) -> DataFrame:
    return time_sales.select("calendar_year", "calendar_year_revenue").distinct()


def sales_by_city(store_sales: DataFrame) -> DataFrame:
    return store_sales.select("store_city", "store_country", "city_country_revenue").distinct()


def store_avg_check(store_sales: DataFrame) -> DataFrame:
    return store_sales.select("store_key", "store_name", "avg_check")


def sales_by_supplier_country(supplier_sales: DataFrame) -> DataFrame:
    return supplier_sales.select("supplier_country", "supplier_country_revenue").distinct()


def rating_extremes(product_quality: DataFrame, k: int = 10) -> DataFrame:
    """The k best and k worst rated products; unrated products are left out."""
    rated = product_quality.where(F.col("avg_rating").isNotNull())
    cols = ["product_key", "product_name", "avg_rating", "total_units_sold"]
    best = top_k(rated, [F.col("avg_rating").desc(), F.col("total_units_sold").desc(),
                         F.col("product_key").asc()], k, cols)
    worst = top_k(rated, [F.col("avg_rating").asc(), F.col("total_units_sold").desc(),
                          F.col("product_key").asc()], k, cols)
    return (best.select(F.lit("best").alias("side"), "*")
            .unionByName(worst.select(F.lit("worst").alias("side"), "*")))


def most_reviewed(product_quality: DataFrame, k: int = 10) -> DataFrame:
    reviewed = product_quality.where(F.col("total_reviews").isNotNull())
    return top_k(reviewed, [F.col("total_reviews").desc(), F.col("total_units_sold").desc(),
                            F.col("product_key").asc()],
                 k, ["product_key", "product_name", "total_reviews", "total_units_sold", "reviews_rank"])


def top_products_per_category(product_sales: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling products of each category (NULL category is a group).

    A row_number filter over a per-category window: Spark plans it with a
    partial group limit before the shuffle, so each task sends at most k rows
    per category and a hot category never moves its whole group.
    """
    w = Window.partitionBy("product_category").orderBy(
        F.col("total_units_sold").desc(), F.col("total_revenue").desc(), F.col("product_key").asc())
    return (product_sales.select("product_category", "product_key", "product_name", "total_units_sold",
                                 "total_revenue", F.row_number().over(w).alias("position"))
            .where(F.col("position") <= k)
            .select("product_category", "position", "product_key", "product_name", "total_units_sold",
                    "total_revenue"))
