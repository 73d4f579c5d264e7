"""Approximate, graph and model queries over the raw sales of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.functions.keys import empty_key
from petmart.model import NATURAL_KEYS
from petmart.operators import affinity, analytics, estimates, graph, history, models, spelling
from petmart.operators import star as star_ops
from petmart.operators.keys import add_natural_keys
from petmart.operators.staging import stage
from petmart.plans.warehouse import keyed_sales, star_from_source
from petmart.sources.tables import read_raw_sales


def approx_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = star_from_source(spark, source_dir).dated_fact()
    return estimates.approx_customers_by_month(
        fact.select("customer_key", F.trunc("sale_date", "month").alias("month_start")))


def approx_sale_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_sale_quantiles(star_ops.category_sales(star_from_source(spark, source_dir)))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_top_products(keyed_sales(spark, source_dir))


def sampled_category_revenue(spark: SparkSession, source_dir: str, fraction: float = 0.1,
                             seed: int = 17) -> DataFrame:
    star = star_from_source(spark, source_dir)
    return estimates.sampled_category_revenue(star.dated_fact(), star.dim_products, fraction, seed)


def customer_product_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return graph.customer_product_components(keyed_sales(spark, source_dir))


def identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    # Staged and keyed in the same projection that keeps the raw source
    # customer id, so the id needs no join back to the raw rows.
    keyed = add_natural_keys(stage(read_raw_sales(spark, source_dir), keep=["sale_customer_id"]))
    return graph.identity_clusters(keyed.select("customer_nk", "customer_email", "sale_customer_id"))


def customer_segments(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    return models.customer_segments(analytics.customer_rfm(star_from_source(spark, source_dir)), k)


def rating_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.rating_prediction(star_ops.dim_products(keyed_sales(spark, source_dir)))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    view = star_ops.category_sales(star_from_source(spark, source_dir))
    monthly = view.groupBy("product_category", "month_start").agg(
        F.sum(F.coalesce(F.col("sale_quantity"), F.lit(0))).alias("units"))
    return models.demand_forecast(monthly)


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.customer_history(keyed_sales(spark, source_dir))


def sales_by_address_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.sales_by_address(keyed_sales(spark, source_dir))


def also_bought(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Companions of each product; sales whose buyer or product is unknown are left out."""
    star = star_from_source(spark, source_dir)
    purchases = star.dated_fact().select("customer_key", "product_key")
    for entity, dimension in (("customer", star.dim_customers), ("product", star.dim_products)):
        nk, key = f"{entity}_nk", f"{entity}_key"
        unknown = dimension.where(F.col(nk) == empty_key(NATURAL_KEYS[nk])).select(key)  # one member at most
        purchases = purchases.join(F.broadcast(unknown), key, "left_anti")
    return affinity.also_bought(purchases, k)


def similar_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return spelling.similar_customers(star_from_source(spark, source_dir).dim_customers)
