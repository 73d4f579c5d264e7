"""Warehouse jobs: staging, keys, the star schema and the star join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petmart.operators import star as star_ops
from petmart.operators.staging import stage
from petmart.operators.star import Star
from petmart.plans.build import ensure_star
from petmart.sinks.store import store_for
from petmart.sources.tables import read_raw_sales


def keyed_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged raw sales with natural keys, as stored with the star."""
    ensure_star(spark, source_dir)
    return store_for(spark, source_dir, "warehouse").read("staged_sales")


def star_from_source(spark: SparkSession, source_dir: str) -> Star:
    """The stored star schema of the raw sales of ``source_dir``, up to date with them."""
    return ensure_star(spark, source_dir)


def stage_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage(read_raw_sales(spark, source_dir))


def natural_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return keyed_sales(spark, source_dir).select(
        "source_row_id", "customer_nk", "seller_nk", "supplier_nk", "store_nk", "product_nk", "date_key")


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_ops.dim_customers(keyed_sales(spark, source_dir))


def dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_ops.dim_sellers(keyed_sales(spark, source_dir))


def dim_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_ops.dim_suppliers(keyed_sales(spark, source_dir))


def dim_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_ops.dim_stores(keyed_sales(spark, source_dir))


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_ops.dim_products(keyed_sales(spark, source_dir))


def dim_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_ops.dim_dates(keyed_sales(spark, source_dir))


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_from_source(spark, source_dir).fact_sales


def sales_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_ops.sales_view(star_from_source(spark, source_dir))
