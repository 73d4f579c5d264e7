"""Report jobs: the six marts, the questions over them and analytic queries over the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petmart.operators import analytics, marts, questions
from petmart.operators import star as star_ops
from petmart.plans.warehouse import star_from_source


def report_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.report_product_sales(star_from_source(spark, source_dir))


def report_customer_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.report_customer_sales(star_from_source(spark, source_dir))


def report_time_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.report_time_sales(star_from_source(spark, source_dir))


def report_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.report_store_sales(star_from_source(spark, source_dir))


def report_supplier_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.report_supplier_sales(star_from_source(spark, source_dir))


def report_product_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.report_product_quality(report_product_sales(spark, source_dir))


def supplier_avg_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.supplier_avg_price(star_from_source(spark, source_dir))


def rating_sales_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.rating_sales_correlation(report_product_sales(spark, source_dir))


# Questions answered from the marts.

def top_products(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return questions.top_products(report_product_sales(spark, source_dir), k)


def top_customers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return questions.top_customers(report_customer_sales(spark, source_dir), k)


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.monthly_trend(report_time_sales(spark, source_dir))


def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.category_revenue(report_product_sales(spark, source_dir))


def product_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.product_ratings(report_product_sales(spark, source_dir))


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.customers_by_country(report_customer_sales(spark, source_dir))


def customer_avg_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.customer_avg_check(report_customer_sales(spark, source_dir))


def yearly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.yearly_trend(report_time_sales(spark, source_dir))


def top_stores(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return questions.top_stores(report_store_sales(spark, source_dir), k)


def sales_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.sales_by_city(report_store_sales(spark, source_dir))


def store_avg_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.store_avg_check(report_store_sales(spark, source_dir))


def top_suppliers(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return questions.top_suppliers(report_supplier_sales(spark, source_dir), k)


def rating_extremes(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return questions.rating_extremes(report_product_quality(spark, source_dir), k)


def most_reviewed(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return questions.most_reviewed(report_product_quality(spark, source_dir), k)


def sales_by_supplier_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.sales_by_supplier_country(report_supplier_sales(spark, source_dir))


def top_products_per_category(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    return questions.top_products_per_category(report_product_sales(spark, source_dir), k)


# Analytic queries over the star.

def seller_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.seller_sales(star_from_source(spark, source_dir))


def sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_rollup(star_from_source(spark, source_dir))


def category_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_share_by_month(star_ops.category_sales(star_from_source(spark, source_dir)))


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_rfm(star_from_source(spark, source_dir))


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_cohorts(star_from_source(spark, source_dir))


def running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.running_revenue(report_time_sales(spark, source_dir))


def moving_average_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.moving_average_revenue(report_time_sales(spark, source_dir))


def year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.year_over_year(report_time_sales(spark, source_dir))


def product_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_monthly_sales(star_from_source(spark, source_dir))


def pet_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.pet_category_sales(star_from_source(spark, source_dir))
