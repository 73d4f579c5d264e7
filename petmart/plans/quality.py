"""Data-quality jobs over the raw and staged sales of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petmart.operators import quality
from petmart.operators.staging import stage
from petmart.plans.warehouse import keyed_sales
from petmart.sources.tables import read_raw_sales


def total_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.total_mismatch(stage(read_raw_sales(spark, source_dir)))


def key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.key_conflicts(keyed_sales(spark, source_dir))


def email_case_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.email_case_variants(keyed_sales(spark, source_dir))


def raw_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.raw_profile(read_raw_sales(spark, source_dir))


def raw_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.raw_duplicate_rows(read_raw_sales(spark, source_dir))


def late_rows(spark: SparkSession, source_dir: str, lateness_days: int = 30) -> DataFrame:
    return quality.late_rows(stage(read_raw_sales(spark, source_dir)), lateness_days)
