"""Dated versions of attributes that change over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petmart.model import ROW_ID
from petmart.operators.star import sale_amount

TRACKED = ("customer_country", "customer_postal_code")


def address_days(keyed: DataFrame) -> DataFrame:
    """Each customer's state on each day of a sale, and the number of the version it belongs to.

    A day's state is the last known value of each attribute after that day's
    sales; a new version begins on a sale day whose state differs from the one
    before. Sales are reduced to one row per customer and day before the
    window, so a customer with very many sales costs no more than the calendar
    has days. Undated sales are left out.
    """
    days = keyed.where(F.col("sale_date").isNotNull()).groupBy("customer_nk", "sale_date").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(ROW_ID))).alias(c) for c in TRACKED])
    by_day = Window.partitionBy("customer_nk").orderBy("sale_date")
    known = days.select("customer_nk", "sale_date", *[F.last(c, ignorenulls=True).over(by_day).alias(c) for c in TRACKED])
    differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.lag(c).over(by_day)) for c in TRACKED])
    begins = known.withColumn("begins", differs | (F.row_number().over(by_day) == 1))
    return begins.withColumn("version_no", F.count_if("begins").over(by_day).cast("int"))


def customer_history(keyed: DataFrame) -> DataFrame:
    """Where each customer lived, as versions that follow each other without gap or overlap."""
    by_day = Window.partitionBy("customer_nk").orderBy("valid_from")
    versions = address_days(keyed).where("begins").select(
        "customer_nk", "version_no", *TRACKED, F.col("sale_date").alias("valid_from"))
    return versions.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(by_day), 1))


def sales_by_address(keyed: DataFrame) -> DataFrame:
    """Each dated sale with the address its buyer had on that day.

    The sale's day is one of those the history is made of, so a plain join by
    customer and day finds the version in force; no range of dates is compared.
    """
    days = address_days(keyed).drop("begins")
    sales = keyed.where(F.col("sale_date").isNotNull()).select(
        F.col(ROW_ID).alias("sale_key"), "sale_date", "customer_nk", sale_amount().alias("sale_total_price"))
    return sales.join(days, ["customer_nk", "sale_date"]).select(
        "sale_key", "sale_date", "customer_nk", "version_no", *TRACKED, "sale_total_price")
