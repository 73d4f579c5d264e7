"""Running aggregates over streamed raw sales rows.

Each function turns the raw sales stream into an update-mode aggregation:
rows are staged and keyed with the same projections as the batch jobs, so a
streamed total equals the batch total over the same rows. State holds exact
decimal sums; revenue leaves as a double rounded half up to cents.

State size: the monthly and per-product aggregates keep one row per month or
product. The per-store daily windows keep every (store, day) seen, as late
rows must still count. ``daily_revenue_within_lateness`` bounds its state with
a watermark and may drop rows that arrive more than the lateness behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petmart.functions.money import out, to_money
from petmart.operators.keys import add_natural_keys
from petmart.operators.staging import stage


def _revenue(alias: str = "total_revenue") -> Column:
    # Exact cents summed as decimals; NULL totals count as 0.
    return F.sum(F.coalesce(to_money("sale_total_price"), F.lit(0).cast("decimal(18,2)"))).alias(alias)


def _orders(alias: str = "total_orders") -> Column:
    return F.count(F.lit(1)).alias(alias)


def _dated(raw: DataFrame) -> DataFrame:
    return stage(raw).where(F.col("sale_date").isNotNull())


def _sale_time(df: DataFrame) -> DataFrame:
    # Event time: the start of the sale day (the session runs in UTC).
    return df.withColumn("sale_ts", F.col("sale_date").cast("timestamp"))


def monthly_revenue(raw: DataFrame) -> DataFrame:
    """month_start, total_revenue, total_orders over dated rows; every row counts, however late."""
    months = _dated(raw).groupBy(F.trunc("sale_date", "month").alias("month_start")).agg(_revenue(), _orders())
    return months.select("month_start", out("total_revenue").alias("total_revenue"), "total_orders")


def product_units(raw: DataFrame) -> DataFrame:
    """product_nk, units, revenue, sale_rows over every staged row, undated ones included."""
    keyed = add_natural_keys(stage(raw))
    totals = keyed.groupBy("product_nk").agg(
        F.sum(F.coalesce(F.col("sale_quantity"), F.lit(0))).cast("bigint").alias("units"),
        _revenue("revenue"), _orders("sale_rows"))
    return totals.select("product_nk", "units", out("revenue").alias("revenue"), "sale_rows")


def store_daily_revenue(raw: DataFrame) -> DataFrame:
    """store_nk, sale_date, total_revenue, total_orders over one-day event-time windows."""
    keyed = _sale_time(add_natural_keys(_dated(raw)))
    days = keyed.groupBy("store_nk", F.window("sale_ts", "1 day").alias("day")).agg(_revenue(), _orders())
    return days.select("store_nk", F.to_date(F.col("day.start")).alias("sale_date"),
                       out("total_revenue").alias("total_revenue"), "total_orders")


def daily_revenue_within_lateness(raw: DataFrame, lateness_days: int = 30) -> DataFrame:
    """sale_date, total_revenue, total_orders; a day is final once the stream is past it by the lateness.

    The watermark trails the latest sale date of earlier batches by
    ``lateness_days``. A day's window closes when its end falls at or behind
    the watermark: its state is dropped and any later row for it is ignored.
    Such a row is dated more than ``lateness_days`` before a row loaded ahead
    of it, so only rows that are late by that bound are ever dropped.
    """
    dated = _sale_time(_dated(raw)).withWatermark("sale_ts", f"{int(lateness_days)} days")
    days = dated.groupBy(F.window("sale_ts", "1 day").alias("day")).agg(_revenue(), _orders())
    return days.select(F.to_date(F.col("day.start")).alias("sale_date"),
                       out("total_revenue").alias("total_revenue"), "total_orders")
