"""Analytic queries over the star: subtotals, shares, cohorts, running and moving sums.

All of them aggregate the dated fact by the keys they need before joining
any dimension attribute, so shuffles carry pre-aggregated rows. Series over
months hold one row per calendar month, a number bounded by the calendar
span, so their ordered windows are cheap whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petmart.functions.money import money_sum, out, pct_change, round_money, round_ratio
from petmart.operators.keys import dense_rank, desc
from petmart.operators.star import Star


def _measures(units: bool = True) -> list:
    cols = [money_sum("sale_total_price").alias("_revenue")]
    if units:
        cols.append(F.sum("sale_quantity").cast("bigint").alias("total_units_sold"))
    cols.append(F.count(F.lit(1)).alias("total_orders"))
    return cols


def seller_sales(star: Star) -> DataFrame:
    """Revenue per seller, the one dimension the marts leave out."""
    totals = star.dated_fact().groupBy("seller_key").agg(*_measures())
    base = totals.join(star.dim_sellers.select("seller_key", "seller_full_name", "seller_country"), "seller_key")
    base = base.withColumn("total_revenue", out("_revenue"))
    ranked = dense_rank(base, [desc("total_revenue"), desc("total_orders")], "seller_rank_by_revenue")
    return ranked.select("seller_key", "seller_full_name", "seller_country", "total_revenue",
                         "total_units_sold", "total_orders", "seller_rank_by_revenue")


def sales_rollup(star: Star) -> DataFrame:
    """Store revenue with subtotals per city, per country and overall, in one ROLLUP.

    ``grouping_id`` tells a real NULL country or city apart from a rolled-up one.
    """
    per_store = star.dated_fact().groupBy("store_key").agg(*_measures(units=False))
    stores = per_store.join(star.dim_stores.select("store_key", "store_city", "store_country"), "store_key")
    rolled = stores.rollup("store_country", "store_city", "store_key").agg(
        F.sum("_revenue").alias("_revenue"), F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "store").when(F.col("_gid") == 1, "city")
             .when(F.col("_gid") == 3, "country").otherwise("all"))
    return rolled.select(level.alias("level"), "store_country", "store_city", "store_key",
                         out(round_money("_revenue")).alias("total_revenue"), "total_orders")


def category_share_by_month(view: DataFrame) -> DataFrame:
    """Each category's share of every month's revenue."""
    cells = view.groupBy("month_start", "product_category").agg(money_sum("sale_total_price").alias("_revenue"))
    month = Window.partitionBy("month_start")
    return cells.select(
        "month_start", "product_category", out("_revenue").alias("total_revenue"),
        out(round_ratio(F.col("_revenue") * F.lit(100), F.sum("_revenue").over(month))).alias("share_pct"))


def customer_rfm(star: Star) -> DataFrame:
    """Recency, frequency and spend per customer, recency counted to the latest sale date."""
    fact = star.dated_fact()
    per_customer = fact.groupBy("customer_key").agg(
        F.min("sale_date").alias("first_purchase"), F.max("sale_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"), money_sum("sale_total_price").alias("_revenue"))
    as_of = fact.agg(F.max("sale_date").alias("_as_of"))
    return per_customer.crossJoin(F.broadcast(as_of)).select(
        "customer_key", "first_purchase", "last_purchase",
        F.datediff("_as_of", "last_purchase").alias("recency_days"), "frequency",
        out("_revenue").alias("monetary"))


def customer_cohorts(star: Star) -> DataFrame:
    """Retention by first-purchase month: active customers and revenue per month since."""
    fact = star.dated_fact().withColumn("month_start", F.trunc("sale_date", "month"))
    monthly = fact.groupBy("customer_key", "month_start").agg(money_sum("sale_total_price").alias("_revenue"))
    first = monthly.groupBy("customer_key").agg(F.min("month_start").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (monthly.join(first, "customer_key")
              .withColumn("months_since", F.months_between("month_start", "cohort_month").cast("int"))
              .groupBy("cohort_month", "months_since")
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("_revenue").alias("_revenue")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        out(round_money("_revenue")).alias("total_revenue"))


def running_revenue(time_sales: DataFrame) -> DataFrame:
    """Year-to-date and all-time cumulative revenue by month."""
    rev = F.col("total_revenue").cast("decimal(38,2)")
    upto = Window.orderBy("calendar_year", "calendar_month").rowsBetween(Window.unboundedPreceding, 0)
    ytd = Window.partitionBy("calendar_year").orderBy("calendar_month").rowsBetween(Window.unboundedPreceding, 0)
    return time_sales.select(
        "calendar_year", "calendar_month", "total_revenue",
        out(round_money(F.sum(rev).over(ytd))).alias("ytd_revenue"),
        out(round_money(F.sum(rev).over(upto))).alias("cumulative_revenue"))


def moving_average_revenue(time_sales: DataFrame) -> DataFrame:
    """Three-month trailing mean; calendar months absent from the series count as zero.

    A range frame over a month index covers exactly the two preceding
    calendar months, present or not.
    """
    idx = (F.year("month_start") * 12 + F.month("month_start")).alias("_m")
    series = time_sales.select("month_start", "total_revenue", idx)
    frame = Window.orderBy("_m").rangeBetween(-2, 0)
    total = F.sum(F.col("total_revenue").cast("decimal(38,2)")).over(frame)
    return series.select("month_start", "total_revenue",
                         out(round_ratio(total, F.lit(3))).alias("avg_3_months"))


def year_over_year(time_sales: DataFrame) -> DataFrame:
    """Each month's revenue against the same month one year earlier."""
    prev = time_sales.select((F.col("calendar_year") + 1).alias("calendar_year"), "calendar_month",
                             F.col("total_revenue").alias("last_year_revenue"))
    joined = time_sales.select("calendar_year", "calendar_month", "total_revenue").join(
        prev, ["calendar_year", "calendar_month"], "left")
    return joined.select(
        "calendar_year", "calendar_month", "total_revenue", "last_year_revenue",
        out(pct_change(F.col("total_revenue").cast("decimal(38,2)"),
                       F.col("last_year_revenue").cast("decimal(38,2)"))).alias("yoy_pct"))


def product_monthly_sales(star: Star) -> DataFrame:
    fact = star.dated_fact().withColumn("month_start", F.trunc("sale_date", "month"))
    return fact.groupBy("product_key", "month_start").agg(*_measures()).select(
        "product_key", "month_start", "total_units_sold", out("_revenue").alias("total_revenue"),
        "total_orders")


def pet_category_sales(star: Star) -> DataFrame:
    """Sales by the buyer's pet type and the product's animal group.

    The fact is first reduced per (customer, product) pair, so the two
    dimension joins see one row per pair rather than one per sale.
    """
    pairs = star.dated_fact().groupBy("customer_key", "product_key").agg(*_measures())
    joined = (pairs.join(star.dim_customers.select("customer_key", "customer_pet_type"), "customer_key")
              .join(star.dim_products.select("product_key", "pet_category"), "product_key"))
    return joined.groupBy("customer_pet_type", "pet_category").agg(
        F.sum("_revenue").alias("_revenue"), F.sum("total_units_sold").cast("bigint").alias("total_units_sold"),
        F.sum("total_orders").cast("bigint").alias("total_orders")).select(
        "customer_pet_type", "pet_category", out(round_money("_revenue")).alias("total_revenue"),
        "total_units_sold", "total_orders")
