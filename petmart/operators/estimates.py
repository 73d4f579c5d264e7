"""Approximate answers: distinct counts, quantiles, heavy hitters and sampled totals.

Each one keeps a small, mergeable summary per partition and merges the
summaries, so the shuffle carries summaries instead of rows or distinct
values, and the error bound is stated and independent of the data volume.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petmart.functions.money import money_sum

# HLL sketch size: 2**14 registers, a relative standard error near 0.8%, so a
# 5% error bound is more than six standard errors. Small sets stay in the
# sketch's exact coupon-list mode, so counts in the low hundreds are exact.
HLL_LG_K = 14


def approx_customers_by_month(view: DataFrame) -> DataFrame:
    """Estimated distinct customers per month from one HLL sketch per month.

    Sketches of several months can be merged with ``hll_union_agg`` for a
    longer period; adding the monthly estimates would count a returning
    customer once per month.
    """
    sketches = view.groupBy("month_start").agg(
        F.hll_sketch_agg("customer_key", HLL_LG_K).alias("_sketch"))
    return sketches.select("month_start", F.hll_sketch_estimate("_sketch").cast("bigint").alias("approx_customers"))


# Quantile summaries of this accuracy are off by at most rows/10000 positions.
QUANTILE_ACCURACY = 10_000


def approx_sale_quantiles(view: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of sale amounts per product category.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group,
    combined map-side, so a category holding most rows is summarised in
    every partition instead of shipped to one task.
    """
    amount = F.col("sale_total_price").cast("double")
    grouped = view.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(amount, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"))
    return grouped.select("product_category", "rows", F.col("_q")[0].alias("p50"),
                          F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


# The per-partition summary runs in Python workers; shipping this module's
# functions by value means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Heavy hitters: Misra-Gries summaries of this many counters undercount any
# product by at most total_units / (COUNTERS + 1).
COUNTERS = 2000
_SUMMARY_SCHEMA = T.StructType([
    T.StructField("product_nk", T.StringType()),
    T.StructField("units", T.LongType()),
    T.StructField("is_total", T.BooleanType()),
])


def _shrink(counts: pd.Series, counters: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (counters+1)-th largest count, keep the positive rest."""
    if len(counts) <= counters:
        return counts
    cut = counts.nlargest(counters + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def _partition_summary(batches: Iterator[pd.DataFrame], counters: int) -> Iterator[pd.DataFrame]:
    counts = pd.Series(dtype="int64")
    total = 0
    for batch in batches:
        units = batch["units"].fillna(0).astype("int64")
        total += int(units.sum())
        step = units.groupby(batch["product_nk"], dropna=False).sum()
        counts = _shrink(counts.add(step, fill_value=0).astype("int64"), counters)
    yield pd.DataFrame({"product_nk": list(counts.index) + [None],
                        "units": list(counts.astype("int64")) + [total],
                        "is_total": [False] * len(counts) + [True]})


def approx_top_products(keyed: DataFrame, share: float = 0.01, counters: int = COUNTERS) -> DataFrame:
    """Products with at least ``share`` of all units, with estimated units.

    Each partition keeps at most ``counters`` counters (Misra-Gries) and the
    summaries are added per product; summed summaries undercount every
    product by at most U / (counters + 1), U the total units. A product is
    reported when its estimate reaches ``share * U`` minus that bound, so
    no heavy product is missed, and the estimate is returned as it is.
    """
    rows = keyed.select("product_nk", F.col("sale_quantity").cast("bigint").alias("units"))
    summaries = rows.mapInPandas(lambda it: _partition_summary(it, counters), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("is_total", "product_nk").agg(F.sum("units").alias("units")).checkpoint()
    total = merged.where("is_total").agg(F.sum("units")).first()[0] or 0
    threshold = share * total - total / (counters + 1)
    return (merged.where(~F.col("is_total") & (F.col("units") >= F.lit(threshold)) & (F.col("units") > 0))
            .select("product_nk", F.col("units").alias("approx_units")))


def sampled_category_revenue(fact: DataFrame, products: DataFrame, fraction: float = 0.1, seed: int = 17,
                             z: float = 1.96) -> DataFrame:
    """Revenue per product category estimated from a Bernoulli sample of sales rows.

    Each row is kept with probability ``fraction``; the Horvitz-Thompson
    estimate is the sampled revenue divided by ``fraction``, with variance
    estimate (1 - f) / f**2 * sum(y**2) over the sampled rows and a normal
    confidence interval of ``z`` standard errors. With ``fraction`` = 1 the
    estimate is the exact revenue and the interval has width zero.
    ``fact`` holds the dated sales rows, ``products`` the product dimension.
    """
    f = float(fraction)
    rows = fact.select("product_key", "sale_total_price")
    if f < 1.0:
        rows = rows.sample(withReplacement=False, fraction=f, seed=seed)
    # Sample first, then look up the category: only sampled rows reach the join.
    sample = rows.join(products.select("product_key", "product_category"), "product_key")
    amount = F.col("sale_total_price").cast("double")
    per = sample.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        money_sum("sale_total_price").alias("_sampled"),
        F.sum(amount * amount).alias("_sq"))
    estimate = F.col("_sampled").cast("double") / F.lit(f)
    stderr = F.sqrt(F.coalesce(F.col("_sq"), F.lit(0.0)) * F.lit((1.0 - f) / (f * f)))
    return per.select(
        "product_category", "sampled_rows", F.lit(f).alias("sample_fraction"),
        F.round(estimate, 2).alias("estimated_revenue"),
        F.round(estimate - F.lit(z) * stderr, 2).alias("ci_low"),
        F.round(estimate + F.lit(z) * stderr, 2).alias("ci_high"))
