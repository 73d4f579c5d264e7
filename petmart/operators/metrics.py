"""Reusable measures: group subtotals repeated on rows, correlation, period change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_group_total(df: DataFrame, keys: Sequence[str], agg: Column, out: str) -> DataFrame:
    """Repeat an aggregate of each ``keys`` group on every row of the group (NULL keys group together).

    Aggregated with a map-side partial step and joined back, rather than an
    unordered window: a window sends a whole hot group to one task, while
    the join lets adaptive execution broadcast small totals or split a skewed
    key.
    """
    totals = df.groupBy(*keys).agg(agg.alias(out))
    renamed = totals.select(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)], out)
    cond = [df[k].eqNullSafe(renamed[f"_g{i}"]) for i, k in enumerate(keys)]
    return df.join(renamed, cond, "left").drop(*[f"_g{i}" for i in range(len(keys))])


def pearson(x: str, y: str) -> Column:
    """Pearson correlation as an aggregate; NULL when undefined.

    Written from the co-moment sums so that a constant column or a single
    row gives NULL instead of raising a division error.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation_row(df: DataFrame, x: str, y: str, out: str = "rating_sales_correlation") -> DataFrame:
    """One row: the correlation of x and y over rows where both are present, 0.0 when undefined,
    rounded half up to 6 places, and the number of rows used."""
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    r = pearson(x, y)
    safe = F.when(r.isNull() | F.isnan(r), F.lit(0.0)).otherwise(F.round(r, 6))
    return both.agg(safe.alias(out), F.count(F.lit(1)).alias("products_used"))
