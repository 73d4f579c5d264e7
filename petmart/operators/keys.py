"""Keys: natural keys, dense surrogate numbering and global dense ranks.

Global numbering is the one step that a plain unpartitioned window would
funnel through a single task. Both operators here number in parallel and
correct each part with a small, bounded table of offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petmart.functions.keys import hashed_key_sql
from petmart.functions.text import q
from petmart.model import NATURAL_KEYS
from petmart.session import checkpoint_dir


def add_natural_keys(staged: DataFrame) -> DataFrame:
    """Staged rows plus the five entity natural keys and the integer yyyymmdd date_key."""
    cols = [f"{hashed_key_sql(parts)} AS {q(nk)}" for nk, parts in NATURAL_KEYS.items()]
    cols.append("CAST(date_format(sale_date, 'yyyyMMdd') AS INT) AS date_key")
    return staged.selectExpr("*", *cols)


# A hex digest prefix of this many digits picks the numbering bucket: at most
# 16**3 = 4096 buckets, so the offset table stays small whatever the data size.
BUCKET_DIGITS = 3


def number_by_key(df: DataFrame, key: str, out: str) -> DataFrame:
    """Add ``out`` = 1..N in ascending order of the distinct binary digests ``key``.

    Digests are numbered within buckets given by their leading hex digits (an
    order-preserving, uniformly filled split), then shifted by the number of
    digests in all earlier buckets. One added key renumbers every key after it.
    Only digests are dealt to the buckets; their numbers are joined to the rows.
    Rows without a digest are left out.
    """
    digests = df.where(F.col(key).isNotNull()).select(key, F.substring(F.hex(key), 1, BUCKET_DIGITS).alias("_bucket"))
    local = digests.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)))
    counts = digests.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    # Every bucket has its offset; an inner join would only keep Spark from reading the digests once for both sides.
    numbers = local.join(F.broadcast(offsets), "_bucket", "left").select(
        key, (F.col("_offset") + F.col("_local")).cast("int").alias(out))
    return df.join(numbers, key)


@dataclass(frozen=True)
class Order:
    """One sort column of a rank: direction and where NULL goes."""

    column: str
    descending: bool = True
    nulls_first: bool | None = None  # None: Spark's default (first when ascending)

    def expr(self) -> Column:
        c = F.col(self.column)
        nulls_first = (not self.descending) if self.nulls_first is None else self.nulls_first
        if self.descending:
            return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def desc(column: str, nulls_first: bool = False) -> Order:
    return Order(column, True, nulls_first)


def asc(column: str, nulls_first: bool = True) -> Order:
    return Order(column, False, nulls_first)


def dense_rank(df: DataFrame, order: Sequence[Order], out: str, base: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the global dense rank of each row under ``order`` (ties share, NULLs equal).

    The distinct sort tuples are range-sorted across all partitions and
    checkpointed, which fixes the sampled range bounds; each tuple's rank is
    its position inside its partition plus the tuple count of the earlier
    partitions (one small row per partition). The ranks are then joined back
    null-safely. No step gathers the rows into one task.

    When ``df`` already carries other ranks, ``base`` can name the table
    without them: the sort tuples are then read from it, not through the
    joins of the earlier ranks.
    """
    checkpoint_dir(df.sparkSession)
    names = [o.column for o in order]
    tuples = (df if base is None else base).select(*names).distinct().orderBy(*[o.expr() for o in order])
    tuples = tuples.checkpoint(eager=True)
    positioned = tuples.select(
        *names, F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id"))
    positioned = positioned.withColumn(
        "_pos", F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33))
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    ranked = positioned.join(F.broadcast(offsets), "_part").select(
        *[F.col(n).alias(f"_rk{i}") for i, n in enumerate(names)],
        (F.col("_offset") + F.col("_pos") + 1).cast("int").alias(out))
    cond = [df[n].eqNullSafe(ranked[f"_rk{i}"]) for i, n in enumerate(names)]
    return df.join(ranked, cond, "inner").drop(*[f"_rk{i}" for i in range(len(names))])
