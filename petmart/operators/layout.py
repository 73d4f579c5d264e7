"""Laying rows out in files so that a filter on any of several columns reads few of them."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petmart.operators.keys import asc, dense_rank


def _bounds_below(column: str) -> Column:
    return F.size(F.filter(f"_{column}_bounds", lambda bound: bound < F.col(column)))


def clustered(df: DataFrame, columns: Sequence[str], row_key: str, rows_per_file: int = 4_000_000,
              least_files: int = 128) -> DataFrame:
    """``df`` partitioned so that each part spans a narrow range of every one of ``columns``.

    All columns but the last are cut into slices of about equal row counts.
    The rows are range-partitioned by these slices, then by the last column and
    the unique ``row_key``, so a value that many rows share fills several
    parts of ordinary size instead of one large one.
    """
    files = max(least_files, math.ceil(df.count() / rows_per_file))
    *sliced, last = columns
    slices = max(2, int((files / 2) ** (1 / len(columns))))
    shares = [i / slices for i in range(1, slices)]
    bounds = df.agg(*[F.percentile_approx(c, shares).alias(f"_{c}_bounds") for c in sliced])
    places = [_bounds_below(c) for c in sliced]
    order = [*[f"_{c}_slice" for c in sliced], last, row_key]
    placed = df.crossJoin(F.broadcast(bounds)).select(*df.columns, *[p.alias(name) for p, name in zip(places, order)])
    return placed.repartitionByRange(files, *order).sortWithinPartitions(*order).select(*df.columns)


def files_read_per_value(stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How many files of a stored table a filter on one value reads, averaged over each column's values.

    A file has to be read if the value lies between its smallest and greatest.
    Values are ranked, so that a file's range tells how many values it covers.
    """
    ranges = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        *[f(c).alias(f"{name}_{c}") for c in columns for name, f in (("least", F.min), ("most", F.max))])
    ranges = ranges.checkpoint(eager=True)
    total = ranges.agg(F.count(F.lit(1)).alias("files_total"))
    result = None
    for c in columns:
        values = dense_rank(stored.select(c).dropna().distinct(), [asc(c)], "place")
        covered = (ranges.join(values.toDF(f"least_{c}", "low"), f"least_{c}").join(values.toDF(f"most_{c}", "high"), f"most_{c}")
                   .agg(F.sum(F.col("high") - F.col("low") + 1).alias("reads")))
        row = (values.agg(F.count(F.lit(1)).alias("distinct_values")).crossJoin(covered).crossJoin(total)
               .select(F.lit(c).alias("column_name"), "distinct_values", "files_total",
                       F.try_divide("reads", "distinct_values").cast("double").alias("mean_files_read")))
        result = row if result is None else result.unionByName(row)
    return result
