"""Relational databases over JDBC: parallel range reads and writes with a save mode.

Reads are split on a numeric column. The column's bounds are asked from the
database first, so the ranges cover every row whatever the data; Spark's
JDBC reader turns the bounds into ``num_partitions`` range predicates whose
first and last ranges are open-ended, so no row is lost or read twice.
Writes go out from every partition in parallel, ``batch_size`` rows per
round trip; ``num_partitions`` caps the concurrent connections.

The database must be reachable from every executor; credentials come in
``properties`` and are not logged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SAVE_MODES = ("overwrite", "append", "ignore", "error")


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str]) -> DataFrame:
    """The whole table in one partition (for small tables)."""
    return spark.read.jdbc(url, table, properties=dict(properties))


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: Mapping[str, str]) -> tuple[int | None, int | None]:
    """(min, max) of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    if row is None or row["lo"] is None:
        return None, None
    return int(row["lo"]), int(row["hi"])


def read_in_ranges(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                   properties: Mapping[str, str]) -> DataFrame:
    """The whole table, read by ``num_partitions`` tasks over ranges of ``column``.

    Rows whose ``column`` is NULL are read by the first range, as Spark's
    reader adds ``OR column IS NULL`` to it.
    """
    lo, hi = column_bounds(spark, url, table, column, properties)
    if lo is None:
        return read_table(spark, url, table, properties)
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, num_partitions), properties=dict(properties))


def write_table(df: DataFrame, url: str, table: str, mode: str, properties: Mapping[str, str],
                batch_size: int = 10_000, num_partitions: int | None = None,
                create_table_options: str | None = None, truncate: bool = False) -> None:
    """Write ``df`` to ``table`` with a save mode: overwrite, append, ignore or error.

    ``truncate`` keeps an overwritten table's definition (and grants) and
    only empties it; ``create_table_options`` is appended to a CREATE TABLE
    that Spark issues, e.g. an engine or sort-key clause.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"save mode must be one of {SAVE_MODES}, not {mode!r}")
    writer = df.write.mode(mode).option("batchsize", str(batch_size)).option("truncate", str(truncate).lower())
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    if create_table_options:
        writer = writer.option("createTableOptions", create_table_options)
    writer.jdbc(url, table, properties=dict(properties))
