"""Reading the input tables of a source folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def spread(df: DataFrame) -> DataFrame:
    """Use every core on a small input.

    A small table stored as a single row group is read by one task, and
    every per-row step after it would run in that one task. Only then is it
    spread round-robin; a large input already yields at least one split per
    core and is left alone, so no shuffle is added at scale.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_raw_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw sales table: source_row_id plus 50 text columns."""
    return spread(read_table(spark, source_dir, "mock_data"))


def table_version(spark: SparkSession, source_dir: str, name: str) -> str:
    """A digest of the table's file paths, sizes and times; any change to its files changes it.

    Only the file listing is read, not the files.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{source_dir.rstrip('/')}/{name}.parquet"))
    row = files.agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("size"),
                    F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("digest")).first()
    return f"{row['files']}-{row['size']}-{row['digest']}"
