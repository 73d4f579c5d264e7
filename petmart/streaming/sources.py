"""Streaming readers of the landing folders.

Raw sales rows and delivered CSV lines land as Parquet files in a folder;
each new file is picked up once by Spark's file source, whose offsets live in
the query's checkpoint. ``files_per_batch`` caps how many new files one
micro-batch takes, so a backlog is worked off in bounded steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from petmart.model import RAW_COLUMNS, ROW_ID

RAW_SCHEMA = T.StructType(
    [T.StructField(ROW_ID, T.LongType())] + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PARTS_SCHEMA = T.StructType([
    T.StructField("part_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("part_no", T.LongType()),
    T.StructField("is_last", T.BooleanType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])


def _stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def raw_sales_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw sales rows (source_row_id plus the 50 text columns) as they land in ``folder``."""
    return _stream(spark, folder, RAW_SCHEMA, files_per_batch)


def landed_lines_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivered CSV lines (file_name, arrived_at, line_no, line) as they land in ``folder``."""
    return _stream(spark, folder, LINES_SCHEMA, files_per_batch)


def upload_parts_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Received parts of uploaded files (part_id, file_name, part_no, is_last, received_at, text) as they land."""
    return _stream(spark, folder, PARTS_SCHEMA, files_per_batch)
