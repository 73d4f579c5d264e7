"""Streaming removal of repeated raw rows: each distinct row is emitted once, when it first arrives.

Rows are repeats when all 50 text columns are equal, NULL equal to NULL. A
row's identity is the SHA-256 of its columns serialised as JSON (nulls
written out, text escaped), kept as 32 bytes, so the state per distinct row
is one short key and two ids however wide the row.

The state is Spark's own streaming aggregation: per digest the smallest and
largest ``source_row_id`` seen. Each micro-batch reports the digests it
touched. Rows land in ``source_row_id`` order, so a digest is new in a batch
exactly when its smallest id lies beyond every id of the earlier batches;
only those are written, with the smallest id of the batch's copies. The
largest id of each batch goes to a one-row progress log, so the boundary of
the earlier batches is read back without keeping anything on the driver.
Each batch writes its own folders; a replayed batch overwrites them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petmart.functions.keys import row_digest
from petmart.model import ROW_ID
from petmart.streaming.sinks import BATCH, batch_folder


def copies_seen(raw: DataFrame) -> DataFrame:
    """Update-mode aggregation: per row digest, the smallest and largest source_row_id so far."""
    keyed = raw.select(F.col(ROW_ID).cast("long").alias(ROW_ID), row_digest().alias("row_key"))
    return keyed.groupBy("row_key").agg(F.min(ROW_ID).alias("first_id"), F.max(ROW_ID).alias("last_id"))


def _rows(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/rows"


def _progress(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/progress"


def _boundary_before(spark: SparkSession, progress: str, batch_id: int) -> int | None:
    # The largest id loaded by the batches before ``batch_id`` (one number).
    return (spark.read.parquet(progress).where(F.col(BATCH) < batch_id)
            .agg(F.max("last_id")).first()[0])


def write_first_copies(updates: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write the digests first seen in this batch, then the batch's largest id."""
    spark = updates.sparkSession
    updates = updates.persist()
    try:
        boundary = _boundary_before(spark, _progress(out_dir), batch_id)
        new = updates if boundary is None else updates.where(F.col("first_id") > F.lit(boundary))
        new.select(F.col("first_id").alias(ROW_ID)).write.mode("overwrite").parquet(
            batch_folder(_rows(out_dir), batch_id))
        updates.agg(F.max("last_id").alias("last_id")).write.mode("overwrite").parquet(
            batch_folder(_progress(out_dir), batch_id))
    finally:
        updates.unpersist()


def start_first_copies(raw: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run the dedupe over a raw sales stream, writing first copies under ``out_dir``."""
    spark = raw.sparkSession
    # An empty progress entry, so the log can be read before the first batch commits.
    spark.createDataFrame([], "last_id long").write.mode("overwrite").parquet(batch_folder(_progress(out_dir), -1))
    writer = (copies_seen(raw).writeStream.outputMode("update")
              .foreachBatch(lambda updates, batch_id: write_first_copies(updates, batch_id, out_dir))
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def first_copies(spark: SparkSession, out_dir: str) -> DataFrame:
    """source_row_id of every row's first copy written so far."""
    return spark.read.parquet(_rows(out_dir)).select(ROW_ID)
