"""Sinks for streaming jobs, exactly once across restarts.

* ``start_update_log``: an aggregation in update mode writes each
  micro-batch's changed rows to its own ``batch_id=N`` folder. A replayed
  batch (after a crash between writing and committing) overwrites the same
  folder, so nothing is counted twice. ``latest_rows`` reads the current
  value of every key: the row from the highest batch that touched it.
* ``start_append_files``: rows that are final once emitted go to Spark's file
  sink, whose own commit log makes the output exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"


def _trigger(writer, trigger: dict | None):
    # By default process everything that has landed, then stop; pass e.g.
    # {"processingTime": "1 minute"} to keep the query running.
    return writer.trigger(**(trigger or {"availableNow": True}))


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={batch_id}"


def start_update_log(changes: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                     name: str | None = None) -> StreamingQuery:
    """Run an update-mode aggregation, logging each batch's changed rows under ``out_dir``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(out_dir, batch_id))

    writer = (changes.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def latest_rows(spark: SparkSession, out_dir: str, keys: Sequence[str]) -> DataFrame:
    """Current value of every key in an update log: its row from the highest batch."""
    log = spark.read.parquet(out_dir)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def start_append_files(rows: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                       name: str | None = None) -> StreamingQuery:
    """Append final rows to a Parquet folder through the file sink."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()
