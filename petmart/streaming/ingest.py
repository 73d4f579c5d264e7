"""Continuous ingest of delivered CSV files, each file name exactly once, across restarts.

Delivered lines land in a folder; each micro-batch takes the newly landed
deliveries and

1. drops later deliveries of file names that an earlier batch took (the ledger),
2. stores the lines of the rest: each name's earliest delivery in the batch.
   Lines of one delivery may land in several batches; its earlier lines are
   then taken from the store, and the whole delivery is parsed again,
3. parses as the batch ingest does: CSV records found across lines, malformed
   records set aside,
4. writes the batch's records, quarantined records and committed names,
   each under its own ``batch_id=N`` folder, the ledger last.

A batch that is replayed after a crash overwrites its own folders and reads
only what earlier batches stored, so a restart at any point neither loses
nor repeats a record. Spark's checkpoint keeps which landed files each batch
took, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from petmart.sources import landing
from petmart.streaming.sinks import BATCH, batch_folder


@dataclass(frozen=True)
class IngestFolders:
    """Where a continuous ingest keeps its output and progress."""

    root: str

    @property
    def lines(self) -> str:
        return f"{self.root}/lines"

    @property
    def records(self) -> str:
        return f"{self.root}/records"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


LEDGER_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                              T.StructField("arrived_at", T.TimestampType())])


def ingest_batch(lines: DataFrame, batch_id: int, folders: IngestFolders) -> None:
    """Load one micro-batch of delivered lines (idempotent per ``batch_id``)."""
    spark = lines.sparkSession
    taken = (spark.read.parquet(folders.ledger).where(F.col(BATCH) < batch_id)
             .groupBy("file_name").agg(F.min("arrived_at").alias("_taken_at"), F.lit(True).alias("_taken")))
    fresh = (lines.join(taken, "file_name", "left")
             .where(F.col("_taken").isNull() | F.col("arrived_at").eqNullSafe(F.col("_taken_at"))).select(*lines.columns))
    landing.first_deliveries(fresh).write.mode("overwrite").parquet(batch_folder(folders.lines, batch_id))

    landed = spark.read.parquet(folders.lines)
    new = landed.where(F.col(BATCH) == batch_id).drop(BATCH)
    names = new.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    earlier_parts = landed.where(F.col(BATCH) < batch_id).drop(BATCH).join(names, "file_name", "left_semi")
    parsed = landing.parsed_records(new.unionByName(earlier_parts)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = parsed.where(F.col("well_formed"))
        good.select("file_name", "record_no", *landing.as_raw_columns(good)).write.mode("overwrite").parquet(
            batch_folder(folders.records, batch_id))
        parsed.where(~F.col("well_formed")).select(
            "file_name", "first_line", "record_no", "field_count", F.col("text").alias("raw_text")
        ).write.mode("overwrite").parquet(batch_folder(folders.quarantine, batch_id))
    finally:
        parsed.unpersist()
    names.write.mode("overwrite").parquet(batch_folder(folders.ledger, batch_id))


def start_file_ingest(lines: DataFrame, folders: IngestFolders, trigger: dict | None = None) -> StreamingQuery:
    """Run the continuous ingest over a stream of delivered lines.

    An empty ledger folder (batch -1) is written first, so the ledger can be
    read before any batch has committed; rewriting it on restart changes nothing.
    """
    spark = lines.sparkSession
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("overwrite").parquet(batch_folder(folders.ledger, -1))
    writer = (lines.writeStream.foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, folders))
              .option("checkpointLocation", folders.checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _latest(spark: SparkSession, folders: IngestFolders, rows: str) -> DataFrame:
    """Each file's rows from the last committed batch that parsed it."""
    last = spark.read.parquet(folders.ledger).groupBy("file_name").agg(F.max(BATCH).alias(BATCH))
    return spark.read.parquet(rows).join(last, ["file_name", BATCH], "left_semi").drop(BATCH)


def ingested_records(spark: SparkSession, folders: IngestFolders) -> DataFrame:
    """All committed records: file_name, record_no and the 50 raw text columns."""
    return _latest(spark, folders, folders.records)


def quarantined_records(spark: SparkSession, folders: IngestFolders) -> DataFrame:
    """Malformed records set aside: file_name, first_line, record_no, field_count, raw_text."""
    return _latest(spark, folders, folders.quarantine)
