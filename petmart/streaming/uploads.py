"""Continuous ingest of CSV files that arrive in parts while their uploads still run.

Parts land in the order of their receipt; parts of several files alternate, some
come late and some are sent again. A file is loaded in the micro-batch that
brings its last missing part, whole and once. Each micro-batch

1. stores its parts, without those of files already loaded and those sent again,
2. adds them to the list of parts of unfinished uploads: a few short columns,
   read from the batch before, never the texts,
3. reads the texts of the files that are now complete from the batches that hold
   them, cuts them into lines and parses these as the batch ingest does,
4. writes records, quarantined records, the names of the loaded files and the
   new list of unfinished uploads, each under its own ``batch_id=N`` folder.

A batch that is replayed after a crash overwrites its own folders and reads only
what earlier batches wrote, so stopping and restarting anywhere, between two
parts of one file too, changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petmart.sources import landing
from petmart.streaming.sinks import BATCH, batch_folder

_PART = "file_name string, part_no long, part_id long, is_last boolean, received_at timestamp, stored_in long, line_feeds long"


@dataclass(frozen=True)
class UploadFolders:
    """Where an ingest of uploads keeps its output and progress."""

    root: str

    def of(self, table: str) -> str:
        return f"{self.root}/{table}"


def complete_files(parts: DataFrame) -> DataFrame:
    """(file_name, last_part, arrived_at) of the files of which no part is missing.

    ``parts`` holds each part of a file once. A file ends at its smallest part
    marked as last; it is complete once all parts up to that one are there.
    """
    ends = parts.groupBy("file_name").agg(F.min(F.when(F.col("is_last"), F.col("part_no"))).alias("last_part"))
    return (parts.join(ends, "file_name").where((F.col("part_no") >= 1) & (F.col("part_no") <= F.col("last_part")))
            .groupBy("file_name", "last_part").agg(F.count(F.lit(1)).alias("_n"), F.max("received_at").alias("arrived_at"))
            .where(F.col("_n") == F.col("last_part")).drop("_n"))


def lines_of(parts: DataFrame) -> DataFrame:
    """The physical lines of files given as parts: file_name, arrived_at, line_no, line.

    ``parts`` has file_name, arrived_at, part_no, line_feeds and text. A line may
    begin in one part and end in a later one. Only the numbers of line feeds are
    summed over a file, so no task ever holds the whole of it.
    """
    earlier = Window.partitionBy("file_name").orderBy("part_no").rowsBetween(Window.unboundedPreceding, -1)
    file = Window.partitionBy("file_name")
    counts = parts.select("file_name", "part_no", F.coalesce(F.sum("line_feeds").over(earlier), F.lit(0)).alias("_before"),
                          F.sum("line_feeds").over(file).alias("_all"))
    pieces = parts.join(counts, ["file_name", "part_no"]).select(
        "file_name", "arrived_at", "part_no", "_before", "_all", F.posexplode(F.split("text", "\n", -1)).alias("_at", "_piece"))
    lines = (pieces.groupBy("file_name", "arrived_at", "_all", (F.col("_before") + F.col("_at") + 1).alias("line_no"))
             .agg(F.array_sort(F.collect_list(F.struct("part_no", "_piece"))).alias("_pieces"))
             .select("file_name", "arrived_at", "_all", "line_no", F.array_join("_pieces._piece", "").alias("line")))
    # Nothing after the last line feed is not a line.
    return lines.where((F.col("line_no") <= F.col("_all")) | (F.col("line") != "")).drop("_all")


def ingest_parts(parts: DataFrame, batch_id: int, folders: UploadFolders) -> None:
    """Take in one micro-batch of parts (idempotent per ``batch_id``)."""
    spark = parts.sparkSession

    def write(rows: DataFrame, table: str) -> DataFrame:
        path = batch_folder(folders.of(table), batch_id)
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def earlier(table: str) -> DataFrame:
        return spark.read.parquet(folders.of(table)).where(F.col(BATCH) < batch_id)

    before = earlier("unfinished").agg(F.max(BATCH)).first()[0]
    waiting = earlier("unfinished").where(F.col(BATCH) == before).drop(BATCH)
    # Of parts sent again the first one received counts.
    first = parts.groupBy("file_name", "part_no").agg(F.min_by(F.struct("part_id", "is_last", "received_at", "text"), "part_id").alias("p"))
    fresh = (first.select("file_name", "part_no", "p.*")
             .join(earlier("loaded").select("file_name"), "file_name", "left_anti")
             .join(waiting.select("file_name", "part_no"), ["file_name", "part_no"], "left_anti"))
    fresh = write(fresh, "parts")
    known = waiting.unionByName(fresh.select(
        "file_name", "part_no", "part_id", "is_last", "received_at", F.lit(batch_id).cast("long").alias("stored_in"),
        F.regexp_count("text", F.lit("\n")).cast("long").alias("line_feeds")))

    loaded = write(complete_files(known), "loaded")
    needed = known.join(loaded, "file_name").where(F.col("part_no") <= F.col("last_part"))
    batches = [r[0] for r in needed.select("stored_in").distinct().collect()]  # which folders to read
    texts = spark.read.parquet(folders.of("parts")).where(F.col(BATCH).isin(batches)).select("part_id", "file_name", "text")
    whole = needed.select("file_name", "part_id", "part_no", "arrived_at", "line_feeds").join(texts, ["file_name", "part_id"])
    parsed = write(landing.parsed_records(lines_of(whole)), "parsed")

    good = parsed.where("well_formed")
    write(good.select("file_name", "record_no", *landing.as_raw_columns(good)), "records")
    write(parsed.where("NOT well_formed").select(
        "file_name", "first_line", "record_no", "field_count", F.col("text").alias("raw_text")), "quarantine")
    write(known.join(loaded.select("file_name"), "file_name", "left_anti"), "unfinished")


def start_upload_ingest(parts: DataFrame, folders: UploadFolders, trigger: dict | None = None) -> StreamingQuery:
    """Run the ingest over a stream of parts.

    Empty folders of a batch -1 are written first, so that the first batch finds
    nothing loaded and nothing waiting; writing them again on restart changes nothing.
    """
    spark = parts.sparkSession
    for table, schema in (("unfinished", _PART), ("loaded", "file_name string, last_part long, arrived_at timestamp")):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(batch_folder(folders.of(table), -1))
    writer = (parts.writeStream.foreachBatch(lambda batch, batch_id: ingest_parts(batch, batch_id, folders))
              .option("checkpointLocation", folders.of("checkpoint")))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def uploaded_records(spark: SparkSession, folders: UploadFolders) -> DataFrame:
    """Records of all complete files: file_name, record_no and the 50 raw text columns."""
    return spark.read.parquet(folders.of("records")).drop(BATCH)


def quarantined_records(spark: SparkSession, folders: UploadFolders) -> DataFrame:
    """Malformed records set aside: file_name, first_line, record_no, field_count, raw_text."""
    return spark.read.parquet(folders.of("quarantine")).drop(BATCH)


def unfinished_uploads(spark: SparkSession, folders: UploadFolders) -> DataFrame:
    """(file_name, parts) of the uploads that still lack parts."""
    every = spark.read.parquet(folders.of("unfinished"))
    last = every.agg(F.max(BATCH).alias(BATCH))
    return every.join(F.broadcast(last), BATCH).groupBy("file_name").agg(F.count(F.lit(1)).alias("parts"))
