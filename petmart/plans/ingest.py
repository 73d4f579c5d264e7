"""Ingest jobs: landing CSV files into the raw table, quarantine and resume lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.model import RAW_COLUMNS, ROW_ID
from petmart.operators import deliveries
from petmart.operators.staging import malformed_values, stage
from petmart.session import new_run_dir
from petmart.sinks.store import TableStore, store_for
from petmart.sources import landing
from petmart.sources.tables import read_table, spread


# Names the landed tables are published under.
RAW_TABLE = "raw_sales"
QUARANTINE = "quarantined_records"
LOAD_LOG = "load_log"


class MalformedRecord(ValueError):
    """A landed record with the wrong number of fields stopped a strict load."""


def landing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread(read_table(spark, source_dir, "landing_lines"))


def parse_once(lines: DataFrame) -> DataFrame:
    """Parsed records, stored in a fresh folder because loading reads them several times."""
    path = new_run_dir(lines.sparkSession, "parsed")
    parsed = landing.parsed_records(lines)
    parsed.withColumn("text", F.when(~F.col("well_formed"), F.col("text"))).write.parquet(path)
    return lines.sparkSession.read.parquet(path)


def load_landing(lines: DataFrame, strict: bool = True,
                 store: TableStore | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse landed lines into (raw table, quarantine).

    ``strict``: the first malformed record (by file name, then line) fails
    the load before anything is published. With a store, both tables are
    published in it together, replacing the earlier ones, and read back.
    """
    raw, bad = landing.split_records(parse_once(lines))
    if strict:
        first = bad.orderBy("file_name", "first_line").select("file_name", "first_line").limit(1).collect()
        if first:
            raise MalformedRecord(f"malformed record in {first[0]['file_name']} at line {first[0]['first_line']}")
    if store is None:
        return raw, bad
    store.commit({RAW_TABLE: store.write(RAW_TABLE, raw), QUARANTINE: store.write(QUARANTINE, bad)})
    raw, bad = store.read_all([RAW_TABLE, QUARANTINE])
    return raw, bad


def _load_delivered(spark: SparkSession, source_dir: str, strict: bool) -> tuple[DataFrame, DataFrame]:
    return load_landing(landing_lines(spark, source_dir), strict, store_for(spark, source_dir, "landing"))


def csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered file into one all-text raw table; fails on a malformed record."""
    return _load_delivered(spark, source_dir, strict=True)[0]


def csv_ingest_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered files into the raw table, setting malformed records aside."""
    return _load_delivered(spark, source_dir, strict=False)[0]


def quarantined_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records set aside by ``csv_ingest_quarantine``: file, first line, field count, raw text."""
    return _load_delivered(spark, source_dir, strict=False)[1]


def stage_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed field that fails to parse as its staged type.

    The landed rows are staged leniently (listed values become NULL) and the
    list is published as a quarantine table together with them.
    """
    raw, _ = _load_delivered(spark, source_dir, strict=False)
    store = store_for(spark, source_dir, "landing")
    store.commit({"malformed_values": store.write("malformed_values", malformed_values(raw)),
                  "staged_sales": store.write("staged_sales", stage(raw, strict=False))})
    return store.read("malformed_values")


def load_remaining(store: TableStore, lines: DataFrame, attempts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load each delivered file that neither ``attempts`` nor the store's own log has as loaded.

    Returns the files that were left to load (see ``files_to_load``) and one
    new log row for each: file_name, attempt_no, status, records_loaded,
    records_quarantined. Records, quarantined records and log rows are
    appended to the store in one commit, so a run that is stopped leaves none
    of them and the next one loads the same files. Row ids go on from the
    greatest one stored.
    """
    earlier = store.has([RAW_TABLE, QUARANTINE, LOAD_LOG])
    files = files_to_load(lines, attempts)
    if earlier:
        files = files.join(store.read(LOAD_LOG).select("file_name"), "file_name", "left_anti")
    parsed = parse_once(lines.join(files.select("file_name"), "file_name", "left_semi"))
    raw, bad = landing.split_records(parsed)
    if earlier:
        top = store.read(RAW_TABLE).agg(F.coalesce(F.max(ROW_ID), F.lit(0)).alias("_top"))
        raw = raw.crossJoin(F.broadcast(top)).select(
            (F.col(ROW_ID) + F.col("_top")).alias(ROW_ID), *RAW_COLUMNS)
    records = parsed.groupBy("file_name").agg(F.count_if("well_formed").alias("good"),
                                              F.count_if(~F.col("well_formed")).alias("bad"))
    log = files.join(records, "file_name", "left").select(
        "file_name", (F.col("attempts") + 1).alias("attempt_no"), F.lit("loaded").alias("status"),
        F.coalesce("good", F.lit(0)).cast("bigint").alias("records_loaded"),
        F.coalesce("bad", F.lit(0)).cast("bigint").alias("records_quarantined"))
    paths = {RAW_TABLE: store.write(RAW_TABLE, raw), QUARANTINE: store.write(QUARANTINE, bad),
             LOAD_LOG: store.write(LOAD_LOG, log)}
    store.commit(paths, append=True)
    return files, store.spark.read.parquet(paths[LOAD_LOG])


def ingest_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the delivered files that stopped or failed attempts left out; the list of these files."""
    return load_remaining(store_for(spark, source_dir, "resumed"), landing_lines(spark, source_dir),
                          read_table(spark, source_dir, "load_attempts"))[0]


def resume_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the delivered files that earlier attempts left out; the outcome of each file.

    It keeps a raw table and log of its own, apart from those of ``ingest_resume``.
    """
    return load_remaining(store_for(spark, source_dir, "resume-load"), landing_lines(spark, source_dir),
                          read_table(spark, source_dir, "load_attempts"))[1]


def delivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of each delivered file, against the log of earlier loads."""
    return deliveries.delivery_audit(landing_lines(spark, source_dir), read_table(spark, source_dir, "load_attempts"))


def files_to_load(lines: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per delivered file name with no attempt whose status is 'loaded'.

    Columns: file_name, attempts, last_status (latest attempt's status,
    lower-cased and trimmed; ties to the greater attempt_id), first_arrived_at.
    """
    files = lines.groupBy("file_name").agg(F.min("arrived_at").alias("first_arrived_at"))
    status = F.lower(F.btrim(F.col("status"), F.lit(" ")))
    per_file = attempts.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(status, F.struct("started_at", "attempt_id")).alias("last_status"),
        F.max((status == "loaded").cast("int")).alias("_loaded"))
    joined = files.join(per_file, "file_name", "left")
    return (joined.where(F.coalesce(F.col("_loaded"), F.lit(0)) == 0)
            .select("file_name", F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
                    "last_status", "first_arrived_at"))


def raw_columns() -> list[str]:
    return [ROW_ID, *RAW_COLUMNS]
