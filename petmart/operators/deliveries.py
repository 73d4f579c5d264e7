"""What became of each delivered file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petmart.functions.money import money_sum, out
from petmart.functions.text import malformed_sql, q
from petmart.model import RAW_COLUMNS, RAW_KIND, ROW_ID
from petmart.operators.staging import CHECKED_COLUMNS, stage
from petmart.operators.star import sale_amount
from petmart.sources import landing


def file_versions(lines: DataFrame) -> DataFrame:
    """Per file name: how often it was delivered, and whether any later text differs from the earliest.

    Texts are compared by line count and a 128-bit digest of their numbered lines.
    """
    texts = lines.dropDuplicates(["file_name", "arrived_at", "line_no"]).groupBy("file_name", "arrived_at").agg(
        F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("line_no", "line")), F.bit_xor(F.xxhash64("line", "line_no"))).alias("digest"))
    return texts.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"), (F.count_distinct("digest") > 1).alias("later_differs"))


def file_contents(parsed: DataFrame) -> DataFrame:
    """Per file of ``parsed`` records: its records, those set aside, values that do not parse, and dated revenue."""
    fields = F.when(F.col("well_formed"), F.col("fields"))
    raw = parsed.select("file_name", "well_formed", F.col("record_no").alias(ROW_ID),
                        *[F.get(fields, F.lit(i)).alias(c) for i, c in enumerate(RAW_COLUMNS)])
    unparsed = " + ".join(f"CAST({malformed_sql(q(c), RAW_KIND[c])} AS INT)" for c in CHECKED_COLUMNS)
    staged = stage(raw.selectExpr("*", f"{unparsed} AS unparsed"), strict=False, keep=["file_name", "well_formed", "unparsed"])
    dated = F.col("sale_date").isNotNull()
    return staged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~F.col("well_formed")).alias("quarantined"),
        F.sum("unparsed").alias("unparsed_values"), F.count_if(F.col("well_formed") & ~dated).alias("undated"),
        money_sum(F.when(dated, sale_amount())).alias("revenue"))


def delivery_audit(lines: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per delivered file: its deliveries, what its records came to, and whether the load log agrees.

    The earliest delivery counts. The log's number is that of the latest
    attempt that loaded the file, NULL if there is none.
    """
    loaded = attempts.where(F.lower(F.btrim("status", F.lit(" "))) == "loaded").groupBy("file_name").agg(
        F.max_by("records_loaded", F.struct("started_at", "attempt_id")).alias("logged_records"))
    files = (file_versions(lines).join(file_contents(landing.parsed_records(lines)), "file_name", "left")
             .join(loaded, "file_name", "left"))
    counts = ("records", "quarantined", "unparsed_values", "undated")
    audited = files.select(
        "file_name", "deliveries", "later_differs", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        out(F.coalesce("revenue", F.lit(0))).alias("revenue"), "logged_records")
    return audited.withColumn("log_agrees", F.col("logged_records") == F.col("records"))
