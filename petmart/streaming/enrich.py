"""Delivered sales joined to the stored star as they land; sales of unknown members wait.

The stream has two sources: the delivered lines, and the commits of the store
that holds the star. Either starts a micro-batch, so an append to the star lets
waiting sales go even when no further file is delivered. Each micro-batch

1. ingests its lines as the file ingest does,
2. adds the new records' sales to those that the batch before left waiting,
3. joins them to the star as it is now, and writes all of them under the
   batch's own ``batch_id=N`` folder. Sales with all their members are out for
   good; the others wait for the next batch.

A replayed batch starts from the same waiting sales and overwrites its own
folder, so a restart at any point neither loses nor repeats a sale. One stream
follows one star: its surrogate keys must stay what they are, as appends keep them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petmart.model import RAW_COLUMNS, ROW_ID
from petmart.operators.keys import add_natural_keys
from petmart.operators.staging import stage
from petmart.operators.star import sale_amount
from petmart.sinks.store import COMMITS, TableStore
from petmart.streaming.ingest import LEDGER_SCHEMA, IngestFolders, ingest_batch
from petmart.streaming.sinks import BATCH, batch_folder

#: What a sale takes from each of its members, beside the surrogate key.
ATTRIBUTES = {"customer": "customer_country", "product": "product_category", "store": "store_city",
              "supplier": "supplier_country"}

_SALE = "file_name string, record_no long, sale_date date, sale_quantity int, sale_total_price double"
_KEYS = ", ".join(f"{entity}_nk string" for entity in ATTRIBUTES)
_MEMBERS = ", ".join(f"{entity}_key int, {attribute} string" for entity, attribute in ATTRIBUTES.items())


def _sales_folder(folders: IngestFolders) -> str:
    return f"{folders.root}/sales"


def dated_sales(records: DataFrame) -> DataFrame:
    """The sales with a date among ingested records, with their members' natural keys.

    Values that do not parse are NULL; measures follow the rules of the sales fact.
    """
    staged = stage(records.withColumn(ROW_ID, F.lit(0)), strict=False, keep=["file_name", "record_no"])
    return add_natural_keys(staged.where(F.col("sale_date").isNotNull())).select(
        "file_name", "record_no", "sale_date", F.coalesce("sale_quantity", F.lit(0)).alias("sale_quantity"),
        sale_amount().alias("sale_total_price"), *[f"{entity}_nk" for entity in ATTRIBUTES])


def with_members(sales: DataFrame, star: TableStore) -> DataFrame:
    """``sales`` with the surrogate key and attribute of each member, NULL where the star lacks it, and ``complete``."""
    dimensions = star.read_all([f"dim_{entity}s" for entity in ATTRIBUTES])
    for (entity, attribute), dimension in zip(ATTRIBUTES.items(), dimensions):
        sales = sales.join(dimension.select(f"{entity}_nk", f"{entity}_key", attribute), f"{entity}_nk", "left")
    known = reduce(lambda a, b: a & b, [F.col(f"{entity}_key").isNotNull() for entity in ATTRIBUTES])
    return sales.withColumn("complete", known)


def _new_records(spark: SparkSession, batch_id: int, folders: IngestFolders) -> DataFrame:
    """Records of this batch without those that earlier parts of the same deliveries already gave."""
    raw = ", ".join(f"`{c}` string" for c in RAW_COLUMNS)
    records = spark.read.schema(f"file_name string, record_no long, {raw}").parquet(batch_folder(folders.records, batch_id))
    ledger = spark.read.parquet(folders.ledger)
    names = ledger.where(F.col(BATCH) == batch_id).select("file_name")
    earlier = [r[0] for r in ledger.where(F.col(BATCH) < batch_id).join(names, "file_name", "left_semi")
               .select(BATCH).distinct().collect()]  # which folders to read; mostly none
    for batch in earlier:
        seen = spark.read.parquet(batch_folder(folders.records, batch)).select("file_name", "record_no")
        records = records.join(seen, ["file_name", "record_no"], "left_anti")
    return records


def enrich_batch(events: DataFrame, batch_id: int, star: TableStore, folders: IngestFolders) -> None:
    """Take in one micro-batch of delivered lines and commits of the star (idempotent per ``batch_id``)."""
    spark = events.sparkSession
    ingest_batch(events.where("NOT committed").drop("committed"), batch_id, folders)
    before = spark.read.schema(f"{_SALE}, {_KEYS}, complete boolean").parquet(batch_folder(_sales_folder(folders), batch_id - 1))
    waiting = before.where("NOT complete").drop("complete")
    sales = waiting.unionByName(dated_sales(_new_records(spark, batch_id, folders)))
    with_members(sales, star).write.mode("overwrite").parquet(batch_folder(_sales_folder(folders), batch_id))


def start_sales_with_members(lines: DataFrame, star: TableStore, folders: IngestFolders,
                             trigger: dict | None = None) -> StreamingQuery:
    """Join a stream of delivered lines to the star that ``star`` publishes.

    Empty folders of a batch -1 are written first, so that the first batch finds
    nothing ingested and nothing waiting; writing them again on restart changes nothing.
    """
    spark = lines.sparkSession
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("overwrite").parquet(batch_folder(folders.ledger, -1))
    spark.createDataFrame([], f"{_SALE}, {_KEYS}, {_MEMBERS}, complete boolean").write.mode("overwrite").parquet(
        batch_folder(_sales_folder(folders), -1))
    commits = spark.readStream.schema("table_name string").parquet(f"{star.root}/{COMMITS}").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in lines.schema], F.lit(True).alias("committed"))
    events = lines.withColumn("committed", F.lit(False)).unionByName(commits)
    writer = (events.writeStream.foreachBatch(lambda batch, batch_id: enrich_batch(batch, batch_id, star, folders))
              .option("checkpointLocation", folders.checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def sales_with_members(spark: SparkSession, folders: IngestFolders) -> DataFrame:
    """All sales that are out: file_name, record_no, date and measures, each member's surrogate key and attribute."""
    members = [c for entity, attribute in ATTRIBUTES.items() for c in (f"{entity}_key", attribute)]
    return spark.read.parquet(_sales_folder(folders)).where("complete").select(
        "file_name", "record_no", "sale_date", "sale_quantity", "sale_total_price", *members)


def waiting_sales(spark: SparkSession, folders: IngestFolders) -> DataFrame:
    """(file_name, record_no, missing) of the sales that still wait, with the kinds of member the star lacks."""
    sales = spark.read.parquet(_sales_folder(folders))
    last = sales.agg(F.max(BATCH)).first()[0]
    missing = F.array_compact(F.array(*[F.when(F.col(f"{entity}_key").isNull(), F.lit(entity)) for entity in ATTRIBUTES]))
    return sales.where((F.col(BATCH) == last) & ~F.col("complete")).select("file_name", "record_no", missing.alias("missing"))
