"""Adding newly delivered sales to a stored star, without rebuilding it.

The grown star starts from the published star of the raw sales, whose folders
it names and never copies or changes. Each append writes only what is new:
members the dimensions lack, unseen dates, the delivered sales as facts. They
become visible together with the quarantined records and the list of loaded
files in one commit, so a failed append leaves the star as it was, and a file
that was appended once is never appended again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.model import ROW_ID
from petmart.operators import star as star_ops
from petmart.operators.keys import add_natural_keys
from petmart.operators.staging import stage
from petmart.operators.star import DIMENSIONS, STAR_TABLES
from petmart.plans.build import ensure_star
from petmart.plans.ingest import QUARANTINE, landing_lines, parse_once
from petmart.sinks.store import TableStore, new_version, store_for
from petmart.sources import landing

#: Files whose sales the star holds: file_name, records.
APPENDED = "appended_files"


def continue_star(base: TableStore, grown: TableStore) -> None:
    """Let ``grown`` start from the star that ``base`` publishes, unless it already continues that one."""
    current = base.published()
    version = current["fact_sales"].paths[0]
    if grown.has([*STAR_TABLES, APPENDED], version):
        return
    spark = grown.spark
    none = {
        APPENDED: spark.createDataFrame([], "file_name string, records long"),
        QUARANTINE: spark.createDataFrame(
            [], "file_name string, first_line long, record_no long, field_count int, raw_text string"),
    }
    paths = {name: grown.write(name, table) for name, table in none.items()}
    for name in ("staged_sales", *STAR_TABLES):
        (paths[name],) = current[name].paths
    grown.commit(paths, built_from=version)


def new_members(dimension: DataFrame, delivered: DataFrame, entity: str) -> DataFrame:
    """Members of ``delivered`` sales that ``dimension`` lacks, numbered onward from its greatest key."""
    nk, key = f"{entity}_nk", f"{entity}_key"
    unknown = delivered.join(dimension.select(nk), nk, "left_anti")
    top = dimension.agg(F.coalesce(F.max(key), F.lit(0)).alias("_top"))
    members = DIMENSIONS[entity](unknown).crossJoin(F.broadcast(top))
    return members.withColumn(key, (F.col(key) + F.col("_top")).cast("int")).select(*dimension.columns)


def append_deliveries(store: TableStore, lines: DataFrame) -> bool:
    """Append the sales of the delivered files that the star does not hold yet; whether there were any.

    Values that do not parse become NULL. Members and facts already stored keep
    their keys and rows.
    """
    spark = store.spark
    known = store.read(APPENDED).select("file_name")
    parsed = parse_once(lines.join(known, "file_name", "left_anti"))
    files = parsed.groupBy("file_name").agg(F.count_if("well_formed").alias("records"))
    if files.isEmpty():
        return False
    star = dict(zip(STAR_TABLES, store.read_all(STAR_TABLES)))
    raw, bad = landing.split_records(parsed)
    top = star["fact_sales"].agg(F.coalesce(F.max("sale_key"), F.lit(0)).alias("_top"))
    raw = raw.crossJoin(F.broadcast(top)).withColumn(ROW_ID, F.col(ROW_ID) + F.col("_top")).drop("_top")

    version = new_version()
    paths = {"staged_sales": store.write("staged_sales", add_natural_keys(stage(raw, strict=False)), version=version)}
    delivered = spark.read.parquet(paths["staged_sales"])
    members = {}
    for entity in DIMENSIONS:
        name = f"dim_{entity}s"
        paths[name] = store.write(name, new_members(star[name], delivered, entity), version=version)
        members[entity] = star[name].unionByName(spark.read.parquet(paths[name]))
    dates = star_ops.dim_dates(delivered).join(star["dim_dates"].select("date_key"), "date_key", "left_anti")
    paths["dim_dates"] = store.write("dim_dates", dates.select(*star["dim_dates"].columns), version=version)
    paths["fact_sales"] = store.write("fact_sales", star_ops.fact_sales(delivered, members), version=version)
    paths[QUARANTINE] = store.write(QUARANTINE, bad, version=version)
    paths[APPENDED] = store.write(APPENDED, files, version=version)
    store.commit(paths, built_from=store.published()["fact_sales"].built_from, append=True)
    return True


def grown_star(spark: SparkSession, source_dir: str) -> TableStore:
    """The store of the star that deliveries are appended to, up to date with the raw sales it starts from."""
    ensure_star(spark, source_dir)
    store = store_for(spark, source_dir, "grown-warehouse")
    continue_star(store_for(spark, source_dir, "warehouse"), store)
    return store


def warehouse_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append all delivered files that are not in the star yet; the facts of every delivered sale."""
    store = grown_star(spark, source_dir)
    append_deliveries(store, landing_lines(spark, source_dir))
    first = ensure_star(spark, source_dir).fact_sales.agg(F.coalesce(F.max("sale_key"), F.lit(0)).alias("_top"))
    facts = store.read("fact_sales")
    return facts.crossJoin(F.broadcast(first)).where(F.col("sale_key") > F.col("_top")).drop("_top")
