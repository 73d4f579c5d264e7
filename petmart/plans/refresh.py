"""Bringing the published marts up to date after an append, from the new facts alone.

Beside the six marts lie the sums per key that they are made from, and the
list of fact folders these sums hold. A refresh sums the folders that the list
lacks, adds them to the stored sums and makes the marts from those and the
dimensions: earlier facts are not read again. Marts, sums and list are
replaced in one commit, so a refresh that fails leaves all of them as they
were, and no sale is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.operators import marts as mart_ops
from petmart.operators.marts import SALES_TOTALS
from petmart.operators.star import STAR_TABLES, Star
from petmart.plans.append import append_deliveries, grown_star
from petmart.plans.build import MART_REVENUE, MART_TABLES, ensure_star, marts_source, publish_sorted_tables, published_marts
from petmart.plans.ingest import landing_lines
from petmart.sinks.store import TableStore, new_version, store_for

#: The fact folders whose sales the stored totals hold: path.
SUMMED = "summed_facts"


def _write_summed(store: TableStore, paths: list[str], version: str) -> str:
    return store.write(SUMMED, store.spark.createDataFrame([(p,) for p in paths], "path string"), version=version)


def growing_marts(spark: SparkSession, source_dir: str) -> TableStore:
    """The store of the marts that follow the growing star; at first they are those of the raw sales."""
    star = ensure_star(spark, source_dir)
    built_from = marts_source(spark, source_dir)
    store = store_for(spark, source_dir, "grown-marts")
    if not store.has([*MART_TABLES, *SALES_TOTALS, SUMMED], built_from):
        published_marts(spark, source_dir)
        first = store_for(spark, source_dir, "marts").published()
        version = new_version()
        paths = {name: first[name].paths[0] for name in MART_TABLES}
        for name in SALES_TOTALS:
            paths[name] = store.write(name, mart_ops.sales_totals(star, name), version=version)
        facts = store_for(spark, source_dir, "warehouse").published()["fact_sales"].paths
        paths[SUMMED] = _write_summed(store, list(facts), version)
        store.commit(paths, mart_ops.MART_SORT_KEYS, built_from=built_from)
    return store


def refresh_marts(star_store: TableStore, store: TableStore) -> bool:
    """Bring the marts in ``store`` up to date with the star in ``star_store``; whether it had new facts."""
    spark = store.spark
    current = star_store.published()
    facts = current["fact_sales"].paths
    summed = {r["path"] for r in store.read(SUMMED).collect()}  # one row per append
    new = [path for path in facts if path not in summed]
    if not new:
        return False
    dimensions = [spark.read.parquet(*current[name].paths) for name in STAR_TABLES if name != "fact_sales"]
    star = Star(*dimensions, spark.read.parquet(*new))
    version = new_version()
    beside = {SUMMED: _write_summed(store, list(facts), version)}
    for name, earlier in zip(SALES_TOTALS, store.read_all(list(SALES_TOTALS))):
        totals = mart_ops.add_totals(name, earlier, mart_ops.sales_totals(star, name))
        beside[name] = store.write(name, totals, version=version)
    stored = {name: spark.read.parquet(beside[name]) for name in SALES_TOTALS}
    publish_sorted_tables(store, mart_ops.build_marts(star, stored), mart_ops.MART_SORT_KEYS,
                          built_from=store.published()[SUMMED].built_from, beside=beside)
    return True


def _size(name: str, mart: DataFrame, moment: str) -> DataFrame:
    revenue = F.coalesce(F.sum(F.col(MART_REVENUE[name]).cast("decimal(18,2)")), F.lit(0))
    return mart.agg(F.count(F.lit(1)).alias(f"rows_{moment}"), revenue.cast("double").alias(f"revenue_{moment}"))


def mart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append all new deliveries to the star, then refresh its marts; each mart's size before and after."""
    store = growing_marts(spark, source_dir)
    before = store.read_all(MART_TABLES)
    star_store = grown_star(spark, source_dir)
    append_deliveries(star_store, landing_lines(spark, source_dir))
    refresh_marts(star_store, store)
    result = None
    for name, old, new in zip(MART_TABLES, before, store.read_all(MART_TABLES)):
        row = _size(name, old, "before").crossJoin(_size(name, new, "after")).select(
            F.lit(name).alias("table_name"), "rows_before", "rows_after", "revenue_before", "revenue_after")
        result = row if result is None else result.unionByName(row)
    return result
