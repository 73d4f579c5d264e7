"""The two batch jobs and the jobs that publish, audit and lay out their tables.

``warehouse_build`` stages and keys the raw rows once, stores that staging
table, builds the seven star tables from it and publishes them as one set.
``mart_build`` reads the published star, checks every mart against the sink
contract and publishes the six marts sorted by their keys, again as one set.
Both write new versions and commit at the end (see ``petmart.sinks.store``),
so a stopped run leaves the earlier tables readable and a rerun gives the
same tables: surrogate keys are a function of the rows, never carried over.

Each source folder gets its own store under the session's work folder.
"""

from __future__ import annotations

import hashlib
import inspect
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petmart import model
from petmart.functions import keys as key_functions
from petmart.functions import money, text
from petmart.functions.money import money_sum, out, round_money
from petmart.model import ROW_ID
from petmart.operators import changes, keys, layout, metrics, staging
from petmart.operators import marts as mart_ops
from petmart.operators import star as star_ops
from petmart.operators.keys import add_natural_keys
from petmart.operators.staging import stage
from petmart.operators.star import STAR_TABLES, Star
from petmart.plans.ingest import RAW_TABLE, landing_lines, load_landing
from petmart.session import checkpoint_dir
from petmart.sinks.store import TableStore, new_version, store_for
from petmart.sources.tables import read_raw_sales, table_version

MART_TABLES = tuple(mart_ops.MART_SORT_KEYS)

#: The column that holds each mart's revenue.
MART_REVENUE = {**dict.fromkeys(MART_TABLES, "total_revenue"), "report_customer_sales": "total_spent"}

# Scalar column types a published table may hold.
ALLOWED_TYPES = (T.StringType, T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType,
                 T.FloatType, T.DecimalType, T.DateType, T.TimestampType, T.BooleanType)


class ContractViolation(ValueError):
    """A mart broke the sink contract; nothing was published."""


class InvariantViolation(AssertionError):
    """A finished build broke one of the laws a correct build keeps."""


def _counts(spark: SparkSession, tables: Mapping[str, DataFrame], name_col: str = "table_name",
            count_col: str = "row_count") -> DataFrame:
    # One small aggregate per table, unioned; over stored Parquet each count reads footers only.
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
             .select(F.lit(name).alias(name_col), count_col) for name, df in tables.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def _code_version(*modules: ModuleType) -> str:
    """A digest of the modules' source: tables stored by other code count as out of date."""
    return hashlib.sha1("".join(map(inspect.getsource, modules)).encode()).hexdigest()[:12]


# The first job: the star schema.

def _star_source(spark: SparkSession, source_dir: str) -> str:
    """What the star is built from: the raw table's files and the code that makes the star of them."""
    code = _code_version(model, text, money, key_functions, staging, keys, star_ops)
    return f"{table_version(spark, source_dir, 'mock_data')}-{code}"


def write_star(store: TableStore, keyed: DataFrame, built_from: str | None = None) -> dict[str, str]:
    """Store the keyed staging table, then the five entity dimensions, calendar and fact.

    Dimensions and the fact are built from the stored staging table, and the
    fact from the stored dimensions, so no step recomputes the staging
    projection and every step restarts from stored files after a lost executor.
    The dimensions do not need each other and are written side by side, so the
    last tasks of one leave no core idle.
    """
    spark = store.spark
    version = new_version()
    paths = {"staged_sales": store.write("staged_sales", keyed, version=version)}
    staged = spark.read.parquet(paths["staged_sales"])
    builders = {**{f"dim_{entity}s": build for entity, build in star_ops.DIMENSIONS.items()}, "dim_dates": star_ops.dim_dates}
    with ThreadPoolExecutor(len(builders)) as pool:
        paths.update(zip(builders, pool.map(lambda name: store.write(name, builders[name](staged), version=version), builders)))
    stored_dims = {entity: spark.read.parquet(paths[f"dim_{entity}s"]) for entity in star_ops.DIMENSIONS}
    paths["fact_sales"] = store.write("fact_sales", star_ops.fact_sales(staged, stored_dims), version=version)
    store.commit(paths, built_from=built_from)
    return paths


def published_star(store: TableStore) -> Star:
    return Star(*store.read_all(STAR_TABLES))


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the seven star tables; one row count per table plus the raw table."""
    store = store_for(spark, source_dir, "warehouse")
    built_from = _star_source(spark, source_dir)
    raw = read_raw_sales(spark, source_dir)
    write_star(store, add_natural_keys(stage(raw)), built_from)
    star = published_star(store)
    return _counts(spark, {"mock_data": raw, **star.tables()})


def ensure_star(spark: SparkSession, source_dir: str) -> Star:
    """The published star of ``source_dir``, built anew if there is none or its raw table or code has changed."""
    store = store_for(spark, source_dir, "warehouse")
    built_from = _star_source(spark, source_dir)
    if not store.has(STAR_TABLES, built_from):
        write_star(store, add_natural_keys(stage(read_raw_sales(spark, source_dir))), built_from)
    return published_star(store)


# The second job: the marts.

def contract_report(tables: Mapping[str, DataFrame], sort_keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per table: disallowed column types, rows with a NULL sort key, and the verdict.

    Types are read from the schema; the NULL count is one aggregate per table.
    """
    parts = []
    for name, df in tables.items():
        bad = sorted(f.name for f in df.schema.fields if not isinstance(f.dataType, ALLOWED_TYPES))
        keys = sort_keys[name]
        null_key = F.lit(False)
        for k in keys:
            null_key = null_key | F.col(k).isNull()
        bad_col = F.array(*[F.lit(b) for b in bad]).cast("array<string>")
        parts.append(df.agg(F.count_if(null_key).cast("bigint").alias("null_key_rows")).select(
            F.lit(name).alias("table_name"), bad_col.alias("bad_columns"), "null_key_rows",
            ((F.size(bad_col) == 0) & (F.col("null_key_rows") == 0)).alias("passed")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def check_contract(tables: Mapping[str, DataFrame], sort_keys: Mapping[str, Sequence[str]]) -> list:
    """The contract rows; raises ``ContractViolation`` when any table fails."""
    rows = contract_report(tables, sort_keys).collect()
    failed = [r["table_name"] for r in rows if not r["passed"]]
    if failed:
        raise ContractViolation(f"not published, sink contract broken by: {', '.join(sorted(failed))}")
    return rows


def publish_sorted_tables(store: TableStore, tables: Mapping[str, DataFrame],
                          sort_keys: Mapping[str, Sequence[str]], built_from: str | None = None,
                          beside: Mapping[str, str] | None = None) -> dict[str, str]:
    """Write each table sorted by its key, check it, then commit them all together.

    ``beside`` names folders of further tables, already written, for the same commit.

    Column types are checked from the schemas before anything is written. The
    NULL-key check then runs over the written, not yet committed copies, so
    each table is computed once; when a table fails nothing is committed and
    readers keep the earlier published set.
    """
    schema_only = {name: df.limit(0) for name, df in tables.items()}
    bad_types = [r["table_name"] for r in contract_report(schema_only, sort_keys).collect()
                 if r["bad_columns"]]
    if bad_types:
        raise ContractViolation(f"not published, disallowed column types in: {', '.join(sorted(bad_types))}")
    version = new_version()
    paths = {name: store.write(name, df, sort_key=sort_keys[name], version=version)
             for name, df in tables.items()}
    check_contract({name: store.spark.read.parquet(path) for name, path in paths.items()}, sort_keys)
    store.commit({**paths, **(beside or {})}, sort_keys, built_from=built_from)
    return paths


def marts_source(spark: SparkSession, source_dir: str) -> str:
    """What the marts are built from: the published star and the code that makes the marts of it."""
    star = store_for(spark, source_dir, "warehouse").published()["fact_sales"].paths[0]
    return f"{star}#{_code_version(mart_ops, metrics, keys, money)}"


def write_marts(spark: SparkSession, source_dir: str) -> TableStore:
    star = ensure_star(spark, source_dir)
    store = store_for(spark, source_dir, "marts")
    publish_sorted_tables(store, mart_ops.build_marts(star), mart_ops.MART_SORT_KEYS,
                          built_from=marts_source(spark, source_dir))
    return store


def mart_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the six marts from the published star and publish them sorted; their row counts."""
    store = write_marts(spark, source_dir)
    return _counts(spark, dict(zip(MART_TABLES, store.read_all(MART_TABLES))))


def published_marts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The six marts as stored.

    They are built first if none was ever published or the star has changed
    since. A mart missing from a published set is an error.
    """
    ensure_star(spark, source_dir)
    store = store_for(spark, source_dir, "marts")
    versions = {mart.built_from for mart in store.published().values()}
    if versions != {marts_source(spark, source_dir)}:
        write_marts(spark, source_dir)
    return dict(zip(MART_TABLES, store.read_all(MART_TABLES)))


def publish_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the product sales mart sorted by (rank, key) and read it back in stored order."""
    star = ensure_star(spark, source_dir)
    store = store_for(spark, source_dir, "published")
    name = "report_product_sales"
    publish_sorted_tables(store, {name: mart_ops.report_product_sales(star)},
                          {name: mart_ops.MART_SORT_KEYS[name]})
    return store.read_in_stored_order(name)


def publish_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sink-contract check of each of the six marts."""
    marts = mart_ops.build_marts(ensure_star(spark, source_dir))
    return contract_report(marts, mart_ops.MART_SORT_KEYS)


def audit_published(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each published mart with the row total read back from storage."""
    return _counts(spark, published_marts(spark, source_dir), count_col="total_rows")


def audit_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the raw table, the seven star tables and the six marts."""
    star = ensure_star(spark, source_dir)
    return _counts(spark, {"mock_data": read_raw_sales(spark, source_dir), **star.tables(),
                           **published_marts(spark, source_dir)})


# Audits of a finished build.

def _scalar_check(name: str, df: DataFrame, passed: F.Column) -> DataFrame:
    return df.agg(passed.alias("passed")).select(F.lit(name).alias("check_name"), "passed")


def invariant_checks(star: Star, marts: Mapping[str, DataFrame], raw: DataFrame) -> DataFrame:
    """One row per law of a correct build, with whether it holds."""
    fact = star.fact_sales
    dated = star.dated_fact()
    checks = []
    raw_n = raw.agg(F.count(F.lit(1)).alias("n"))
    checks.append(fact.agg(F.count(F.lit(1)).alias("f")).crossJoin(raw_n)
                  .select(F.lit("fact_rows_equal_raw").alias("check_name"), (F.col("f") == F.col("n")).alias("passed")))
    for entity in ("customers", "sellers", "suppliers", "stores", "products"):
        dim = star.tables()[f"dim_{entity}"]
        key = F.col(f"{entity[:-1]}_key")
        dense = ((F.count(F.lit(1)) == 0)
                 | ((F.min(key) == 1) & (F.max(key) == F.count(F.lit(1)))
                    & (F.count_distinct(key) == F.count(F.lit(1))) & (F.count(key) == F.count(F.lit(1)))))
        checks.append(_scalar_check(f"dense_keys_{entity}", dim, dense))
    missing = None
    for entity in ("customer", "seller", "supplier", "store", "product"):
        key = f"{entity}_key"
        dim_keys = star.tables()[f"dim_{entity}s"].select(key)
        lost = fact.select(key).join(dim_keys, key, "left_anti")
        n = lost.agg(F.count(F.lit(1)).alias("n"))
        missing = n if missing is None else missing.unionByName(n)
    checks.append(_scalar_check("fact_keys_resolve", missing, F.sum("n") == 0))
    unresolved = (fact.where(F.col("date_key").isNotNull()).select("date_key")
                  .join(star.dim_dates.select("date_key"), "date_key", "left_anti"))
    checks.append(_scalar_check("dates_resolve", unresolved, F.count(F.lit(1)) == 0))
    revenue = dated.agg(F.coalesce(money_sum("sale_total_price"), F.lit(0)).alias("fact_revenue"),
                        F.sum("sale_quantity").cast("bigint").alias("fact_units"))
    gaps = None
    for name, column in (("report_product_sales", "total_revenue"), ("report_customer_sales", "total_spent"),
                         ("report_store_sales", "total_revenue"), ("report_supplier_sales", "total_revenue"),
                         ("report_time_sales", "total_revenue"), ("report_product_quality", "total_revenue")):
        m = marts[name].agg(F.coalesce(F.sum(F.col(column).cast("decimal(18,2)")), F.lit(0)).alias("mart_revenue"),
                            F.count(F.lit(1)).alias("mart_rows"))
        ok = m.crossJoin(revenue).select(
            (F.abs(F.col("mart_revenue") - F.col("fact_revenue")) <= F.col("mart_rows") * F.lit(0.01)).alias("ok"))
        gaps = ok if gaps is None else gaps.unionByName(ok)
    checks.append(_scalar_check("mart_revenue_matches", gaps, F.bool_and("ok")))
    units = marts["report_product_sales"].agg(F.sum("total_units_sold").cast("bigint").alias("mart_units"))
    checks.append(units.crossJoin(revenue).select(
        F.lit("units_match").alias("check_name"),
        (F.coalesce(F.col("mart_units"), F.lit(0)) == F.coalesce(F.col("fact_units"), F.lit(0))).alias("passed")))
    result = checks[0]
    for c in checks[1:]:
        result = result.unionByName(c)
    return result


def star_invariants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit the published star and marts; fails the run when a law is broken."""
    star = ensure_star(spark, source_dir)
    raw = read_raw_sales(spark, source_dir)
    rows = invariant_checks(star, published_marts(spark, source_dir), raw).collect()
    broken = sorted(r["check_name"] for r in rows if not r["passed"])
    if broken:
        raise InvariantViolation(f"broken build laws: {', '.join(broken)}")
    return spark.createDataFrame([(r["check_name"], bool(r["passed"])) for r in rows],
                                 "check_name string, passed boolean")


# Refresh after new deliveries.

def combined_raw_keyed(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """(raw rows, keyed staged rows) of mock_data plus the landed records.

    Landed records keep their load numbering, shifted past the greatest
    existing row id by a one-row broadcast, and are staged leniently: a
    value that fails to parse becomes NULL (it is listed by the stage
    quarantine). Existing rows are staged strictly, as in the first job.
    """
    raw = read_raw_sales(spark, source_dir)
    landed, _ = load_landing(landing_lines(spark, source_dir), strict=False,
                             store=store_for(spark, source_dir, "landing"))
    top = raw.agg(F.coalesce(F.max(ROW_ID), F.lit(0)).alias("_top"))
    shifted = (landed.crossJoin(F.broadcast(top))
               .withColumn(ROW_ID, (F.col(ROW_ID) + F.col("_top")).cast("bigint")).drop("_top")
               .select(*raw.columns))
    keyed = add_natural_keys(stage(raw).unionByName(stage(shifted, strict=False)))
    return raw.unionByName(shifted), keyed


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and republish the star over raw rows plus newly landed files."""
    store = store_for(spark, source_dir, "refreshed")
    combined, keyed = combined_raw_keyed(spark, source_dir)
    paths = write_star(store, keyed)
    star = published_star(store)
    raw_rows = spark.read.parquet(paths["staged_sales"])
    return _counts(spark, {"raw_rows": raw_rows, **star.tables()})


def star_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a rebuild over newly landed files changes in the dimensions of the star."""
    warehouse_refresh(spark, source_dir)
    return changes.star_changes(ensure_star(spark, source_dir), published_star(store_for(spark, source_dir, "refreshed")))


# From delivered files to marts.

def build_landed_star(spark: SparkSession, source_dir: str) -> Star:
    """Build and publish the star of the stored raw table of landed sales; values that do not parse become NULL."""
    landed = store_for(spark, source_dir, "landing").read(RAW_TABLE)
    store = store_for(spark, source_dir, "landed-warehouse")
    write_star(store, add_natural_keys(stage(landed, strict=False)))
    return published_star(store)


def build_landed_marts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Build and publish the six marts of the stored star of landed sales."""
    star = published_star(store_for(spark, source_dir, "landed-warehouse"))
    store = store_for(spark, source_dir, "landed-marts")
    publish_sorted_tables(store, mart_ops.build_marts(star), mart_ops.MART_SORT_KEYS)
    return dict(zip(MART_TABLES, store.read_all(MART_TABLES)))


def landing_to_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the delivered files, build the star, then the marts; rows and revenue of each stored table.

    Each of the three steps reads only what the one before it published, so
    they can also run as applications of their own, and a failed step leaves
    every earlier table readable.
    """
    raw, _ = load_landing(landing_lines(spark, source_dir), strict=False,
                          store=store_for(spark, source_dir, "landing"))
    star = build_landed_star(spark, source_dir)
    marts = build_landed_marts(spark, source_dir)
    revenue_columns = {"fact_sales": "sale_total_price", **MART_REVENUE}
    result = None
    for name, df in {RAW_TABLE: raw, **star.tables(), **marts}.items():
        revenue = F.lit(None)
        if name in revenue_columns:
            revenue = F.coalesce(F.sum(F.col(revenue_columns[name]).cast("decimal(18,2)")), F.lit(0))
        row = df.agg(F.count(F.lit(1)).alias("row_count"), revenue.cast("double").alias("revenue")).select(
            F.lit(name).alias("table_name"), "row_count", "revenue")
        result = row if result is None else result.unionByName(row)
    return result


# Physical layout of the fact.

def fact_by_year_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact partitioned by sale year and describe the partitions."""
    star = ensure_star(spark, source_dir)
    store = store_for(spark, source_dir, "layout")
    path = store.write("fact_sales_by_year",
                       star.fact_sales.withColumn("sale_year", F.year("sale_date")),
                       partition_by=["sale_year"])
    store.commit({"fact_sales_by_year": path})
    stored = spark.read.parquet(path)
    return (stored.groupBy(F.col("sale_year").cast("int").alias("sale_year"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                 out(round_money(money_sum("sale_total_price"))).alias("revenue")))


def fact_for_year(spark: SparkSession, path: str, year: int) -> DataFrame:
    """One year of a fact stored by ``fact_by_year_layout``; only that partition is read."""
    return spark.read.parquet(path).where(F.col("sale_year") == year)


def fact_clustered_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact clustered by date, store and product; the files a filter on each of them reads."""
    columns = ("sale_date", "store_key", "product_key")
    store = store_for(spark, source_dir, "layout")
    name = "fact_sales_clustered"
    store.commit({name: store.write(name, layout.clustered(ensure_star(spark, source_dir).fact_sales, columns, "sale_key"))})
    checkpoint_dir(spark)
    return layout.files_read_per_value(store.read(name), columns)
