"""Data-quality checks over raw and staged sales rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petmart.functions.keys import row_digest
from petmart.functions.money import money_sum, out, round_money, to_fine, to_money
from petmart.functions.text import malformed_sql, q
from petmart.model import RAW_COLUMNS, RAW_KIND, ROW_ID
from petmart.operators.star import digest
from petmart.session import checkpoint_dir


def total_mismatch(staged: DataFrame) -> DataFrame:
    """Sales whose charged total differs from quantity times unit price, per category.

    Both sides are exact decimals rounded half up to cents before comparing.
    """
    checked = staged.where(F.col("sale_quantity").isNotNull() & F.col("product_price").isNotNull()
                           & F.col("sale_total_price").isNotNull())
    # 27 digits times a quantity is as much as a decimal holds; a price beyond them has no such fine decimals.
    exact_price = F.col("product_price").try_cast("decimal(27,16)")
    checked = checked.select(
        "product_category",
        F.coalesce(F.round(exact_price * F.col("sale_quantity"), 2),
                   F.round(to_fine("product_price") * F.col("sale_quantity"), 2)).alias("_expected"),
        to_money("sale_total_price").alias("_actual"))
    under = F.col("_actual") < F.col("_expected")
    return checked.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("rows_checked"),
        F.count(F.when(under, 1)).alias("under_rows"),
        F.count(F.when(F.col("_actual") > F.col("_expected"), 1)).alias("over_rows"),
        out(round_money(F.coalesce(F.sum(F.when(under, F.col("_expected") - F.col("_actual"))),
                                   F.lit(0)))).alias("amount_under"))


# Attributes a dimension must pick or merge when a key's rows disagree.
CONFLICT_ATTRIBUTES: dict[str, tuple[str, ...]] = {
    "customer": ("customer_age", "customer_country", "customer_postal_code", "customer_pet_type",
                 "customer_pet_name", "customer_pet_breed"),
    "seller": ("seller_country", "seller_postal_code"),
    "supplier": ("supplier_contact", "supplier_address", "supplier_city", "supplier_country"),
    "product": ("product_price", "product_weight", "product_rating", "product_available_quantity",
                "product_reviews", "product_release_date", "product_expiry_date", "product_color",
                "product_size", "product_material", "product_description", "pet_category"),
}


def key_conflicts(keyed: DataFrame) -> DataFrame:
    """How many natural keys hold two or more distinct non-NULL values of each attribute.

    Two distinct non-NULL values exist exactly when the minimum differs from
    the maximum, so each key needs only mergeable min/max aggregates, with
    no per-attribute distinct expansion of the rows.
    """
    parts = []
    for entity, attrs in CONFLICT_ATTRIBUTES.items():
        nk = f"{entity}_nk"
        per_key = keyed.groupBy(digest(nk)).agg(*[
            (F.min(a) != F.max(a)).alias(a) for a in attrs])
        counts = per_key.agg(F.count(F.lit(1)).alias("keys_total"),
                             *[F.count(F.when(F.col(a), 1)).alias(a) for a in attrs])
        stack = ", ".join(f"'{a}', {q(a)}" for a in attrs)
        parts.append(counts.selectExpr(
            f"'{entity}' AS entity", "keys_total",
            f"stack({len(attrs)}, {stack}) AS (attribute, keys_with_conflict)"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select("entity", "attribute", "keys_total", "keys_with_conflict")


def email_case_variants(keyed: DataFrame) -> DataFrame:
    """Customers split into several natural keys only by the letter case of their e-mail."""
    emails = keyed.where(F.col("customer_email").isNotNull()).select(
        F.lower("customer_email").alias("normalized_email"), "customer_email", "customer_nk")
    # Reduce to distinct (normalised, exact, key) triples first: the distinct
    # counts below then read a small table, not every sale.
    triples = emails.groupBy("normalized_email", "customer_email", "customer_nk").agg(
        F.count(F.lit(1)).alias("_rows"))
    return (triples.groupBy("normalized_email").agg(
        F.count_distinct("customer_email").alias("email_variants"),
        F.count_distinct("customer_nk").alias("natural_keys"),
        F.sum("_rows").cast("bigint").alias("rows"))
        .where(F.col("email_variants") >= 2))


def raw_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: missing, blank, padded, unparsable and distinct value counts.

    The table is unpivoted to (column, value) pairs and reduced per distinct
    trimmed value first, so every count comes from two mergeable
    aggregations instead of one distinct expansion per column. Whether a value
    parses depends on its trimmed text alone, so each distinct one is parsed once.
    """
    cols = [c for c in RAW_COLUMNS]
    stack = ", ".join(f"'{c}', {q(c)}" for c in cols)
    pairs = raw.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, raw_value)")
    kind_cases = " ".join(
        f"WHEN '{c}' THEN {malformed_sql('trimmed', RAW_KIND[c])}"
        for c in cols if malformed_sql('trimmed', RAW_KIND[c]) != "false")
    pairs = pairs.selectExpr("column_name", "raw_value", "trim(raw_value) AS trimmed")
    per_value = pairs.groupBy("column_name", "trimmed").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("raw_value").isNull(), 1)).alias("_null"),
        F.count(F.when((F.col("trimmed") != "") & (F.col("raw_value") != F.col("trimmed")), 1)).alias("_padded"))
    invalid = F.expr(f"CASE column_name {kind_cases} ELSE false END")
    present = (F.col("trimmed") != "")
    profile = per_value.groupBy("column_name").agg(
        F.sum("_rows").cast("bigint").alias("total_rows"),
        F.sum("_null").cast("bigint").alias("null_count"),
        F.coalesce(F.sum(F.when(F.col("trimmed") == "", F.col("_rows"))), F.lit(0)).cast("bigint").alias("blank_count"),
        F.sum("_padded").cast("bigint").alias("padded_count"),
        F.coalesce(F.sum(F.when(invalid, F.col("_rows"))), F.lit(0)).cast("bigint").alias("invalid_count"),
        F.count(F.when(present, 1)).cast("bigint").alias("distinct_count"))
    return profile.select("column_name", "total_rows", "null_count", "blank_count", "padded_count",
                          "invalid_count", "distinct_count")


def raw_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Groups of raw rows equal in all 50 columns except source_row_id (NULL equals NULL).

    Rows are compared by the SHA-256 of all their columns, so only digests and
    ids travel, however wide the rows and however many of them are copies.
    """
    groups = raw.select(ROW_ID, row_digest().alias("_digest")).groupBy("_digest").agg(
        F.min(ROW_ID).alias("first_row_id"), F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list(ROW_ID)).alias("row_ids"))
    return groups.where(F.col("copies") >= 2).select("first_row_id", "copies", "row_ids")


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows with a smaller ``order_col``.

    Rows are range-sorted into partitions of similar row counts and
    checkpointed, which fixes the sampled bounds. Each partition computes its
    running max; the max of all earlier ones comes from a table of one row per
    partition.
    """
    checkpoint_dir(df.sparkSession)
    parts = df.orderBy(order_col).checkpoint().withColumn("_part", F.spark_partition_id())
    inside = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    per_part = parts.groupBy("_part").agg(F.max(value_col).alias("_max"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("_part", F.max("_max").over(earlier).alias("_before"))
    return (parts.withColumn("_inside", F.max(value_col).over(inside))
            .join(F.broadcast(before), "_part")
            .withColumn(out_col, F.greatest("_inside", "_before"))
            .drop("_part", "_inside", "_before"))


def late_rows(staged: DataFrame, lateness_days: int = 30) -> DataFrame:
    """Sales dated more than ``lateness_days`` before a sale already loaded ahead of them."""
    dated = staged.where(F.col("sale_date").isNotNull()).select(ROW_ID, "sale_date")
    with_max = running_max_before(dated, ROW_ID, "sale_date", "running_max_date")
    days = F.datediff("running_max_date", "sale_date")
    return (with_max.where(F.col("running_max_date").isNotNull() & (days > lateness_days))
            .select(ROW_ID, "sale_date", "running_max_date", days.alias("days_late")))
