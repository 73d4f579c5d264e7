"""Star schema builders: five entity dimensions, the calendar, the fact and the star join."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petmart.functions.money import out, round_ratio, to_money
from petmart.model import ROW_ID
from petmart.operators.keys import number_by_key


def digest(nk: str) -> F.Column:
    """A natural key as the 32 bytes that its 64 hex digits stand for, half as much to send."""
    return F.unhex(nk).alias(nk)


def _numbered(members: DataFrame, entity: str) -> DataFrame:
    """Members, by the digests of their natural keys, with their surrogate keys and the natural keys as text."""
    nk = f"{entity}_nk"
    return number_by_key(members, nk, f"{entity}_key").withColumn(nk, F.lower(F.hex(nk)))


def first_row_per_key(keyed: DataFrame, nk: str, cols: Sequence[str]) -> DataFrame:
    """One row per natural key: ``cols`` taken together from the member row with the smallest row id.

    ``min_by`` over a struct is a mergeable aggregate, so each task reduces its
    rows before the shuffle and a hot key costs no more than a cold one.
    """
    return (keyed.groupBy(digest(nk))
            .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(ROW_ID)).alias("_first"))
            .select(nk, *[F.col(f"_first.{c}").alias(c) for c in cols]))


def _full_name(first: str, last: str) -> F.Column:
    # First and last name joined by one space, NULLs skipped; both NULL gives ''.
    return F.concat_ws(" ", F.col(first), F.col(last))


def dim_customers(keyed: DataFrame) -> DataFrame:
    cols = ["customer_first_name", "customer_last_name", "customer_age", "customer_email",
            "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
            "customer_pet_breed", "pet_category"]
    members = first_row_per_key(keyed, "customer_nk", cols)
    members = members.withColumn("customer_full_name", _full_name("customer_first_name", "customer_last_name"))
    return _numbered(members, "customer").select(
        "customer_key", "customer_nk", "customer_first_name", "customer_last_name",
        "customer_full_name", "customer_age", "customer_email", "customer_country",
        "customer_postal_code", "customer_pet_type", "customer_pet_name", "customer_pet_breed",
        "pet_category")


def dim_sellers(keyed: DataFrame) -> DataFrame:
    cols = ["seller_first_name", "seller_last_name", "seller_email", "seller_country", "seller_postal_code"]
    members = first_row_per_key(keyed, "seller_nk", cols)
    members = members.withColumn("seller_full_name", _full_name("seller_first_name", "seller_last_name"))
    return _numbered(members, "seller").select(
        "seller_key", "seller_nk", "seller_first_name", "seller_last_name", "seller_full_name",
        "seller_email", "seller_country", "seller_postal_code")


def dim_suppliers(keyed: DataFrame) -> DataFrame:
    cols = ["supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
            "supplier_address", "supplier_city", "supplier_country"]
    members = first_row_per_key(keyed, "supplier_nk", cols)
    return _numbered(members, "supplier").select(
        "supplier_key", "supplier_nk", *cols)


def dim_stores(keyed: DataFrame) -> DataFrame:
    cols = ["store_name", "store_location", "store_city", "store_state", "store_country",
            "store_phone", "store_email"]
    members = first_row_per_key(keyed, "store_nk", cols)
    return _numbered(members, "store").select("store_key", "store_nk", *cols)


def _mean2(c: str) -> F.Column:
    # Exact mean of the non-NULL values, rounded half up to 2 places once; NULL if none.
    return out(round_ratio(F.sum(F.col(c).cast("decimal(38,18)")), F.count(c), in_scale=18))


def _first_present(c: str) -> F.Column:
    # The value of the earliest row (by row id) among rows where it is present.
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(ROW_ID)))


def dim_products(keyed: DataFrame) -> DataFrame:
    """One row per product, merged column by column from all of the product's rows."""
    merged = keyed.groupBy(digest("product_nk")).agg(
        F.min_by(F.struct("product_name", "product_category", "product_brand"), F.col(ROW_ID)).alias("_id"),
        _mean2("product_price").alias("product_price"),
        F.max("product_available_quantity").alias("product_available_quantity"),
        _first_present("pet_category").alias("pet_category"),
        _mean2("product_weight").alias("product_weight"),
        _first_present("product_color").alias("product_color"),
        _first_present("product_size").alias("product_size"),
        _first_present("product_material").alias("product_material"),
        _first_present("product_description").alias("product_description"),
        _mean2("product_rating").alias("product_rating"),
        F.max("product_reviews").alias("product_reviews"),
        F.min("product_release_date").alias("product_release_date"),
        F.max("product_expiry_date").alias("product_expiry_date"),
    )
    merged = merged.select("*", "_id.product_name", "_id.product_category", "_id.product_brand").drop("_id")
    return _numbered(merged, "product").select(
        "product_key", "product_nk", "product_name", "product_category", "product_price",
        "product_available_quantity", "pet_category", "product_weight", "product_color",
        "product_size", "product_brand", "product_material", "product_description",
        "product_rating", "product_reviews", "product_release_date", "product_expiry_date")


#: What builds the dimension of each entity.
DIMENSIONS = {"customer": dim_customers, "seller": dim_sellers, "supplier": dim_suppliers, "store": dim_stores,
              "product": dim_products}


def dim_dates(keyed: DataFrame) -> DataFrame:
    """Calendar attributes of every observed sale date; dates without sales are absent.

    ``week_of_year`` is the ISO week, paired with the calendar year (so
    2021-01-01 is week 53 of 2021).
    """
    d = F.col("full_date")
    return (keyed.where(F.col("sale_date").isNotNull()).select(F.col("sale_date").alias("full_date"))
            .distinct()
            .select(F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"), d,
                    F.year(d).alias("calendar_year"), F.quarter(d).alias("calendar_quarter"),
                    F.month(d).alias("calendar_month"), F.date_format(d, "MMMM").alias("month_name"),
                    F.weekofyear(d).alias("week_of_year"), F.dayofmonth(d).alias("day_of_month")))


# Fewest members first: see ``fact_sales``.
ENTITY_KEYS = (("seller_nk", "seller_key"), ("store_nk", "store_key"), ("supplier_nk", "supplier_key"),
               ("product_nk", "product_key"), ("customer_nk", "customer_key"))


def sale_amount() -> F.Column:
    """What a sale brought in, to the cent; 0 where the total is missing."""
    return out(F.coalesce(to_money("sale_total_price"), F.lit(0).cast("decimal(18,2)")))


def fact_sales(keyed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per raw row: six foreign keys and four measures.

    Natural keys are swapped for surrogate keys through narrow (nk, key) maps.
    Adaptive execution broadcasts a map when its measured size is small and
    splits skewed join partitions otherwise. Keys travel as digests and money as
    cents, which take less room than text and doubles. The entities with the fewest
    members come first: their maps are broadcast, and the sales have lost those
    long natural keys before a larger map makes them travel. Revenue is the
    supplied total, never quantity times price.
    """
    fact = keyed.select(ROW_ID, "raw_id", "date_key", "sale_date", "sale_quantity",
                        to_money("sale_total_price").alias("sale_total_price"),
                        to_money("product_price").alias("product_price"), *[digest(nk) for nk, _ in ENTITY_KEYS])
    for nk, key in ENTITY_KEYS:
        dim = dims[key.replace("_key", "")]
        fact = fact.join(dim.select(digest(nk), key), nk, "left")
    return fact.select(
        F.col(ROW_ID).alias("sale_key"), F.col("raw_id").alias("source_sale_id"),
        "date_key", "sale_date", "customer_key", "seller_key", "supplier_key", "store_key",
        "product_key",
        F.coalesce(F.col("sale_quantity"), F.lit(0)).alias("sale_quantity"),
        out(F.coalesce("sale_total_price", F.lit(0))).alias("sale_total_price"),
        out(F.coalesce("product_price", F.lit(0))).alias("product_unit_price"),
        F.lit(1).alias("order_count"),
    )


@dataclass
class Star:
    """The seven star tables."""

    dim_customers: DataFrame
    dim_sellers: DataFrame
    dim_suppliers: DataFrame
    dim_stores: DataFrame
    dim_products: DataFrame
    dim_dates: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.dim_customers, "dim_sellers": self.dim_sellers,
                "dim_suppliers": self.dim_suppliers, "dim_stores": self.dim_stores,
                "dim_products": self.dim_products, "dim_dates": self.dim_dates,
                "fact_sales": self.fact_sales}

    def dated_fact(self) -> DataFrame:
        """Fact rows with a sale date: the rows every mart reads."""
        return self.fact_sales.where(F.col("sale_date").isNotNull())


STAR_TABLES = ("dim_customers", "dim_sellers", "dim_suppliers", "dim_stores", "dim_products",
               "dim_dates", "fact_sales")


def build_star(keyed: DataFrame) -> Star:
    dims = {entity: build(keyed) for entity, build in DIMENSIONS.items()}
    return Star(dims["customer"], dims["seller"], dims["supplier"], dims["store"], dims["product"],
                dim_dates(keyed), fact_sales(keyed, dims))


def sales_view(star: Star) -> DataFrame:
    """Each dated sale with product, customer, store, supplier and calendar attributes.

    Calendar year and month are read from the sale date itself: the calendar
    dimension is built from the same dates, so the join would add a shuffle
    and change nothing. Sellers are not joined.
    """
    fact = star.dated_fact()
    view = (fact
            .join(star.dim_products.select("product_key", "product_name", "product_category",
                                            "product_brand", "product_color", "product_size",
                                            "product_rating", "product_reviews", "product_price"),
                  "product_key")
            .join(star.dim_customers.select("customer_key", "customer_full_name", "customer_country"),
                  "customer_key")
            .join(star.dim_stores.select("store_key", "store_name", "store_city", "store_country"),
                  "store_key")
            .join(star.dim_suppliers.select("supplier_key", "supplier_name", "supplier_country"),
                  "supplier_key"))
    return view.select(
        "sale_key", "sale_date", "sale_quantity", "sale_total_price", "product_unit_price",
        "order_count", "product_key", "product_name", "product_category", "product_brand",
        "product_color", "product_size", "product_rating", "product_reviews", "product_price",
        "customer_key", "customer_full_name", "customer_country", "store_key", "store_name",
        "store_city", "store_country", "supplier_key", "supplier_name", "supplier_country",
        F.year("sale_date").alias("calendar_year"), F.month("sale_date").alias("calendar_month"),
        F.trunc("sale_date", "month").alias("month_start"))


def category_sales(star: Star) -> DataFrame:
    """Each dated sale with its month and product category: the sales view of jobs that need no more."""
    return (star.dated_fact()
            .join(star.dim_products.select("product_key", "product_category"), "product_key")
            .select("product_category", F.trunc("sale_date", "month").alias("month_start"),
                    "sale_quantity", "sale_total_price"))
