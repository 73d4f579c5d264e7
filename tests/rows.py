"""Builders of small raw sales tables for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from petmart.model import RAW_COLUMNS

RAW_SCHEMA = StructType([StructField("source_row_id", LongType(), False)]
                        + [StructField(c, StringType(), True) for c in RAW_COLUMNS])


def raw_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A raw table: each dict gives source_row_id and any raw columns; the rest are NULL."""
    data = [tuple([r["source_row_id"]] + [r.get(c) for c in RAW_COLUMNS]) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def golden(spark: SparkSession) -> DataFrame:
    """Six sales: two customers merged by key, an all-NULL seller, an undated sale."""
    spec = [
        # id, first, last, country, product, category, brand, price, rating, reviews, colour,
        # store, store country, supplier, supplier country, date, qty, total
        (1, "Ann", "Lee", "FR", "Ball", "Toy", "A", "10", "4.0", "10", None, "North", "FR", "Alder", "DE",
         "12/30/2020", "2", "20.00"),
        (2, " Ann ", "Lee", "ES", "Ball", "Toy", "A", "20", "5.0", "30", "red", "South", "FR", "Alder", "DE",
         "1/1/2021", "3", "60.00"),
        (3, "Bob", "Kim", "FR", "Rope", "Toy", "B", "5", "3.0", "50", "blue", "North", "FR", "Alder", "DE",
         "1/15/2021", "5", "80.00"),
        (4, "Cy", None, None, "Kibble", "Food", "A", None, None, None, None, "West", "US", "Birch", "DE",
         "3/2/2021", None, None),
        (5, "Cy", None, None, "Seed", "Food", "C", "8", "2.0", "5", None, "West", "US", "Birch", "DE",
         "4/9/2021", "1", "1.005"),
        (6, "Bob", "Kim", "FR", "Seed", "Food", "C", "12", "1.0", "7", None, "West", "US", "Cedar", "JP",
         None, "9", "999"),
    ]
    rows = []
    for (rid, first, last, country, product, category, brand, price, rating, reviews, colour, store,
         store_country, supplier, supplier_country, date, qty, total) in spec:
        rows.append({
            "source_row_id": rid, "id": str(rid), "customer_first_name": first, "customer_last_name": last,
            "customer_country": country, "product_name": product, "product_category": category,
            "product_brand": brand, "product_price": price, "product_rating": rating,
            "product_reviews": reviews, "product_color": colour, "store_name": store,
            "store_city": "Paris", "store_country": store_country, "supplier_name": supplier,
            "supplier_country": supplier_country, "sale_date": date, "sale_quantity": qty,
            "sale_total_price": total,
        })
    return raw_rows(spark, rows)
