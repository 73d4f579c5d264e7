"""Products bought by the same customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petmart.session import checkpoint_dir

#: About how many pairs of products one task counts.
TASK_PAIRS = 4_000_000


def common_customers(baskets: DataFrame, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """(share, product_key, also_product_key, common_customers) for each pair of products, both ways round.

    ``baskets`` holds each customer_key once, with the ``basket`` of their different
    products. Products are dealt into shares, one task to a share. A basket is sent
    once to each share that one of its products belongs to and paired there, so the
    pairs, whose number grows with the square of a basket, are counted where they
    are made and never travel.
    """
    baskets = baskets.where(F.col("customer_key").isNotNull() & (F.size("basket") > 1))
    pairs = baskets.agg(F.sum(F.pow(F.size("basket"), F.lit(2)))).first()[0] or 0
    shares = max(baskets.sparkSession.sparkContext.defaultParallelism, int(pairs // task_pairs) + 1)

    def share_of(product: F.Column) -> F.Column:
        return F.pmod(F.xxhash64(product), F.lit(shares)).cast("int")

    sent = baskets.select("basket", F.explode(F.array_distinct(F.transform("basket", share_of))).alias("share"))
    own = (sent.repartitionById(shares, "share").select("share", "basket", F.explode("basket").alias("product_key"))
           .where(share_of(F.col("product_key")) == F.col("share")))
    both = own.select("share", "product_key", F.explode("basket").alias("also_product_key"))
    return (both.where("product_key != also_product_key").groupBy("share", "product_key", "also_product_key")
            .agg(F.count(F.lit(1)).alias("common_customers")))


def also_bought(purchases: DataFrame, k: int = 5) -> DataFrame:
    """For each product the ``k`` others that most of its customers bought too.

    ``purchases`` has customer_key and product_key; how often somebody bought a
    product does not count. Ties go to the smaller product key. ``share`` is the
    part of the product's customers who bought the companion, ``lift`` how much
    that exceeds the companion's share of all customers. Products that share no
    customer with another have no rows.

    All pairs of a product are counted in one task, which keeps the best ``k`` of them:
    at most one for each sale to the product's buyers, so a best-seller adds no more
    than the number of all sales.
    """
    checkpoint_dir(purchases.sparkSession)
    baskets = purchases.groupBy("customer_key").agg(F.collect_set("product_key").alias("basket")).checkpoint()
    best = Window.partitionBy("share", "product_key").orderBy(F.desc("common_customers"), "also_product_key")
    top = (common_customers(baskets).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
           .drop("share"))

    customers = (baskets.select(F.explode("basket").alias("product_key"))
                 .groupBy("product_key").agg(F.count(F.lit(1)).alias("customers")))
    everyone = baskets.agg(F.count("customer_key").alias("everyone"))
    companions = customers.select(F.col("product_key").alias("also_product_key"), F.col("customers").alias("also_customers"))
    share = F.col("common_customers") / F.col("customers")
    return (top.join(customers, "product_key").join(companions, "also_product_key").crossJoin(F.broadcast(everyone))
            .select("product_key", "place", "also_product_key", "common_customers", share.alias("share"),
                    (share / (F.col("also_customers") / F.col("everyone"))).alias("lift")))
