"""Customers stored more than once under slightly different spellings.

Two texts at most two edits apart agree in at least two of the four parts they
are split into: first name, last name, postal code, and the rest. Either three
parts are the same, or two are the same and each of the others has one edit,
so that taking one character (or none) from both sides makes it equal. Hashes
of these combinations are the keys of an equi-join; the edit distance is then
worked out for the pairs it finds. Only pairs whose edits move a word across
the border of two parts can be missed.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petmart.session import checkpoint_dir

MAX_EDITS = 2
NAMED = ("customer_first_name", "customer_last_name", "customer_postal_code")
DETAILS = ("customer_country", "customer_pet_name", "customer_pet_breed")
PARTS = (*NAMED, "details")


def _text(columns: tuple[str, ...]) -> Column:
    return F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in columns]))


def _one_taken(part: str) -> Column:
    """The part itself and every text that taking one character from it leaves."""
    text = F.col(part)
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.concat(F.array(text), F.transform(
        places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))


def _one_edit_each(number: int, edited: str, other: str) -> Column:
    same = [part for part in PARTS if part not in (edited, other)]
    return F.transform(_one_taken(edited), lambda rest: F.xxhash64(F.lit(number), *same, rest))


def _match_keys() -> Column:
    same_three = [F.xxhash64(F.lit(-n), *three) for n, three in enumerate(combinations(PARTS, 3), start=1)]
    one_each = [_one_edit_each(n, *two) for n, two in enumerate(combinations(PARTS, 2), start=1)]
    return F.array_distinct(F.concat(F.array(*same_three), *one_each))


def candidate_pairs(texts: DataFrame) -> DataFrame:
    """(a, b) of the texts that share a key, the smaller text_id first."""
    keys = texts.select("text_id", F.explode(_match_keys()).alias("key"))
    # Spark takes the many keys of a text for one row, and would broadcast them all.
    others = keys.withColumnRenamed("text_id", "b").hint("merge")
    return (keys.withColumnRenamed("text_id", "a").join(others, "key")
            .where(F.col("a") < F.col("b")).select("a", "b").distinct())


def similar_customers(dim_customers: DataFrame) -> DataFrame:
    """Pairs of members whose names, address and pet are at most two edits apart, letter case aside.

    Members without a first name, last name or postal code are left out. Equal
    texts are compared once, however many members share them.
    """
    checkpoint_dir(dim_customers.sparkSession)
    members = dim_customers.dropna(subset=list(NAMED)).select(
        "customer_key", "customer_nk", _text((*NAMED, *DETAILS)).alias("text"),
        *[F.lower(c).alias(c) for c in NAMED], _text(DETAILS).alias("details"))
    texts = members.groupBy("text").agg(
        F.min("customer_key").alias("text_id"), F.count(F.lit(1)).alias("members"),
        F.min_by(F.struct(*PARTS), "customer_key").alias("parts")).select("text", "text_id", "members", "parts.*")
    texts = texts.checkpoint(eager=True)

    pairs = candidate_pairs(texts)
    wording = texts.select("text_id", "text")
    close = (pairs.join(wording.toDF("a", "text_a"), "a").join(wording.toDF("b", "text_b"), "b")
             .select("a", "b", F.levenshtein("text_a", "text_b", MAX_EDITS).alias("edits"))
             .where(F.col("edits") >= 0))
    equal = texts.where(F.col("members") > 1).select(F.col("text_id").alias("a"), F.col("text_id").alias("b"), F.lit(0).alias("edits"))

    named = members.join(wording, "text").select("text_id", "customer_nk")
    found = (close.unionByName(equal)
             .join(named.toDF("a", "nk_a"), "a").join(named.toDF("b", "nk_b"), "b")
             .where((F.col("a") != F.col("b")) | (F.col("nk_a") < F.col("nk_b"))))
    return found.select(F.least("nk_a", "nk_b").alias("customer_nk_a"), F.greatest("nk_a", "nk_b").alias("customer_nk_b"),
                        F.col("edits").cast("int").alias("edits"))
