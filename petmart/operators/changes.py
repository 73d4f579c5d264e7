"""Comparison of two versions of the star's dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petmart.operators.star import DIMENSIONS, Star


def member_changes(older: DataFrame, newer: DataFrame, key: str, ignored: tuple[str, ...] = ()) -> DataFrame:
    """(natural_key, change, changed_columns) for each member that differs between two versions of a table.

    ``changed_columns`` are in ascending order; NULL equals NULL only.
    """
    columns = sorted(set(older.columns) - {key, *ignored})
    old = older.select(F.col(key).alias("natural_key"), F.struct(*columns).alias("old"))
    new = newer.select(F.col(key).alias("natural_key"), F.struct(*columns).alias("new"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed"))
    none = F.array().cast("array<string>")
    return (old.join(new, "natural_key", "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select("natural_key", change.alias("change"),
                    F.when(change == "changed", differing).otherwise(none).alias("changed_columns")))


def star_changes(older: Star, newer: Star) -> DataFrame:
    """Members added to, removed from or changed in the five entity dimensions, matched by natural key.

    Surrogate keys are not compared: a rebuild renumbers them.
    """
    parts = []
    for entity in DIMENSIONS:
        name = f"dim_{entity}s"
        changes = member_changes(older.tables()[name], newer.tables()[name], f"{entity}_nk", (f"{entity}_key",))
        parts.append(changes.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)
