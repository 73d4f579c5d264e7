"""Drop lines that several documents share, keeping each in one document.

A line is compared by its key: the line without surrounding white space, A-Z
lower-cased. Only 128-bit key hashes are shuffled and counted; the counts are
combined map-side, so a line found in every document costs one row per task.
The texts themselves move once, to meet the positions dropped from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petmart.llm.common import SPACES, ascii_lower, others, stored, unpacked


def drop_shared_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    ``docs`` has ``doc_id`` and ``text``; other columns pass through, except
    that earlier ``n_lines`` and ``n_dropped`` columns are replaced. A line
    whose key has at least ``min_chars`` characters and occurs in two or more
    documents stays only in the smallest ``doc_id`` that holds it, there as
    often as it occurs. All other lines stay in their order.

    A NULL or empty text is one empty line and comes back as empty text. Rows
    that repeat a ``doc_id`` count as one document. A row without ``doc_id``
    keeps all its lines and does not count for others.
    """
    docs = docs.drop("n_lines", "n_dropped")
    # Rows may repeat an id, so a row is known by its id and its text.
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"),
                       others(docs, "text").alias("row"))
    lines = rows.where(F.col("doc_id").isNotNull()).select(
        "doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = lines.select("doc_id", "text_hash", "pos", ascii_lower(F.trim("line", F.lit(SPACES))).alias("key"))
    hashed = stored(
        lines.where(F.length("key") >= min_chars)
        .select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")),
        "line-hashes")

    shared = (hashed.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where(F.col("first") < F.col("last")).drop("last"))
    dropped = (hashed.join(shared, ["h1", "h2"]).where(F.col("doc_id") != F.col("first"))
               .groupBy("doc_id", "text_hash").agg(F.collect_set("pos").alias("dropped")))

    split = (rows.join(dropped, ["doc_id", "text_hash"], "left")
             .withColumn("lines", F.split("text", "\n"))
             .withColumn("n_lines", F.size("lines").cast("long"))
             .withColumn("n_dropped", F.coalesce(F.size("dropped"), F.lit(0)).cast("long")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    rebuilt = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rebuilt)
    return split.select(*unpacked(docs, "row", text=text), "n_lines", "n_dropped")
