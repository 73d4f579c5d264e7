"""Exact duplicates through an extendible-hash index of text fingerprints.

Every text gets a 64-bit key. The index directory maps leading key bits to
buckets; it starts with few bits and doubles while any bucket holds more than
its capacity of distinct keys, so each bucket stays a bounded piece of work
for the task that owns it. A key found once is a document without a copy.
Where a key repeats, its texts are compared byte by byte and chained: each
distinct text under the key is one entry of the chain.

Keys are counted and texts compared after map-side grouping, so a text with
millions of copies reaches its owner as one row per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petmart.llm.common import ascii_lower, stored

KEY_BITS = 64


def _slot(bits: int):
    return F.shiftrightunsigned("key", KEY_BITS - bits)


def build_directory(keys: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """The directory over distinct ``key`` values and its depth in bits.

    Returns rows (slot, bucket): slot is a key's leading ``depth`` bits, and
    bucket names the piece the slot belongs to. A bucket that needed no further
    split is shared by several slots.
    """
    depth = max(1, math.ceil(math.log2(max(2, keys.count() / capacity))))
    levels, pending = [], keys
    while True:
        counted = stored(pending.groupBy(_slot(depth).alias("slot")).agg(F.count("*").alias("n")), "directory")
        levels.append((depth, counted.where(F.col("n") <= capacity)))
        full = counted.where(F.col("n") > capacity)
        if depth == KEY_BITS or full.isEmpty():
            break
        pending = pending.withColumn("slot", _slot(depth)).join(full, "slot", "left_semi").drop("slot")
        depth += 1
    if depth == KEY_BITS:
        levels.append((depth, full))
    slots = None
    for bits, buckets in levels:
        span = 1 << (depth - bits)
        level = buckets.select(
            F.explode(F.sequence(F.col("slot") * span, F.col("slot") * span + (span - 1))).alias("slot"),
            F.concat_ws("/", F.lit(bits), F.col("slot")).alias("bucket"))
        slots = level if slots is None else slots.unionByName(level)
    return slots, depth


def exact_duplicates(docs: DataFrame, bucket_capacity: int = 1_000_000, key_bits: int = KEY_BITS) -> DataFrame:
    """Each document's group of equal texts and whether it is the one to keep.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Texts are
    equal when identical after lower-casing A-Z; NULL counts as empty. Returns
    one row per input row: doc_id, keep_id (the group's largest doc_id),
    group_size, kept, text_sha256 of the normalised text. Repeated rows count
    in group_size and get the same answer; a NULL doc_id is never kept while
    its group has another id.

    ``key_bits`` below 64 shortens the keys, which only lengthens the chains.
    """
    texts = docs.select("doc_id", ascii_lower(F.coalesce("text", F.lit(""))).alias("text"))
    key = F.shiftrightunsigned(F.xxhash64("text"), KEY_BITS - key_bits) if key_bits < KEY_BITS else F.xxhash64("text")
    texts = texts.withColumn("key", key)
    entries = stored(texts.select("doc_id", "key", F.unhex(F.sha2("text", 256)).alias("digest")), "text-index")

    counts = stored(entries.groupBy("key").agg(F.count("*").alias("n")), "text-keys")
    repeated = counts.where(F.col("n") > 1).select("key")
    directory, depth = build_directory(repeated, bucket_capacity)
    owned = repeated.withColumn("slot", _slot(depth)).join(directory, "slot").select("key", "bucket")

    # One row per distinct text of a repeated key: the chain under that key.
    chains = (texts.join(owned, "key").groupBy("bucket", "key", "text")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select("key", F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size"))
    found = entries.join(chains, ["key", "digest"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
