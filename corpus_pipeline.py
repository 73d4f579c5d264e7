"""Prepare a text corpus for training: five stages, each working on what the one before kept.

A stage takes (spark, docs, source_dir), where ``docs`` has the columns of the
``documents`` table, and returns them changed or filtered; the last one adds
token ids. ``run`` writes each stage's result to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.llm import bpe, decontamination, language_id, line_dedup, simhash
from petmart.llm.common import stored
from petmart.llm.jobs import read_tokenizer
from petmart.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts that are in no language; name the language where ``lang`` is missing."""
    network = language_id.train(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))  # no labelled text to learn from: only letters can be asked for
    found = language_id.identify(docs.select(F.struct("*").alias("row"), "text"), network)
    kept = found.where(F.col("lang_pred") != language_id.UNKNOWN)
    return kept.select("row.*", "lang_pred").withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep each line that several documents share in one of them only."""
    cleaned = line_dedup.drop_shared_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return decontamination.drop_leaks(docs, read_table(spark, source_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add token ids; ``text`` becomes what they decode to, which is what a model will see."""
    encoded = bpe.encode_texts(docs, read_tokenizer(), decode=True)
    return encoded.select(*docs.columns, "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace("_", "-"))
    return docs
