"""Text jobs over stored tables: functions of (spark, source_dir) that return each operator's summary.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
Long outputs such as whole texts are reported as SHA-256 digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.llm import (
    bpe, collocations, decontamination, exact_dedup, language_id, line_dedup, lm_scoring, piece_bpe, quality,
    resampling, simhash, substring_dedup, warc,
)
from petmart.llm.common import stored
from petmart.session import new_run_dir
from petmart.sources.tables import read_table


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents").select("doc_id", "text")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept out of training, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def shared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its lines, those dropped because another document has them, and what is kept."""
    cleaned = line_dedup.drop_shared_lines(_documents(spark, source_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its group of equal texts and the one that stays."""
    return exact_dedup.exact_duplicates(_documents(spark, source_dir))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, those in passages found elsewhere too, and what is kept."""
    cleaned = substring_dedup.drop_repeated_passages(_documents(spark, source_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(_documents(spark, source_dir), shingle_words=3, max_bits=2)
    return found.select("doc_id", simhash.hex_fingerprint(F.col("fp")).alias("fingerprint"), "component_id")


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its log10 probability under a model of four fifths of the corpus, and a unigram baseline."""
    docs = _documents(spark, source_dir).withColumn("held_out", _held_out(5, 1))
    return lm_scoring.score(docs, ~F.col("held_out"))


def text_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how likely its text is of good quality, learned from three quarters of the labels."""
    described = stored(quality.describe(_documents(spark, source_dir)), "text-features")
    model = quality.train(described.where(~_held_out(4, 2)), read_table(spark, source_dir, "labels"))
    return quality.score(described, model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def text_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: the language of its text, learned from three quarters of the documents."""
    labelled = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang").where(~_held_out(4, 2))
    network = language_id.train(labelled)
    found = language_id.identify(_documents(spark, source_dir), network)
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page: what WARC archives of all pages hold of it, as read back from them."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    path = new_run_dir(spark, "archives")
    warc.write_archives(warc.with_revisits(pages), path)
    id_type = pages.schema["page_id"].dataType
    return warc.read_records(spark, path).select(
        F.col("page_id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"))


def read_tokenizer(folder: str | None = None) -> str:
    """The byte-level tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _token_digests(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_round_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its token ids and of the text decoded from them."""
    tokenizer = read_tokenizer()
    return _token_digests(bpe.decode_texts(bpe.encode_texts(_documents(spark, source_dir), tokenizer), tokenizer))


def piece_round_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``token_round_trips``, with the SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return _token_digests(piece_bpe.decode_texts(piece_bpe.encode_texts(_documents(spark, source_dir), model), model))


def target_like_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how much its words are like the benchmark's, and its place if it is among the quarter drawn."""
    drawn = resampling.resample(_documents(spark, source_dir), read_table(spark, source_dir, "benchmark"), percent=25)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per language: the 2000 phrases whose words most belong together."""
    return collocations.mine_collocations(read_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the overlaps that prove it."""
    return decontamination.find_leaks(_documents(spark, source_dir), read_table(spark, source_dir, "benchmark"))
