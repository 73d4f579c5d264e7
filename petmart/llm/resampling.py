"""Importance resampling: draw the documents whose word n-grams look most like a target text collection.

Every run of one to ``MAX_WORDS`` words is a feature, hashed by its CRC-32 into
``BUCKETS`` buckets. A document's weight is the mean log ratio of the target's
and the corpus's share of its features' buckets; Gumbel noise on top of it turns
taking the highest scores into drawing without replacement.

The n-grams themselves are never cut out of the text. One scan over a document
keeps the running CRC after each word. The CRC of the words i to j then follows
from two of these prefixes: CRCs are linear over GF(2), so shifting the prefix
before word i by the bytes from i to j and adding it to the prefix after word j
cancels everything before word i.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petmart.llm.common import others, stored, unpacked
from petmart.operators.keys import asc, dense_rank, desc

MAX_WORDS = 2
BUCKETS = 10_000
#: Added to every bucket's count, so that an unseen feature has a finite weight.
SMOOTHING = 1

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII; any other byte separates them.
_NORMALISED = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))

_POLYNOMIAL = 0xEDB88320


def _byte_steps() -> np.ndarray:
    """What one more zero byte makes of each low byte of a CRC register."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(_POLYNOMIAL), step >> 1)
    return step.astype(np.uint32)


_STEP = _byte_steps()
_DIGIT_BITS = 6


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit values, given by its results for each of their four bytes."""
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def _shift_tables() -> list[np.ndarray]:
    """For each base-64 digit of a length, the maps that append that many zero bytes."""
    identity = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], dtype=np.uint32)
    one = _STEP[identity & 255] ^ (identity >> 8)
    digits = []
    for _ in range(6):
        maps = [identity, one]
        while len(maps) <= 1 << _DIGIT_BITS:
            maps.append(_apply(one, maps[-1]))
        one = maps.pop()
        digits.append(np.stack(maps))
    return digits


_SHIFTS = _shift_tables()


def shift_crc(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Each CRC moved ahead of ``length`` more bytes."""
    crc, length = crc.copy(), length.astype(np.int64)
    at = np.arange(len(crc))
    for maps in _SHIFTS:
        digit, value = length & ((1 << _DIGIT_BITS) - 1), crc[at]
        crc[at] = (maps[digit, 0, value & 255] ^ maps[digit, 1, value >> 8 & 255]
                   ^ maps[digit, 2, value >> 16 & 255] ^ maps[digit, 3, value >> 24])
        length = length >> _DIGIT_BITS
        at, length = at[length > 0], length[length > 0]
        if not len(at):
            break
    return crc


def feature_crcs(text: str | None, max_words: int = MAX_WORDS) -> tuple[int, np.ndarray]:
    """The number of words of ``text``, and the CRC-32 of each run of 1 to ``max_words`` words joined by a space."""
    words = (text or "").encode("utf-8", "replace").translate(_NORMALISED).split()
    n = len(words)
    if not n:
        return 0, np.empty(0, np.uint32)
    # The one scan over "word word word": the running CRC after each word.
    first, *rest = words
    after = np.fromiter(accumulate(rest, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=crc32(first)), np.uint32, n)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, n) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    # The CRC up to where a word starts is the one after the word before it, plus a space.
    register = ~after[:-1]
    before = np.concatenate([np.zeros(1, np.uint32), ~(_STEP[(register ^ 0x20) & 255] ^ (register >> 8))])
    runs = [after[k:] ^ shift_crc(before[:n - k], ends[k:] - starts[:n - k]) for k in range(min(max_words, n))]
    return n, np.concatenate(runs)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                counts += np.bincount(feature_crcs(text.as_py())[1] % BUCKETS, minlength=BUCKETS)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(counts[filled])], ["bucket", "n"])

    counted = docs.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():  # one short row per bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket: 1000 times the log ratio of its smoothed shares in target and corpus, rounded down."""
    spread = BUCKETS * SMOOTHING
    ratio = ((target + SMOOTHING) * float(corpus.sum() + spread)) / ((corpus + SMOOTHING) * float(target.sum() + spread))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Noise that depends on the seed and the document's id only, in thousandths."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``docs`` without ``text``, plus ``n_words``, ``n_features`` and ``weight``: the mean gain of its
    features, rounded down, 0 without any."""
    docs = docs.drop("n_words", "n_features", "weight")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                n_words, crcs = feature_crcs(text.as_py())
                found.append((n_words, len(crcs), int(gains[crcs % BUCKETS].sum()) // max(len(crcs), 1)))
            columns = np.array(found, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, columns)],
                                             ["row", "n_words", "n_features", "weight"])

    rows = docs.select(others(docs, "text").alias("row"), "text")
    weighed = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, "
                                   "n_words long, n_features long, weight long")
    return weighed.select(*unpacked(docs.drop("text"), "row"), "n_words", "n_features", "weight")


def resample(docs: DataFrame, target: DataFrame, percent: int, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, those most like ``target`` likeliest.

    Returns every row of ``docs`` without its ``text``, plus n_words,
    n_features, weight, score and ``rank`` (1 for the highest score; NULL if not
    drawn; ties go to the smaller ``doc_id``). Earlier columns of these names
    are replaced. NULL and empty texts have no features and weight 0. Rows that
    repeat a ``doc_id`` with the same score share its rank.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = weigh(docs.drop("score", "rank"), gains)
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "resampling-scores")
    eligible = F.col("n_words") >= min_words
    drawn = scored.where(eligible).count() * percent // 100
    placed = dense_rank(scored.where(eligible).select("doc_id", "score").distinct(), [desc("score"), asc("doc_id")], "rank")
    placed = placed.where(F.col("rank") <= drawn).select(
        F.col("doc_id").alias("_doc"), F.col("score").alias("_score"), F.col("rank").cast("long").alias("rank"))
    same = eligible & F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("score") == F.col("_score"))
    return scored.join(placed, same, "left").drop("_doc", "_score")
