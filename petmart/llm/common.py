"""Helpers the text jobs share: ASCII case folding, stored intermediate tables, word hashing."""

from __future__ import annotations

import string
from array import array
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petmart.session import new_run_dir

#: The white space that separates words: space and the control characters 9 to 13.
SPACES = " \t\n\x0b\f\r"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def others(docs: DataFrame, *without: str) -> Column:
    """All columns of ``docs`` but the named ones as one struct, so their names clash with nothing."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in without])


def unpacked(docs: DataFrame, row: str, **replaced: Column) -> list[Column]:
    """The columns of ``docs`` in their order, taken from the struct column ``row`` or replaced."""
    return [replaced.get(c, F.col(row).getField(c)).alias(c) for c in docs.columns]


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the files instead of computing ``df`` again, and a lost
    executor costs no more than its own unfinished tasks.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def random_share(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` random rows of ``df``, or all if it has no more.

    Every task draws its own share, so what is drawn in total stays the same
    however many tasks there are; sorting for the first ``rows`` would gather
    that many from each task.
    """
    total = df.count()
    return df if total <= rows else df.sample(rows / total, seed=7)


class WordIds(dict):
    """Numbers words (bytes) in the order of first sight and keeps their 64-bit hashes.

    Workers that read many texts meet most words again; looking a word up costs
    less than hashing it. Start a new table at a convenient point once ``full``.
    """

    LIMIT = 400_000

    def __init__(self):
        super().__init__()
        self._hashes = array("Q")

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self._hashes.append(xxhash.xxh64_intdigest(word))
        return number

    def number(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def hashes(self, numbers: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The hashes of the numbered words, or of all."""
        return np.frombuffer(self._hashes, dtype=np.uint64)[numbers].copy() if len(self) else np.empty(0, np.uint64)

    @property
    def full(self) -> bool:
        return len(self) > self.LIMIT


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits (one-to-one)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def bucket_slices(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each bucket that has hashes: its number and where they are, in order."""
    buckets = (hashes >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.uint32)
    order = np.argsort(buckets, kind="stable")
    filled, starts = np.unique(buckets[order], return_index=True)
    yield from zip(filled.tolist(), np.split(order, starts[1:]), strict=True)
