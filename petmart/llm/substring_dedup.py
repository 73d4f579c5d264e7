"""Remove passages that occur more than once anywhere in the corpus.

A window is a fixed number of consecutive words of one document. Every window
is hashed with a Rabin-Karp rolling hash and counted over the corpus; every
word covered by a window that starts in a second place is removed.

There are about as many windows as words, so they travel packed: a task hashes
documents in chunks, deals each chunk's hashes into buckets by their leading
bits and ships one row per chunk and bucket, with eight to nine bytes for each
window and none for its document or place. The task that owns a bucket finds
the hashes it has more than once and answers each chunk with their places.
Windows repeated inside a chunk are answered there and shipped once, so a
phrase repeated a million times in one place is no load for a bucket. The length
of all texts sets the number of buckets and tasks, so these stay equally small.

Equal windows always have equal hashes. Two different windows share a 64-bit
hash with probability 2**-64.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petmart.llm.common import WordIds, bucket_slices, mix, others, unpacked

CHUNK_WORDS = 1 << 20
#: Windows that one task receives on average (about 36 MB), and the usual length of a word with its space.
TASK_WINDOWS, WORD_BYTES = 1 << 22, 6
BASE = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64
ANSWER, HASHES, PLACES = 0, 1, 2


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class RollingHash:
    """Hashes of all windows of a word-hash sequence, by prefix sums modulo 2**64."""

    def __init__(self, window: int, length: int):
        self.window = window
        self.powers = _powers(BASE, length)
        self.inverse = _powers(pow(BASE, -1, 1 << 64), length)

    def __call__(self, words: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * self.powers[: len(words)], out=sums[1:])
        starts = len(words) - self.window + 1
        return mix((sums[self.window:] - sums[:starts]) * self.inverse[:starts])


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """The values that occur more than once, sorted."""
    ordered = np.sort(hashes)
    return np.unique(ordered[1:][ordered[1:] == ordered[:-1]])


def _member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


ROW = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("kind", pa.int8()),
                 ("data", pa.binary()), ("gaps", pa.binary())])


def _hash_windows(window: int, bits: int):
    """Documents (k1, k2, text) to packed rows: places of a chunk's documents, window hashes, local answers."""

    def chunk_rows(chunk: int, parts: list[tuple[int, int, int, np.ndarray]], roll: RollingHash) -> Iterator[tuple]:
        lengths = np.array([len(p[3]) for p in parts])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        places = np.array([(k1, k2, offset, start) for (k1, k2, offset, _), start in zip(parts, starts, strict=True)],
                          dtype=np.int64)
        hashes = roll(np.concatenate([p[3] for p in parts]))
        # A window must lie inside one document.
        inside = np.ones(len(hashes), dtype=bool)
        for start in starts[1:]:
            inside[max(0, start - window + 1):start] = False
        at = np.flatnonzero(inside)
        hashes = hashes[at]
        desk = (chunk + (chunk >> 32)) % (1 << bits)  # chunks of all tasks spread over the buckets
        yield desk, chunk, PLACES, places.tobytes(), b""
        twice = np.flatnonzero(_member(hashes, _repeated(hashes)))
        if len(twice):
            yield desk, chunk, ANSWER, at[twice].astype(np.uint32).tobytes(), b""
            _, first = np.unique(hashes[twice], return_index=True)
            once = np.ones(len(hashes), dtype=bool)
            once[twice] = False
            once[twice[first]] = True
            at, hashes = at[once], hashes[once]
        for bucket, rows in bucket_slices(hashes, bits):
            # The bucket gives the leading bits, so seven bytes hold the rest.
            rest = hashes[rows].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7].tobytes()
            gaps = np.diff(at[rows], prepend=0)
            yield bucket, chunk, HASHES, rest, gaps.astype(np.uint16 if gaps.max() < 1 << 16 else np.uint32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, roll = WordIds(), RollingHash(window, 2 * CHUNK_WORDS)
        chunk, parts, held = TaskContext.get().partitionId() << 32, [], 0

        def flush() -> pa.RecordBatch:
            columns = zip(*chunk_rows(chunk, parts, roll), strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ROW, strict=True)], schema=ROW)

        for batch in batches:
            for k1, k2, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                # Parts of a long text overlap, so that each window lies in one of them.
                for offset in range(0, max(0, len(words) - window + 1), CHUNK_WORDS):
                    numbers = ids.number(words[offset:offset + CHUNK_WORDS + window - 1])
                    parts.append((k1, k2, offset, ids.hashes(numbers)))
                    held += len(numbers)
                    if held >= CHUNK_WORDS - window:
                        yield flush()
                        chunk, parts, held = chunk + 1, [], 0
                        if ids.full:
                            ids = WordIds()
        if parts:
            yield flush()

    return run


def _answer_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one bucket's hashes, the places of those that several chunks hold; other rows pass."""
    packed = rows["kind"] == HASHES
    out = rows.loc[~packed, ["chunk", "kind", "data"]]
    hashed = rows[packed]
    if len(hashed) < 2:
        return out
    values = np.zeros((sum(map(len, hashed["data"])) // 7, 8), dtype=np.uint8)
    values[:, :7] = np.frombuffer(b"".join(hashed["data"]), dtype=np.uint8).reshape(-1, 7)
    values = values.view(np.uint64).ravel()
    again = _member(values, _repeated(values))
    answers, start = [], 0
    for chunk, data, gaps in zip(hashed["chunk"], hashed["data"], hashed["gaps"], strict=True):
        n = len(data) // 7
        mine = again[start:start + n]
        start += n
        if mine.any():
            at = np.cumsum(np.frombuffer(gaps, dtype=np.uint16 if len(gaps) == 2 * n else np.uint32), dtype=np.int64)
            answers.append((chunk, ANSWER, at[mine].astype(np.uint32).tobytes()))
    return pd.concat([out, pd.DataFrame(answers, columns=["chunk", "kind", "data"]).astype(
        {"chunk": "int64", "kind": "int8"})])


def _spans_of_chunk(window: int):
    """A chunk's answers as each document's maximal removal intervals (first word, word after the last)."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        answers = rows.loc[rows["kind"] == ANSWER, "data"]
        found = []
        if len(answers):
            at = np.unique(np.frombuffer(b"".join(answers), dtype=np.uint32)).astype(np.int64)
            places = np.frombuffer(rows.loc[rows["kind"] == PLACES, "data"].iloc[0], dtype=np.int64).reshape(-1, 4)
            owner = np.searchsorted(places[:, 3], at, side="right") - 1
            new = np.ones(len(at), dtype=bool)
            new[1:] = (owner[1:] != owner[:-1]) | (at[1:] > at[:-1] + window)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(at)) - 1
            shift = places[owner[first], 2] - places[owner[first], 3]
            spans = np.stack([at[first] + shift, at[last] + shift + window], axis=1)
            docs, begin = np.unique(owner[first], return_index=True)
            for doc, own in zip(docs, np.split(spans, begin[1:]), strict=True):
                found.append((places[doc, 0], places[doc, 1], own.tobytes()))
        return pd.DataFrame(found, columns=["k1", "k2", "spans"]).astype({"k1": "int64", "k2": "int64"})

    return run


def repeated_spans(keyed: DataFrame, window: int) -> DataFrame:
    """(k1, k2, spans) of the texts with repeated windows; ``keyed`` has k1, k2 and text."""
    windows = (keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // WORD_BYTES
    tasks = max(keyed.sparkSession.sparkContext.defaultParallelism, windows // TASK_WINDOWS)
    bits = max(8, math.ceil(math.log2(4 * tasks)))
    hashed = keyed.select("k1", "k2", "text").mapInArrow(
        _hash_windows(window, bits), "bucket int, chunk bigint, kind tinyint, data binary, gaps binary")
    answers = hashed.repartition(tasks, "bucket").groupBy("bucket").applyInPandas(
        _answer_bucket, "chunk bigint, kind tinyint, data binary")
    spans = answers.groupBy("chunk").applyInPandas(_spans_of_chunk(window), "k1 bigint, k2 bigint, spans binary")
    return spans.groupBy("k1", "k2").agg(F.collect_set("spans").alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (row, text, spans) to (row, the words outside the spans, n_words, n_removed)."""
    for batch in batches:
        texts, totals, removed = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            totals.append(len(words))
            if spans.is_valid:
                keep, start = [], 0
                for a, b in sorted(tuple(x) for s in spans.as_py() for x in np.frombuffer(s, np.int64).reshape(-1, 2)):
                    keep += words[start:a]
                    start = max(start, b)
                words = keep + words[start:]
            texts.append(b" ".join(words))
            removed.append(totals[-1] - len(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()),
             pa.array(removed, pa.int64())], ["row", "text", "n_words", "n_removed"])


def drop_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``n_words`` and ``n_removed``.

    ``docs`` has a ``text`` column; other columns pass through, except that
    earlier ``n_words`` and ``n_removed`` columns are replaced. Words are runs
    without ASCII white space, compared as they are. All occurrences of a
    repeated window go, also within one document; windows are judged on the
    input, not on what is left. Remaining words are joined by one space.
    NULL, empty and blank texts have no words and come back empty. Rows that
    repeat a text repeat its windows.
    """
    docs = docs.drop("n_words", "n_removed")
    # Rows may repeat ids, and equal rows get equal answers: a row is known by two hashes.
    known_by = [F.col(c) for c in ("doc_id", "text") if c in docs.columns]
    rows = docs.select(F.xxhash64(*known_by).alias("k1"), F.xxhash64(F.lit(1), *known_by).alias("k2"),
                       "text", others(docs, "text").alias("row"))
    found = rows.join(repeated_spans(rows, window), ["k1", "k2"], "left").select("row", "text", "spans")
    row_type = found.schema["row"].dataType.simpleString()
    cut = found.mapInArrow(_cut, f"row {row_type}, text string, n_words bigint, n_removed bigint")
    return cut.select(*unpacked(docs, "row", text=F.col("text")), "n_words", "n_removed")
