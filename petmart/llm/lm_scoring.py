"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

Learning counts the words and word pairs of the texts that are learned from.
Counts are quantised to levels on a logarithmic scale, and an n-gram of level q
is entered into a Bloom filter q times, once per level. Probing level 1, 2, ...
until one is missing gives the level back; a false hit can only raise it. A
text's probability comes from such probes: a pair's share of its first word's
count, smoothed by the share of the second word.

The filter grows with the corpus, so no worker holds all of it. Texts are cut
into chunks of about a million words. Each chunk sends every distinct n-gram it
holds once, packed, with its count in the texts to learn from, to the owner of
a bucket of hashes. The owner adds up the counts, builds the bucket's own
segment of the filter, probes it and sends the levels back to the chunks. The
number of buckets follows the number of chunks, so a bucket stays small.

The unigram baseline uses exact counts, which the owners send along.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petmart.llm.common import WordIds, bucket_slices, mix, others, stored, unpacked

CHUNK_WORDS = 1 << 20
#: Stands for the end of a text and, before its first word, for its start.
END = b" "
WORD, PAIR = 0, 1
#: Bytes sent of each hash. A pair's bucket stands for its leading bits, and the filter forgives a rare clash.
WIDTH = {WORD: 8, PAIR: 6}
#: N-grams that a bucket receives on average, at most.
BUCKET_NGRAMS = 1 << 21

SCORES = ("n_tokens", "n_known", "train_tokens", "base_score", "score")

#: Filter bits for each entered level, hash functions, and growth of the count from one level to the next.
BITS_PER_ENTRY, PROBES, STEP = 12, 6, 1.5


def tokens(text: str | None) -> list[bytes]:
    """Words without ASCII white space, A-Z lower-cased, then the end token."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9FB21C651E98DF25) + word)


def _level(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64)


def _count_of(level: np.ndarray) -> np.ndarray:
    """The smallest count of a level; 0 for level 0."""
    return np.where(level > 0, STEP ** (level - 1.0), 0.0)


def _probes(hashes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the first probe of each n-gram's level falls, and the step to each further one."""
    first = mix(hashes + np.uint64(level * 0xA0761D6478BD642F % (1 << 64)))
    return first, (first >> np.uint64(33)) | np.uint64(1)


def _segment(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """A Bloom filter segment, a power of two bits long, that holds levels 1..n of each hash."""
    bits = 1 << max(6, int(np.ceil(np.log2(max(1, levels.sum() * BITS_PER_ENTRY)))))
    held = np.zeros(bits, dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        place, step = _probes(hashes[levels >= level], level)
        for _ in range(PROBES):
            held[place & np.uint64(bits - 1)] = True
            place += step
    return np.packbits(held, bitorder="little")


def _held_levels(segment: bytes, top: int, hashes: np.ndarray) -> np.ndarray:
    """The level of each n-gram in a segment, by probing levels 1..``top``, the highest one entered."""
    held = np.frombuffer(segment, dtype=np.uint8)
    mask = np.uint64(len(held) * 8 - 1)
    found, left = np.zeros(len(hashes), dtype=np.uint8), np.arange(len(hashes))
    for level in range(1, top + 1):
        place, step = _probes(hashes[left], level)
        for _ in range(PROBES):
            at = place & mask
            hit = np.flatnonzero(held[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1)
            left, step, place = left[hit], step[hit], place[hit] + step[hit]
        found[left] = level
    return found


# Chunks --------------------------------------------------------------------

CHUNK = "lengths binary, learned binary, numbers binary, hashes binary"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (row, text, learned) to chunks: the rows, then packed what ``_unpacked_chunk`` needs.

    Word 0 of each chunk is the end token.
    """
    for batch in batches:
        ids, numbers, first, held = WordIds(), [], 0, 0
        learned = np.array(batch.column(2).to_pylist(), dtype=bool)
        for i, text in enumerate(batch.column(1)):
            if not numbers:
                ids.number([END])
            numbers.append(ids.number(tokens(text.as_py())))
            held += len(numbers[-1])
            if held >= CHUNK_WORDS or i == batch.num_rows - 1:
                packed = (np.array([len(n) for n in numbers]), learned[first:i + 1],
                          np.concatenate(numbers).astype(np.int32), ids.hashes())
                rows = pa.ListArray.from_arrays(pa.array([0, len(numbers)], pa.int32()),
                                                batch.column(0).slice(first, len(numbers)))
                yield pa.RecordBatch.from_arrays([rows, *(pa.array([p.tobytes()], pa.binary()) for p in packed)],
                                                 ["rows", "lengths", "learned", "numbers", "hashes"])
                ids, numbers, first, held = WordIds(), [], i + 1, 0


def _unpacked_chunk(*packed: bytes) -> tuple[np.ndarray, ...]:
    """A chunk's text lengths, which texts are learned from, its words' hashes, and at each place the word, the one before and the pair."""
    lengths, learned, word, hashes = map(np.frombuffer, packed, (np.int64, bool, np.int32, np.uint64))
    before = np.concatenate([[0], word[:-1]])
    before[_starts(lengths)] = 0
    return lengths, learned, hashes, word, before, pair_hashes(hashes[before], hashes[word])


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)[:-1]])


# Buckets -------------------------------------------------------------------

NGRAMS = "bucket int, kind tinyint, chunk bigint, hashes binary, counts binary, large binary"
LEVELS = "chunk bigint, kind tinyint, bucket int, levels binary, counts binary, total bigint, words bigint"
#: Counts are sent in one byte; this one says that the count is among the large ones.
LARGE = 255


def _ngrams(bits: int):
    """Chunks to their distinct words and pairs with their learned counts, in order of hashes and dealt into buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, *packed in zip(*batch.columns, strict=True):
                lengths, learned, hashes, word, _, pairs = _unpacked_chunk(*(p.as_py() for p in packed))
                counted = np.repeat(learned, lengths)
                rows = []
                for kind, at_each_place in ((WORD, hashes[word]), (PAIR, pairs)):
                    keys, place = np.unique(at_each_place, return_inverse=True)
                    n = np.bincount(place[counted], minlength=len(keys))
                    sent = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WIDTH[kind]]
                    for bucket, at in bucket_slices(keys, bits):
                        own = n[at]
                        rows.append((bucket, kind, chunk.as_py(), sent[at].tobytes(),
                                     np.minimum(own, LARGE).astype(np.uint8).tobytes(),
                                     own[own >= LARGE].astype(np.uint32).tobytes()))
                kinds = (pa.int32(), pa.int8(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["bucket", "kind", "chunk", "hashes", "counts", "large"])

    return run


def _joined(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), dtype)


def _own_bucket(sent: pa.Table) -> pa.Table:
    """What all chunks sent to one bucket to the levels and, for words, the exact counts of these n-grams.

    The first row also holds how many tokens and distinct words were learned here.
    """
    kind = sent["kind"][0].as_py()
    hashes = np.zeros((sum(len(c) for c in sent["counts"].to_pylist()), 8), np.uint8)
    hashes[:, :WIDTH[kind]] = _joined(sent, "hashes", np.uint8).reshape(-1, WIDTH[kind])
    counts = _joined(sent, "counts", np.uint8).astype(np.int64)
    counts[counts == LARGE] = _joined(sent, "large", np.uint32)
    keys, place = np.unique(hashes.view("<u8").ravel(), return_inverse=True)
    total = np.bincount(place, weights=counts).astype(np.int64)
    learned = total > 0
    entered = _level(total[learned])
    segment = _segment(keys[learned], entered).tobytes()
    levels = _held_levels(segment, int(entered.max(initial=0)), keys)[place]
    ends = np.cumsum([len(c) for c in sent["counts"].to_pylist()])[:-1]
    exact = [c.tobytes() for c in np.split(total[place], ends)] if kind == WORD else [b""] * len(sent)
    sums = [(int(total.sum()), int(learned.sum())) if kind == WORD else (0, 0)] + [(0, 0)] * (len(sent) - 1)
    return pa.table({
        "chunk": sent["chunk"], "kind": sent["kind"], "bucket": sent["bucket"],
        "levels": pa.array([p.tobytes() for p in np.split(levels, ends)], pa.binary()), "counts": pa.array(exact, pa.binary()),
        "total": pa.array([s[0] for s in sums], pa.int64()), "words": pa.array([s[1] for s in sums], pa.int64())})


# Scores --------------------------------------------------------------------


def _score_chunk(total: int, distinct: int, smoothing: float):
    """A chunk and the levels and counts of its n-grams to its texts' numbers of words and scores."""
    scale = total + 0.5 * (distinct + 1)

    def run(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        lengths, _, hashes, word, before, pairs = _unpacked_chunk(
            *(chunk[c][0].as_py() for c in ("lengths", "learned", "numbers", "hashes")))
        answers = answers.sort_by("bucket")
        # Buckets are leading bits, so answers in their order are in the order of the hashes.
        words, paired = (answers.filter(pa.compute.equal(answers["kind"], kind)) for kind in (WORD, PAIR))
        order = np.argsort(hashes)
        exact, level = np.empty(len(hashes), np.int64), np.empty(len(hashes), np.int64)
        exact[order], level[order] = _joined(words, "counts", np.int64), _joined(words, "levels", np.uint8)

        rough = _count_of(level)
        # The upper edge of the context's level: its followers' counts never add up to more.
        seen = np.where(level > 0, _count_of(level + 1), 0.0)[before]
        pair_counts = _count_of(_joined(paired, "levels", np.uint8))
        together = np.minimum(pair_counts[np.unique(pairs, return_inverse=True)[1]], seen)
        starts = _starts(lengths)
        sums = (lengths, np.add.reduceat((exact > 0).astype(np.int64)[word], starts),
                np.add.reduceat(np.log10((exact + 0.5) / scale)[word], starts),
                np.add.reduceat(np.log10((together + smoothing * ((rough + 0.5) / scale)[word]) / (seen + smoothing)), starts))
        return pa.table([chunk["chunk"], *(pa.array([s]) for s in sums)],
                        ["chunk", "n_tokens", "n_known", "base_score", "score"])

    return run


def score(docs: DataFrame, learned: Column, smoothing: float = 1000.0) -> DataFrame:
    """``docs`` without ``text``, plus n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the texts of the rows where ``learned`` is true (NULL
    counts as false) and scores the texts of all rows; put texts of other tables
    beside them to have these scored too. NULL and empty texts are just an end
    token. base_score is the unigram log10 probability with half a count added
    to each word; n_known counts tokens seen in learning; train_tokens is how many
    tokens were learned. ``score`` is the model's log10 probability of the text;
    ``smoothing`` is the weight, in counts, of a word's own frequency against
    the pair's. Earlier columns of these names are replaced, other columns pass
    through.
    """
    learned = F.coalesce(learned, F.lit(False)).alias("learned")
    rows = docs.select(others(docs, "text", *SCORES).alias("row"), "text", learned)
    row_type = rows.schema["row"].dataType.simpleString()
    chunks = rows.mapInArrow(_chunks, f"rows array<{row_type}>, {CHUNK}")
    # Stored, the chunk numbers stay what they are for all uses below.
    chunks = stored(chunks.withColumn("chunk", F.monotonically_increasing_id()), "text-chunks")
    packed = chunks.select("chunk", "lengths", "learned", "numbers", "hashes")

    n_chunks = chunks.count()
    bits = max(6, math.ceil(math.log2(max(1, n_chunks * CHUNK_WORDS / BUCKET_NGRAMS))))
    levels = stored(packed.mapInArrow(_ngrams(bits), NGRAMS).repartition(1 << bits - 1, "bucket", "kind")
                    .groupBy("bucket", "kind").applyInArrow(_own_bucket, LEVELS), "ngram-levels")
    total, distinct = (int(n or 0) for n in levels.agg(F.sum("total"), F.sum("words")).first())

    tasks = max(16, n_chunks // 8)
    answers = levels.select("chunk", "kind", "bucket", "levels", "counts").repartition(tasks, "chunk")
    sums = packed.repartition(tasks, "chunk").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _score_chunk(total, distinct, smoothing), "chunk bigint, n_tokens array<bigint>, n_known array<bigint>, "
        "base_score array<double>, score array<double>")
    scored = chunks.select("chunk", "rows").join(sums, "chunk").select(
        F.inline(F.arrays_zip("rows", "n_tokens", "n_known", "base_score", "score")))
    return scored.select(*unpacked(docs.drop("text", *SCORES), "rows"), "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
