"""Near-duplicates by SimHash, with pivot distance tables to discard pairs.

A document's fingerprint is 64 majority votes over the hashes of its word
shingles. Fingerprints link when at most ``max_bits`` bits differ, and linked
fingerprints form components.

Distinct fingerprints are compared, never documents. Each is measured once
against a fixed set of reference fingerprints, the pivots. By the triangle
inequality, two fingerprints within ``max_bits`` of each other are within
``max_bits`` of each other in every pivot distance, which is used twice:

* The distance to the first pivot deals the fingerprints into cells and orders
  each cell, so a fingerprint meets only those whose distance is close.
* A pair with any pivot distance too far apart is discarded unseen.

Survivors are verified bit by bit. So that cells stay small however many
fingerprints there are, a cell is also keyed by two of ``max_bits + 2`` bit
blocks: of these blocks at least two are untouched in any linked pair, so
every link is met under some choice of two.

A task reports links as a star around one fingerprint of each linked set it
sees, so what it returns grows with the fingerprints, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petmart.llm.common import stored
from petmart.operators.graph import connected_components

BITS = 64
HASH_SEED = 42
N_PIVOTS = 16
#: Width of a cell in distance to the first pivot.
CELL = 8


def pivots() -> np.ndarray:
    """The reference fingerprints: hashes of their own numbers."""
    return np.array([xxhash.xxh64_intdigest(str(i)) for i in range(N_PIVOTS)], dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: bit i is set if it is set in over half of the shingle hashes.

    A-Z are lower-cased; words are runs without ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = (ends - lengths + 1)[: len(words) - shingle_words + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts, ends[shingle_words - 1:].tolist(), strict=True)], dtype=np.uint64)
    votes = np.zeros(BITS, dtype=np.int64)
    for part in range(0, len(hashes), 65_536):
        block = hashes[part:part + 65_536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fp) of every row; ``fp`` holds the 64 bits as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {id_type}, fp bigint")


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links a-b replaced by one link per fingerprint to its set's smallest."""
    nodes, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = inverse[: len(a)], inverse[len(a):]
    label = np.arange(len(nodes))
    while True:
        before = label.copy()
        low = np.minimum(label[left], label[right])
        for side in (left, right):
            np.minimum.at(label, before[side], low)
            np.minimum.at(label, side, low)
        label = label[label]
        if np.array_equal(label, before):
            break
    far = label != np.arange(len(nodes))
    return nodes[far], nodes[label[far]]


def _links_in(cell: np.ndarray, near: np.ndarray, fp: np.ndarray, max_bits: int,
              refs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs among rows ordered by cell and, within it, by first pivot distance."""
    table = np.bitwise_count(fp[:, None] ^ refs[None, :]).astype(np.int8)
    found_a, found_b, held = [fp[:0]], [fp[:0]], 0
    rows, step = np.arange(len(fp)), 1
    while True:
        rows = rows[rows + step < len(fp)]
        other = rows + step
        close = (cell[rows] == cell[other]) & (near[other] - near[rows] <= max_bits)
        rows, other = rows[close], other[close]
        if not len(rows):
            break
        kept = np.abs(table[rows] - table[other]).max(axis=1) <= max_bits
        a, b = fp[rows[kept]], fp[other[kept]]
        linked = np.bitwise_count(a ^ b) <= max_bits
        found_a.append(a[linked])
        found_b.append(b[linked])
        held += int(linked.sum())
        if held > 1_000_000:
            a, b = _stars(np.concatenate(found_a), np.concatenate(found_b))
            found_a, found_b, held = [a], [b], 0
        step += 1
    return _stars(np.concatenate(found_a), np.concatenate(found_b))


def link_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(src, dst) links that connect every two fingerprints at most ``max_bits`` bits apart.

    ``distinct`` has each fingerprint once in ``fp``. Links of a set of
    fingerprints are given as a spanning star, not as all their pairs.
    """
    refs = pivots()
    n_blocks = max_bits + 2
    bounds = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    masks = [sum(1 << b for b in range(bounds[i], bounds[i + 1])) for i in range(n_blocks)]
    signed = lambda v: v - (1 << BITS) if v >= 1 << (BITS - 1) else v
    choices = F.array(*[
        F.struct(F.lit(n).alias("choice"), F.col("fp").bitwiseAND(F.lit(signed(masks[i] | masks[j]))).alias("bits"))
        for n, (i, j) in enumerate(combinations(range(n_blocks), 2))])
    near = F.bit_count(F.col("fp").bitwiseXOR(F.lit(signed(int(refs[0])))))
    # A fingerprint also joins the cell below if one of that cell can be near enough.
    cells = F.array_distinct(F.array(F.floor(near / CELL), F.floor((near - max_bits) / CELL)))
    dealt = (distinct.select("fp", near.alias("near"), F.explode(cells).alias("part"), choices.alias("choices"))
             .select("fp", "near", "part", F.inline("choices"))
             .select(F.xxhash64("choice", "bits", "part").alias("cell"), "near", "fp"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, dist, fp = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            cell = np.concatenate([cell, new[0]])
            dist = np.concatenate([dist, new[1].astype(np.int64)])
            fp = np.concatenate([fp, new[2].view(np.uint64)])
            a, b = _links_in(cell, dist, fp, max_bits, refs)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["src", "dst"])
            # Later rows can only link to the last cell's rows near the last distance.
            tail = (cell == cell[-1]) & (dist >= dist[-1] - max_bits)
            cell, dist, fp = cell[tail], dist[tail], fp[tail]

    return (dealt.repartition("cell").sortWithinPartitions("cell", "near", "fp")
            .mapInArrow(link, "src bigint, dst bigint").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fp, component_id) of every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    component_id is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits, the document's own included. Texts without
    words have fingerprint zero and link like any other. A row without doc_id
    gets the component of its text and never names one.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    smallest = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = stored(link_fingerprints(smallest.select("fp"), max_bits), "fingerprint-links")
    sets = connected_components(links.select(F.col("src").cast("string"), F.col("dst").cast("string")))
    placed = smallest.join(sets.select(F.col("node").cast("bigint").alias("fp"), "component"), "fp", "left")
    linked = placed.where(F.col("component").isNotNull())
    roots = linked.groupBy("component").agg(F.min("first_id").alias("root"))
    component = (placed.join(roots, "component", "left")
                 .select("fp", F.coalesce("root", "first_id").alias("component_id")))
    return prints.join(component, "fp").select("doc_id", "fp", "component_id")


def hex_fingerprint(fp):
    """The column of a fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document, that of the smallest ``doc_id``, of each near-duplicate group.

    Rows that repeat a kept doc_id stay, and so do rows without doc_id.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    kept = found.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(kept, F.col("doc_id") == F.col("kept_id"), "left")
    return rows.where(F.col("doc_id").isNull() | F.col("kept_id").isNotNull()).select("row.*")
