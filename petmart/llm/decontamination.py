"""Find benchmark items that leaked into training texts.

Test items are indexed by BM25 weight: how much each of an item's words adds
to its score, as a share of the item's score against itself. Every passage of
every training text is a query. Items are indexed in blocks of similar length,
and each block keeps the largest weight any of its items has for a word. The
sum of these over a passage bounds the score of every item in the block, so
most passages are skipped for the whole block at once; only the others are
scored item by item. This is block-max WAND over batches of passages.

Passages overlap so far that any item's full text lies within one of them.
Each candidate above the threshold is then verified on the words themselves:
the question's word shingles and the answer's words must be in the passage.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

SHINGLE_WORDS = 5
OVERLAP = 0.8
#: Share of an item's score against itself that makes a passage a candidate. A
#: passage that passes verification lacks few of the item's words and scores more.
CANDIDATE_SHARE = 0.6
K1, B = 1.2, 0.75
BLOCK_ITEMS = 64
ASCII_MARKS = string.punctuation.encode()


def _bare(word: bytes) -> bytes:
    """A word without the punctuation and symbols around it; a word of nothing else stays as it is."""
    bare = word.strip(ASCII_MARKS)
    if bare and (bare[0] > 127 or bare[-1] > 127):
        text = bare.decode("utf-8", "surrogatepass")
        start, end = 0, len(text)
        while start < end and category(text[start])[0] in "PS":
            start += 1
        while start < end and category(text[end - 1])[0] in "PS":
            end -= 1
        bare = text[start:end].encode("utf-8", "surrogatepass")
    return bare or word


def words_of(text: str | None) -> list[bytes]:
    return [_bare(w) for w in (text or "").encode("utf-8", "surrogatepass").lower().split()]


def _shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return {tuple(words[i:i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))}


@dataclass
class Item:
    """A test item: its words, the question's shingles and the answer's distinct words."""

    item_id: object
    words: list[bytes]
    question: set[tuple[bytes, ...]]
    answer: set[bytes]

    @classmethod
    def parse(cls, item_id: object, text: str | None) -> Item:
        """The answer is the last line; of a single line, the last quarter of the words."""
        words = words_of(text)
        last = len(words_of((text or "").strip().rpartition("\n")[2]))
        n_answer = last if last < len(words) else max(1, len(words) // 4)
        # A question shorter than a shingle cannot be told from chance; the item is taken whole.
        question = words[:-n_answer] if len(words) - n_answer >= SHINGLE_WORDS else words
        return cls(item_id, words, _shingles(question), set(words[-n_answer:]))

    def overlaps(self, passage: list[bytes]) -> tuple[float, float]:
        """Shares of the question's shingles and of the answer's words that the passage has."""
        return (len(self.question & _shingles(passage)) / len(self.question),
                len(self.answer & set(passage)) / len(self.answer))


@dataclass
class Block:
    """Items of similar length: weight of each term for each item, and the largest for any."""

    items: list[Item]
    weights: np.ndarray
    largest: np.ndarray
    terms: np.ndarray
    span: int


class Index:
    """BM25 inverted index over test items, in blocks with their largest weights."""

    def __init__(self, items: list[Item]):
        items = sorted(items, key=lambda i: len(i.words))
        found = Counter(w for i in items for w in set(i.words))
        self.vocabulary = {w: n for n, w in enumerate(sorted(found))}
        idf = {w: np.log(1 + (len(items) - n + 0.5) / (n + 0.5)) for w, n in found.items()}
        mean = sum(len(i.words) for i in items) / max(1, len(items))
        self.blocks = []
        for start in range(0, len(items), BLOCK_ITEMS):
            own = items[start:start + BLOCK_ITEMS]
            terms = np.array(sorted({self.vocabulary[w] for i in own for w in i.words}))
            row = {t: n for n, t in enumerate(terms.tolist())}
            weights = np.zeros((len(terms) + 1, len(own)), dtype=np.float32)
            for column, item in enumerate(own):
                norm = K1 * (1 - B + B * len(item.words) / mean)
                for word, n in Counter(item.words).items():
                    weights[row[self.vocabulary[word]], column] = idf[word] * n * (K1 + 1) / (n + norm)
            weights /= weights.sum(axis=0)
            # Terms by their place in the vocabulary; the last place is for all other words.
            place = np.full(len(self.vocabulary) + 1, len(terms))
            place[terms] = np.arange(len(terms))
            self.blocks.append(Block(own, weights, weights.max(axis=1), place, len(own[-1].words)))

    def search(self, words: list[bytes]) -> Iterator[tuple[Item, float, list[bytes]]]:
        """Items that score above the threshold for some passage, with score and passage.

        A text is cut into slots of the longest item's length. Every two
        neighbouring slots are a passage, so each item lies whole in one.
        """
        found = np.fromiter(map(self.vocabulary.get, words, repeat(len(self.vocabulary))), np.int64, len(words))
        for block in self.blocks:
            span, n_terms = block.span, len(block.largest)
            terms = block.terms[found]
            known = np.flatnonzero(terms < n_terms - 1)
            # Each slot's distinct terms. A term of both slots counts twice, which keeps the sums upper bounds.
            slots, distinct = np.divmod(np.unique(known // span * n_terms + terms[known]), n_terms)
            n_slots = -(-len(words) // span)
            most = np.bincount(slots, block.largest[distinct], n_slots + 1)
            passages = np.flatnonzero((most[:-1] + most[1:])[: max(1, n_slots - 1)] >= CANDIDATE_SHARE - 1e-6)
            if not len(passages):
                continue
            wanted = np.zeros(n_slots + 1, dtype=bool)
            wanted[passages] = wanted[passages + 1] = True
            scores = self._slot_scores(block, slots[wanted[slots]], distinct[wanted[slots]], n_slots + 1)
            likely = (scores[passages] + scores[passages + 1]).max(axis=1) >= CANDIDATE_SHARE - 1e-4
            for start in (passages[likely] * span).tolist():
                exact = block.weights[np.unique(terms[start:start + 2 * span])].sum(axis=0)
                for i in np.flatnonzero(exact >= CANDIDATE_SHARE):
                    yield block.items[i], float(exact[i]), words[start:start + 2 * span]

    @staticmethod
    def _slot_scores(block: Block, slots: np.ndarray, terms: np.ndarray, n_slots: int) -> np.ndarray:
        """Every item's score for each slot, from the slots' distinct terms; a bounded number of slots at a time."""
        scores = np.zeros((n_slots, len(block.items)), dtype=np.float32)
        filled, starts = np.unique(slots, return_index=True)
        ends = np.append(starts, len(slots))
        for i in range(0, len(filled), 1000):
            part = starts[i:i + 1000]
            scores[filled[i:i + 1000]] = np.add.reduceat(
                block.weights[terms[part[0]:ends[i + len(part)]]], part - part[0])
        return scores


def leaks_in(index: Index, text: str | None) -> list[tuple[float, float, float, object]]:
    """(question overlap, answer overlap, score, item_id) of each item found in a text, in its best passage."""
    best: dict[int, tuple] = {}
    for item, score, passage in index.search(words_of(text)):
        question, answer = item.overlaps(passage)
        if question >= OVERLAP and answer >= OVERLAP:
            best[id(item)] = max(best.get(id(item), (0.0,)), (question, answer, score, item.item_id))
    return list(best.values())


def _item_groups(benchmark: DataFrame, max_words: int) -> Iterator[list[Item]]:
    group, held = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        item = Item.parse(row["item_id"], row["text"])
        if len(item.words) < SHINGLE_WORDS:
            continue
        group.append(item)
        held += len(item.words)
        if held >= max_words:
            yield group
            group, held = [], 0
    if group:
        yield group


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_index_words: int = 2_000_000) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) of each item found in a text.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. A-Z are lower-cased; words are runs without ASCII white space,
    compared without the punctuation around them.
    An item counts as found when at least 0.8 of its question's five-word
    shingles and of its answer's words lie in one passage. Items with fewer
    than five words (NULL and empty ones too) are never found. Repeated rows
    give repeated results.

    The index broadcast to the workers holds at most ``max_index_words`` words
    and one item more; a larger benchmark is searched for in several such groups.
    """
    id_types = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = (f"doc_id {id_types[0]}, item_id {id_types[1]}, score double, question_overlap double, "
              "answer_overlap double")
    spark, result = docs.sparkSession, None
    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    for items in _item_groups(benchmark, max_index_words):
        shared = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = Index(shared.value)
            for batch in batches:
                rows, leaks = [], []
                for n, text in enumerate(batch.column(1)):
                    found = leaks_in(index, text.as_py())
                    rows += [n] * len(found)
                    leaks += found
                question, answer, score, item = zip(*leaks, strict=True) if leaks else ((),) * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(item, item_type),
                     pa.array(score, pa.float64()), pa.array(question, pa.float64()), pa.array(answer, pa.float64())],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found = docs.select("doc_id", "text").mapInArrow(search, schema)
        result = found if result is None else result.unionByName(found)
    return spark.createDataFrame([], schema) if result is None else result


def drop_leaks(docs: DataFrame, benchmark: DataFrame, max_index_words: int = 2_000_000) -> DataFrame:
    """The rows of ``docs`` in whose ``text`` ``find_leaks`` finds no benchmark item, unchanged."""
    for items in _item_groups(benchmark, max_index_words):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = Index(shared.value)
            for batch in batches:
                yield batch.filter(pa.array([not leaks_in(index, t.as_py()) for t in batch.column("text")], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
