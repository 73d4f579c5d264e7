"""Collocation mining: phrases whose words occur together more often than their parts would suggest.

The words of each shard of texts are numbered and indexed by a Burrows-Wheeler
transform (an FM-index). A phrase is an interval of its rows. Extending all
intervals of one length by the word before them, through the transform, gives
every phrase that is one word longer with its count; no phrase is looked for
in the text. An interval also lies inside that of the same phrase without its
last word, so one index serves extensions to the left and to the right.

Phrases end at punctuation and are at most a few words long, so the rows are
sorted by that many words only. A shard sends each phrase once, and Spark sums
the counts across shards. Phrases of three words and more are enumerated only
where both shorter phrases in them turned out frequent over all shards, since no
other can be: each shard gets the numbers of its own intervals back.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petmart.llm.common import stored

#: Words of text that one index covers. A worker holds about 50 bytes for each; smaller indexes repeat more phrases.
SHARD_WORDS = 1_250_000
#: Phrases in one answer of a worker.
ANSWER_ROWS = 100_000
#: Phrases do not reach over these.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_BREAK = 0
_FOLDED = bytes.maketrans(string.ascii_uppercase.encode() + b"\t" + BREAKS,
                          string.ascii_lowercase.encode() + b" " + b"\n" * len(BREAKS))
UNKNOWN = "und"


def stable_order(values: np.ndarray) -> np.ndarray:
    """Where the values (below 2**31) lie in ascending order, equal ones in the order of their places."""
    packed = values.astype(np.int64)  # changed in place: copies of it would be the most that a worker holds
    packed <<= 32
    packed |= np.arange(len(values), dtype=np.int32)
    packed.sort()
    return packed.astype(np.int32)  # the lower half: the places


def transform(words: np.ndarray, depth: int) -> np.ndarray:
    """The word before each suffix of ``words``, the suffixes sorted by their first ``depth`` words."""
    rows = np.arange(len(words), dtype=np.int32)
    for ahead in reversed(range(depth)):
        rows = rows[stable_order(np.roll(words, -ahead)[rows])]
    return words[rows - 1]


class PhraseIndex:
    """Enumerates the phrases of an indexed text from its transform."""

    def __init__(self, transformed: np.ndarray):
        # Row j continues in row follow[j]: the rows before which one word stands keep their order.
        self.follow = stable_order(transformed)
        self.first = transformed[self.follow]

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All runs of ``length`` words: first row, numbers of the runs without the last and without the
        first word (among the runs of that length), count."""
        run = np.zeros(len(self.first), np.int32)
        for _ in range(length):
            without_last, without_first = run, run[self.follow]
            new = np.ones(len(run), bool)
            new[1:] = (self.first[1:] != self.first[:-1]) | (without_first[1:] != without_first[:-1])
            run = np.cumsum(new, dtype=np.int32)
            run -= 1
        starts = np.flatnonzero(new)
        return starts, without_last[starts], without_first[starts], np.diff(starts, append=len(run))

    def words_from(self, rows: np.ndarray, length: int) -> list[np.ndarray]:
        """The first, second, ... word of the runs that start in ``rows``."""
        found = []
        for _ in range(length):
            found.append(self.first[rows])
            rows = self.follow[rows]
        return found


class _Numbers(dict):
    """Numbers the words of one language; all languages of a shard share the lists of words and languages."""

    def __init__(self, lang: str, words: list[bytes], langs: list[str]):
        super().__init__({b"\n": _BREAK, b"": -1})
        self.lang, self.words, self.langs = lang, words, langs

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.words)
        self.words.append(word)
        self.langs.append(self.lang)
        return number


class _Shard:
    """Texts gathered for one index."""

    def __init__(self):
        self.words, self.langs, self.texts, self.size = [b""], [""], [], 0
        self.numbers: dict[str, _Numbers] = {}

    def add(self, text: str, lang: str) -> None:
        if lang not in self.numbers:
            self.numbers[lang] = _Numbers(lang, self.words, self.langs)
        words = text.encode("utf-8", "replace").translate(_FOLDED).replace(b"\n", b" \n ").split(b" ")
        words.append(b"\n")
        numbered = np.fromiter(map(self.numbers[lang].__getitem__, words), np.int32, len(words))
        self.texts.append(numbered[numbered >= 0])
        self.size += len(self.texts[-1])

    def indexed(self, number: int, depth: int) -> pa.RecordBatch:
        """The index of the texts, which are given up: what is no longer needed goes before the next step."""
        self.numbers.clear()
        langs = pa.array([self.langs])
        names = pa.array([self.words], pa.list_(pa.binary())).cast(pa.list_(pa.string()))
        self.langs, self.words = [], []
        words, self.texts = np.concatenate(self.texts), []
        packed = pa.py_buffer(transform(words, depth))
        ends = pa.py_buffer(np.array([0, packed.size], np.int32))
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), langs, names, pa.Array.from_buffers(pa.binary(), 1, [None, ends, packed])],
            ["shard", "langs", "names", "packed"])


def index_shards(docs: DataFrame, depth: int) -> DataFrame:
    """One row per shard of texts: its words, their languages and the transform."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 12
        shard = _Shard()
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang"), strict=True):
                shard.add(text.as_py() or "", lang.as_py())
                if shard.size >= SHARD_WORDS:
                    yield shard.indexed(number, depth)
                    shard, number = _Shard(), number + 1
                    pa.default_memory_pool().release_unused()
        if shard.texts:
            yield shard.indexed(number, depth)

    known = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    return known.mapInArrow(run, "shard long, langs array<string>, names array<string>, packed binary")


#: ``key`` is the phrase, a line feed and the language; ``place`` the shard and the number of its interval.
#: Three narrow columns: these are the rows that are shuffled in bulk.
_COUNTS = "key string, place long, n long"
_NUMBER_BITS = 31


def _counts(shard: int, numbers: np.ndarray, phrases: list[pa.Array], langs: pa.Array, n: np.ndarray) -> pa.Table:
    phrase = pc.binary_join_element_wise(*phrases, " ")
    return pa.table({"key": pc.binary_join_element_wise(phrase, langs, "\n"),
                     "place": (shard << _NUMBER_BITS) + numbers.astype(np.int64), "n": n.astype(np.int64)})


def shard_phrases(shard: pa.RecordBatch, length: int, frequent: np.ndarray | None = None) -> Iterator[pa.Table]:
    """The phrases of ``length`` words in a shard; with ``frequent``, those whose parts of one word less all
    have their numbers in it. The phrase of no words occurs at every word of a language."""
    number, langs, names, packed = (column[0] for column in shard.columns)
    number, langs, names = number.as_py(), langs.values, names.values
    index = PhraseIndex(np.frombuffer(packed.as_buffer(), np.int32))
    starts, without_last, without_first, n = index.phrases(max(length, 1))
    numbers = np.arange(len(starts))
    if frequent is not None:
        known = np.zeros(len(index.first), bool)
        known[frequent] = True
        numbers = numbers[known[without_last] & known[without_first]]
    totals = []
    for at in range(0, len(numbers), ANSWER_ROWS):  # texts of many phrases at a time, not of all
        part = numbers[at:at + ANSWER_ROWS]
        words = index.words_from(starts[part], max(length, 1))
        unbroken = np.all([w != _BREAK for w in words], axis=0)
        part, words = part[unbroken], [w[unbroken] for w in words]
        lang_of = langs.take(pa.array(words[0]))
        if length:
            yield _counts(number, part, [names.take(pa.array(w)) for w in words], lang_of, n[part])
        else:
            totals.append(pa.table({"lang": lang_of, "n": n[part]}).group_by("lang").aggregate([("n", "sum")]))
    if totals:
        total = pa.concat_tables(totals).group_by("lang").aggregate([("n_sum", "sum")]).combine_chunks()
        empty = pa.array([""] * len(total), pa.string())
        yield _counts(number, np.zeros(len(total)), [empty], total["lang"], total["n_sum_sum"].to_numpy())


def count_phrases(docs: DataFrame, max_words: int, least: int) -> DataFrame:
    """(lang, phrase, words, n) of all phrases of up to ``max_words`` words found ``least`` times in a language.

    The phrase of no words stands for all word occurrences.
    """
    shards = stored(index_shards(docs, max_words), "phrase-indexes", "zstd")  # a quarter smaller

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                for length in range(min(max_words, 2) + 1):
                    for table in shard_phrases(batch.slice(row, 1), length):
                        yield from table.to_batches()
                pa.default_memory_pool().release_unused()

    def longer(length: int):
        def run(shard: pa.Table, frequent: pa.Table) -> pa.Table:
            none = pa.array([], pa.string())
            found = [_counts(0, np.empty(0), [none], none, np.empty(0))]
            if len(shard) and len(frequent):
                found += shard_phrases(shard.to_batches()[0], length, frequent["number"].to_numpy())
            pa.default_memory_pool().release_unused()
            return pa.concat_tables(found)
        return run

    # A shard has a phrase in one row at most, so one phrase brings no more rows than there are shards.
    same = Window.partitionBy("key")

    def summed(counts: DataFrame, length: int) -> DataFrame:
        """The frequent phrases, each named in the row of its first shard; the rows of other shards are kept only
        to extend phrases of ``length`` words."""
        totals = counts.select("key", "place", F.sum("n").over(same).alias("n"), F.min("place").over(same).alias("first"))
        phrase, named = F.substring_index("key", "\n", 1), F.col("place") == F.col("first")
        words = F.octet_length(phrase) - F.octet_length(F.replace(phrase, F.lit(" "))) + 1
        frequent = totals.where((F.col("n") >= least) | F.col("key").startswith("\n")).select(
            F.when(named, F.expr("substr(key, instr(key, '\n') + 1)")).alias("lang"), F.when(named, phrase).alias("phrase"),
            F.shiftright("place", _NUMBER_BITS).alias("shard"),
            F.col("place").bitwiseAND((1 << _NUMBER_BITS) - 1).cast("int").alias("number"), "n",
            F.when(phrase == "", 0).otherwise(words).alias("words"))
        extended = F.col("words") == length if length < max_words else F.lit(False)
        return stored(frequent.where(F.col("phrase").isNotNull() | extended), "phrase-counts")

    levels = [summed(shards.mapInArrow(short, _COUNTS), min(max_words, 2))]
    for length in range(3, max_words + 1):
        frequent = levels[-1].where(F.col("words") == length - 1).select("shard", "number")
        pairs = shards.groupBy("shard").cogroup(frequent.groupBy("shard"))
        levels.append(summed(pairs.applyInArrow(longer(length), _COUNTS), length))
    return reduce(DataFrame.unionByName, levels).where("phrase IS NOT NULL").select("lang", "phrase", "words", "n")


def _part(start: F.Column, words: F.Column) -> F.Column:
    """``words`` words of the phrase from the 0-based word ``start``."""
    return F.array_join(F.slice(F.split("phrase", " "), start + 1, words), " ")


def mine_collocations(docs: DataFrame, max_words: int = 3, least: int = 10, covered_percent: int = 50,
                      top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose parts most belong together.

    ``docs`` needs text and lang (NULL: ``und``). A phrase has 2 to
    ``max_words`` words and at least ``least`` occurrences ``a``. Its score is
    floor(10**6 * a * a / (l * r)) for the cut into two parts, found l and r
    times, that scores lowest (the first of equals). A phrase is left out if a
    longer one that holds it is found at least ``covered_percent`` per cent as
    often. Returns lang, rank, phrase, a, l, r, n (the language's words) and
    score; ties go to the greater ``a``, then to the smaller phrase in byte
    order. NULL and empty texts hold no phrases; repeated rows count each time.
    """
    counts = stored(count_phrases(docs, max_words, least), "frequent-phrases")
    found = counts.where("words >= 2").select("lang", "phrase", "words", F.col("n").alias("a"))

    # A longer phrase covers every run of its words; it is enough to look at those one word shorter and
    # below, as each is a phrase that occurs at least as often.
    within = found.where("words > 2").select("lang", "a", "phrase", "words", F.explode(
        F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    within = within.select("lang", "a", "phrase", "size", F.explode(
        F.sequence(F.lit(0), F.col("words") - F.col("size"))).alias("start"))
    covers = (within.select("lang", _part(F.col("start"), F.col("size")).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    free = (found.join(covers, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))).drop("longer"))

    cuts = free.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("*", _part(F.lit(0), F.col("k")).alias("left"), _part(F.col("k"), F.col("words") - F.col("k")).alias("right"))
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    exact = {c: f"CAST({c} AS DECIMAL(19, 0))" for c in "alr"}
    score = F.expr(f"(1000000 * {exact['a']} * {exact['a']}) DIV ({exact['l']} * {exact['r']})")
    lowest = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    # The best of each of many shares first, so that no task sorts all phrases of a language.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = lowest.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    first = shares.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best)))
    ranked = first.where(F.col("rank") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    total = counts.where("words = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
