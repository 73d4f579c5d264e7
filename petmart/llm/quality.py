"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a few counts and shares (see FEATURES). The model is a
sum of lookup tables: one per feature over its value bins, and one per chosen
pair of features. Boosting goes round the features again and again; each visit
adds a shallow tree over that feature's bins to its table, so after training
the trees are gone and only tables are left. Pairs are then boosted in the same
way on what the single features leave unexplained. Scoring bins all texts of a
batch at once and adds up table entries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petmart.llm.common import random_share

FEATURES = ("words", "word_length", "upper", "digit", "punctuation", "symbol", "space", "distinct_words",
            "repeated_next", "top_word", "distinct_lines", "line_words")
BINS, PAIR_BINS = 32, 8

_KINDS = np.zeros(256, dtype=np.int64)  # 0: any other byte
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~",
                                b" \t\n\r\x0b\x0c"), start=1):
    _KINDS[list(_bytes)] = _kind


def features(text: str | None) -> list[float]:
    """The FEATURES of a whole text; all zero if it has no words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    kinds = np.bincount(_KINDS[np.frombuffer(data, dtype=np.uint8)], minlength=6) / len(data)
    lines = data.split(b"\n")
    counts = Counter(words)
    return [np.log1p(len(words)), sum(map(len, words)) / len(words), *kinds[1:6], len(counts) / len(words),
            sum(map(eq, words, words[1:])) / len(words), max(counts.values()) / len(words),
            len(set(lines)) / len(lines), np.log1p(len(words) / len(lines))]


def describe(docs: DataFrame) -> DataFrame:
    """(doc_id, features) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([features(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["doc_id", "features"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, features array<double>")


def _best_cut(gradient: np.ndarray, weight: np.ndarray, axis: int = 0) -> tuple[float, int]:
    """Gain and place of the best two-way split along an axis of summed gradients."""
    flat = tuple(i for i in range(gradient.ndim) if i != axis)
    g, h = np.cumsum(gradient.sum(axis=flat))[:-1], np.cumsum(weight.sum(axis=flat))[:-1]
    total_g, total_h = gradient.sum(), weight.sum()
    gain = g ** 2 / (h + 1) + (total_g - g) ** 2 / (total_h - h + 1)
    return float(gain.max()), int(gain.argmax()) + 1


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2, axis: int = 0) -> np.ndarray:
    """Leaf values, per bin, of a tree with ``depth`` levels of splits; levels alternate between axes."""
    if depth == 0 or gradient.shape[axis] < 2:
        return np.full(gradient.shape, gradient.sum() / (weight.sum() + 1))
    _, cut = _best_cut(gradient, weight, axis)
    sides = zip(np.split(gradient, [cut], axis), np.split(weight, [cut], axis), strict=True)
    return np.concatenate([shallow_tree(g, h, depth - 1, (axis + 1) % gradient.ndim) for g, h in sides], axis)


@dataclass
class AdditiveModel:
    """Bin edges, a start value, and the lookup tables of single features and of pairs."""

    edges: np.ndarray
    start: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, side="right") for e, v in zip(self.edges, values.T, strict=True)], axis=1)

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of feature values."""
        bins = self.bins(values)
        total = self.start + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        coarse = bins * PAIR_BINS // BINS
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-total))

    @classmethod
    def fit(cls, values: np.ndarray, target: np.ndarray, rounds: int = 150, n_pairs: int = 6,
            rate: float = 0.1) -> AdditiveModel:
        """Cyclic boosting of the log-odds, first over features, then over the most useful pairs."""
        edges = np.quantile(values, np.arange(1, BINS) / BINS, axis=0).T
        share = np.clip(target.mean(), 0.001, 0.999)
        model = cls(edges, float(np.log(share / (1 - share))), np.zeros((values.shape[1], BINS)), [], np.zeros((0, 0, 0)))
        bins = model.bins(values)
        total = np.full(len(values), model.start)

        def boost(table: np.ndarray, cell: np.ndarray) -> None:
            chance = 1 / (1 + np.exp(-total))
            gradient = np.bincount(cell, target - chance, table.size).reshape(table.shape)
            weight = np.bincount(cell, chance * (1 - chance), table.size).reshape(table.shape)
            step = rate * np.clip(shallow_tree(gradient, weight), -4, 4)
            table += step
            total[:] += step.ravel()[cell]

        for _ in range(rounds):
            for i, table in enumerate(model.tables):
                boost(table, bins[:, i])

        coarse = bins * PAIR_BINS // BINS
        chance = 1 / (1 + np.exp(-total))
        cells = {(i, j): coarse[:, i] * PAIR_BINS + coarse[:, j] for i, j in combinations(range(values.shape[1]), 2)}
        gains = {}
        for pair, cell in cells.items():
            gradient = np.bincount(cell, target - chance, PAIR_BINS ** 2)
            gains[pair] = (gradient ** 2 / (np.bincount(cell, chance * (1 - chance), PAIR_BINS ** 2) + 1)).sum()
        model.pairs = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
        model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS, PAIR_BINS))
        for _ in range(rounds // 3):
            for pair, table in zip(model.pairs, model.pair_tables, strict=True):
                boost(table, cells[pair])
        return model


def train(described: DataFrame, labels: DataFrame, sample_docs: int = 20_000) -> AdditiveModel | None:
    """A model of ``labels`` (doc_id, quality 0 or 1), trained on about ``sample_docs`` of them.

    The labels are a random share, all of them if there are no more than
    ``sample_docs``. A document drawn more than once counts once, with the mean
    of its labels; of several texts under one doc_id, one is used. Labels that
    are neither 0 nor 1 are not used; None if no labelled text is left.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    known = random_share(usable, sample_docs).groupBy("doc_id").agg(F.avg("quality").alias("target"))
    sample = (described.join(known, "doc_id")
              .groupBy("doc_id").agg(F.min("features").alias("features"), F.first("target").alias("target"))
              .orderBy("doc_id").toPandas())
    if sample.empty:
        return None
    return AdditiveModel.fit(np.stack(sample["features"]), sample["target"].to_numpy())


def score(described: DataFrame, model: AdditiveModel | None) -> DataFrame:
    """(doc_id, score): how likely each described text is of good quality; 0.5 without a model."""
    shared = described.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(batch.column(1).to_pylist(), dtype=float).reshape(batch.num_rows, len(FEATURES))
            scores = np.full(len(values), 0.5) if shared.value is None else shared.value.scores(values)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    id_type = described.schema["doc_id"].dataType.simpleString()
    return described.select("doc_id", "features").mapInArrow(run, f"doc_id {id_type}, score double")
