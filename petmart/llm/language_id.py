"""Language identification with a small convolutional network over bytes.

Texts are read as UTF-8 bytes in windows of fixed length. Filters of several
widths slide over the embedded bytes, each filter's largest response in the
window is kept, and a softmax over the languages follows. A text's
probabilities are the mean over all its windows, weighted by their length.

The network is trained in numpy on a bounded sample of labelled windows and
applied to batches of windows inside the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petmart.llm.common import others, random_share, unpacked

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 6
#: Windows convolved at once; their responses then fit a core's cache.
BATCH = 32
#: The answer for texts without letters, or when nothing could be learned.
UNKNOWN = "und"


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text in rows of WINDOW, the last one filled up with zeros, and each row's length."""
    data = text.encode("utf-8", "surrogatepass")
    rows = max(1, -(-len(data) // WINDOW))
    lengths = np.full(rows, WINDOW)
    lengths[-1] = len(data) - WINDOW * (rows - 1)
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), dtype=np.uint8).reshape(rows, WINDOW), lengths


@dataclass
class Network:
    """Weights: byte embedding, one filter bank over the widest reach, and the output layer."""

    labels: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fresh(cls, labels: list[str], rng: np.random.Generator) -> Network:
        n, reach = FILTERS * len(WIDTHS), max(WIDTHS)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        net = cls(labels, draw(256, EMBEDDING), draw(reach, EMBEDDING, n) * cls.reach_mask(), np.zeros(n, np.float32),
                  draw(n, len(labels)), np.zeros(len(labels), np.float32))
        return net

    @staticmethod
    def reach_mask() -> np.ndarray:
        """1 where a filter may look: narrow filters ignore the later bytes of the widest reach."""
        mask = np.zeros((max(WIDTHS), 1, FILTERS * len(WIDTHS)), dtype=np.float32)
        for i, width in enumerate(WIDTHS):
            mask[:width, :, i * FILTERS:(i + 1) * FILTERS] = 1
        return mask

    def _patches(self, data: np.ndarray) -> np.ndarray:
        """For each place of each window, the embeddings of the bytes from there on."""
        embedded = self.embedding[data]
        places = data.shape[1] - max(WIDTHS) + 1
        return np.concatenate([embedded[:, k:k + places] for k in range(max(WIDTHS))], axis=2)

    def pooled(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's largest response per window, where it was, and all patches."""
        patches = self._patches(data)
        responses = patches @ self.filters.reshape(-1, len(self.bias))
        where = responses.argmax(axis=1)
        return np.take_along_axis(responses, where[:, None], axis=1)[:, 0] + self.bias, where, patches

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        parts, weights = [], self.filters.reshape(-1, len(self.bias))
        for start in range(0, len(data), BATCH):
            parts.append((self._patches(data[start:start + BATCH]) @ weights).max(axis=1))
        return softmax(np.maximum(np.concatenate(parts) + self.bias, 0) @ self.output + self.output_bias)

    def train(self, data: np.ndarray, target: np.ndarray, rng: np.random.Generator, epochs: int, rate: float = 0.01) -> None:
        """Adam on the cross-entropy. Only the place of a filter's largest response gets a gradient."""
        names = ("embedding", "filters", "bias", "output", "output_bias")
        moments = {n: (np.zeros_like(getattr(self, n)), np.zeros_like(getattr(self, n))) for n in names}
        mask, step = self.reach_mask(), 0
        for _ in range(epochs):
            order = rng.permutation(len(data))
            for start in range(0, len(order), 64):
                at = order[start:start + 64]
                best, where, patches = self.pooled(data[at])
                hidden = np.maximum(best, 0)
                error = softmax(hidden @ self.output + self.output_bias)
                error[np.arange(len(at)), target[at]] -= 1
                error /= len(at)
                back = (error @ self.output.T) * (best > 0)
                chosen = np.take_along_axis(patches, where[:, :, None], axis=1)
                to_patch = back[:, :, None] * self.filters.reshape(-1, len(self.bias)).T[None]
                seen = data[at][np.arange(len(at))[:, None, None], where[:, :, None] + np.arange(max(WIDTHS))]
                embedding = np.zeros_like(self.embedding)
                np.add.at(embedding, seen.ravel(), to_patch.reshape(-1, EMBEDDING))
                gradients = (embedding, np.einsum("nf,nfk->kf", back, chosen).reshape(self.filters.shape) * mask,
                             back.sum(axis=0), hidden.T @ error, error.sum(axis=0))
                step += 1
                for name, gradient in zip(names, gradients, strict=True):
                    mean, square = moments[name]
                    mean += 0.1 * (gradient - mean)
                    square += 0.001 * (gradient ** 2 - square)
                    update = mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
                    setattr(self, name, (getattr(self, name) - rate * update).astype(np.float32))


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train(docs: DataFrame, sample_docs: int = 4000, windows_per_doc: int = 4, epochs: int = 4) -> Network | None:
    """A network trained on ``text`` and ``lang`` of about ``sample_docs`` rows of ``docs``.

    The rows are a random share of all labelled ones, all of them if there are
    no more than ``sample_docs``, with up to ``windows_per_doc`` windows spread
    over each text. Only these windows leave the tasks. Rows without text or
    language are not used; None if no rows are left.
    """
    labelled = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("text", "lang")
    chosen = random_share(labelled, sample_docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, langs = [], []
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                data, _ = windows(text.as_py())
                picked = data[np.unique(np.linspace(0, len(data) - 1, windows_per_doc).astype(int))]
                rows += [r.tobytes() for r in picked]
                langs += [lang.as_py()] * len(picked)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(langs, pa.string())], ["data", "lang"])

    sample = chosen.mapInArrow(cut, "data binary, lang string").toPandas()
    if sample.empty:
        return None
    labels, target = np.unique(sample["lang"].to_numpy(dtype=str), return_inverse=True)
    data = np.frombuffer(b"".join(sample["data"]), dtype=np.uint8).reshape(-1, WINDOW)
    rng = np.random.default_rng(7)
    network = Network.fresh(labels.tolist(), rng)
    network.train(data, target, rng, epochs)
    return network


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score``, the share of the text's probability on that language.

    Only ``text`` is read, all of it. NULL texts, texts without letters and all
    texts if ``network`` is None get ``und`` with score 0. Earlier columns of
    these names are replaced, other columns pass through.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net: Network | None = shared.value
        for batch in batches:
            languages, scores = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                if net is None or not any(map(str.isalpha, text)):
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                data, lengths = windows(text)
                mean = np.average(net.probabilities(data), axis=0, weights=lengths)
                languages.append(net.labels[int(mean.argmax())])
                scores.append(min(1.0, float(mean.max())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["row", "text", "lang_pred", "score"])

    rows = docs.select(others(docs, "text").alias("row"), "text")
    row_type = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(run, f"row {row_type}, text string, lang_pred string, score double")
    return found.select(*unpacked(docs, "row", text=F.col("text")), "lang_pred", "score")
