"""Exact BPE encoding with a SentencePiece vocabulary, by longest matches and backtracking.

A sequence of pieces is the BPE encoding of its text exactly when every two
neighbours stay as they are if their joined text is merged anew. So a text is
encoded from left to right: take the longest piece that starts here, step down
to shorter ones until it agrees with the piece before, and take back the last
piece where none does. Positions found to lead nowhere are kept in a bit field
and not tried again, so the time stays linear in the text.

An Aho-Corasick automaton over all pieces finds the longest matches in one pass.
Pieces never reach over the start of a word, from letters to other characters or
over a line feed, so a text is encoded in such parts, and a worker remembers those
it has met.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petmart.llm.common import others, unpacked

#: How SentencePiece writes a space.
SPACE = "▁"
#: Latin letters, and what pieces lie within: a run of letters or of anything else with the spaces before it.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
WORD = re.compile(f"{SPACE}*(?:[{_LETTERS}]+|[^{_LETTERS}{SPACE}\n]+)|{SPACE}+|\n")
#: Words, and pairs of pieces, whose results a worker remembers.
REMEMBERED = 300_000
#: Texts in one answer of a worker; ids take more room than their text.
ANSWER_ROWS = 1000


class Remembered(dict):
    """Results of ``find`` by argument. When full it starts anew, but takes back what is asked for again."""

    def __init__(self, find: Callable):
        super().__init__()
        self.find, self.before = find, {}

    def __missing__(self, key):
        if len(self) >= REMEMBERED // 2:
            self.before = dict(self)
            self.clear()
        found = self.before.get(key)
        if found is None:
            found = self.find(key)
        self[key] = found
        return found


class PieceCodec:
    """Encodes and decodes with a SentencePiece BPE model that falls back to bytes."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        self.text_of = [vocabulary.id_to_piece(i) for i in ids]
        bytes_ = [i for i in ids if vocabulary.is_byte(i)]
        unwritten = {i for i in ids if vocabulary.is_control(i) or vocabulary.is_unknown(i)}
        self.id_of = {self.text_of[i]: i for i in ids if i not in unwritten and not vocabulary.is_byte(i)}
        self.score = {piece: vocabulary.get_score(i) for piece, i in self.id_of.items()}

        probe = "  Ａﬁ  é\t\n "
        if len(bytes_) != 256 or any(map(vocabulary.is_unused, ids)) or vocabulary.decode(vocabulary.encode(probe)) != probe:
            raise ValueError("only models that leave texts as they are and have a piece for every byte are supported")
        if any(WORD.findall(p) != [p] or not self.id_of.keys() >= set(p) for p in self.id_of):
            raise ValueError("only models whose pieces lie within words and whose characters are pieces are supported")

        self.byte_id = {int(self.text_of[i][1:-1], 16): i for i in bytes_}
        written = [b"" if i in unwritten else self.text_of[i].replace(SPACE, " ").encode() for i in ids]
        for byte, i in self.byte_id.items():
            written[i] = bytes([byte])
        self.bytes_of = pa.array(written, pa.binary())

        self.length = [len(piece) for piece in self.text_of]
        self.shorter = [-1] * len(ids)  # the next shorter piece that starts a piece
        self.matches = ahocorasick.Automaton()
        for piece, i in self.id_of.items():
            self.matches.add_word(piece, i)
            starts = (self.id_of.get(piece[:n]) for n in range(len(piece) - 1, 0, -1))
            self.shorter[i] = next((s for s in starts if s is not None), -1)
        self.matches.make_automaton()

        #: Whether two pieces, numbered as one (``before * len(ids) + piece``), stay as they are side by side.
        self.agree = Remembered(lambda pair: self._stays(*divmod(pair, len(ids))))
        #: Whether a piece stays as it is by itself.
        self.stays = Remembered(lambda piece: self._stays(piece))
        self.ids_of_word = Remembered(self._encode_word)

    def _stays(self, *pieces: int) -> bool:
        return self.merged("".join(self.text_of[i] for i in pieces)) == pieces

    def merged(self, text: str) -> tuple[int, ...]:
        """The encoding of a short text by its definition: merge the best-scored neighbours, the leftmost
        of equals, until none can be merged."""
        parts, score, none = list(text), self.score.get, -math.inf
        scores = [score(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
        while scores and (best := max(scores)) > none:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], none)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], none)
        return tuple(self.id_of[p] for p in parts)

    def _encode_known(self, text: str) -> list[int]:
        """The encoding of a text whose characters are all in the vocabulary."""
        size, length, agree, vocabulary = len(text), self.length, self.agree, len(self.text_of)
        longest = [-1] * (size + 1)
        for end, piece in self.matches.iter(text):
            longest[end + 1 - length[piece]] = piece  # longer matches end later
        dead = bytearray(size // 8 + 1)  # one bit per position from which no encoding goes on
        ids: list[int] = []
        at, piece = 0, longest[0]
        while at < size:
            end = at + length[piece]
            if not dead[end >> 3] >> (end & 7) & 1 and (
                    agree[ids[-1] * vocabulary + piece] if ids else self.stays[piece]):
                ids.append(piece)
                at, piece = end, longest[end]
                continue
            piece = self.shorter[piece]
            while piece < 0:
                dead[at >> 3] |= 1 << (at & 7)
                last = ids.pop()
                at -= self.length[last]
                piece = self.shorter[last]
        return ids

    def _encode_word(self, word: str) -> bytes:
        if self.id_of.keys() >= set(word):
            return array("i", self._encode_known(word)).tobytes()
        ids: list[int] = []
        start = 0
        for i, char in enumerate(word):
            if char not in self.id_of:
                ids += self._encode_known(word[start:i])
                ids += map(self.byte_id.__getitem__, char.encode("utf-8", "replace"))
                start = i + 1
        return array("i", ids + self._encode_known(word[start:])).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        words = WORD.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self.ids_of_word.__getitem__, words)), np.int32)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids."""
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        written = pc.binary_join(pa.ListArray.from_arrays(offsets, self.bytes_of.take(ids.flatten())), b"")
        return [text.decode("utf-8", "replace").removeprefix(" ") for text in written.to_pylist()]


@lru_cache(maxsize=1)
def codec_of(model: bytes) -> PieceCodec:
    """The codec of a model file's content; a worker keeps it, and what it remembers, between tasks."""
    return PieceCodec(model)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` plus ``ids``: the token ids of each whole ``text``, without begin and end ids.

    ``model`` is the content of a SentencePiece model file. NULL and empty texts
    have no ids. An earlier ``ids`` column is replaced, other columns pass through.
    """
    docs = docs.drop("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for batch in batches:
            for start in range(0, batch.num_rows, ANSWER_ROWS):
                part = batch.slice(start, ANSWER_ROWS)
                ids = [codec.encode(text.as_py() or "") for text in part.column("text")]
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids), pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], ["row", "text", "ids"])

    rows = docs.select(others(docs, "text").alias("row"), "text")
    encoded = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string, ids array<int>")
    return encoded.select(*unpacked(docs, "row", text=F.col("text")), "ids")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` plus ``decoded``: the text of each row's ``ids``; begin, end and unknown ids give none.

    NULL ids give empty text. An earlier ``decoded`` column is replaced.
    """
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for batch in batches:
            for start in range(0, batch.num_rows, ANSWER_ROWS):
                part = batch.slice(start, ANSWER_ROWS)
                texts = codec.decode(pc.fill_null(part.column("ids"), []))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["row", "ids", "decoded"])

    rows = encoded.select(others(encoded, "ids").alias("row"), "ids")
    decoded = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>, decoded string")
    return decoded.select(*unpacked(encoded, "row", ids=F.col("ids")), "decoded")
