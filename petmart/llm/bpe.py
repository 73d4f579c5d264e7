"""Byte-level BPE encoding that encodes chunks shared by several texts once.

A rolling hash over the last bytes picks places in a text that depend only on
what is written there, so copied passages fall into the same chunks wherever
they stand. A task keeps the token ids of the chunks it has met and encodes
only new ones.

A place picked by the hash can lie inside a word, where encoding the two sides
apart gives other tokens than encoding them together. Each such join is
re-encoded from the last point before it to the first point after it at which
the tokenizer always splits, so the parts agree with encoding the whole text.
These points are single spaces between two visible ASCII characters: no
pre-token of the byte-level pattern reaches over one, and merges never cross
pre-tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petmart.llm.common import mix, others, unpacked

#: The split pattern of byte-level tokenizers.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space so long that matching the pattern over it would run out of stack.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: One place in so many is picked, by the hash of its last 16 bytes.
CHUNK_BYTES = 512
#: Text a task remembers chunks of, in bytes.
REMEMBERED = 24 << 20


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in a vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    """Encodes and decodes with the vocabulary of a byte-level ``tokenizer.json``."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(" " in t for t in special) or any(t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens with or next to spaces are not supported")
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only plain byte-level tokenizers are supported")
        alphabet = _byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.bytes_of = {i: b for b, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self.remembered: dict[bytes, np.ndarray] = {}
        self.held = 0
        self.gear = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)

    def pieces(self, text: bytes) -> list[bytes]:
        """The text cut at the nearest always-split points around each place the rolling hash picks."""
        if len(text) < CHUNK_BYTES:
            return [text] if text else []
        data = np.frombuffer(text, dtype=np.uint8)
        rolled = self.gear[data]
        for reach in (1, 2, 4, 8):
            rolled[reach:] += rolled[:-reach] << np.uint32(reach)
        picked = np.flatnonzero(rolled >> np.uint32(16) & np.uint32(CHUNK_BYTES - 1) == 0)
        visible = (data > 0x20) & (data < 0x7F)
        points = np.flatnonzero((data[1:-1] == 0x20) & visible[:-2] & visible[2:]) + 1
        if not len(points) or not len(picked):
            return [text]
        after = np.searchsorted(points, picked, side="right")
        around = np.concatenate([points[np.maximum(after - 1, 0)], points[np.minimum(after, len(points) - 1)]])
        cuts = [0, *np.unique(around).tolist(), len(text)]
        return [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def _encode_piece(self, text: str) -> list[int]:
        """The ids of a text; long white space, which the pattern takes as one but for the character before a word, apart."""
        ids: list[int] = []
        start = 0
        for blank in LONG_BLANK.finditer(text):
            end = blank.end() - (blank.end() < len(text))
            ids += self.encoding.encode(text[start:blank.start()], allowed_special="all")
            ids += self.encoding._encode_single_piece(text[blank.start():end])
            start = end
        return ids + self.encoding.encode(text[start:], allowed_special="all")

    def encode(self, text: str) -> np.ndarray:
        ids = []
        for piece in self.pieces(text.encode("utf-8", "replace")):
            known = self.remembered.get(piece)
            if known is None:
                known = np.array(self._encode_piece(piece.decode()), np.int32)
                if self.held > REMEMBERED:
                    self.remembered, self.held = {}, 0
                self.remembered[piece] = known
                self.held += len(piece) + 200
            ids.append(known)
        return np.concatenate(ids) if ids else np.empty(0, np.int32)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, tokenizer_json: str, decode: bool = False) -> DataFrame:
    """``docs`` plus ``ids``: the token ids of each whole ``text``.

    With ``decode``, ``text`` becomes what the ids decode to. That takes one
    Python worker per task where ``decode_texts`` afterwards takes a second.

    ``tokenizer_json`` is the content of a byte-level tokenizer file. Special
    tokens written out in a text become their ids; none are added. NULL and
    empty texts have no ids. An earlier ``ids`` column is replaced, other
    columns pass through.
    """
    docs = docs.drop("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(tokenizer_json)
        for batch in batches:
            # Several small answers for one batch: ids take more room than their text.
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = [codec.encode(t.as_py() or "") for t in part.column("text")]
                offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                values = pa.array(np.concatenate(ids), pa.int32())
                texts = pa.array([codec.decode(i.tolist()) for i in ids], pa.string()) if decode else part.column("text")
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), texts, pa.ListArray.from_arrays(pa.array(offsets), values)],
                    ["row", "text", "ids"])

    rows = docs.select(others(docs, "text").alias("row"), "text")
    encoded = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string, ids array<int>")
    return encoded.select(*unpacked(docs, "row", text=F.col("text")), "ids")


def decode_texts(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``encoded`` plus ``decoded``: the text of each row's ``ids``, special tokens written out.

    NULL ids give empty text. An earlier ``decoded`` column is replaced.
    """
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(tokenizer_json)
        for batch in batches:
            texts = [codec.decode(ids.as_py() or []) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("ids"), pa.array(texts, pa.string())],
                                             ["row", "ids", "decoded"])

    rows = encoded.select(others(encoded, "ids").alias("row"), "ids")
    decoded = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>, decoded string")
    return decoded.select(*unpacked(encoded, "row", ids=F.col("ids")), "decoded")
