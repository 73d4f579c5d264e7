"""WARC archives written and read as a table of record chunks.

A payload longer than ``CHUNK_BYTES`` is written as several segments, each a
WARC record of its own (the first, then ``continuation`` records), so neither
writing nor reading holds a whole archive record in one buffer. Reading gives
one row per record and chunk number; each row carries the payload's SHA-256 and
length up to that chunk, so the last chunk's row has those of the whole.

Pages whose payload equals an earlier one's are written as ``revisit`` records,
which have no payload of their own and refer to the ``response`` that does.

Archives are compressed text files of Spark's own writer, so they can lie on
any storage that Spark reaches, and a failed task leaves no partial file. A
compressed file is read from its start by one task, which keeps records in one
piece; the number of files is the parallelism of reading.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
#: Smaller payloads are always archived whole.
LEAST_REVISIT_BYTES = 100

#: What a revisit record says about itself: its payload is the same as that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def with_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, payload_digest, refers_to) of ``pages`` (page_id, url, html).

    refers_to is the smallest page_id with an equal payload of at least
    LEAST_REVISIT_BYTES, and NULL for that page itself, for smaller payloads
    and where no page with that payload has an id.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"))
    first = (records.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
             .groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
             .where(F.col("n") > 1).drop("n"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return records.join(first, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_digest", refers_to.alias("refers_to"))


def _header(name: str, value: Column | str) -> Column:
    """A header line, or nothing if the value is NULL."""
    value = F.lit(value) if isinstance(value, str) else value.cast("string")
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]", " "), F.lit("\r\n")), F.lit(""))


def write_archives(records: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write the rows of ``with_revisits`` as WARC 1.0 archives into the new folder ``path``."""
    revisit = F.col("refers_to").isNotNull()
    n_chunks = F.when(revisit, 1).otherwise(
        F.greatest(F.lit(1), F.ceil(F.octet_length("payload") / chunk_bytes))).cast("int")
    chunks = records.withColumn("n_chunks", n_chunks).withColumn("chunk", F.explode(F.sequence(F.lit(1), "n_chunks")))
    first, several = F.col("chunk") == 1, F.col("n_chunks") > 1
    data = F.when(revisit, F.lit("").cast("binary")).otherwise(
        F.substring("payload", (F.col("chunk") - 1) * chunk_bytes + 1, F.lit(chunk_bytes)))
    block = F.when(first, F.concat(F.lit(HTTP_HEAD).cast("binary"), data)).otherwise(data)
    name = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), name, F.when(first, ">").otherwise(
            F.concat(F.lit(":"), "chunk", F.lit(">"))))),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                           "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha256:"), "payload_digest"))),
        _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        _header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _header("WARC-Segment-Number", F.when(several, F.col("chunk"))),
        _header("WARC-Segment-Origin-ID", F.when(~first, F.concat(F.lit("<urn:page:"), name, F.lit(">")))),
        _header("WARC-Segment-Total-Length", F.when(several & (F.col("chunk") == F.col("n_chunks")),
                                                    F.octet_length("payload") + len(HTTP_HEAD))),
        _header("Content-Type", "application/http; msgtype=response"),
        _header("Content-Length", F.octet_length(block)), F.lit("\r\n"))
    # The writer ends every row with a line feed, the last byte of a record.
    row = F.concat(head.cast("binary"), block, F.lit("\r\n\r").cast("binary"))
    chunks.select(row.cast("string").alias("value")).write.text(path, compression="gzip", lineSep="\n")


class _Reader:
    """Reads records line by line and gives a row for each chunk."""

    def __init__(self):
        self.headers: dict[str, str] = {}
        self.left = -1  # bytes of the current block still to come; -1 while reading headers
        self.in_http = False
        self.data: list[bytes] = []
        self.page, self.kind, self.refers_to, self.expected = None, "", None, ""
        self.digest, self.length, self.chunk = hashlib.sha256(), 0, 0

    @staticmethod
    def _page(urn: str | None) -> str | None:
        return urn.removeprefix("<urn:page:").removesuffix(">") or None if urn else None

    def _begin(self) -> None:
        h = self.headers
        self.left = int(h["Content-Length"])
        self.data = []
        if h["WARC-Type"] == "continuation":
            self.chunk += 1
            if self._page(h["WARC-Segment-Origin-ID"]) != self.page or int(h["WARC-Segment-Number"]) != self.chunk:
                raise ValueError(f"segment out of place: {h['WARC-Record-ID']}")
            return
        self.page, self.kind = self._page(h["WARC-Record-ID"]), h["WARC-Type"]
        self.refers_to, self.expected = self._page(h.get("WARC-Refers-To")), h["WARC-Payload-Digest"]
        self.digest, self.length, self.chunk, self.in_http = hashlib.sha256(), 0, 1, True

    def _end(self) -> tuple:
        h, data = self.headers, b"".join(self.data)
        self.digest.update(data)
        self.length += len(data)
        last = "WARC-Segment-Number" not in h or "WARC-Segment-Total-Length" in h
        digest = self.digest.hexdigest()
        if last and self.kind == "response" and self.expected != f"sha256:{digest}":
            raise ValueError(f"payload of page {self.page} does not match its digest")
        self.headers, self.left = {}, -1
        if self.kind == "revisit":
            digest, self.length = self.expected.removeprefix("sha256:"), 0
        return self.page, self.chunk, self.kind, self.refers_to, data, self.length, digest, last

    def line(self, line: bytes) -> tuple | None:
        """Take a line without its line feed; return a chunk when it is complete."""
        if self.left < 0:
            if line != b"\r":
                name, colon, value = line.rstrip(b"\r").decode().partition(": ")
                if colon:
                    self.headers[name] = value
            elif self.headers:
                self._begin()
            return None
        part = (line + b"\n")[: self.left]
        self.left -= len(part)
        if self.in_http:
            self.in_http = part != b"\r\n"
        else:
            self.data.append(part)
        # A block is followed by an empty line, so its end always lies inside a line.
        if self.left == 0 and len(part) <= len(line):
            return self._end()
        return None


CHUNKS = ("page_id string, chunk int, record_type string, refers_to string, data binary, payload_bytes bigint, "
          "payload_digest string, is_last boolean")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of the archives in ``path``.

    One row per record and chunk: page_id and refers_to as text, chunk (from 1),
    record_type, data, then payload_bytes and payload_digest of the payload up
    to and including this chunk, and is_last. Revisits are one chunk without
    data, with the digest of the payload they stand for. A payload that does not
    match its recorded digest is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, chunks, held = _Reader(), [], 0
        names = ["page_id", "chunk", "record_type", "refers_to", "data", "payload_bytes", "payload_digest", "is_last"]
        types = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for batch in batches:
            for line in batch.column(0):
                chunk = reader.line(line.as_py())
                if chunk:
                    chunks.append(chunk)
                    held += len(chunk[4])
                    if held > 8 * CHUNK_BYTES or len(chunks) >= 10_000:
                        yield batch_of(chunks)
                        chunks, held = [], 0
        if chunks:
            yield batch_of(chunks)

    lines = spark.read.text(path, lineSep="\n").select(F.col("value").cast("binary").alias("value"))
    return lines.mapInArrow(run, CHUNKS)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Length and digest are those of the full payload; a revisit takes its length
    from the response it refers to. Where pages share a page_id, that is the one
    with the revisit's digest.
    """
    records = read_archives(spark, path).where("is_last").drop("data", "chunk", "is_last")
    stored_bytes = (records.where(F.col("record_type") == "response")
                    .groupBy(F.col("page_id").alias("refers_to"), "payload_digest")
                    .agg(F.max("payload_bytes").alias("full_bytes")))
    return (records.join(stored_bytes, ["refers_to", "payload_digest"], "left")
            .select("page_id", F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"), "payload_digest",
                    "record_type", "refers_to"))
