"""Web archives: writing pages as WARC records and assembling captures from archives.

A capture is what one fetch left in an archive: a response (or a revisit record that
points to an equal earlier payload) with its request and metadata records, which name it
as *concurrent to* them. Archives are written by Spark's text writer, with the two line
ends that close a WARC record as line separator, so commits, retries and file systems
are Spark's own business.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Records per archive file; a file is read in one task.
RECORDS_PER_ARCHIVE = 3000
_LINE = "\r\n"
_RECORD_END = "\r\n\r\n"
_BASE32 = ("0123456789abcdefghijklmnopqrstuv", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
CAPTURED = "2024-01-01T00:00:00Z"

RECORD = (
    "record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
    "payload_bytes long, payload_digest string, fields map<string,string>, payload binary"
)


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base32, as WARC headers give it."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.lower(F.conv(F.substring(digest, k, 10), 16, 32)), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), *_BASE32)


def _record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """The text of one record without its closing line ends; null headers are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    size = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(_LINE, F.lit("WARC/1.1"), *lines, size), F.lit(_RECORD_END), block)


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   captured: str = CAPTURED) -> None:
    """Write every page as one capture: a response or revisit record with its metadata.

    Of pages with equal payloads the one with the largest id is written as a response,
    the others as revisit records that name it; empty payloads are compared like any
    other, a null page is empty. Rows that repeat an id and its payload are one page
    fetched again: each is written as its page is.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(page_id).cast("string").alias("id"), F.col(page_id).alias("order"),
                        F.coalesce(F.col(url), F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", sha1_base32("payload"))
    # Aggregated before it is joined, so that a payload with a third of all pages costs one row a task.
    kept = rows.groupBy("digest").agg(F.max_by("id", "order").alias("kept")).withColumnRenamed("digest", "kept_digest")
    small = rows.select("id", "digest").distinct().join(kept, F.col("digest") == F.col("kept_digest"))
    original = small.where("id != kept").select(F.col("id").alias("again"), F.col("digest").alias("again_digest"), "kept")
    rows = rows.join(original, (F.col("id") == F.col("again")) & (F.col("digest") == F.col("again_digest")), "left")

    def name(kind: str, of: Column) -> Column:
        return F.concat(F.lit(f"<urn:x-page:{kind}:"), of, F.lit(">"))

    own = name("capture", F.coalesce("id", F.lit("")))
    again = F.col("kept").isNotNull()
    common = [("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), ("WARC-Date", F.lit(captured))]
    page = _record([
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", own),
        ("WARC-Refers-To", name("capture", F.col("kept"))),
        ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("Content-Type", F.lit("text/html")), *common,
    ], F.col("payload"))
    request = _record([
        ("WARC-Type", F.lit("request")), ("WARC-Record-ID", name("request", F.coalesce("id", F.lit("")))),
        ("WARC-Concurrent-To", own), ("Content-Type", F.lit("application/http; msgtype=request")), *common,
    ], F.concat(F.lit("GET "), F.regexp_replace("url", r"\s", "%20"), F.lit(" HTTP/1.1\r\n\r\n")))
    metadata = _record([
        ("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", name("metadata", F.coalesce("id", F.lit("")))),
        ("WARC-Concurrent-To", own), ("Content-Type", F.lit("application/warc-fields")), *common,
    ], F.concat(F.lit("page-id: "), F.coalesce("id", F.lit("")), F.lit(_LINE)))
    (
        rows.select(F.explode(F.array(page, request, metadata)).alias("value"))
        .write.option("lineSep", _RECORD_END).option("maxRecordsPerFile", RECORDS_PER_ARCHIVE)
        .option("compression", "gzip").text(path)
    )


class _Reader:
    """Reads an archive piece by piece: plain, or gzip of one or many members."""

    def __init__(self, content: bytes) -> None:
        self.left, self.ready, self.plain = memoryview(content), bytearray(), content[:2] != b"\x1f\x8b"
        self.unzip = zlib.decompressobj(31)

    def _more(self) -> bool:
        if not self.left:
            return False
        part, self.left = self.left[: 1 << 16], self.left[1 << 16 :]
        if self.plain:
            self.ready += part
            return True
        while part:
            self.ready += self.unzip.decompress(part)
            part = self.unzip.unused_data
            if self.unzip.eof:
                self.unzip = zlib.decompressobj(31)
        return True

    def until(self, mark: bytes) -> bytes | None:
        """Bytes up to ``mark``, which is passed over; None at the end of the archive."""
        seen = 0
        while (at := self.ready.find(mark, seen)) < 0:
            seen = max(0, len(self.ready) - len(mark))
            if not self._more():
                return None
        found = bytes(self.ready[:at])
        del self.ready[: at + len(mark)]
        return found

    def take(self, size: int) -> bytes:
        while len(self.ready) < size and self._more():
            pass
        found = bytes(self.ready[:size])
        del self.ready[:size]
        return found


def _records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record. Blocks are taken by their
    declared length, so they may hold anything."""
    reader = _Reader(content)
    while (head := reader.until(b"\r\n\r\n")) is not None:
        lines = head.decode("utf-8", "replace").strip().split("\r\n")
        if not lines[0].startswith("WARC/"):
            continue
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        yield headers, reader.take(int(headers.get("content-length", 0)))


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """One row per record of the archives in ``path``, with size and digest of its full block.

    ``fields`` holds the lines of metadata records; ``payload`` is null unless asked for.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for h, block in _records(content):
                    kind = h.get("warc-type")
                    lines = block.decode("utf-8", "replace").split("\r\n") if kind == "metadata" else []
                    fields = {k.strip(): v.strip() for k, c, v in (x.partition(":") for x in lines) if c}
                    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
                    rows.append((kind, h.get("warc-record-id"), h.get("warc-concurrent-to"), h.get("warc-refers-to"),
                                 h.get("warc-target-uri"), len(block), digest, fields, block if with_payload else None))
                    held += len(block) * with_payload
                    if len(rows) >= 5000 or held > 1 << 25:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt*").load(path)
    return files.select("content").mapInPandas(read, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture, request, metadata``.

    Request and metadata records belong to the response or revisit record that they are
    concurrent to. A capture without them has nulls; of several records of one kind the
    one with the smallest id counts; records concurrent to nothing known are left out.
    """
    captures = records.where("record_type in ('response', 'revisit')")
    capture = captures.select("record_id", F.struct(*[c for c in captures.columns if c not in ("concurrent_to", "fields")]).alias("capture"))

    def beside(kind: str) -> DataFrame:
        own = records.where((F.col("record_type") == kind) & F.col("concurrent_to").isNotNull())
        return own.groupBy(F.col("concurrent_to").alias("record_id")).agg(
            F.min_by(F.struct("record_id", "target_uri", "payload_bytes", F.map_entries("fields").alias("fields")), "record_id").alias(kind)
        )

    return capture.join(beside("request"), "record_id", "left").join(beside("metadata"), "record_id", "left").drop("record_id")
