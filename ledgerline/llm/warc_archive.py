"""Web pages as WARC archives, written and read as a table of payload chunks.

A payload is cut into chunks, each a WARC record segment that fits into a task's
memory: the first has the page's record type, later ones are continuations with the
same origin and rising segment numbers.  Reading gives rows of record identifier,
chunk number and bytes; a digest runs over them in order, so no task holds a whole
large payload.  Chunks never contain the line that opens a record, which makes the
archives splittable at any point.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.texts import stored, utf8

OPENING = b"WARC/1.1\r\n"
CHUNK_BYTES = 65_536


def base32_digest(sha1_hex: Column) -> Column:
    """The upper-case base32 form of a SHA-1 given in hexadecimal."""
    def digits(start: int, length: int, width: int) -> Column:
        return F.lpad(F.conv(F.substring(sha1_hex, start, length), 16, 32), width, "0")

    return F.translate(F.concat(digits(1, 15, 12), digits(16, 15, 12), digits(31, 10, 8)),
                       "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def chunks(payload: bytes, size: int) -> Iterator[memoryview]:
    """Views of at most ``size`` bytes; an opening line inside the payload is cut in two."""
    view, start = memoryview(payload), 0
    while True:
        stop = min(start + size, len(payload))
        inside = payload.find(OPENING, start, stop)
        if inside >= 0:
            stop = inside + len(OPENING) // 2
        yield view[start:stop]
        start = stop
        if start >= len(payload):
            return


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   min_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write one record per page below ``path``; the payload is its html in UTF-8, NULL counting as empty.

    Of equal payloads of at least ``min_bytes`` bytes, that of the smallest page id is
    a response and the others revisit it.  A revisit keeps its payload, so every page can
    be read back alone.  Rows that repeat a page id and payload are written once each as a response.
    """
    pages = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                         F.col(html).alias("html"),
                         F.sha1(F.coalesce(F.col(html), F.lit("")).cast("binary")).alias("sha1"))
    # As a table its size is known, so Spark moves the payloads only where copies are too many to broadcast.
    first = stored(pages.filter(F.coalesce(F.octet_length("html"), F.lit(0)) >= min_bytes).groupBy("sha1")
                   .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1"), "copies")
    pages = pages.join(first, "sha1", "left").select(
        "page_id", "url", "html", base32_digest(F.col("sha1")).alias("digest"),
        F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"),
        F.monotonically_increasing_id().alias("record"))

    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "refers_to", "record")]
            for page, address, digest, refers, record, payload in zip(*rest, utf8(batch, "html")):
                parts, running = [], hashlib.sha1()
                whole = len(payload) <= chunk_bytes and OPENING not in payload
                for number, part in enumerate(chunks(payload, chunk_bytes), 1):
                    running.update(part)
                    kind = "continuation" if number > 1 else "response" if refers is None else "revisit"
                    address = "".join(c if c > " " else f"%{ord(c):02X}" for c in address or "")
                    head = [f"WARC-Type: {kind}", f"WARC-Date: {date}", "Content-Type: text/html",
                            f"WARC-Record-ID: <urn:page:{record}:{number}>",
                            f"WARC-Target-URI: {address}", f"X-Page-ID: {'' if page is None else page}",
                            f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(part)}"]
                    if refers is not None:
                        head.append(f"X-Refers-To-Page: {refers}")
                    if not whole:
                        # The digest of the payload so far lets a reader check or resume at any chunk.
                        head += [f"WARC-Segment-Number: {number}", f"WARC-Segment-Origin-ID: <urn:page:{record}:1>",
                                 f"X-Running-Digest: sha1:{base64.b32encode(running.digest()).decode()}"]
                    parts.append(OPENING + "\r\n".join(head).encode() + b"\r\n\r\n" + bytes(part) + b"\r\n\r")
                    if len(parts) * chunk_bytes > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["value"])
                        parts = []
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["value"])

    # The text writer adds the last line feed of each record.
    (pages.mapInArrow(records, "value BINARY").select(F.col("value").cast("string"))
     .write.option("lineSep", "\n").text(path))


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of the archives: ``record, chunk, segmented, page_id, record_type, refers_to, digest, payload``."""
    raw = (spark.read.option("lineSep", OPENING.decode()).text(path).filter("value <> ''")
           .select(F.substring_index("value", "\r\n\r\n", 1).alias("head"), F.col("value").cast("binary").alias("body")))

    def field(name: str, pattern: str = "([^\r\n]*)") -> Column:
        value = F.regexp_extract("head", f"(?:^|\n){name}: {pattern}", 1)
        return F.when(value != "", value)

    return raw.select(
        field("WARC-Record-ID", "<urn:page:([0-9]+):").cast("long").alias("record"),
        F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)).alias("chunk"),
        field("WARC-Segment-Number").isNotNull().alias("segmented"), field("X-Page-ID").cast("long").alias("page_id"),
        field("WARC-Type").alias("record_type"), field("X-Refers-To-Page").cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", "sha1:([A-Z2-7]*)").alias("digest"),
        F.expr("substring(body, octet_length(head) + 5, cast(regexp_extract(head, '\nContent-Length: ([0-9]+)', 1) AS INT))")
        .alias("payload"))


def read_records(chunk_table: DataFrame) -> DataFrame:
    """One row per record: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Size and digest are those of the payload as read.  Chunks of a segmented
    payload are hashed one after another in order; only they are shuffled.
    """
    fields = "page_id LONG, payload_bytes LONG, payload_digest STRING, record_type STRING, refers_to LONG"

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, row, running = None, {}, hashlib.sha1()

        def done() -> pa.RecordBatch:
            row["payload_digest"] = base64.b32encode(running.digest()).decode()
            return pa.RecordBatch.from_pylist([row], pa.schema(
                [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                 ("record_type", pa.string()), ("refers_to", pa.int64())]))

        for batch in batches:
            for r in batch.to_pylist():
                if r["record"] != key:
                    if key is not None:
                        yield done()
                    key, running = r["record"], hashlib.sha1()
                    row = {"page_id": r["page_id"], "payload_bytes": 0, "record_type": r["record_type"],
                           "refers_to": r["refers_to"]}
                running.update(r["payload"])
                row["payload_bytes"] += len(r["payload"])
        if key is not None:
            yield done()

    single = chunk_table.filter("NOT segmented").select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_digest(F.sha1("payload")).alias("payload_digest"), "record_type", "refers_to")
    several = (chunk_table.filter("segmented").drop("segmented", "digest").repartition("record")
               .sortWithinPartitions("record", "chunk").mapInArrow(joined, fields))
    return single.union(several)
