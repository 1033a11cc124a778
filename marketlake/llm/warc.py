"""Write web pages to WARC archives and read them back.

A payload is never held together with its record: it is cut into chunks, each
chunk is one row and becomes one archive record (the format calls the later ones
continuations), and each carries the digest of the payload so far. Reading a
record back passes over its chunks in order and keeps only the running digest.
Of equal payloads one is stored; the other pages refer to it.

Archives are written and read by Spark's text source, so they may lie in any
store that Spark reaches. Its rows end with a line feed, as every record does.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import materialize

#: Largest piece of a payload in one record.
CHUNK_BYTES = 1 << 16
#: How every record starts; payloads are cut within it, so it separates records on reading.
START = "WARC/1.1\r\nWARC-Type: "
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Bytes of records that a task collects before it hands them on.
BATCH_BYTES = 1 << 23


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives state it: each 10 hex digits are 8 of those."""
    digits, letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), digits, letters)


def _digest(state) -> str:
    return base64.b32encode(state.digest()).decode()


def chunks(payload: bytes, size: int = CHUNK_BYTES) -> Iterator[tuple[bytes, str]]:
    """The payload in pieces of at most ``size`` bytes, each with the digest up to its end."""
    running, at = hashlib.sha1(), 0
    mark = START.encode()
    view = memoryview(payload)
    inside = payload.find(mark)
    while at < len(payload) or not at:
        end = min(at + size, len(payload))
        if 0 <= inside < end:
            end = inside + 4
            inside = payload.find(mark, end)
        while end < len(payload) and end > at + 1 and payload[end] & 0xC0 == 0x80:  # not within a character
            end -= 1
        piece = bytes(view[at:end])
        running.update(piece)
        yield piece, _digest(running)
        if end == len(payload):
            return
        at = end


def _record(kind: str, fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"{START}{kind}\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r"


def _archive_rows(date: str, chunk_bytes: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, held = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                page, url, html, digest, first = (column[i].as_py() for column in batch.columns)
                own = f"<urn:page:{page}:{digest}>"
                fields = {
                    "WARC-Record-ID": own,
                    "WARC-Date": date,
                    "WARC-Target-URI": " ".join(url.split()) if url else None,
                    "WARC-Payload-Digest": f"sha1:{digest}",
                }
                if first is not None and first != page:
                    refers = {"WARC-Refers-To": f"<urn:page:{first}:{digest}>", "WARC-Profile": REVISIT_PROFILE}
                    records = iter([_record("revisit", fields | refers, b"")])
                else:
                    records = _page_records(own, fields, (html or "").encode("utf-8", "replace"), chunk_bytes)
                for record in records:
                    out.append(record)
                    held += len(record)
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])
                        out, held = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    return rows


def _page_records(own: str, fields: dict[str, object], payload: bytes, chunk_bytes: int) -> Iterator[bytes]:
    for number, (piece, digest) in enumerate(chunks(payload, chunk_bytes), 1):
        part = {"WARC-Segment-Number": number, "Running-Digest": digest}
        if number == 1:
            http = {"Content-Type": "application/http; msgtype=response"}
            yield _record("response", fields | http | (part if len(piece) < len(payload) else {}), HTTP + piece)
        else:
            part |= {"WARC-Record-ID": f"{own[:-1]}:{number}>", "WARC-Segment-Origin-ID": own}
            yield _record("continuation", {"WARC-Date": fields["WARC-Date"]} | part, piece)


def write_archives(
    pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES
) -> None:
    """Write one record per page to gzipped archives under ``path``, which must not exist yet.

    Reads ``page_id``, ``url`` and ``html``; a null html is an empty payload. Of
    equal payloads with at least ``least_bytes`` bytes the page with the smallest
    id is stored and the others refer to it. Shorter payloads are always stored.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    digested = pages.select("page_id", "url", "html", base32_sha1(payload).alias("digest"))
    firsts = (
        pages.where(F.octet_length(payload) >= least_bytes)
        .groupBy(base32_sha1(payload).alias("digest"))
        .agg(F.min("page_id").alias("first_id"))
    )
    digested.join(firsts, "digest", "left").select("page_id", "url", "html", "digest", "first_id").mapInArrow(
        _archive_rows(date, chunk_bytes), "value binary"
    ).select(F.col("value").cast("string")).write.text(path, compression="gzip", lineSep="\n")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The chunked record table of archives that ``write_archives`` wrote, one row per record.

    ``record_id`` names the page's first record and ``payload`` holds the piece.
    Where a payload has several, ``chunk`` numbers them from 1 and
    ``running_digest`` is the digest up to the piece's end; else both are null.
    """
    lines = spark.read.text(path, lineSep=START).where("value != ''")
    head = F.substring_index("value", "\r\n\r\n", 1)
    field = lambda name: F.nullif(F.regexp_extract("head", rf"\r\n{name}: ([^\r]*)", 1), F.lit(""))
    block = F.expr("substring(cast(value as binary), octet_length(head) + 5, length)")
    return (
        lines.select(head.alias("head"), "value")
        .withColumn("length", field("Content-Length").cast("int"))
        .select(
            F.substring_index("head", "\r\n", 1).alias("record_type"),
            F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")).alias("record_id"),
            field("WARC-Segment-Number").cast("int").alias("chunk"),
            field("WARC-Refers-To").alias("refers_to"),
            field("Running-Digest").alias("running_digest"),
            block.alias("block"),
        )
        .withColumn(
            "payload",
            F.when(F.col("record_type") == "response", F.expr(f"substring(block, {len(HTTP) + 1}, octet_length(block))"))
            .when(F.col("record_type") == "continuation", F.col("block")),
        )
        .drop("block")
    )


def _whole_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and digest of each record from its chunks in order, one chunk at a time."""
    names = ["record_id", "payload_bytes", "payload_digest"]
    current, chunk, size, running = None, 0, 0, hashlib.sha1()
    for batch in batches:
        done = []
        for i in range(batch.num_rows):
            record, number, stated = (batch.column(c)[i].as_py() for c in range(3))
            if record != current:
                if current is not None:
                    done.append((current, size, _digest(running)))
                current, chunk, size, running = record, 0, 0, hashlib.sha1()
            if number == chunk:  # the same page was archived twice
                continue
            payload = batch.column(3)[i].as_buffer()
            running.update(payload)
            chunk, size = chunk + 1, size + payload.size
            if number != chunk or _digest(running) != stated:
                raise ValueError(f"record {record} is damaged at chunk {chunk}")
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], WHOLE)
    if current is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(names, (current, size, _digest(running))))], WHOLE)


WHOLE = pa.schema([("record_id", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What the archives hold of each page, read from the archives alone.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full
    payload, ``record_type`` and ``refers_to`` (the page whose payload a revisit
    shares). Records in one piece are digested where they are read; only the
    chunks of larger ones are brought together. A page that was archived twice
    with the same html comes back once.
    """
    page = lambda record: F.nullif(F.split_part(record, F.lit(":"), F.lit(3)), F.lit("None")).cast("long")
    records = materialize(
        read_records(spark, path).select(
            "record_type", "record_id", "refers_to", "chunk", "running_digest",
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            base32_sha1(F.col("payload")).alias("payload_digest"),
            F.when(F.col("chunk").isNotNull(), F.col("payload")).alias("payload"),
        )
    )
    in_one = records.where("record_type = 'response' and chunk is null")
    in_chunks = (
        records.where("chunk is not null")
        .select("record_id", "chunk", "running_digest", "payload")
        .repartition("record_id")
        .sortWithinPartitions("record_id", "chunk")
        .mapInArrow(_whole_payloads, "record_id string, payload_bytes long, payload_digest string")
    )
    responses = in_one.select("record_id", "payload_bytes", "payload_digest").distinct().union(in_chunks)
    revisits = records.where("record_type = 'revisit'").select(F.col("record_id").alias("revisit_id"), "refers_to").distinct()
    return responses.select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest",
        F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to"),
    ).union(
        revisits.join(responses, F.col("refers_to") == F.col("record_id")).select(
            page(F.col("revisit_id")), "payload_bytes", "payload_digest", F.lit("revisit"), page(F.col("refers_to"))
        )
    )
