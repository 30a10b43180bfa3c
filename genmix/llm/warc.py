"""Dictionary-compressed web archives (.warc.zst) written and read by Spark.

An archive starts with a skippable frame that holds a Zstandard dictionary
built from its own records; every record follows as a frame of its own, so a
single record can be read without the others. Payloads that occur more than
once are stored once, as a response; the other records are revisits of it.

Archives are written through Spark's text writer, which commits each file
whole however often a task is repeated, on any file system Spark can reach.
That writer ends each line, so the line end is an empty skippable frame,
which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
DICTIONARY_BYTES = 64 << 10
# A dictionary is built from at most this many bytes of an archive's first records.
SAMPLE_BYTES = 4 << 20
FRAME_STEP = 1 << 14  # bytes handed to the decompressor at a time
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
CAPTURED_AT = "2026-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def mark_revisits(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                  payload_column: str = "html", revisit_from_bytes: int = 0) -> DataFrame:
    """Page id, url, payload and, for a repeated payload, the id of its response.

    Of equal payloads of at least ``revisit_from_bytes`` bytes the row with the
    largest id is the response. The ids per digest come from one aggregate, so
    copies are combined before the shuffle and never meet in one task.
    """
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"),
                        F.coalesce(payload_column, F.lit("")).alias("payload"))
    digest = F.unhex(F.sha2("payload", 256))
    repeated = (rows.where(F.octet_length("payload") >= revisit_from_bytes)
                .groupBy(digest.alias("digest"))
                .agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1"))
    return (rows.withColumn("digest", digest).join(repeated, "digest", "left")
            .select("page_id", "url", "payload",
                    F.when(F.col("response") != F.col("page_id"), F.col("response"))
                    .alias("refers_to")))


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC 1.1 record. A revisit keeps the payload's HTTP header but not the payload."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http + (payload if refers_to is None else b"")
    target = (url or f"urn:page:{page_id}").replace("\r", "%0D").replace("\n", "%0A")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {CAPTURED_AT}",
             f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the records' own start where there are too few to train."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_archives(rows: DataFrame, folder: str) -> None:
    """Write the rows of `mark_revisits` as one archive for each of their partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[bytes] = []
        size, compressor = 0, None
        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, payload, refers_to = (c[row].as_py() for c in batch.columns)
                waiting.append(record(page_id, url, payload.encode(), refers_to))
                size += len(waiting[-1])
                if size >= SAMPLE_BYTES:
                    if compressor is None:
                        header, compressor = start_archive(waiting)
                        yield frames([header])
                    yield frames([compressor.compress(x) for x in waiting])
                    waiting, size = [], 0
        if waiting:
            if compressor is None:
                header, compressor = start_archive(waiting)
                yield frames([header])
            yield frames([compressor.compress(x) for x in waiting])

    (rows.select("page_id", "url", "payload", "refers_to").mapInArrow(run, "frame binary")
     .select(F.col("frame").cast("string")).write
     .option("lineSep", EMPTY_FRAME.decode("ascii")).text(folder))


def frames(data: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(data, pa.binary())], ["frame"])


def start_archive(records: list[bytes]) -> tuple[bytes, zstandard.ZstdCompressor]:
    """The leading dictionary frame and a compressor that uses it."""
    dictionary = build_dictionary(records)
    header = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
    return header, zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))


def archive_records(data: bytes) -> Iterator[bytes]:
    """The records of an archive, frame by frame."""
    view, at = memoryview(data), 0
    decompressor = zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE:
            if magic == DICTIONARY_MAGIC:
                decompressor = zstandard.ZstdDecompressor(
                    dict_data=zstandard.ZstdCompressionDict(bytes(view[at + 8:at + 8 + size])))
            at += 8 + size
            continue
        frame = decompressor.decompressobj()
        content = [frame.decompress(view[at:at + FRAME_STEP])]
        taken = at + FRAME_STEP
        while not frame.eof:
            content.append(frame.decompress(view[taken:taken + FRAME_STEP]))
            taken += FRAME_STEP
        at = min(taken, len(view)) - len(frame.unused_data)
        yield b"".join(content)


def parse_record(content: bytes) -> tuple:
    """Page id, url, payload length, payload digest, record type, response id and payload."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    page, response = (int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
                      for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return (page, fields["WARC-Target-URI"], length,
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"], response,
            payload.decode() if response is None else None)


RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("payload", pa.string())])


def record_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(values, field.type)
               for values, field in zip(zip(*rows, strict=True), RECORDS, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=RECORDS)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``; a revisit has no payload."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for data in archive_records(content.as_py()):
                    rows.append(parse_record(data))
                    size += len(data)
                    if size >= SAMPLE_BYTES:
                        yield record_batch(rows)
                        rows, size = [], 0
                if rows:
                    yield record_batch(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(
        run, "page_id long, url string, payload_bytes long, payload_digest string, "
             "record_type string, refers_to long, payload string")
