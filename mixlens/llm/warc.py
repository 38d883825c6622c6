"""Zstandard-compressed WARC archives, written and read by the executors.

An archive begins with a skippable frame that holds the compression
dictionary; one zstandard frame per record follows. Records whose payload
another record already holds are written as revisits, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.llm.labelled import smallest_draws
from mixlens.llm.work import fresh_dir, saved
from mixlens.sources.tables import read_table

FRAME_MAGIC = 0xFD2FB528
DICTIONARY_MAGIC = 0x184D2A5D
# Spark's text writer puts a separator after each row; an empty skippable frame is one that readers pass over.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REVISIT_BYTES = 1000        # shorter payloads are always written out
SAMPLE_PAGES = 2_000        # the dictionary is trained on at most so many payload beginnings of SAMPLE_BYTES
SAMPLE_BYTES = 4096
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
RECORD_ID = "urn:page:"
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, payload_bytes long, "
                 "payload_digest string, refers_to string, payload binary")


class ArchiveError(ValueError):
    """An archive whose frames, headers or lengths are not valid."""


def skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def record(record_id: str, uri: str, date: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record: an HTTP response with its payload, or a revisit with the response's head only."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (b"" if refers_to else payload)
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"),
              ("WARC-Date", date), ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri)),
              ("WARC-Payload-Digest", f"sha1:{sha1}"), ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(block)))]
    if refers_to:
        fields[4:4] = [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{refers_to}>")]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:] if line)
    return {name.lower(): value.strip() for name, _, value in pairs}


def parse_record(raw: bytes) -> tuple:
    """The values of RECORD_SCHEMA; a revisit has no payload, only its length and digest."""
    head, found, rest = raw.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/1."):
        raise ArchiveError("a record does not begin with a WARC header")
    fields = _fields(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ArchiveError(f"a record lacks {', '.join(sorted(missing))}")
    if len(rest) != int(fields["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ArchiveError(f"{fields['warc-record-id']}: its length is not the stated one")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size, kind = int(_fields(http).get("content-length", len(payload))), fields["warc-type"]
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex() \
        if "warc-payload-digest" in fields else hashlib.sha1(payload).hexdigest()
    if kind != "revisit" and (size != len(payload) or hashlib.sha1(payload).hexdigest() != digest):
        raise ArchiveError(f"{fields['warc-record-id']}: its payload does not match its length and digest")
    refers_to = fields.get("warc-refers-to")
    return (fields["warc-record-id"].strip("<>"), kind, fields.get("warc-target-uri"), size, digest,
            refers_to and refers_to.strip("<>"), None if kind == "revisit" else payload)


def frame_end(archive: memoryview, at: int) -> int:
    """Where the zstandard frame that begins at ``at`` ends, from its header and block sizes."""
    descriptor = archive[at + 4]
    single = descriptor >> 5 & 1
    at += 5 + (not single) + (0, 1, 2, 4)[descriptor & 3] + (single, 2, 4, 8)[descriptor >> 6]
    while True:
        block = int.from_bytes(archive[at:at + 3], "little")
        at += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
        if at > len(archive):
            raise ArchiveError("the archive ends within a frame")
        if block & 1:
            return at + 4 * (descriptor >> 2 & 1)


def read_archive(content: bytes) -> Iterator[tuple]:
    """The records of one archive, each decoded from its own frame."""
    archive, at = memoryview(content), 0
    decoder = zstandard.ZstdDecompressor()
    while at < len(archive):
        if len(archive) - at < 8:
            raise ArchiveError("the archive ends within a frame")
        magic, size = struct.unpack_from("<II", archive, at)
        if magic >> 4 == 0x184D2A5:
            if magic == DICTIONARY_MAGIC and at == 0:
                dictionary = bytes(archive[8:8 + size])
                if dictionary[:4] == struct.pack("<I", FRAME_MAGIC):  # dictionaries may be compressed themselves
                    dictionary = decoder.decompressobj().decompress(dictionary)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
            at += 8 + size
        elif magic == FRAME_MAGIC:
            end = frame_end(archive, at)
            yield parse_record(decoder.decompressobj().decompress(archive[at:end]))
            at = end
        else:
            raise ArchiveError(f"no zstandard frame at byte {at}")


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from the beginnings of a bounded sample of pages (page_id, html), drawn by their ids."""
    drawn = smallest_draws(pages.select(F.xxhash64("page_id").alias("draw"), "html"), "draw", SAMPLE_PAGES)
    rows = (drawn.select("draw", F.substring(F.coalesce("html", F.lit("")).cast("binary"), 1, SAMPLE_BYTES).alias("piece"))
            .orderBy("draw", "piece").limit(SAMPLE_PAGES).collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(r.piece) for r in rows]).as_bytes()
    except zstandard.ZstdError:  # too few or too short samples
        return b"".join(bytes(r.piece) for r in rows)[:DICTIONARY_BYTES] or b"<html></html>"


def write_archives(records: DataFrame, path: str, dictionary: bytes, date: str) -> None:
    """Write (record_id, uri, payload, digest, refers_to) rows, one archive per partition."""

    def frames(batches):
        encoder, first = None, []
        for batch in batches:
            if encoder is None and batch.num_rows:
                encoder = zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
                first = [skippable_frame(DICTIONARY_MAGIC, dictionary)]
            rows = zip(*(batch.column(c).to_pylist() for c in ("record_id", "uri", "payload", "digest", "refers_to")))
            out = first + [encoder.compress(record(i, u, date, p, d, r)) for i, u, p, d, r in rows]
            first = []
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])

    (records.select("record_id", "uri", "payload", "digest", "refers_to").mapInArrow(frames, "frame binary")
     .select(F.col("frame").cast("string").alias("value"))  # the bytes pass through unchanged
     .write.option("lineSep", SEPARATOR.decode("ascii")).text(path))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives under ``path`` (RECORD_SCHEMA), checked while read.

    Each archive is read by one task. ``payloads=False`` leaves the payload
    column null after checking it.
    """

    def records(batches):
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("refers_to", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for row in read_archive(content.as_py()):
                    rows.append(row if payloads else (*row[:-1], None))
                    size += 200 + len(row[-1] or b"") * payloads
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORD_SCHEMA)


def with_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, url, html) as records; of equal payloads of 1000 bytes or more, only the largest id's is stored.

    A null html is an empty payload. Rows that repeat the largest id are all responses.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", F.coalesce("url", F.lit("urn:unknown")).alias("uri"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    stored = saved(rows.filter(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
                   .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).filter("n > 1").drop("n"), "stored")
    name = lambda c: F.concat(F.lit(RECORD_ID), F.coalesce(F.col(c).cast("string"), F.lit("")))
    return rows.join(stored, "digest", "left").select(
        name("page_id").alias("record_id"), "uri", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("stored_id")) & F.col("stored_id").isNotNull(),
               name("stored_id")).alias("refers_to"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report each record."""
    pages = read_table(spark, data_dir, "pages")
    records = with_revisits(pages)
    path = fresh_dir(records, "archives")
    write_archives(records, path, train_dictionary(pages), "2024-01-01T00:00:00Z")
    page_id = lambda c: F.col(c).substr(len(RECORD_ID) + 1, 30).try_cast("long")
    return read_archives(spark, path, payloads=False).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"))
