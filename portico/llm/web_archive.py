"""Legacy ARC archives converted to WARC, and WARC files written and read back.

An ARC file names its version in its first record; the version fixes the
fields of every later header line, the last of which is the length of what
follows. The same facts are written as WARC records, with identifiers, times,
types and digests that any reader of the newer format understands. A record of a
web server's answer begins with its HTTP header; the payload is what follows, so
that captures which differ only in their header are told to be the same. Spark
converts, deduplicates, writes and reads whole folders of archives in parallel,
and a task unpacks its archives record by record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Header line by archive version. URLs and content types may contain spaces. Version 2 has status,
# checksum, location, offset and file name before the length.
ARC_HEADERS = {
    version: re.compile(r"(?P<url>.*) (?P<ip>\S+) (?P<date>\d+|-) (?P<type>\S.*)" + more + r" (?P<length>\d+)")
    for version, more in ((1, ""), (2, r" \S+ \S+ \S+ \S+ \S+"))
}
HTTP_HEADER = re.compile(rb"HTTP/\d.*?(\r?\n\r?\n|\Z)", re.DOTALL)
HTTP_RESPONSE = "application/http; msgtype=response"
RECORDS = ("record_id string, target_uri string, ip string, date string, content_type string, payload_type string, "
           "truncated boolean, payload_bytes long, payload_digest string, http_header binary, payload binary")
WARC_RECORDS = ("record_type string, record_id string, target_uri string, date string, content_type string, "
                "payload_type string, payload_digest string, payload_bytes long, refers_to string, "
                "refers_to_uri string, http_header binary, payload binary")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 10_000
ROWS_PER_BATCH = 500


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class ByteStream:
    """Content read on from the front; the members of compressed content are
    unpacked as they are needed. Content that is cut short ends where it is cut."""

    def __init__(self, content: bytes) -> None:
        self._parts = self._unpacked(content) if content.startswith(b"\x1f\x8b") else iter([content])
        self._held, self._at = b"", 0

    @staticmethod
    def _unpacked(content: bytes) -> Iterator[bytes]:
        with gzip.open(io.BytesIO(content)) as file:
            try:
                while part := file.read1(1 << 20):
                    yield part
            except EOFError:
                return

    def _more(self) -> bool:
        part = next(self._parts, b"")
        self._held, self._at = self._held[self._at:] + part, 0
        return bool(part)

    def line(self) -> bytes:
        """Up to and with the next line end; empty at the end of the content."""
        while (end := self._held.find(b"\n", self._at)) < 0 and self._more():
            pass
        return self.read(end + 1 - self._at if end >= 0 else len(self._held) - self._at)

    def read(self, length: int) -> bytes:
        parts, missing = [], length
        while missing and (self._at < len(self._held) or self._more()):
            parts.append(self._held[self._at:self._at + missing])
            self._at += len(parts[-1])
            missing -= len(parts[-1])
        return b"".join(parts)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header, with the empty line after it, and body; no header if the block
    doesn't begin with a status line."""
    header = HTTP_HEADER.match(block)
    return (block[:header.end()], block[header.end():]) if header else (b"", block)


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """Header fields, block and whether the block is cut short, of every
    record but the version block. Archives may be compressed. Anything but a
    header or an empty line between records is an error, since records would be lost;
    only a header that the end of the archive cuts is passed over."""
    stream, header = ByteStream(content), ARC_HEADERS[1]
    while raw := stream.line():
        line = raw.decode("utf-8", "replace").rstrip("\r\n")
        if line.startswith("filedesc://") and line.split(" ")[-1].isdigit():
            version = re.match(rb"\s*(\d+) ", stream.read(int(line.split(" ")[-1])))
            header = ARC_HEADERS.get(int(version[1]) if version else 1, ARC_HEADERS[1])
        elif values := header.fullmatch(line):
            length = int(values["length"])
            block = stream.read(length)
            yield values.groupdict(), block, len(block) < length
        elif line.strip() and raw.endswith(b"\n"):
            raise ValueError(f"no archive header: {line[:200]!r}")


def warc_date(arc_date: str) -> str:
    """ARC times have 14 digits (or 12, without seconds); anything else is the epoch."""
    d = arc_date.ljust(14, "0") if re.fullmatch(r"\d{12}(\d\d)?", arc_date) else "19700101000000"
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in schema.split(", ")]
    types = [{"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}[c.split()[1]]
             for c in schema.split(", ")]
    part: list[tuple] = []
    size = 0
    for row in rows:
        part.append(row)
        size += len(row[-1] or b"") + len(row[-2] or b"")
        if len(part) == ROWS_PER_BATCH or size > 1 << 25:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names=names)
            part, size = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names=names)


def convert_archives(archives: DataFrame, content: str = "content") -> DataFrame:
    """Records of ARC files (one per row, as Spark's binaryFile source reads them).

    The record id is a UUID made from URI, time and payload, so a rerun gives
    the same one. A block shorter than declared is kept and marked. ``content_type``
    is that of the block, ``payload_type`` the one declared. A null or empty archive
    has no records.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for archive in batch.column(0):
                    for header, block, cut in arc_records(archive.as_py() or b""):
                        http, payload = split_http(block)
                        date, digest = warc_date(header["date"]), sha1_base32(payload)
                        record = uuid.uuid5(uuid.NAMESPACE_URL, f"{header['url']} {date} {digest}").urn
                        yield (f"<{record}>", header["url"], header["ip"], date, HTTP_RESPONSE if http else header["type"],
                               header["type"], cut, len(payload), digest, http, payload)
        return _batches(rows(), RECORDS)

    return archives.select(F.col(content).cast("binary")).mapInArrow(convert, RECORDS)


def mark_revisits(records: DataFrame, newest: str | Column, min_bytes: int = 0) -> DataFrame:
    """``records`` with ``record_type``, ``refers_to`` and ``refers_to_uri``.

    Of records with equal payloads of at least ``min_bytes`` bytes, the one with
    the greatest ``newest`` is a response and the others revisit it; their
    payload becomes null, their HTTP header stays. Ties go to the greatest record id.
    """
    rows = records.withColumn("_order", F.struct((F.col(newest) if isinstance(newest, str) else newest).alias("newest"),
                                                 "record_id", "target_uri"))
    best = (rows.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
            .agg(F.max("_order").alias("_best")))
    marked = rows.join(best, "payload_digest", "left")
    again = (F.col("payload_bytes") >= min_bytes) & ~F.col("_order").eqNullSafe(F.col("_best"))
    return marked.select(
        *[c for c in records.columns if c != "payload"], F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("_best.record_id")).alias("refers_to"),
        F.when(again, F.col("_best.target_uri")).alias("refers_to_uri"),
        F.when(~again, F.col("payload")).alias("payload"))


def write_warc(records: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one WARC file per task, or more beyond ``records_per_file``.

    Each record is a gzip member of its own, so that tools can jump to it. A member
    is a row of Spark's text writer, and files are written, committed and retried
    like any other Spark output. The writer ends rows with a zero byte: the last byte
    of a member under 16 MB, which is left out before; after larger ones it is
    padding, which gzip readers skip.
    """
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = (gzip.compress(b"".join(part.as_py() or b"" for part in row) + b"\r\n\r\n", 6, mtime=0)
                       for row in zip(*batch.columns))
            yield pa.RecordBatch.from_arrays([pa.array([m.removesuffix(b"\0") for m in members], pa.binary())], names=["value"])

    def line(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(name + ": "), value, F.lit("\r\n"))).otherwise("")

    revisit = F.col("record_type") == "revisit"
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("target_uri")),
        line("WARC-IP-Address", F.col("ip")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        line("WARC-Refers-To", F.col("refers_to")), line("WARC-Refers-To-Target-URI", F.col("refers_to_uri")),
        line("WARC-Profile", F.when(revisit, REVISIT_PROFILE)), line("WARC-Truncated", F.when(F.col("truncated"), "length")),
        line("WARC-Identified-Payload-Type", F.col("payload_type")), line("Content-Type", F.col("content_type")),
        line("Content-Length", (F.coalesce(F.octet_length("http_header"), F.lit(0))
                                + F.coalesce(F.octet_length("payload"), F.lit(0))).cast("string")), F.lit("\r\n"))
    members = records.select(F.encode(header, "UTF-8").alias("warc_header"), "http_header", "payload").mapInArrow(compress, "value binary")
    (members.select(F.col("value").cast("string")).write.option("lineSep", "\0")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record."""
    stream = ByteStream(content)
    while line := stream.line():
        if line.startswith(b"WARC/"):
            header = {}
            while line := stream.line().rstrip(b"\r\n"):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                header[name.lower()] = value.strip()
            yield header, stream.read(int(header["content-length"]))


def read_warc(spark: SparkSession, folder: str, pattern: str = "part-*") -> DataFrame:
    """All records of the WARC files in a folder, compressed or not, one task per few files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for file in batch.column(0):
                    for h, block in warc_records(file.as_py()):
                        http, payload = split_http(block) if h.get("content-type", "").startswith("application/http") else (b"", block)
                        yield (h["warc-type"], h["warc-record-id"], h.get("warc-target-uri"), h["warc-date"],
                               h.get("content-type"), h.get("warc-identified-payload-type"),
                               h.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                               int(h.get("warc-payload-length", len(payload))), h.get("warc-refers-to"),
                               h.get("warc-refers-to-target-uri"), http, payload)
        return _batches(rows(), WARC_RECORDS)

    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select("content").mapInArrow(read, WARC_RECORDS)
