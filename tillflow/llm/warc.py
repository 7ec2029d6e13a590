"""Web archives: a Spark data source for WARC files, and pages written as such.

The writer compresses every record on its own, as ``.warc.gz`` files do, and
notes the compressed length in the gzip header. Pages with equal payloads are
stored once; the others revisit the first. The reader takes ordinary archives,
compressed or not, one task per file. It parses a record's headers first and
passes over the payloads of records that are not asked for.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from tillflow.session import run_folder

VERSION = "WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
#: Start of a gzip member whose extra field "sl" holds its compressed and plain length.
MEMBER = struct.Struct("<4sIBBH2sHII")
#: Bytes read from a file at a time.
AHEAD = 1 << 16


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of ``data`` in upper-case base 32, as archives write it."""
    digits = [F.lpad(F.conv(F.substr(F.sha1(data), F.lit(i + 1), F.lit(5)), 16, 32), 4, "0") for i in range(0, 40, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def as_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """One record per page (page_id, url, html), in the source's columns.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest page_id is a response and the others revisit it. A null
    html is an empty payload and a null url an empty one. Pages without an id
    are stored without one; they revisit others but are never revisited. Rows
    that repeat the smallest page_id are all responses.
    """
    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", F.coalesce("url", F.lit("")).alias("target_uri"), payload.alias("payload"))
    hashed = hashed.withColumn("payload_digest", base32_sha1(F.col("payload"))).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    first = hashed.groupBy("payload_digest", "payload_bytes").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    first = first.filter((F.col("n") > 1) & (F.col("payload_bytes") >= min_revisit_bytes)).select(F.col("payload_digest").alias("_digest"), "first")
    x = hashed.join(first, F.col("payload_digest") == F.col("_digest"), "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return x.select(
        urn(F.col("page_id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(revisit, urn(F.col("first"))).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def record_bytes(row: dict, date: str) -> bytes:
    """A response or revisit record as it stands in an archive."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    headers = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": " ".join(row["target_uri"].splitlines()),
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(row["payload"] or b""),
    }
    if row["refers_to"]:
        headers |= {"WARC-Refers-To": row["refers_to"], "WARC-Profile": SAME_PAYLOAD}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"".join([f"{VERSION}\r\n{head}\r\n".encode(), http, row["payload"] or b"", b"\r\n\r\n"])


def gzip_member(data: bytes) -> bytes:
    """``data`` as one gzip member that tells its own length."""
    packer = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    body = packer.compress(data) + packer.flush()
    size = MEMBER.size + len(body) + 8
    head = MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, size, len(data) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class ArchiveWriter(DataSourceArrowWriter):
    """Writes each task's records to files of about ``file_bytes``. They get
    their names when the whole job has ended well."""

    def __init__(self, folder: str, date: str, file_bytes: int):
        self.folder, self.date, self.file_bytes = folder, date, file_bytes

    def write(self, batches: Iterator[pa.RecordBatch]) -> WrittenFiles:
        store, root = fs.FileSystem.from_uri(self.folder)
        store.create_dir(root)
        names, file = [], None
        for batch in batches:
            for i in range(len(batch)):
                if file is None or file.tell() >= self.file_bytes:
                    if file is not None:
                        file.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    file = store.open_output_stream(f"{root}/_{names[-1]}", compression=None)
                file.write(gzip_member(record_bytes(batch.slice(i, 1).to_pylist()[0], self.date)))
        if file is not None:
            file.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.folder)
        store.create_dir(root)
        for name in (name for m in messages if m for name in m.names):
            store.move(f"{root}/_{name}", f"{root}/{name}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        """Readers pass over files that never got their names."""


class PlainBytes:
    """The plain bytes of an archive file, whether or not it is compressed."""

    def __init__(self, file):
        self.file, self.size = file, file.size()
        self.held, self.member, self.zip = b"", 0, None
        self.next_member()

    def next_member(self) -> None:
        """Go on at ``member``, where compressed data begin or plain ones go on."""
        self.file.seek(self.member)
        head = self.file.read(MEMBER.size)
        self.zip = zlib.decompressobj(wbits=31) if head[:2] == b"\x1f\x8b" else None
        sized = len(head) == MEMBER.size and head[3] & 4 and MEMBER.unpack(head)[5] == b"sl"
        self.after = self.member + MEMBER.unpack(head)[7] if self.zip and sized else None
        self.at, self.held, self.fresh = self.member, b"", True
        self.file.seek(self.member)

    def fill(self) -> bool:
        """Hold more plain bytes; False at the end of the file."""
        if self.zip and self.zip.eof:
            self.member = self.at - len(self.zip.unused_data)
            held = self.held
            if self.member >= self.size:
                return False
            self.next_member()
            self.held = held
        raw = self.file.read(AHEAD)
        self.at += len(raw)
        self.held += self.zip.decompress(raw) if self.zip else raw
        return bool(raw)

    def until(self, mark: bytes) -> bytes:
        """The bytes up to and with ``mark``; what is left if there is none."""
        seen = 0
        while (found := self.held.find(mark, max(seen - len(mark), 0))) < 0:
            seen = len(self.held)
            if not self.fill():
                found = len(self.held)
                break
        return self.take(found + len(mark))

    def take(self, count: int) -> bytes:
        parts, missing = [], count
        while missing > len(self.held):
            parts.append(self.held)
            missing, self.held = missing - len(self.held), b""
            if not self.fill():
                break
        parts.append(self.held[:missing])
        self.held, self.fresh = self.held[missing:], False
        return b"".join(parts)

    def skip(self, count: int, alone: bool) -> None:
        """Pass over ``count`` bytes; if they end a record that is ``alone`` in
        a member of known length, without reading them."""
        if alone and self.after:
            self.member = self.after
            self.next_member()
            return
        while count > 0 and (passed := len(self.take(min(count, AHEAD)))):
            count -= passed


def parsed(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    lines = head.decode("utf-8", "replace").replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if ":" in line)}


@dataclass
class ArchiveFile(InputPartition):
    path: str


class ArchiveReader(DataSourceReader):
    """Reads records of the files it is given; see ``WarcSource``."""

    def __init__(self, folder: str, headers: dict[str, list[str]], payloads: bool):
        self.folder, self.payloads = folder, payloads
        self.wanted = {name.lower(): set(values) for name, values in headers.items()}

    def partitions(self) -> list[ArchiveFile]:
        store, root = fs.FileSystem.from_uri(self.folder)
        found = store.get_file_info(fs.FileSelector(root))
        return [ArchiveFile(f.path) for f in found if f.is_file and f.size and f.base_name[0] not in "._"]

    def read(self, partition: ArchiveFile | None) -> Iterator[tuple]:
        if partition is None:  # an empty folder
            return
        store, _ = fs.FileSystem.from_uri(self.folder)
        with store.open_input_file(partition.path) as raw:
            yield from self.records(PlainBytes(raw))

    def records(self, data: PlainBytes) -> Iterator[tuple]:
        while True:
            alone = data.fresh
            head = data.until(b"\r\n\r\n").lstrip(b"\r\n")
            if not head:
                if not data.held and not data.fill():
                    return
                continue
            if not head.startswith(b"WARC/"):
                raise ValueError(f"no record begins at {head[:40]!r}")
            headers = parsed(head)
            left = int(headers["content-length"])
            if any(headers.get(name) not in values for name, values in self.wanted.items()):
                data.skip(left + 4, alone)
                continue
            size, http = left, {}
            if headers.get("content-type", "").startswith("application/http") and left:
                start = data.until(b"\r\n\r\n")
                http, left = parsed(start), left - len(start)
                size = left
            kind, digest = headers["warc-type"], headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
            payload = None
            if kind == "revisit":
                size = int(http["content-length"]) if "content-length" in http else None
            elif self.payloads:
                payload, left = data.take(left), 0
                if digest and len(digest) == 32 and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"the payload of {headers['warc-record-id']} does not have the digest {digest}")
            yield headers["warc-record-id"], kind, headers.get("warc-target-uri"), headers.get("warc-refers-to"), digest, size, payload
            data.skip(left + 4, alone)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``: one row per record of all
    archive files in the folder. A payload is what follows the HTTP headers,
    checked against its SHA-1 digest where it has one; revisits carry none.
    The option ``headers`` picks records by header values (JSON), and
    ``payloads`` "false" leaves payloads unread. The folder may be in any store
    that pyarrow opens."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"], json.loads(self.options.get("headers", "{}")), self.options.get("payloads", "true") == "true")

    def writer(self, schema, overwrite: bool) -> ArchiveWriter:
        return ArchiveWriter(self.options["path"], self.options["date"], int(self.options["file_bytes"]))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str | None = None, file_bytes: int = 1 << 30) -> None:
    """Write ``pages`` as archive files of about ``file_bytes``. ``date`` is when
    they were captured (ISO 8601 in UTC), by default now."""
    pages.sparkSession.dataSource.register(WarcSource)
    writer = as_records(pages, min_revisit_bytes).write.format("warc").mode("append")
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    writer.option("date", date).option("file_bytes", file_bytes).save(folder)


def read_archives(spark: SparkSession, folder: str, headers: dict[str, list[str]] | None = None, payloads: bool = True) -> DataFrame:
    """The records of an archive folder. ``headers`` maps header names to the
    values wanted, such as ``{"WARC-Type": ["response"]}``; other records are
    passed over by their headers.

    These conditions are arguments because Spark shares one reader among all
    uses of a DataFrame: a filter pushed down for one would cut the others.
    """
    spark.dataSource.register(WarcSource)
    reader = spark.read.format("warc").option("payloads", str(payloads).lower())
    return reader.option("headers", json.dumps(headers or {})).load(folder)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write every page to archives below the shared state folder and list
    their records as read back: page_id, payload_bytes, payload_digest,
    record_type and refers_to. An empty table gives an empty result."""
    spark = pages.sparkSession
    folder = run_folder(spark, "archives")
    write_archives(pages, folder)
    page = lambda urn: F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
