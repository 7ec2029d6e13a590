"""Web archives: round trips, and an ordinary archive written by hand."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

import pytest

from tillflow.llm.warc import archive_round_trip, read_archives, write_archives

PAGES = [(3, "http://a/", "<p>é</p>"), (1, "http://b/", "<p>é</p>"), (2, None, None), (4, "u", "WARC/1.1\r\n\r\n"), (None, "n", "<p>é</p>"), (5, "v", "z" * 300_000)]
#: Made up for the test, in the form that crawlers write.
ORDINARY = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
    b"Content-Type: application/warc-fields\r\nContent-Length: 15\r\n\r\nsoftware: test\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: request\r\nWARC-Target-URI: http://a/\r\nWARC-Record-ID: <urn:uuid:2>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
    b"Content-Type: application/http; msgtype=request\r\nContent-Length: 18\r\n\r\nGET / HTTP/1.1\r\n\r\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a/\r\nWARC-Record-ID: <urn:uuid:3>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
    b"content-type: application/http;\r\n msgtype=response\r\nContent-Length: 41\r\n\r\nHTTP/1.1 200 OK\r\nServer: x\r\n\r\nhello world\r\n\r\n"
)


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string")


def test_round_trip_lists_every_page(spark, pages):
    digest = lambda s: base64.b32encode(hashlib.sha1((s or "").encode()).digest()).decode()
    got = sorted((tuple(r) for r in archive_round_trip(pages).collect()), key=repr)
    revisits = {3: 1, None: 1}
    want = [(i, len((h or "").encode()), digest(h), "revisit" if i in revisits else "response", revisits.get(i)) for i, _, h in PAGES]
    assert got == sorted(want, key=repr)
    assert archive_round_trip(pages.limit(0)).collect() == []


def test_payloads_and_header_conditions(spark, pages, scratch):
    write_archives(pages, f"{scratch}/warc", date="2024-01-01T00:00:00Z", file_bytes=300)
    responses = read_archives(spark, f"{scratch}/warc", {"WARC-Type": ["response"]})
    assert {int(r["record_id"][10:-1]): bytes(r["payload"]).decode() for r in responses.collect()} == {i: h or "" for i, _, h in PAGES if i not in (3, None)}
    everything = read_archives(spark, f"{scratch}/warc")
    assert everything.filter("record_type = 'revisit'").count() == 2 and everything.count() == len(PAGES)
    plain = read_archives(spark, f"{scratch}/warc", payloads=False)
    assert plain.filter("payload is not null").count() == 0 and plain.agg({"payload_bytes": "max"}).first()[0] == 300_000


def each_alone(data: bytes) -> bytes:
    return b"".join(gzip.compress(b"WARC/1.0" + record) for record in data.split(b"WARC/1.0")[1:])


@pytest.mark.parametrize("packed", [bytes, gzip.compress, each_alone])
def test_ordinary_archives_are_read(spark, scratch, packed):
    os.makedirs(f"{scratch}/warc")
    with open(f"{scratch}/warc/crawl.warc", "wb") as file:
        file.write(packed(ORDINARY))
    got = {r["record_id"]: r for r in read_archives(spark, f"{scratch}/warc").collect()}
    assert {k: r["record_type"] for k, r in got.items()} == {"<urn:uuid:1>": "warcinfo", "<urn:uuid:2>": "request", "<urn:uuid:3>": "response"}
    assert bytes(got["<urn:uuid:3>"]["payload"]) == b"hello world" and got["<urn:uuid:3>"]["target_uri"] == "http://a/"
    assert bytes(got["<urn:uuid:1>"]["payload"]) == b"software: test\n"
    only = read_archives(spark, f"{scratch}/warc", {"WARC-Type": ["response"], "WARC-Target-URI": ["http://a/"]})
    assert [r["record_id"] for r in only.collect()] == ["<urn:uuid:3>"]
