"""Old and damaged web archives. All records are made up for the tests."""

import base64
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from slotlog.llm import archives

ABOUT = b"1 0 x\nURL IP-address Archive-date Content-type Archive-length\n"
FIRST = b"filedesc://a.arc 0.0.0.0 20240301 text/plain %d\n" % len(ABOUT) + ABOUT


def _record(url: str, block: bytes, size: int | None = None) -> bytes:
    return f"{url} 192.0.2.1 20240301120000 text/html {len(block) if size is None else size}\n".encode() + block + b"\n"


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_headers_may_end_in_plain_line_feeds_and_addresses_hold_spaces():
    block = b"HTTP/1.0 200 OK\nA: b\n\n<p>\r\n\r\nx"
    (_, header, found), = archives.parse_arc(FIRST + _record("http://example.org/a b c", block))
    assert header["url"] == "http://example.org/a b c" and found == block
    assert archives._split_http(block) == (b"HTTP/1.0 200 OK\nA: b\n\n", b"<p>\r\n\r\nx")
    assert archives._split_http(b"HTTP/1.0 304 Not Modified\r\n") == (b"HTTP/1.0 304 Not Modified\r\n", b"")
    assert archives._split_http(b"plain\n\ntext") == (b"", b"plain\n\ntext")


def test_damage_is_kept_and_does_not_hide_other_records():
    good = _record("http://example.org/", b"one")
    data = FIRST + good + b"no header\n\xff\xfe\n" + good + _record("http://example.org/cut", b"two", size=900)
    found = [(header["url"], block) for _, header, block in archives.parse_arc(data)]
    assert found == [
        ("http://example.org/", b"one"), ("about:damaged", b"no header\n\xff\xfe\n"), ("http://example.org/", b"one"),
        ("about:damaged", _record("http://example.org/cut", b"two", size=900)),
    ]
    assert list(archives.parse_arc(b"")) == list(archives.parse_arc(FIRST)) == []


@pytest.mark.parametrize("records", [[], [b"", b"same", b"same", "größer\n\n".encode()]])
def test_digests_come_from_the_payloads_read_back(spark, scratch, records):
    os.makedirs(f"{scratch}/arc")
    with open(f"{scratch}/arc/a.arc", "wb") as out:
        out.write(FIRST + b"".join(_record(f"http://example.org/{i} x", b"HTTP/1.0 200 OK\nN: %d\n\n" % i + text) for i, text in enumerate(records)))
    number = archives.http_field(F.col("http"), "N").cast("long")
    archives.convert_arc(spark, f"{scratch}/arc", f"{scratch}/warc", latest=number)
    found = archives.archived_payloads(archives.read_warc(spark, f"{scratch}/warc"), number).orderBy("page").collect()
    assert [(r.payload_bytes, r.payload_digest) for r in found] == [(len(text), _sha1(text)) for text in records]
    assert [r.refers_to for r in found] == [None, 2, None, None][: len(records)]
