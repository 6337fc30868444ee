"""Converting ARC web archives to WARC.

ARC files hold records one after another: a header line, then as many bytes as it declares. The first
record of a file names its version, which decides what header lines look like: version 1 has the address,
the server's IP, a date, a type and the length; version 2 puts a result code, a checksum, a location, an
offset and a file name between type and length.

Each record becomes a WARC record with an identifier derived from its file and place, its date in ISO form,
and digests of its block and payload. Of records with equal payloads one is written as a response, the
others as revisits that refer to it.

Archives are read with Spark's binary file source, so a file, which may be compressed, is one task's work;
by convention archives have some 100 MB. They are written with its text source, each record ending in the
two empty lines that the format asks for.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlog.llm.frames import materialised

ARC_FIELDS = {1: ("url", "ip", "date", "type"), 2: ("url", "ip", "date", "type", "code", "checksum", "location", "offset", "file")}
# Stands in for the header of what is no whole record, so that its bytes are kept.
DAMAGED = {"url": "about:damaged", "ip": "0.0.0.0", "date": "1970", "type": "application/octet-stream"}
_DATE = re.compile(r"\d{1,14}")
_EMPTY_LINE = re.compile(rb"\r?\n\r?\n")
_RECORDS = pa.schema(
    [("record_id", pa.string()), ("url", pa.string()), ("ip", pa.string()), ("date", pa.string()), ("type", pa.string())]
    + [("http", pa.binary()), ("payload", pa.binary()), ("digest", pa.string()), ("block_digest", pa.string())]
)
_WARC = pa.schema(
    [(name, pa.string()) for name in ("record_id", "record_type", "refers_to_id", "url", "date", "digest")]
    + [("http", pa.binary()), ("payload", pa.binary())]
)


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _unpacked(data: bytes) -> bytes:
    """The bytes of a file that may be a row of gzip members."""
    out = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(data))
        data = member.unused_data
    return b"".join(out) if out else data


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with its closing empty line, if there is one, and the payload.

    Old servers end lines with a plain line feed, so either line end counts. A header without an empty line
    after it has no payload.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = _EMPTY_LINE.search(block)
    at = end.end() if end else len(block)
    return block[:at], block[at:]


def _header(line: bytes, version: int) -> tuple[dict[str, str], int] | None:
    """The fields of a header line and the length it declares, null if it is none of this version.

    Only the address may hold spaces, so fields are split off from the right.
    """
    names = ARC_FIELDS[version]
    *values, size = line.decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(names))
    if len(values) != len(names) or not (size.isascii() and size.isdigit()) or not _DATE.fullmatch(values[2]):
        return None
    return dict(zip(names, values)), int(size)


def parse_arc(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Place, header fields and block of each record of an ARC file, without the one that names its version.

    Records end after the declared length, whatever their content. What stands where a header line should be
    and is none, up to the next header line, becomes a record with the fields of ``DAMAGED``, and so does a
    last record that breaks off.
    """
    at, version, damaged = 0, 1, None
    while at < len(data):
        line_end = data.find(b"\n", at)
        line_end = len(data) if line_end < 0 else line_end
        if damaged is None and not data[at:line_end].strip():
            at = line_end + 1
            continue
        line = data[at:line_end]
        about = line.startswith(b"filedesc:")
        # The record that names the version has a header of that version itself.
        found = (_header(line, 2) or _header(line, 1)) if about else _header(line, version)
        end = line_end + 1 + found[1] if found else 0
        if found is None or end > len(data):
            damaged, at = at if damaged is None else damaged, line_end + 1
            continue
        if damaged is not None:
            yield damaged, DAMAGED, data[damaged:at]
            damaged = None
        block = data[line_end + 1 : end]
        if about:
            version = 2 if block.startswith(b"2") else 1
        else:
            yield at, found[0], block
        at = end
    if damaged is not None:
        yield damaged, DAMAGED, data[damaged:]


def _arc_rows(name: str, data: bytes) -> Iterator[tuple]:
    """The columns of each record of an ARC file; identifiers follow from its name and their place in it."""
    for at, header, block in parse_arc(data):
        http, payload = _split_http(block)
        d = (header["date"] + "00000101000000"[len(header["date"]) :])[:14]
        date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}>"
        yield record_id, header["url"], header["ip"], date, header["type"], http, payload, _digest(payload), _digest(block)


def _arc_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per record of the ARC files given by path and content."""
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            name = path.as_py().rsplit("/", 1)[-1]
            yield from _batches(_arc_rows(name, _unpacked(content.as_py())), _RECORDS)


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in schema)


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all ARC files in a folder."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(_arc_records, _ddl(_RECORDS))


def http_field(http: Column, name: str) -> Column:
    """A field of HTTP headers, null if it is missing."""
    found = F.regexp_extract(http.cast("string"), rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def convert_arc(spark: SparkSession, arc_folder: str, warc_folder: str, latest: Column | None = None) -> None:
    """Write the records of all ARC files in one folder as WARC files into another, which must not exist.

    Of records with equal payloads, empty ones included, that with the greatest ``latest``, a column of
    ``read_arc``, is the response; without it, or where it is equal, the one with the greatest date.
    """
    records = read_arc(spark, arc_folder)
    rank = F.struct(latest if latest is not None else F.lit(0), "date", "record_id")
    ranks = materialised(records.select("record_id", "digest", rank.alias("rank")))
    first = ranks.groupBy("digest").agg(F.max("rank")["record_id"].alias("response_id"))
    revisits = ranks.join(first, "digest").where("record_id <> response_id").select("record_id", "response_id")
    rows = records.join(revisits, "record_id", "left")
    is_revisit = F.col("response_id").isNotNull()
    block = F.when(is_revisit, F.col("http")).otherwise(F.concat("http", "payload"))
    is_http = F.octet_length("http") > 0
    kind = F.when(is_revisit, "revisit").when(is_http, "response").otherwise("resource")

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        field("WARC-Type", kind),
        field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.replace("url", F.lit(" "), F.lit("%20"))),
        field("WARC-IP-Address", F.when(F.col("ip") != "0.0.0.0", F.col("ip"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("WARC-Block-Digest", F.when(~is_revisit, F.concat(F.lit("sha1:"), "block_digest"))),
        field("WARC-Refers-To", F.col("response_id")),
        field("WARC-Profile", F.when(is_revisit, F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))),
        field("Content-Type", F.when(is_http, F.lit("application/http; msgtype=response")).otherwise(F.col("type"))),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    record = F.concat(header.cast("binary"), block).cast("string").alias("value")
    rows.select(record).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(warc_folder)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about 16 MB."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if value)
        if size > 1 << 24:
            yield pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*held))), schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*held))), schema)


def _parse_warc(data: bytes) -> Iterator[tuple]:
    """The columns of each record of a WARC file."""
    at, names = 0, ("warc-record-id", "warc-type", "warc-refers-to", "warc-target-uri", "warc-date")
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at) + 4
        pairs = (line.split(": ", 1) for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:] if line)
        header = {name.lower(): value for name, value in pairs}
        at = end + int(header["content-length"])
        http, payload = _split_http(data[end:at])
        digest = None if header["warc-type"] == "revisit" else _digest(payload)
        yield (*map(header.get, names), digest, http, payload)


def _warc_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per record of the WARC files given by content."""
    for batch in batches:
        for content in batch.column(0):
            yield from _batches(_parse_warc(_unpacked(content.as_py())), _WARC)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files in a folder, with digests of the payloads found there.

    A revisit has no payload of its own, and so no digest.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(_warc_records, _ddl(_WARC))


def archived_payloads(records: DataFrame, page: Column) -> DataFrame:
    """Per record of ``read_warc``: ``page``, the size and digest of its full payload, and what it refers to.

    ``page`` is a column that names the page. A revisit's payload is that of the response it refers to.
    """
    rows = materialised(
        records.select(
            "record_id", "record_type", "refers_to_id", page.alias("page"),
            F.octet_length("payload").cast("long").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        )
    )
    responses = rows.where("record_type <> 'revisit'").select(
        F.col("record_id").alias("refers_to_id"), F.col("page").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"),
        F.col("payload_digest").alias("full_digest"),
    )
    size = F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes")
    digest = F.coalesce("full_digest", "payload_digest").alias("payload_digest")
    return rows.join(responses, "refers_to_id", "left").select("page", size, digest, "record_type", "refers_to")
