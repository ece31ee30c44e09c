"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file starts with a ``filedesc`` record that states the version of the
header lines.  Version 1 lines have five fields (address, IP, date, type and
length), version 2 lines ten, with the length last in both.  After the header
line follow as many bytes as it declares.

A WARC record needs more than ARC records hold, so it is worked out: the type
from the address and content, an identifier from the record's place (a repeated
run gives the same one), the timestamp from the 14-digit date and the digests
from the content.  Of captures with equal payloads the earliest becomes the
``response``; the others become ``revisit`` records that refer to it and leave
the payload out.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.session import stage_parquet

#: Address, IP and date, then further fields up to the length that ends the line.
_HEADER_LINE = re.compile(rb"^(?=[^\n]* \d+\r?\n)(\S+) (\S+) (\d{14}) ([^\n]*)\n", re.MULTILINE)
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = uuid.uuid5(uuid.NAMESPACE_URL, "arc-record")


@dataclass(frozen=True)
class ArcRecord:
    offset: int
    uri: str
    ip: str
    date: str
    content_type: str
    content: memoryview
    cut_short: bool

    def http_parts(self) -> tuple[bytes, memoryview]:
        """The HTTP header and the payload.  Content that isn't an HTTP response
        is all payload."""
        return http_parts(self.content) if self.uri[:4].lower() == "http" else (b"", self.content)


def http_parts(content: memoryview) -> tuple[bytes, memoryview]:
    """The HTTP header, with its blank line, and what follows it."""
    if bytes(content[:5]) == b"HTTP/":
        head = bytes(content[:65536])
        ends = [at + len(gap) for gap in (b"\r\n\r\n", b"\n\n") if (at := head.find(gap)) >= 0]
        if ends:
            return head[: min(ends)], content[min(ends) :]
    return b"", content


def _unpacked(data: bytes) -> bytes:
    """All members of a gzip file, read in one pass."""
    with gzip.GzipFile(fileobj=io.BytesIO(data)) as file:
        return file.read()


def read_arc(data: bytes) -> Iterator[ArcRecord]:
    """The records of an ARC file of either version, the ``filedesc`` first.

    A record that declares more bytes than are left is marked as cut short.
    Bytes that are no header line are skipped up to the next one.
    """
    if data[:2] == b"\x1f\x8b":
        data = _unpacked(data)
    at, version, view = 0, 1, memoryview(data)
    while found := _HEADER_LINE.search(data, at):
        fields = found[0].decode("utf-8", "replace").split()
        if len(fields) < (10 if version == 2 else 5):
            at = found.end()
            continue
        length = int(fields[-1])
        content = view[found.end() : found.end() + length]
        if fields[0].startswith("filedesc:"):
            version = 2 if bytes(content[:2]) == b"2 " else 1
        yield ArcRecord(found.start(), fields[0], fields[1], fields[2], fields[3], content, len(content) < length)
        at = found.end() + length


def payload_digest(payload: bytes | memoryview) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(archive: str, offset: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(_RECORDS, f'{archive}#{offset}')}>"


def _timestamp(date: str) -> str:
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


def _warc_record(kind: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """One record, compressed on its own as readers expect."""
    lines = [("WARC-Type", kind), *fields.items(), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines if v) + "\r\n"
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(head.encode()) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def arc_to_warc(archive: str, data: bytes, originals: dict[int, tuple[str, str, str]]) -> bytes:
    """A WARC file with the records of an ARC file.  ``originals``: for records
    (by offset) whose payload was captured before, the earlier record's id,
    address and date."""
    out = []
    for r in read_arc(data):
        header, payload = r.http_parts()
        fields = {
            "WARC-Record-ID": record_id(archive, r.offset), "WARC-Date": _timestamp(r.date),
            "WARC-Truncated": "disconnect" if r.cut_short else None,
        }
        if r.uri.startswith("filedesc:"):
            out.append(_warc_record("warcinfo", fields | {
                "WARC-Filename": archive.rpartition("/")[2], "Content-Type": "text/plain"}, bytes(payload)))
            continue
        fields |= {
            "WARC-Target-URI": r.uri, "WARC-IP-Address": r.ip if r.ip != "0.0.0.0" else None,
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Payload-Length": str(len(payload)),
            "Content-Type": "application/http; msgtype=response" if header else r.content_type,
        }
        if r.offset in originals:
            of, uri, date = originals[r.offset]
            out.append(_warc_record("revisit", fields | {
                "WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": of, "WARC-Refers-To-Target-URI": uri,
                "WARC-Refers-To-Date": _timestamp(date)}, header))
        else:
            block = bytes(r.content)
            out.append(_warc_record("response" if header else "resource", fields | {
                "WARC-Block-Digest": f"sha1:{payload_digest(block)}"}, block))
    return b"".join(out)


def _write_file(path: str, data: bytes) -> None:
    """Write a file to any store, in one step as far as readers can see."""
    if path.startswith("file:") or not urlsplit(path).scheme:
        store, name = fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    else:
        store, name = fs.FileSystem.from_uri(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    part = f"{name}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as file:
        file.write(data)
    store.move(part, name)


def convert_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Write each row of ``archives`` (path, content: an ARC file, as Spark's
    ``binaryFile`` source reads it) as ``<folder>/<name>.warc.gz``.

    Returns the paths of the written files with their numbers of bytes.  An
    archive that is null or holds no record gives an empty file.
    """
    archives = archives.select("path", "content").where("path is not null")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = [(path, r.offset, r.date, r.uri, payload_digest(r.http_parts()[1]))
                        for r in read_arc(content.as_py() or b"") if not r.uri.startswith("filedesc:")]
                yield pa.RecordBatch.from_pandas(
                    pd.DataFrame(rows, columns=["path", "offset", "date", "uri", "digest"]),
                    pa.schema([("path", pa.string()), ("offset", pa.int64()), ("date", pa.string()),
                               ("uri", pa.string()), ("digest", pa.string())]), preserve_index=False)

    captures = stage_parquet(
        archives.mapInArrow(index, "path string, offset bigint, date string, uri string, digest string"), "captures")
    first = captures.groupBy("digest").agg(F.min(F.struct("date", "path", "offset", "uri")).alias("first"))
    later = (
        captures.join(first, "digest").where("path != first.path or offset != first.offset")
        .groupBy("path").agg(F.collect_list(F.struct("offset", "first")).alias("later"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content, own in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                originals = {
                    x["offset"]: (record_id(x["first"]["path"], x["first"]["offset"]), x["first"]["uri"], x["first"]["date"])
                    for x in own.as_py() or ()}
                name = hashlib.sha1(path.rpartition("/")[0].encode()).hexdigest()[:8] + "-" + path.rpartition("/")[2]
                target = f"{folder}/{name}.warc.gz"
                data = arc_to_warc(path, content.as_py() or b"", originals)
                _write_file(target, data)
                yield pa.RecordBatch.from_arrays([pa.array([target]), pa.array([len(data)])], names=["path", "bytes"])

    written = archives.join(later, "path", "left").select("path", "content", "later").mapInArrow(
        write, "path string, bytes bigint")
    return stage_parquet(written, "warc-files").dropDuplicates(["path"])


def read_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The named fields and the block of every record of a WARC file."""
    if data[:2] == b"\x1f\x8b":
        data = _unpacked(data)
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
        size = int(fields["Content-Length"])
        yield fields, data[end + 4 : end + 4 + size]
        at = end + 8 + size


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The captures in the WARC files of a folder: record_id, record_type, uri,
    captured_at, payload_digest (base32 SHA-1), payload_bytes, refers_to (a
    record_id), the HTTP header and, unless left out, the payload, which is null
    for revisits.  Digest and size are worked out from the payload that was read;
    only revisits, which have none, state those of the record they refer to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in read_warc(content.as_py()):
                    if fields["WARC-Type"] == "warcinfo":
                        continue
                    revisit = fields["WARC-Type"] == "revisit"
                    whole = memoryview(block)
                    head, payload = http_parts(whole) if fields["WARC-Type"] == "response" else (b"", whole)
                    digest, size = payload_digest(payload), len(payload)
                    if revisit:
                        head, size = block, int(fields["Payload-Length"])
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((
                        fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Target-URI"), fields["WARC-Date"],
                        digest, size, fields.get("WARC-Refers-To"),
                        head.decode("utf-8", "replace"), bytes(payload) if with_payload and not revisit else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*rows, strict=True) if rows else [[]] * len(kinds), kinds, strict=True)], names=names)

    names = ["record_id", "record_type", "uri", "captured_at", "payload_digest", "payload_bytes", "refers_to",
             "http_header", "payload"]
    kinds = [pa.string()] * 5 + [pa.int64()] + [pa.string()] * 2 + [pa.binary()]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("content")
    schema = ", ".join(f"{n} {'bigint' if n == 'payload_bytes' else 'binary' if n == 'payload' else 'string'}" for n in names)
    return files.mapInArrow(read, schema)
