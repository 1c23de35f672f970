"""Web archives inside ZIP packages: writing them, and reading records in place.

A package is a ZIP file whose members are stored, not compressed: one WARC file
made of separately compressed records, and an index of where each record begins.
The reader parses the end record, the ZIP64 end record and the central directory,
finds the stored members, and reads single byte ranges. Nothing is extracted.

Pages with equal payloads are stored once. The page with the largest id holds the
response; the others are revisit records that refer to it. Packages lie in the
shared folder and are opened through ``pyarrow.fs``, so any store it knows works.

Defined results: a null page is an empty payload; a page without an id is always
a response; rows that repeat a page are all stored; a null address is left out.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.frames import written
from staffwise.session import new_state_dir

WARC_MEMBER, INDEX_MEMBER = "data/records.warc.gz", "indexes/records.jsonl"
#: Compressed bytes after which a task starts another package, and bytes per range read.
PACKAGE_BYTES = 256 << 20
RANGE_BYTES = 8 << 20


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = [(html.as_py() or "").encode() for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays([
            batch.column("page_id"), pa.array([payload_digest(p) for p in payloads], pa.string()),
            pa.array([len(p) for p in payloads], pa.int64())], names=["page_id", "digest", "size"])


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages that only refer to another page with the same payload: page_id and refers_to."""
    digests = pages.mapInArrow(_digests, "page_id long, digest string, size long").where(F.col("size") >= least_bytes)
    newest = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return digests.join(newest, "digest").where(F.col("page_id") < F.col("refers_to")).select("page_id", "refers_to").distinct()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record; a revisit keeps the HTTP headers and drops the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>"]
    if url is not None:
        headers.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: <urn:page:{refers_to}>"]
    headers += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http;msgtype=response",
                f"Content-Length: {len(body)}"]
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def _member(name: str) -> zipfile.ZipInfo:
    return zipfile.ZipInfo(name, (1980, 1, 1, 0, 0, 0))


def write_package(path: str, records: Iterator[bytes], package_bytes: int = PACKAGE_BYTES) -> int:
    """Write records into one package until they end or it is large enough; returns their number."""
    store, inner = fs.FileSystem.from_uri(path)
    index, offset = [], 0
    with store.open_output_stream(inner) as file, zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
        with package.open(_member(WARC_MEMBER), "w", force_zip64=True) as member:
            for record in records:
                member.write(record)
                index.append(json.dumps({"offset": offset, "length": len(record)}))
                offset += len(record)
                if offset >= package_bytes:
                    break
        with package.open(_member(INDEX_MEMBER), "w", force_zip64=True) as member:
            member.write("\n".join(index).encode())
    return len(index)


def write_packages(pages: DataFrame, folder: str, least_bytes: int = 0, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write every page as a WARC record; returns a table of the packages: path and records.

    A task whose records exceed ``package_bytes`` goes on in another package.

    Each task attempt writes under names of its own, and only finished tasks
    report theirs, so a task that is lost and repeated leaves no double records.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inner = fs.FileSystem.from_uri(folder)
        store.create_dir(inner, recursive=True)
        rows = ((p.as_py(), u.as_py(), (h.as_py() or "").encode(), r.as_py())
                for batch in batches for p, u, h, r in zip(*batch.columns, strict=True))
        records = (warc_record(*row) for row in rows)
        for first in records:
            path = f"{folder}/{uuid4().hex}.wacz"
            # Unlike a generator around them, a chain leaves the remaining records open when a package is full.
            n = write_package(path, chain([first], records), package_bytes)
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n], pa.int64())], names=["path", "records"])

    repeats = revisits(pages, least_bytes)
    joined = pages.join(repeats, "page_id", "left").select("page_id", "url", "html", "refers_to")
    return written(joined.mapInArrow(write, "path string, records long"), "archive_packages")


def stored_members(file: pa.NativeFile, size: int) -> dict[str, tuple[int, int]]:
    """Where each stored member's bytes begin, and how many there are.

    Reads the end of the file, the central directory and one local header per
    member; ZIP64 fields are used wherever a plain field is full.
    """
    tail_at = max(0, size - 65_557 - 20)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20: end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        record = file.read(56)
        if record[:4] != b"PK\x06\x06":
            raise ValueError("damaged ZIP64 end record")
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    file.seek(start)
    directory, at, members = file.read(length), 0, {}
    for _ in range(count):
        if directory[at: at + 4] != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        local, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46: at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size: at + 46 + name_size + extra_size]
        wide = _zip64_values(extra)
        full = next(wide) if full == 0xFFFFFFFF else full
        packed = next(wide) if packed == 0xFFFFFFFF else packed
        local = next(wide) if local == 0xFFFFFFFF else local
        at += 46 + name_size + extra_size + comment_size
        if method == 0:
            file.seek(local)
            header = file.read(30)
            members[name] = local + 30 + sum(struct.unpack_from("<HH", header, 26)), packed
    return members


def _zip64_values(extra: bytes) -> Iterator[int]:
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, at + 4)
        at += 4 + size


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group the records of each package, found by its index, into byte ranges."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, inner = fs.FileSystem.from_uri(path)
            with store.open_input_file(inner) as file:
                members = stored_members(file, file.size())
                start, _ = members[WARC_MEMBER]
                at, length = members[INDEX_MEMBER]
                file.seek(at)
                entries = [json.loads(line) for line in file.read(length).splitlines()]
            ranges: list[list[int]] = []
            for e in entries:
                if not ranges or ranges[-1][1] >= RANGE_BYTES:
                    ranges.append([start + e["offset"], 0])
                ranges[-1][1] += e["length"]
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(ranges), pa.string()), pa.array([r[0] for r in ranges], pa.int64()),
                                              pa.array([r[1] for r in ranges], pa.int64())], names=["path", "start", "length"])


def parse_record(record: bytes) -> dict:
    """The fields of one decompressed record; a revisit's payload is null."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = fields["WARC-Record-ID"][len("<urn:page:"): -1]
    response = fields["WARC-Type"] == "response"
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if response and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"record of page {page} is damaged")
    return {"page_id": int(page) if page else None, "url": fields.get("WARC-Target-URI"), "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": None if response else int(fields["WARC-Refers-To"][len("<urn:page:"): -1]),
            "payload": payload if response else None}


def decompressed(data: bytes, step: int = 1 << 16) -> Iterator[bytes]:
    """The separately compressed records in ``data``, fed in small steps."""
    view, at = memoryview(data), 0
    while at < len(view):
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            if at >= len(view):
                raise ValueError("a record is cut off")
            parts.append(unpacker.decompress(view[at: at + step]))
            at += step
        at = min(at, len(view)) - len(unpacker.unused_data)
        yield b"".join(parts)


RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def read_packages(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the packages whose ``path`` is given, read range by range."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, inner = fs.FileSystem.from_uri(path)
                with store.open_input_file(inner) as file:
                    file.seek(start)
                    data = file.read(length)
                rows = [parse_record(record) for record in decompressed(data)]
                if not payloads:
                    rows = [row | {"payload": None} for row in rows]
                yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)

    ranges = packages.select("path").mapInArrow(_ranges, "path string, start long, length long")
    # The rows are tiny but stand for megabytes each, so their number of tasks is fixed.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "start").mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in packages, then read every record back."""
    packages = write_packages(spark.read.parquet(f"{data_dir}/pages.parquet"), new_state_dir(spark, "web_archives"))
    return read_packages(packages, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
