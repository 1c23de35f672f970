import base64
import hashlib
import io
import zipfile

import pyarrow as pa
from pyspark.sql import functions as F

from staffwise.llm import archives

PAGES = "page_id long, url string, html string, payload string"


def test_pages_come_back_from_the_packages(spark, scratch):
    # Made-up pages: repeated payloads, empty and missing ones, odd addresses.
    html = ["<p>a</p>", "<p>a</p>", None, "", "é" * 50_000, "<p>a</p>", "line\r\n\r\nWARC/1.1\r\n"]
    rows = [(i, None if i == 3 else f"http://x.example/{i} \n", h, "x") for i, h in enumerate(html)] + [(None, "u", "<p>a</p>", "x")]
    packages = archives.write_packages(spark.createDataFrame(rows, PAGES), scratch + "/packages")
    got = archives.read_packages(packages).collect()
    assert len(got) == len(rows)
    pages = {r.page_id: r for r in got}
    newest = {h or "": i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        data, r = (h or "").encode(), pages[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        if newest[h or ""] == i:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, data)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", newest[h or ""], None)
    assert pages[None].record_type == "response"


def test_several_packages_are_read_by_several_tasks(spark, scratch):
    rows = [(i, "u", f"<p>{i}</p>", "x") for i in range(64)]
    packages = archives.write_packages(spark.createDataFrame(rows, PAGES).repartition(8), scratch + "/many")
    read = archives.read_packages(packages)
    assert read.select("page_id", F.spark_partition_id().alias("task")).select("task").distinct().count() > min(2, packages.count() - 1)


def test_a_full_package_is_followed_by_another(spark, scratch):
    rows = [(i, "u", f"<p>{i}</p>", "x") for i in range(50)]
    packages = archives.write_packages(spark.createDataFrame(rows, PAGES).coalesce(1), scratch + "/full", package_bytes=1000)
    assert packages.count() > 1
    assert sorted(r.page_id for r in archives.read_packages(packages).collect()) == list(range(50))


def test_members_are_found_where_zipfile_puts_them():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_STORED) as package:
        package.writestr("small.txt", "small")
        with package.open("wide.bin", "w", force_zip64=True) as member:
            member.write(b"wide" * 100)
        package.writestr("packed.txt", "packed" * 50, zipfile.ZIP_DEFLATED)
        package.comment = b"a comment"
    data = buffer.getvalue()
    found = archives.stored_members(pa.BufferReader(data), len(data))
    assert {name: data[at: at + size] for name, (at, size) in found.items()} == {"small.txt": b"small", "wide.bin": b"wide" * 100}


def test_zip64_end_record_and_fields_are_followed():
    # A package laid out by hand whose plain fields are all full.
    import struct

    name, body = b"m", b"hello"
    local = struct.pack("<4s5H3I2H", b"PK\3\4", 45, 0, 0, 0, 0, 0, 5, 5, 1, 0) + name + body
    extra = struct.pack("<HH3Q", 1, 24, 5, 5, 0)
    entry = struct.pack("<4s6H3I5H2I", b"PK\1\2", 45, 45, 0, 0, 0, 0, 0, 2**32 - 1, 2**32 - 1, 1, len(extra), 0, 0, 0, 0, 2**32 - 1) + name + extra
    wide = struct.pack("<4sQ2H2I4Q", b"PK\6\6", 44, 45, 45, 0, 0, 1, 1, len(entry), len(local))
    place = struct.pack("<4sIQI", b"PK\6\7", 0, len(local) + len(entry), 1)
    end = struct.pack("<4s4H2IH", b"PK\5\6", 0, 0, 2**16 - 1, 2**16 - 1, 2**32 - 1, 2**32 - 1, 0)
    data = local + entry + wide + place + end
    (at, size), = archives.stored_members(pa.BufferReader(data), len(data)).values()
    assert data[at: at + size] == body


def test_an_empty_table_gives_no_records(spark, scratch):
    assert archives.read_packages(archives.write_packages(spark.createDataFrame([], PAGES), scratch + "/none")).collect() == []
