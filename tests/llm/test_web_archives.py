"""Archives: exact round trips, and the ZIP directory against Python's own reader and writer."""

from __future__ import annotations

import base64
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from cohortly.llm.web_archives import archive_round_trip, read_archives, stored_members, write_archives

PAGES = [
    (1, "http://a.example/", "<p>one</p>"),
    (2, "http://b.example/ü\r\nX: y", "<p>one</p>"),
    (3, None, None),
    (4, "", ""),
    (5, "http://c.example/", "é\r\n\r\nWARC/1.1\r\n" * 50_000),
    (6, "http://d.example/", "<p>one</p>"),
    (6, "http://d.example/", "<p>one</p>"),
    (None, None, "alone"),
]


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    found = sorted(map(tuple, archive_round_trip(pages).collect()), key=str)
    largest = {}
    for page_id, _, html in PAGES:
        largest[html or ""] = max(largest.get(html or "") or -1, -1 if page_id is None else page_id)
    wanted = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = page_id is None or page_id == largest[html or ""]
        wanted.append((page_id, len(payload), digest, "response" if first else "revisit", None if first else largest[html or ""]))
    assert found == sorted(wanted, key=str)


def test_small_archives_and_ranges_keep_payloads(spark):
    pages = spark.createDataFrame([(i, "u", f"page {i} " * i) for i in range(50)], "page_id long, url string, html string")
    archives = write_archives(pages.coalesce(1), archive_bytes=300)
    assert archives.count() > 3
    read = {r["page_id"]: bytes(r["payload"]).decode() for r in read_archives(archives, range_bytes=200).collect()}
    assert read == {i: f"page {i} " * i for i in range(50)}


def test_no_pages(spark):
    assert archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("limit", [None, 100])
def test_directory_with_and_without_64_bit_fields(monkeypatch, limit):
    if limit:
        # Makes the writer use 64-bit fields although the archive is small.
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as packed:
        packed.comment = b"made for the test"
        for name in ("a", "b/c", "d"):
            packed.writestr(name, name.encode() * 99)
        packed.writestr("packed", b"0" * 999, zipfile.ZIP_DEFLATED)
    members = stored_members(pa.BufferReader(out.getvalue()))
    assert set(members) == {"a", "b/c", "d"}
    for name, (at, size) in members.items():
        assert out.getvalue()[at : at + size] == name.encode() * 99
