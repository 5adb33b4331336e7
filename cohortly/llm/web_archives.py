"""Web archives packed as ZIP files: written by Spark tasks, read by ranges without unpacking.

Each ZIP file stores a WARC file, in which every record is compressed on its
own, and an index of the records' places. A reader parses the central
directory at the end of the file (with its 64-bit fields for large archives),
finds where the members' bytes lie, and fetches just the records it needs.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from pathlib import PurePosixPath
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortly.llm.storage import new_folder, store

ARCHIVE_BYTES = 256 << 20
RANGE_BYTES = 4 << 20
RECORDS, INDEX = "archive/records.warc.gz", "indexes/records.txt"

_LONGEST_COMMENT = 65_535
_RECORD_ID = re.compile(r"<urn:page:(-?[0-9]+)>")
_FIELDS = "page_id long, record_type string, refers_to long, url string, payload_digest string, payload binary"


def digest_of(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record: a response with its payload, or a revisit that names the response with the same one."""
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>",
        "WARC-Target-URI": None if url is None else quote(url, safe="/:?&=#%+,;@!$'()*[]~"),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        block += payload
    else:
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head["Content-Length"] = len(block)
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 5, mtime=0)


def parse_record(record: bytes) -> tuple:
    """The fields of a compressed record; a payload that does not match its digest is an error."""
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    page, refers = (_RECORD_ID.match(fields.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and digest_of(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    ids = page and int(page[1]), refers and int(refers[1])
    kept = payload if fields["WARC-Type"] == "response" else None
    return ids[0], fields["WARC-Type"], ids[1], fields.get("WARC-Target-URI"), digest, kept


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Name, place and size of each stored member, from the directory at the end of a ZIP file."""
    size = file.size()
    tail_at = max(0, size - _LONGEST_COMMENT - 22 - 20)
    tail = _read(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        length, start = struct.unpack_from("<QQ", _read(file, at, 56), 40)
    directory, at, members = _read(file, start, length), 0, {}
    while directory[at : at + 4] == b"PK\x01\x02":
        method, packed, full, name_size, extra_size, comment_size = struct.unpack_from("<10xH8xIIHHH", directory, at)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                # Only fields that overflow their 32 bits are repeated here, in this order.
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        if method == zipfile.ZIP_STORED:
            name_and_extra = struct.unpack("<HH", _read(file, header + 26, 4))
            members[name] = (header + 30 + sum(name_and_extra), packed)
        at += 46 + name_size + extra_size + comment_size
    return members


def _read(file: pa.NativeFile, at: int, size: int) -> bytes:
    return file.read_at(size, at)


def write_archives(pages: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record per row of ``pages(page_id, url, html)``; returns ``(path)`` of the archives.

    Of rows with equal payloads, that with the largest page_id is a response
    and the others revisit it; a row that repeats that id too, or whose group
    has no id, is a response as well. Null html counts as empty.
    """
    folder = new_folder(pages.sparkSession, "archives")
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    originals = store(rows.groupBy("digest").agg(F.max("page_id").alias("original")), "archive-originals")
    joined = rows.join(originals, "digest")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for first in rows:
            path = f"{folder}/{uuid.uuid4().hex}.zip"
            _write_archive(path, first, rows, archive_bytes)
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return store(joined.select("page_id", "url", "payload", refers_to).mapInArrow(written, "path string"), "archive-list")


def _write_archive(path: str, first: tuple, rows: Iterator[tuple], archive_bytes: int) -> None:
    files, name = fs.FileSystem.from_uri(path)
    files.create_dir(str(PurePosixPath(name).parent), recursive=True)
    with files.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as packed:
        sizes, total, row = [], 0, first
        with packed.open(RECORDS, "w", force_zip64=True) as member:
            while row:
                record = make_record(*row)
                member.write(record)
                sizes.append(len(record))
                total += len(record)
                row = next(rows, None) if total < archive_bytes else None
        packed.writestr(INDEX, "\n".join(map(str, sizes)))


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of ``archives(path)``: ids, type, url, digest and payload (null for revisits).

    One small row per range of neighbouring records is dealt out first, so a
    large archive is read by many tasks.
    """

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (paths,) in batches:
            for path in paths.to_pylist():
                files, name = fs.FileSystem.from_uri(path)
                with files.open_input_file(name) as file:
                    members = stored_members(file)
                    start, _ = members[RECORDS]
                    sizes = list(map(int, _read(file, *members[INDEX]).split()))
                found, waiting = [], []
                for size in sizes:
                    waiting.append(size)
                    if sum(waiting) >= range_bytes:
                        found.append({"path": path, "start": start, "sizes": waiting})
                        start, waiting = start + sum(waiting), []
                if waiting:
                    found.append({"path": path, "start": start, "sizes": waiting})
                yield pa.RecordBatch.from_pylist(found)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in batch.to_pylist():
                files, name = fs.FileSystem.from_uri(found["path"])
                with files.open_input_file(name) as file:
                    read, at, rows = _read(file, found["start"], sum(found["sizes"])), 0, []
                for size in found["sizes"]:
                    rows.append(parse_record(read[at : at + size]))
                    at += size
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = [field.split()[0] for field in _FIELDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    places = store(archives.select("path").mapInArrow(ranges, "path string, start long, sizes array<long>"), "archive-ranges")
    return places.repartition(max(1, places.count())).mapInArrow(records, _FIELDS)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` for each page, from archives written and read back."""
    fields = ["page_id", "payload_digest", "record_type", "refers_to"]
    read = read_archives(write_archives(pages)).select(*fields, F.length("payload").cast("long").alias("payload_bytes"))
    read = store(read, "archive-records")
    # A revisit has no payload of its own; its length is that of the response with the same digest.
    lengths = read.where("payload_bytes is not null").groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    lengths = store(lengths, "payload-lengths")
    return read.drop("payload_bytes").join(lengths, "payload_digest").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
