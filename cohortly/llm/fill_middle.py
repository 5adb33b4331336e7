"""Fill-in-the-middle texts: each text cut in three at line ends and rearranged, so that a model learns to fill gaps.

Texts are kept as independent compressed frames of bounded size, each with the
number of lines and characters up to its end. To cut a text, only the frames
that hold a cut are decompressed. A rearranged text is a list of pieces; its
frames stream out in the order of the pieces, so no second copy of a long text
is ever held.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortly.llm.storage import store

SEED = 7
RATE = 100
SUFFIX_FIRST = 50
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FRAME_BYTES = 1 << 16
FRAMES = "array<struct<lines: long, chars: long, bytes: long, data: binary>>"
_FRAMES = pa.list_(pa.struct([("lines", pa.int64()), ("chars", pa.int64()), ("bytes", pa.int64()), ("data", pa.binary())]))
_CONTINUED = bytes(range(0x80, 0xC0))
_compressor, _decompressor = zstandard.ZstdCompressor(6), zstandard.ZstdDecompressor()


def to_frames(chunks: Iterable[bytes], frame_bytes: int = FRAME_BYTES) -> list[dict]:
    """The text that ``chunks`` make up, as frames with the lines, characters and bytes up to each one's end."""
    frames, waiting, last = [], bytearray(), b"\n"
    lines = chars = size = 0

    def close(data: bytes) -> None:
        nonlocal lines, chars, size, last
        lines += data.count(b"\n")
        # Every byte but the continuing ones of UTF-8 begins a character.
        chars += len(data.translate(None, _CONTINUED))
        size, last = size + len(data), data[-1:]
        frames.append({"lines": lines, "chars": chars, "bytes": size, "data": _compressor.compress(data)})

    for chunk in chunks:
        waiting += chunk
        while len(waiting) > frame_bytes:
            close(bytes(waiting[:frame_bytes]))
            del waiting[:frame_bytes]
    if waiting:
        close(bytes(waiting))
    if last != b"\n":
        frames[-1]["lines"] += 1
    return frames


def read_bytes(frames: list[dict], start: int = 0, end: int | None = None) -> Iterator[bytes]:
    """The bytes from ``start`` to ``end``, frame by frame; frames outside are not decompressed."""
    size = frames[-1]["bytes"] if frames else 0
    end = size if end is None else min(end, size)
    at = bisect_right(frames, start, key=lambda f: f["bytes"])
    while start < end:
        begin = frames[at - 1]["bytes"] if at else 0
        data = _decompressor.decompress(frames[at]["data"])[start - begin : end - begin]
        yield data
        start, at = start + len(data), at + 1


def end_of_line(frames: list[dict], line: int) -> tuple[int, int]:
    """Bytes and characters up to the end of the given line, counted from 1; nothing for line 0."""
    if line == 0:
        return 0, 0
    at = bisect_left(frames, line, key=lambda f: f["lines"])
    before = frames[at - 1] if at else {"lines": 0, "chars": 0, "bytes": 0}
    data, place = _decompressor.decompress(frames[at]["data"]), 0
    for _ in range(line - before["lines"]):
        # The last line of a text may lack its end.
        place = data.find(b"\n", place) + 1 or len(data)
    return before["bytes"] + place, before["chars"] + len(data[:place].translate(None, _CONTINUED))


def rearrange(frames: list[dict], form: str, first: int, last: int) -> dict:
    """The text in its new form, with lines ``first + 1`` to ``last`` as its middle."""
    if form == "plain":
        return {"prefix_chars": None, "middle_chars": None, "frames": frames}
    (a, prefix_chars), (b, chars) = end_of_line(frames, first), end_of_line(frames, last)
    prefix = chain([PREFIX], read_bytes(frames, 0, a))
    suffix = chain([SUFFIX], read_bytes(frames, b))
    middle = chain([MIDDLE], read_bytes(frames, a, b))
    order = [prefix, suffix, middle] if form == "psm" else [suffix, prefix, middle]
    return {"prefix_chars": prefix_chars, "middle_chars": chars - prefix_chars, "frames": to_frames(chain(*order))}


def restore(frames: list[dict], form: str) -> Iterator[bytes]:
    """The original text, from its rearranged form."""
    if form == "plain":
        return read_bytes(frames)
    found, begin, tail = {}, 0, b""
    for data in read_bytes(frames):
        data = tail + data
        for marker in (PREFIX, SUFFIX, MIDDLE):
            if (at := data.find(marker)) >= 0:
                found[marker] = begin + at
        # A marker may lie across two frames.
        tail = data[-2:]
        begin += len(data) - len(tail)
    ends = sorted([*found.values(), frames[-1]["bytes"]])
    parts = [(found[m] + len(m), ends[ends.index(found[m]) + 1]) for m in (PREFIX, MIDDLE, SUFFIX)]
    return chain.from_iterable(read_bytes(frames, *part) for part in parts)


def _sha256(chunks: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for chunk in chunks:
        digest.update(chunk)
    return digest.hexdigest()


def compressed(text: str) -> Column:
    """A column of texts as frames; null gives none."""

    @F.arrow_udf(FRAMES)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([to_frames([t.as_py() or b""]) for t in texts], _FRAMES)

    return found(F.col(text).cast("binary"))


def decompressed(frames: str) -> Column:
    """A column of frames as texts."""

    @F.arrow_udf("string")
    def found(frames: pa.Array) -> pa.Array:
        return pa.array([b"".join(read_bytes(f.as_py())) for f in frames], pa.binary()).cast(pa.string())

    return found(frames)


def _rearranged(first: Column, last: Column) -> Column:
    @F.arrow_udf(f"prefix_chars long, middle_chars long, frames {FRAMES}")
    def found(*columns: pa.Array) -> pa.Array:
        rows = [rearrange(*(v.as_py() for v in row)) for row in zip(*columns)]
        return pa.array(rows, pa.struct([("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("frames", _FRAMES)]))

    return found("frames", "form", first, last)


def _digests() -> Column:
    @F.arrow_udf("output string, restored string")
    def found(frames: pa.Array, forms: pa.Array) -> pa.Array:
        rows = [(f.as_py(), form.as_py()) for f, form in zip(frames, forms)]
        found = [{"output": _sha256(read_bytes(f)), "restored": _sha256(restore(f, form))} for f, form in rows]
        return pa.array(found, pa.struct([("output", pa.string()), ("restored", pa.string())]))

    return found("frames", "form")


def fill_middle(documents: DataFrame, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``documents`` with ``frames``, the rearranged text, in place of ``text``; ``decompressed("frames")`` gives it whole.

    The two cuts, and whether and how a text is rearranged, depend only on
    ``seed`` and doc_id. Of 100 texts, ``rate`` are rearranged, and of 100 of
    these, ``suffix_first`` have the form ``spm``, suffix before prefix and
    middle; the others are ``psm``. Texts that are empty or null, or hold one
    of the three markers, stay ``plain``. ``n`` is the number of lines, and
    ``prefix_chars`` and ``middle_chars``, null for plain texts, say where the
    cuts were. Rows with a null doc_id are cut as if it were empty text.
    Repeated rows stay and are cut alike. An empty table gives an empty result.
    Existing columns of the added names are replaced.
    """
    added = ["n", "form", "prefix_chars", "middle_chars", "frames"]
    kept = documents.drop(*added, "text")
    marked = [F.contains("text", F.lit(m.decode())) for m in (PREFIX, SUFFIX, MIDDLE)]
    kept_as_is = F.coalesce(F.length("text") == 0, F.lit(True)) | marked[0] | marked[1] | marked[2]
    texts = documents.select(F.struct(*kept.columns).alias("row"), kept_as_is.alias("kept"), compressed("text").alias("frames"))
    texts = store(texts, "text-frames")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row.doc_id").cast("string"), F.lit(""))), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    n = F.coalesce(F.try_element_at("frames", F.lit(-1))["lines"], F.lit(0))
    form = F.when(F.col("kept") | (h3 % 100 >= rate), "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm")
    cuts = texts.select("row", n.alias("n"), form.alias("form"), "frames", (h1 % (n + 1)).alias("one"), (h2 % (n + 1)).alias("other"))
    found = cuts.select("row", "n", "form", _rearranged(F.least("one", "other"), F.greatest("one", "other")).alias("found"))
    return found.select("row.*", "n", "form", "found.*")


def fill_middle_digests(documents: DataFrame) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256)``, the last from the text put together again."""
    found = store(fill_middle(documents.select("doc_id", "text")), "rearranged-texts")
    found = found.withColumn("digests", _digests())
    return found.select(
        *["doc_id", "n", "form", "prefix_chars", "middle_chars"],
        F.col("digests.output").alias("output_sha256"),
        F.col("digests.restored").alias("restored_sha256"),
    )
