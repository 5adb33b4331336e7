"""Fill-in-the-middle texts against cutting and joining plain strings; the texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from cohortly.llm.fill_middle import decompressed, fill_middle, fill_middle_digests, read_bytes, rearrange, restore, to_frames


def cut(doc_id: int | None, text: str, rate: int = 100) -> tuple:
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    first, last = sorted(x % (len(lines) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    prefix, middle, suffix = "".join(lines[:first]), "".join(lines[first:last]), "".join(lines[last:])
    form = "spm" if h[3] % 100 < 50 else "psm"
    output = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), form, len(prefix), len(middle), output


def made_texts() -> dict[int, str]:
    dice = random.Random(5)
    pieces = ["word ", "\n", "\n\n", "é", "日本", "🎈", "<", "<P", "P>", "\r", " ", "x" * 50]
    texts = ["", "\n", "one line", "with a <M> marker\nand more", "long line " * 30_000, "short\n" * 60_000 + "end"]
    return dict(enumerate(texts + ["".join(dice.choices(pieces, k=dice.randrange(1, 200))) for _ in range(300)]))


def test_texts_and_digests(spark):
    texts = made_texts()
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("form", F.lit("old"))
    for rate in (100, 30):
        found = fill_middle(table, rate=rate).withColumn("text", decompressed("frames")).drop("frames")
        assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"]
        assert {r[0]: tuple(r)[1:] for r in found.collect()} == {i: cut(i, t, rate) for i, t in texts.items()}
    for row in fill_middle_digests(table).collect():
        *counts, output = cut(row["doc_id"], texts[row["doc_id"]])
        assert list(row)[1:5] == counts
        assert row["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert row["restored_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()


def test_frames_of_any_size():
    for text in list(made_texts().values())[:100]:
        data = text[:3000].encode()
        lines = len(re.findall(rb"[^\n]*\n|[^\n]+", data))
        for size in (1, 2, 7):
            frames = to_frames([data], size)
            assert b"".join(read_bytes(frames)) == data and b"".join(read_bytes(frames, 3, 11)) == data[3:11]
            assert not data or (frames[-1]["lines"], frames[-1]["chars"]) == (lines, len(data.decode()))
            for form in ("psm", "spm") if data and not re.search(b"<[PSM]>", data) else ():
                found = rearrange(frames, form, lines // 3, lines // 2)["frames"]
                for out in (found, to_frames(read_bytes(found), size)):
                    assert b"".join(restore(out, form)) == data


def test_odd_rows(spark):
    rows = [(None, "a\nb\nc"), (1, None), (2, "a\nb"), (2, "a\nb")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = fill_middle(table).withColumn("text", decompressed("frames")).drop("frames")
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr((i, *cut(i, t or ""))) for i, t in rows)
    assert fill_middle_digests(table.where("false")).count() == 0
