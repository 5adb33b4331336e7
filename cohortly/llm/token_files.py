"""Token ids in compact files: frequency-ranked ids in a byte-aligned variable-length code.

A file holds the documents of one range of ids. Its header ranks the token ids
by frequency in that file, so the commonest 256 take one byte. Each document
is a block of control bytes, two bits per token telling its length of 1 to 4
bytes, and then the ranks themselves, little-endian. Control and data are
apart, so numpy decodes a block with one table lookup per control byte. An
index of offsets lets a reader fetch single documents.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortly.llm.storage import new_folder, store

END_ID = 2
FILE_TOKENS = 8_000_000
_REMEMBERED_WORDS = 700_000
_MAGIC = b"RANKIDS1"
_HEADER = struct.Struct("<8sqq")
_INDEX = np.dtype([("doc_id", "<i8"), ("known", "<i8"), ("tokens", "<i8"), ("offset", "<i8")])
_LENGTHS = np.array([[(byte >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for byte in range(256)], np.uint8)

_LATIN = "a-zA-ZÀ-ÖØ-öø-ÿ"
_PIECES = re.compile(f"([{_LATIN}]+)")
_PLAIN = re.compile(f"[!-&(-~{_LATIN}]+")


class WordEncoder(dict):
    """Token ids of texts, as bytes of little-endian 32-bit integers, remembering each word's ids.

    Tokenizers that drop white space encode a text word by word, so a word's
    ids can be reused wherever it stands. Letters and symbols of a word are
    encoded apart in the same way. Where a tokenizer turns out not to work so,
    whole texts are encoded instead.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        # Byte-level vocabularies write the other bytes as the characters from 256 on.
        self.letters = {b: 256 + i for i, b in enumerate(others)}
        probes = ("Any WORDS, here\n\nand  Ünder. (there)", "x9 a-b... é.É")
        self.by_word = all(self.encode(p.encode()) == self._whole(p) for p in probes)
        self.clear()

    by_word = True

    def encode(self, text: bytes) -> bytes:
        if not self.by_word:
            return self._whole(text.decode())
        if len(self) > _REMEMBERED_WORDS:
            self.clear()
        # Special tokens are written in lower case, so their look-alikes keep theirs.
        return b"".join(map(self.__getitem__, (text if b"<|" in text else text.lower()).split()))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        pieces = [p for p in _PIECES.split(text) if p]
        if "<|" in text or not _PLAIN.fullmatch(text):
            ids = self._whole(text)
        elif len(pieces) > 1:
            ids = b"".join(self[p.encode()] for p in pieces)
        elif _PIECES.fullmatch(text):
            mapped = text.lower().encode().decode("latin-1").translate(self.letters)
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(mapped)], "<u4").tobytes()
        else:
            ids = self._whole(text)
        self[word] = ids
        return ids


def pack(ranks: np.ndarray) -> bytes:
    """Control bytes, then the ranks in 1 to 4 bytes each."""
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = extra
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control.tobytes() + ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(block: bytes, count: int) -> np.ndarray:
    """The ranks that ``pack`` wrote."""
    controls = -(-count // 4)
    lengths = _LENGTHS[np.frombuffer(block, np.uint8, controls)].ravel()[:count]
    ranks = np.zeros((count, 4), np.uint8)
    ranks[np.arange(4) < lengths[:, None]] = np.frombuffer(block, np.uint8, int(lengths.sum()), controls)
    return ranks.view("<u4").ravel()


def write_file(path: str, documents: list[tuple[int | None, bytes]]) -> None:
    """One file of ``(doc_id, token ids as bytes)``."""
    counts = np.zeros(0, np.int64)
    for _, ids in documents:
        found = np.bincount(np.frombuffer(ids, "<u4"))
        if len(found) > len(counts):
            found, counts = counts, found
        counts[: len(found)] += found
    by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    rank = np.zeros(len(counts), "<u4")
    rank[by_rank] = np.arange(len(by_rank))
    blocks, index, offset = [], np.zeros(len(documents), _INDEX), _HEADER.size + by_rank.nbytes + len(documents) * _INDEX.itemsize
    for i, (doc_id, ids) in enumerate(documents):
        blocks.append(pack(rank[np.frombuffer(ids, "<u4")]))
        index[i] = (doc_id or 0, doc_id is not None, len(ids) // 4, offset)
        offset += len(blocks[-1])
    store_at, name = fs.FileSystem.from_uri(path)
    store_at.create_dir(str(Path(name).parent), recursive=True)
    with store_at.open_output_stream(name) as out:
        out.write(_HEADER.pack(_MAGIC, len(by_rank), len(documents)) + by_rank.tobytes() + index.tobytes())
        for block in blocks:
            out.write(block)


def read_file(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """``(doc_id, token ids)`` of each document in a file, in order."""
    source, name = fs.FileSystem.from_uri(path)
    with source.open_input_file(name) as file:
        magic, ranks, documents = _HEADER.unpack(file.read(_HEADER.size))
        if magic != _MAGIC:
            raise ValueError(f"not a token file: {path}")
        by_rank = np.frombuffer(file.read(4 * ranks), "<u4")
        index = np.frombuffer(file.read(documents * _INDEX.itemsize), _INDEX)
        ends = [*index["offset"][1:].tolist(), file.size()]
        for (doc_id, known, tokens, offset), end in zip(index.tolist(), ends):
            yield doc_id if known else None, by_rank[unpack(file.read(end - offset), tokens)]


def write_token_files(documents: DataFrame, tokenizer_file: str, end_id: int = END_ID, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode whole texts and write them in ascending doc_id order; returns the manifest of the files.

    Null text counts as empty, and ``end_id`` closes every document. Rows
    without an id come first; rows with equal ids are ordered by text. A file is closed
    once it holds ``file_tokens`` tokens, which bounds a task's memory.
    Every attempt of a task writes files of its own, and the manifest
    ``(task, part, path, tokens)`` names only those of attempts that counted.
    """
    folder = new_folder(documents.sparkSession, "token-files")
    tokenizer = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())
    closing = np.array([end_id], "<u4").tobytes()

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, part = _encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        waiting, tokens = [], 0
        for ids, texts in batches:
            for doc_id, text in zip(ids.to_pylist(), texts):
                waiting.append((doc_id, encoder.encode(text.as_py() or b"") + closing))
                tokens += len(waiting[-1][1]) // 4
                if tokens >= file_tokens:
                    yield close(task, part, waiting, tokens)
                    waiting, tokens, part = [], 0, part + 1
        if waiting:
            yield close(task, part, waiting, tokens)

    def close(task: int, part: int, waiting: list, tokens: int) -> pa.RecordBatch:
        path = f"{folder}/{task:06d}-{part:06d}-{uuid.uuid4().hex}.ids"
        write_file(path, waiting)
        return pa.RecordBatch.from_pylist([{"task": task, "part": part, "path": path, "tokens": tokens}])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return store(ordered.mapInArrow(written, "task long, part long, path string, tokens long"), "token-manifest")


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    # Python workers outlive their tasks, and so do the words they remember.
    return WordEncoder(tokenizer_json)


def _read_documents(manifest: DataFrame, schema: str, value) -> DataFrame:
    earlier = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths, starts in batches:
            for path, start in zip(paths.to_pylist(), starts.to_pylist()):
                rows = []
                for doc_id, ids in read_file(path):
                    rows.append((doc_id, start, len(ids), value(ids)))
                    start += len(ids)
                    if len(rows) == 1000:
                        yield batch(rows)
                        rows = []
                yield batch(rows)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, types)], names)

    names = [part.split()[0] for part in schema.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64() if schema.endswith("long") else pa.list_(pa.int64())]
    return files.repartition(max(1, manifest.count())).mapInArrow(read, schema)


def read_tokens(manifest: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` from written files; ``start`` counts the tokens of all earlier documents."""
    return _read_documents(manifest, "doc_id long, start long, n_tokens long, ids array<long>", lambda ids: ids.astype(np.int64))


def read_checksums(manifest: DataFrame) -> DataFrame:
    """As ``read_tokens``, but with the CRC-32 of each document's ids as little-endian 32-bit integers."""
    return _read_documents(manifest, "doc_id long, start long, n_tokens long, ids_crc32 long", lambda ids: zlib.crc32(ids.tobytes()))
