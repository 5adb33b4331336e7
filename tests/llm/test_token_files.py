"""Token files against the tokenizer's own output: an exact round trip."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortly.llm.token_files import pack, read_checksums, read_tokens, unpack, write_token_files

TEXTS = ["Hello, World! it's 2026…", None, "", "ÉCOLE naïve 你好 😀 <|endoftext|> a<|b", "tabs\tand\x0blines\r\n", "word " * 9000, "x" * 5000]


def test_variable_length_code():
    ranks = np.array([0, 255, 256, 65_535, 65_536, 16_777_215, 16_777_216, 7, 8], "<u4")
    for n in range(len(ranks) + 1):
        assert unpack(pack(ranks[:n]), n).tolist() == ranks[:n].tolist()


def test_round_trip(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(7 - i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int")
    manifest = write_token_files(docs, file, file_tokens=5000)
    tokenizer, start = Tokenizer.from_file(file), 0
    found = {r["doc_id"]: r for r in read_tokens(manifest).collect()}
    sums = {r["doc_id"]: r["ids_crc32"] for r in read_checksums(manifest).collect()}
    assert len(found) == len(TEXTS)
    for doc_id, text in sorted((7 - i, t) for i, t in enumerate(TEXTS)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        row = found[doc_id]
        assert (row["start"], row["n_tokens"], row["ids"]) == (start, len(ids), ids)
        assert sums[doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert read_checksums(write_token_files(docs.where("false"), file)).count() == 0
