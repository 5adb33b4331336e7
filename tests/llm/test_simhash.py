"""Fingerprints and groups against their definition, with every pair compared."""

from __future__ import annotations

import random
import re

import xxhash

from cohortly.llm.simhash import covering_masks, near_duplicates, one_per_group


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_all_pairs(spark):
    dice = random.Random(2)
    words = [f"Word{i}É" for i in range(300)]
    texts = [None, "", "  \n", "one two", "ONE  two", "x " * 5000]
    for _ in range(60):
        base = dice.choices(words, k=200)
        texts.append(" ".join(base))
        for _ in range(dice.choice([0, 1, 3])):
            changed = list(base)
            changed[dice.randrange(200)] = "other"
            texts.append("\t".join(changed))
    prints = [plain_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", root[i]) for i in range(len(texts))}
    assert {r["doc_id"] for r in one_per_group(docs).collect()} == set(root)
    assert near_duplicates(docs.where("false")).count() == 0


def test_rows_without_an_id_link_others(spark):
    dice = random.Random(3)
    words = [f"word{i}" for i in dice.choices(range(300), k=400)]
    # Change word after word until the ends are too far apart to be linked but through the texts between them.
    chain = [" ".join(words)]
    while (plain_fingerprint(chain[0]) ^ plain_fingerprint(chain[-1])).bit_count() <= 4:
        words[10 * len(chain)] = "other"
        chain.append(" ".join(words))
    rows = [(7, chain[0]), *[(None, text) for text in chain[1:-1]], (3, chain[-1]), (None, "alone")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    alone = f"{plain_fingerprint('alone'):016x}"
    assert len(found) == len(rows)
    assert all(r["component_id"] == (None if r["fingerprint"] == alone else 3) for r in found)


def test_masks_cover_every_difference_within_the_radius():
    dice, masks = random.Random(1), covering_masks(4)
    for _ in range(5000):
        difference = sum(1 << b for b in dice.sample(range(64), 4))
        assert any(not difference & mask for mask in masks)
