"""SimHash fingerprints and their groups against plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from feedloom.llm.fingerprints import BKTrees, shard_masks, simhash_groups
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def fingerprint(text: str | None) -> int:
    words = WORD.findall((text or "").translate(CAPITALS))
    grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: dict[int, int], radius: int = 4) -> dict[int, int]:
    out = {}
    for start in sorted(values):
        new = [] if start in out else [start]
        while new:
            key = new.pop()
            out[key] = start
            new += [k for k in values if k not in out and k not in new and (values[k] ^ values[key]).bit_count() <= radius]
    return out


@pytest.mark.parametrize("tree", [4096, 3])
def test_groups_equal_comparing_all_pairs(spark, odd_docs, tree):
    rng = random.Random(8)
    page = prose(20, 300).split()
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    for i in range(100, 160):  # copies that drift apart word by word
        page[rng.randrange(len(page))] = f"edit{i}"
        texts[i] = " ".join(page).title() if i % 7 == 0 else "\n".join(page)
    texts |= {200: "Two words", 201: "two  words", 202: "\t", -3: prose(21, 50)}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, key int").repartition(4)
    values = {k: fingerprint(t) for k, t in texts.items()}
    expected = {k: (f"{values[k]:016x}", c) for k, c in components(values).items()}
    assert len(set(values.values())) > len(set(components(values).values())) > 10
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_groups(docs, tree=tree).collect()} == expected


def test_repeated_rows_empty_tables_and_rows_without_key(spark, odd_docs, no_docs):
    rows = simhash_groups(odd_docs.withColumn("value", odd_docs.doc_id)).collect()
    assert len(rows) == odd_docs.count()
    assert simhash_groups(no_docs).count() == 0
    assert simhash_groups(spark.createDataFrame([(None, "a b")], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("n", [10, 10**6, 10**9, 10**12])
def test_close_fingerprints_agree_under_a_mask(n):
    masks, rng = shard_masks(n), random.Random(n)
    for _ in range(300):
        apart = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not apart & m for m in masks)


def test_trees_find_every_close_value():
    rng = np.random.default_rng(3)
    values = np.unique(rng.integers(0, 2**11, 700).astype(np.uint64) * np.uint64(2**40 + 1))
    groups = np.sort(rng.integers(0, 3, len(values)))
    everything = np.arange(len(values))
    trees = BKTrees(values, groups, everything)
    found = set(zip(*(x.tolist() for x in trees.search(everything, trees.roots[groups], 4)), strict=True))
    close = (np.bitwise_count(values[:, None] ^ values[None, :]) <= 4) & (groups[:, None] == groups[None, :])
    assert found == set(zip(*(x.tolist() for x in np.nonzero(close)), strict=True))
