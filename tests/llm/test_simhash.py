"""SimHash groups against brute force on fingerprints and texts made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from sales_refinery.llm import queries, simhash
from tests.test_graph import union_find


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    counts = Counter(b for s in shingles for h in [xxhash.xxh64_intdigest(s, 42)] for b in range(64) if h >> b & 1)
    return sum(1 << b for b, n in counts.items() if 2 * n > len(shingles))


def linked(prints, radius=3):
    values = sorted(set(prints))
    return [(a, b) for i, a in enumerate(values) for b in values[i:] if (a ^ b).bit_count() <= radius]


def flipped(value, draw, n):
    for bit in draw.sample(range(64), n):
        value ^= 1 << bit
    return value


@pytest.mark.parametrize("radius", [2, 3])
def test_links_connect_exactly_the_near_fingerprints(spark, radius):
    draw = random.Random(radius)
    prints = {0, 1, (1 << 64) - 1, 7 << 61, 7, 7 << 20, 7 << 22}
    for _ in range(60):
        first = draw.getrandbits(64)
        prints |= {first, flipped(first, draw, draw.randint(1, 5)), flipped(first, draw, 3)}
    signed = [(int(np.uint64(p).view(np.int64)),) for p in prints]
    found = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"), radius).collect()
    found = [(int(np.int64(r.a).view(np.uint64)), int(np.int64(r.b).view(np.uint64))) for r in found]
    assert all((a ^ b).bit_count() <= radius for a, b in found)
    singles = [(p, p) for p in prints]
    assert union_find(found + singles) == union_find(linked(prints, radius) + singles)


def test_large_groups_are_split_without_losing_links(monkeypatch):
    draw = random.Random(5)
    prints = np.unique(np.array([flipped(0, draw, draw.randint(0, 5)) for _ in range(500)], dtype=np.uint64))
    expected = union_find([(a, b) for a, b in linked(prints.tolist()) if a != b])
    monkeypatch.setattr(simhash, "LARGE_GROUP", 50)
    found = simhash.spanning_links(np.zeros(len(prints), dtype=np.int64), prints, 3)
    assert union_find(found.tolist()) == expected


def test_groups_of_odd_documents(spark):
    long = " ".join(f"word{i}" for i in range(3_000))
    texts = [None, "", " \n\t", "One", "ONE", "one two", "a b", "a  B", "É é", "é É", long, long + " more", long, "a b c d"]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(None, "one", "x", 0), (20, "a b", "x", 0), (20, "a b", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component int")
    result = simhash.near_duplicates(docs)
    assert result.columns == ["doc_id", "fingerprint", "component_id"]
    check(result.collect(), [(r[0], r[1]) for r in rows])
    assert simhash.near_duplicates(docs.where("doc_id < 0")).count() == 0


def test_groups_of_stored_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = [(r.doc_id, r.text) for r in queries.read_table(spark, folder, "documents").collect()]
    check(queries.near_duplicate_groups(spark, folder).collect(), docs)


def check(found, docs):
    prints = [(i, fingerprint(t)) for i, t in docs]
    assert sorted(str((r.doc_id, r.fingerprint)) for r in found) == sorted(str((i, f"{p:016x}")) for i, p in prints)
    component = union_find(linked([p for _, p in prints]))
    smallest = {}
    for i, p in prints:
        if i is not None:
            smallest[component[p]] = min(i, smallest.get(component[p], i))
    assert {(r.doc_id, r.component_id) for r in found} == {(i, smallest.get(component[p])) for i, p in prints}
