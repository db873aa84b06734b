"""Source mixing: targets, quotas and the promises on what each document gives."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from sales_refinery.llm import mixing, queries


def expected_targets(sizes, most=3):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    targets, open_, left = {}, set(sizes), float(sum(sizes.values()))
    while True:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * unit > most * sizes[s]}
        if not full:
            return targets | {s: weights[s] * unit for s in open_}
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
        open_ -= full


def check(result, docs, near):
    rows = result.collect()
    assert len(rows) == len(docs)
    sizes, source = Counter(), {}
    for i, text, s in docs:
        sizes[s] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        source[i] = s
    targets, taken = expected_targets(sizes), Counter()
    for r in rows:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - targets[s]) <= near for s in sizes)


def test_stored_documents_meet_their_targets(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = [(r.doc_id, r.text, r.source) for r in queries.read_table(spark, folder, "documents").collect()]
    first = queries.source_mix(spark, folder)
    check(first, docs, near=64)
    assert sorted(first.collect()) == sorted(queries.source_mix(spark, folder).collect())


@pytest.mark.parametrize("shard_words", [500, 1_000_000])
def test_odd_sources_and_texts(spark, shard_words):
    docs = [(i, "w " * (i % 7), "big") for i in range(900)]
    docs += [(1_000 + i, "a\tb\x0bc d\ne " * 3, s) for i, s in enumerate(["", None, "é", "Z", "a", None, "tiny"])]
    docs += [(2_000, None, "big"), (2_001, "", "silent"), (2_002, "one", "tiny"), (None, "x y", "big")]
    table = spark.createDataFrame([(*d, 1, 2.0) for d in docs], "doc_id long, text string, source string, size int, target double")
    check(mixing.mix_sources(table, block_words=4, shard_words=shard_words), docs, near=16)
    assert mixing.mix_sources(table.where("doc_id < 0")).count() == 0
    assert {r.taken for r in mixing.mix_sources(table.where("doc_id in (2000, 2001)")).collect()} == {0}


def test_small_source_of_short_texts_in_a_large_corpus(spark):
    docs = [(i, "w " * 500, "big") for i in range(400)] + [(1_000 + i, "w " * 10, "small") for i in range(150)]
    mix = mixing.mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string"), shard_words=2_000)
    small = mix.where("doc_id >= 1000").selectExpr("sum(taken) taken", "max(target) target", "count_if(taken = 0) missed").first()
    assert abs(small.taken - small.target) <= 64 and small.missed <= 3


def test_apportionment_gives_seats_to_the_highest_quotients(spark):
    for weights, seats in (([53, 24, 23], 7), ([1, 1, 1, 97], 10), ([0, 5, 5], 3), ([600, 6, 6, 6, 6, 6, 6, 6, 6, 6], 20)):
        held = [0] * len(weights)
        for _ in range(seats):
            held[max(range(len(weights)), key=lambda i: (weights[i] / (2 * held[i] + 1), -i))] += 1
        claims = spark.createDataFrame([(i, float(w), seats) for i, w in enumerate(weights)], "id int, weight double, seats long")
        found = mixing.apportion(claims, [], "weight", "seats", ["id"]).orderBy("id").collect()
        assert [r.quota for r in found] == held


@pytest.mark.parametrize("large", [10, 500, 300_000])
def test_small_sources_get_their_share(spark, large):
    docs = [(i, "w " * 10, "b") for i in range(3)] + [(9, "w " * 10, "c")] + [(10 + i, "w " * (large // 10), "a") for i in range(10)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    check(mixing.mix_sources(table), docs, near=2 if large < 1_000 else 4)
    check(mixing.mix_sources(table.where("source != 'a'")), docs[:4], near=2)
