"""Vector searches against brute force over small tables made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sales_refinery.llm import exact_topk, neighbours, queries, vectors

SCHEMA = "vec_id long, embedding array<float>, score string, rank int"


def table(spark, seed, n, dims=8):
    draw = np.random.default_rng(seed)
    rows = [(i, v.tolist(), "x", 0) for i, v in enumerate(draw.normal(0, 0.3, (n, dims)).astype(np.float32))]
    rows += [(n, rows[0][1], "x", 0), (n + 1, rows[0][1], "x", 0)]  # copies of one vector tie
    nan, inf = float("nan"), float("inf")
    rows += [(n + i, v, None, None) for i, v in enumerate([None, [], [None] * dims, [nan] * dims, [inf] * dims], 2)]
    rows += [(None, rows[1][1], "x", 0), (n + 9, [0.0] * dims, "x", 0)]
    return rows


def brute_force(rows, step, k, scale=None, zero=True):
    usable = {i: np.array(v, dtype=float) for i, v, *_ in rows if i is not None and v and None not in v and np.isfinite(v).all()}
    if scale:
        usable = {i: np.floor(v * scale).astype(int) for i, v in usable.items()}
    if not zero:
        usable = {i: v for i, v in usable.items() if v.any()}
    out = {}
    for q in (i for i in usable if i % step == 0):
        scores = sorted((-(usable[q] * v).sum(), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        out[q] = [(r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return {q: v for q, v in out.items() if v}


def grouped(result):
    out = {}
    for r in sorted(result.collect()):
        out.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return out


@pytest.mark.parametrize("n", [0, 3, 400])
def test_exact_products_match_brute_force(spark, n, monkeypatch):
    monkeypatch.setattr(exact_topk, "CANDIDATE_ROWS", 64)
    rows = table(spark, 1, n) if n else []
    rows += [(1_000, [0.5, -0.25], "x", 0), (1_001, [0.25, 0.5], "x", 0)]  # vectors of another length
    result = exact_topk.top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert result.columns == ["query_id", "rank", "vec_id", "score"]
    assert grouped(result) == brute_force(rows, 5, 5, scale=256)


def test_reading_stops_early_and_keeps_every_winner():
    draw = np.random.default_rng(3)
    candidates = np.floor(256 * draw.dirichlet(np.full(8, 0.2), 2_000))
    own = np.zeros((20, 2_000), dtype=bool)
    possible = exact_topk.bounded_candidates(candidates[:20], candidates, own, 5)
    products = candidates[:20] @ candidates.T
    assert possible.mean() < 0.2
    assert all(possible[i, np.argsort(-products[i], kind="stable")[:5]].all() for i in range(20))


def test_every_part_probed_is_brute_force(spark):
    rows = table(spark, 2, 300)
    result = neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, 7, 6, 6)
    found, expected = grouped(result), brute_force(rows, 5, 7, zero=False)
    assert {q: [x[:2] for x in v] for q, v in found.items()} == {q: [x[:2] for x in v] for q, v in expected.items()}
    assert all(np.allclose([x[2] for x in found[q]], [x[2] for x in expected[q]], atol=1e-12) for q in found)


def test_small_and_empty_tables_are_searched_whole(spark):
    for rows in ([], table(spark, 4, 4)):
        result = neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 2 == 0, 3)
        expected = brute_force(rows, 2, 3, zero=False)
        assert {q: [x[1] for x in v] for q, v in grouped(result).items()} == {q: [x[1] for x in v] for q, v in expected.items()}


def test_recall_on_stored_vectors(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = {(r.query_id, r.vec_id) for r in queries.nearest_vectors(spark, folder).collect()}
    rows = vectors.usable_vectors(queries.read_table(spark, folder, "embeddings")).collect()
    expected = {(q, i) for q, best in brute_force([(r.vec_id, list(r.embedding)) for r in rows], 20, 20).items() for _, i, _ in best}
    assert len(found) == len(expected)
    assert len(found & expected) >= 0.9 * len(expected)
