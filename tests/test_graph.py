"""Connected components against union-find on small graphs made up for the test."""

from __future__ import annotations

import random

import pytest

from sales_refinery.operators.graph import connected_components


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {x: find(x) for x in parent}


def chain(n):
    nodes = list(range(n))
    random.Random(1).shuffle(nodes)
    return list(zip(nodes, nodes[1:]))


@pytest.mark.parametrize(
    "pairs",
    [
        [],
        [(1, 2), (2, 1), (2, 3), (7, 7), (9, 8)],
        [(0, i) for i in range(1, 200)],
        [(i, i + 1) for i in range(300)],
        chain(300),
        [(random.Random(i).randrange(400), random.Random(-i - 1).randrange(400)) for i in range(300)],
    ],
)
def test_components_match_union_find(spark, pairs):
    edges = spark.createDataFrame([*pairs, (None, 1), (1, None)], "a long, b long")
    found = connected_components(edges).collect()
    assert len({r.node for r in found}) == len(found)
    expected = union_find([p for p in pairs if p[0] != p[1]])
    assert {r.node: r.component for r in found} == expected
