"""Connected components of store ids and name spellings against a brute-force union-find.

The store names in the hand-written case are made up for the test.
"""

from __future__ import annotations

import collections

from sales_refinery.operators.clusters import id_name_components
from sales_refinery.plans.silver import to_silver
from sales_refinery.schema import BRONZE_SCHEMA
from sales_refinery.sources.tables import load_bronze
from tests.helpers import tables_dir


def _norm(name):
    return _collapse(name.lower().replace("\u00a0", " ")).strip(" ")


def _expected(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for sid, name in pairs:
        a, b = find(("id", sid)), find(("name", _norm(name)))
        if a != b:
            parent[a] = b
    members = collections.defaultdict(set)
    spellings = collections.defaultdict(set)
    for sid, name in pairs:
        members[find(("id", sid))].add(sid)
        spellings[find(("id", sid))].add(name)
    return {
        sid: (min(members[find(("id", sid))]), len(members[find(("id", sid))]), len(spellings[find(("id", sid))]))
        for sid, _ in pairs
    }


def _collapse(text):
    out = []
    for ch in text:
        if not (ch == " " and out and out[-1] == " "):
            out.append(ch)
    return "".join(out)


def test_chain_and_spellings(spark):
    rows = [
        ("1", "Loja A"), ("2", "loja a "), ("2", "Loja B"), ("3", "LOJA B"), ("4", "Loja C"),
        ("5", "Loja\u00a0 C"), ("6", "Outra"), ("7", None), (None, "Loja A"),
    ]
    bronze = spark.createDataFrame(
        [("f", i, oid, name, sid, "45292", "1", "1", "0", "0", None, None, None, None, None) for i, (sid, name) in enumerate(rows) for oid in ["1"]],
        BRONZE_SCHEMA,
    )
    got = {r["store_id"]: (r["cluster_id"], r["ids"], r["names"]) for r in id_name_components(to_silver(bronze)).collect()}
    assert got == {1: (1, 3, 4), 2: (1, 3, 4), 3: (1, 3, 4), 4: (4, 2, 2), 5: (4, 2, 2), 6: (6, 1, 1)}


def test_components_on_history(spark):
    silver = to_silver(load_bronze(spark, tables_dir("odd")))
    pairs = {
        (r["store_id"], r["store_name"])
        for r in silver.select("store_id", "store_name").distinct().collect()
        if r["store_id"] is not None and r["store_name"] is not None
    }
    expected = _expected(sorted(pairs, key=repr))
    got = {r["store_id"]: (r["cluster_id"], r["ids"], r["names"]) for r in id_name_components(silver).collect()}
    assert got == expected
