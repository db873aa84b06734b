"""Rule lookups: match kinds, priorities, defaults, and that lookups never add rows.

Store names, aliases and ids below are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sales_refinery.operators import rules as R
from sales_refinery.schema import NO_CATEGORY, UNKNOWN_REGION
from tests.helpers import tables_dir

NBSP = "\u00a0"

ALIAS_RULES = [
    (10, "Lumar - Açai - Centro", "Nova - Açai - Centro", "exact"),
    (20, "lumar - salgados - porto", "Nova - Salgados - Porto", "folded"),
    (30, f"Lumar{NBSP}-{NBSP}Doces - Praia", "Nova - Doces - Praia", "normalized"),
    (40, "Lumar - Açai - Centro", "Nova - Açai - Centro (old)", "exact"),
    (5, "Lumar - Açai - Vila ", "Nova - Açai - Vila", "exact"),
    (50, "lumar - açai - vila", "Nova - Açai - Vila (folded)", "folded"),
    (60, "lumar - doces - praia", "Nova - Doces - Praia (folded)", "folded"),
]

# name -> (exact only, exact + folded, all kinds)
EXPECTED = {
    "Lumar - Açai - Centro": ("Nova - Açai - Centro",) * 3,
    " Lumar - Salgados - Porto ": (" Lumar - Salgados - Porto ", "Nova - Salgados - Porto", "Nova - Salgados - Porto"),
    "LUMAR - SALGADOS - PORTO": ("LUMAR - SALGADOS - PORTO", "Nova - Salgados - Porto", "Nova - Salgados - Porto"),
    "Lumar  -  Doces - Praia": ("Lumar  -  Doces - Praia", "Lumar  -  Doces - Praia", "Nova - Doces - Praia"),
    "lumar - doces - praia": ("lumar - doces - praia", "Nova - Doces - Praia (folded)", "Nova - Doces - Praia"),
    "Lumar - Açai - Vila ": ("Nova - Açai - Vila",) * 3,
    "Lumar - Açai - Vila": ("Lumar - Açai - Vila", "Nova - Açai - Vila (folded)", "Nova - Açai - Vila (folded)"),
    f"\tlumar - salgados - porto": (f"\tlumar - salgados - porto",) * 3,
    "Outra Loja": ("Outra Loja",) * 3,
}


@pytest.fixture()
def alias_rules(spark):
    return spark.createDataFrame(ALIAS_RULES, "priority int, source string, target string, match string")


@pytest.mark.parametrize(
    "kinds,column", [(("exact",), 0), (("exact", "folded"), 1), (R.MATCH_KINDS, 2)], ids=["exact", "folded", "all"]
)
def test_alias_match_kinds(spark, alias_rules, kinds, column):
    names = spark.createDataFrame([(n,) for n in EXPECTED], "store_name string")
    got = dict(R.with_alias(names, alias_rules, kinds=kinds).collect())
    assert got == {n: e[column] for n, e in EXPECTED.items()}


def test_alias_lookup_without_broadcast_matches(spark, alias_rules, monkeypatch):
    names = spark.createDataFrame([(n,) for n in EXPECTED] + [(None,)], "store_name string")
    small = sorted(R.with_alias(names, alias_rules).collect(), key=str)
    monkeypatch.setattr(R, "bounded_broadcast", lambda df, max_rows=0, bound_by=None: (df, False))
    large = sorted(R.with_alias(names, alias_rules).collect(), key=str)
    assert small == large


def test_lookups_never_multiply_rows(spark, alias_rules):
    rows = [(n, i % 3) for i, n in enumerate(list(EXPECTED) * 5)] + [(None, None)] * 3
    df = spark.createDataFrame(rows, "store_name string, store_id bigint")
    region = spark.createDataFrame([(1, 0, "BA"), (2, 0, "CE"), (3, 1, "PE")], "priority int, store_id bigint, region string")
    out = R.with_region(R.with_alias(df, alias_rules), region)
    assert out.count() == len(rows)
    labels = {r["store_id"]: r["region"] for r in out.collect()}
    assert labels == {0: "BA", 1: "PE", 2: UNKNOWN_REGION, None: UNKNOWN_REGION}


def test_category_first_keyword_by_priority(spark):
    rules = spark.createDataFrame([(2, "Salgados", "Salgados"), (1, "Açai", "Açai"), (3, "Doces", "Doces")], "priority int, keyword string, category string")
    aliases = ["Nova - Açai e Salgados", "Nova - Salgados", "Açaí bowl", "acai", "Doces e Açai", "Nada", None]
    df = spark.createDataFrame([(a,) for a in aliases], "store_alias string")
    got = dict(R.with_category(df, rules).collect())
    assert got == {
        "Nova - Açai e Salgados": "Açai",
        "Nova - Salgados": "Salgados",
        "Açaí bowl": NO_CATEGORY,
        "acai": NO_CATEGORY,
        "Doces e Açai": "Açai",
        "Nada": NO_CATEGORY,
        None: NO_CATEGORY,
    }


def test_category_substring_join_agrees_with_case(spark, monkeypatch):
    keywords = [(i, kw, f"C{i}") for i, kw in enumerate(["Açai", "Sal", "gados", "a", "Doces", " - ", "zz"])]
    rules = spark.createDataFrame(keywords, "priority int, keyword string, category string")
    aliases = ["Nova - Açai", "Salgados", "gados", "Doces", "xyz", "A", "", None]
    df = spark.createDataFrame([(a,) for a in aliases], "store_alias string")
    by_case = sorted(R.with_category(df, rules).collect(), key=str)
    monkeypatch.setattr(R, "MAX_CASE_KEYWORDS", 0)
    by_join = sorted(R.with_category(df, rules).collect(), key=str)
    assert by_case == by_join


def test_rule_conflicts(spark, alias_rules):
    region = spark.createDataFrame([(1, 7, "BA"), (2, 7, "CE"), (3, 8, "PE"), (4, 7, "SP")], "priority int, store_id bigint, region string")
    got = sorted(tuple(r) for r in R.rule_conflicts(alias_rules, region).collect())
    assert got == [
        ("alias", "Lumar - Açai - Centro", 40, "Nova - Açai - Centro (old)", "Nova - Açai - Centro"),
        ("region", "7", 2, "CE", "BA"),
        ("region", "7", 4, "SP", "BA"),
    ]


def test_inline_forms_agree_with_lookups(spark):
    folder = tables_dir("odd")
    alias_rows = spark.read.parquet(f"{folder}/alias_rules.parquet").orderBy("priority").collect()
    region_rows = spark.read.parquet(f"{folder}/region_rules.parquet").orderBy("priority").collect()
    names = spark.read.parquet(f"{folder}/export_rows.parquet").select("store_name").distinct()
    alias_rules = spark.read.parquet(f"{folder}/alias_rules.parquet")
    inline = names.select("store_name", R.recode_case(F.col("store_name"), [(r.source, r.target, r.match) for r in alias_rows]).alias("a"))
    joined = R.with_alias(names, alias_rules).withColumnRenamed("store_alias", "a")
    assert sorted(map(tuple, inline.collect()), key=repr) == sorted(map(tuple, joined.collect()), key=repr)

    groups = [(r.region, [r.store_id]) for r in region_rows]
    ids = spark.range(-1, 3_000_000, 9973).select(F.col("id").alias("store_id")).unionByName(
        spark.read.parquet(f"{folder}/region_rules.parquet").select("store_id")
    ).distinct()
    inline_r = ids.select("store_id", R.label_by_ids(F.col("store_id"), groups).alias("r"))
    joined_r = R.with_region(ids, spark.read.parquet(f"{folder}/region_rules.parquet")).withColumnRenamed("region", "r")
    assert sorted(map(tuple, inline_r.collect()), key=repr) == sorted(map(tuple, joined_r.collect()), key=repr)
