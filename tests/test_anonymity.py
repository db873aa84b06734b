"""Coarsened releases: each row shares what it shows with enough others. Rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from sales_refinery import jobs
from sales_refinery.plans.anonymity import k_anonymous
from sales_refinery.plans.release import keyless_rows
from sales_refinery.sources import catalog
from sales_refinery.sources.tables import load_rules
from tests.helpers import tables_dir


def shown(row, level):
    """What a row (date, alias, region, category, reason) shows at a level."""
    date, alias, region, category, reason = row
    month, year = (date and date.replace(day=1)), (date and date.replace(day=1, month=1))
    return [
        (date, alias, region, category, reason),
        (month, alias, region, category, reason),
        (month, None, region, category, reason),
        (year, None, None, category, None),
        (None,) * 5,
    ][level - 1]


def coarsened(rows, k):
    out, left = Counter(), list(rows)
    for level in range(1, 6):
        sizes = Counter(shown(r[:5], level) for r in left)
        out.update((level, *shown(r[:5], level), *r[5:]) for r in left if sizes[shown(r[:5], level)] >= k)
        left = [r for r in left if sizes[shown(r[:5], level)] < k]
    return out


COLUMNS = ["sale_date", "store_alias", "region", "category", "cancel_reason", "revenue", "discount", "net_revenue"]


def test_stored_rows_match_a_plain_version(spark):
    folder = tables_dir("odd")
    rows = keyless_rows(jobs.order_totals_job(spark, folder), load_rules(spark, folder))
    got = Counter(tuple(r) for r in jobs.release_privacy_groups(spark, folder).collect())
    assert got == coarsened([tuple(r) for r in rows.select(*COLUMNS).collect()], 10)
    seen = Counter()
    for row, n in got.items():
        seen[row[:6]] += n
    assert min(seen.values()) >= 10
    assert not {"store_key", "order_key"} & set(catalog.read_layer(spark, "sales_public_grouped").columns)


def test_every_level_and_withheld_rows(spark):
    d = dt.date
    rows = [(d(2024, 1, 5), "A", "BA", "x", "r")] * 3 + [(d(2024, 1, i), "B", "BA", "x", "r") for i in (1, 2, 3)]
    rows += [(d(2024, 1, 9), a, None, "x", "r") for a in "CDE"] + [(d(2024, m, 9), "F", str(m), "y", None) for m in (2, 3, 4)]
    rows += [(None, "G", None, "z", None), (d(2023, 1, 1), "H", "BA", None, "r")]
    schema = "sale_date date, store_alias string, region string, category string, cancel_reason string, " \
             "revenue decimal(20,2), discount decimal(20,2), net_revenue decimal(21,2)"
    df = spark.createDataFrame([(*r, None, None, None) for r in rows], schema)
    got = Counter(tuple(r) for r in k_anonymous(df, 3).collect())
    assert got == coarsened([(*r, None, None, None) for r in rows], 3)
    assert {r[0] for r in got} == {1, 2, 3, 4} and sum(got.values()) == len(rows) - 2
    assert {r.level for r in k_anonymous(df, 14).collect()} == {5}
    assert k_anonymous(df.limit(0), 3).collect() == []
