"""Store names over time and near-equal alias rules, against plain calculations over all rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from sales_refinery import jobs
from sales_refinery.operators import name_history, similar_names
from sales_refinery.sources import catalog
from sales_refinery.sources.tables import load
from tests.helpers import assert_same_rows, tables_dir


def normal(text):
    return re.sub("[ \xa0]+", " ", text.lower()).strip(" ")


def similarity(a, b):
    a, b = ({t[i : i + 3] for i in range(max(1, len(t) - 2))} for t in (normal(a), normal(b)))
    return len(a & b) / len(a | b)


def expected_rules(names, rules, least=0.8):
    found = ((name, *rule, similarity(name, rule[1])) for name in names for rule in rules)
    return [row for row in found if row[-1] >= least]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_names_near_rules(spark, scale):
    folder = tables_dir(scale)
    rules = [(r.priority, r.source, r.target) for r in load(spark, folder, "alias_rules").collect()]
    names = [r.value for r in jobs.unmapped_audit(spark, folder).where("kind = 'name'").collect()]
    assert_same_rows(jobs.fuzzy_alias_candidates(spark, folder).collect(), expected_rules(names, rules))


@pytest.mark.parametrize("least", [0.5, 0.8, 1.0])
def test_similar_rules_on_odd_names(spark, least):
    names = ["", "ab", "AB ", "Loja Um - Açai", "loja\xa0um  - açai", "Loja Uma - Açai", "aaaaaa", "漢字かなカナ", "Loja Dois - Acai"]
    rules = [(i, source, "x") for i, source in enumerate([*names, "a", "aaa", "Loja Um - Açaí", "Loja Um - Açai"])]
    found = similar_names.similar_rules(
        spark.createDataFrame([(n,) for n in names], "store_name string"),
        spark.createDataFrame(rules, "priority int, source string, target string"),
        least,
    )
    assert_same_rows(found.collect(), expected_rules(names, rules, least))


def expected_history(rows):
    """Periods of ``(store_id, sale_date, store_name, items_amount)`` rows."""
    stores = defaultdict(lambda: defaultdict(list))
    for store, day, name, amount in rows:
        if store is not None and day is not None:
            stores[store][day].append((name, amount))
    out = []
    for store, days in stores.items():
        periods = []
        for day in sorted(days):
            names = Counter(name for name, _ in days[day] if name)
            name = min(names, key=lambda n: (-names[n], n.encode()), default=None)
            if name and (not periods or periods[-1][2] != name):
                if periods:
                    periods[-1][1] = day - dt.timedelta(days=1)
                periods.append([day, None, name, []])
            if periods:
                periods[-1][3] += days[day]
        for start, end, name, held in periods:
            amounts = [a for _, a in held if a is not None]
            out.append((store, start, end, name, len(held), sum(not n for n, _ in held), sum(amounts) if amounts else None))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_name_history(spark, scale):
    folder = tables_dir(scale)
    rows = jobs.silver_of(spark, folder).select("store_id", "sale_date", "store_name", "items_amount").collect()
    assert_same_rows(jobs.store_label_history(spark, folder).collect(), expected_history(rows))
    periods = catalog.read_layer(spark, "sales_store_names")
    assert periods.columns == ["store_id", "valid_from", "valid_to", "store_name"]


def test_names_come_back_and_unnamed_days_belong_to_the_name_before(spark):
    day = [dt.date(2024, 1, n) for n in range(1, 9)]
    rows = [
        (1, day[0], None, 1), (1, day[1], "B", 2), (1, day[1], "A", 2), (1, day[2], "", None), (1, day[3], "A", 3),
        (1, day[4], "C", 4), (1, day[4], "C", 4), (1, day[4], "A", 5), (1, day[7], "A", 6), (2, day[0], "", 7), (None, day[0], "A", 8),
    ]
    silver = spark.createDataFrame(rows, "store_id long, sale_date date, store_name string, items_amount int")
    days = name_history.store_days(silver)
    periods = name_history.name_periods(days)
    assert_same_rows(name_history.sales_by_period(days, periods).collect(), expected_history(rows))
    assert [r.store_name for r in periods.orderBy("valid_from").collect()] == ["A", "C", "A"]
    named = name_history.as_of(silver, periods)
    assert named.count() == 8 and named.where("sale_date = '2024-01-03'").first().store_name == "A"
