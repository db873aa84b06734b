"""Answers from stored summaries against exact counts and ranks over gold."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from sales_refinery import jobs
from sales_refinery.plans import kpi_summaries
from sales_refinery.sources import catalog
from tests.helpers import tables_dir


def check(found, gold):
    months = defaultdict(list)
    for r in gold:
        if r["sale_date"]:
            months[r["region"], r["sale_date"].year * 12 + r["sale_date"].month - 1].append(r)
    assert {(r.region, r.month.year * 12 + r.month.month - 1, r.span_months) for r in found} == {(*k, n) for k in months for n in (1, 3, 12)}
    assert len(found) == 3 * len(months)
    close = 0
    for r in found:
        last = r.month.year * 12 + r.month.month - 1
        rows = [row for m in range(last - r.span_months + 1, last + 1) for row in months.get((r.region, m), ())]
        assert r.gold_rows == len(rows)
        orders = len({(row["store_id"], row["order_id"]) for row in rows})
        error = abs(r.orders_estimate - orders)
        close += error <= max(1, 0.05 * orders)
        assert error <= max(1, 0.15 * orders)
        revenues = sorted(row["revenue"] for row in rows if row["revenue"] is not None)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            if not revenues:
                assert value is None
                continue
            low, high = bisect_left(revenues, value) + 1, bisect_right(revenues, value)
            n, slack = len(revenues), max(1, 0.02 * len(revenues))
            assert low <= high and low - slack <= q * n <= high + slack
    assert close >= 0.95 * len(found)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_gold(spark, scale):
    folder = tables_dir(scale)
    found = jobs.kpi_sketch_rollup(spark, folder).collect()
    check(found, jobs.built_gold(spark, folder).collect())
    stored = catalog.read_layer(spark, "sales_daily_summaries")
    assert stored.count() == stored.select("region", "sale_date").distinct().count()


def test_missing_values_and_single_rows(spark):
    day = dt.date(2024, 3, 5)
    rows = [("A", day, 1, None, None), ("A", day, None, 1, None), ("A", dt.date(2023, 4, 1), 1, 1, Decimal("-2.50")), ("B", None, 1, 1, Decimal(1))]
    rows += [("C", day, 1, i, Decimal(i) / 100) for i in range(5_000)]
    gold = spark.createDataFrame(rows, "region string, sale_date date, store_id long, order_id long, revenue decimal(20,2)")
    found = kpi_summaries.trailing_months(kpi_summaries.daily_summaries(gold))
    check(found.collect(), gold.collect())
    assert kpi_summaries.trailing_months(kpi_summaries.daily_summaries(gold.where("region = 'B'"))).count() == 0
