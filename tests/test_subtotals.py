"""Gold subtotals against plain sums over every combination of dimensions."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import pytest

from sales_refinery import jobs
from tests.helpers import assert_same_rows, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_gold(spark, scale):
    folder = tables_dir(scale)
    rows = defaultdict(list)
    for r in jobs.built_gold(spark, folder).collect():
        parts = (r.region, r.category, r.sale_date and r.sale_date.replace(day=1))
        for over in product((False, True), repeat=3):
            rows[tuple(None if o else p for p, o in zip(parts, over)), over].append(r)

    def total(held, column):
        amounts = [r[column] for r in held if r[column] is not None]
        return sum(amounts) if amounts else None

    expected = [
        (*parts, *over, len({(r.store_id, r.sale_date, r.order_id) for r in held}), *(total(held, c) for c in ("revenue", "discount", "net_revenue")))
        for (parts, over), held in rows.items()
    ]
    assert_same_rows(jobs.gold_subtotals(spark, folder).collect(), expected)
