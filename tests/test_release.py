"""The public release: keys, hidden names and totals."""

from __future__ import annotations

import hashlib
import hmac
import json
from collections import Counter

from sales_refinery import jobs
from sales_refinery.operators.measures import order_totals
from sales_refinery.operators.rules import with_alias
from sales_refinery.plans.release import public_rows
from sales_refinery.sources.tables import load_rules
from tests.helpers import tables_dir

SECRET = b"made up for the test"


def digest(**values):
    message = json.dumps(values, separators=(",", ":")).encode()
    return hmac.new(SECRET, message, hashlib.sha256).hexdigest()


def test_release_hides_ids_and_keeps_figures(spark):
    folder = tables_dir("odd")
    released = jobs.public_sales_release(spark, folder, SECRET).collect()
    totals = order_totals(jobs.brand_rows(spark, folder))
    groups = with_alias(totals, load_rules(spark, folder)["alias"], matched_col="aliased").collect()
    expected = Counter(
        (
            None if g.order_id is None else digest(store_id=g.store_id, order_id=g.order_id),
            None if g.store_id is None else digest(store_id=g.store_id),
            g.store_alias if g.aliased else None,
            g.revenue,
            g.cancel_reason.split(";")[0].strip(" "),
        )
        for g in groups
    )
    assert Counter((r.order_key, r.store_key, r.store_alias, r.revenue, r.cancel_reason) for r in released) == expected


def test_plans_do_not_show_the_secret(spark):
    folder = tables_dir("odd")
    released = public_rows(order_totals(jobs.brand_rows(spark, folder)), load_rules(spark, folder), SECRET)
    assert released.where("order_key is not null").count() > 0
    shown = released._jdf.queryExecution().toString().lower()
    for pad in (0, 0x36, 0x5C):
        key = bytes(b ^ pad for b in SECRET)
        for form in (key.decode("latin-1"), key.hex(), ", ".join(map(str, key)), " ".join(f"{b:02x}" for b in key)):
            assert form.lower()[:20] not in shown
