"""Approximate aggregates, sampling and models checked against exact or held-out answers."""

from __future__ import annotations

import collections
import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from sales_refinery import jobs
from sales_refinery.operators import approx as A
from sales_refinery.operators import models as M
from sales_refinery.operators import rules as R
from tests.helpers import tables_dir


def test_approx_distinct_within_bounds(spark):
    folder = tables_dir("sf0.01")
    est = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_orders(spark, folder).collect()}
    silver = jobs.silver_of(spark, folder).where("store_id is not null and sale_date is not null and order_id is not null")
    exact = {
        (r[0], r[1]): r[2]
        for r in silver.groupBy("store_id", F.trunc("sale_date", "month")).agg(F.countDistinct("order_id")).collect()
    }
    assert est.keys() == exact.keys()
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_within_rank_error(spark):
    folder = tables_dir("sf0.01")
    got = {r["region"]: r for r in jobs.approx_revenue_quantiles(spark, folder).collect()}
    values = collections.defaultdict(list)
    for r in jobs.gold_of(spark, folder).where("revenue is not null").select("region", "revenue").collect():
        values[r[0]].append(r[1])
    assert got.keys() == values.keys()
    for region, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[region]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            value = got[region][col]
            assert value in vs
            lo, hi = vs.index(value) + 1, n - vs[::-1].index(value)
            target = q * n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else math.inf) <= 0.01 * n + 1


def test_stratified_sample_fractions(spark):
    df = spark.range(200_000).withColumn("g", F.when(F.col("id") % 10 == 0, "small").otherwise("big"))
    sample = A.stratified_sample(df, "g", {"small": 0.5, "big": 0.1}, seed=3)
    counts = dict(sample.groupBy("g").count().collect())
    assert abs(counts["small"] / 20_000 - 0.5) < 0.02
    assert abs(counts["big"] / 180_000 - 0.1) < 0.01
    assert sample.subtract(df).count() == 0


def test_category_model_held_out_accuracy(spark):
    folder = tables_dir("sf0.01")
    rules = jobs.load_rules(spark, folder)
    names = jobs._store_names(spark, folder)
    labelled = R.with_category(R.with_alias(names, rules["alias"]), rules["category"]).select("store_name", "category")
    mapped, _ = M.category_training_set(labelled)
    train, test = mapped.randomSplit([0.7, 0.3], seed=5)
    model = M.fit_category_model(train)
    scored = M.predict_category(model, test.select("store_name")).join(test, "store_name")
    total = scored.count()
    right = scored.where(F.col("predicted_category") == F.col("category")).count()
    assert total > 10 and right / total >= 0.9


def test_forecast_is_same_weekday_mean(spark):
    last = dt.date(2024, 3, 31)
    rows = []
    for d in range(60):
        day = last - dt.timedelta(days=d)
        rows.append(("A", day, Decimal(day.weekday() + 1)))
        if d % 2 == 0:
            rows.append(("B", day, Decimal("10.00")))
    rows.append(("A", last, None))
    gold = spark.createDataFrame(rows, "store_alias string, sale_date date, revenue decimal(20,2)")
    got = {(r[0], r[1]): r[2] for r in M.daily_revenue_forecast(gold, horizon=7, weeks=4).collect()}
    assert len(got) == 14
    for store in ("A", "B"):
        for h in range(1, 8):
            day = last + dt.timedelta(days=h)
            history = [
                r[2] or 0 for r in rows if r[0] == store and r[1] > last - dt.timedelta(days=28) and r[1].weekday() == day.weekday()
            ]
            assert got[(store, day)] == (sum(history, Decimal(0)) / 4).quantize(Decimal("0.01"))


def test_segments_cover_every_store(spark):
    folder = tables_dir("sf0.001")
    segments = jobs.store_segments(spark, folder)
    stores = jobs.gold_of(spark, folder).select("store_alias").distinct().count()
    rows = segments.collect()
    assert len(rows) == stores
    assert {r["segment"] for r in rows} <= set(range(4))
