"""Jobs over the whole history move each row once and hold no scan task's rows in memory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from sales_refinery import jobs, session
from sales_refinery.operators.measures import order_totals, with_net_revenue
from sales_refinery.operators.overcount import overcount_bridge
from sales_refinery.plans.corrections import corrected_totals
from sales_refinery.plans.gold import brand_filter
from sales_refinery.plans.silver import to_silver
from sales_refinery.schema import ORDER_KEY
from sales_refinery.sources.tables import load, load_rules
from tests.helpers import tables_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def while_scanning(df) -> str:
    """The part of a plan below its uppermost shuffle."""
    return plan_of(df).split("Exchange hashpartitioning", 1)[1]


def test_subtotals_repeat_no_order(spark):
    assert "Expand" not in plan_of(jobs.gold_subtotals(spark, tables_dir("sf0.001")))


def test_rejects_are_written_without_a_sort(spark, monkeypatch):
    write, open_files = DataFrameWriter.parquet, []

    def parquet(self, path, *args, **kwargs):
        open_files.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    jobs.silver_rejects(spark, tables_dir("sf0.001"))
    assert open_files[0] == 2
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) == 0


def test_new_columns_are_counted_without_the_raw_table(spark):
    scans = [line for line in plan_of(jobs.schema_drift_takeup(spark, tables_dir("sf0.001"))).splitlines() if "export_rows" in line]
    assert scans and not any("order_no" in line for line in scans)


def test_overcount_needs_a_shuffle_by_content_order_and_month(spark):
    assert plan_of(overcount_bridge(load(spark, tables_dir("sf0.001"), "export_rows"))).count("Exchange") == 3


def test_corrected_totals_add_nothing_up_while_scanning(spark):
    history = load(spark, tables_dir("sf0.001"), "export_rows")
    totals = corrected_totals(history, history.limit(0).withColumn("sign", lit(1)))
    assert "Aggregate" not in while_scanning(totals)


def test_net_revenue_adds_nothing_up_while_scanning(spark):
    bronze = load(spark, tables_dir("sf0.001"), "export_rows")
    assert "Aggregate" not in while_scanning(with_net_revenue(order_totals(brand_filter(to_silver(bronze)))))


def test_net_revenue_deals_more_input_out_to_more_tasks(spark, monkeypatch):
    table = f"{tables_dir('sf0.001')}/export_rows.parquet"
    monkeypatch.setattr(session, "TASK_INPUT_BYTES", os.path.getsize(table) // 40)
    assert 40 <= jobs.net_revenue(spark, tables_dir("sf0.001")).rdd.getNumPartitions() <= 41


def test_orders_stay_together_after_their_totals(spark):
    totals = order_totals(brand_filter(to_silver(load(spark, tables_dir("sf0.001"), "export_rows"))))
    assert plan_of(totals.groupBy(*ORDER_KEY).count()).count("Exchange") == 1
