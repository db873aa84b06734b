"""How much revenue is counted more than once, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sales_refinery.operators.history import content_digest
from sales_refinery.operators.reports import TOTAL, month_of
from sales_refinery.plans.gold import brand_filter
from sales_refinery.plans.silver import to_silver
from sales_refinery.session import deal_out


def distinct_contents(bronze: DataFrame) -> DataFrame:
    """Brand rows with one row per file and content of the twelve export columns.

    ``rows`` counts all raw rows with that content, ``lines`` their distinct line numbers; the load time is
    that of the first line. Contents are told apart by their SHA-256, so grouping moves no long texts, and
    rows are dealt out by it once for both groupings.
    """
    carried = ("source_file", "line_no", "loaded_at", "content")
    silver = brand_filter(to_silver(bronze.withColumn("content", content_digest()), carry=carried))
    kept = ["order_id", "store_id", "sale_date", "items_amount"]
    lines = deal_out(silver.select(*carried, *kept), ["source_file", "content"]).groupBy("source_file", "content", "line_no").agg(
        F.count(F.lit(1)).alias("rows"), F.min("loaded_at").alias("loaded_at"), *[F.any_value(c).alias(c) for c in kept]
    )
    return lines.groupBy("source_file", "content").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.min_by("loaded_at", "line_no").alias("loaded_at"),
        *[F.any_value(c).alias(c) for c in kept],
    )


def with_restated(contents: DataFrame) -> DataFrame:
    """Add ``restated``: whether a later file holds the same order (order id and store id, NULL as a value).

    Files are ordered by the row's load time, then by name. The order's latest row decides or, for rows of
    that same file, the latest row of another file. Rows without an order id belong to no order; they are
    spread over many groups in place of a single one.
    """
    contents = contents.withColumn("_spread", F.when(F.col("order_id").isNull(), F.col("content"))).drop("content")
    order = Window.partitionBy("order_id", "store_id", "_spread")
    version = F.struct("loaded_at", "source_file")
    latest = contents.withColumn("_latest", F.max(version).over(order))
    in_latest = F.col("source_file") == F.col("_latest.source_file")
    elsewhere = latest.withColumn("_elsewhere", F.max(F.when(~in_latest, version)).over(order))
    other = F.when(in_latest, F.col("_elsewhere")).otherwise(F.col("_latest"))
    restated = F.col("order_id").isNotNull() & F.coalesce(other > version, F.lit(False))
    return elsewhere.withColumn("restated", restated).drop("_latest", "_elsewhere", "_spread")


def overcount_bridge(bronze: DataFrame) -> DataFrame:
    """Brand rows and revenue per sale month and the first cause that makes a row count again.

    ``double_load``: copies of a line appended twice; ``repeated_line``: content an earlier line of the file
    has; ``restated``: orders that a later file holds again; ``counted``: all others. Over all causes a
    month's revenue is that of gold.
    """
    rows = with_restated(distinct_contents(bronze))
    causes = F.array(
        F.struct(F.lit("double_load").alias("cause"), (F.col("rows") - F.col("lines")).alias("rows")),
        F.struct(F.lit("repeated_line").alias("cause"), (F.col("lines") - 1).alias("rows")),
        F.struct(F.when(F.col("restated"), "restated").otherwise("counted").alias("cause"), F.lit(1).cast("long").alias("rows")),
    )
    parts = rows.select(month_of("sale_date").alias("sale_month"), "items_amount", F.inline(causes)).where("rows > 0")
    return parts.groupBy("sale_month", "cause").agg(
        F.sum("rows").alias("rows"), F.sum(F.col("items_amount") * F.col("rows")).cast(TOTAL).alias("revenue")
    )
