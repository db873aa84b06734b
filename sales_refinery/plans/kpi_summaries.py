"""Small stored summaries of gold that answer distinct orders and revenue quantiles for any range of dates.

Each region and sale date has one summary: its number of rows, a HyperLogLog sketch of its orders and a KLL
sketch of its revenues. Sketches merge, so a range is answered from its days' summaries without reading gold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 registers estimate distinct counts to about 1%; 800 kept values put a quantile's rank within about 0.5%.
ORDER_REGISTERS = 14
REVENUE_VALUES = 800


def daily_summaries(gold: DataFrame) -> DataFrame:
    """``region, sale_date, gold_rows, orders, revenues`` of the gold rows that have a sale date."""
    ids = ("store_id", "order_id")
    # A hash skips NULLs, so the key also says which part is missing.
    order = F.xxhash64(*ids, *(F.col(c).isNull() for c in ids))
    cents = (F.col("revenue") * 100).cast("bigint")
    return gold.where(F.col("sale_date").isNotNull()).groupBy("region", "sale_date").agg(
        F.count(F.lit(1)).alias("gold_rows"),
        F.hll_sketch_agg(order, ORDER_REGISTERS).alias("orders"),
        F.kll_sketch_agg_bigint(cents, REVENUE_VALUES).alias("revenues"),
    )


def _merged(summaries: DataFrame, *keys) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("gold_rows").alias("gold_rows"),
        F.hll_union_agg("orders").alias("orders"),
        F.kll_merge_agg_bigint("revenues", REVENUE_VALUES).alias("revenues"),
    )


def answer(summaries: DataFrame, *keys: str) -> DataFrame:
    """Rows, estimated distinct orders, median and 90th percentile of revenue for each group of summaries.

    Quantiles are revenues that occur, and NULL if every revenue is.
    """

    def quantile(q: float):
        cents = F.when(F.kll_sketch_get_n_bigint("revenues") > 0, F.kll_sketch_get_quantile_bigint("revenues", F.lit(q)))
        return (cents.cast("decimal(20,0)") / 100).cast("decimal(20,2)")

    return _merged(summaries, *keys).select(
        *keys,
        F.col("gold_rows").cast("bigint").alias("gold_rows"),
        F.hll_sketch_estimate("orders").alias("orders_estimate"),
        quantile(0.5).alias("p50"),
        quantile(0.9).alias("p90"),
    )


def trailing_months(summaries: DataFrame, spans: tuple[int, ...] = (1, 3, 12)) -> DataFrame:
    """Answers for each region and month that has rows, over that month and those before it, for each span."""
    months = _merged(summaries, "region", F.trunc("sale_date", "month").cast("date").alias("month"))
    ranges = F.array(*(F.struct(F.lit(n).alias("span_months"), F.lit(i).alias("later")) for n in spans for i in range(n)))
    reach = months.withColumn("_range", F.explode(ranges)).select(
        "region", F.add_months("month", F.col("_range.later")).alias("month"), "_range.span_months", "gold_rows", "orders", "revenues"
    )
    return answer(reach.join(months.select("region", "month"), ["region", "month"], "left_semi"), "region", "month", "span_months")
