"""Order-group totals at the gold grain and the measures derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_refinery.schema import GOLD_KEYS, ORDER_KEY
from sales_refinery.session import deal_out


def order_totals(brand_silver: DataFrame, keys: list[str] = GOLD_KEYS) -> DataFrame:
    """One row per order group: revenue and discount sums and the group's row count.

    Groups use the raw, untrimmed labels; NULL keys form their own group. Sums skip NULLs
    and are NULL when every value is NULL; repeated rows add each time.

    Few rows share a group, so adding up before the shuffle would only fill memory with nearly every row
    of a scan task. Rows are dealt out by order first, and reports per order need no further shuffle.
    The number of tasks grows with the input, so no task's groups outgrow its memory.
    """
    dealt = deal_out(brand_silver, [k for k in ORDER_KEY if k in keys] or keys)
    return dealt.groupBy(*keys).agg(
        F.sum("items_amount").alias("revenue"),
        F.sum("store_incentive").alias("discount"),
        F.count(F.lit(1)).alias("rows"),
    )


def with_net_revenue(totals: DataFrame) -> DataFrame:
    """Add ``net_revenue = revenue - discount`` (NULL if either is NULL; may be negative)."""
    return totals.withColumn("net_revenue", F.col("revenue") - F.col("discount"))
