"""Take corrected re-deliveries into gold while the raw history stays as it was loaded.

The history's rows and the corrections go through one grouping: a replaced row counts against its group's new
totals, a corrected one towards them. So old and new totals of every order group come from a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_refinery.plans.gold import brand_filter
from sales_refinery.plans.silver import to_silver
from sales_refinery.schema import GOLD_KEYS, ORDER_KEY
from sales_refinery.session import deal_out


def correcting_rows(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Raw rows that corrections take away (``sign`` -1) or bring (1), from lines compared with the history.

    A changed line that fits its header replaces all rows of its number by one, an added one brings a row,
    and a missing line takes its rows away. Lines that don't fit change nothing.
    """
    changed = F.col("fits") & (F.col("status") == "changed")
    gone = lines.where((F.col("status") == "missing") | changed).select("source_file", "line_no")
    brought = lines.where(changed | (F.col("fits") & (F.col("status") == "added"))).select("export.*", F.lit(1).alias("sign"))
    taken = history.join(gone, ["source_file", "line_no"], "left_semi").withColumn("sign", F.lit(-1))
    return taken.select(*brought.columns).unionByName(brought)


def _new_sum(amount: str) -> Column:
    """Sum after corrections: NULL if no row left has a value."""
    left = F.sum(F.when(F.col(amount).isNotNull(), F.col("sign")))
    return F.when(left > 0, F.sum(F.when(F.col("sign") < 0, -F.col(amount)).otherwise(F.col(amount))))


def _old_sum(amount: str) -> Column:
    return F.sum(F.when(F.col("loaded"), F.col(amount)))


def corrected_totals(history: DataFrame, corrections: DataFrame) -> DataFrame:
    """Rows, revenue and discount of each of the brand's order groups before and after ``corrections``.

    A side without the group has 0 rows and NULL sums.
    """
    loaded = to_silver(history).withColumns({"sign": F.lit(1), "loaded": F.lit(True)})
    rows = brand_filter(loaded.unionByName(to_silver(corrections, carry=("sign",)).withColumn("loaded", F.lit(False))))
    return deal_out(rows, ORDER_KEY).groupBy(*GOLD_KEYS).agg(
        F.count_if("loaded").alias("old_rows"),
        F.sum("sign").alias("new_rows"),
        _old_sum("items_amount").alias("old_revenue"),
        _new_sum("items_amount").alias("new_revenue"),
        _old_sum("store_incentive").alias("old_discount"),
        _new_sum("store_incentive").alias("new_discount"),
    )


def changed_groups(totals: DataFrame) -> DataFrame:
    """Groups whose rows, revenue or discount differ between both sides."""
    alike = [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in ("rows", "revenue", "discount")]
    return totals.where(~(alike[0] & alike[1] & alike[2]))


def new_order_totals(totals: DataFrame) -> DataFrame:
    """Order groups as they stand after the corrections, ready to be labelled."""
    left = totals.where("new_rows > 0")
    return left.select(*GOLD_KEYS, F.col("new_revenue").alias("revenue"), F.col("new_discount").alias("discount"))
