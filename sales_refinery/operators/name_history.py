"""From when to when each store carried which name, and sales joined to the name valid on their date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def store_days(silver: DataFrame) -> DataFrame:
    """Each store's rows, unnamed rows and revenue by sale date, with the name that most rows of the date carry.

    Ties go to the smallest name in byte order. Empty names count as missing; a date with no other has none.
    """
    rows = silver.where(F.col("store_id").isNotNull() & F.col("sale_date").isNotNull())
    by_name = rows.groupBy("store_id", "sale_date", "store_name").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("items_amount").alias("revenue")
    )
    named = F.coalesce(F.col("store_name") != "", F.lit(False))
    return by_name.groupBy("store_id", "sale_date").agg(
        F.min(F.when(named, F.struct((-F.col("rows")).alias("n"), "store_name")))["store_name"].alias("store_name"),
        F.sum("rows").alias("rows"),
        F.sum(F.when(named, 0).otherwise(F.col("rows"))).alias("unnamed_rows"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )


def name_periods(days: DataFrame) -> DataFrame:
    """``store_id, valid_from, valid_to, store_name``: periods without gap or overlap, the last one open.

    A period starts on the first date with another name than the last named date before.
    """
    store = W.partitionBy("store_id").orderBy("sale_date")
    renamed = ~F.lag("store_name").over(store).eqNullSafe(F.col("store_name"))
    starts = days.where(F.col("store_name").isNotNull()).withColumn("_renamed", renamed).where("_renamed")
    return starts.select(
        "store_id",
        F.col("sale_date").alias("valid_from"),
        F.date_sub(F.lead("sale_date").over(store), 1).alias("valid_to"),
        "store_name",
    )


def as_of(sales: DataFrame, periods: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """``sales`` with the period of their store that holds their date; rows before a store's first period drop out.

    A ``store_name`` of the sales gives way to the period's.
    """
    periods = periods.withColumnRenamed("store_id", "_store_id")
    valid = (F.col(date_col) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(date_col) <= F.col("valid_to")))
    return sales.drop("store_name").join(periods, (F.col("store_id") == F.col("_store_id")) & valid).drop("_store_id")


def sales_by_period(days: DataFrame, periods: DataFrame) -> DataFrame:
    """Each period with the rows, unnamed rows and revenue of its store on its dates."""
    return as_of(days, periods).groupBy("store_id", "valid_from", "valid_to", "store_name").agg(
        F.sum("rows").alias("rows"),
        F.sum("unnamed_rows").alias("unnamed_rows"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )
