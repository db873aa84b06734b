"""Approximate aggregates and sampling for cheap figures over the whole history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_refinery.operators.reports import month_of

# Low 53 bits of a 64-bit hash: a uniform draw in [0, 1) with double precision.
_MASK = (1 << 53) - 1


def approx_distinct_orders(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct order ids per store id and month (HyperLogLog++, relative SD ``rsd``).

    Each task keeps one fixed-size sketch per group and the sketches merge after the shuffle,
    so memory does not grow with the number of orders.
    """
    rows = silver.where(
        F.col("store_id").isNotNull() & F.col("sale_date").isNotNull() & F.col("order_id").isNotNull()
    )
    return (
        rows.withColumn("month", month_of("sale_date"))
        .groupBy("store_id", "month")
        .agg(F.approx_count_distinct("order_id", rsd).alias("orders_estimate"))
    )


def approx_revenue_quantiles(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Row count and approximate median and 90th percentile of order revenue per region.

    ``percentile_approx`` returns values present in the data with a rank error of at most
    1/``accuracy`` of the group's size.
    """
    rows = gold.where(F.col("revenue").isNotNull())
    q = F.percentile_approx("revenue", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("region")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "region",
            "rows",
            F.col("_q")[0].cast("decimal(20,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(20,2)").alias("p90"),
        )
    )


def stratified_sample(
    df: DataFrame, stratum: str, fraction: float | dict[str, float], seed: int = 7, default: float = 0.0
) -> DataFrame:
    """Bernoulli sample drawing ``fraction`` of the rows within each stratum.

    ``fraction`` is one rate for every stratum or a rate per stratum value (``default`` for the
    others). Each row is kept or dropped on its own, so no stratum is ever gathered in one task.
    The draw is a seeded hash of the row's values rather than a random number, so a task that
    is retried after a lost executor keeps exactly the same rows; identical rows are drawn
    together, and every row is still kept with its stratum's rate.
    """
    if isinstance(fraction, dict):
        rates = F.create_map(*[x for k, v in fraction.items() for x in (F.lit(k), F.lit(float(v)))])
        rate: Column = F.coalesce(rates[F.col(stratum)], F.lit(float(default)))
    else:
        rate = F.lit(float(fraction))
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]).bitwiseAND(F.lit(_MASK)) / F.lit(float(_MASK + 1))
    return df.where(draw < rate)
