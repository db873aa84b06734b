"""Report tables built from gold or silver rows.

Distinct counts are computed in two aggregation stages (first at the counted entity's
grain, then at the report's grain), which lets Spark combine partial results before each
shuffle and keeps NULL key parts as values. Shares of a whole use a scalar subquery for the
total instead of a global window, so no single task ever sees every row.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sales_refinery.functions.text import leading_reason, trim_spaces
from sales_refinery.schema import NO_PAYMENT, NOT_CANCELLED, ORDER_KEY

TOTAL = "decimal(38,2)"


def month_of(c: Column | str) -> Column:
    """First day of the month of a date column."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _total(c: str) -> Column:
    return F.sum(c).cast(TOTAL)


def _cancelled() -> Column:
    return F.col("cancel_reason") != F.lit(NOT_CANCELLED)


def gold_kpis(gold: DataFrame) -> DataFrame:
    """Orders, revenue, discount, net revenue and cancelled share per region and category."""
    per_order = gold.groupBy("region", "category", *ORDER_KEY).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("discount").alias("discount"),
        F.sum("net_revenue").alias("net_revenue"),
        F.count_if(F.col("net_revenue").isNull()).alias("null_net_rows"),
        F.max(_cancelled()).alias("cancelled"),
    )
    return per_order.groupBy("region", "category").agg(
        F.count(F.lit(1)).alias("orders"),
        _total("revenue").alias("revenue"),
        _total("discount").alias("discount"),
        _total("net_revenue").alias("net_revenue"),
        F.sum("null_net_rows").cast("bigint").alias("null_net_rows"),
        (F.count_if("cancelled") / F.count(F.lit(1))).cast("double").alias("cancelled_share"),
    )


def daily_region_revenue(gold: DataFrame) -> DataFrame:
    """Gold rows and money totals per region and sale date."""
    return (
        gold.where(F.col("sale_date").isNotNull())
        .groupBy("region", "sale_date")
        .agg(
            F.count(F.lit(1)).alias("gold_rows"),
            _total("revenue").alias("revenue"),
            _total("discount").alias("discount"),
            _total("net_revenue").alias("net_revenue"),
        )
    )


def monthly_category_revenue(gold: DataFrame) -> DataFrame:
    """Orders, revenue and net revenue per month, category and region."""
    keys = ["month", "category", "region"]
    per_order = (
        gold.where(F.col("sale_date").isNotNull())
        .withColumn("month", month_of("sale_date"))
        .groupBy(*keys, *ORDER_KEY)
        .agg(F.sum("revenue").alias("revenue"), F.sum("net_revenue").alias("net_revenue"))
    )
    return per_order.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), _total("revenue").alias("revenue"), _total("net_revenue").alias("net_revenue")
    )


def store_daily_revenue(gold: DataFrame) -> DataFrame:
    """Orders, revenue and discount per store alias, store id and day."""
    keys = ["store_alias", "store_id", "sale_date"]
    per_order = (
        gold.where(F.col("sale_date").isNotNull())
        .groupBy(*keys, "order_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("discount").alias("discount"))
    )
    return per_order.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), _total("revenue").alias("revenue"), _total("discount").alias("discount")
    )


def cancellation_by_store(gold: DataFrame) -> DataFrame:
    """Orders, cancelled orders, their share and lost revenue per store alias and month."""
    keys = ["store_alias", "month"]
    per_order = (
        gold.where(F.col("sale_date").isNotNull())
        .withColumn("month", month_of("sale_date"))
        .groupBy(*keys, *ORDER_KEY)
        .agg(F.max(_cancelled()).alias("cancelled"), F.sum("revenue").alias("revenue"))
    )
    return per_order.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("cancelled").alias("cancelled_orders"),
        (F.count_if("cancelled") / F.count(F.lit(1))).cast("double").alias("cancelled_share"),
        F.coalesce(F.sum(F.when(F.col("cancelled"), F.col("revenue"))), F.lit(0)).cast(TOTAL).alias("lost_revenue"),
    )


def cancel_reason_breakdown(silver_with_raw: DataFrame, raw_col: str = "raw_cancel_reason") -> DataFrame:
    """Rows, rows with a note and item value per leading cancel reason (raw reason not NULL)."""
    rows = silver_with_raw.where(F.col(raw_col).isNotNull())
    return (
        rows.withColumn("reason", leading_reason(raw_col))
        .groupBy("reason")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(raw_col).contains(";")).alias("with_note"),
            _total("items_amount").alias("revenue"),
        )
    )


def payment_channel_mix(silver: DataFrame) -> DataFrame:
    """Rows, item value and share of all rows per trimmed payment, channel and delivery type."""
    labelled = silver.select(
        trim_spaces(F.coalesce("payment_method", F.lit(NO_PAYMENT))).alias("payment_method"),
        trim_spaces("sales_channel").alias("sales_channel"),
        trim_spaces("delivery_type").alias("delivery_type"),
        "items_amount",
    )
    all_rows = silver.select(F.count(F.lit(1))).scalar()
    return labelled.groupBy("payment_method", "sales_channel", "delivery_type").agg(
        F.count(F.lit(1)).alias("rows"),
        _total("items_amount").alias("revenue"),
        (F.count(F.lit(1)) / all_rows).cast("double").alias("row_share"),
    )


def incentive_split(silver: DataFrame) -> DataFrame:
    """Platform versus store incentives, fees and item value per store id and month."""
    rows = silver.where(F.col("store_id").isNotNull() & F.col("sale_date").isNotNull())

    def total0(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL).alias(c)

    return (
        rows.withColumn("month", month_of("sale_date"))
        .groupBy("store_id", "month")
        .agg(
            total0("platform_incentive"),
            total0("store_incentive"),
            total0("delivery_fee"),
            total0("items_amount"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def refund_rows(silver: DataFrame) -> DataFrame:
    """Rows with negative item value and their total per store id and month."""
    return (
        silver.where(F.col("items_amount") < 0)
        .withColumn("month", month_of("sale_date"))
        .groupBy("store_id", "month")
        .agg(F.count(F.lit(1)).alias("rows"), _total("items_amount").alias("refunded"))
    )


def silver_gold_reconciliation(brand_silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Brand silver versus gold revenue and discount per sale date; ``matches`` when both agree."""
    s = brand_silver.groupBy("sale_date").agg(
        F.coalesce(F.sum("items_amount"), F.lit(0)).cast(TOTAL).alias("silver_revenue"),
        F.coalesce(F.sum("store_incentive"), F.lit(0)).cast(TOTAL).alias("silver_discount"),
    )
    g = gold.groupBy(F.col("sale_date").alias("_gold_date")).agg(
        F.sum("revenue").alias("_gr"), F.sum("discount").alias("_gd")
    )
    out = s.join(g, s["sale_date"].eqNullSafe(g["_gold_date"]), "left").select(
        "sale_date",
        "silver_revenue",
        F.coalesce("_gr", F.lit(0)).cast(TOTAL).alias("gold_revenue"),
        "silver_discount",
        F.coalesce("_gd", F.lit(0)).cast(TOTAL).alias("gold_discount"),
    )
    return out.withColumn(
        "matches",
        (F.col("silver_revenue") == F.col("gold_revenue")) & (F.col("silver_discount") == F.col("gold_discount")),
    )


def top_stores_by_region(gold: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` store aliases by revenue in each region and month (ties by alias)."""
    per_store = (
        gold.where(F.col("sale_date").isNotNull())
        .withColumn("month", month_of("sale_date"))
        .groupBy("region", "month", "store_alias")
        .agg(_total("revenue").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    w = Window.partitionBy("region", "month").orderBy(F.col("revenue").desc(), F.col("store_alias").asc())
    return (
        per_store.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("region", "month", "rank", "store_alias", "revenue")
    )


def rolling_store_revenue(gold: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue per store alias and its trailing ``days``-calendar-day sum."""
    daily = (
        gold.where(F.col("sale_date").isNotNull())
        .groupBy("store_alias", "sale_date")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("revenue"))
    )
    w = (
        Window.partitionBy("store_alias")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.withColumn("revenue_7d", F.sum("revenue").over(w).cast(TOTAL))


def month_over_month(gold: DataFrame) -> DataFrame:
    """Net revenue per region and month, the previous calendar month's value and the growth."""
    monthly = (
        gold.where(F.col("sale_date").isNotNull())
        .withColumn("month", month_of("sale_date"))
        .groupBy("region", "month")
        .agg(F.coalesce(F.sum("net_revenue"), F.lit(0)).cast(TOTAL).alias("net_revenue"))
    )
    months = Window.partitionBy("region").orderBy("month")
    month_before = F.lag("month").over(months) == F.add_months("month", -1)
    out = monthly.withColumn("previous", F.when(month_before, F.lag("net_revenue").over(months)))
    growth = F.when(
        F.col("previous").isNotNull() & (F.col("previous") != 0),
        (F.col("net_revenue") - F.col("previous")).cast("double") / F.col("previous").cast("double"),
    )
    return out.withColumn("growth", growth)


REVENUE_BANDS = [("negative", None, 0), ("0-20", 0, 20), ("20-50", 20, 50), ("50-100", 50, 100),
                 ("100-500", 100, 500), ("500+", 500, None)]


def revenue_band(c: Column | str) -> Column:
    """Band of an order revenue: 'null', 'negative', '0-20', ..., '500+' (lower bounds inclusive)."""
    c = F.col(c) if isinstance(c, str) else c
    expr = F.when(c.isNull(), F.lit("null"))
    for label, lo, hi in REVENUE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c >= lo)
        if hi is not None:
            cond = cond & (c < hi)
        expr = expr.when(cond, F.lit(label))
    return expr


def order_value_buckets(gold: DataFrame) -> DataFrame:
    """Gold rows and revenue per category and revenue band."""
    return (
        gold.withColumn("band", revenue_band("revenue"))
        .groupBy("category", "band")
        .agg(F.count(F.lit(1)).alias("rows"), _total("revenue").alias("revenue"))
    )


def store_activity_span(silver: DataFrame) -> DataFrame:
    """First and last sale, active days, rows, revenue and longest gap per store id."""
    daily = (
        silver.where(F.col("store_id").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("store_id", "sale_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("items_amount").alias("revenue"))
    )
    w = Window.partitionBy("store_id").orderBy("sale_date")
    gaps = daily.withColumn("gap", F.datediff("sale_date", F.lag("sale_date").over(w)))
    return gaps.groupBy("store_id").agg(
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("rows").cast("bigint").alias("rows"),
        _total("revenue").alias("revenue"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("gap_days"),
    )


def weekday_revenue_profile(gold: DataFrame) -> DataFrame:
    """Orders, revenue and mean order revenue (a double, NULL orders skipped) per store alias and
    ISO weekday (1 = Monday)."""
    per_order = (
        gold.where(F.col("sale_date").isNotNull())
        .withColumn("weekday", ((F.dayofweek("sale_date") + 5) % 7 + 1).cast("int"))
        .groupBy("store_alias", "weekday", *ORDER_KEY)
        .agg(F.sum("revenue").alias("revenue"))
    )
    return per_order.groupBy("store_alias", "weekday").agg(
        F.count(F.lit(1)).alias("orders"),
        _total("revenue").alias("revenue"),
        (F.sum("revenue").cast("double") / F.count("revenue")).alias("avg_order_revenue"),
    )


def gold_subtotals(gold: DataFrame) -> DataFrame:
    """Orders and money totals by region, category and month, with every subtotal and the grand total.

    ``all_regions``, ``all_categories`` and ``all_months`` mark what a row totals over; its own column is then NULL. A
    NULL month that isn't marked holds the sales without a date. Orders are distinct within each row.

    Each row first learns in which regions and categories its order was ``sold``. Orders alike in that and in
    their month are counted together, so only these few counts are repeated for the subtotals, not the orders.
    """
    money = ["revenue", "discount", "net_revenue"]
    order = Window.partitionBy(*ORDER_KEY).orderBy("region")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = gold.select(
        "region",
        "category",
        month_of("sale_date").alias("month"),
        *money,
        F.array_sort(F.collect_set(F.struct("region", "category")).over(whole)).alias("sold"),
        (F.row_number().over(order) == 1).alias("first"),
    )
    alike = rows.groupBy("region", "category", "month", "sold").agg(F.count_if("first").alias("orders"), *(_total(c).alias(c) for c in money))
    parts = [part for over in product((False, True), repeat=3) for part in _subtotal_parts(over, money)]
    keys = ["region", "category", "month", "all_regions", "all_categories", "all_months"]
    return (
        alike.select(F.inline(F.flatten(F.array(*parts))))
        .groupBy(*keys)
        .agg(F.sum("orders").alias("orders"), *(_total(c).alias(c) for c in money))
    )


def _subtotal_parts(over: tuple[bool, bool, bool], money: list[str]) -> list[Column]:
    """What rows that are ``alike`` add to the subtotals over some dimensions: their money where they were sold,
    and their orders once to each place where these were sold."""
    all_regions, all_categories, all_months = over

    def place(row: Column | None = None) -> list[Column]:
        region, category = (F.col(c) if row is None else row[c] for c in ("region", "category"))
        return [F.when(F.lit(not all_regions), region).alias("region"), F.when(F.lit(not all_categories), category).alias("category")]

    def part(at: list[Column], orders: Column, amounts: list[Column]) -> Column:
        month = F.when(F.lit(not all_months), F.col("month")).alias("month")
        marks = [F.lit(o).alias(c) for o, c in zip(over, ("all_regions", "all_categories", "all_months"))]
        return F.struct(*at, month, *marks, orders.alias("orders"), *(a.alias(c) for a, c in zip(amounts, money)))

    places = F.array_distinct(F.transform("sold", lambda row: F.struct(*place(row))))
    no_money = [F.lit(None).cast(TOTAL)] * len(money)
    return [
        F.array(part(place(), F.lit(0).cast("bigint"), [F.col(c) for c in money])),
        F.transform(places, lambda at: part([at[c].alias(c) for c in ("region", "category")], F.col("orders"), no_money)),
    ]
