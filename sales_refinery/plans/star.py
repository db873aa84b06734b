"""Publish gold as a star schema: order facts with store, calendar and order-type dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_refinery.operators.measures import with_net_revenue
from sales_refinery.operators.rules import with_alias, with_category, with_region
from sales_refinery.sources import catalog

STORE = ["store_name", "store_id", "store_alias", "region", "category"]
ORDER_TYPE = ["payment_method", "cancel_reason", "delivery_type", "sales_channel"]
MEASURES = ["revenue", "discount", "net_revenue"]


def row_key(columns: list[str]) -> Column:
    """128-bit key of a combination of values, NULL being a value of its own."""
    return F.md5(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))


def date_key(column: str) -> Column:
    """``yyyymmdd`` as a number; 0 stands for NULL."""
    return F.coalesce(F.date_format(column, "yyyyMMdd").cast("int"), F.lit(0))


def labelled_groups(totals: DataFrame, rules: dict[str, DataFrame]) -> DataFrame:
    """Order-group totals with net revenue, alias, region and category."""
    groups = with_net_revenue(with_region(with_alias(totals, rules["alias"]), rules["region"]))
    return with_category(groups, rules["category"])


def star_tables(groups: DataFrame) -> dict[str, DataFrame]:
    """``facts`` and the dimensions ``store``, ``calendar`` and ``order_type`` of labelled order groups.

    Facts hold dimension keys instead of texts. Each combination of attributes stands once in its
    dimension; the calendar has every date from the first to the last, and one row for NULL if it occurs.
    """
    days = groups.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
    dates = days.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("sale_date"))
    undated = groups.where(F.col("sale_date").isNull()).select("sale_date").distinct()
    return {
        "facts": groups.select(
            row_key(STORE).alias("store_key"),
            date_key("sale_date").alias("date_key"),
            row_key(ORDER_TYPE).alias("type_key"),
            "order_id",
            *MEASURES,
        ),
        "store": groups.select(*STORE).distinct().select(row_key(STORE).alias("store_key"), *STORE),
        "calendar": dates.union(undated).select(
            date_key("sale_date").alias("date_key"),
            "sale_date",
            F.year("sale_date").alias("year"),
            F.month("sale_date").alias("month"),
            F.weekday("sale_date").alias("weekday"),
        ),
        "order_type": groups.select(*ORDER_TYPE).distinct().select(row_key(ORDER_TYPE).alias("type_key"), *ORDER_TYPE),
    }


def publish_star(totals: DataFrame, rules: dict[str, DataFrame], prefix: str) -> DataFrame:
    """Publish the four tables as ``<prefix>_<table>`` and return the facts joined to their dimensions.

    The labelled groups are written once, as ``<prefix>_groups``, so the raw history is totalled once for
    all four tables. Raises if a fact lacks a dimension row.
    """
    groups = catalog.publish(labelled_groups(totals, rules), f"{prefix}_groups")
    star = {name: catalog.publish(table, f"{prefix}_{name}") for name, table in star_tables(groups).items()}
    joined = star["facts"]
    for name, key in (("store", "store_key"), ("calendar", "date_key"), ("order_type", "type_key")):
        if not star["facts"].join(star[name], key, "left_anti").isEmpty():
            raise ValueError(f"facts without a row in dimension {name}")
        joined = joined.join(star[name], key)
    return joined.select(
        "store_name", "store_id", *ORDER_TYPE, "sale_date", "order_id", "store_alias", "region", "category", *MEASURES
    )
