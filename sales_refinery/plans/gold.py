"""Silver -> gold: keep the brand, total each order group and label it for reporting.

Plan: a pushed-down ``contains`` filter, a partial + final hash aggregate on the eight
group keys (the only shuffle), then broadcast lookups of the alias and region rules and a
keyword CASE for the category, all on the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_refinery.operators.measures import order_totals, with_net_revenue
from sales_refinery.operators.rules import with_alias, with_category, with_region
from sales_refinery.schema import BRAND, GOLD_COLUMNS


def keep_containing(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose ``column`` contains ``text`` as a case-sensitive substring; NULLs drop out.

    A plain ``contains`` reaches the Parquet scan as a pushed ``StringContains`` filter.
    """
    return df.where(F.col(column).contains(text))


def brand_filter(silver: DataFrame, brand: str = BRAND) -> DataFrame:
    """Rows whose store name contains ``brand`` with exactly that case; NULL names drop out."""
    return keep_containing(silver, "store_name", brand)


def label_groups(totals: DataFrame, rules: dict[str, DataFrame]) -> DataFrame:
    """Add store alias, region and category to order groups and give them the gold layout.

    Labels are applied after grouping, on the original name, so two spellings that share an
    alias remain two gold rows.
    """
    out = with_alias(totals, rules["alias"])
    out = with_region(out, rules["region"])
    out = with_category(with_net_revenue(out), rules["category"])
    return out.select(*GOLD_COLUMNS)


def to_gold(silver: DataFrame, rules: dict[str, DataFrame], brand: str = BRAND) -> DataFrame:
    """The gold table: one labelled row per order group of the brand's silver rows.

    Gold has no unique key: the grain includes payment, delivery type, channel and the
    original name, which are not in the output, so identical rows may repeat.
    """
    return label_groups(order_totals(brand_filter(silver, brand)), rules)
