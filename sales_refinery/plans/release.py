"""Publish gold for the public, under fictitious store names and without anything that identifies an order.

Store ids and order numbers are replaced by keyed digests (HMAC-SHA-256). Without the secret nobody can
compute a digest from an id they guess; with it every run gives the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_refinery.functions.text import leading_reason
from sales_refinery.operators.measures import with_net_revenue
from sales_refinery.operators.rules import with_alias, with_category, with_region

DIGEST_BLOCK = 64  # bytes that SHA-256 takes at a time


def digest_pads(spark: SparkSession, secret: bytes) -> tuple[Column, Column]:
    """Inner and outer pad of an HMAC under ``secret``.

    Both come from a one-row table, not as literals: plans are shown and written to event logs, and whoever
    reads the pads there could compute every key.
    """
    if len(secret) > DIGEST_BLOCK:
        raise ValueError(f"the secret may have {DIGEST_BLOCK} bytes at most")
    inner, outer = (bytearray(b ^ pad for b in secret.ljust(DIGEST_BLOCK, b"\0")) for pad in (0x36, 0x5C))
    pads = spark.createDataFrame([(inner, outer)], "inner_pad binary, outer_pad binary")
    return pads.select("inner_pad").scalar(), pads.select("outer_pad").scalar()


def keyed_digest(columns: list[str], pads: tuple[Column, Column]) -> Column:
    """HMAC-SHA-256 of a combination of values, NULL being a value of its own."""
    inner, outer = pads
    message = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def public_rows(totals: DataFrame, rules: dict[str, DataFrame], secret: bytes) -> DataFrame:
    """Gold rows without real store names, ids, order numbers or free-text notes.

    A store shows the alias its rules give it, or none. Cancel reasons end at their first semicolon.
    """
    pads = digest_pads(totals.sparkSession, secret)
    return _labelled(totals, rules).select(
        F.when(F.col("order_id").isNotNull(), keyed_digest(["store_id", "order_id"], pads)).alias("order_key"),
        F.when(F.col("store_id").isNotNull(), keyed_digest(["store_id"], pads)).alias("store_key"),
        *_shown_columns(),
    )


def _labelled(totals: DataFrame, rules: dict[str, DataFrame]) -> DataFrame:
    groups = with_region(with_alias(totals, rules["alias"], matched_col="_aliased"), rules["region"])
    return with_category(with_net_revenue(groups), rules["category"])


def _shown_columns() -> list[Column]:
    return [
        F.when(F.col("_aliased"), F.col("store_alias")).alias("store_alias"),
        *[F.col(c) for c in ("region", "sale_date", "revenue", "discount", "net_revenue", "category")],
        leading_reason("cancel_reason").alias("cancel_reason"),
    ]


def keyless_rows(totals: DataFrame, rules: dict[str, DataFrame]) -> DataFrame:
    """The public rows without any key of a store or order, for which no secret is needed."""
    return _labelled(totals, rules).select(*_shown_columns())
