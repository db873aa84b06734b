"""How later deliveries change what is known: late revenue, re-delivered files, unmapped names."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sales_refinery.operators.reports import TOTAL, month_of, utc_date
from sales_refinery.operators.rules import with_alias
from sales_refinery.schema import EXPORT_COLUMNS
from sales_refinery.sources.landing import QUARANTINE_COLUMNS, distinct_lines, mark_landed


def revenue_as_known(brand_rows: DataFrame, last_load: dt.datetime | None) -> DataFrame:
    """Rows and revenue of each sale month as known at the end of each later month.

    ``brand_rows`` are silver rows with ``loaded_at``; ``last_load`` is the latest load of the whole
    history. Known months run from the sale month's first load to the last one, months without loads
    included. ``share`` is revenue over the revenue known at the end.
    """
    loaded = (
        brand_rows.where(F.col("sale_date").isNotNull())
        .groupBy(month_of("sale_date").alias("sale_month"), F.trunc(utc_date("loaded_at"), "month").alias("known_month"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("items_amount").alias("_revenue"))
    )
    last = F.trunc(utc_date(F.lit(last_load)), "month")
    months = loaded.groupBy("sale_month").agg(F.min("known_month").alias("_first"))
    months = months.select("sale_month", F.explode(F.sequence("_first", last, F.expr("interval 1 month"))).alias("known_month"))
    so_far = Window.partitionBy("sale_month").orderBy("known_month")
    known = months.join(loaded, ["sale_month", "known_month"], "left").select(
        "sale_month",
        "known_month",
        F.sum("_rows").over(so_far).alias("rows"),
        F.sum("_revenue").over(so_far).cast(TOTAL).alias("revenue"),
    )
    final = F.last("revenue").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = F.when(final != 0, F.col("revenue").cast("double") / final.cast("double"))
    return known.withColumn("share", share)


def alias_proposals(brand_rows: DataFrame, alias_rules: DataFrame) -> DataFrame:
    """An alias for each store name that no rule covers, from the covered names of its store ids.

    ``target`` is the alias that most rows of those ids carry, ties to the smallest; ``support`` is how
    many rows carry it and ``share`` their part of all such rows. A name without evidence has no target.
    """
    names = brand_rows.groupBy("store_name", "store_id").agg(F.count(F.lit(1)).alias("rows"))
    names = with_alias(names, alias_rules, matched_col="covered")
    evidence = names.where("covered").groupBy("store_id", "store_alias").agg(F.sum("rows").alias("n"))
    uncovered = names.where(~F.col("covered"))
    votes = (
        uncovered.select("store_name", "store_id")
        .join(evidence, "store_id")
        .groupBy("store_name", "store_alias")
        .agg(F.sum("n").alias("n"))
    )
    chosen = votes.groupBy("store_name").agg(
        F.min(F.struct((-F.col("n")).alias("votes"), "store_alias")).alias("best"), F.sum("n").alias("all")
    )
    return uncovered.groupBy("store_name").agg(F.sum("rows").alias("rows")).join(chosen, "store_name", "left").select(
        "store_name",
        "rows",
        F.col("best.store_alias").alias("target"),
        F.coalesce(-F.col("best.votes"), F.lit(0)).alias("support"),
        (-F.col("best.votes") / F.col("all")).cast("double").alias("share"),
    )


def rules_from_proposals(proposals: DataFrame, alias_rules: DataFrame) -> DataFrame:
    """Proposals with a target as exact alias rules, after all existing priorities."""
    last = alias_rules.agg(F.coalesce(F.max("priority"), F.lit(0))).first()[0]
    place = F.row_number().over(Window.orderBy("store_name"))
    return proposals.where(F.col("target").isNotNull()).select(
        (place + last).alias("priority"), F.col("store_name").alias("source"), "target", F.lit("exact").alias("match")
    )


def compared_lines(landing_lines: DataFrame, landing_files: DataFrame, history: DataFrame) -> DataFrame:
    """Lines of each re-delivered file with ``status`` against the raw history: same, changed, added or missing.

    Lines meet by number. They are the same if all export columns agree, NULL and an empty text being
    equal; a landed line that doesn't fit its header counts as changed. Landed lines keep their parsed columns
    (``export``) and what a quarantine shows of them.
    """
    again = reduce(
        lambda a, b: a.join(b, "source_file", "left_semi"),
        [t.select("source_file").distinct() for t in (landing_files, landing_lines, history)],
    )
    landed = mark_landed(distinct_lines(landing_lines.join(again, "source_file", "left_semi")), landing_files)
    content = F.array(*[F.coalesce(F.col(c), F.lit("")) for c in EXPORT_COLUMNS])
    key = ["source_file", "line_no"]
    new = landed.select(
        *QUARANTINE_COLUMNS, "fits", F.when(F.col("fits"), content).alias("_new"), F.struct(*EXPORT_COLUMNS).alias("export")
    )
    old = history.join(again, "source_file", "left_semi").groupBy(*key).agg(F.any_value(content).alias("_old"))
    status = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("fits").isNull(), "missing")
        .when(F.col("_new").eqNullSafe(F.col("_old")), "same")
        .otherwise("changed")
    )
    return new.join(old, key, "full").withColumn("status", status).drop("_new", "_old")


def redelivery_changes(landing_lines: DataFrame, landing_files: DataFrame, history: DataFrame) -> DataFrame:
    """Number of same, changed, added and missing lines per re-delivered file (see ``compared_lines``)."""
    lines = compared_lines(landing_lines, landing_files, history)
    kinds = ("same", "changed", "added", "missing")
    return lines.groupBy("source_file").agg(*[F.count_if(F.col("status") == k).alias(f"{k}_lines") for k in kinds])
