"""Coarsen public rows until each shares everything it shows with enough others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_refinery.session import checkpoint_root

SHOWN = ["period", "store_alias", "region", "category", "cancel_reason"]
MEASURES = ["revenue", "discount", "net_revenue"]

# Levels of detail, finest first: the unit that dates are cut to, and the attributes shown beside the date.
# Each level's groups are unions of groups of the level before.
LEVELS = [
    ("day", SHOWN[1:]),
    ("month", SHOWN[1:]),
    ("month", ["region", "category", "cancel_reason"]),
    ("year", ["category"]),
    (None, []),
]


def _coarsened(rows: DataFrame, level: int) -> DataFrame:
    """``rows`` showing only what ``level`` (from 1) shows; the other attributes become NULL."""
    unit, kept = LEVELS[level - 1]
    period = F.date_trunc(unit, "period").cast("date") if unit else F.lit(None).cast("date")
    hidden = {c: F.lit(None).cast("string") for c in SHOWN[1:] if c not in kept}
    return rows.withColumns({"period": period, **hidden})


def k_anonymous(rows: DataFrame, k: int = 10) -> DataFrame:
    """Each row at the finest level of detail at which ``k`` rows or more look alike.

    At each level in turn the rows not yet released are grouped by what the level shows, NULL as a value, and
    groups of at least ``k`` are released. Fewer than ``k`` rows can be left at the end; they are withheld.
    Only counts of groups pass from level to level; the rows themselves are joined to their level once.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.withColumnRenamed("sale_date", "period").select(*SHOWN, *MEASURES).checkpoint()
    finest = [F.col(c).alias(f"_{c}") for c in SHOWN]
    # Groups of the finest level that are still waiting, with what they show at the current level.
    waiting = rows.groupBy(*SHOWN).agg(F.count(F.lit(1)).alias("_n")).select(*SHOWN, *finest, "_n")
    released = []
    for level in range(1, len(LEVELS) + 1):
        waiting = _coarsened(waiting, level)
        sizes = waiting.groupBy(*SHOWN).agg(F.sum("_n").alias("_size"))
        enough = sizes.where(F.col("_size") >= k).select(*[F.col(c).alias(f"_g_{c}") for c in SHOWN])
        alike = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in SHOWN])
        released.append(waiting.join(enough, alike, "left_semi").withColumn("level", F.lit(level)))
        waiting = waiting.join(enough, alike, "left_anti").checkpoint()
    groups = reduce(DataFrame.unionByName, released).drop("_n")
    same = reduce(lambda a, b: a & b, [F.col(f"r.{c}").eqNullSafe(F.col(f"g._{c}")) for c in SHOWN])
    return rows.alias("r").join(groups.alias("g"), same).select(
        "g.level", *[f"g.{c}" for c in SHOWN], *[f"r.{c}" for c in MEASURES]
    )
