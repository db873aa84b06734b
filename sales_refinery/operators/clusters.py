"""Connected components of store ids and normalised store names.

Every silver row links its id with the normal form of its name. Ids that share a name are linked to
the smallest of them, which turns the names into edges between ids; their connected components are
the clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_refinery.functions.text import normalize_name
from sales_refinery.operators.graph import connected_components
from sales_refinery.session import checkpoint_root


def id_name_components(silver: DataFrame) -> DataFrame:
    """One row per store id: ``cluster_id`` (smallest id in its component), ``ids`` and ``names``.

    ``names`` counts the distinct raw spellings of store names in the component.
    """
    checkpoint_root(silver.sparkSession)
    rows = silver.where(F.col("store_id").isNotNull() & F.col("store_name").isNotNull())
    spellings = rows.select("store_id", "store_name").distinct().checkpoint()
    nodes = spellings.select("store_id", normalize_name("store_name").alias("node")).distinct()
    smallest = nodes.groupBy("node").agg(F.min("store_id").alias("first"))
    reached = connected_components(nodes.join(smallest, "node").select("store_id", "first"))

    ids = spellings.select("store_id").distinct().join(reached.withColumnRenamed("node", "store_id"), "store_id", "left")
    labels = ids.select("store_id", F.coalesce("component", "store_id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ids"))
    names = (
        spellings.join(labels, "store_id")
        .select("label", "store_name")
        .distinct()
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("names"))
    )
    return labels.join(sizes, "label").join(names, "label").select(
        "store_id", F.col("label").alias("cluster_id"), "ids", "names"
    )
