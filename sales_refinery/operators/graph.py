"""Connected components of a graph given as an edge table, for any size and any chain length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_refinery.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: ``node, component``.

    ``edges`` has two columns of one orderable type, in any direction, repeated or not; edges with
    a null end and self-loops are ignored, so only nodes with a neighbour are returned.

    Each round links every node's larger neighbours to its smallest one, then all of a node's
    smaller neighbours to the smallest. Paths shorten by a constant factor each round, so even a
    long chain needs few rounds. Minima are combined before they are shuffled and joined back to
    the edges, so no node's neighbours are ever gathered in one place. Rounds end when the edges
    no longer change: each component is then a star around its smallest node.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("low"))
    )
    pairs, before = pairs.distinct().checkpoint(), None
    while (state := _fingerprint(pairs)) != before:
        before = state
        both = pairs.union(pairs.select("low", "node"))
        lowest = both.groupBy("node").agg(F.min(F.least("node", "low")).alias("lowest"))
        larger = (
            both.join(lowest, "node")
            .where(F.col("low") > F.col("node"))
            .select(F.col("low").alias("node"), F.col("lowest").alias("low"))
            .distinct()
        )
        lowest = larger.groupBy("node").agg(F.min("low").alias("lowest"))
        rest = larger.join(lowest, "node").where(F.col("low") != F.col("lowest")).select("low", "lowest")
        pairs = lowest.union(rest).distinct().toDF("node", "low").checkpoint()
    return pairs.union(pairs.select("low", "low").distinct()).toDF("node", "component")


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first())
