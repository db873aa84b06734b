"""Find alias rules whose source nearly equals a store name: a set-similarity join with prefix filtering.

Texts are compared as sets of short pieces. If two sets are similar enough, they share a piece among the
rarest few of each, so only texts that meet there are compared. Pieces that nearly every name has, such as those of the
brand, are the commonest and bring no texts together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_refinery.functions.text import normalize_name

PIECE_LENGTH = 3


def text_pieces(text: Column, length: int = PIECE_LENGTH) -> Column:
    """Distinct runs of ``length`` characters of ``text``; a shorter text is one piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - length + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(length))))


def similar_texts(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """``left, right, similarity`` of the texts in column ``text`` of two tables that share enough pieces.

    Similarity is the number of shared pieces over that of all pieces of both, ``least`` or more. Texts are
    distinct in each table.
    """
    pieces = [side.select("text", F.explode(text_pieces(F.col("text"))).alias("piece")) for side in (left, right)]
    frequency = pieces[0].union(pieces[1]).groupBy("piece").agg(F.count(F.lit(1)).alias("n"))

    def leading(side: DataFrame, name: str) -> DataFrame:
        """One row for each text and piece among its rarest, with all its pieces."""
        ordered = F.array_sort(F.collect_list(F.struct("n", "piece")))["piece"]
        texts = side.join(frequency, "piece").groupBy(F.col("text").alias(name)).agg(ordered.alias(f"{name}_pieces"))
        size = F.size(f"{name}_pieces")
        # Of n pieces a similar text shares at least n * least, so it can miss only the others.
        rarest = F.slice(f"{name}_pieces", F.lit(1), size - F.ceil(size * least - 1e-9).cast("int") + 1)
        return texts.select(name, f"{name}_pieces", F.explode(rarest).alias("piece"))

    met = leading(pieces[0], "left").join(leading(pieces[1], "right"), "piece").drop("piece").distinct()
    shared = F.size(F.array_intersect("left_pieces", "right_pieces"))
    similarity = shared / (F.size("left_pieces") + F.size("right_pieces") - shared)
    return met.select("left", "right", similarity.alias("similarity")).where(F.col("similarity") >= least)


def similar_rules(names: DataFrame, alias_rules: DataFrame, least: float = 0.8) -> DataFrame:
    """Alias rules whose source is similar to a store name in normal form, one row for each name and rule.

    ``names`` has distinct names in ``store_name``. Rules that never win are listed too; names without a
    similar rule give no row. Equal normal forms have similarity 1.
    """
    names = names.select("store_name", normalize_name("store_name").alias("left"))
    rules = alias_rules.select("priority", "source", "target", normalize_name("source").alias("right"))
    forms = [side.select(F.col(name).alias("text")).distinct() for side, name in ((names, "left"), (rules, "right"))]
    similar = similar_texts(*forms, least)
    return names.join(similar, "left").join(rules, "right").select(
        "store_name", F.col("priority").cast("int").alias("priority"), "source", "target", "similarity"
    )
