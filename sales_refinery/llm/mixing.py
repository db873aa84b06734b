"""Mix sources to target weights by apportioning equal blocks of words.

Targets say how many words the mix should take from each source. They are turned into whole blocks
by Sainte-Laguë apportionment: each block goes to the claimant with the highest quotient of its
weight and 1, 3, 5, ... for the blocks it already has. That gives every source its blocks and then,
by the same rule, every shard of a source its quota. Within a shard the blocks are laid over the
source's documents in seeded order, starting again from the first when the documents run out. Blocks
shrink with the smallest target, down to a word, so that a small source isn't rounded away.

Shards hold about the same number of words whatever the corpus, so no window or join ever needs a
whole large source in one task. A small source stays in one shard, as blocks can't be shared among
shards of a few words each. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sales_refinery.session import bounded_broadcast, checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"

# Most words in a block, and about how many words of its source a shard holds.
BLOCK_WORDS = 64
SHARD_WORDS = 200_000

# Blocks are small enough for the smallest target to take this many.
LEAST_BLOCKS = 16


def apportion(claims: DataFrame, groups: list[str], weight: str, seats: str, ties: list[str]) -> DataFrame:
    """``claims`` with ``quota``: its group's ``seats`` shared in proportion to ``weight``.

    Sainte-Laguë: seats go to the highest quotients weight / (2 * held + 1), ties in the order of
    ``ties``. A claim surely gets its exact share rounded down, less one, so only the few quotients
    after that are ranked. Claims without weight get nothing.
    """
    group = W.partitionBy(*groups)
    share = F.try_divide(F.col(weight) * F.col(seats), F.sum(weight).over(group))
    claims = claims.withColumn("_sure", F.greatest(F.floor(F.coalesce(share, F.lit(0.0))) - 1, F.lit(0)))
    claims = claims.withColumn("_left", F.col(seats) - F.sum("_sure").over(group))
    quotient = F.col(weight) / (2 * (F.col("_sure") + F.col("_more")) + 1)
    ranked = (
        claims.withColumn("_more", F.explode(F.array(*map(F.lit, range(4)))))
        .withColumn("_won", F.row_number().over(group.orderBy(quotient.desc(), *ties, "_more")) <= F.col("_left"))
        .withColumn("_won", (F.col("_won") & (F.col(weight) > 0)).cast("long"))
    )
    return ranked.groupBy(*claims.columns).agg(F.sum("_won").alias("_won")).withColumn(
        "quota", F.col("_sure") + F.col("_won")
    ).drop("_sure", "_left", "_won")


def source_targets(sources: DataFrame, weights: Column, most: int) -> DataFrame:
    """``sources`` (one row each, with ``source_size``) with ``target``.

    All words are shared by weight, except that no target exceeds ``most`` times its source's size;
    what is over is shared again among the rest. Sources fill up in the order of size by weight, so
    one pass over them in that order finds the share of one unit of weight.
    """
    limit = most * F.col("source_size")
    before = W.orderBy(limit / F.col("_weight"), "source").rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy()
    spare = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    return (
        sources.withColumn("_weight", weights)
        .withColumn("_unit", spare / weight)
        .withColumn("target", F.least(limit.cast("double"), F.col("_weight") * F.max("_unit").over(everything)))
        .drop("_unit", "_weight")
    )


def mix_sources(
    docs: DataFrame,
    cycle: tuple[int, ...] = (1, 2, 3),
    most: int = 3,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 20,
) -> DataFrame:
    """How many words the mix takes from each document of ``docs``.

    Sources in code-point order, null last, weigh ``cycle`` in turn. Returns ``doc_id, size,
    source_size, target, taken``, one row for each input row: words of the text (null or wordless:
    0), words and target of its source, and words taken, repeats counted. No document gives more than
    ``most`` times its size. The seed and the documents alone decide the choice, so reruns agree; equal
    rows are interchangeable. Other columns are ignored; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    # Texts are read once; what follows needs only ids and sizes.
    sized = docs.select("doc_id", "source", size.alias("size")).checkpoint()
    total = sized.agg(F.sum("size")).first()[0] or 0
    shards = sized.groupBy(F.col("source").alias("_source")).agg(F.expr(f"sum(size) div {shard_words} + 1").alias("_shards"))
    sized = (
        sized.join(bounded_broadcast(shards)[0], F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "_shards"))
        .drop("_source", "_shards")
    )

    held = sized.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    sources = held.groupBy("source").agg(F.sum("shard_size").alias("source_size"))
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.element_at(F.array(*map(F.lit, cycle)), place % len(cycle) + 1)
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(W.partitionBy())
    block = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(smallest / LEAST_BLOCKS))).cast("long")
    targets = source_targets(sources, weights, most).withColumn("_block", block)
    targets = targets.withColumn("_blocks", F.expr(f"{total} div _block"))
    quotas = apportion(targets, [], "target", "_blocks", ["source"]).withColumnRenamed("quota", "blocks")

    same_source = held["source"].eqNullSafe(quotas["source"])
    claims = held.join(quotas, same_source).select(held["*"], "source_size", "target", "_block", "blocks")
    quotas = apportion(claims, ["source"], "shard_size", "blocks", ["shard"]).select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "source_size", "target",
        F.least(F.col("quota") * F.col("_block"), most * F.col("shard_size")).alias("_words"), "shard_size",
    )

    order = W.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    start = F.sum("size").over(order.rowsBetween(W.unboundedPreceding, 0)) - F.col("size")
    rounds = F.when(F.col("shard_size") > 0, F.expr("_words div shard_size")).otherwise(0)
    rest = F.col("_words") - rounds * F.col("shard_size")
    taken = rounds * F.col("size") + F.greatest(F.least(F.col("size"), rest - F.col("_start")), F.lit(0))
    return (
        sized.withColumn("_start", start)
        .join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
        .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
    )
