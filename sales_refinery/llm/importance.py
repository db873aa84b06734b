"""Draw the documents most like a target text collection, by importance resampling on hashed features.

Features are runs of words, hashed into buckets. Each bucket's gain is the log ratio of its share in the target
to its share in the corpus; a document's weight is the sum of its features' gains. Seeded Gumbel
noise on the weights turns taking the highest scores into sampling without replacement.

Weights come from one array of gains, indexed by bucket. The score at which the draw ends is never found by
sorting all documents: a quantile sketch gives a narrow bracket around it, exact counts outside
prove that it lies within or widen the bracket, and only the bracket is sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sales_refinery.session import checkpoint_root

BUCKETS = 10_000

# Features whose bucket a worker remembers before it starts afresh (about 100 MB).
CACHE_ENTRIES = 600_000

# Accuracy of the quantile sketch: ranks are off by one in this many rows at most.
SKETCH_ACCURACY = 10_000

# In UTF-8: A-Z become lower case, other ASCII characters than letters and digits become spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class FeatureBuckets(dict):
    """Bucket of each feature seen, computed when first asked for."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % self.buckets
        return bucket

    def of_text(self, text: str, longest: int) -> tuple[int, np.ndarray]:
        """Number of words of ``text``, and the buckets of all runs of 1 to ``longest`` words."""
        words = text.encode().translate(WORD_BYTES).split()
        features = words + [b" ".join(words[i : i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), np.fromiter(map(self.__getitem__, features), dtype=np.int64, count=len(features))


def bucket_counts(docs: DataFrame, buckets: int, longest: int) -> list[int]:
    """Number of features of all texts in each bucket; tasks send one row for each of their buckets."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, counts = FeatureBuckets(buckets), np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += np.bincount(known.of_text(text, longest)[1], minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})

    texts = docs.select("text").where(F.col("text").isNotNull())
    rows = texts.mapInPandas(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    found = {r["bucket"]: r["n"] for r in rows}
    return [found.get(bucket, 0) for bucket in range(buckets)]


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """1000 times the log of each bucket's smoothed share in the target by that in the corpus, rounded down."""
    size, target_size = float(sum(corpus) + len(corpus)), float(sum(target) + len(target))
    ratios = ((t + 1) * size / ((s + 1) * target_size) for s, t in zip(corpus, target))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def seeded_noise(doc_id: Column, seed: int) -> Column:
    """1000 times a standard Gumbel variate drawn from a digest of ``seed`` and the id, rounded down."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def ranked(rows: DataFrame, first: int) -> DataFrame:
    """``rows`` with ``rank``, from ``first`` on, by falling score and then doc_id.

    The sort deals rows out by range; a row's rank is its place in its partition after all rows of the
    partitions before. Only those partitions' sizes go through one task.
    """
    placed = rows.orderBy(F.desc("score"), "doc_id").withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    partition = F.shiftright("_at", 33)
    sizes = placed.groupBy(partition.alias("_partition")).agg(F.count("*").alias("_rows"))
    before = F.coalesce(F.sum("_rows").over(W.orderBy("_partition").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select("_partition", before.alias("_before")))
    rank = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + first
    return placed.join(starts, partition == F.col("_partition")).select(*rows.columns, rank.alias("rank"))


def bracket(rows: DataFrame, total: int, n: int) -> tuple[int, int, int]:
    """Scores ``low`` and ``high`` between which the ``n``-th highest of ``total`` lies, and how many are above ``high``."""
    margin = 2 / SKETCH_ACCURACY
    while True:
        ends = [max(0.0, 1 - n / total - margin), min(1.0, 1 - (n - 1) / total + margin)]
        low, high = rows.agg(F.percentile_approx("score", ends, SKETCH_ACCURACY)).first()[0]
        above, within = rows.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < n <= within:
            return low, high, above
        margin *= 8


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents that have at least ``least_words`` words, likest to ``target`` first.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case; features are all runs of 1 to
    ``longest`` words. Returns ``doc_id, n_features, weight, score, rank``, one row for each input row;
    ``rank`` is null for documents not drawn. Equal scores go to the smaller doc_id, and of equal
    rows any may be drawn. A null text has no words, and a null id counts as an empty one. An empty ``target``
    weighs rare features more. Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    gains = spark.sparkContext.broadcast(
        bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    )

    @F.pandas_udf("words long, n_features long, weight long")
    def weighed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = FeatureBuckets(buckets)
        for texts in batches:
            rows = []
            for text in texts:
                words, found = known.of_text(text, longest)
                rows.append((words, len(found), gains.value[found].sum()))
            yield pd.DataFrame(rows, columns=["words", "n_features", "weight"])

    found = docs.select("doc_id", weighed(F.coalesce("text", F.lit(""))).alias("w")).select("doc_id", "w.*")
    scored = found.withColumn("score", F.col("weight") + seeded_noise(F.col("doc_id"), seed)).checkpoint()
    columns = ["doc_id", "n_features", "weight", "score"]
    total = scored.where(F.col("words") >= least_words).count()
    drawn = total * percent // 100
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))

    eligible = scored.where(F.col("words") >= least_words).select(*columns)
    low, high, above = bracket(eligible, total, drawn)
    surely = ranked(eligible.where(F.col("score") > high), 1)
    near = ranked(eligible.where(F.col("score").between(low, high)), above + 1)
    near = near.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = scored.where((F.col("words") < least_words) | (F.col("score") < low))
    return surely.union(near).union(others.select(*columns, F.lit(None).cast("long").alias("rank")))
