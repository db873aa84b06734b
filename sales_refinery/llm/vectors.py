"""Vectors packed into blocks, so that searches run as matrix work on pairs of blocks.

A search scores a stated set of queries against every candidate. Both sides are packed into blocks
of bounded size and joined by key: candidates are dealt over ``spread`` keys, and each query block
visits all of them. No row pairs are formed outside a block pair, and each block pair returns only
its best few candidates for each query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Rows in a block of queries and of candidates; with 8-byte scores a block pair's matrix takes 8 MB.
QUERY_ROWS = 256
CANDIDATE_ROWS = 4_096

PACKED = "part int, dims int, ids binary, vectors binary"

# Pairs scored at once, and result rows a task holds before it keeps only each query's best.
PAIRS = 65_536
HELD_ROWS = 400_000

# (queries, candidates, own) -> which candidates (columns) may be among each query's (rows) best,
# where ``own`` marks the candidates that share the query's id and must not be returned
Shortlist = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def usable_vectors(table: DataFrame, allow_zero: bool = True) -> DataFrame:
    """``vec_id, embedding`` (doubles) of the rows whose id and vector are not null and all finite.

    Empty vectors are left out, and without ``allow_zero`` all-zero ones too.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite
    )
    return rows if allow_zero else rows.where(F.exists("embedding", lambda x: x != 0))


def pack(rows: DataFrame, size: int, route: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Blocks of at most ``size`` vectors of one length and one part.

    ``route`` gives each vector one or more parts (a row of part numbers); without it all are part 0.
    """

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["embedding"].map(len).to_numpy()
            blocks = []
            for dims in np.unique(lengths):
                own = batch[lengths == dims]
                ids, vectors = own["vec_id"].to_numpy(dtype="<i8"), np.stack(own["embedding"]).astype("<f8")
                parts = route(vectors) if route else np.zeros((len(ids), 1), dtype=int)
                for part in np.unique(parts):
                    inside = np.flatnonzero((parts == part).any(axis=1))
                    for start in range(0, len(inside), size):
                        at = inside[start : start + size]
                        blocks.append((part, dims, ids[at].tobytes(), vectors[at].tobytes()))
            yield pd.DataFrame(blocks, columns=["part", "dims", "ids", "vectors"])

    return rows.mapInPandas(packed, PACKED)


def search_blocks(
    queries: DataFrame, candidates: DataFrame, shortlist: Shortlist, k: int, spread: int, score: str
) -> DataFrame:
    """Best ``k`` candidates of every query: ``query_id, rank, vec_id, score``, ties to the smaller vec_id.

    Blocks meet if they share part and vector length. ``shortlist`` picks the candidates whose inner
    products are then computed, as ``score`` (``long`` or ``double``).
    """
    partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["part", "dims", "spread"]
    left = queries.toDF("part", "dims", "query_ids", "query_vectors").withColumn(
        "spread", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
    )
    right = candidates.withColumn("spread", F.pmod(F.xxhash64("ids"), F.lit(spread)).cast("int"))
    pairs = left.repartition(partitions, *keys).join(right.repartition(partitions, *keys), keys)
    number = np.int64 if score == "long" else np.float64

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            for row in batch.itertuples():
                query_ids, ids = np.frombuffer(row.query_ids, "<i8"), np.frombuffer(row.ids, "<i8")
                left = np.frombuffer(row.query_vectors, "<f8").reshape(-1, row.dims)
                right = np.frombuffer(row.vectors, "<f8").reshape(-1, row.dims)
                at, to = np.nonzero(shortlist(left, right, query_ids[:, None] == ids))
                scores = inner_products(left.astype(number), right.astype(number), at, to)
                held.append(best(pd.DataFrame({"query_id": query_ids[at], "vec_id": ids[to], "score": scores}), k))
                if sum(map(len, held)) > HELD_ROWS:
                    held = [best(pd.concat(held), k)]
                    if len(held[0]) > HELD_ROWS // 2:
                        yield held.pop()
        if held:
            yield best(pd.concat(held), k)

    found = pairs.select("dims", "query_ids", "query_vectors", "ids", "vectors").mapInPandas(
        searched, f"query_id long, vec_id long, score {score}"
    )
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def inner_products(left: np.ndarray, right: np.ndarray, at: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Inner product of each pair of rows, summed alike for equal rows wherever they stand."""
    parts = [
        (left[at[i : i + PAIRS]] * right[to[i : i + PAIRS]]).sum(axis=1) for i in range(0, max(1, len(at)), PAIRS)
    ]
    return np.concatenate(parts)


def best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` rows of highest score, ties to the smaller vec_id."""
    order = np.lexsort((found["vec_id"], -found["score"], found["query_id"]))
    ranked = found.iloc[order]
    return ranked[ranked.groupby("query_id").cumcount() < k]
