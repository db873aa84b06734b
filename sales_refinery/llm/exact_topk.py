"""Exact top-k inner products by aggregating sorted lists without random access.

Each dimension is a list of candidates sorted by that component. A query reads every list from its
better end: the top where its own component is positive, the bottom where it is negative. What has
been read gives each candidate a lower and an upper bound: an unread component lies between the last
value read and the list's far end. Reading stops once few candidates can still reach the k-th best
lower bound, and only those are scored in full. Bounds of a block of queries are kept as matrices.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vectors import CANDIDATE_ROWS, QUERY_ROWS, pack, search_blocks, usable_vectors

# Share of each list read before the bounds are first compared; doubled each time.
FIRST_DEPTH = 1 / 16

# Reading stops when this share of candidates, or fewer, can still qualify.
FEW = 1 / 50


def bounded_candidates(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Which candidates (columns) can be among each query's ``k`` best; ``own`` ones never are."""
    n, dims = vectors.shape
    order = np.argsort(vectors, axis=0, kind="stable")
    lists = np.take_along_axis(vectors, order, axis=0)
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(n)[:, None], axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    # Bounds are sums of doubles; the slack covers their rounding when components are huge.
    slack = 1e-13 * dims * np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0)
    depth = max(k, int(n * FIRST_DEPTH))
    while True:
        depth = min(depth, n)
        high, low = rank >= n - depth, rank < depth
        known = up @ (vectors * high).T + down @ (vectors * low).T
        lower = known + (up * lists[0]) @ ~high.T + (down * lists[-1]) @ ~low.T
        lower[own] = -np.inf
        if n > k:
            reachable = np.partition(lower, n - k, axis=1)[:, n - k, None]
        else:
            reachable = np.full((len(queries), 1), -np.inf)
        upper = known + (up * lists[n - depth]) @ ~high.T + (down * lists[depth - 1]) @ ~low.T
        possible = (upper >= reachable - slack) & ~own
        if depth == n or possible.mean() <= FEW:
            return possible
        depth *= 2


def top_products(table: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` largest integer inner products of every query vector with all others.

    Components are turned into ``floor(scale * x)``. ``is_query`` is a condition on ``vec_id``.
    Returns ``query_id, rank, vec_id, score``: ranks from 1, ties to the smaller vec_id, all
    candidates if there are fewer than ``k``. A query is never its own candidate, nor are other rows
    with its id. Vectors that are null, empty or hold null or non-finite components take no part;
    vectors are compared with those of their own length. Scores must fit a long. Other columns are
    ignored; an empty table gives an empty result.
    """
    whole = F.transform("embedding", lambda x: F.floor(x * scale).cast("double"))
    rows = usable_vectors(table).withColumn("embedding", whole)

    def shortlist(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray) -> np.ndarray:
        return bounded_candidates(queries, vectors, own, k)

    spread = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return search_blocks(
        pack(rows.where(is_query), QUERY_ROWS), pack(rows, CANDIDATE_ROWS), shortlist, k, spread, "long"
    )
