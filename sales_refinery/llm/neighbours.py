"""Approximate nearest neighbours through learned partitions.

The partitions come from the data's own neighbourhoods: a nearest-neighbour graph over a sample is
cut into equal parts with few edges between them. A small classifier learns to tell a vector's part,
so any vector, seen or not, is filed under its most probable part, and a query searches the several
parts most probable for it, where its candidates are ranked by their true inner products.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vectors import CANDIDATE_ROWS, QUERY_ROWS, pack, search_blocks, usable_vectors

# Vectors that the graph and the classifier are fitted on; every vector is indexed.
SAMPLE_ROWS = 6_000

# Parts, and how many of them a query searches. Vectors spread evenly in all directions, the hardest
# case, need three parts in four for nine in ten true neighbours; clustered ones need far fewer.
PARTS = 24
PROBES = 18


def neighbour_graph(vectors: np.ndarray, degree: int = 12) -> np.ndarray:
    """Each vector's ``degree`` others of largest inner product, a row of positions for each."""
    degree = min(degree, len(vectors) - 1)
    rows = []
    for start in range(0, len(vectors), 1_024):
        scores = vectors[start : start + 1_024] @ vectors.T
        scores[np.arange(len(scores)), start + np.arange(len(scores))] = -np.inf
        rows.append(np.argpartition(-scores, degree - 1, axis=1)[:, :degree])
    return np.concatenate(rows)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 30, seed: int = 11) -> np.ndarray:
    """Cut the graph into ``parts`` of nearly equal size with few edges across.

    Parts start as slices of repeated median splits along random directions. Then each round moves
    vectors to the part that holds most of their neighbours, largest gain first, as long as it has
    room (a twentieth above the mean).
    """
    draw = np.random.default_rng(seed)
    order = [np.arange(len(vectors))]
    while len(order) < parts:
        order.sort(key=len)
        rows = order.pop()
        ranked = rows[np.argsort(vectors[rows] @ draw.normal(size=vectors.shape[1]), kind="stable")]
        order += np.array_split(ranked, 2)
    part = np.empty(len(vectors), dtype=int)
    for i, rows in enumerate(order):
        part[rows] = i
    room = int(np.ceil(1.05 * len(vectors) / parts))
    everyone = np.arange(len(vectors))
    links = np.concatenate((np.stack((np.repeat(everyone, graph.shape[1]), graph.ravel())), np.stack((graph.ravel(), np.repeat(everyone, graph.shape[1])))), axis=1)
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (links[0], part[links[1]]), 1)
        best = votes.argmax(axis=1)
        gain = votes[everyone, best] - votes[everyone, part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if sizes[best[i]] < room:
                sizes[part[i]] -= 1
                sizes[best[i]] += 1
                part[i] = best[i]
                moved += 1
        if not moved:
            break
    return part


class PartClassifier:
    """One hidden layer between a vector and the probabilities of the parts.

    It learns from ``shares``: how a vector's neighbours, itself among them, spread over the parts.
    """

    def __init__(self, vectors: np.ndarray, shares: np.ndarray, hidden: int = 96, epochs: int = 15, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = vectors.mean(axis=0), vectors.std() or 1.0
        dims = vectors.shape[1]
        self.weights = [draw.normal(0, dims**-0.5, (dims, hidden)), np.zeros(hidden), draw.normal(0, hidden**-0.5, (hidden, shares.shape[1])), np.zeros(shares.shape[1])]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        step = 0
        for _ in range(epochs):
            for batch in np.array_split(draw.permutation(len(vectors)), max(1, len(vectors) // 128)):
                step += 1
                x = (vectors[batch] - self.mean) / self.scale
                active = np.maximum(x @ self.weights[0] + self.weights[1], 0)
                error = (self._softmax(active) - shares[batch]) / len(batch)
                back = (error @ self.weights[2].T) * (active > 0)
                gradients = (x.T @ back, back.sum(axis=0), active.T @ error, error.sum(axis=0))
                for w, g, (m, v) in zip(self.weights, gradients, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def _softmax(self, active: np.ndarray) -> np.ndarray:
        scores = active @ self.weights[2] + self.weights[3]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def most_probable(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable parts of each vector, best first."""
        x = (vectors - self.mean) / self.scale
        chances = self._softmax(np.maximum(x @ self.weights[0] + self.weights[1], 0))
        return np.argsort(-chances, axis=1, kind="stable")[:, :count]


def fit_parts(rows: DataFrame, sample_rows: int = SAMPLE_ROWS, parts: int = PARTS) -> PartClassifier | None:
    """Fit the classifier on at most ``sample_rows`` usable vectors, drawn by a hash of id and vector.

    Only vectors of the most common length are fitted. None if fewer than ``parts`` remain.
    """
    sample = rows.orderBy(F.xxhash64("vec_id", "embedding"), "vec_id").limit(sample_rows).toPandas()["embedding"]
    lengths = sample.map(len)
    sample = sample[lengths == lengths.mode().min()]
    if len(sample) < parts:
        return None
    vectors = np.stack(sample)
    graph = neighbour_graph(vectors)
    part = balanced_parts(vectors, graph, parts)
    shares = np.eye(parts)[part] + np.eye(parts)[part[graph]].sum(axis=1)
    return PartClassifier(vectors, shares / shares.sum(axis=1, keepdims=True))


def nearest_neighbours(table: DataFrame, is_query, k: int = 20, parts: int = PARTS, probes: int = PROBES) -> DataFrame:
    """About the ``k`` vectors of largest inner product for every query vector.

    ``is_query`` is a condition on ``vec_id``. Returns ``query_id, rank, vec_id, score``: nearest
    first, ranks from 1, ties to the smaller vec_id, scores exact in double precision. A query is
    never its own neighbour, nor are other rows with its id. Vectors that are null, empty, all zero or
    hold null or non-finite components take no part. Tables with fewer usable vectors than ``parts``,
    and vectors of another length than the fitted ones, are searched exhaustively. Other columns are
    ignored; an empty table gives an empty result.
    """
    spark = table.sparkSession
    rows = usable_vectors(table, allow_zero=False)
    shared = spark.sparkContext.broadcast(fit_parts(rows, parts=parts))

    def route(count: int):
        def most_probable(vectors: np.ndarray) -> np.ndarray:
            classifier = shared.value
            if classifier is None or len(classifier.mean) != vectors.shape[1]:
                return np.zeros((len(vectors), 1), dtype=int)
            return classifier.most_probable(vectors, count)

        return most_probable

    def shortlist(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray) -> np.ndarray:
        scores = np.where(own, -np.inf, queries @ vectors.T)
        if len(vectors) <= k:
            return ~own
        kth = np.partition(scores, -k, axis=1)[:, -k, None]
        return (scores >= kth - 1e-12 * np.abs(kth)) & ~own  # equal scores can differ in their last bits here

    spread = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // parts)
    queries = pack(rows.where(is_query), QUERY_ROWS, route(probes))
    return search_blocks(queries, pack(rows, CANDIDATE_ROWS, route(1)), shortlist, k, spread, "double")
