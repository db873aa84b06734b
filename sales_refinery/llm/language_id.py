"""Language identification with a small byte-level convolutional network.

Filters two, three and four bytes wide run over fixed-length windows of UTF-8 bytes; each filter's
maximum over a window goes through a ReLU into a softmax over the languages. The network is trained
in numpy on a bounded sample of labelled text and shipped to the tasks, which score every window of
every whole text and average the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

UNDETERMINED = "und"
LETTER = r"\p{L}"

# Bytes in a window, and how many start anew in the next one, so that no filter misses a position.
WINDOW = 256
WIDTHS = (2, 3, 4)
STRIDE = WINDOW - max(WIDTHS) + 1

FILTERS = 16  # of each width

# Labelled documents of each language that training samples, each with one window of its text.
SAMPLE_PER_LANGUAGE = 1_000

# Hashed slices of each language that are ranked apart. Each passes on up to four times its even share of the
# sample, so the task that ranks a whole language reads a few thousand rows, however large the corpus.
SAMPLE_SLICES = 64

# Windows scored at once; bounds the memory that one very long text takes.
CHUNK = 32


class ByteNetwork:
    """Weights of the network and its forward pass over padded windows."""

    def __init__(self, languages: list[str], seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.taps = [draw.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, dtype=np.float32)
        self.out = draw.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.out_bias = np.zeros(len(languages), dtype=np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [*self.taps, self.bias, self.out, self.out_bias]

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Response of each width's filters at every position: (windows, positions, filters)."""
        return [
            sum(taps[j][windows[:, j : windows.shape[1] - w + 1 + j]] for j in range(w))
            for w, taps in zip(WIDTHS, self.taps)
        ]

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled + self.bias, 0) @ self.out + self.out_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def tables(self) -> list[np.ndarray]:
        """Filters' responses as look-ups: to two bytes at once, and to the third or last two."""

        def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return (a[:, None] + b[None]).reshape(65_536, FILTERS)

        two, three, four = self.taps
        return [pair(*two), pair(*three[:2]), three[2], pair(*four[:2]), pair(*four[2:])]


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 8, seed: int = 7) -> ByteNetwork:
    """Fit the network to padded ``windows`` (n x WINDOW bytes) by Adam on the cross-entropy."""
    net = ByteNetwork(languages, seed)
    draw = np.random.default_rng(seed)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(draw.permutation(len(windows)), max(1, len(windows) // 64)):
            x, step = windows[batch], step + 1
            responses = net.responses(x)
            at = [r.argmax(axis=1) for r in responses]
            pooled = np.concatenate([r.max(axis=1) for r in responses], axis=1)
            active = np.maximum(pooled + net.bias, 0)
            error = net.classify(pooled)
            error[np.arange(len(x)), labels[batch]] -= 1
            error /= len(x)
            back = (error @ net.out.T) * (active > 0)
            gradients = []
            for i, w in enumerate(WIDTHS):
                gradient, part = np.zeros_like(net.taps[i]), back[:, i * FILTERS : (i + 1) * FILTERS]
                for j in range(w):
                    seen = x[np.arange(len(x))[:, None], at[i] + j]
                    np.add.at(gradient[j], (seen, np.arange(FILTERS)[None]), part)
                gradients.append(gradient)
            gradients += [back.sum(axis=0), active.T @ error, error.sum(axis=0)]
            for p, g, (m, v) in zip(net.parameters(), gradients, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def split_windows(content: bytes) -> np.ndarray:
    """Overlapping fixed-length windows over all of ``content``, the last padded with spaces."""
    count = max(1, -(-(len(content) - WINDOW) // STRIDE) + 1)
    padded = np.frombuffer(content.ljust((count - 1) * STRIDE + WINDOW), dtype=np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork | None:
    """Train on ``text`` and non-null ``lang`` of ``labelled``; None if it has no such row.

    Of each language at most ``per_language`` different texts are drawn, by their hash, and of each
    one window at a hashed position; only these bytes reach the driver.
    """
    content = F.col("text").cast("binary")
    spare = F.greatest(F.length(content) - WINDOW, F.lit(0)) + 1
    sample = (
        labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
        .select("lang", F.xxhash64("text").alias("draw"), content.alias("content"), spare.alias("spare"))
        .select("lang", "draw", F.expr(f"substring(content, cast(pmod(draw, spare) as int) + 1, {WINDOW})").alias("bytes"))
        .distinct()  # copies of a text share hash and window, and would fill the sample together
        .withColumn("rank", F.row_number().over(W.partitionBy("lang", F.pmod("draw", F.lit(SAMPLE_SLICES))).orderBy("draw", "bytes")))
        .where(F.col("rank") <= 4 * -(-per_language // SAMPLE_SLICES))
        .withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy("draw", "bytes")))
        .where(F.col("rank") <= per_language)
        .toPandas()
        .sort_values(["lang", "rank"])
    )
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    windows = np.stack([np.frombuffer(bytes(b).ljust(WINDOW), dtype=np.uint8) for b in sample["bytes"]])
    return train(windows, np.searchsorted(languages, sample["lang"]), languages)


def identify(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` (a learned language) and ``score`` (mean probability, 0 to 1).

    Every window of the whole text counts alike. Texts that are null or have no letter get ``und``
    and score 0. Without a network other texts get null and score 0. Columns named like the two are
    replaced.
    """
    if net is None:
        nothing = F.when(~F.coalesce(F.col("text").rlike(LETTER), F.lit(False)), UNDETERMINED)
        return docs.withColumns({"lang_pred": nothing, "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        net = shared.value
        tables = net.tables()
        for texts in batches:
            rows = []
            for text in texts:
                if text is None:
                    rows.append((UNDETERMINED, 0.0))
                    continue
                windows, total = split_windows(text.encode()), 0.0
                for start in range(0, len(windows), CHUNK):
                    total += net.classify(_pool(windows[start : start + CHUNK], tables)).sum(axis=0, dtype=float)
                best = int(np.argmax(total))
                rows.append((net.languages[best], min(1.0, float(total[best]) / len(windows))))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    readable = F.when(F.col("text").rlike(LETTER), F.col("text"))
    row = F.struct(*(c for c in docs.columns if c.lower() not in ("lang_pred", "score")))
    return docs.select(row.alias("row"), predicted(readable).alias("found")).select("row.*", "found.*")


def _pool(windows: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """Each filter's maximum over each window. Positions come first, so that maxima run over whole rows."""
    two, three, third, four, last = tables
    content = windows.T
    pairs = (content[:-1].astype(np.int32) << 8) | content[1:]
    wide = three.take(pairs[:-1], axis=0)
    wide += third.take(content[2:], axis=0)
    wider = four.take(pairs[:-2], axis=0)
    wider += last.take(pairs[2:], axis=0)
    return np.concatenate([r.max(axis=0) for r in (two.take(pairs, axis=0), wide, wider)], axis=1)
