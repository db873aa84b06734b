"""Group spelling variants: words of a corpus one letter apart, led by the most frequent spelling.

Two words one edit apart stay at most one edit apart when every letter is replaced by one of a few symbols.
So each word generates all strings one edit away from its reduced form, and looks those up among the reduced forms of
the vocabulary. Strings over few symbols are few, whatever the original alphabet, and what meets is
checked on the original letters. Only 64-bit hashes of reduced strings are generated and joined.

Long words would generate many long strings. One edit leaves their first or their last letters alone, so
they meet by those instead.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sales_refinery.session import checkpoint_root

# In Latin-1: letters stay or become lower case, everything else becomes a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))

# Distinct words a task counts before it passes them on (about 100 MB).
HELD_WORDS = 600_000

# Words of at least this many letters meet by their first or last half of it.
LONG_WORD = 48

# Odd multiplier of the polynomial hash of reduced words, modulo 2^64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def document_words(doc_id: object, text: str, slip: int) -> Iterator[tuple[bytes, int]]:
    """Words of one text in Latin-1 with their number.

    Where ``slip`` divides a checksum of id and word, one letter of the word is left out.
    """
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    # Characters outside Latin-1 turn into question marks, which separate words as they do.
    for word, n in Counter(text.encode("latin-1", "replace").translate(WORD_BYTES).split()).items():
        check = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
        if slip and check % slip == 0:
            at = check % len(word)
            word = word[:at] + word[at + 1 :]
        yield word, n


def count_words(docs: DataFrame, least_letters: int, least_count: int, slip: int = 0) -> DataFrame:
    """``word, n`` of the words with enough letters and occurrences in all texts; tasks send partial counts."""

    def as_batch(counts: Counter) -> pa.RecordBatch:
        words = [word.decode("latin-1") for word in counts]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                for word, n in document_words(doc_id, text, slip):
                    if len(word) >= least_letters:
                        counts[word] += n
                if len(counts) > HELD_WORDS:
                    yield as_batch(counts)
                    counts.clear()
        yield as_batch(counts)

    partial = docs.where(F.col("text").isNotNull()).select("doc_id", "text").mapInArrow(counted, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def reduced_keys(words: list[bytes], symbols: int, near: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the reduced forms of ``words``, all of one length, and which word each belongs to.

    With ``near``, those of all strings at most one edit away from them too, each once for each word.
    """
    size, base = len(words[0]), np.uint64(BASE)
    # A multiplicative hash deals the letters out; symbols count from 1.
    symbol = np.array([(b * 0x9E3779B1 % 2**32) * symbols // 2**32 + 1 for b in range(256)], dtype=np.uint64)
    reduced = symbol[np.frombuffer(b"".join(words), dtype=np.uint8).reshape(-1, size)]
    powers = np.cumprod(np.r_[np.uint64(1), np.full(size, base)], dtype=np.uint64)
    before = np.zeros((len(words), size + 1), dtype=np.uint64)  # hash of the letters before each place
    np.cumsum(reduced * powers[:-1], axis=1, dtype=np.uint64, out=before[:, 1:])
    whole = before[:, -1:]
    if not near:
        return whole.ravel(), np.arange(len(words))
    keys = [whole, before[:, :-1] + (whole - before[:, 1:]) * np.uint64(INVERSE)]
    for new in range(1, symbols + 1):
        keys.append(whole + (np.uint64(new) - reduced) * powers[:-1])
        keys.append(before + np.uint64(new) * powers + (whole - before) * base)
    found = np.sort(np.hstack(keys), axis=1)
    first = np.c_[np.ones(len(words), dtype=bool), found[:, 1:] != found[:, :-1]]
    return found[first], np.nonzero(first)[0]


def keyed(vocabulary: DataFrame, symbols: int, near: bool) -> DataFrame:
    """``vocabulary`` with ``key``: one row for each hash from ``reduced_keys``."""

    def expanded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word.encode("latin-1") for word in batch.column("word").to_pylist()]
            lengths = np.array([len(word) for word in words])
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                keys, owners = reduced_keys([words[row] for row in rows], symbols, near)
                columns = batch.take(pa.array(rows[owners])).columns
                yield pa.RecordBatch.from_arrays([*columns, pa.array(keys.view(np.int64))], ["word", "n", "key"])

    short = vocabulary.where(F.length("word") <= LONG_WORD)
    return short.mapInArrow(expanded, "word string, n long, key long")


def within_one_edit(a: str, b: str) -> bool:
    """Whether ``a`` and ``b`` are equal or one inserted, deleted or replaced letter apart, in linear time."""
    at = len(os.path.commonprefix([a, b]))
    return a[at + 1 :] in (b[at:], b[at + 1 :]) or a[at:] == b[at + 1 :]


@F.pandas_udf(T.BooleanType())
def long_words_near(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([within_one_edit(a, b) for a, b in zip(left, right)], dtype=bool)


def near_words(vocabulary: DataFrame, symbols: int) -> DataFrame:
    """``word, n, near, near_n``: each word of ``vocabulary`` with itself and all words one edit away."""
    side = ["key", F.col("word").alias("near"), F.col("n").alias("near_n")]
    columns = ["word", "n", "near", "near_n"]
    short = keyed(vocabulary, symbols, near=True).join(keyed(vocabulary, symbols, near=False).select(*side), "key")

    half = LONG_WORD // 2
    ends = F.array(F.concat(F.lit("<"), F.left("word", F.lit(half))), F.concat(F.lit(">"), F.right("word", F.lit(half))))
    long = vocabulary.where(F.length("word") >= LONG_WORD).withColumn("key", F.explode(ends))
    long = long.join(long.select(*side), "key").where(long_words_near("word", "near")).select(*columns)
    # Words of exactly that length meet both ways, and long ones by both ends.
    both = short.where(F.levenshtein("word", "near", 1) >= 0).select(*columns)
    return both.where(F.length("word") < LONG_WORD).union(both.where(F.length("word") == LONG_WORD).union(long).distinct())


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from each word of ``forms`` ends.

    A form is at least twice as frequent as its word, so chains are short; each round doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        joined = roots.join(further, F.col("root") == F.col("_word"), "left")
        roots = joined.select("word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved"))
        roots = roots.checkpoint()
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def group_spellings(
    docs: DataFrame, least_letters: int = 5, least_count: int = 3, slip: int = 0, symbols: int | None = None
) -> DataFrame:
    """Spelling variants among the words of all texts of ``docs``.

    Words are runs of Latin-1 letters, A-Z in lower case, with at least ``least_letters`` letters and ``least_count``
    occurrences. Two are near if one letter is inserted, deleted or replaced between them. A word's form is its most
    frequent near word (ties: first in code-point order), if that is at least twice as frequent as the word.
    ``slip`` leaves a letter out of one in that many words of a text, chosen by checksum, to plant
    misspellings. ``symbols`` is the size of the reduced alphabet, by default chosen by the number of words.

    Returns ``word, form, root, n, n_near, form_n``, one row for each word: ``root`` is the last form reached from
    it, or itself. ``form`` and ``form_n`` are null without a form. A null text has no words. Repeated
    rows count each. Other columns are ignored; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    vocabulary = count_words(docs, least_letters, least_count, slip).checkpoint()
    # So many symbols that the reduced words of common lengths are about as many as the words.
    symbols = symbols or max(4, round(vocabulary.count() ** (1 / 8)))
    other = F.col("near") != F.col("word")
    leading = F.min(F.when(other, F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))))
    near = near_words(vocabulary, symbols).groupBy("word", "n").agg(F.count_if(other).alias("n_near"), leading.alias("_lead"))
    leads = -F.col("_lead.n") >= 2 * F.col("n")
    words = near.select(
        "word", "n", "n_near", F.when(leads, F.col("_lead.word")).alias("form"), F.when(leads, -F.col("_lead.n")).alias("form_n")
    ).checkpoint()
    roots = follow_forms(words.where(F.col("form").isNotNull()))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
