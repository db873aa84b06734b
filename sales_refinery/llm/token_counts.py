"""Count the tokens of whole texts without shuffling or exploding their pre-tokens.

A byte-level BPE never merges across pre-tokens, so a text's token count is the sum over its
pre-tokens. Two tiers supply those lengths inside each task:

1. a compact table of frequent pre-tokens, broadcast once. A BPE vocabulary lists the commonest
   words of its language by construction, so the table is derived from the vocabulary itself and
   its size is bounded by it, whatever the corpus;
2. a cache in each Python worker for every other pre-token, filled by encoding misses in batches.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pretokens import split_pretokens

# Pre-tokens that a worker's cache may hold before it starts afresh (about 100 MB).
CACHE_ENTRIES = 600_000


def load_tokenizer(definition: str):
    """Tokenizer from its JSON definition, using one thread as Spark runs a worker per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def encoded_lengths(tokenizer, texts: list[str]) -> list[int]:
    return [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def frequent_lengths(definition: str) -> dict[str, int]:
    """Token count of every vocabulary entry that is a pre-token of its own."""
    tokenizer = load_tokenizer(definition)
    entries = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    words = [w for w in dict.fromkeys(entries) if "�" not in w and split_pretokens(w) == [w]]
    return dict(zip(words, encoded_lengths(tokenizer, words)))


def count_tokens(docs: DataFrame, definition: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every whole text of ``docs``.

    ``definition`` is the JSON text of a byte-level BPE tokenizer. Special strings inside texts
    count as the library reads them by default (one token each); no special token is added.

    Returns ``doc_id, n_bytes, n_tokens, over_limit`` (more than ``limit`` tokens), one row for
    each input row, repeated or not. A null text counts as empty (0 tokens). Other columns of
    ``docs`` are ignored. An empty table gives an empty result.
    """
    special = [t["content"] for t in json.loads(definition)["added_tokens"]]
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent_lengths(definition), special))

    @F.pandas_udf("long")
    def token_count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        definition, frequent, special = shared.value
        tokenizer = load_tokenizer(definition)
        cache: dict[str, int] = {}
        for texts in batches:
            counts = []
            for text in texts:
                if any(s in text for s in special):
                    counts.append(len(tokenizer.encode(text, add_special_tokens=False)))
                    continue
                words = split_pretokens(text)
                lengths = list(map(frequent.get, words))
                if None in lengths:
                    rest = [w for w, n in zip(words, lengths) if n is None]
                    misses = list({w for w in rest if w not in cache})
                    if len(cache) + len(misses) > CACHE_ENTRIES:
                        cache.clear()
                        misses = list(set(rest))
                    if misses:
                        cache.update(zip(misses, encoded_lengths(tokenizer, misses)))
                    counts.append(sum(filter(None, lengths)) + sum(map(cache.__getitem__, rest)))
                else:
                    counts.append(sum(lengths))
            yield pd.Series(counts, dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
