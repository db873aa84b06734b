"""Near-duplicate documents: SimHash fingerprints linked by meet-in-the-middle ball hashing.

Two fingerprints within the radius meet halfway: each emits every variant of itself within half
the radius, and the pair has a variant in common. An odd radius leaves one bit over. It is absorbed
by blanking the fingerprint's blocks of bits in turn: some block holds at least one of the differing
bits, and with that block blanked the rest differ by an even number that meets halfway. With radius 3
and three blocks that is 131 variants for a fingerprint, where all variants within two bits are 2,081.

Variants are shuffled, sorted and compared with their neighbours. Colliding fingerprints are verified
on all 64 bits, and a collision group yields only enough links to connect it, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_refinery.operators.graph import connected_components
from sales_refinery.session import checkpoint_root

BITS = 64
HASH_SEED = 42

# Bits in a blanked block. Wide blocks give few variants but more chance collisions: with 22 bits,
# two unrelated fingerprints collide about once in 10^10 pairs.
WIDE_BLOCK = 22

# Collision groups above this size are split once more by narrow blocks, which bound a group's
# size whatever the data: at most 58 * 2^7 fingerprints agree on all but a 7-bit block and one bit.
LARGE_GROUP = 2_048
NARROW_BLOCK = 7


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """SimHash of every whole text of ``docs``: ``doc_id, fingerprint`` (the 64 bits as a long).

    Texts are lower-cased (A-Z only) and split at ASCII white space. Every run of ``shingle_words``
    words, repeats included, is hashed with XXH64; a bit is set if more than half the hashes set
    it. A text with fewer words is one shingle; one without words, or null, has fingerprint 0.
    """

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from xxhash import xxh64_intdigest

        for texts in batches:
            yield pd.Series([_simhash(t, shingle_words, xxh64_intdigest) for t in texts], dtype="int64")

    return docs.select("doc_id", simhash(F.coalesce("text", F.lit(""))).alias("fingerprint"))


def _simhash(text: str, size: int, digest) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(size, len(words))))))
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def variant_masks(radius: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks that make a fingerprint's variants: ``(fingerprint & keep) ^ flip`` for each pair.

    Blanked bits hold the block's number, so variants of different blocks seldom meet.
    """
    full = (1 << BITS) - 1
    blocks = [(s, min(block, BITS - s)) for s in range(0, BITS, block)] if radius % 2 else [(0, 0)]
    keep, flip = [], []
    for number, (start, width) in enumerate(blocks):
        rest = [1 << b for b in range(BITS) if not start <= b < start + width]
        tag = (number % (1 << width)) << start
        for n in range(radius // 2 + 1):
            for bits in combinations(rest, n):
                keep.append(full ^ (((1 << width) - 1) << start))
                flip.append(sum(bits) | tag)
    return np.array(keep, dtype=np.uint64), np.array(flip, dtype=np.uint64)


def spanning_links(keys: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """Links (rows of two) that connect the ``prints`` under one key within ``radius`` of each other.

    ``keys`` is sorted. A group of n prints gives fewer than n links, except that a large group is
    split by narrower blocks first, whose groups can repeat a link.
    """
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    starts, sizes = edges[:-1], np.diff(edges)
    pairs = starts[sizes == 2]
    pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= radius]
    found = [np.stack((prints[pairs], prints[pairs + 1]), axis=1)]
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        group = np.unique(prints[start : start + size])
        if len(group) <= LARGE_GROUP:
            found.append(_connect(group, radius))
        else:
            found.append(_split_links(group, radius))
    return np.concatenate(found)


def _split_links(group: np.ndarray, radius: int) -> np.ndarray:
    """Links of a large group through the variants of narrow blocks."""
    keep, flip = variant_masks(radius, NARROW_BLOCK)
    keys = ((group[:, None] & keep) ^ flip).ravel()
    order = np.argsort(keys)
    keys, prints = keys[order], group[order // len(keep)]
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    runs = np.flatnonzero(np.diff(edges) > 1)
    found = [_connect(np.unique(prints[edges[r] : edges[r + 1]]), radius) for r in runs]
    return np.unique(np.concatenate([*found, np.empty((0, 2), np.uint64)]), axis=0)


def _connect(rest: np.ndarray, radius: int) -> np.ndarray:
    """Breadth-first links: each print reached links to the unreached ones near it."""
    found, queue = [np.empty((0, 2), np.uint64)], []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        node = queue.pop()
        near = np.bitwise_count(rest ^ node) <= radius
        if near.any():
            reached, rest = rest[near], rest[~near]
            found.append(np.stack((np.full_like(reached, node), reached), axis=1))
            queue.extend(reached)
    return np.concatenate(found)


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has one column of distinct, non-null fingerprints. Pairs further apart are never
    linked; of a group of close ones only a spanning set of links is returned.
    """
    keep, flip = (m.view(np.int64).tolist() for m in variant_masks(radius, WIDE_BLOCK))
    masks = F.array(*(F.struct(F.lit(k).alias("keep"), F.lit(f).alias("flip")) for k, f in zip(keep, flip)))
    value = F.col(prints.columns[0])
    variants = prints.select(value.alias("fingerprint"), F.explode(masks).alias("m")).select(
        F.col("m.keep").bitwiseAND(F.col("fingerprint")).bitwiseXOR(F.col("m.flip")).alias("variant"), "fingerprint"
    )

    def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(keys: np.ndarray, values: np.ndarray) -> pd.DataFrame:
            return pd.DataFrame(spanning_links(keys, values.view(np.uint64), radius).view(np.int64), columns=["a", "b"])

        held: list[tuple[np.ndarray, np.ndarray]] = []  # batches since the start of the group now open
        for batch in batches:
            if batch.empty:
                continue
            held.append((batch["variant"].to_numpy(), batch["fingerprint"].to_numpy()))
            newest = held[-1][0][-1]
            if held[0][0][0] != newest:
                keys, values = map(np.concatenate, zip(*held))
                cut = int(np.searchsorted(keys, newest))
                yield links(keys[:cut], values[:cut])
                held = [(keys[cut:], values[cut:])]
        if held:
            yield links(*map(np.concatenate, zip(*held)))

    # Sorting keeps equal variants together whatever the number of partitions.
    sorted_variants = variants.repartition("variant").sortWithinPartitions("variant")
    return sorted_variants.mapInPandas(verified, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, fingerprint, component_id``.

    Documents are linked if their fingerprints differ in ``radius`` bits or fewer, and
    ``component_id`` is the smallest doc_id that links lead to, the document's own included.
    ``fingerprint`` is 16 lowercase hex digits. One row for each input row, repeated or not. Null
    and wordless texts have fingerprint 0 and are linked like any other. A document without an id
    still links others; ``component_id`` is null only if no document of its group has an id.
    Other columns are ignored; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    reached = connected_components(near_links(first.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    groups = first.join(reached, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = groups.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
