"""Find which hashed strings of a corpus occur in more than one place, without a row for each.

Documents are dealt into groups by a hash of their id. A group asks about all its strings at once:
its distinct keys, dealt over buckets by hash, travel as packed arrays, each with the smallest
document that holds it. A bucket sees every group's keys that fall into it and answers, in the same
order, whether another group holds the key too and whether it does so in an earlier document. However
often a string occurs, a group sends it once, so no string can overload its bucket.

The number of shuffle partitions, the setting that sizes tasks to data, decides how many groups and buckets
there are: twice as many groups, because a group's arrays take several times the memory of its text, and
half as many buckets, because keys are compact and every group sends each bucket a row.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASKED = "grp int, bucket int, keys binary, docs binary"
ANSWERED = "grp int, bucket int, step int, codes binary"

# Answers about a key: held by this group alone; shared, and first here; shared, and earlier elsewhere.
ALONE, FIRST, LATER = 0, 1, 2

NO_ID = np.iinfo(np.int64).max  # documents without an id come after all others
MIX = np.uint64(0x9E3779B97F4A7C15)

# Bytes of text whose 64-bit values are held at a time, to stay in a core's cache.
SLICE = 1 << 16


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(df: DataFrame) -> int:
    return max(1, partitions(df) // 2)


def group_documents(docs: DataFrame) -> DataFrame:
    """``grp, doc_id, text`` with null texts empty; all rows of an id share a group."""
    group = F.pmod(F.xxhash64("doc_id"), F.lit(2 * partitions(docs))).cast("int")
    return docs.select(group.alias("grp"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def in_order(group: pa.Table) -> pa.Table:
    """The group's documents by id, so that every pass over them sees the same order."""
    return group.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def document_ids(group: pa.Table) -> np.ndarray:
    return group["doc_id"].fill_null(NO_ID).to_numpy()


class Keys:
    """Keys of a group's strings, in document order, and their packed questions and answers."""

    def __init__(self, keys: np.ndarray, buckets: int):
        self.unique, self.first, self.inverse = np.unique(keys, return_index=True, return_inverse=True)
        bucket = ((self.unique * MIX) >> np.uint64(33)) % np.uint64(buckets)
        self.order = np.argsort(bucket, kind="stable")
        self.buckets, self.starts = np.unique(bucket[self.order], return_index=True)

    def ask(self, group: int, docs: np.ndarray | None = None) -> pa.Table:
        """One row for each bucket. ``docs`` holds the document of every string; without it the answers
        tell only whether a key is shared."""
        keys = np.split(self.unique[self.order], self.starts[1:]) if len(self.starts) else []
        first = [np.empty(0)] * len(keys)
        if docs is not None and keys:
            first = np.split(docs[self.first[self.order]], self.starts[1:])
        return pa.table(
            {
                "grp": pa.array([group] * len(keys), pa.int32()),
                "bucket": pa.array(self.buckets.astype(np.int32), pa.int32()),
                "keys": pa.array([k.tobytes() for k in keys], pa.binary()),
                "docs": pa.array([d.astype("<i8").tobytes() for d in first], pa.binary()),
            }
        )

    def read(self, answers: pa.Table, step: int) -> np.ndarray:
        """The answer for every string, from the rows of one ``step``."""
        rows = answers.select(["step", "bucket", "codes"]).to_pylist()
        packed = b"".join(r["codes"] for r in sorted((r for r in rows if r["step"] == step), key=lambda r: r["bucket"]))
        codes = np.empty(len(self.unique), dtype=np.uint8)
        codes[self.order] = np.frombuffer(packed, dtype=np.uint8)
        return codes[self.inverse]


def answer(asked: DataFrame, step: int) -> DataFrame:
    """Answer the questions of all groups, bucket by bucket."""

    def answered(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k, "<u8") for k in table["keys"].to_pylist()]
        keys, docs = np.concatenate(parts), np.frombuffer(b"".join(table["docs"].to_pylist()), "<i8")
        order = np.lexsort((docs, keys)) if len(docs) else np.argsort(keys)
        ranked = keys[order]
        same = ranked[1:] == ranked[:-1]
        codes = np.zeros(len(keys), dtype=np.uint8)
        codes[order[1:][same]] = LATER
        codes[order[:-1][same & ~np.concatenate(([False], same[:-1]))]] = FIRST
        cuts = np.cumsum([len(p) for p in parts])[:-1]
        return pa.table(
            {
                "grp": table["grp"],
                "bucket": table["bucket"],
                "step": pa.array([step] * len(table), pa.int32()),
                "codes": pa.array([c.tobytes() for c in np.split(codes, cuts)], pa.binary()),
            }
        )

    return asked.groupBy("bucket").applyInArrow(answered, ANSWERED)


def rolling(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive 64-bit ``values``, built by doubling."""
    result, done, power, span = None, 0, values, 1
    while True:
        if length & span:
            if result is None:
                result = power
            else:
                n = len(values) - done - span + 1
                result = result[: max(n, 0)] + _power(done) * power[done : done + max(n, 0)]
            done += span
        if done == length:
            return result
        power = power[: max(len(power) - span, 0)] + _power(span) * power[span:]
        span *= 2


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(0xD6E8FEB86659FD93, exponent, 1 << 64))


def scramble(hashes: np.ndarray) -> np.ndarray:
    """Spread sums of products over all 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    return np.random.default_rng(1).integers(0, 1 << 64, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    base = 0xA0761D6478BD642F
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        factors = np.full(length, b, dtype=np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


def hash_spans(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of ``content``; starts and ends both ascend, and spans may overlap.

    A span's hash is a difference of two prefix sums, moved back to the power it would start with.
    """
    hashes, at = np.empty(len(starts), dtype=np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE, side="right")))
        begin, end = starts[at], ends[to - 1]
        powers, inverse = _powers(max(SLICE, int(end - begin)))
        values = byte_values()[content[begin:end]] * powers[: end - begin]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
        hashes[at:to] = (sums[ends[at:to] - begin] - sums[starts[at:to] - begin]) * inverse[starts[at:to] - begin]
        at = to
    return scramble(hashes)


def text_bytes(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes end to end, and where each text starts (with the end of the last)."""
    text = group["text"].combine_chunks()
    if isinstance(text, pa.ChunkedArray):
        text = text.chunk(0) if text.num_chunks else pa.array([], pa.string())
    wide = pa.types.is_large_string(text.type)
    _, offsets, data = text.buffers()
    if offsets is None or not len(text):
        return np.empty(0, np.uint8), np.zeros(len(text) + 1, dtype=np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return content[offsets[0] : offsets[-1]], offsets - offsets[0]


def texts_of(content: np.ndarray, keep: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The kept bytes of each text as an array of ``kind`` (large string or large binary)."""
    kept = np.concatenate(([0], np.cumsum(keep, dtype=np.int64)))[offsets]
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(kept), pa.py_buffer(content[keep])])


def cover(starts: np.ndarray, ends: np.ndarray, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a span."""
    change = np.bincount(starts, minlength=total + 1) - np.bincount(ends, minlength=total + 1)
    return np.cumsum(change[:total]) > 0
