"""Remove passages that occur earlier in the corpus, found through difference-cover anchors.

A passage is ``LENGTH`` words. Hashing every one would compare the whole corpus with itself; instead
short windows are hashed only where their position, modulo a period, lies in a difference cover. For
any two shifts the cover holds two positions that far apart, so two equal passages always have an
anchor at the same place inside, wherever they stand in their documents. Only passages around an
anchor that occurs elsewhere are then hashed in full and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .shared_keys import (
    ALONE,
    ASKED,
    LATER,
    Keys,
    answer,
    bucket_count,
    cover,
    document_ids,
    group_documents,
    hash_spans,
    in_order,
    rolling,
    scramble,
    text_bytes,
    texts_of,
)

LENGTH = 20

# Differences of these numbers give every remainder modulo 13.
PERIOD, COVER = 13, (0, 1, 3, 9)

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class Words:
    """Words of a group's texts: where they start and end, their hashes and their documents."""

    def __init__(self, group: pa.Table):
        self.content, self.offsets = text_bytes(group)
        word = ~SPACE[self.content]
        edge = np.zeros(len(word) + 1, dtype=bool)
        edge[self.offsets] = True
        blank = np.concatenate(([True], ~word, [True]))
        self.starts = np.flatnonzero(word & (blank[:-2] | edge[:-1]))
        self.ends = np.flatnonzero(word & (blank[2:] | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, self.offsets)  # first word of each document, and the total
        counts = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(counts)), counts)
        self.place = np.arange(len(self.starts)) - np.repeat(self.first[:-1], counts)
        self.left = np.repeat(self.first[1:], counts) - np.arange(len(self.starts))
        self.hashes = hash_spans(self.content, self.starts, self.ends)

    def passages(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``length`` words within one document, and the runs' hashes."""
        starts = np.flatnonzero(self.left >= length)
        return starts, scramble(rolling(self.hashes, length)[starts]) if len(starts) else np.empty(0, np.uint64)


def anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the short windows at cover positions."""
    starts, hashes = words.passages(length - PERIOD + 1)
    chosen = np.isin(np.arange(PERIOD), COVER)[words.place[starts] % PERIOD]
    return starts[chosen], hashes[chosen]


def candidates(words: Words, length: int, answers: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Passages that hold an anchor found more than once, here or in another group."""
    at, hashes = anchors(words, length)
    keys = Keys(hashes, buckets)
    repeated = (np.bincount(keys.inverse, minlength=len(keys.unique)) > 1)[keys.inverse]
    repeated |= keys.read(answers, 0) != ALONE
    starts, hashes = words.passages(length)
    near = np.zeros(len(words.starts) + 1, dtype=np.int64)
    near[at[repeated] + 1] = 1
    near = np.cumsum(near)
    chosen = near[np.minimum(starts + PERIOD, len(words.starts))] > near[starts]
    return starts[chosen], hashes[chosen]


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` without the passages of ``length`` words that start earlier in the corpus.

    Words are runs of anything but ASCII white space. A word goes if a run of ``length`` words over it
    also starts in a document with a smaller doc_id or earlier in its own; runs are judged on the input,
    not on what is left. Returns ``doc_id, n_words, n_removed, kept`` (the kept words joined by single
    spaces), one row for each input row. Null and empty texts have no words. Rows that share an id are
    ordered by their text; those without an id come last. Other columns are ignored; an empty table
    gives an empty result. ``length`` must be at least 13. Runs are compared by 64-bit hashes.
    """
    buckets = bucket_count(docs)
    grouped = group_documents(docs)

    def ask_anchors(group: pa.Table) -> pa.Table:
        number, group = group["grp"][0].as_py(), in_order(group)
        return Keys(anchors(Words(group), length)[1], buckets).ask(number)

    def ask_passages(group: pa.Table, answers: pa.Table) -> pa.Table:
        number, group = group["grp"][0].as_py(), in_order(group)
        words = Words(group)
        at, hashes = candidates(words, length, answers, buckets)
        return Keys(hashes, buckets).ask(number, document_ids(group)[words.doc[at]])

    def remove(group: pa.Table, answers: pa.Table) -> pa.Table:
        group = in_order(group)
        words = Words(group)
        at, hashes = candidates(words, length, answers, buckets)
        keys = Keys(hashes, buckets)
        again = keys.first[keys.inverse] != np.arange(len(at))
        at = at[again | (keys.read(answers, 1) == LATER)]
        gone = cover(at, at + length, len(words.starts))
        return _kept(group, words, gone)

    repeated = answer(grouped.groupBy("grp").applyInArrow(ask_anchors, ASKED), 0)
    both = grouped.groupBy("grp").cogroup(repeated.groupBy("grp")).applyInArrow(ask_passages, ASKED)
    answers = repeated.union(answer(both, 1))
    return grouped.groupBy("grp").cogroup(answers.groupBy("grp")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string"
    )


def _kept(group: pa.Table, words: Words, gone: np.ndarray) -> pa.Table:
    """Each document's counts and its kept words joined by single spaces."""
    stay = np.flatnonzero(~gone)
    # A kept word brings the white space after it along as one space, except the document's last.
    last = np.concatenate((words.doc[stay][1:] != words.doc[stay][:-1], [True]))[: len(stay)]
    change = np.zeros(len(words.content) + 2, dtype=np.int8)
    change[words.starts[stay]] += 1
    change[words.ends[stay] + ~last] -= 1
    keep = np.cumsum(change, dtype=np.int8)[: len(words.content)] > 0
    content = np.where(SPACE[words.content], np.uint8(0x20), words.content)
    removed = np.concatenate(([0], np.cumsum(gone, dtype=np.int64)))[words.first]
    return pa.table(
        {
            "doc_id": group["doc_id"],
            "n_words": pa.array(np.diff(words.first), pa.int64()),
            "n_removed": pa.array(np.diff(removed), pa.int64()),
            "kept": texts_of(content, keep, words.offsets, pa.large_string()).cast(pa.string()),
        }
    )
