"""Remove byte strings that an earlier document holds, by interval expansion on a suffix order.

A string of ``length`` bytes counts as repeated if it starts in an earlier document too. Equal prefixes
are found on a Burrows-Wheeler transform: an interval of the suffix order holds all suffixes with one
prefix, and one backward step turns it into the intervals of that prefix with a byte put before it.
Going breadth first finds the borders between suffixes in order of their common prefix. Expansion stops
at ``length``; suffixes without a border between them agree on that many bytes.

Sorting a whole corpus's suffixes in one place is impossible, and most of them match nothing. So strings
are first dealt out by content: all strings of ``length`` bytes whose smallest hashed 16-byte part is the
same lie together, and neighbours in a text that share that part form one stretch. Stretches whose part
no other document holds are settled, exact copies of a stretch are sorted once, and every bucket expands
the intervals of its own stretches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .shared_keys import (
    ALONE,
    ASKED,
    LATER,
    MIX,
    SLICE,
    Keys,
    answer,
    bucket_count,
    byte_values,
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

LENGTH = 50
PART = 16

# Bytes that no UTF-8 text holds: between stretches, and once at the end.
BETWEEN, END = 0xFF, 0xFE

# Bytes of stretches sorted together, unless one shared part needs more.
SORTED_BYTES = 1 << 17

STRETCHES = "grp int, bucket int, content binary, sizes binary, parts binary, docs binary"


class Stretches:
    """Runs of consecutive ``length``-byte strings with the same smallest part, in a group's texts."""

    def __init__(self, group: pa.Table, length: int):
        self.content, self.offsets = text_bytes(group)
        ids = document_ids(group)
        valid = np.ones(len(self.content), dtype=bool)
        for back in range(1, length):
            near_end = self.offsets[1:] - back
            valid[near_end[near_end >= 0]] = False
        starts, parts = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for begin in range(0, len(self.content) - length + 1, SLICE):
            lead = min(begin, 1)  # one string more, to see whether the first goes on with a stretch
            values = byte_values()[self.content[begin - lead : begin + SLICE + length - 1]]
            smallest = sliding_minimum(scramble(rolling(values, PART)), length - PART + 1)
            own = valid[begin - lead : begin - lead + len(smallest)]
            new = own.copy()
            new[1:] &= ~own[:-1] | (smallest[1:] != smallest[:-1])
            at = np.flatnonzero(new[lead:]) + lead
            starts.append(at + begin - lead)
            parts.append(smallest[at])
        self.starts, self.parts = np.concatenate(starts), np.concatenate(parts)
        doc = np.searchsorted(self.offsets, self.starts, side="right") - 1
        self.ids = ids[doc]
        # The last string of a stretch starts before the next stretch and fits into its document.
        following = np.append(self.starts[1:], len(self.content))
        self.ends = np.minimum(following + length - 1, self.offsets[doc + 1])

    def choose(self, chosen: np.ndarray) -> None:
        self.starts, self.ends, self.parts, self.ids = (x[chosen] for x in (self.starts, self.ends, self.parts, self.ids))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if width > span else values


def held_elsewhere(stretches: Stretches, answers: pa.Table, buckets: int) -> np.ndarray:
    """Stretches whose part another document holds, in this group or another."""
    keys = Keys(stretches.parts, buckets)
    last = np.empty(len(keys.unique), dtype=np.int64)
    last[keys.inverse] = np.arange(len(keys.inverse))
    several = stretches.ids[last] != stretches.ids[keys.first]
    return several[keys.inverse] | (keys.read(answers, 0) != ALONE)


def suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes sorted by their first ``depth`` bytes or more, and which differ from the one before in 8."""
    size = len(text)
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    keys = np.ndarray(size, ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(keys)
    border = first = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))
    sorted_bytes = 8
    while sorted_bytes < depth and not border.all():
        rank = np.empty(size, dtype=np.uint64)
        rank[order] = np.cumsum(border, dtype=np.uint64)
        keys = rank * np.uint64(size + 1)
        keys[:-sorted_bytes] += rank[sorted_bytes:]
        order = np.argsort(keys)
        border = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))
        sorted_bytes *= 2
    return order, first


def equal_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of ``text`` and the starts of its runs that agree on ``length`` (over 8) bytes.

    ``text`` ends in a byte that occurs nowhere else in it.
    """
    order, first = suffix_order(text, length)
    size = len(text)
    transform = text[order - 1]
    by_byte = np.argsort(transform, kind="stable")
    step_back = np.empty(size, dtype=np.int64)  # where the suffix one byte longer stands
    step_back[by_byte] = np.arange(size)
    before, after = np.full(size, -1), np.full(size, size)  # nearest places with the same byte
    alike = transform[by_byte[1:]] == transform[by_byte[:-1]]
    after[by_byte[:-1][alike]] = by_byte[1:][alike]
    before[by_byte[1:][alike]] = by_byte[:-1][alike]

    border = np.append(first, True)
    lows = np.flatnonzero(first)
    highs = np.append(lows[1:], size)
    for _ in range(8, length):
        sizes = highs - lows
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(lows - ends + sizes, sizes)
        opens = step_back[places[before[places] < np.repeat(lows, sizes)]]
        closes = step_back[places[after[places] >= np.repeat(highs, sizes)]] + 1
        # Each byte that an interval steps back to opens and closes one interval; they don't overlap.
        opens.sort()
        closes.sort()
        new = ~border[closes]
        lows, highs = opens[new], closes[new]
        border[highs] = True
    return order, np.flatnonzero(border[:-1])


def later_strings(content: np.ndarray, sizes: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """For every string of ``length`` bytes in the stretches: does one with a smaller id hold it?"""
    ends = np.cumsum(sizes + 1)
    text = np.full(ends[-1] + 1, BETWEEN, dtype=np.uint8)
    text[-1] = END
    inside = np.ones(ends[-1], dtype=bool)
    inside[ends - 1] = False
    text[:-1][inside] = content
    order, runs = equal_prefixes(text, length)
    owner = np.append(np.repeat(ids, sizes + 1), np.iinfo(np.int64).max)[order]
    smallest = np.repeat(np.minimum.reduceat(owner, runs), np.diff(np.append(runs, len(text))))
    later = np.empty(len(text), dtype=bool)
    later[order] = owner > smallest
    starts = ends - sizes - 1
    return later[:-1][cover(starts, starts + sizes - length + 1, len(text) - 1)]


def remove_earlier_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` without the bytes covered by a ``length``-byte string that an earlier document holds.

    Texts are taken as UTF-8 bytes; strings never cross documents and are judged on the input, not on
    what is left. Earlier means a smaller doc_id, so repeats within one document stay, and so do repeats
    among rows that share an id; documents without an id come after all others. Returns ``doc_id,
    n_bytes, n_removed, n_spans`` (maximal removed runs) and ``kept`` (the other bytes, joined), one row
    for each input row. Null texts count as empty. Other columns are ignored; an empty table gives an
    empty result. ``length`` must be at least 16. Whole copies are recognised by 64-bit hashes.
    """
    buckets = bucket_count(docs)
    grouped = group_documents(docs)

    def shared_stretches(group: pa.Table, answers: pa.Table) -> tuple[Stretches, Keys]:
        stretches = Stretches(group, length)
        stretches.choose(held_elsewhere(stretches, answers, buckets))
        return stretches, Keys(hash_spans(stretches.content, stretches.starts, stretches.ends), buckets)

    def ask_parts(group: pa.Table) -> pa.Table:
        stretches = Stretches(in_order(group), length)
        return Keys(stretches.parts, buckets).ask(group["grp"][0].as_py())

    def ask_copies(group: pa.Table, answers: pa.Table) -> pa.Table:
        stretches, keys = shared_stretches(in_order(group), answers)
        return keys.ask(group["grp"][0].as_py(), stretches.ids)

    def send_first_copies(group: pa.Table, answers: pa.Table) -> pa.Table:
        stretches, keys = shared_stretches(in_order(group), answers)
        stretches.choose(first_copies(keys, answers))
        bucket = ((stretches.parts * MIX) >> np.uint64(33)) % np.uint64(buckets)
        rows = []
        for b in np.unique(bucket):
            own = np.flatnonzero(bucket == b)
            sizes = stretches.ends[own] - stretches.starts[own]
            content = _gather(stretches.content, stretches.starts[own], sizes)
            columns = content, sizes.astype("<i8"), stretches.parts[own], stretches.ids[own]
            rows.append((group["grp"][0].as_py(), int(b), *(c.tobytes() for c in columns)))
        fields = [("grp", pa.int32()), ("bucket", pa.int32())] + [(c, pa.binary()) for c in ("content", "sizes", "parts", "docs")]
        return pa.table([pa.array([r[i] for r in rows], t) for i, (_, t) in enumerate(fields)], schema=pa.schema(fields))

    def expand(table: pa.Table) -> pa.Table:
        content, sizes, parts, ids = (
            np.frombuffer(b"".join(table[c].to_pylist()), t)
            for c, t in (("content", np.uint8), ("sizes", "<i8"), ("parts", "<u8"), ("docs", "<i8"))
        )
        later = np.zeros(int((sizes - length + 1).sum()), dtype=np.uint8)
        begins, outs = np.cumsum(sizes) - sizes, np.cumsum(sizes - length + 1) - (sizes - length + 1)
        order = np.argsort(parts, kind="stable")
        total, last = np.cumsum(sizes[order]), np.append(parts[order][1:] != parts[order][:-1], True)
        start = 0
        while start < len(order):
            full = np.searchsorted(total, (total[start - 1] if start else 0) + SORTED_BYTES)
            stop = min(full, len(order) - 1)
            stop += int(np.argmax(last[stop:])) + 1
            own = order[start:stop]
            flags = later_strings(_gather(content, begins[own], sizes[own]), sizes[own], ids[own], length)
            counts = sizes[own] - length + 1
            later[np.arange(len(flags)) + np.repeat(outs[own] - np.cumsum(counts) + counts, counts)] = flags
            start = stop
        ends = np.cumsum([len(s) // 8 for s in table["sizes"].to_pylist()])
        cuts = np.cumsum(sizes - length + 1)[ends - 1][:-1]
        return pa.table(
            {
                "grp": table["grp"],
                "bucket": table["bucket"],
                "step": pa.array([2] * len(table), pa.int32()),
                "codes": pa.array([f.tobytes() for f in np.split(later, cuts)], pa.binary()),
            }
        )

    def remove(group: pa.Table, answers: pa.Table) -> pa.Table:
        group = in_order(group)
        stretches, keys = shared_stretches(group, answers)
        first = first_copies(keys, answers)
        copies = stretches.ids > stretches.ids[keys.first[keys.inverse]]
        copies |= keys.read(answers, 1) == LATER
        starts, ends = [stretches.starts[copies]], [stretches.ends[copies]]
        # The others stand in the document that holds the first copy, whose strings were expanded.
        bucket = ((stretches.parts[first] * MIX) >> np.uint64(33)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        rows = sorted((r for r in answers.to_pylist() if r["step"] == 2), key=lambda r: r["bucket"])
        later = np.frombuffer(b"".join(r["codes"] for r in rows), np.uint8)
        counts = (stretches.ends - stretches.starts - length + 1)[first]
        begins = np.empty(len(first), dtype=np.int64)
        begins[order] = np.cumsum(counts[order]) - counts[order]
        place = np.full(len(keys.unique), -1)
        place[keys.inverse[first]] = begins
        rest = np.flatnonzero(~copies)
        counts = (stretches.ends - stretches.starts)[rest] - length + 1
        shift = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        strings = np.repeat(stretches.starts[rest], counts) + shift
        strings = strings[later[np.repeat(place[keys.inverse[rest]], counts) + shift] > 0]
        starts.append(strings)
        ends.append(strings + length)
        gone = cover(np.concatenate(starts), np.concatenate(ends), len(stretches.content))
        return _kept(group, stretches.content, stretches.offsets, gone)

    repeated = answer(grouped.groupBy("grp").applyInArrow(ask_parts, ASKED), 0)
    copies = grouped.groupBy("grp").cogroup(repeated.groupBy("grp")).applyInArrow(ask_copies, ASKED)
    known = repeated.union(answer(copies, 1))
    sent = grouped.groupBy("grp").cogroup(known.groupBy("grp")).applyInArrow(send_first_copies, STRETCHES)
    known = known.union(sent.groupBy("bucket").applyInArrow(expand, repeated.schema))
    return grouped.groupBy("grp").cogroup(known.groupBy("grp")).applyInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def first_copies(keys: Keys, answers: pa.Table) -> np.ndarray:
    """Of each distinct stretch whose first copy is in this group: where that copy stands."""
    return np.sort(keys.first[keys.read(answers, 1)[keys.first] != LATER])


def _gather(content: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of several spans, end to end."""
    return content[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]


def _kept(group: pa.Table, content: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> pa.Table:
    """Each document's counts and the bytes that stay."""
    edge = np.zeros(len(gone) + 1, dtype=bool)
    edge[offsets] = True
    begins = gone & (edge[:-1] | ~np.concatenate(([False], gone[:-1])))
    removed, spans = (np.concatenate(([0], np.cumsum(x, dtype=np.int64)))[offsets] for x in (gone, begins))
    return pa.table(
        {
            "doc_id": group["doc_id"],
            "n_bytes": pa.array(np.diff(offsets), pa.int64()),
            "n_removed": pa.array(np.diff(removed), pa.int64()),
            "n_spans": pa.array(np.diff(spans), pa.int64()),
            "kept": texts_of(content, ~gone, offsets, pa.large_binary()).cast(pa.binary()),
        }
    )
