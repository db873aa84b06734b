"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from sales_refinery.llm import queries, spelling

LOWER = {c: c + 32 for c in range(65, 91)}


def counted(docs, slip):
    counts = Counter()
    for i, text in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            h = zlib.crc32(f"{i}:{word}".encode())
            if slip and h % slip == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])


def expected(docs, slip=0):
    words = counted(docs, slip)
    # Words one edit apart become equal when each loses one letter, or none.
    meet = defaultdict(set)
    for w in words:
        for key in {w, *(w[:i] + w[i + 1 :] for i in range(len(w)))}:
            meet[key].add(w)
    near = defaultdict(set)
    for group in meet.values():
        for a in group:
            near[a].update(b for b in group if one_edit(a, b))
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 2 * n else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return rows


def test_stored_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = [(r.doc_id, r.text) for r in queries.read_table(spark, folder, "documents").collect()]
    found = queries.spelling_variants(spark, folder).collect()
    rows = expected(docs, slip=97)
    assert len(found) == len(rows) and set(map(tuple, found)) == rows


LONG = "abcdefghij" * 4
TEXTS = [
    None,
    "",
    "colour " * 40 + "color " * 18 + "colur " * 6 + "Colr5COLOR",
    "Étésx×ÿ9étésx×ÿ " * 3 + "étésx× " * 9 + "naïve一naive " * 5,
    "aaaaa aaaaaa aaaaaaa ababab bababa " * 4 + "aaaaa " * 30,
    # Lengths around the one from which words meet by their ends.
    " ".join(f"{LONG}{end} " * 3 for end in ("klmnopq", "klmnopqr", "klmnopqrs", "klmnopqrst", "xlmnopqr", "klmnopqx")),
    f"{LONG * 10}k " * 3 + f"{LONG * 10} " * 8 + f"x{LONG * 10} " * 3,
]


@pytest.mark.parametrize("symbols", [None, 1, 9])
def test_odd_words(spark, symbols, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 2)
    docs = list(enumerate(TEXTS))
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id int, text string, n int, word string")
    found = spelling.group_spellings(table, symbols=symbols).collect()
    rows = expected(docs)
    assert len(found) == len(rows) and set(map(tuple, found)) == rows
    assert spelling.group_spellings(table.where("doc_id < 2")).count() == 0


def test_chains_of_forms_end_at_the_most_frequent(spark):
    text = " ".join((word + " ") * n for word, n in (("steep", 3), ("steer", 6), ("steel", 5), ("sheer", 12), ("cheer", 24), ("cheers", 48)))
    rows = spark.createDataFrame([(None, text)], "doc_id long, text string")
    found = {r.word: (r.form, r.root) for r in spelling.group_spellings(rows).collect()}
    assert found["steep"] == ("steer", "cheers") and found["cheers"] == (None, "cheers")
