"""Packing: every token in one place, within all capacities, and close to the fewest sequences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sales_refinery.llm import packing, queries
from sales_refinery.llm.queries import tokenizer_file

TEXTS = [
    None, "", " ", "One short text.", "special <|endoftext|> inside", "É ñ 漢字 🎉 \U00010940 x", "word " * 700, "word " * 700,
    "a" * 5_000, "x y " * 20, "0 1\n\t2  3   ",
]


@pytest.fixture(scope="module")
def definition():
    return tokenizer_file("byte_bpe_50k.json").decode()


def check(rows, texts, definition, tokens, documents=None, attention=None):
    """Compare pieces with the library's ids; return the number of sequences and of tokens."""
    library = Tokenizer.from_str(definition)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == {i for i, _ in texts}
    for i, text in texts:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [sum(r.length for r in own[:n]) for n in range(len(own))]
        assert sum(r.length for r in own) == len(ids)
        assert len({r.length for r in own[1:]}) <= 1
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == [sum(r.length for r in rows[:n]) for n in range(len(rows))]
        assert sum(r.length for r in rows) <= tokens
        assert documents is None or len(rows) <= documents
        assert attention is None or sum(r.length**2 for r in rows) <= attention
    return len(sequences), sum(r.length for rows in sequences.values() for r in rows)


def test_odd_texts_under_every_constraint(spark, definition):
    texts = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts], "doc_id int, text string, length int, offset string")
    for limits in ({}, {"max_documents": 2}, {"max_attention": 90**2}, {"rule": "dot", "max_documents": 3}):
        rows = packing.pack_documents(docs, definition, max_tokens=100, **limits).collect()
        check(rows, texts, definition, 100, limits.get("max_documents"), limits.get("max_attention"))
    assert packing.pack_documents(docs.where("doc_id < 0"), definition).count() == 0
    with pytest.raises(ValueError, match="rule"):
        packing.pack_documents(docs, definition, rule="first")


def test_repeated_rows_and_missing_ids_keep_their_places(spark, definition):
    docs = spark.createDataFrame([(None, "a b c")] * 50 + [(7, "a b c")] * 50, "doc_id long, text string")
    rows = packing.pack_documents(docs, definition, max_tokens=10).collect()
    assert len(rows) == 100 and len({(r.sequence_id, r.offset) for r in rows}) == 100
    assert len({r.sequence_id for r in rows}) == 50  # four tokens each, so two fill a sequence


def test_stored_documents_fill_their_sequences(spark, definition):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = [(r.doc_id, r.text) for r in queries.read_table(spark, folder, "documents").collect()]
    found = queries.packed_sequences(spark, folder)
    sequences, tokens = check(found.collect(), texts, definition, 2048)
    assert sequences <= -(-tokens // 2048) * 1.005 + 1
    assert sorted(found.collect()) == sorted(queries.packed_sequences(spark, folder).collect())


def test_rules_choose_different_sequences():
    for rule, expected in (("norm", 1), ("dot", 0)):
        sequences = packing.OpenSequences((100, 100, 10_000), (1.0, 0.0, 0.0), rule)
        assert [sequences.place(n)[0] for n in (60, 70)] == [0, 1]
        assert sequences.place(20) == (expected, (60, 70)[expected])
