"""Token counts and BPE round trips against the tokenizer libraries themselves."""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from sales_refinery.llm import byte_bpe, pretokens, token_counts
from sales_refinery.llm.queries import tokenizer_file

TEXTS = [
    None,
    "",
    " ",
    "a",
    "Plain words, it's 12345 numbers!",
    "  leading\n\n\tand trailing \r\n ",
    "don't we'll I'D They'RE",
    "special <|endoftext|> inside <|endoftext|>",
    "É ñ ß 漢字かな 🎉🎉 ՘ \U00010940   x",
    "\x00\x01\x7f\x85 ​﻿",
    "aaaa" * 3000,
    "word " * 4000,
    "word " * 4000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 0, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, e string")


def test_settled_characters_have_one_class_in_both_engines():
    settled = "".join(filter(regex.compile(f"[{pretokens.SETTLED}]").match, map(chr, range(0xD800))))
    for kind in (r"\p{L}", r"\p{N}", r"\s"):
        split = pre_tokenizers.Split(Regex(kind), "removed", invert=True)
        assert {c for c, _ in split.pre_tokenize_str(settled)} == set(regex.findall(kind, settled))


def test_counts_match_the_library(docs):
    library = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    result = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json").decode(), limit=5)
    assert result.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    found = {r.doc_id: r[1:] for r in result.collect()}
    for i, text in [*enumerate(TEXTS), (None, "no id")]:
        n = len(library.encode(text or "", add_special_tokens=False))
        assert found[i] == (len((text or "").encode()), n, n > 5)


def test_counts_survive_a_full_cache(docs, monkeypatch):
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    expected = token_counts.count_tokens(docs, definition).collect()
    monkeypatch.setattr(token_counts, "CACHE_ENTRIES", 2)
    assert token_counts.count_tokens(docs, definition).collect() == expected


def test_ids_match_the_library_and_decode_to_the_text(docs):
    content = tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    library = tiktoken.Encoding("test", pat_str=pretokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r for r in byte_bpe.encode_texts(docs, content, keep_ids=True).collect()}
    assert len(found) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        ids = np.array(library.encode_ordinary(text or ""), dtype="<u4").tobytes()
        assert bytes(found[i].token_ids) == ids, i
        assert found[i].n_tokens == len(ids) // 4
        assert found[i].ids_sha256 == hashlib.sha256(ids).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_tables_give_empty_results(docs):
    none = docs.where(F.lit(False))
    assert token_counts.count_tokens(none, tokenizer_file("byte_bpe_50k.json").decode()).count() == 0
    assert byte_bpe.encode_texts(none, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0


def test_stored_documents_match_the_libraries(spark):
    from sales_refinery.llm import queries

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text or "" for r in queries.read_table(spark, folder, "documents").collect()}
    library = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    counts = {r.doc_id: r.n_tokens for r in queries.token_counts(spark, folder).collect()}
    assert counts == {i: len(library.encode(t, add_special_tokens=False)) for i, t in texts.items()}
    for r in queries.bpe_round_trip(spark, folder).collect():
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
