"""The corpus pipeline on stored tables and on odd rows made up for the test."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import corpus_pipeline
from sales_refinery.llm import queries

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_keep_columns_and_do_their_work(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = queries.read_table(spark, folder, "documents")
    (_, languages), (_, duplicates), (_, secrets), (_, mix), (_, tokens) = corpus_pipeline.STAGES

    readable = languages(spark, docs, folder).checkpoint()
    kept = Counter(r.doc_id for r in docs.collect() if r.text and any(c.isalpha() for c in r.text))
    assert Counter(r.doc_id for r in readable.collect()) == kept and readable.where("lang is null").count() == 0

    single = duplicates(spark, readable, folder).checkpoint()
    groups = {r.doc_id: r.component_id for r in queries.simhash.near_duplicates(readable).collect()}
    assert {r.doc_id for r in single.where("doc_id is not null").collect()} == {i for i in groups.values() if i is not None}

    masked = secrets(spark, single, folder).checkpoint()
    assert masked.count() == single.count()
    assert queries.secret_scan.secret_report(masked).where("n_access + n_hex > 0").count() == 0

    mixed = mix(spark, masked, folder)
    assert max(Counter(r.doc_id for r in mixed.where("doc_id is not null").collect()).values()) == 3
    for result in (readable, single, masked, mixed):
        assert result.columns == COLUMNS and result.schema["doc_id"].dataType == docs.schema["doc_id"].dataType
    assert tokens(spark, mixed, folder).count() == mixed.count() > 0


def test_confident_predictions_correct_labels(spark):
    # Invented words of two made-up languages; the last two documents have the other one's label or none.
    first, second = "zog bim zog kal " * 5, "ülø çéé ñandø ülø " * 5
    rows = [(i, f"{first}{i}", "xa") for i in range(100)] + [(i, f"{second}{i}", "xb") for i in range(100, 200)]
    docs = spark.createDataFrame([*rows, (200, first, "xb"), (201, second, None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.identify_languages(spark, docs, "").collect()}
    assert found == {i: lang for i, _, lang in rows} | {200: "xa", 201: "xb"}


def test_odd_rows_and_extra_columns(spark):
    long = "long text " * 20_000
    rows = [
        (1, "some words here", "en", "a", 1, "s", 9, "x"), (2, None, None, None, None, None, None, None),
        (3, "", "en", "b", 0, "s", 9, "x"), (None, "without an id", None, "a", 1, "s", 9, "x"),
        (4, long, "en", None, 1, "s", 9, "x"), (5, "12 34", "en", "a", 1, "s", 9, "x"),
        (6, "token=0123456789abcdef99 é", "en", "b", 1, "s", 9, "x"), (6, "token=0123456789abcdef99 é", "en", "b", 1, "s", 9, "x"),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, secrets string, size int, score string"
    )
    for table in (docs.where("doc_id < 0"), docs):
        current = table
        for name, stage in corpus_pipeline.STAGES[:-1]:
            current = stage(spark, current, "").checkpoint()
            assert current.columns == docs.columns, name
        result = corpus_pipeline.STAGES[-1][1](spark, current, "")
        assert {r.doc_id for r in result.collect()} <= {1, None, 4, 6}
    assert {(r.secrets, r["size"], r.score) for r in current.collect()} == {("s", 9, "x")}


def test_run_writes_and_rereads_each_stage(spark):
    result = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert result.count() > 0 and "token_ids" in result.columns
