"""Language identification: held-out accuracy, odd texts and window cover."""

from __future__ import annotations

import os

import numpy as np

from sales_refinery.llm import language_id, queries


def test_held_out_accuracy_on_stored_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    docs = {r.doc_id: r for r in queries.read_table(spark, folder, "documents").collect()}
    assert found.keys() == docs.keys()
    judged = [r for i, r in found.items() if r.held_out and len(docs[i].text) > 40 and r.lang_pred != "und"]
    assert len(judged) > 150
    assert np.mean([r.lang_pred == docs[r.doc_id].lang for r in judged]) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values())


def test_odd_texts_have_a_defined_language(spark):
    # Invented words of two made-up languages.
    rows = [(i, "zog bim zog kal " * (i % 5 + 1), "xa", 1) for i in range(40)]
    rows += [(i, "ülø çéé ñandø ülø " * (i % 5 + 1), "xb", 1) for i in range(40, 80)]
    rows += [(80, None, "xa", 1), (81, "", None, 1), (82, "12 34 !!", "xa", 1), (None, "zog " * 50_000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    result = language_id.identify(docs, language_id.fit_languages(docs))
    assert result.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    found = {r.doc_id: (r.lang_pred, r.score) for r in result.collect()}
    assert [found[i] for i in (80, 81, 82)] == [("und", 0.0)] * 3
    assert found[3][0] == found[None][0] == "xa" and found[60][0] == "xb"
    nothing = docs.where("lang = 'none'")
    assert language_id.fit_languages(nothing) is None
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und", None}
    assert language_id.identify(nothing, language_id.fit_languages(docs)).count() == 0


def test_copies_of_a_text_take_one_place_in_the_sample(spark, monkeypatch):
    monkeypatch.setattr(language_id, "train", lambda windows, labels, languages: windows)
    texts = [f"text {i}" for i in range(20) for _ in range(30)]
    windows = language_id.fit_languages(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string"), 15)
    assert len({bytes(w) for w in windows}) == len(windows) == 15


def test_sample_is_full_and_holds_the_smallest_hashes(spark, monkeypatch):
    monkeypatch.setattr(language_id, "train", lambda windows, labels, languages: [bytes(w).strip() for w in windows])
    texts = spark.range(20_000).selectExpr("concat('text ', id) as text", "if(id % 10 = 0, 'xa', 'xb') as lang")
    smallest = texts.selectExpr("*", "row_number() over (partition by lang order by xxhash64(text)) as n").where("n <= 1000")
    assert sorted(language_id.fit_languages(texts)) == sorted(r.text.encode() for r in smallest.collect())


def test_windows_cover_every_filter_position():
    for n in (0, 1, 255, 256, 257, 509, 510, 5_000):
        content = bytes(np.random.default_rng(n).integers(33, 127, n, dtype=np.uint8))
        windows = [bytes(w) for w in language_id.split_windows(content)]
        assert all(any(content[i : i + 4] in w for w in windows) for i in range(n))
        assert len(windows) == 1 or windows[-1].strip()


def test_table_lookups_equal_the_convolution():
    net = language_id.ByteNetwork(["a", "b"])
    windows = np.random.default_rng(0).integers(0, 256, (5, language_id.WINDOW), dtype=np.uint8)
    pooled = np.concatenate([r.max(axis=1) for r in net.responses(windows)], axis=1)
    assert np.allclose(language_id._pool(windows, net.tables()), pooled, atol=1e-5)
