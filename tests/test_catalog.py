"""Publishing layers: replace with a new schema, survive a failed write, read by qualified name."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sales_refinery import jobs
from sales_refinery.sources import catalog
from tests.helpers import assert_same_rows, tables_dir


def test_replace_changes_rows_and_schema(spark):
    catalog.publish(spark.range(3).withColumn("old", F.lit("x")), "t_replace")
    table = catalog.publish(spark.range(5).select((F.col("id") * 2).alias("doubled")), "t_replace")
    assert table.columns == ["doubled"]
    assert sorted(r[0] for r in catalog.read_layer(spark, "t_replace").collect()) == [0, 2, 4, 6, 8]
    assert catalog.read_qualified(spark, "t_replace").count() == 5


def test_failed_replace_keeps_previous_table(spark):
    catalog.publish(spark.range(4), "t_safe")
    failing = spark.range(10).select(F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error("boom")).alias("id"))
    with pytest.raises(Exception):
        catalog.publish(failing, "t_safe")
    assert sorted(r[0] for r in catalog.read_layer(spark, "t_safe").collect()) == [0, 1, 2, 3]


def test_append_layer_keeps_existing_parts(spark):
    first = catalog.write_version(spark.range(2), "t_append_seed")
    catalog.point_layer_union(spark, "t_append", [first], ["id"])
    catalog.append_layer(spark.range(10, 12), "t_append")
    catalog.append_layer(spark.range(20, 21), "t_append")
    assert len(catalog.layer_paths(spark, "t_append")) == 3
    assert sorted(r[0] for r in catalog.read_layer(spark, "t_append").collect()) == [0, 1, 10, 11, 20]


def test_preview_returns_actual_rows(spark):
    df = spark.range(100).withColumn("x", F.col("id") % 7)
    rows = catalog.preview(df, 10).collect()
    assert len(rows) == 10 and all(r["x"] == r["id"] % 7 for r in rows)
    ordered = catalog.preview(df, 3, order_by=["x", "id"]).collect()
    assert [(r["x"], r["id"]) for r in ordered] == [(0, 0), (0, 7), (0, 14)]
    assert len(catalog.preview(spark.range(4), 10).collect()) == 4


def test_refresh_release_names_one_run(spark):
    folder = tables_dir("sf0.001")
    jobs.layers_refresh(spark, folder)
    first = catalog.read_release(spark, jobs.RELEASE)
    jobs.layers_refresh(spark, folder)
    second = catalog.read_release(spark, jobs.RELEASE)
    assert set(first) == set(second) == {jobs.SILVER_LAYER, jobs.GOLD_LAYER}
    assert_same_rows(second[jobs.GOLD_LAYER].collect(), catalog.read_layer(spark, jobs.GOLD_LAYER).collect())
    assert_same_rows(second[jobs.SILVER_LAYER].collect(), catalog.read_layer(spark, jobs.SILVER_LAYER).collect())
    assert first[jobs.GOLD_LAYER].inputFiles() != second[jobs.GOLD_LAYER].inputFiles()


@pytest.mark.parametrize("failing", ["first write", "second write", "first view", "second view", "release"])
def test_failed_refresh_keeps_the_layers_of_one_run(spark, monkeypatch, failing):
    folder = tables_dir("sf0.001")
    jobs.layers_refresh(spark, folder)
    layers = (jobs.SILVER_LAYER, jobs.GOLD_LAYER)
    before = [catalog.layer_paths(spark, name) for name in layers]
    step, calls = failing.split()[-1], []
    if step == "view":  # layers published on their own have to be brought under the release first
        for name, paths in zip(layers, before):
            catalog.point_layer(spark, name, *paths)
    function = {"write": "write_version", "view": "_bind_layer", "release": "_point_release"}[step]
    real = getattr(catalog, function)

    def fails(*args, **kwargs):
        calls.append(1)
        if len(calls) == (2 if failing.startswith("second") else 1):
            raise RuntimeError("made to fail")
        return real(*args, **kwargs)

    monkeypatch.setattr(catalog, function, fails)
    with pytest.raises(RuntimeError):
        jobs.layers_refresh(spark, folder)
    assert [catalog.layer_paths(spark, name) for name in layers] == before
    assert all(catalog.read_layer(spark, name).count() > 0 for name in layers)


def test_layers_switch_in_one_statement(spark, monkeypatch):
    def folders(run, **columns):
        rows = spark.range(3).withColumn("run", F.lit(run)).withColumns({k: F.lit(v) for k, v in columns.items()})
        return {name: catalog.write_version(rows.withColumn(name, F.lit(run)), name) for name in ("t_first", "t_second")}

    def runs():
        return [{r["run"] for r in catalog.read_layer(spark, name).collect()} for name in ("t_first", "t_second")]

    real, seen = type(spark).sql, []

    def spied(session, text, *args, **kwargs):
        result = real(session, text, *args, **kwargs)
        if text.startswith("CREATE OR REPLACE"):
            seen.append(runs())
        return result

    for name, path in folders(1).items():
        catalog.point_layer(spark, name, path)
    later = [folders(2, added="x"), folders("three")]
    monkeypatch.setattr(type(spark), "sql", spied)
    for paths in later:
        catalog.publish_layers(spark, paths, "t_release")
    assert seen == [[{1}] * 2] * 3 + [[{2}] * 2, [{"three"}] * 2]
    assert catalog.read_layer(spark, "t_second").columns == ["id", "run", "t_second"]
    assert catalog.layer_paths(spark, "t_first") == [later[1]["t_first"]]


def test_reports_read_a_named_gold_layer(spark):
    folder = tables_dir("sf0.001")
    catalog.publish(jobs.built_gold(spark, folder).limit(0), "t_stale_gold")
    spark.conf.set(jobs.GOLD_SOURCE_CONF, "t_stale_gold")
    try:
        assert jobs.gold_kpis(spark, folder).count() == 0
        assert jobs.silver_gold_reconciliation(spark, folder).where("not matches").count() > 0
    finally:
        spark.conf.unset(jobs.GOLD_SOURCE_CONF)
