"""New columns in landed files: the log of headers and the widened history. Exports are made up for the test."""

from __future__ import annotations

import csv
import datetime as dt
from collections import Counter

import pytest
from sales_refinery.plans.drift import take_up
from sales_refinery.schema import BRONZE_SCHEMA, EXPORT_HEADERS
from sales_refinery.sources import catalog
from tests.helpers import tables_dir

TIME = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
LOG = "arrival_id long, source_file string, arrived_at timestamp, delimiter string, encoding string, declared_rows long"


def landed(spark, files):
    lines = [(name, i + 1, bytearray(line.encode())) for name, text in files.items() for i, line in enumerate(text)]
    log = [(i, name, TIME, ";", "utf-8", None) for i, name in enumerate(files)]
    return spark.createDataFrame(lines, "source_file string, line_no int, raw_line binary"), spark.createDataFrame(log, LOG)


def test_new_columns_are_kept(spark, tmp_path):
    raw, root = f"{tmp_path}/raw", f"{tmp_path}/parts"
    spark.createDataFrame([("old.csv", 2, *"abcdefghijkl", TIME)], BRONZE_SCHEMA).write.parquet(raw)
    files = {
        "a.csv": ["STORE; Courier Note ;ORDER NO;;store", "x;left at door;7;y;z", "x;;8;;", "cut"],
        "b.csv": ["loaded_at;order no;a.b`c", "soon;1;dot"],
        "c.csv": [";".join(EXPORT_HEADERS)],
    }

    def run(given):
        return take_up(*landed(spark, given), raw, root, "test_wide", "test_wide_misfits").collect()

    log = {(r.source_file, r.column_name): (r.known, r.position, r.filled_rows) for r in run(files)}
    assert len(log) == 3 * 12 + 3
    assert log["a.csv", "store"] == (True, 1, 2) and log["a.csv", "order no"] == (True, 3, 2)
    assert log["a.csv", "courier note"] == (False, 2, 1) and log["a.csv", "date"] == (True, None, 0)
    assert log["b.csv", "loaded_at"] == (False, 1, 1) and log["b.csv", "a.b`c"] == (False, 3, 1)
    assert log["c.csv", "date"] == (True, 4, 0)
    assert [(r.source_file, r.line_no) for r in catalog.read_layer(spark, "test_wide_misfits").collect()] == [("a.csv", 4)]

    run(files)
    run(files | {"d.csv": ["ORDER NO;TIP", "5;1,00"]})
    rows = {(r["source_file"], r["line_no"]): r.asDict() for r in catalog.read_layer(spark, "test_wide").collect()}
    assert catalog.read_layer(spark, "test_wide").count() == len(rows) == 5
    assert rows["a.csv", 2]["courier note"] == "left at door" and rows["b.csv", 2]["header:loaded_at"] == "soon"
    assert rows["d.csv", 2]["tip"] == "1,00" and rows["a.csv", 2]["tip"] is None and rows["old.csv", 2]["tip"] is None
    assert len(catalog.layer_paths(spark, "test_wide")) == 3
