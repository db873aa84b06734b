"""Helpers shared by the tests: data folders, DuckDB reference runs and multiset comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

INPUT_TABLES = (
    "export_rows",
    "landing_lines",
    "landing_files",
    "alias_rules",
    "region_rules",
    "category_rules",
    "layer_folders",
    "layer_references",
)


def tables_dir(scale: str) -> str:
    """Folder of the input tables at ``scale`` (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, folder: str) -> list[tuple]:
    """Run reference ``sql`` in DuckDB over the tables of ``folder`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, ref_rows, limit: int = 10) -> None:
    """Assert two row collections are equal as multisets, showing a few differences."""
    a, b = multiset(spark_rows), multiset(ref_rows)
    if a != b:
        only_a = list((a - b).items())[:limit]
        only_b = list((b - a).items())[:limit]
        raise AssertionError(
            f"rows differ: {sum((a - b).values())} only in Spark, {sum((b - a).values())} only in "
            f"reference\nSpark only: {only_a}\nReference only: {only_b}"
        )
