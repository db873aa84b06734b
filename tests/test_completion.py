"""The completion watch: the same reports however the streams are cut, and none lost or repeated by a restart."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sales_refinery import jobs
from sales_refinery.schema import BRONZE_SCHEMA
from sales_refinery.sources.tables import load, load_bronze
from sales_refinery.streaming import completion, landed
from tests.helpers import assert_same_rows, tables_dir

T0 = dt.datetime(2024, 1, 1)
DAY = dt.timedelta(days=1)


def expected(arrivals, rows):
    """Overdue files of ``(arrival_id, source_file, arrived_at, declared_rows)`` and ``(source_file, line_no, loaded_at)``."""
    first, lines = {}, defaultdict(dict)
    for i, name, at, n in arrivals:
        if n is not None:
            first[name] = min(first.get(name, (at, i, n)), (at, i, n))
    for name, line, at in rows:
        lines[name][line] = min(at, lines[name].get(line, at))
    newest = max([r[2] for r in arrivals] + [r[2] for r in rows])
    out = []
    for name, (at, _, n) in first.items():
        times = sorted(lines[name].values())
        found = sum(t <= at + DAY for t in times)
        if at + DAY < newest and found < n:
            out.append((name, at, n, found, times[n - 1] if len(times) >= n else None))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_files(spark, scale):
    folder = tables_dir(scale)
    log = load(spark, folder, "landing_files").select("arrival_id", "source_file", "arrived_at", "declared_rows").collect()
    rows = load_bronze(spark, folder).select("source_file", "line_no", "loaded_at").collect()
    for _ in range(2):  # the second run finds nothing new and returns the same
        assert_same_rows(jobs.file_completion_watch(spark, folder).collect(), expected(log, rows))


# Files, declared rows and load times in hours, made up for the test.
ARRIVALS = [(1, "late", T0, 3), (2, "late", T0 + DAY, 1), (3, "full", T0, 2), (4, "never", T0, 2), (5, "undeclared", T0, None), (6, "young", T0 + 9 * DAY, 5)]
LOADS = [("late", 2, 1), ("late", 2, 1), ("late", 3, 23), ("late", 4, 30), ("full", 2, 2), ("full", 3, 24), ("undeclared", 2, 1), ("other", 2, 240)]


@pytest.mark.parametrize("order", [1, -1])
@pytest.mark.parametrize("per_file", [1, 3, 100])
def test_reports_do_not_depend_on_batches(spark, tmp_path, order, per_file):
    rows = [(name, line, T0 + dt.timedelta(hours=h)) for name, line, h in LOADS]
    log_schema = pa.schema([("arrival_id", pa.int64()), ("source_file", pa.string()), ("arrived_at", pa.timestamp("us", "UTC")), ("declared_rows", pa.int64())])
    row_schema = pa.schema([("source_file", pa.string()), ("line_no", pa.int32()), ("loaded_at", pa.timestamp("us", "UTC"))])
    os.makedirs(tmp_path / "log"), os.makedirs(tmp_path / "rows")

    def run():
        arrivals = landed.arrival_stream(spark, str(tmp_path / "log"))
        loads = spark.readStream.schema(BRONZE_SCHEMA).parquet(str(tmp_path / "rows"))
        completion.start_completion_watch(arrivals, loads, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()

    for i in range(0, max(len(ARRIVALS), len(rows)), per_file):
        for name, values, schema in (("log", ARRIVALS, log_schema), ("rows", rows[::order], row_schema)):
            table = pa.Table.from_pylist([dict(zip(schema.names, v)) for v in values[i : i + per_file]], schema)
            pq.write_table(table, tmp_path / name / f"{i}.parquet")
        run()
    found = completion.overdue_files(spark, str(tmp_path / "out")).collect()
    assert_same_rows(found, expected(ARRIVALS, rows))
    assert {r.source_file for r in found} == {"late", "never"}
