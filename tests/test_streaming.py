"""Streaming jobs on small landing folders built here: exactly-once appends, replays, watermarks.

Export lines and store names below are made up for the test.
"""

from __future__ import annotations

import collections
import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from sales_refinery.schema import BRONZE_SCHEMA, EXPORT_HEADERS
from sales_refinery.streaming import file_monitor, landed, store_day

HEADER = ";".join(EXPORT_HEADERS).encode()
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
LANDED = pa.schema([("source_file", pa.string()), ("line_no", pa.int32()), ("raw_line", pa.binary())])
ARRIVALS = pa.schema(
    [("arrival_id", pa.int64()), ("source_file", pa.string()), ("arrived_at", pa.timestamp("us", tz="UTC")),
     ("delimiter", pa.string()), ("encoding", pa.string()), ("declared_rows", pa.int64())]
)
RAW = pa.schema(
    [("source_file", pa.string()), ("line_no", pa.int32())]
    + [(name, pa.string()) for name in BRONZE_SCHEMA.names[2:-1]]
    + [("loaded_at", pa.timestamp("us", tz="UTC"))]
)


def _line(order, store, sid, serial, items, incentive):
    return f"{order};{store};{sid};{serial};1,00;{items};0,00;{incentive};Pix;;Own;App".encode()


FILES = {
    "orders_20240101_a.csv": [HEADER, _line(1, "Lumar A", 10, 45292, "5,00", "1,00"), _line(2, "Lumar B", 11, 45292, "3,00", ""), b"9;short"],
    "orders_20240102_b.csv": [HEADER, _line(1, "Lumar A", 10, 45292, "2,00", "0,50"), _line(3, "Lumar A", 10, 45293, "4,00", "0,00"), b""],
    "orders_20240103_d.csv": [HEADER, _line(4, "Lumar B", 11, 45294, "6,00", "1,00")],
}


def _write(folder, stem, i, table):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{stem}-{i:04d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_600_000_000 + 10 * i, 1_600_000_000 + 10 * i))


def _land(folder, i, name, lines=slice(None)):
    rows = [{"source_file": name, "line_no": n + 1, "raw_line": line} for n, line in enumerate(FILES[name])]
    _write(folder, "lines", i, pa.Table.from_pylist(rows[lines], LANDED))


def _announce(folder, i, *names):
    rows = [
        {"arrival_id": 10 * i + j, "source_file": name, "arrived_at": T0 + dt.timedelta(hours=i), "delimiter": ";", "encoding": "utf-8", "declared_rows": None}
        for j, name in enumerate(names)
    ]
    _write(folder, "arrival", i, pa.Table.from_pylist(rows, ARRIVALS))


def _history(spark):
    row = ("orders_20231231_c.csv", 2, "7", "Lumar A", "10", "45291", "1,00", "9,00", "0,00", "1,00", "Pix", None, "Own", "App", T0)
    return spark.createDataFrame([row], BRONZE_SCHEMA)


def _log(spark):
    rows = [(i, name, T0 + dt.timedelta(hours=i), ";", "utf-8", None) for i, name in enumerate(sorted(FILES))]
    return spark.createDataFrame(rows, landed.ARRIVALS_SCHEMA)


def _forget_last_commit(checkpoint):
    """Make the stream believe its last batch never committed, as after a crash mid-batch."""
    last = max(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _raw(batch, order, serial, items):
    return ("f.csv", order, str(order), "Lumar A", "10", str(serial), "0", items, "0", "0", None, None, None, None, T0 + dt.timedelta(days=batch))


def test_store_day_watermark(spark):
    epoch = dt.date(1899, 12, 30)

    def day(d):
        return (dt.date(2024, 1, d) - epoch).days

    batches = [
        [_raw(0, 1, day(10), "1,00"), _raw(0, 2, day(12), "2,00")],
        [_raw(1, 3, day(8), "4,00"), _raw(1, 4, day(9), "8,00"), _raw(1, 5, day(20), "16,00")],
        [_raw(2, 6, day(16), "32,00"), _raw(2, 7, day(17), "64,00"), _raw(2, 8, day(18), None)],
        [_raw(3, 9, day(10), "128,00")],
    ]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(work, "loads")
    files = [*batches[:1], batches[1][2:], batches[1][:2], *batches[2:]]  # the second load comes in two files
    for i, rows in enumerate(files):
        _write(folder, "load", i, pa.Table.from_pylist([dict(zip(BRONZE_SCHEMA.names, r)) for r in rows], RAW))
    expected = {
        (10, 10): (1, Decimal("1.00")),
        (10, 12): (1, Decimal("2.00")),
        (10, 9): (1, Decimal("8.00")),
        (10, 20): (1, Decimal("16.00")),
        (10, 17): (1, Decimal("64.00")),
        (10, 18): (1, None),
    }
    for per_batch in (1, 3):
        raw = spark.readStream.schema(BRONZE_SCHEMA).option("maxFilesPerTrigger", per_batch).parquet(folder)
        out = os.path.join(work, f"out{per_batch}")
        _run(store_day.start_store_day(raw, out, os.path.join(work, f"chk{per_batch}")))
        got = {(r[0], r[1].day): (r[2], r[3]) for r in store_day.store_day_totals(spark, out).collect()}
        assert got == expected
        late = sorted((r["order_id"], r["loaded_at"].day, r["source_file"], r["line_no"]) for r in store_day.late_rows(spark, out).collect())
        assert late == [(3, 2, "f.csv", 3), (6, 3, "f.csv", 6), (9, 4, "f.csv", 9)]


def test_file_monitor_days(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(work, "arrivals")
    arrivals = [
        (1, "orders_20240101_a.csv", dt.datetime(2024, 1, 1, 23, 0, tzinfo=dt.timezone.utc)),
        (2, "orders_20240102_b.csv", dt.datetime(2024, 1, 2, 1, 0, tzinfo=dt.timezone.utc)),
        (3, "orders_20240101_a.csv", dt.datetime(2024, 1, 2, 2, 0, tzinfo=dt.timezone.utc)),
        (4, "missing.csv", dt.datetime(2024, 1, 2, 3, 0, tzinfo=dt.timezone.utc)),
        (5, "orders_20240102_b.csv", dt.datetime(2024, 1, 2, 4, 0, tzinfo=dt.timezone.utc)),
    ]
    for i, (aid, name, at) in enumerate(arrivals):
        _write(folder, "arrival", i, pa.Table.from_pylist([{"arrival_id": aid, "source_file": name, "arrived_at": at, "delimiter": ";", "encoding": "utf-8", "declared_rows": None}], ARRIVALS))
    out = os.path.join(work, "out")
    _run(file_monitor.start_file_monitor(landed.arrival_stream(spark, folder, 2), out, os.path.join(work, "chk")))
    lines = spark.createDataFrame(
        [(n, i + 1, line) for n in ("orders_20240101_a.csv", "orders_20240102_b.csv") for i, line in enumerate(FILES[n])],
        "source_file string, line_no int, raw_line binary",
    )
    stats = file_monitor.line_stats(lines, _log(spark))
    got = {r[0].day: tuple(r)[1:] for r in file_monitor.daily_monitor(spark, out, stats).collect()}
    assert got == {1: (1, 1, 0, 3, 1), 2: (4, 3, 2, 2, 0)}
