"""Parsing landed export lines: encodings, quoting, header mapping and quarantine.

The export lines below are made up for the test.
"""

from __future__ import annotations

import collections
import datetime as dt

import pyarrow.parquet as pq

from sales_refinery import jobs
from sales_refinery.schema import EXPORT_COLUMNS, EXPORT_HEADERS
from tests.helpers import tables_dir

HEADER = ";".join(EXPORT_HEADERS)
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no int, raw_line binary")


def _log(spark, formats):
    rows = [(i, name, T0, d, e, None) for i, (name, (d, e)) in enumerate(formats.items())]
    return spark.createDataFrame(
        rows, "arrival_id bigint, source_file string, arrived_at timestamp, delimiter string, encoding string, declared_rows bigint"
    )


def tokenize(text, delim):
    """Split one delimited line, character by character: (value, quoted) per field."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            if j < n and (j + 1 == n or text[j + 1] == delim):
                fields.append(("".join(buf), True))
                i = j + 1
            else:
                k = text.find(delim, i)
                k = n if k < 0 else k
                fields.append((text[i:k], False))
                i = k
        else:
            k = text.find(delim, i)
            k = n if k < 0 else k
            fields.append((text[i:k], False))
            i = k
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(("", False))
            return fields


def _reference_rows(folder):
    """Rows expected from the landed files not yet in the history, parsed in plain Python."""
    lines = pq.read_table(f"{folder}/landing_lines.parquet").to_pylist()
    arrivals = sorted(pq.read_table(f"{folder}/landing_files.parquet").to_pylist(), key=lambda a: (a["arrived_at"], a["arrival_id"]))
    loaded = set(pq.read_table(f"{folder}/export_rows.parquet", columns=["source_file"]).column(0).to_pylist())
    fmt = {a["source_file"]: (a["delimiter"], a["encoding"]) for a in arrivals}
    by_file = collections.defaultdict(list)
    for line in lines:
        if line["source_file"] not in loaded:
            by_file[line["source_file"]].append(line)
    out = []
    for name, file_lines in by_file.items():
        delim, enc = fmt[name]
        file_lines.sort(key=lambda x: x["line_no"])

        def fields(raw, first):
            text = raw.decode("latin-1" if enc == "iso-8859-1" else "utf-8")
            if first and text.startswith("\ufeff"):
                text = text[1:]
            return [None if (v == "" and not quoted) else v for v, quoted in tokenize(text, delim)]

        header = [(h or "").strip().upper() for h in fields(file_lines[0]["raw_line"], True)]
        where = {c: header.index(h) if h in header else None for c, h in zip(EXPORT_COLUMNS, EXPORT_HEADERS)}
        for line in file_lines[1:]:
            if not line["raw_line"]:
                continue
            values = fields(line["raw_line"], False)
            if len(values) == len(header):
                out.append((name, line["line_no"], *[None if where[c] is None else values[where[c]] for c in EXPORT_COLUMNS]))
    return out


def test_ingest_matches_plain_python(spark):
    for scale in ("sf0.01", "odd"):
        folder = tables_dir(scale)
        got = collections.Counter(tuple(r) for r in jobs.bronze_ingest(spark, folder).collect())
        assert got == collections.Counter(_reference_rows(folder)), scale


def test_quarantine_report_counts_misfit_lines(spark):
    folder = tables_dir("sf0.01")
    lines = pq.read_table(f"{folder}/landing_lines.parquet").to_pylist()
    arrivals = sorted(pq.read_table(f"{folder}/landing_files.parquet").to_pylist(), key=lambda a: (a["arrived_at"], a["arrival_id"]))
    fmt = {a["source_file"]: (a["delimiter"], a["encoding"]) for a in arrivals}
    by_file = collections.defaultdict(list)
    for line in lines:
        by_file[line["source_file"]].append(line)
    expected = collections.defaultdict(list)
    for name, file_lines in by_file.items():
        delim, enc = fmt[name]
        file_lines.sort(key=lambda x: x["line_no"])
        width = len(tokenize(file_lines[0]["raw_line"].decode("latin-1" if enc == "iso-8859-1" else "utf-8"), delim))
        for line in file_lines[1:]:
            if line["raw_line"]:
                n = len(tokenize(line["raw_line"].decode("latin-1" if enc == "iso-8859-1" else "utf-8"), delim))
                if n != width:
                    expected[(name, n, width)].append(line["line_no"])
    got = {(r["source_file"], r["fields"], r["expected_fields"]): (r["lines"], r["first_line"])
           for r in jobs.landing_quarantine_report(spark, folder).collect()}
    assert got == {k: (len(v), min(v)) for k, v in expected.items()}


def _line_bytes(order):
    return f"{order};Lumar;10;45292;1,00;2,00;0,00;0,00;Pix;;Own;App".encode()
