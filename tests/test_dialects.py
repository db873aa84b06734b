"""Dialects of files written here in every encoding and delimiter, and of the stored ones. Their lines are made up."""

from __future__ import annotations

import csv
import io

import pytest
from sales_refinery.schema import EXPORT_HEADERS
from sales_refinery.sources.dialects import detect_dialects
from tests.helpers import assert_same_rows, tables_dir

ARRIVALS = "arrival_id long, source_file string, arrived_at timestamp, delimiter string, encoding string, declared_rows long"


def written(fields, delimiter):
    out = io.StringIO()
    csv.writer(out, delimiter=delimiter, lineterminator="").writerow(fields)
    return out.getvalue()


def test_written_files(spark):
    lines, expected = [], []
    row = ["1", "Açaí; doce, \"bom\" | sim\t", *"3456789", "ação", "11", "12"]
    for delimiter in ";,\t|":
        for encoding in ("utf-8", "iso-8859-1"):
            for header in (None, [*reversed(EXPORT_HEADERS)], [" order no ", "Store", "courier note"]):
                name = f"{ord(delimiter)}-{encoding}-{len(header or ())}"
                data = [row[: len(header)] if header else row] * 3 + [["short", "line é"]]
                texts = [written(fields, delimiter) for fields in ([header] if header else []) + data] + [""]
                raw = [text.encode(encoding) for text in texts]
                if encoding == "utf-8":
                    raw[0] = b"\xef\xbb\xbf" + raw[0]
                lines += [(name, i + 3, bytearray(line)) for i, line in enumerate(raw)]
                expected.append((name, encoding, delimiter, header is not None, len(header or row), 4, 1))
    lines.append(("empty", 1, bytearray()))
    expected.append(("empty", "utf-8", ";", False, 12, 0, 0))
    found = detect_dialects(spark.createDataFrame(lines, "source_file string, line_no int, raw_line binary"))
    assert_same_rows(found.collect(), expected)
