"""Scalar parsers on hand-written raw values, with the session's ANSI mode on and off."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sales_refinery.functions import (
    fold_name,
    leading_reason,
    normalize_name,
    parse_id,
    parse_id_strict,
    parse_money,
    parse_money_thousands,
    serial_to_date,
    serial_to_date_strict,
    trim_spaces,
)

MONEY = [
    ("7,25", Decimal("7.25")),
    ("7,25\n", None),
    ("2,345", Decimal("2.35")),
    ("-2,345", Decimal("-2.35")),
    (" 3,1 ", Decimal("3.10")),
    ("1.234", Decimal("1.23")),
    ("34.68", Decimal("34.68")),
    ("1e2", Decimal("100.00")),
    ("0,005", Decimal("0.01")),
    ("99999999,99", Decimal("99999999.99")),
    ("100000000", None),
    ("99999999,995", None),
    ("1.234,56", None),
    ("R$ 5,00", None),
    ("", None),
    ("\t5", None),
    ("abc", None),
    (None, None),
]

THOUSANDS = [
    ("1.234,56", Decimal("1234.56")),
    ("R$ 5,00", Decimal("5.00")),
    ("R$5,00", Decimal("5.00")),
    (" R$  17,22 ", Decimal("17.22")),
    ("1.234", Decimal("1234.00")),
    ("12.345.678", Decimal("12345678.00")),
    ("34.68", None),
    ("2,345", Decimal("2.35")),
    ("-1.234,5", Decimal("-1234.50")),
    ("42", Decimal("42.00")),
    ("100.000.000", None),
    ("", None),
    (None, None),
]

IDS = [
    ("007", 7, 7),
    (" 12 ", 12, 12),
    ("12.0", 12, None),
    ("-0012", -12, -12),
    ("+5", 5, 5),
    ("#12", None, None),
    ("x", None, None),
    ("", None, None),
    ("12.", None, None),
    ("1 2", None, None),
    ("99999999999999999999", None, None),
    ("9223372036854775807", 9223372036854775807, 9223372036854775807),
    (None, None, None),
]

SERIALS = [
    ("-1", dt.date(1899, 12, 29), dt.date(1899, 12, 29)),
    ("0", dt.date(1899, 12, 30), dt.date(1899, 12, 30)),
    ("1", dt.date(1899, 12, 31), dt.date(1899, 12, 31)),
    ("60", dt.date(1900, 2, 28), dt.date(1900, 2, 28)),
    ("61", dt.date(1900, 3, 1), dt.date(1900, 3, 1)),
    ("25569", dt.date(1970, 1, 1), dt.date(1970, 1, 1)),
    ("45292", dt.date(2024, 1, 1), dt.date(2024, 1, 1)),
    ("45351", dt.date(2024, 2, 29), dt.date(2024, 2, 29)),
    ("45292.75", dt.date(2024, 1, 1), None),
    ("45292\n", None, None),
    ("45292,75", None, None),
    ("2024-01-01", None, None),
    ("", None, None),
    (None, None, None),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("raw"))).collect()]


def test_money(session):
    assert _apply(session, [v for v, _ in MONEY], parse_money) == [e for _, e in MONEY]


def test_money_with_thousands(session):
    assert _apply(session, [v for v, _ in THOUSANDS], parse_money_thousands) == [e for _, e in THOUSANDS]


def test_ids(session):
    raw = [v for v, _, _ in IDS]
    assert _apply(session, raw, parse_id) == [e for _, e, _ in IDS]
    assert _apply(session, raw, parse_id_strict) == [e for _, _, e in IDS]


def test_serial_dates(session):
    raw = [v for v, _, _ in SERIALS]
    assert _apply(session, raw, serial_to_date) == [e for _, e, _ in SERIALS]
    assert _apply(session, raw, serial_to_date_strict) == [e for _, _, e in SERIALS]


def test_text_normalisers(spark):
    nbsp = "\u00a0"
    values = [f" Lumar -{nbsp}Açai  e Sorvetes ", "\tLUMAR ", "A  B", None]
    assert _apply(spark, values, trim_spaces) == [f"Lumar -{nbsp}Açai  e Sorvetes", "\tLUMAR", "A  B", None]
    assert _apply(spark, values, fold_name) == [f"lumar -{nbsp}açai  e sorvetes", "\tlumar", "a  b", None]
    assert _apply(spark, values, normalize_name) == ["lumar - açai e sorvetes", "\tlumar", "a b", None]
    reasons = ['Pedido duplicado; obs: "x; y"', " Loja fechada ", "", None]
    assert _apply(spark, reasons, leading_reason) == ["Pedido duplicado", "Loja fechada", "", None]
