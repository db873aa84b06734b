"""Parsers for the raw text of an export: order/store ids, day serials and money.

Every parser is a plain Column expression (regular expressions, ``try_cast``), so it is
evaluated inside whole-stage code generation and behaves the same whatever the session's
ANSI setting is. Lenient parsers turn malformed text into NULL; strict ones accept less.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from sales_refinery.schema import SERIAL_EPOCH

# Integer text with an optional sign and an optional point fraction ("12", "-7", "12.0");
# group 1 is the integer part.
_LENIENT_INTEGER = r"^([+-]?[0-9]+)(\.[0-9]+)?\z"
# Integer text with an optional sign and nothing else; group 1 is all of it.
_STRICT_INTEGER = r"^([+-]?[0-9]+)\z"
# A decimal number with an optional sign and exponent, as written after the comma swap.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Digits with points as thousands separators, in groups of three ("1.234", "12.345.678").
_GROUPED_INTEGER = r"^[+-]?[0-9]{1,3}(\.[0-9]{3})+\z"
# A currency prefix and the spaces after it.
_CURRENCY_PREFIX = r"^R\$ *"

_EPOCH = _dt.date.fromisoformat(SERIAL_EPOCH)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _integer_part(text: Column, pattern: str, type_name: str) -> Column:
    """Integer part of ``text`` (spaces stripped) if it matches ``pattern``, else NULL.

    One anchored extraction both checks the whole text and captures the integer part; a
    text that does not match yields '' and ``try_cast`` turns that (and any overflow) into NULL.
    """
    return F.regexp_extract(F.trim(text), pattern, 1).try_cast(type_name)


def parse_id(c: Column | str) -> Column:
    """Lenient 64-bit id: outer ASCII spaces stripped; "12.0" gives 12; junk or overflow gives NULL."""
    return _integer_part(_col(c), _LENIENT_INTEGER, "bigint")


def parse_id_strict(c: Column | str) -> Column:
    """Strict 64-bit id: only digits with an optional sign after stripping spaces, else NULL."""
    return _integer_part(_col(c), _STRICT_INTEGER, "bigint")


def serial_to_date(c: Column | str) -> Column:
    """Spreadsheet day serial to a date: 1899-12-30 plus the integer part ("45292.75" gives 2024-01-01).

    No correction is made for the spreadsheet's 1900 leap-year quirk: serial 61 is 1900-03-01.
    """
    return F.date_add(F.lit(_EPOCH), _integer_part(_col(c), _LENIENT_INTEGER, "int"))


def serial_to_date_strict(c: Column | str) -> Column:
    """Day serial to a date, accepting only whole numbers."""
    return F.date_add(F.lit(_EPOCH), _integer_part(_col(c), _STRICT_INTEGER, "int"))


def parse_money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Comma-decimal money to ``decimal(precision, scale)``, rounding half away from zero.

    Every comma becomes a point and outer spaces are stripped; the rest must be a decimal number
    (sign and exponent allowed). "1.234" is read as 1.23 and "1.234,56" is not a number. Values
    that do not fit the type (10^8 and over for decimal(10,2)) give NULL.
    """
    t = F.trim(F.replace(_col(c), F.lit(","), F.lit(".")))
    return F.when(t.rlike(_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def parse_money_thousands(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Money that may carry a currency prefix and points as thousands separators.

    With a comma, points are thousands separators and the comma is the decimal mark
    ("1.234,56" gives 1234.56). Without one, the text must be an integer whose points separate
    groups of three ("1.234" gives 1234.00); "34.68" is not accepted.
    """
    t = F.trim(F.regexp_replace(F.trim(_col(c)), _CURRENCY_PREFIX, ""))
    with_comma = F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    number = (
        F.when(t.contains(","), F.when(with_comma.rlike(_DECIMAL), with_comma))
        .when(t.rlike(_STRICT_INTEGER), t)
        .when(t.rlike(_GROUPED_INTEGER), F.replace(t, F.lit("."), F.lit("")))
    )
    return number.try_cast(f"decimal({precision},{scale})")
