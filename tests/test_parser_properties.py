"""Property tests: the Spark parsers agree with plain-Python statements of the same rules.

Inputs are random strings over the characters that occur in exports (digits, separators,
signs, exponents, spaces, tabs, no-break spaces and a currency prefix).
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sales_refinery.functions import parse_id, parse_money, parse_money_thousands, serial_to_date

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TEXT = st.text(alphabet=list("0123456789,.-+eE #R$x") + ["\t", "\u00a0"], max_size=14)
NUMBERISH = st.one_of(
    TEXT,
    st.builds(lambda a, b, c: f"{a}{b}{c}", st.sampled_from(["", " ", "-", "R$ ", "+"]),
              st.from_regex(r"[0-9]{1,4}([.,][0-9]{1,4}){0,2}", fullmatch=True), st.sampled_from(["", " ", "e2", ",5"])),
)


def _two_places(text):
    try:
        d = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal("1e8") else None


def money_reference(s):
    t = s.replace(",", ".").strip(" ")
    return _two_places(t) if DECIMAL.fullmatch(t) else None


def thousands_reference(s):
    t = re.sub(r"^R\$ *", "", s.strip(" ")).strip(" ")
    if "," in t:
        u = t.replace(".", "").replace(",", ".")
        return _two_places(u) if DECIMAL.fullmatch(u) else None
    if re.fullmatch(r"[+-]?[0-9]+", t):
        return _two_places(t)
    if re.fullmatch(r"[+-]?[0-9]{1,3}(\.[0-9]{3})+", t):
        return _two_places(t.replace(".", ""))
    return None


def id_reference(s, bits=64):
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    v = int(t.split(".")[0])
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def serial_reference(s):
    n = id_reference(s, bits=32)
    return None if n is None else dt.date(1899, 12, 30) + dt.timedelta(days=n)


def _spark_values(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("raw"))).collect()]


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(NUMBERISH, min_size=50, max_size=200))
def test_money_matches_reference(spark, values):
    assert _spark_values(spark, values, parse_money) == [money_reference(v) for v in values]


@SETTINGS
@given(st.lists(NUMBERISH, min_size=50, max_size=200))
def test_thousands_money_matches_reference(spark, values):
    assert _spark_values(spark, values, parse_money_thousands) == [thousands_reference(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(TEXT, st.from_regex(r" ?[+-]?0*[0-9]{1,20}(\.[0-9]{0,3})? ?", fullmatch=True)), min_size=50, max_size=200))
def test_ids_match_reference(spark, values):
    assert _spark_values(spark, values, parse_id) == [id_reference(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(TEXT.filter(lambda s: len(s) < 8), st.from_regex(r" ?-?[0-9]{1,5}([.,][0-9]{1,4})? ?", fullmatch=True)), min_size=50, max_size=200))
def test_serials_match_reference(spark, values):
    # Python dates end at year 9999, so keep serials whose dates it can represent.
    values = [v for v in values if id_reference(v, 32) is None or abs(id_reference(v, 32)) < 2_000_000]
    assert _spark_values(spark, values, serial_to_date) == [serial_reference(v) for v in values]
