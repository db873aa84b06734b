"""A hand-written bronze table through silver and gold, covering the tricky semantics.

Names, ids and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from sales_refinery.plans.gold import to_gold
from sales_refinery.plans.silver import to_silver
from sales_refinery.schema import BRONZE_SCHEMA, GOLD_COLUMNS

NBSP = "\u00a0"


def bronze_row(order, store, store_id, serial, items, store_inc, cancel=None, delivery="Own", payment="Pix"):
    return ("f.csv", 2, order, store, store_id, serial, "5,00", items, "1,00", store_inc, payment, cancel, delivery, "App", None)


ROWS = [
    bronze_row("1", "Lumar Frozen - Unit 0", "1000", "45292", "12,40", "1,00"),
    bronze_row("1", "Lumar Frozen - Unit 0", "1000", "45292", "12,40", "1,00"),  # duplicate is summed
    bronze_row("2", "Lumar Bakery - Unit 31", "1031", "45292", "20,00", None),  # all-NULL discount
    bronze_row("3", "Lumar Bakery - Unit 31", "1031", "45292", "8,00", None),  # partly NULL discount
    bronze_row("003", "Lumar Bakery - Unit 31", "1031", "45292", "2,345", "0,35"),  # leading zeros, rounding
    bronze_row("4", "Lumar Frozen - Unit 2", "1002", "45292", "7,00", "0,00"),
    bronze_row("4", "Lumar Frozen - Unit 2", "1002", "45292", "7,00", "0,00", delivery="Own "),  # untrimmed key
    bronze_row("5", " Lumar BAKERY - unit 42 ", "1042", "45292", "3,00", "4,00"),  # folded rule, negative net
    bronze_row("6", f"Lumar Frozen -{NBSP}Unit 43", "1043", "45292", "9,00", "0,00"),  # normalized rule
    bronze_row("7", "Lumar Frozen - Unit 44", "1044", "45292", "1,00", "0,00"),
    bronze_row("7", "Lumar Frozen -  Unit 44", "1044", "45292", "2,00", "0,00"),  # second spelling, own group
    bronze_row("8", "Lumar Kiosk - Unit 45", None, "45292", "6,00", "1,00", cancel="Late", delivery=None, payment=None),
    bronze_row("9", "lumar bakery - unit 42", "1042", "45292", "5,00", "0,00"),  # filtered out before folding
    bronze_row("10", None, "1049", "45292", "5,00", "0,00"),  # NULL name dropped
    bronze_row("11", "Lumar Frozen - Unit 0", "1000", "45292", "1.234,56", "2,00"),  # not a number
    bronze_row("1", "Lumar Frozen - Unit 0", "1000", "45351.75", "4,00", "0,00"),  # fractional serial
]

ALIASES = [
    (10, "Lumar Frozen - Unit 0", "Nova - Dessert - 0", "exact"),
    (20, "Lumar Frozen - Unit 2", "Nova - Dessert - 2", "exact"),
    (30, "Lumar Bakery - Unit 31", "Nova - Snacks - 31", "exact"),
    (40, "lumar bakery - unit 42", "Nova - Snacks - 42", "folded"),
    (50, "Lumar Frozen - Unit 44", "Nova - Dessert - 44", "exact"),
    (60, "Lumar Frozen -  Unit 44", "Nova - Dessert - 44", "exact"),
    (70, "lumar frozen - unit 43", "Nova - Dessert - 43", "normalized"),
    (80, "Lumar Frozen - Unit 0", "Never wins", "exact"),
]
REGIONS = [(1, 1000, "R0"), (2, 1002, "R2"), (3, 1031, "R1"), (4, 1031, "R9")]
CATEGORIES = [(1, "Dessert", "Dessert"), (2, "Snacks", "Snacks")]

DAY = dt.date(2024, 1, 1)
UNKNOWN = "Estado não identificado"
EXPECTED = [
    (1, "Nova - Dessert - 0", 1000, "R0", DAY, D("24.80"), D("2.00"), D("22.80"), "Dessert", "Sem Cancelamento"),
    (2, "Nova - Snacks - 31", 1031, "R1", DAY, D("20.00"), None, None, "Snacks", "Sem Cancelamento"),
    (3, "Nova - Snacks - 31", 1031, "R1", DAY, D("10.35"), D("0.35"), D("10.00"), "Snacks", "Sem Cancelamento"),
    (4, "Nova - Dessert - 2", 1002, "R2", DAY, D("7.00"), D("0.00"), D("7.00"), "Dessert", "Sem Cancelamento"),
    (4, "Nova - Dessert - 2", 1002, "R2", DAY, D("7.00"), D("0.00"), D("7.00"), "Dessert", "Sem Cancelamento"),
    (5, "Nova - Snacks - 42", 1042, UNKNOWN, DAY, D("3.00"), D("4.00"), D("-1.00"), "Snacks", "Sem Cancelamento"),
    (6, "Nova - Dessert - 43", 1043, UNKNOWN, DAY, D("9.00"), D("0.00"), D("9.00"), "Dessert", "Sem Cancelamento"),
    (7, "Nova - Dessert - 44", 1044, UNKNOWN, DAY, D("1.00"), D("0.00"), D("1.00"), "Dessert", "Sem Cancelamento"),
    (7, "Nova - Dessert - 44", 1044, UNKNOWN, DAY, D("2.00"), D("0.00"), D("2.00"), "Dessert", "Sem Cancelamento"),
    (8, "Lumar Kiosk - Unit 45", None, UNKNOWN, DAY, D("6.00"), D("1.00"), D("5.00"), "Não Categoria", "Late"),
    (11, "Nova - Dessert - 0", 1000, "R0", DAY, None, D("2.00"), None, "Dessert", "Sem Cancelamento"),
    (1, "Nova - Dessert - 0", 1000, "R0", dt.date(2024, 2, 29), D("4.00"), D("0.00"), D("4.00"), "Dessert", "Sem Cancelamento"),
]


def _rules(spark):
    return {
        "alias": spark.createDataFrame(ALIASES, "priority int, source string, target string, match string"),
        "region": spark.createDataFrame(REGIONS, "priority int, store_id bigint, region string"),
        "category": spark.createDataFrame(CATEGORIES, "priority int, keyword string, category string"),
    }


def test_silver_keeps_every_row(spark):
    bronze = spark.createDataFrame(ROWS, BRONZE_SCHEMA)
    assert to_silver(bronze).count() == len(ROWS)


def test_golden_gold(spark):
    bronze = spark.createDataFrame(ROWS, BRONZE_SCHEMA)
    gold = to_gold(to_silver(bronze), _rules(spark), brand="Lumar")
    assert gold.columns == GOLD_COLUMNS
    types = dict(gold.dtypes)
    assert (types["revenue"], types["discount"], types["net_revenue"]) == ("decimal(20,2)", "decimal(20,2)", "decimal(21,2)")
    got = sorted((tuple(r) for r in gold.collect()), key=repr)
    assert got == sorted(EXPECTED, key=repr)


def test_gold_same_after_repartition(spark):
    bronze = spark.createDataFrame(ROWS, BRONZE_SCHEMA)
    a = sorted(map(tuple, to_gold(to_silver(bronze), _rules(spark)).collect()), key=repr)
    b = sorted(map(tuple, to_gold(to_silver(bronze.repartition(7)), _rules(spark)).collect()), key=repr)
    assert a == b


def test_strict_mode_stops_on_bad_values(spark):
    bronze = spark.createDataFrame(ROWS, BRONZE_SCHEMA)
    bad = bronze.where("order_no = '11'")
    with pytest.raises(Exception, match="cannot parse items_value"):
        to_silver(bad, mode="strict").collect()
    fractional = bronze.where("date_serial = '45351.75'")
    with pytest.raises(Exception, match="cannot parse date_serial"):
        to_silver(fractional, mode="strict").collect()
    clean = bronze.where("order_no in ('1', '2', '3') and date_serial = '45292'")
    assert to_silver(clean, mode="strict").collect() == to_silver(clean).collect()


@pytest.fixture(scope="module")
def gold_rows(spark):
    bronze = spark.createDataFrame(ROWS, BRONZE_SCHEMA)
    return [r.asDict() for r in to_gold(to_silver(bronze), _rules(spark)).collect()]


def _orders(rows, order_id):
    return [r for r in rows if r["order_id"] == order_id]


def test_repeated_rows_are_summed(gold_rows):
    first = [r for r in _orders(gold_rows, 1) if r["sale_date"] == DAY]
    assert [(r["revenue"], r["discount"]) for r in first] == [(D("24.80"), D("2.00"))]


def test_all_null_discount_gives_null_net(gold_rows):
    (row,) = _orders(gold_rows, 2)
    assert row["discount"] is None and row["net_revenue"] is None and row["revenue"] == D("20.00")


def test_leading_zeros_merge_ids_and_amounts_round_half_up(gold_rows):
    (row,) = _orders(gold_rows, 3)
    assert row["revenue"] == D("10.35") and row["discount"] == D("0.35")


def test_untrimmed_labels_stay_separate_groups(gold_rows):
    assert len(_orders(gold_rows, 4)) == 2


def test_two_spellings_with_one_alias_stay_two_rows(gold_rows):
    rows = _orders(gold_rows, 7)
    assert len(rows) == 2 and {r["store_alias"] for r in rows} == {"Nova - Dessert - 44"}


def test_folded_rule_and_negative_net(gold_rows):
    (row,) = _orders(gold_rows, 5)
    assert row["store_alias"] == "Nova - Snacks - 42" and row["net_revenue"] == D("-1.00")


def test_brand_filter_runs_before_folding(gold_rows):
    assert _orders(gold_rows, 9) == [] and _orders(gold_rows, 10) == []


def test_unmapped_name_keeps_its_value_and_defaults(gold_rows):
    (row,) = _orders(gold_rows, 8)
    assert row["store_alias"] == "Lumar Kiosk - Unit 45" and row["category"] == "Não Categoria"
    assert row["region"] == "Estado não identificado" and row["cancel_reason"] == "Late"


def test_malformed_amount_is_null_not_zero(gold_rows):
    (row,) = _orders(gold_rows, 11)
    assert row["revenue"] is None and row["net_revenue"] is None


def test_fractional_serial_is_truncated(gold_rows):
    later = [r for r in _orders(gold_rows, 1) if r["sale_date"] != DAY]
    assert [r["sale_date"] for r in later] == [dt.date(2024, 2, 29)]


def test_lowest_priority_rule_wins(gold_rows):
    assert {r["store_alias"] for r in _orders(gold_rows, 1)} == {"Nova - Dessert - 0"}
    assert {r["region"] for r in _orders(gold_rows, 2)} == {"R1"}
