"""Re-deliveries against the history, and alias proposals used as rules. Exports are made up for the test."""

from __future__ import annotations

import datetime as dt


from sales_refinery import jobs
from sales_refinery.operators.revisions import redelivery_changes
from sales_refinery.operators.rules import with_alias
from sales_refinery.schema import BRONZE_SCHEMA, EXPORT_HEADERS
from sales_refinery.sources import catalog
from sales_refinery.sources.tables import load
from tests.helpers import tables_dir

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_redelivered_lines_are_compared_by_number(spark):
    header, empty = ";".join(reversed(EXPORT_HEADERS)).lower(), ";" * 9
    files = {
        "a.csv": [header, f"{empty};Loja;1", f"{empty};Loja;2", "1;2", "", f"{empty};Loja;9"],
        "new.csv": [header, f"{empty};Loja;1"],
    }
    lines = [(name, i + 1, bytearray(line.encode())) for name, rows in files.items() for i, line in enumerate(rows)]
    lines = spark.createDataFrame([*lines, lines[1]], "source_file string, line_no int, raw_line binary")
    log = [(i, n, T0, ";", "utf-8", None) for i, n in enumerate(["a.csv", "new.csv", "old.csv"])]
    log = spark.createDataFrame(
        log, "arrival_id long, source_file string, arrived_at timestamp, delimiter string, encoding string, declared_rows long"
    )
    rows = [("a.csv", 2, "1"), ("a.csv", 2, "1"), ("a.csv", 3, "changed"), ("a.csv", 4, "1"), ("a.csv", 8, "1"), ("old.csv", 2, "1")]
    history = spark.createDataFrame([(f, n, order, "Loja", "", *[None] * 9, T0) for f, n, order in rows], BRONZE_SCHEMA)
    assert [tuple(r) for r in redelivery_changes(lines, log, history).collect()] == [("a.csv", 1, 2, 1, 1)]


def test_proposed_rules_cover_their_names_and_change_no_other(spark):
    folder = tables_dir("sf0.001")
    proposals = {r.store_name: r.target for r in jobs.alias_rule_proposals(spark, folder).collect()}
    rules = load(spark, folder, "alias_rules")
    added = rules.unionByName(catalog.read_layer(spark, "sales_proposed_alias_rules"))
    assert added.count() == added.select("priority").distinct().count()
    names = jobs.brand_rows(spark, folder).select("store_name").distinct()
    before = {r.store_name: r.store_alias for r in with_alias(names, rules).collect()}
    after = {r.store_name: r.store_alias for r in with_alias(names, added).collect()}
    assert after == before | {n: t for n, t in proposals.items() if t is not None}
