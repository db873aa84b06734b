"""Named jobs and reports: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the input tables as ``<name>.parquet`` (see ``sources.tables``). Jobs that
publish layers write them under the session's layer root (``session.layer_root``) and return
the layer as read back from the catalog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sales_refinery.functions.parsing import (
    parse_id,
    parse_money,
    parse_money_thousands,
    serial_to_date,
)
from sales_refinery.functions.text import trim_spaces
from sales_refinery.operators import approx as A
from sales_refinery.operators import clusters as C
from sales_refinery.operators import history as H
from sales_refinery.operators import models as M
from sales_refinery.operators import name_history as N
from sales_refinery.operators import quality as Q
from sales_refinery.operators import reports as P
from sales_refinery.operators import revisions as V
from sales_refinery.operators import rules as R
from sales_refinery.operators.change_points import revenue_levels
from sales_refinery.operators.dependencies import column_dependencies as dependencies_of
from sales_refinery.operators.measures import order_totals, with_net_revenue
from sales_refinery.operators.overcount import overcount_bridge
from sales_refinery.operators.retention import removable_folders
from sales_refinery.operators.similar_names import similar_rules
from sales_refinery.plans import corrections
from sales_refinery.plans import incremental as I
from sales_refinery.plans import kpi_summaries as K
from sales_refinery.plans.anonymity import k_anonymous
from sales_refinery.plans.daily import DailyRefresh
from sales_refinery.plans.drift import take_up
from sales_refinery.plans.gold import brand_filter, label_groups, to_gold
from sales_refinery.plans.quarantine import publish_landed, publish_with_quarantine
from sales_refinery.plans.release import keyless_rows, public_rows
from sales_refinery.plans.silver import conform, to_silver
from sales_refinery.plans.star import publish_star
from sales_refinery.schema import BRONZE_SCHEMA, GOLD_KEYS, SILVER_COLUMNS
from sales_refinery.session import checkpoint_root, layer_root, run_id, table_version
from sales_refinery.sources import catalog
from sales_refinery.sources import landing as L
from sales_refinery.sources.dialects import detect_dialects
from sales_refinery.sources.tables import load, load_bronze, load_rules
from sales_refinery.streaming import completion, file_monitor, gold_stream, landed, store_day
from sales_refinery.streaming.state import committed_parts, write_part

BRONZE_LAYER = "sales_bronze"
SILVER_LAYER = "sales_silver"
GOLD_LAYER = "sales_gold"
ORDERS_LAYER = "sales_silver_orders"
HISTORY_LAYER = "sales_history"
RELABELLED_LAYER = "sales_gold_relabelled"
RELEASE = "sales_release"

# Session setting that names a published gold layer for the reports to read.
GOLD_SOURCE_CONF = "spark.sales_refinery.goldLayer"


def silver_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows computed from the raw history (lenient parsing)."""
    return to_silver(load_bronze(spark, tables_dir))


def built_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows computed from the raw history and the rule tables."""
    return to_gold(silver_of(spark, tables_dir), load_rules(spark, tables_dir))


def gold_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows for reports: the published layer that the session setting
    ``spark.sales_refinery.goldLayer`` names, else computed from the raw history."""
    layer = spark.conf.get(GOLD_SOURCE_CONF, None)
    return catalog.read_layer(spark, layer) if layer else built_gold(spark, tables_dir)


# --- layers -------------------------------------------------------------------------------


def silver_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish silver (one typed row per raw row) and return it as read back."""
    return catalog.publish(silver_of(spark, tables_dir), SILVER_LAYER)


def gold_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish gold (labelled order groups of the brand) and return it as read back."""
    return catalog.publish(built_gold(spark, tables_dir), GOLD_LAYER)


def layers_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh: save silver, build gold from the saved silver, then publish both.

    Both folders are written first, then one statement switches both layers to them. A failure at any
    step leaves the previous silver and gold published, and no reader meets layers of different runs.
    """
    silver_path = catalog.write_version(silver_of(spark, tables_dir), SILVER_LAYER)
    saved_silver = spark.read.parquet(silver_path)
    gold_path = catalog.write_version(to_gold(saved_silver, load_rules(spark, tables_dir)), GOLD_LAYER)
    catalog.publish_layers(spark, {SILVER_LAYER: silver_path, GOLD_LAYER: gold_path}, release=RELEASE)
    return catalog.read_layer(spark, GOLD_LAYER)


def layer_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw history read through the catalog by its bare name."""
    catalog.register_external(spark, BRONZE_LAYER, f"{tables_dir.rstrip('/')}/export_rows.parquet")
    return catalog.read_layer(spark, BRONZE_LAYER)


def layer_scan_qualified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish silver, then read it through its quoted catalog.schema.table name."""
    catalog.publish(silver_of(spark, tables_dir), SILVER_LAYER)
    return catalog.read_qualified(spark, SILVER_LAYER)


def layer_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a table from the raw rows, then replace it (rows and schema) with silver."""
    name = "sales_replace"
    catalog.publish(load_bronze(spark, tables_dir), name)
    return catalog.publish(silver_of(spark, tables_dir), name)


def layer_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any ten raw rows, unchanged."""
    return catalog.preview(layer_scan(spark, tables_dir), 10)


# --- silver building blocks ---------------------------------------------------------------


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export columns under their silver names, still text."""
    return conform(load_bronze(spark, tables_dir))


def brand_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose store name contains the brand text (case-sensitive)."""
    return brand_filter(silver_of(spark, tables_dir))


def _distinct_texts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-NULL values found in any of ``columns``, as column ``raw``."""
    values = F.explode(F.array(*[F.col(c) for c in columns])).alias("raw")
    return df.select(values).where(F.col("raw").isNotNull()).distinct()


def parse_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw order number or store id with its lenient 64-bit value."""
    raw = _distinct_texts(load_bronze(spark, tables_dir), ["order_no", "store_id"])
    return raw.select("raw", parse_id("raw").alias("value"))


def serial_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw day serial with its date."""
    raw = _distinct_texts(load_bronze(spark, tables_dir), ["date_serial"])
    return raw.select("raw", serial_to_date("raw").alias("sale_date"))


_MONEY_RAW = ["delivery_fee", "items_value", "platform_incentive", "store_incentive"]


def comma_decimals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw amount with its two-place value (comma as decimal mark)."""
    raw = _distinct_texts(load_bronze(spark, tables_dir), _MONEY_RAW)
    return raw.select("raw", parse_money("raw").alias("amount"))


def thousands_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw amount read by the parser that accepts thousands points and 'R$'."""
    raw = _distinct_texts(load_bronze(spark, tables_dir), _MONEY_RAW)
    return raw.select("raw", parse_money_thousands("raw").alias("amount"))


def _unpivot(df: DataFrame, columns: dict[str, object], value: str = "value") -> DataFrame:
    """One row per input row and column: ``column_name`` and the column's ``value``."""
    pairs = [F.struct(F.lit(name).alias("column_name"), F.col(c).alias(value)) for name, c in columns.items()]
    return df.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*")


def null_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per label of payment and cancel reason after the NULL defaults."""
    silver = to_silver(load_bronze(spark, tables_dir))
    long = _unpivot(silver, {"payment_method": "payment_method", "cancel_reason": "cancel_reason"}, "label")
    return long.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("rows"))


def trim_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per trimmed payment, delivery type and channel label, with raw spelling counts."""
    raw = load_bronze(spark, tables_dir)
    long = _unpivot(raw, {c: c for c in ("payment", "delivery_type", "sales_channel")}, "raw")
    return (
        long.withColumn("label", trim_spaces("raw"))
        .groupBy("column_name", "label")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("raw").alias("untrimmed_variants"))
    )


# --- rules --------------------------------------------------------------------------------


def _store_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_bronze(spark, tables_dir).select("store_name").where(F.col("store_name").isNotNull()).distinct()


def recode_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alias of each distinct store name under the exact rules only."""
    names = _store_names(spark, tables_dir)
    return R.with_alias(names, load(spark, tables_dir, "alias_rules"), kinds=("exact",))


def recode_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alias of each distinct store name under the exact and folded rules."""
    names = _store_names(spark, tables_dir)
    return R.with_alias(names, load(spark, tables_dir, "alias_rules"), kinds=("exact", "folded"))


def recode_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alias of each distinct store name under all three match kinds."""
    names = _store_names(spark, tables_dir)
    return R.with_alias(names, load(spark, tables_dir, "alias_rules"))


def region_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region of each distinct parsed store id (NULL included)."""
    ids = silver_of(spark, tables_dir).select("store_id").distinct()
    return R.with_region(ids, load(spark, tables_dir, "region_rules"))


def keyword_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category of each distinct alias of the brand's stores."""
    rules = load_rules(spark, tables_dir)
    names = brand_rows(spark, tables_dir).select("store_name").distinct()
    aliases = R.with_alias(names, rules["alias"]).select("store_alias").distinct()
    return R.with_category(aliases, rules["category"])


def lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver row with its store alias and region; never more rows than the input."""
    rules = load_rules(spark, tables_dir)
    out = R.with_alias(silver_of(spark, tables_dir), rules["alias"])
    out = R.with_region(out, rules["region"])
    return out.select(*SILVER_COLUMNS, "store_alias", "region")


def rule_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alias and region rules shadowed by a lower-priority rule for the same key."""
    return R.rule_conflicts(load(spark, tables_dir, "alias_rules"), load(spark, tables_dir, "region_rules"))


def unmapped_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand store names without an alias rule and store ids without a region rule."""
    rules = load_rules(spark, tables_dir)
    rows = brand_rows(spark, tables_dir)
    measures = [F.count(F.lit(1)).alias("rows"), F.sum("items_amount").alias("revenue")]
    names = R.with_alias(rows.groupBy("store_name").agg(*measures), rules["alias"], matched_col="_hit")
    ids = R.with_region(rows.groupBy("store_id").agg(*measures), rules["region"], matched_col="_hit")
    return names.where(~F.col("_hit")).select(
        F.lit("name").alias("kind"), F.col("store_name").alias("value"), "rows", "revenue"
    ).unionByName(
        ids.where(~F.col("_hit")).select(
            F.lit("store_id").alias("kind"), F.col("store_id").cast("string").alias("value"), "rows", "revenue"
        )
    )


# --- gold building blocks -----------------------------------------------------------------


def order_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, discount and row count per order group of the brand, before labelling."""
    return order_totals(brand_rows(spark, tables_dir))


def net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue (revenue minus store-funded discount) per order group of the brand."""
    return with_net_revenue(order_totals(brand_rows(spark, tables_dir))).select(*GOLD_KEYS, "net_revenue")



# --- reports over gold --------------------------------------------------------------------


def gold_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard figures per region and category."""
    return P.gold_kpis(gold_of(spark, tables_dir))


def daily_region_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows and money totals per region and sale date."""
    return P.daily_region_revenue(gold_of(spark, tables_dir))


def monthly_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and net revenue per month, category and region."""
    return P.monthly_category_revenue(gold_of(spark, tables_dir))


def store_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and discount per store alias, store id and day."""
    return P.store_daily_revenue(gold_of(spark, tables_dir))


def cancellation_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled orders, their share and lost revenue per store alias and month."""
    return P.cancellation_by_store(gold_of(spark, tables_dir))


def top_stores_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest-revenue store aliases per region and month."""
    return P.top_stores_by_region(gold_of(spark, tables_dir))


def rolling_store_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue per store alias with its trailing seven-day sum."""
    return P.rolling_store_revenue(gold_of(spark, tables_dir))


def month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly net revenue per region with the previous month and the growth."""
    return P.month_over_month(gold_of(spark, tables_dir))


def order_value_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows and revenue per category and revenue band."""
    return P.order_value_buckets(gold_of(spark, tables_dir))


def silver_gold_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand silver against gold revenue and discount per sale date, to notice a stale or damaged gold."""
    return P.silver_gold_reconciliation(brand_filter(silver_of(spark, tables_dir)), gold_of(spark, tables_dir))


def approx_revenue_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of gold order revenue per region."""
    return A.approx_revenue_quantiles(gold_of(spark, tables_dir))


def sample_gold_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 10% Bernoulli sample of gold order groups drawn within each region."""
    return A.stratified_sample(gold_of(spark, tables_dir), "region", 0.1, seed=7)


def store_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store aliases clustered into segments by their sales profile."""
    return M.store_segments(gold_of(spark, tables_dir))


def daily_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-store revenue forecast for the week after gold's last sale date."""
    return M.daily_revenue_forecast(gold_of(spark, tables_dir))


def unmapped_category_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted category for store names whose alias no keyword rule covers."""
    rules = load_rules(spark, tables_dir)
    names = _store_names(spark, tables_dir)
    labelled = R.with_category(R.with_alias(names, rules["alias"]), rules["category"])
    mapped, unmapped = M.category_training_set(labelled.select("store_name", "category"))
    model = M.fit_category_model(mapped)
    return M.predict_category(model, unmapped.select("store_name"))


def gold_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold totals by region, category and month with all subtotals."""
    return P.gold_subtotals(gold_of(spark, tables_dir))


def kpi_sketch_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated orders and revenue quantiles per region over 1, 3 and 12 months, from stored daily summaries."""
    return K.trailing_months(catalog.publish(K.daily_summaries(gold_of(spark, tables_dir)), "sales_daily_summaries"))


# --- reports over silver and the raw history ----------------------------------------------


def cancel_reason_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled rows per leading cancel reason."""
    bronze = load_bronze(spark, tables_dir).withColumn("raw_cancel_reason", F.col("cancel_reason"))
    return P.cancel_reason_breakdown(to_silver(bronze, carry=("raw_cancel_reason",)))


def payment_channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows and item value per payment method, channel and delivery type."""
    return P.payment_channel_mix(silver_of(spark, tables_dir))


def incentive_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incentives, fees and item value per store id and month."""
    return P.incentive_split(silver_of(spark, tables_dir))


def refund_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with negative item value per store id and month."""
    return P.refund_rows(silver_of(spark, tables_dir))


def store_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity span, rows, revenue and longest gap per store id."""
    return P.store_activity_span(silver_of(spark, tables_dir))


def approx_distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct orders per store id and month."""
    return A.approx_distinct_orders(silver_of(spark, tables_dir))


def store_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of each store id's name, their rows, whether a rule maps them, and how many."""
    rows = silver_of(spark, tables_dir).where(F.col("store_id").isNotNull() & F.col("store_name").isNotNull())
    per_name = rows.groupBy("store_id", "store_name").agg(F.count(F.lit(1)).alias("rows"))
    mapped = R.with_alias(per_name, load(spark, tables_dir, "alias_rules"), matched_col="mapped")
    return mapped.select(
        "store_id", "store_name", "rows", "mapped", F.count(F.lit(1)).over(Window.partitionBy("store_id")).alias("variants")
    )


def fuzzy_alias_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alias rules whose source nearly equals a brand store name that no rule covers."""
    rules = load(spark, tables_dir, "alias_rules")
    names = R.with_alias(brand_rows(spark, tables_dir).select("store_name").distinct(), rules, matched_col="_hit")
    return similar_rules(names.where(~F.col("_hit")), rules)


def store_label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish from when to when each store carried which name; return the periods with their sales."""
    days = N.store_days(silver_of(spark, tables_dir))
    return N.sales_by_period(days, catalog.publish(N.name_periods(days), "sales_store_names"))


def revenue_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of steady daily revenue per store, to see when and by how much its level shifted."""
    return revenue_levels(brand_rows(spark, tables_dir))


def revenue_overcount_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold's revenue per month, split into what counts once and what is counted again, by cause."""
    return overcount_bridge(load_bronze(spark, tables_dir))


def store_name_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store ids grouped with every id and spelling linked to them through shared names."""
    return C.id_name_components(silver_of(spark, tables_dir))


def bronze_dedup_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw history without copies made by appending a batch twice."""
    return H.dedup_loads(load_bronze(spark, tables_dir)).select(*load_bronze(spark, tables_dir).columns)


def _dedup_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_silver(H.dedup_loads(load_bronze(spark, tables_dir)), carry=("source_file", "line_no", "loaded_at"))


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content repeated within a file under several line numbers."""
    return H.repeated_lines(load_bronze(spark, tables_dir))


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of days between sale date and export file date, per month of loading."""
    return H.late_row_report(_dedup_silver(spark, tables_dir))


def split_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders spread over several files or with disagreeing dates or labels."""
    return H.split_orders(_dedup_silver(spark, tables_dir))


def column_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs, empties, padding, distinct values and parse failures per raw column."""
    return Q.column_quality_profile(load_bronze(spark, tables_dir))


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver columns that nearly determine others; the rows that break the pattern are published beside."""
    held, breaking = dependencies_of(silver_of(spark, tables_dir))
    catalog.publish(breaking, "sales_dependency_breaks")
    return held


def strict_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw values strict parsing refuses, per silver column."""
    return Q.strict_parse_errors(load_bronze(spark, tables_dir))


def silver_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish fully parsed rows as silver and the others to a quarantine table; return the latter."""
    return publish_with_quarantine(load_bronze(spark, tables_dir), "sales_silver_clean", "sales_silver_rejects")


# --- landed files -------------------------------------------------------------------------


def _new_landed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = L.new_files(L.distinct_lines(load(spark, tables_dir, "landing_lines")), load_bronze(spark, tables_dir))
    return L.parse_landed(lines, load(spark, tables_dir, "landing_files"))


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse files landed since the last load into raw rows, in one pass that also publishes
    the misfit lines; return the rows as published."""
    lines = L.new_files(L.distinct_lines(load(spark, tables_dir, "landing_lines")), load_bronze(spark, tables_dir))
    return publish_landed(lines, load(spark, tables_dir, "landing_files"), "sales_landed_rows", "sales_landing_quarantine")


def export_dialect_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoding, delimiter and header of every landed file, found from its bytes alone."""
    return detect_dialects(load(spark, tables_dir, "landing_lines"))


def file_manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announced files against what landed: missing files and row-count mismatches."""
    return L.manifest_check(
        load(spark, tables_dir, "landing_files"), load(spark, tables_dir, "landing_lines"), load_bronze(spark, tables_dir)
    )


def landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of newly landed files, stamped with the time of this run as ``loaded_at``."""
    rows, _ = _new_landed(spark, tables_dir)
    return rows.withColumn("loaded_at", F.current_timestamp())


def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _stored_under(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Folder of a job's stored state: the same on every run over the same raw history."""
    return f"{layer_root(spark)}/{job}/{table_version(spark, _table_path(tables_dir, 'export_rows'))}"


def append_landed(spark: SparkSession, tables_dir: str) -> tuple[str, dict[int, str]]:
    """Append the landed rows that the stored history lacks, as one new part.

    The history is the raw history table, never rewritten, and the parts appended by earlier runs. Files
    of the table are skipped; of files in the parts, lines that landed later are appended.
    Returns the folder of the stored state and the parts; without new rows nothing is written.
    """
    root, columns = _stored_under(spark, tables_dir, "refresh"), [f.name for f in BRONZE_SCHEMA.fields]
    parts = committed_parts(spark, f"{root}/history", "batch")
    lines = L.new_files(L.distinct_lines(load(spark, tables_dir, "landing_lines")), load_bronze(spark, tables_dir))
    if parts:
        lines = L.missing_lines(lines, spark.read.parquet(*parts.values()))
    rows, _ = L.parse_landed(lines, load(spark, tables_dir, "landing_files"))
    if not rows.isEmpty():
        number = max(parts, default=0) + 1
        rows = rows.withColumn("loaded_at", F.current_timestamp()).select(*columns)
        parts[number] = write_part(rows, f"{root}/history", "batch", number)
    _point_history(spark, tables_dir, root, parts)
    return root, parts


def _point_history(spark: SparkSession, tables_dir: str, root: str, parts: dict[int, str]) -> list[str]:
    """Let the history layer read the raw history, its merged parts and the parts added since; return the last."""
    merged = committed_parts(spark, f"{root}/history", "upto")
    added = [parts[n] for n in sorted(parts) if n > max(merged, default=0)]
    folders = [_table_path(tables_dir, "export_rows"), *(merged[n] for n in sorted(merged)), *added]
    catalog.point_layer_union(spark, HISTORY_LAYER, folders, [f.name for f in BRONZE_SCHEMA.fields])
    return added


def schema_drift_takeup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append new files to the raw history with columns it doesn't know yet; return how their headers differ."""
    lines = L.new_files(L.distinct_lines(load(spark, tables_dir, "landing_lines")), load_bronze(spark, tables_dir))
    root, raw = _stored_under(spark, tables_dir, "drift"), _table_path(tables_dir, "export_rows")
    return take_up(lines, load(spark, tables_dir, "landing_files"), raw, root, "sales_history_wide", "sales_drift_quarantine")


def gold_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append newly landed rows to the raw history and update only the gold groups they touch.

    Each run continues from what the last one stored: the history's parts and, by sale month, the
    sums of every order group at the full eight-key grain. New rows are merged into the months they
    touch and those are relabelled; after a change of rules the stored groups are relabelled. Only the
    first run over a raw history reads all of it.
    """
    root, parts = append_landed(spark, tables_dir)
    rules = table_version(spark, *(_table_path(tables_dir, f"{kind}_rules") for kind in ("alias", "region", "category")))
    state = I.GoldState(spark, root, load_rules(spark, tables_dir), labels=f"gold-{rules}")
    return state.publish(state.catch_up(load_bronze(spark, tables_dir), parts), GOLD_LAYER)


def daily_refresh_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run each day with newly landed files that no earlier run took, and return the log of all runs by day."""
    rules = table_version(spark, *(_table_path(tables_dir, f"{kind}_rules") for kind in ("alias", "region", "category")))
    root, bronze = _stored_under(spark, tables_dir, "daily"), load_bronze(spark, tables_dir)
    refresh = DailyRefresh(spark, root, I.GoldState(spark, root, load_rules(spark, tables_dir), labels=f"gold-{rules}"))
    lines = L.new_files(L.distinct_lines(load(spark, tables_dir, "landing_lines")), bronze)
    refresh.run_pending(lines, load(spark, tables_dir, "landing_files"), bronze, "sales_daily_gold")
    return refresh.log()


def rules_change_relabel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relabel gold after a change of rules and return the order groups whose labels differ.

    Labels are applied to the stored sums of every group; raw rows are read only if none are stored.
    """
    old, new = load_rules(spark, tables_dir), load_rules(spark, tables_dir, "_next")
    root = _stored_under(spark, tables_dir, "relabel")
    state = I.GoldState(spark, root, new, labels=f"gold-{run_id()}")
    if state.groups.latest() is None:
        state.groups.write(0, I.group_totals(load_bronze(spark, tables_dir)), {}, [])
    state.publish(state.relabel(), RELABELLED_LAYER)
    return I.changed_labels(state.groups.read(), old, new)


def silver_order_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert newly loaded raw rows into the stored order-keyed silver layer; return the layer.

    Each order keeps the rows of its latest file. Rows of the newest load applied before are applied
    again, which changes nothing, in case that load has grown since.
    """
    version = table_version(spark, _table_path(tables_dir, "export_rows"), oldest_only=True)
    table = I.OrderTable(spark, f"{layer_root(spark)}/silver_orders/{version}")
    rows, newest = load_bronze(spark, tables_dir), table.newest_load()
    manifest = table.upsert(rows if newest is None else rows.where(F.col("loaded_at") >= newest))
    return table.publish(manifest, ORDERS_LAYER).select(*SILVER_COLUMNS, "source_file")


def layer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored folders over a week old on 2025-01-31 that nothing published refers to.

    The list is for an operator to act on; this library deletes no folder that an earlier run made.
    """
    as_of = dt.datetime(2025, 1, 31, tzinfo=dt.timezone.utc)
    return removable_folders(load(spark, tables_dir, "layer_folders"), load(spark, tables_dir, "layer_references"), as_of)


def landing_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that did not fit their file's header, grouped per file and field count."""
    lines = L.distinct_lines(load(spark, tables_dir, "landing_lines"))
    _, quarantine = L.parse_landed(lines, load(spark, tables_dir, "landing_files"))
    return L.quarantine_report(quarantine)


def weekday_revenue_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per store alias and weekday."""
    return P.weekday_revenue_profile(gold_of(spark, tables_dir))


def order_restatement_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restated orders: first and latest file totals and the change between them."""
    return H.order_restatements(_dedup_silver(spark, tables_dir))


def history_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append newly landed rows to the raw history, then merge the parts added since the last compaction.

    Later refreshes read the merged folder in place of its parts. Neither the raw history table nor what was
    merged before is rewritten. Returns the whole history, rows unchanged.
    """
    root, parts = append_landed(spark, tables_dir)
    added = _point_history(spark, tables_dir, root, parts)
    if len(added) > 1:
        write_part(spark.read.parquet(*added).hint("rebalance"), f"{root}/history", "upto", max(parts))
        _point_history(spark, tables_dir, root, parts)
    return catalog.read_layer(spark, HISTORY_LAYER)


# --- revisions ----------------------------------------------------------------------------


def revenue_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue as it was known at each later month end, to see when a month is final."""
    bronze = load_bronze(spark, tables_dir)
    rows = brand_filter(to_silver(bronze, carry=("loaded_at",)))
    return V.revenue_as_known(rows, bronze.agg(F.max("loaded_at")).first()[0])


def alias_rule_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aliases proposed for store names that no rule covers, also published as ready-made rules."""
    rules = load(spark, tables_dir, "alias_rules")
    proposals = V.alias_proposals(brand_filter(silver_of(spark, tables_dir)), rules)
    catalog.publish(V.rules_from_proposals(proposals, rules), "sales_proposed_alias_rules")
    return proposals


def bi_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish gold as a star schema for BI tools; return the facts joined to their dimensions."""
    totals = order_totals(brand_filter(silver_of(spark, tables_dir)))
    return publish_star(totals, load_rules(spark, tables_dir), "sales_star")


def public_sales_release(spark: SparkSession, tables_dir: str, secret: bytes) -> DataFrame:
    """Publish gold for an open dashboard, ids and order numbers replaced by digests under ``secret``."""
    totals = order_totals(brand_filter(silver_of(spark, tables_dir)))
    return catalog.publish(public_rows(totals, load_rules(spark, tables_dir), secret), "sales_public")


def release_privacy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish gold without keys, each row coarsened until ten or more rows look alike."""
    totals = order_totals(brand_filter(silver_of(spark, tables_dir)))
    return catalog.publish(k_anonymous(keyless_rows(totals, load_rules(spark, tables_dir))), "sales_public_grouped")


def redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-delivered files compared line by line with what the raw history holds."""
    return V.redelivery_changes(
        load(spark, tables_dir, "landing_lines"), load(spark, tables_dir, "landing_files"), load_bronze(spark, tables_dir)
    )


def redelivery_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring gold up to date with corrected re-deliveries; return the order groups that they changed.

    The raw history stays as it is. Lines that do not fit their header are published as a quarantine.
    """
    checkpoint_root(spark)
    history = load_bronze(spark, tables_dir)
    lines = V.compared_lines(load(spark, tables_dir, "landing_lines"), load(spark, tables_dir, "landing_files"), history).checkpoint()
    catalog.publish(lines.where(~F.col("fits")).select(*L.QUARANTINE_COLUMNS), "sales_redelivery_quarantine")
    groups = corrections.corrected_totals(history, corrections.correcting_rows(lines, history))
    totals = catalog.publish(groups, "sales_corrected_totals")
    catalog.publish(label_groups(corrections.new_order_totals(totals), load_rules(spark, tables_dir)), GOLD_LAYER)
    return corrections.changed_groups(totals)


# --- streams ------------------------------------------------------------------------------


def _stream_path(tables_dir: str, name: str) -> str:
    """Where a stream finds a table: a pattern, because file streams take no single file's path."""
    return _table_path(tables_dir, name) + "*"


def _stream_folders(spark: SparkSession, tables_dir: str, name: str, *rules: str) -> tuple[str, str]:
    """Output and checkpoint folders of a stream: the same on every run over the same tables, so each run
    continues from the last. Files added to the tables don't change them; other rules do."""
    tables = [_table_path(tables_dir, table) for table in ("export_rows", "landing_files")]
    version = table_version(spark, *tables, oldest_only=True)
    if rules:
        version += "-" + table_version(spark, *(_table_path(tables_dir, table) for table in rules))
    root = f"{layer_root(spark)}/streams/{name}/{version}"
    return f"{root}/out", f"{root}/checkpoint"


def bronze_append_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw history after a stream has appended every announced file once."""
    out, checkpoint = _stream_folders(spark, tables_dir, "append_once")
    history = load_bronze(spark, tables_dir)
    arrivals = landed.arrival_stream(spark, _stream_path(tables_dir, "landing_files"))
    read = [lambda name=name: load(spark, tables_dir, name) for name in ("landing_lines", "landing_files")]
    landed.start_append(arrivals, *read, history, out, checkpoint).awaitTermination()
    return landed.appended_history(spark, history, out)


def stream_gold_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold after a stream has merged every announced file into the order groups it touches."""
    out, checkpoint = _stream_folders(spark, tables_dir, "gold_upsert", "alias_rules", "region_rules", "category_rules")
    rules = load_rules(spark, tables_dir)
    arrivals = landed.arrival_stream(spark, _stream_path(tables_dir, "landing_files"))
    read = [lambda name=name: load(spark, tables_dir, name) for name in ("landing_lines", "landing_files")]
    query = gold_stream.start_gold_upsert(arrivals, *read, load_bronze(spark, tables_dir), rules, out, checkpoint)
    query.awaitTermination()
    return gold_stream.current_gold(spark, rules, out)


def stream_store_day_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily store revenue from the raw history read as a stream, late rows set aside."""
    out, checkpoint = _stream_folders(spark, tables_dir, "store_day")
    raw = spark.readStream.schema(BRONZE_SCHEMA).parquet(_stream_path(tables_dir, "export_rows"))
    store_day.start_store_day(raw, out, checkpoint).awaitTermination()
    return store_day.store_day_totals(spark, out)


def stream_file_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals, files and landed lines per arrival day, from the arrival log read as a stream."""
    out, checkpoint = _stream_folders(spark, tables_dir, "file_monitor")
    arrivals = landed.arrival_stream(spark, _stream_path(tables_dir, "landing_files"))
    file_monitor.start_file_monitor(arrivals, out, checkpoint).awaitTermination()
    stats = file_monitor.line_stats(load(spark, tables_dir, "landing_lines"), load(spark, tables_dir, "landing_files"))
    return file_monitor.daily_monitor(spark, out, stats)


def file_completion_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files still short of their declared rows a day after they arrived, and when they were completed."""
    out, checkpoint = _stream_folders(spark, tables_dir, "file_completion")
    arrivals = landed.arrival_stream(spark, _stream_path(tables_dir, "landing_files"))
    rows = spark.readStream.schema(BRONZE_SCHEMA).parquet(_stream_path(tables_dir, "export_rows"))
    completion.start_completion_watch(arrivals, rows, out, checkpoint).awaitTermination()
    return completion.overdue_files(spark, out)
