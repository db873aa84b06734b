"""Data-quality checks on raw export rows: rejects, strict-parse failures, column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_refinery.functions.text import trim_spaces
from sales_refinery.plans.silver import LENIENT_PARSERS, parse_failed, silver_column
from sales_refinery.schema import EXPORT_COLUMNS, SILVER_COLUMNS, SILVER_NAMES

# Raw columns that silver parses, in silver column order.
PARSED_RAW = [c for c in EXPORT_COLUMNS if c in LENIENT_PARSERS]


REJECT_COLUMNS = ["source_file", "line_no", "failed_columns", "raw_value"]


def mark_rejects(bronze: DataFrame) -> DataFrame:
    """Silver rows with their line key, ``failed_columns`` and ``raw_value``.

    Every value is parsed once; a value failed when its raw text is not NULL but its parsed
    value is. ``failed_columns`` joins the failed silver column names with ',' in silver
    column order and ``raw_value`` is the raw text of the first of them; both are NULL for a
    fully parsed row.
    """
    parsed = bronze.select(
        *[silver_column(c) for c in EXPORT_COLUMNS],
        "source_file",
        "line_no",
        *[F.col(c).alias(f"_raw_{c}") for c in PARSED_RAW],
    )
    failed = {c: F.col(f"_raw_{c}").isNotNull() & F.col(SILVER_NAMES[c]).isNull() for c in PARSED_RAW}
    names = F.array_compact(F.array(*[F.when(failed[c], F.lit(SILVER_NAMES[c])) for c in PARSED_RAW]))
    first_raw = F.coalesce(*[F.when(failed[c], F.col(f"_raw_{c}")) for c in PARSED_RAW])
    return parsed.withColumn("_failed", names).select(
        *SILVER_COLUMNS,
        "source_file",
        "line_no",
        F.when(F.size("_failed") > 0, F.array_join("_failed", ",")).alias("failed_columns"),
        first_raw.alias("raw_value"),
    )


def split_rejects(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (good silver rows, rejected rows with their failed columns).

    Good rows parse fully; every other row is rejected exactly once, so the two counts add
    up to the input's. To produce both in one pass, write ``mark_rejects`` once (see
    ``plans.quarantine``) instead of consuming the two frames separately.
    """
    marked = mark_rejects(bronze)
    good = marked.where(F.col("failed_columns").isNull()).select(*SILVER_COLUMNS)
    rejected = marked.where(F.col("failed_columns").isNotNull()).select(*REJECT_COLUMNS)
    return good, rejected


def strict_parse_errors(bronze: DataFrame) -> DataFrame:
    """Per parsed silver column: how many raw values strict parsing refuses and the smallest one.

    One pass computes a count and a minimum per column; the single result row is then
    unpivoted, so columns without failures still get a row with zero.
    """
    aggs = []
    for c in PARSED_RAW:
        failed = parse_failed(c, "strict")
        aggs += [F.count_if(failed).alias(f"n_{c}"), F.min(F.when(failed, F.col(c))).alias(f"x_{c}")]
    one = bronze.agg(*aggs)
    rows = [
        F.struct(F.lit(SILVER_NAMES[c]).alias("column_name"), F.col(f"n_{c}").alias("failures"), F.col(f"x_{c}").alias("example"))
        for c in PARSED_RAW
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def column_quality_profile(bronze: DataFrame) -> DataFrame:
    """Per raw export column: rows, NULLs, empty strings, padded values, distinct values and
    values that silver fails to parse.

    Values are first counted per (column, value), which collapses repeats before the shuffle and
    leaves each distinct value to be parsed once; the profile is then summed per column.
    """
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in EXPORT_COLUMNS]
    long = bronze.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    failed = F.lit(False)
    for c in PARSED_RAW:
        failed = F.when(F.col("column_name") == c, LENIENT_PARSERS[c](F.col("value")).isNull()).otherwise(failed)
    per_value = (
        long.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("failed", F.col("value").isNotNull() & failed)
    )
    v = F.col("value")
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(v == "", F.col("n")).otherwise(0)).cast("bigint").alias("empties"),
        F.sum(F.when((v != "") & (v != trim_spaces(v)), F.col("n")).otherwise(0)).cast("bigint").alias("padded"),
        F.count(v).alias("distinct_values"),
        F.sum(F.when(F.col("failed"), F.col("n")).otherwise(0)).cast("bigint").alias("parse_failures"),
    )
