"""Take in export files whose headers hold columns that the raw history doesn't know yet.

New rows are written as parts of their own with the columns they brought. The history is a view over the raw
table and these parts, in which a column that a part lacks reads as NULL, so no stored row is rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_refinery.schema import BRONZE_SCHEMA
from sales_refinery.sources import catalog
from sales_refinery.sources.landing import HEADER_NAMES, QUARANTINE_COLUMNS, header_columns, mark_landed, missing_lines
from sales_refinery.streaming.state import committed_parts, write_part

HISTORY_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]
TAKEN_NAME = "header:"  # put before a header's name that the history uses for something else


def history_column(name: str) -> str:
    """Column of the history that holds what headers call ``name``, one the export format doesn't define."""
    return TAKEN_NAME + name if name in HISTORY_COLUMNS or name.startswith(TAKEN_NAME) else name


def _column(name: str) -> Column:
    """A column whose name may hold dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def take_up(lines: DataFrame, arrivals: DataFrame, raw_path: str, root: str, layer: str, quarantine_layer: str) -> DataFrame:
    """Append the landed ``lines`` not stored yet, with every column they bring, and log each file's header.

    ``lines`` are those of files that the raw table at ``raw_path`` lacks. The history is published as
    ``layer``, misfit lines as ``quarantine_layer``. Returns one row per file and column: each one of the export
    format and each further one in the file's header, with its position (NULL if the header lacks it) and the
    number of stored rows that have a value there.
    """
    spark = lines.sparkSession
    headers = header_columns(lines, arrivals)
    further = headers.where(~F.col("column_name").isin(*HEADER_NAMES.values())).select("column_name").distinct()
    names = dict(HEADER_NAMES) | {history_column(r[0]): r[0] for r in further.orderBy("column_name").collect()}

    parts = committed_parts(spark, root, "batch")
    stored = [spark.read.parquet(path).select("source_file", "line_no") for path in parts.values()]
    waiting = missing_lines(lines, reduce(DataFrame.union, stored)) if stored else lines
    marked = mark_landed(waiting, arrivals, names).persist()
    catalog.publish(marked.where(~F.col("fits")).select(*QUARANTINE_COLUMNS), quarantine_layer)
    rows = marked.where("fits").withColumn("loaded_at", F.current_timestamp())
    added = [c for c in names if c not in HEADER_NAMES]
    if not rows.isEmpty():
        number = max(parts, default=0) + 1
        parts[number] = write_part(rows.select(*map(_column, HISTORY_COLUMNS + added)), root, "batch", number)
    marked.unpersist()

    folders = [raw_path, *(parts[n] for n in sorted(parts))]
    lacking = {path: set(added) - set(spark.read.parquet(path).columns) for path in folders}
    catalog.point_layer_union(spark, layer, folders, HISTORY_COLUMNS + added, lacking=lacking)
    return header_log(lines, headers, _filled(_appended(spark, layer, parts).join(lines, "source_file", "left_semi"), names))


def _appended(spark: SparkSession, layer: str, parts: dict[int, str]) -> DataFrame:
    """Rows of the parts in the layer's columns; the raw table, which has none of the new files, isn't read."""
    none = spark.table(layer).where(F.lit(False))
    return reduce(lambda a, path: a.unionByName(spark.read.parquet(path), allowMissingColumns=True), parts.values(), none)


def _filled(rows: DataFrame, names: dict[str, str]) -> DataFrame:
    """Rows with a value per file and column, under the column's name in headers."""
    counts = [F.count(_column(c)).alias(f"_{i}") for i, c in enumerate(names)]
    pairs = [F.struct(F.lit(h).alias("column_name"), F.col(f"_{i}").alias("filled_rows")) for i, h in enumerate(names.values())]
    return rows.groupBy("source_file").agg(*counts).select("source_file", F.inline(F.array(*pairs)))


def header_log(lines: DataFrame, headers: DataFrame, filled: DataFrame) -> DataFrame:
    """Each file's known columns and those its header adds, with position and filled rows."""
    known = F.array(*[F.lit(h) for h in HEADER_NAMES.values()])
    expected = lines.select("source_file").distinct().select("source_file", F.explode(known).alias("column_name"))
    key = ["source_file", "column_name"]
    columns = expected.withColumn("known", F.lit(True)).join(headers, key, "full").join(filled, key, "left")
    return columns.select(
        *key, F.coalesce("known", F.lit(False)).alias("known"), "position", F.coalesce("filled_rows", F.lit(0)).alias("filled_rows")
    )
