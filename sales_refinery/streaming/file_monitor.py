"""Streaming monitor of file arrivals: arrivals, files, redeliveries and line counts per day.

The arrival log is read as a stream. State is one row per (arrival day, file) with its
arrivals and redeliveries and whether the file first arrived that day; it is versioned per
batch and also tells which files earlier batches have seen, so a file's first arrival is decided
once, across batches and within a batch by (arrived_at, arrival_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sales_refinery.operators.reports import utc_date
from sales_refinery.sources.landing import decoded_lines, distinct_lines, header_positions
from sales_refinery.streaming.state import read_version, write_part

DAY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("arrival_day", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("arrivals", T.LongType()),
        T.StructField("redeliveries", T.LongType()),
        T.StructField("first_here", T.BooleanType()),
    ]
)

def line_stats(landing_lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Per landed file: non-empty data lines and those whose field count differs from the header's."""
    lines = decoded_lines(distinct_lines(landing_lines), landing_files)
    headers = header_positions(lines).select("source_file", "header_fields")
    data = lines.where((F.col("line_no") > 1) & (F.length("raw_line") > 0)).join(headers, "source_file", "left")
    bad = F.col("header_fields").isNull() | (F.size("fields") != F.col("header_fields"))
    return data.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if(bad).alias("bad_lines")
    )


def start_file_monitor(arrivals: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the monitor; state goes under ``out_dir``."""
    spark = arrivals.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        stored = read_version(spark, f"{out_dir}/days", DAY_FILE_SCHEMA, before=batch_id)
        seen = stored.select("source_file", F.lit(True).alias("_seen")).distinct()
        w = Window.partitionBy("source_file").orderBy("arrived_at", "arrival_id")
        marked = (
            batch.withColumn("_order", F.row_number().over(w))
            .join(seen, "source_file", "left")
            .withColumn("_first", (F.col("_order") == 1) & F.col("_seen").isNull())
            .withColumn("arrival_day", utc_date("arrived_at"))
        )
        day_files = marked.groupBy("arrival_day", "source_file").agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.count_if(~F.col("_first")).alias("redeliveries"),
            F.max("_first").alias("first_here"),
        )
        merged = stored.unionByName(day_files).groupBy("arrival_day", "source_file").agg(
            F.sum("arrivals").cast("bigint").alias("arrivals"),
            F.sum("redeliveries").cast("bigint").alias("redeliveries"),
            F.max("first_here").alias("first_here"),
        )
        write_part(merged, f"{out_dir}/days", "v", batch_id)

    writer = arrivals.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_monitor(spark: SparkSession, out_dir: str, stats: DataFrame) -> DataFrame:
    """One row per arrival day from the monitor's latest state and the landed line counts."""
    days = read_version(spark, f"{out_dir}/days", DAY_FILE_SCHEMA)
    first = days.where("first_here").join(stats, "source_file", "left")
    counts = first.groupBy("arrival_day").agg(
        F.sum(F.coalesce("data_lines", F.lit(0))).cast("bigint").alias("data_lines"),
        F.sum(F.coalesce("bad_lines", F.lit(0))).cast("bigint").alias("bad_lines"),
    )
    totals = days.groupBy("arrival_day").agg(
        F.sum("arrivals").cast("bigint").alias("arrivals"),
        F.count(F.lit(1)).alias("files"),
        F.sum("redeliveries").cast("bigint").alias("redeliveries"),
    )
    return totals.join(counts, "arrival_day", "left").select(
        "arrival_day",
        "arrivals",
        "files",
        "redeliveries",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
    )
