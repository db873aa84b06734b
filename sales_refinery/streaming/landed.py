"""Append newly landed export files to the raw history exactly once, as a stream.

The arrival log is the stream: each row announces a file whose lines lie in the landing table. A
micro-batch takes all new arrivals, however many, and parses what has landed of the announced files,
like ``sources.landing.parse_landed``. Files of the history before the stream are skipped. Of every other
file, the state says how many of its lines had landed. With the next arrivals only files with more lines than
that are parsed, without the lines loaded before; a file whose header hasn't landed yet waits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sales_refinery.schema import BRONZE_SCHEMA
from sales_refinery.sources.landing import distinct_lines, missing_lines, parse_landed
from sales_refinery.streaming.state import latest_version, read_parts, read_version, write_part

ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("arrival_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("delimiter", T.StringType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("declared_rows", T.LongType()),
    ]
)
FILES_SCHEMA = T.StructType([T.StructField("source_file", T.StringType())])
ANNOUNCED_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("lines", T.LongType())])
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("fields", T.IntegerType()),
        T.StructField("expected_fields", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)
LINES_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())])
SEED = -1


def arrival_stream(spark: SparkSession, log_path: str, log_files_per_batch: int | None = None) -> DataFrame:
    """Stream of arrival-log rows, oldest log files first; all new ones at once unless limited."""
    reader = spark.readStream.schema(ARRIVALS_SCHEMA)
    if log_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", log_files_per_batch)
    return reader.parquet(log_path)


def seed_loaded_files(history: DataFrame, out_dir: str) -> None:
    """Record the files of an existing history as loaded (once, before the first batch)."""
    if latest_version(history.sparkSession, f"{out_dir}/loaded_files") is None:
        write_part(history.select("source_file").distinct(), f"{out_dir}/loaded_files", "v", SEED)


def announced_lines(batch: DataFrame, landing_lines: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """Lines to load, with their files' headers, after recording how many lines each announced file has."""
    spark = batch.sparkSession
    loaded = read_version(spark, f"{out_dir}/loaded_files", FILES_SCHEMA, before=batch_id)
    known = read_version(spark, f"{out_dir}/announced_files", ANNOUNCED_SCHEMA, before=batch_id)
    names = batch.select("source_file").union(known.select("source_file")).distinct().join(loaded, "source_file", "left_anti")
    landed = landing_lines.groupBy("source_file").agg(
        F.when(F.max(F.col("line_no") == 1), F.count_distinct("line_no")).alias("lines")
    )
    counts = names.join(landed, "source_file", "left").select("source_file", F.coalesce("lines", F.lit(0)).alias("lines"))
    now = spark.read.parquet(write_part(counts, f"{out_dir}/announced_files", "v", batch_id))
    more = now.join(known.withColumnRenamed("lines", "_before"), "source_file", "left").where("lines > coalesce(_before, 0)")
    lines = distinct_lines(landing_lines).join(more, "source_file", "left_semi")
    return missing_lines(lines, read_parts(spark, f"{out_dir}/loaded_lines", LINES_SCHEMA, before=batch_id))


def record_lines(lines: DataFrame, out_dir: str, batch_id: int) -> None:
    """Store which lines this batch loaded."""
    loaded = lines.where("line_no > 1").select("source_file", F.col("line_no").cast("int").alias("line_no"))
    write_part(loaded, f"{out_dir}/loaded_lines", "batch", batch_id)


def start_append(
    arrivals: DataFrame,
    landing_lines: Callable[[], DataFrame],
    landing_files: Callable[[], DataFrame],
    history: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending announced files to the history kept under ``out_dir``.

    ``landing_lines`` and ``landing_files`` read the landing table and the arrival log as they stand
    when a batch runs. ``history`` is the raw history before the stream (its files count as loaded).
    New rows go to ``<out_dir>/rows`` and misfit lines to ``<out_dir>/quarantine``, as ``batch=N`` parts.
    """
    seed_loaded_files(history, out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = announced_lines(batch, landing_lines(), out_dir, batch_id).persist()
        rows, quarantine = parse_landed(lines, landing_files())
        write_part(rows.withColumn("loaded_at", F.current_timestamp()), f"{out_dir}/rows", "batch", batch_id)
        write_part(quarantine, f"{out_dir}/quarantine", "batch", batch_id)
        record_lines(lines, out_dir, batch_id)
        lines.unpersist()

    writer = arrivals.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def appended_history(spark: SparkSession, history: DataFrame, out_dir: str) -> DataFrame:
    """The history as it stands: the rows before the stream plus every appended batch."""
    columns = [f.name for f in BRONZE_SCHEMA.fields]
    appended = read_parts(spark, f"{out_dir}/rows", BRONZE_SCHEMA)
    return history.select(*columns).unionByName(appended.select(*columns))


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every quarantined line the stream has written so far."""
    return read_parts(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)
