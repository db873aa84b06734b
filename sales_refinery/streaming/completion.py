"""Watch arriving files as a stream and report those still short of their declared rows at a deadline.

Arrivals and loaded rows come as one stream. Its clock is the newest time in either, so a file's deadline
passes with any later row, even if none of the file follows. Each batch judges the files whose deadline
has passed since the last one and those of which more has come. What a file has is counted anew from all
its lines, by their times and not by the batches that brought them. Late rows therefore correct a report, and
it doesn't matter how the stream is cut; a watermark would drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sales_refinery.streaming.state import read_parts, read_version, write_part

DECLARED = "source_file string, declared_at timestamp, arrival_id bigint, declared_rows bigint"
LINES = "source_file string, line_no int, loaded_at timestamp"
REPORT = "source_file string, declared_at timestamp, declared_rows bigint, found_rows bigint, completed_at timestamp"
CLOCK = "at timestamp"


def first_declarations(declared: DataFrame) -> DataFrame:
    """Each file's earliest declaration."""
    first = F.min(F.struct("declared_at", "arrival_id", "declared_rows"))
    return declared.groupBy("source_file").agg(first.alias("d")).select("source_file", "d.*")


def judge_files(declared: DataFrame, lines: DataFrame, wait: str) -> DataFrame:
    """Rows each declared file had at its deadline, and when its distinct lines reached the declared number."""
    loads = lines.groupBy("source_file", "line_no").agg(F.min("loaded_at").alias("loaded_at"))
    loads = loads.groupBy("source_file", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("source_file").orderBy("loaded_at"))
    known = declared.join(loads.withColumn("so_far", so_far), "source_file", "left")
    in_time = F.col("loaded_at") <= F.col("declared_at") + F.expr(f"interval {wait}")
    return known.groupBy("source_file", "declared_at", "declared_rows").agg(
        F.coalesce(F.sum(F.when(in_time, F.col("n"))), F.lit(0)).alias("found_rows"),
        F.min(F.when(F.col("so_far") >= F.col("declared_rows"), F.col("loaded_at"))).alias("completed_at"),
    )


def start_completion_watch(
    arrivals: DataFrame, rows: DataFrame, out_dir: str, checkpoint_dir: str, wait: str = "24 hours", available_now: bool = True
) -> StreamingQuery:
    """Start watching; state and reports go under ``out_dir`` and a restart continues from them.

    ``arrivals`` is the stream of the arrival log, ``rows`` that of the raw history; ``wait`` is the time from a file's
    first declared arrival to its deadline.
    """
    spark = arrivals.sparkSession
    events = arrivals.select(
        "source_file", F.col("arrived_at").alias("at"), "arrival_id", "declared_rows", F.lit(None).cast("int").alias("line_no")
    ).unionByName(rows.select("source_file", F.col("loaded_at").alias("at"), "line_no"), allowMissingColumns=True)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        clock = read_version(spark, f"{out_dir}/clock", CLOCK, before=batch_id)
        before, now = (rows.agg(F.max("at")).first()[0] for rows in (clock, clock.union(batch.select("at"))))
        write_part(spark.createDataFrame([(now,)], CLOCK), f"{out_dir}/clock", "v", batch_id)

        stored = read_version(spark, f"{out_dir}/declared", DECLARED, before=batch_id)
        new = batch.where(F.col("declared_rows").isNotNull()).withColumnRenamed("at", "declared_at")
        all_declared = first_declarations(stored.unionByName(new.select(*stored.columns)))
        declared = spark.read.parquet(write_part(all_declared, f"{out_dir}/declared", "v", batch_id))
        lines = batch.where(F.col("line_no").isNotNull()).groupBy("source_file", "line_no").agg(F.min("at").alias("loaded_at"))
        write_part(lines, f"{out_dir}/lines", "batch", batch_id)

        deadline = F.col("declared_at") + F.expr(f"interval {wait}")
        newly = F.lit(True) if before is None else deadline >= F.lit(before)
        touched = batch.select("source_file").distinct().withColumn("_touched", F.lit(True))
        due = declared.where(deadline < F.lit(now)).join(touched, "source_file", "left").where(F.col("_touched") | newly)
        loaded = read_parts(spark, f"{out_dir}/lines", LINES, before=batch_id + 1)
        judged = judge_files(due, loaded.join(due.select("source_file"), "source_file", "left_semi"), wait)
        write_part(judged.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{out_dir}/reports", "batch", batch_id)
        batch.unpersist()

    writer = events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def overdue_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Files that were short of their declared rows at their deadline, as last reported."""
    reports = read_parts(spark, f"{out_dir}/reports", f"{REPORT}, batch_id bigint")
    values = ["declared_at", "declared_rows", "found_rows", "completed_at"]
    latest = reports.groupBy("source_file").agg(F.max_by(F.struct(*values), "batch_id").alias("r"))
    return latest.select("source_file", "r.*").where(F.col("found_rows") < F.col("declared_rows"))
