"""Streaming daily revenue per store with an event-time watermark on the sale date.

Raw rows arrive in loads (rows sharing ``loaded_at``), loads in ``loaded_at`` order; a
micro-batch may carry several loads, and a load may go on in the next one. Each row is parsed to
silver. A load's watermark is the greatest sale date of all earlier loads minus ``delay_days``, from
a stored table of the greatest date of each load. Rows dated before their load's watermark are
late: they go to a side table with their load and line and are not counted. Counted rows are added
to the open (store, day) totals. Days behind the newest load's watermark can gain no more rows: they
are closed, emitted once to the output parts and dropped from the state, which only holds recent days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sales_refinery.plans.silver import to_silver
from sales_refinery.schema import BRONZE_SCHEMA, SILVER_SCHEMA
from sales_refinery.streaming.state import read_parts, read_version, write_part

DAY_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("revenue", T.DecimalType(20, 2)),
    ]
)
LOADS_SCHEMA = T.StructType([T.StructField("loaded_at", T.TimestampType()), T.StructField("newest", T.DateType())])
LINE_COLUMNS = ["loaded_at", "source_file", "line_no"]
LATE_SCHEMA = T.StructType(SILVER_SCHEMA.fields + [BRONZE_SCHEMA[c] for c in LINE_COLUMNS])


def _day_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("store_id", "sale_date").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")
    )


def start_store_day(
    raw: DataFrame, out_dir: str, checkpoint_dir: str, delay_days: int = 3, available_now: bool = True
) -> StreamingQuery:
    """Start the stream over raw export rows (with ``loaded_at``); results go under ``out_dir``.

    ``<out_dir>/closed`` holds emitted days, ``<out_dir>/late`` late rows with their
    load, file and line, ``<out_dir>/open`` and ``<out_dir>/loads`` the versioned open totals and loads.
    """
    spark = raw.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = to_silver(batch, carry=tuple(LINE_COLUMNS))
        rows = rows.where(F.col("sale_date").isNotNull() & F.col("store_id").isNotNull()).persist()
        stored = read_version(spark, f"{out_dir}/loads", LOADS_SCHEMA, before=batch_id)
        now = rows.groupBy("loaded_at").agg(F.max("sale_date").alias("newest"))
        earlier = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
        loads = (
            stored.union(now)
            .groupBy("loaded_at")
            .agg(F.max("newest").alias("newest"))
            .withColumn("_watermark", F.date_sub(F.max("newest").over(earlier), delay_days))
            .persist()
        )
        marked = rows.join(loads.select("loaded_at", "_watermark"), "loaded_at").withColumn(
            "_late", F.coalesce(F.col("sale_date") < F.col("_watermark"), F.lit(False))
        )
        write_part(marked.where("_late").select(*LATE_SCHEMA.names), f"{out_dir}/late", "batch", batch_id)
        counted = marked.where(~F.col("_late")).groupBy("store_id", "sale_date").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("items_amount").alias("revenue")
        )
        open_days = _day_totals(
            read_version(spark, f"{out_dir}/open", DAY_SCHEMA, before=batch_id).unionByName(counted)
        ).persist()
        watermark = loads.agg(F.max("_watermark")).first()[0]
        closes = F.coalesce(F.col("sale_date") < F.lit(watermark).cast("date"), F.lit(False))
        write_part(open_days.where(closes), f"{out_dir}/closed", "batch", batch_id)
        write_part(open_days.where(~closes), f"{out_dir}/open", "v", batch_id)
        write_part(loads.select(*LOADS_SCHEMA.names), f"{out_dir}/loads", "v", batch_id)
        loads.unpersist()
        open_days.unpersist()
        rows.unpersist()

    writer = raw.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def store_day_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every emitted day plus the days still open: one row per (store_id, sale_date)."""
    closed = read_parts(spark, f"{out_dir}/closed", DAY_SCHEMA)
    still_open = read_version(spark, f"{out_dir}/open", DAY_SCHEMA)
    return closed.unionByName(still_open)


def late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows set aside as late, with the load, file and line that brought them."""
    return read_parts(spark, f"{out_dir}/late", LATE_SCHEMA)
