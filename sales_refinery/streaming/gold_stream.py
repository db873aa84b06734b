"""Keep gold current as landed files stream in.

The gold group state (one row per order group at the eight-key grain, see
``plans.incremental``) is versioned per batch and partitioned by sale month: batch N merges
the group totals of its new rows into the latest version below N, rewriting only the months
those rows touch, and records version N. A replayed batch rebuilds version N from the same
inputs and supersedes the earlier attempt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sales_refinery.plans.incremental import GoldState
from sales_refinery.sources.landing import parse_landed
from sales_refinery.streaming.landed import announced_lines, record_lines, seed_loaded_files

SEED = -1


def start_gold_upsert(
    arrivals: DataFrame,
    landing_lines: Callable[[], DataFrame],
    landing_files: Callable[[], DataFrame],
    history: DataFrame,
    rules: dict[str, DataFrame],
    out_dir: str,
    checkpoint_dir: str,
    gold_layer: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start updating gold from announced files; state and gold versions go under ``out_dir``.

    Before the first batch, the state is seeded with the group totals of ``history``. With
    ``gold_layer``, each batch also repoints that catalog layer to its gold version.
    """
    spark = arrivals.sparkSession
    state = GoldState(spark, out_dir, rules)
    seed_loaded_files(history, out_dir)
    if state.groups.latest() is None:
        state.seed(history, SEED)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = announced_lines(batch, landing_lines(), out_dir, batch_id).persist()
        rows, _ = parse_landed(lines, landing_files())
        gold = state.apply(rows, batch_id)
        record_lines(lines, out_dir, batch_id)
        lines.unpersist()
        if gold_layer:
            state.publish(gold, gold_layer)

    writer = arrivals.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_gold(spark: SparkSession, rules: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Gold as of the latest committed batch (or of the seed if no batch ran)."""
    return GoldState(spark, out_dir, rules).current_gold()
