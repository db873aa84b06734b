"""Load the input tables of a refinement job from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sales_refinery.schema import BRONZE_SCHEMA

TABLES = (
    "export_rows",
    "landing_lines",
    "landing_files",
    "alias_rules",
    "region_rules",
    "category_rules",
    "alias_rules_next",
    "region_rules_next",
    "category_rules_next",
    "layer_folders",
    "layer_references",
)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {TABLES}")
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Spread a scan over every core when its files yield fewer splits than there are cores.

    Parquet splits at row-group boundaries, so a few large row groups leave most cores idle
    during the CPU-heavy parsing that follows. Hash partitioning on ``keys`` keeps the result
    deterministic if a task is retried. Scans that already have enough splits (the normal
    case on a cluster) are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys)
    return df


def load_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw history (bronze), with its columns checked against the export layout."""
    df = load(spark, tables_dir, "export_rows")
    missing = [f.name for f in BRONZE_SCHEMA.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"export_rows lacks columns {missing}")
    return spread(df, ("source_file", "line_no"))


def load_rules(spark: SparkSession, tables_dir: str, suffix: str = "") -> dict[str, DataFrame]:
    """The three rule tables keyed ``alias``, ``region`` and ``category``; suffix ``_next`` reads
    the rules as they stand after a change."""
    return {kind: load(spark, tables_dir, f"{kind}_rules{suffix}") for kind in ("alias", "region", "category")}
