"""Session-level helpers: where layers and checkpoints live, and size-checked broadcasts."""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Most rows a rule or lookup table may have to be broadcast to every task. Rule tables are
# configuration (hundreds to thousands of rows); past this bound the lookups fall back to
# shuffle joins, which adaptive execution may still turn into broadcasts from runtime sizes.
MAX_BROADCAST_ROWS = 200_000

# Bytes of Parquet input per task when rows are dealt out to be grouped in memory: about half a million
# export rows, which take some 250 MB as groups.
TASK_INPUT_BYTES = 8 * 1024 * 1024

LAYER_ROOT_CONF = "spark.sales_refinery.layerRoot"


def bounded_broadcast(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, bound_by: DataFrame | None = None
) -> tuple[DataFrame, bool]:
    """Return ``(broadcast(df), True)`` if ``df`` has at most ``max_rows`` rows, else ``(df, False)``.

    ``bound_by`` may name a table at least as large as ``df`` (such as the rule table that
    ``df`` aggregates); counting it is then enough and cheaper. Only lookup tables are ever
    counted, never fact rows.
    """
    counted = df if bound_by is None else bound_by
    if counted.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df), True
    return df, False


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, as the cluster names it in ``spark.checkpoint.dir``.

    Only where the session names none, a ``_checkpoints`` folder under the layer root (the
    warehouse, shared storage on a cluster) is used and set as the checkpoint directory.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{layer_root(spark)}/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def layer_root(spark: SparkSession) -> str:
    """Folder that holds published layer tables.

    ``spark.sales_refinery.layerRoot`` if set, else a folder in the session's warehouse.
    """
    root = spark.conf.get(LAYER_ROOT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/sales_refinery"
    return root.rstrip("/")


def table_version(spark: SparkSession, *paths: str, oldest_only: bool = False) -> str:
    """Digest of the files behind ``paths`` (folder or file): it changes when any of them does.

    Jobs that continue from stored state keep it under this name, so state built from other
    tables is never mistaken for theirs. With ``oldest_only`` a table keeps its digest while files are
    added to it.
    """
    jvm, digest = spark.sparkContext._jvm, hashlib.sha256()
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
        lines = sorted(f"{f.getModificationTime():020d} {f.getPath()} {f.getLen()}" for f in files if f.isFile())
        digest.update("\n".join(lines[:1] if oldest_only else lines).encode())
    return digest.hexdigest()[:16]


def input_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads, from their folders' listings; 0 if it reads none."""
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    names = defaultdict(set)
    for file in df.inputFiles():
        folder, name = unquote(file).rsplit("/", 1)
        names[folder].add(name)
    size = 0
    for folder, wanted in names.items():
        p = jvm.org.apache.hadoop.fs.Path(folder)
        size += sum(f.getLen() for f in p.getFileSystem(conf).listStatus(p) if f.getPath().getName() in wanted)
    return size


def deal_out(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deal rows out by ``keys``, to more tasks the more ``df`` reads, so that a task's share stays the same.

    Small inputs are left to the session's number of shuffle partitions.
    """
    tasks = -(-input_bytes(df) // TASK_INPUT_BYTES)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df.repartition(*keys)


def run_id() -> str:
    """Unique, time-ordered id for one run's output folders."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


@contextmanager
def open_files(spark: SparkSession, number: int) -> Iterator[None]:
    """Let each task of a partitioned write keep ``number`` files open, so it needn't sort its rows by partition."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, number)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
