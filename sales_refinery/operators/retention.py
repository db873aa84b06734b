"""Find stored folders that nothing published refers to any more."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _above(path) -> F.Column:
    """``path`` and every folder above it, by whole segments."""
    segments = F.split(path, "/")
    return F.transform(F.sequence(F.lit(1), F.size(segments)), lambda n: F.array_join(F.slice(segments, 1, n), "/"))


def removable_folders(
    folders: DataFrame, references: DataFrame, as_of: dt.datetime, min_age: dt.timedelta = dt.timedelta(days=7)
) -> DataFrame:
    """Folders older than ``min_age`` at ``as_of`` that no live reference keeps.

    A reference is live while its ``dropped_at`` is NULL. It keeps the folder it names, a folder that
    holds what it names, and all folders inside what it names. Paths are compared by whole segments,
    ignoring a final slash. Folders of unknown age stay. Both tests are equality joins on a path and the
    folders above it, so folders and references are never paired up one by one.
    """
    path = F.regexp_replace("path", "/+$", "")
    live = references.where(F.col("dropped_at").isNull() & F.col("path").isNotNull()).select(path.alias("_kept")).distinct()
    old = folders.where(F.col("created_at") < F.lit(as_of - min_age))
    holds_reference = live.select(F.explode(_above("_kept")).alias("_name")).distinct()
    old = old.withColumn("_name", F.regexp_replace("folder", "/+$", "")).join(holds_reference, "_name", "left_anti")
    inside = old.select("folder", F.explode(_above("_name")).alias("_kept")).join(live, "_kept", "left_semi")
    return old.join(inside.select("folder").distinct(), "folder", "left_anti").select("folder", "created_at", "bytes")
