"""Publish and read layer tables through the session catalog.

A layer is a catalog view over an immutable Parquet folder. Publishing writes a new folder
first and only then repoints the view, so readers never see a half-written table, a failed
write leaves the previous table readable, and a new schema simply replaces the old one.
Earlier folders are left in place for readers that still hold them; removing old versions
is a retention decision left to the operator.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from sales_refinery.session import layer_root, run_id

CATALOG = "spark_catalog"
DATABASE = "default"

# What separates the layers in a release view's text, and each one's columns from its query.
_UNION, _FROM = "\nUNION ALL\n", " FROM ("


def _quote(part: str) -> str:
    return "`" + part.replace("`", "``") + "`"


def qualified_name(name: str, catalog: str = CATALOG, database: str = DATABASE) -> str:
    """``catalog.schema.table`` with every part quoted."""
    return ".".join(_quote(p) for p in (catalog, database, name))


def point_layer(spark: SparkSession, name: str, path: str, database: str = DATABASE) -> None:
    """Create or replace the catalog view ``name`` so it reads the Parquet folder ``path``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(CATALOG)}.{_quote(database)}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified_name(name, CATALOG, database)} "
        f"AS SELECT * FROM parquet.{_quote(path)}"
    )


def new_version_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new, never reused folder for a version of layer ``name``."""
    return f"{root or layer_root(spark)}/{name}/{run_id()}"


def write_version(df: DataFrame, name: str, root: str | None = None) -> str:
    """Write ``df`` to a new, never reused folder for layer ``name`` and return its path."""
    path = new_version_path(df.sparkSession, name, root)
    df.write.mode("errorifexists").parquet(path)
    return path


def publish(df: DataFrame, name: str, root: str | None = None, database: str = DATABASE) -> DataFrame:
    """Create or replace layer ``name`` from ``df`` and return the layer as read back by name."""
    path = write_version(df, name, root)
    point_layer(df.sparkSession, name, path, database)
    return read_layer(df.sparkSession, name, database)


def publish_layers(spark: SparkSession, paths: dict[str, str], release: str, database: str = DATABASE) -> None:
    """Switch several layers to folders already written, all in one statement.

    The layers read through one view, ``release``; replacing it moves them together, with their schemas, so
    readers never meet layers of different runs, even if the job dies half-way. A layer that was
    published on its own is first brought under the release as it stands, which changes none of its rows.
    """
    current = {name: query for name in paths if (query := _layer_query(spark, name, database))}
    apart = [name for name in current if _release_of(spark, name, database) != qualified_name(release, CATALOG, database)]
    if apart:
        _point_release(spark, current, release, database)
    for name in apart:
        _bind_layer(spark, name, release, database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(CATALOG)}.{_quote(database)}")
    _point_release(spark, {n: f"SELECT * FROM parquet.{_quote(p)}" for n, p in paths.items()}, release, database)
    for name in paths.keys() - current.keys():
        _bind_layer(spark, name, release, database)


def _point_release(spark: SparkSession, queries: dict[str, str], release: str, database: str) -> None:
    """Replace the release view: each layer's rows as structs in a column of its own."""
    parts = (
        f"SELECT '{_sql_text(name)}' AS layer, "
        + ", ".join(f"{'struct(*)' if other == name else 'NULL'} AS {_quote(other)}" for other in queries)
        + f"{_FROM}{query})"
        for name, query in queries.items()
    )
    spark.sql(f"CREATE OR REPLACE VIEW {qualified_name(release, CATALOG, database)} AS {_UNION.join(parts)}")


def _bind_layer(spark: SparkSession, name: str, release: str, database: str) -> None:
    """Let layer ``name`` read its part of the release, whatever columns that has at the time."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified_name(name, CATALOG, database)} WITH SCHEMA EVOLUTION AS SELECT {_quote(name)}.* "
        f"FROM {qualified_name(release, CATALOG, database)} WHERE layer = '{_sql_text(name)}'"
    )


def _sql_text(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


def _released(text: str) -> dict[str, str]:
    """Query of each layer in the text of a release view."""
    queries = {}
    for part in text.split(_UNION):
        columns, query = part.split(_FROM, 1)
        name = re.search(r"struct\(\*\) AS `((?:[^`]|``)*)`", columns)[1]
        queries[name.replace("``", "`")] = query.removesuffix(")")
    return queries


def _release_of(spark: SparkSession, name: str, database: str) -> str:
    """Qualified name of the release that a layer reads through; empty if it was published on its own."""
    found = re.match(r"SELECT `.*`\.\* FROM (`.*`) WHERE layer = ", _view_text(spark, name, database))
    return found[1] if found else ""


def _layer_query(spark: SparkSession, name: str, database: str) -> str:
    """The query over Parquet folders that a layer stands for; empty if the layer does not exist."""
    release = _release_of(spark, name, database)
    return _released(_text_of(spark, release))[name] if release else _view_text(spark, name, database)


def read_release(spark: SparkSession, release: str, database: str = DATABASE) -> dict[str, DataFrame]:
    """The layers of one publication, each read from that publication's folder even after later ones."""
    queries = _released(_view_text(spark, release, database))
    return {name: spark.sql(query) for name, query in queries.items()}


def register_external(spark: SparkSession, name: str, path: str, database: str = DATABASE) -> DataFrame:
    """Expose an existing Parquet table (such as the raw history) as layer ``name``."""
    point_layer(spark, name, path, database)
    return read_layer(spark, name, database)


def read_layer(spark: SparkSession, name: str, database: str = DATABASE) -> DataFrame:
    """Read a layer by its bare name (within ``database``), all columns in stored order."""
    if database == DATABASE:
        return spark.table(name)
    return spark.table(f"{_quote(database)}.{_quote(name)}")


def read_qualified(
    spark: SparkSession, name: str, catalog: str = CATALOG, database: str = DATABASE
) -> DataFrame:
    """Read a layer by its quoted three-part name ``catalog.schema.table``."""
    return spark.table(qualified_name(name, catalog, database))


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """``n`` rows of a layer for inspection: any ``n`` rows, or the first ``n`` by ``order_by``."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


_PARQUET_PATH = re.compile(r"parquet\.`((?:[^`]|``)*)`")


def _view_text(spark: SparkSession, name: str, database: str = DATABASE) -> str:
    """The query behind a view; empty if the view does not exist."""
    return _text_of(spark, qualified_name(name, CATALOG, database))


def _text_of(spark: SparkSession, view: str) -> str:
    if not spark.catalog.tableExists(view):
        return ""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {view}").collect()
    return next((r["data_type"] for r in rows if r["col_name"] == "View Text"), "")


def layer_paths(spark: SparkSession, name: str, database: str = DATABASE) -> list[str]:
    """Parquet folders a layer currently reads, in order; empty if the layer does not exist."""
    return [p.replace("``", "`") for p in _PARQUET_PATH.findall(_layer_query(spark, name, database))]


def point_layer_union(
    spark: SparkSession,
    name: str,
    paths: list[str],
    columns: list[str],
    database: str = DATABASE,
    lacking: dict[str, set[str]] | None = None,
) -> None:
    """Create or replace view ``name`` as the union of Parquet folders, each read as ``columns``.

    ``lacking`` names the columns that a folder was written without; they read as NULL text.
    """

    def select(path: str) -> str:
        absent = (lacking or {}).get(path, set())
        return ", ".join(f"CAST(NULL AS STRING) AS {_quote(c)}" if c in absent else _quote(c) for c in columns)

    body = " UNION ALL ".join(f"SELECT {select(p)} FROM parquet.{_quote(p)}" for p in paths)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(CATALOG)}.{_quote(database)}")
    spark.sql(f"CREATE OR REPLACE VIEW {qualified_name(name, CATALOG, database)} AS {body}")


def append_layer(df: DataFrame, name: str, root: str | None = None, database: str = DATABASE) -> str:
    """Append ``df`` to an append-only layer: write a new folder, then add it to the layer's view.

    Rows already in the layer are never rewritten. Returns the new folder.
    """
    spark = df.sparkSession
    path = write_version(df, name, root)
    point_layer_union(spark, name, layer_paths(spark, name, database) + [path], df.columns, database)
    return path


def compact_layer(spark: SparkSession, name: str, root: str | None = None, database: str = DATABASE) -> DataFrame:
    """Rewrite the parts appended to a layer into one new folder; its first folder, the base, stays.

    Rows are unchanged; adaptive execution sizes the new files (``rebalance``). The old parts
    stay in place for readers that still hold them. Returns the layer as read back.
    """
    columns = read_layer(spark, name, database).columns
    base, *appended = layer_paths(spark, name, database)
    if len(appended) > 1:
        parts = spark.read.parquet(*appended).select(*columns)
        appended = [write_version(parts.hint("rebalance"), name, root)]
        point_layer_union(spark, name, [base, *appended], columns, database)
    return read_layer(spark, name, database)
