"""Run one named job: ``python -m sales_refinery JOB TABLES_DIR [--output PATH]``.

Under ``spark-submit`` the session comes from the submit settings. Without ``--output`` the
job's first rows are shown; with it the result is written as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from sales_refinery import jobs


def job_names() -> list[str]:
    """Public functions of ``jobs`` that take ``(spark, tables_dir)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sales_refinery", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"sales_refinery {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
