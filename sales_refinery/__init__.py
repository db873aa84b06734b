"""Refine raw food-delivery sales exports into typed (silver) and reporting (gold) tables.

The package is a set of DataFrame -> DataFrame and Column -> Column functions built from
Spark's own SQL functions, so every step runs inside Catalyst and whole-stage code
generation on any cluster size:

- ``functions``: scalar parsers and text normalisers (ids, day serials, comma decimals).
- ``operators``: rule lookups, measures, data-quality checks, history and report builders.
- ``sources``: table loading, landed-file parsing and the layer catalog (publish / read).
- ``plans``: the composite jobs: bronze -> silver -> gold, refreshes and upserts.
- ``streaming``: Structured Streaming jobs over newly landed files and the raw history.
- ``jobs``: one ``(spark, tables_dir) -> DataFrame`` function per named report or job.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
