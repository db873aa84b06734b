"""DataFrame -> DataFrame operators: rule lookups, measures, quality checks and reports."""
