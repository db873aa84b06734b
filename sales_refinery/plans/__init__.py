"""Composite jobs: bronze -> silver -> gold, refreshes, incremental updates and upserts."""
