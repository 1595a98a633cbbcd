"""Whole jobs: read the input tables under a base folder, run operators, return or write tables.

Each job takes ``(spark, base_dir)`` and reads ``<base_dir>/<table>.parquet``.
"""
