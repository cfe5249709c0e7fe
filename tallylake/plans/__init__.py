"""Predefined jobs that run on an extract: a directory containing each input table as ``NAME.parquet``.

Every job takes ``(spark, data_dir)`` and returns its result as a DataFrame. The extract is never modified.
Jobs that write tables also take ``output``, the root of the target warehouse. If it is omitted, they use a
temporary warehouse that lasts until the application exits.

Each job module has a companion ``*_sql.py`` with independent DuckDB reference queries for its results.
"""
