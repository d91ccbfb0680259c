"""Batch jobs.

Every job takes ``(spark, data_dir, store_dir=None)`` and keyword options, and returns its result as a
DataFrame. ``data_dir`` holds the input tables and is never modified. ``store_dir`` holds the tables that
jobs publish, which take precedence over inputs of the same name. If it is omitted, the job publishes to a new
directory under the session's checkpoint directory.

Each module has a companion ``<module>_sql`` with equivalent, unoptimised DuckDB reference queries for the tests.
"""
