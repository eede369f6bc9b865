"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

Queries that can be expressed in plain SQL have a matching `*_SQL` constant: a brute-force DuckDB
reference that the tests compare against. Queries that write files use a scratch directory.
"""
