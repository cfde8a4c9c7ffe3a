"""Runnable jobs. Each takes a SparkSession and an input table directory, and returns a DataFrame.

Jobs that write data accept an ``output`` directory, defaulting to the session's scratch directory.
Each ``*_sql`` module contains DuckDB reference queries that the tests use to verify the results
of the corresponding job module.
"""
