"""Predefined jobs over the retail tables and feeds.

A batch job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also take an
``output`` directory, which defaults to a new one under the shared checkpoint directory. The
``*_SQL`` constants are equivalent DuckDB queries that provide reference results for the tests.
"""
