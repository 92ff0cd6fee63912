"""Predefined queries over a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables also take an
``out_dir``, which defaults to scratch space that lasts for the lifetime of the Spark application.
Each module has a companion DuckDB SQL module that the tests use as an independent reference.
"""
