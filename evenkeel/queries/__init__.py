"""Predefined queries over a directory of census tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write files use a new directory under ``spark.checkpoint.dir``. Each ``<topic>_sql`` module provides
independent DuckDB SQL reference implementations for testing that topic's queries that have an exact result.
"""
