"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, tables)``.

A streaming query replays its table through a landing directory, runs the actual job on it, and returns
the job's output. The ``*_SQL`` constant next to a query defines its expected result in DuckDB SQL.
"""
