"""Named queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

A query's ``*_SQL`` constant is an independent reference implementation in DuckDB SQL.
"""
