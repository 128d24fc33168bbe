"""Readers and writers: source files, Parquet datasets, catalog tables and JDBC."""
