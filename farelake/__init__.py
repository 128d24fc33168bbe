"""Taxi trip analytics on Spark: ingest, clean and aggregate trips by zone, hour and payment."""

__version__ = "0.1.0"
