"""Read input tables stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from farelake.schema import (
    DELIVERY_SCHEMA,
    TRIP_SCHEMA,
    ZONE_REVISION_SCHEMA,
    ZONE_SCHEMA,
)

_DECLARED_SCHEMAS = {
    "trips": TRIP_SCHEMA,
    "trip_deliveries": DELIVERY_SCHEMA,
    "zones": ZONE_SCHEMA,
    "zone_revisions": ZONE_REVISION_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, applying its declared schema if it has one."""
    reader = spark.read
    if name in _DECLARED_SCHEMAS:
        reader = reader.schema(_DECLARED_SCHEMAS[name])
    return reader.parquet(f"{data_dir}/{name}.parquet")
