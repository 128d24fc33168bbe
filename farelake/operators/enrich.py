"""Add calendar columns, zone names and payment labels to trips, batch or streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.joins import broadcast_if_small
from farelake.operators.quality import filter_meter_readings
from farelake.schema import (
    DROPOFF_NAME_COLUMNS,
    PAYMENT_METHODS,
    PICKUP_TIME,
    PICKUP_NAME_COLUMNS,
)

# Column names for the zone id, borough and zone name in each role.
_ROLE_COLUMNS = {
    "pickup": ("pu_locid", *PICKUP_NAME_COLUMNS),
    "dropoff": ("do_locid", *DROPOFF_NAME_COLUMNS),
}


def add_date_parts(trips: DataFrame, time: str = PICKUP_TIME) -> DataFrame:
    """Add the bronze partition columns ``year``, ``month`` and ``day``."""
    return trips.withColumns(
        {"year": F.year(time), "month": F.month(time), "day": F.day(time)}
    )


def add_pickup_time(trips: DataFrame, time: str = PICKUP_TIME) -> DataFrame:
    """Add ``pickup_hour`` and ``pickup_date``."""
    return trips.withColumns(
        {"pickup_hour": F.hour(time), "pickup_date": F.to_date(time)}
    )


def build_payment_lookup(spark: SparkSession) -> DataFrame:
    """Build an inline lookup table of payment codes and labels."""
    rows = ", ".join(f"({code}L, '{label}')" for code, label in PAYMENT_METHODS.items())
    return spark.sql(f"VALUES {rows} AS payments(payment_id, payment_method)")


def rename_for_role(zones: DataFrame, role: str) -> DataFrame:
    """Select the zone id, borough and name, renamed for the ``pickup`` or ``dropoff`` role."""
    return zones.select("locationid", "borough", "zone").toDF(*_ROLE_COLUMNS[role])


def join_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup zone columns, dropping trips with no matching zone."""
    lookup = broadcast_if_small(rename_for_role(zones, "pickup"))
    return trips.join(lookup, F.col("pulocationid") == F.col("pu_locid"))


def join_dropoff_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the dropoff zone columns, dropping trips with no matching zone."""
    lookup = broadcast_if_small(rename_for_role(zones, "dropoff"))
    return trips.join(lookup, F.col("dolocationid") == F.col("do_locid"))


def join_payment(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the payment label, dropping unmatched trips. "Unknown" is code 5, not a fallback."""
    return trips.join(
        broadcast_if_small(lookup), F.col("payment_type") == F.col("payment_id")
    )


def build_silver_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean trips and add zone names, payment label, pickup hour and date, without a shuffle.

    The inner joins enforce the zone and payment rules, so no separate filters are needed.
    """
    return (
        filter_meter_readings(trips)
        .transform(join_pickup_zone, zones)
        .transform(join_dropoff_zone, zones)
        .transform(join_payment, build_payment_lookup(trips.sparkSession))
        .transform(add_pickup_time)
    )
