"""Effective-dated revisions of the zone lookup (SCD Type 2).

Each revision is either a full record for one zone ID, effective from ``valid_from``, or a
tombstone that retires the ID. Ties on ``valid_from`` are resolved by the highest ``revision_id``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.enrich import (
    add_pickup_time,
    join_payment,
    build_payment_lookup,
)
from farelake.operators.joins import broadcast_if_small
from farelake.operators.quality import filter_meter_readings
from farelake.schema import (
    DROPOFF_NAME_COLUMNS,
    PICKUP_TIME,
    PICKUP_NAME_COLUMNS,
    ROUTE_KEYS,
    ZONE_SCHEMA,
)


def get_initial_versions(zones: DataFrame) -> DataFrame:
    """Convert the zone lookup to baseline revisions.

    ``revision_id`` and ``valid_from`` are null, so any actual revision takes precedence.
    """
    return zones.select(
        F.lit(None).cast("long").alias("revision_id"),
        *ZONE_SCHEMA.names,
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(False).alias("retired"),
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each zone ID, including tombstones."""
    latest_first_window = Window.partitionBy("locationid").orderBy(
        F.desc_nulls_last("valid_from"), F.desc("revision_id")
    )
    return (
        versions.withColumn("age", F.row_number().over(latest_first_window))
        .where(F.col("age") == 1)
        .drop("age")
    )


def build_validity_periods(zones: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return zone versions with ``valid_until``, excluding tombstones and zero-length periods.

    A null bound means the period is open-ended on that side.
    """
    chronological_window = Window.partitionBy("locationid").orderBy(
        F.asc_nulls_first("valid_from"), "revision_id"
    )
    is_empty_period = F.coalesce(
        F.col("valid_from") == F.col("valid_until"), F.lit(False)
    )
    return (
        get_initial_versions(zones)
        .unionByName(revisions)
        .withColumn("valid_until", F.lead("valid_from").over(chronological_window))
        .where(~F.col("retired") & ~is_empty_period)
    )


def build_silver_trips_as_of_pickup(
    trips: DataFrame, zones: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Build silver trips, validating and enriching zones by point-in-time join on pickup time."""
    periods = build_validity_periods(zones, revisions).select(
        "locationid", "valid_from", "valid_until", "borough", "zone"
    )
    has_started = F.coalesce(F.col("valid_from") <= F.col(PICKUP_TIME), F.lit(True))
    has_expired = F.coalesce(F.col("valid_until") <= F.col(PICKUP_TIME), F.lit(False))
    enriched = filter_meter_readings(trips)
    for join_key, (borough_col, zone_col) in zip(
        ROUTE_KEYS, (PICKUP_NAME_COLUMNS, DROPOFF_NAME_COLUMNS)
    ):
        lookup = broadcast_if_small(
            periods.withColumnsRenamed({"borough": borough_col, "zone": zone_col})
        )
        enriched = enriched.join(
            lookup,
            (F.col(join_key) == F.col("locationid")) & has_started & ~has_expired,
        )
        enriched = enriched.drop("locationid", "valid_from", "valid_until")
    return add_pickup_time(
        join_payment(enriched, build_payment_lookup(trips.sparkSession))
    )
